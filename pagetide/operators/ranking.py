"""Rank correlation of two aligned series, ``views_a`` and ``views_b``.

Each group is one pair of series over a date range, so its size is bounded by the number of days in that range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.dates import truncate_date
from pagetide.functions.statistics import pearson_of_ranks

CalendarUnit = Column | str


def sum_by_subperiod(
    daily_df: DataFrame,
    keys: Sequence[str],
    subperiod: CalendarUnit,
    period: CalendarUnit,
    *extra_aggs: Column,
) -> DataFrame:
    """Sum both series per key, period and subperiod, and compute any ``extra_aggs``.

    Both units are derived from ``view_date``, so a week that spans two quarters is split between them.
    """
    return (
        daily_df.withColumn("period", truncate_date(period, "view_date"))
        .withColumn("subperiod", truncate_date(subperiod, "view_date"))
        .groupBy(*keys, "period", "subperiod")
        .agg(
            F.sum("views_a").alias("views_a"),
            F.sum("views_b").alias("views_b"),
            *extra_aggs,
        )
    )


def rank_within_group(
    keys: Sequence[str], column: str, average_ties: bool = False
) -> Column:
    """Return the ascending rank within each group, nulls last. Ties get their minimum or, optionally, average rank."""
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(column))
    min_rank = F.rank().over(window).cast("bigint")
    return (min_rank + F.count("*").over(window)) / 2 if average_ties else min_rank


def with_ranks(
    df: DataFrame, keys: Sequence[str], average_ties: bool = False
) -> DataFrame:
    return df.withColumns(
        {
            f"rank_{side}": rank_within_group(keys, f"views_{side}", average_ties)
            for side in "ab"
        }
    )


def correlate_ranks(
    ranked_df: DataFrame, keys: Sequence[str], count_alias: str | None = None
) -> DataFrame:
    """Compute ``spearman_correlation`` per group (null if either series is constant) and an optional row count."""
    count_aggs = [F.count("*").alias(count_alias)] if count_alias else []
    return ranked_df.groupBy(*keys).agg(
        *count_aggs, pearson_of_ranks("rank_a", "rank_b").alias("spearman_correlation")
    )


def compute_rank_correlation(
    df: DataFrame,
    keys: Sequence[str],
    count_alias: str | None = None,
    average_ties: bool = False,
) -> DataFrame:
    return correlate_ranks(with_ranks(df, keys, average_ties), keys, count_alias)


def correlate_weeks_by_quarter(
    daily_df: DataFrame, keys: Sequence[str], average_ties: bool = False
) -> DataFrame:
    """Compute the rank correlation of weekly sums and the number of ``weeks`` per key and quarter (``period``)."""
    return compute_rank_correlation(
        sum_by_subperiod(daily_df, keys, "week", "quarter"),
        [*keys, "period"],
        "weeks",
        average_ties,
    )
