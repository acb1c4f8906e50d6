"""Deduplicate the fact table to one value per page and day.

Duplicates are always resolved by aggregation, so heavily duplicated pages are reduced map-side before the shuffle.
Each page then has at most one row per calendar day, which bounds per-page windows and arrays.

Days are packed into one row per page and week, with an array element for each weekday. This is still a
fixed-width aggregate, and downstream shuffles and joins process a seventh of the rows. A task holds all the
weeks of its input split in memory, so large fact tables are packed using small splits.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.schemas import PAGE_DAY_KEYS
from pagetide.sources.tasks import repartition_by_key, run_with_small_splits

# How to aggregate a day's duplicate rows: an aggregate function and its input expression.
Measure = tuple[Callable[[Column], Column], Column]


def max_measure(column: str = "all_access_views") -> Measure:
    """Return a measure for the day's maximum count, so a final count takes precedence over a partial one."""
    return F.max, F.col(column)


def presence_measure() -> Measure:
    """Return a measure that is true for any day with a row, regardless of its counts."""
    return F.max, F.lit(True)


def drop_null_keys(fact: DataFrame) -> DataFrame:
    return fact.filter(F.isnotnull("page_id") & F.isnotnull("view_date"))


def filter_non_negative(fact: DataFrame) -> DataFrame:
    """Keep rows with non-negative total views, as required by log-scale models."""
    return fact.filter(F.col("all_access_views") >= 0)


def pack_weeks(df: DataFrame, keys: Sequence[str], **measures: Measure) -> DataFrame:
    """Aggregate to one row per key and ``week_start``; each measure becomes an array of seven values, Monday first."""

    def build_weekday_array(
        agg_func: Callable[[Column], Column], value: Column
    ) -> Column:
        return F.array(
            *[
                agg_func(F.when(F.col("weekday") == weekday, value))
                for weekday in range(7)
            ]
        )

    daily_df = df.withColumn("week_start", F.trunc("view_date", "week"))
    daily_df = daily_df.withColumn("weekday", F.datediff("view_date", "week_start"))
    return daily_df.groupBy(*keys, "week_start").agg(
        *[
            build_weekday_array(*measure).alias(name)
            for name, measure in measures.items()
        ]
    )


def unpack_weeks(weekly_df: DataFrame, measure_names: Sequence[str]) -> DataFrame:
    """Explode each week into seven rows with ``view_date``. Days without data have null in every measure."""
    daily_df = weekly_df.withColumn(
        "weekday", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    daily_values = {name: F.col(name)[F.col("weekday")] for name in measure_names}
    return daily_df.withColumns(
        {"view_date": F.date_add("week_start", "weekday"), **daily_values}
    ).drop("weekday")


def select_measures(
    fact: DataFrame, measures: dict[str, Measure]
) -> tuple[DataFrame, dict[str, Measure]]:
    """Project the fact table to its keys and measure inputs, and return it with the measures rebound to those columns."""
    projected_df = fact.select(
        *PAGE_DAY_KEYS, *[value.alias(name) for name, (_, value) in measures.items()]
    )
    return projected_df, {
        name: (agg_func, F.col(name)) for name, (agg_func, _) in measures.items()
    }


def _pack_page_weeks(fact: DataFrame, **measures: Measure) -> DataFrame:
    projected_df, measures = select_measures(drop_null_keys(fact), measures)
    return run_with_small_splits(
        projected_df, lambda df: pack_weeks(df, ["page_id"], **measures)
    )


def aggregate_page_days(
    fact: DataFrame, by_page: bool = False, **measures: Measure
) -> DataFrame:
    """Aggregate to one row per page and day, dropping rows where every measure is null.

    With ``by_page``, the result is partitioned by page, so per-page windows and aggregations need no
    further shuffle.
    """
    weekly_df = _pack_page_weeks(fact, **measures)
    daily_df = unpack_weeks(
        repartition_by_key(weekly_df, "page_id") if by_page else weekly_df,
        list(measures),
    )
    return daily_df.dropna(how="all", subset=list(measures)).select(
        *PAGE_DAY_KEYS, *measures
    )


def daily_views(fact: DataFrame, by_page: bool = False) -> DataFrame:
    """Return each page's *daily value*, ``views``: its maximum total for the day. Days without a total are omitted."""
    return aggregate_page_days(
        fact.filter(F.isnotnull("all_access_views")), by_page, views=max_measure()
    )


def pack_weekly_views(fact: DataFrame) -> DataFrame:
    """Return daily views packed into one row per page and week."""
    return _pack_page_weeks(
        fact.filter(F.isnotnull("all_access_views")), views=max_measure()
    )
