"""Correlation report: the rank correlation between two pages' views in each period.

The report reads the fact table without deduplication. It behaves as a many-to-many join on date, so a day loaded
twice for both pages is counted four times. Tied sums share their minimum rank and nulls rank last. See
``pair_studies`` for variants that deduplicate first.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import normalise_unit, parse_date_bound, in_date_range
from pagetide.functions.statistics import pearson_of_ranks
from pagetide.operators.dimensions import StarSchema
from pagetide.operators.pairing import PagePairs, resolve_pages
from pagetide.operators.ranking import (
    sum_by_subperiod,
    compute_rank_correlation,
    rank_within_group,
    with_ranks,
)
from pagetide.operators.series import Measure, max_measure
from pagetide.schemas import PAIR_NAME_KEYS, PAIR_ID_KEYS

# Default report date range, inclusive at both ends.
REPORT_START = date(2020, 1, 1)
REPORT_END = date(2026, 1, 1)

ERROR_VERDICTS = ("bad_unit", "bad_bound")


def joined_daily_totals(
    pairs: PagePairs, fact: DataFrame, **extra_measures: Measure
) -> DataFrame:
    """Return each side's total per pair and shared day, as a many-to-many join of their rows would produce it.

    Avoids the join fan-out by multiplying each side's sum by the other side's row count. Uses decimals because
    the product can overflow 64 bits for heavily duplicated pages.
    """
    daily = pairs.days(
        fact,
        copies=(F.sum, F.lit(1)),
        total=(F.sum, F.col("all_access_views")),
        **extra_measures
    )
    return daily.withColumns(
        {
            "views_a": F.col("total_a").cast("decimal(19, 0)") * F.col("copies_b"),
            "views_b": F.col("total_b").cast("decimal(19, 0)") * F.col("copies_a"),
        }
    )


def spearman_by_period(
    star: StarSchema,
    name_pairs: DataFrame,
    subperiod: str = "week",
    period: str = "quarter",
    first: date | None = REPORT_START,
    last: date | None = REPORT_END,
) -> DataFrame:
    """Compute the rank correlation of subperiod totals for each distinct name pair and period.

    Unknown names produce no rows. Each pair's rows are contiguous and sorted by ascending period.
    """
    pairs = PagePairs.requested(name_pairs, star.directory)
    daily_totals = joined_daily_totals(
        pairs, star.fact.filter(in_date_range("view_date", first, last))
    )
    report = compute_rank_correlation(
        sum_by_subperiod(daily_totals, PAIR_ID_KEYS, subperiod, period),
        [*PAIR_ID_KEYS, "period"],
    )
    report_with_names = report.join(pairs.rows, PAIR_ID_KEYS).sortWithinPartitions(
        *PAIR_ID_KEYS, "period"
    )
    return report_with_names.select(*PAIR_NAME_KEYS, "period", "spearman_correlation")


def paired_bucket_ranks(
    star: StarSchema,
    name_pairs: DataFrame,
    subperiod: str = "week",
    period: str = "quarter",
    first: date | None = REPORT_START,
    last: date | None = REPORT_END,
) -> DataFrame:
    """Return the intermediate sums and ranks used by ``spearman_by_period``."""
    pairs = PagePairs.requested(name_pairs, star.directory)
    daily_totals = joined_daily_totals(
        pairs, star.fact.filter(in_date_range("view_date", first, last))
    )
    sums = sum_by_subperiod(
        daily_totals, PAIR_ID_KEYS, subperiod, period, F.count("*").alias("paired_days")
    ).select(
        *PAIR_ID_KEYS,
        "period",
        "subperiod",
        "paired_days",
        F.col("views_a").cast("bigint"),
        F.col("views_b").cast("bigint")
    )
    return with_ranks(sums, [*PAIR_ID_KEYS, "period"])


def duplicate_load_impact(star: StarSchema, name_pairs: DataFrame) -> DataFrame:
    """Compare quarterly correlations before and after deduplicating the fact table by page and day."""
    pairs = PagePairs.requested(name_pairs, star.directory)
    sums = sum_by_subperiod(
        joined_daily_totals(pairs, star.fact, clean=max_measure()),
        PAIR_ID_KEYS,
        "week",
        "quarter",
        F.sum("clean_a").alias("clean_a"),
        F.sum("clean_b").alias("clean_b"),
        F.sum(F.col("copies_a") * F.col("copies_b") - 1).alias("extra_combinations"),
    )
    group_keys = [*PAIR_ID_KEYS, "period"]
    ranks = {
        name: rank_within_group(group_keys, name)
        for name in ("views_a", "views_b", "clean_a", "clean_b")
    }
    return (
        sums.withColumns(ranks)
        .groupBy(*group_keys)
        .agg(
            F.sum("extra_combinations").alias("extra_combinations"),
            pearson_of_ranks("views_a", "views_b").alias("stored_correlation"),
            pearson_of_ranks("clean_a", "clean_b").alias("clean_correlation"),
        )
    )


def validate_requests(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Add parsed date bounds, page IDs and a validation ``verdict`` to each request.

    The first matching verdict applies: ``bad_unit``, ``bad_bound``, ``unknown_page``, ``empty_range``, then ``ok``.
    """
    bounds = {
        "start_date": parse_date_bound("start_text"),
        "end_date": parse_date_bound("end_text"),
    }
    verdict = (
        F.when(
            normalise_unit("subperiod_unit").isNull()
            | normalise_unit("period_unit").isNull(),
            "bad_unit",
        )
        .when(F.isnull("start_date") | F.isnull("end_date"), "bad_bound")
        .when(F.isnull("page_id_a") | F.isnull("page_id_b"), "unknown_page")
        .when(F.col("start_date") > F.col("end_date"), "empty_range")
        .otherwise("ok")
    )
    return (
        resolve_pages(requests, directory, "left")
        .withColumns(bounds)
        .withColumn("verdict", verdict)
    )


def request_sums(fact: DataFrame, checked: DataFrame) -> DataFrame:
    """Sum both pages' views by period and subperiod for all requests that passed ``validate_requests``, in one job."""
    unit_cols = [
        F.lower(name).alias(name) for name in ("subperiod_unit", "period_unit")
    ]
    valid_requests = checked.filter(F.col("verdict") == "ok").select(
        "request_id", *PAIR_ID_KEYS, "start_date", "end_date", *unit_cols
    )
    daily_totals = joined_daily_totals(PagePairs(valid_requests, ["request_id"]), fact)
    return sum_by_subperiod(
        daily_totals, ["request_id"], F.col("subperiod_unit"), F.col("period_unit")
    )


def answer_requests(fact: DataFrame, checked: DataFrame) -> DataFrame:
    """Compute each valid request's report using its own units and date bounds, with periods in ascending order."""
    group_keys = ["request_id", "period"]
    return compute_rank_correlation(
        request_sums(fact, checked), group_keys
    ).sortWithinPartitions(*group_keys)


def pair_series(fact: DataFrame, checked: DataFrame) -> DataFrame:
    """Return both pages' daily views within each checked request's date range. Period units are ignored."""
    requests = checked.select(
        "request_id", *PAIR_ID_KEYS, "start_date", "end_date"
    ).dropna()
    daily = PagePairs(requests, ["request_id"]).daily_views(fact)
    return daily.select("request_id", "view_date", "views_a", "views_b")
