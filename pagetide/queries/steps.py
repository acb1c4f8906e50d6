"""Individual job steps as read-only queries, for previewing a run or debugging an unexpected result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.analytics.correlation_report import (
    REPORT_END,
    REPORT_START,
    validate_requests,
    request_sums,
)
from pagetide.functions import numbers
from pagetide.functions.dates import (
    LONG_UNITS,
    SHORT_UNITS,
    explode_periods,
    in_date_range,
)
from pagetide.operators import dimensions, keyed, responses
from pagetide.operators.events import daily_summary, dated_events
from pagetide.operators.landings import (
    with_view_date,
    get_latest_landings,
    winning_days,
)
from pagetide.operators.ranking import with_ranks
from pagetide.plans.marts import MART_START
from pagetide.schemas import VIEW_COUNTS, PAGE_KEYS, SLICE_KEYS
from pagetide.sources.dataset import Dataset
from pagetide.sources.scratch import materialize


def parse_items_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's parse result: its error, or its item count and timestamp range."""
    parsed_df = responses.parse_responses(Dataset(spark, data_dir).responses())
    return parsed_df.select(
        "response_id",
        "problem",
        F.array_size("items").alias("item_count"),
        F.array_min("items.ts").alias("first_ts"),
        F.array_max("items.ts").alias("last_ts"),
    ).distinct()


def align_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows an ingest would write, with each slice's three channels as separate columns."""
    valid_df = responses.filter_valid_responses(
        responses.parse_responses(Dataset(spark, data_dir).responses())
    )
    return responses.align_channels(
        responses.explode_channel_items(responses.get_latest_responses(valid_df))
    )


def total_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sum of the three channels to each fact row, for comparison with the stored total."""
    return (
        Dataset(spark, data_dir)
        .table("fact_views")
        .withColumn("channel_total", numbers.total_views())
    )


def conform_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows an append load would add, before project and article are resolved to a page ID."""
    return with_view_date(
        get_latest_landings(Dataset(spark, data_dir).table("raw_views"))
    ).select(*SLICE_KEYS, "view_date", *VIEW_COUNTS)


def attach_page_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a merge load would write, with ``page_id`` (null for pages not yet registered)."""
    dataset = Dataset(spark, data_dir)
    daily_df = dimensions.attach_page_id(
        winning_days(dataset.table("raw_views")), dataset.star().directory
    )
    return daily_df.select(*PAGE_KEYS, "view_date", "page_id", *VIEW_COUNTS)


def resolve_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join project and article names to the fact rows, dropping rows without a project name."""
    star = Dataset(spark, data_dir).star()
    return dimensions.attach_fact_names(
        star.fact, materialize(star.directory.dropna(subset="project")), "inner"
    )


def filter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored time series for the tracked pages."""
    dataset = Dataset(spark, data_dir)
    star = dataset.star()
    tracked_df = materialize(
        star.directory.join(
            dimensions.distinct_pages(dataset.table("tracked_pages")), PAGE_KEYS
        )
    )
    return dimensions.attach_fact_names(star.fact, tracked_df, "inner")


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = REPORT_START,
    last: date = REPORT_END,
) -> DataFrame:
    """Return the fact rows in the date range, which defaults to the standard report's range."""
    return (
        Dataset(spark, data_dir)
        .table("fact_views")
        .filter(in_date_range("view_date", first, last))
    )


def truncate_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact table's distinct days and rows per period at each calendar grain."""
    daily_counts_df = (
        Dataset(spark, data_dir)
        .table("fact_views")
        .dropna(subset="view_date")
        .groupBy("view_date")
        .count()
    )
    periods_df = daily_counts_df.select(
        explode_periods("view_date", "day", *SHORT_UNITS, *LONG_UNITS), "count"
    )
    return periods_df.groupBy("grain", "period").agg(
        F.count("*").alias("days"), F.sum("count").alias("row_count")
    )


def bucket_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subperiod sums to correlate for each report request, using its units and date range."""
    dataset = Dataset(spark, data_dir)
    star = dataset.star()
    sums_df = request_sums(
        star.fact, validate_requests(dataset.table("report_requests"), star.directory)
    )
    return sums_df.withColumns(
        {name: F.col(name).cast("bigint") for name in ("views_a", "views_b")}
    )


def rank_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the subperiod sums within each report request and period."""
    return with_ranks(bucket_sums(spark, data_dir), ["request_id", "period"]).drop(
        "views_a", "views_b"
    )


def filter_day(
    spark: SparkSession,
    data_dir: str,
    first: date = MART_START,
    last: date | None = None,
) -> DataFrame:
    """Return the events a mart refresh would read."""
    events_df = dated_events(Dataset(spark, data_dir).table("quake_events"))
    return events_df.filter(in_date_range("event_date", first, last)).select(
        "event_id", "event_date", "magnitude"
    )


def daily_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a refresh would stage for the count mart."""
    return daily_summary(filter_day(spark, data_dir)).select(
        "event_date", "event_count"
    )


def daily_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a refresh would stage for the average magnitude mart."""
    return daily_summary(filter_day(spark, data_dir)).select("event_date", "avg_mag")


def drop_matching_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing count mart rows that a refresh would not replace."""
    refreshed_keys_df = daily_count(spark, data_dir).select("event_date")
    return keyed.anti_join_keys(
        Dataset(spark, data_dir).table("count_mart"), refreshed_keys_df
    )
