"""Read-only data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import quality
from pagetide.operators.keyed import union_all
from pagetide.operators.responses import parse_responses
from pagetide.schemas import PAGE_KEYS, PAGE_DAY_KEYS
from pagetide.sources.dataset import Dataset

PRIMARY_KEYS = {
    "fact_views": PAGE_DAY_KEYS,
    "count_mart": ["event_date"],
    "avg_mart": ["event_date"],
}
UNIQUE_KEYS = {"tracked_pages": PAGE_KEYS}


def response_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by error type for each project, month and channel."""
    return quality.response_quality(
        parse_responses(Dataset(spark, data_dir).responses())
    )


def channel_alignment_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the views dropped from each slice's totals because a channel has no data for that day."""
    return quality.channel_alignment_loss(
        parse_responses(Dataset(spark, data_dir).responses())
    )


def restated_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that a rerun added, removed or changed compared with the slice's previous landing."""
    return quality.restated_views(Dataset(spark, data_dir).table("raw_views"))


def reconcile_raw_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each raw slice with the fact table by day to find missing or stale rows."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile_raw_to_fact(dataset.table("raw_views"), dataset.star())


def fact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fact table by month for null keys, null or incorrect totals, and duplicate or conflicting rows."""
    return quality.fact_quality(Dataset(spark, data_dir).table("fact_views"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges in each page's history, which need to be refetched."""
    return quality.series_gaps(Dataset(spark, data_dir).table("fact_views"))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary and unique key violations in the fact table, marts and tracked pages."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        quality.key_violation_report(
            table_name,
            dataset.table(table_name),
            keys,
            primary=table_name in PRIMARY_KEYS,
        )
        for table_name, keys in (PRIMARY_KEYS | UNIQUE_KEYS).items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned rows: pages that reference a missing project and fact rows that reference a missing page."""
    return quality.orphan_report(Dataset(spark, data_dir).star())
