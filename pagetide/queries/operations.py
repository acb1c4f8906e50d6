"""Operational monitoring reports for the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.analytics import operations
from pagetide.operators.events import daily_summary, dated_events
from pagetide.operators.keyed import union_all
from pagetide.operators.worklists import build_requests
from pagetide.plans.marts import MART_VALUE_COLUMNS
from pagetide.schemas import PAGE_KEYS
from pagetide.sources.dataset import Dataset
from pagetide.sources.scratch import materialize


def gap_refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the view service requests needed to backfill gaps in the fact table."""
    return build_requests(operations.backfill_slices(Dataset(spark, data_dir).star()))


def page_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tracked page as current, behind, never loaded or unregistered."""
    dataset = Dataset(spark, data_dir)
    return operations.page_freshness(dataset.table("tracked_pages"), dataset.star())


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's slice load latency, measured from month end, and failed attempt count."""
    return operations.load_latency(Dataset(spark, data_dir).table("slice_runs"))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which either stored mart does not match the event feed."""
    dataset = Dataset(spark, data_dir)
    recomputed = materialize(daily_summary(dated_events(dataset.table("quake_events"))))
    discrepancies = {
        mart.name: operations.mart_discrepancies(
            dataset.table(mart.name), recomputed, MART_VALUE_COLUMNS[mart]
        )
        for mart in MART_VALUE_COLUMNS
    }
    return union_all(
        df.select(F.lit(mart_name).alias("mart"), "*")
        for mart_name, df in discrepancies.items()
    )


def lookalike_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracked or registered pages whose names differ only in case, spacing or Unicode normalization form."""
    dataset = Dataset(spark, data_dir)
    page_names = union_all(
        df.select(*PAGE_KEYS)
        for df in (dataset.table("tracked_pages"), dataset.star().directory)
    )
    return operations.find_name_variants(page_names)
