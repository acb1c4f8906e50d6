"""Queries that plan and run ingestion, from tracked pages through API responses to the raw layer."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.dates import timestamp_literal
from pagetide.operators import worklists
from pagetide.operators.responses import parse_responses
from pagetide.plans import ingest
from pagetide.schemas import VIEW_COUNTS, PAGE_KEYS, SLICE_KEYS
from pagetide.sources.dataset import Dataset
from pagetide.sources.view_service import RecordedService
from pagetide.sources.warehouse import Warehouse

RUN_DATE = date(2026, 7, 15)
RUN_INTERVAL = (date(2026, 6, 1), date(2026, 7, 1))
SECOND_PUBLICATION = datetime(2026, 4, 2)
OBJECT_PREFIX = "raw/metrics.example.org/"


def backfill_slices(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, grain: str = "month"
) -> DataFrame:
    """Return a backfill slice for every completed interval since each tracked page's start date."""
    return worklists.build_backfill_slices(
        Dataset(spark, data_dir).table("tracked_pages"), run_date, grain
    )


def build_requests(
    spark: SparkSession, data_dir: str, interval: tuple[date, date] = RUN_INTERVAL
) -> DataFrame:
    """Build the view service URL for each page and channel in one run."""
    slices = worklists.build_interval_slices(
        Dataset(spark, data_dir).table("tracked_pages"), *interval
    )
    return worklists.build_requests(slices).select(*PAGE_KEYS, "channel", "url")


def fetch_pageviews(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill from the recorded service and return each answered request's attempt count and whether it succeeded."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    service = RecordedService(dataset.table("service_answers"))
    ingest.fetch_missing_responses(
        warehouse, dataset.table("tracked_pages"), run_date, service
    )
    by_request = (
        warehouse.table(ingest.RESPONSES)
        .read()
        .groupBy(*SLICE_KEYS, "interval_end", "channel")
    )
    return by_request.agg(
        F.count("*").alias("attempts"), F.bool_or(F.isnull("problem")).alias("answered")
    )


def requests_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that have no valid response yet, with their next retry time."""
    return worklists.get_requests_to_retry(
        parse_responses(Dataset(spark, data_dir).responses())
    )


def pending_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfinished slices from the run log, with their next job and whether retries are exhausted."""
    return worklists.get_pending_slices(Dataset(spark, data_dir).table("slice_runs"))


def json_envelope_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid response documents, including superseded ones, into typed daily items."""
    return ingest.parse_documents(
        Warehouse.temporary(spark), Dataset(spark, data_dir).responses()
    )


def ingest_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses and return the raw layer, with the three channels aligned by day and totalled."""
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_responses(warehouse, Dataset(spark, data_dir).responses())
    return warehouse.raw.read().select(*SLICE_KEYS, "ts", *VIEW_COUNTS)


def raw_slice_overwrite(
    spark: SparkSession, data_dir: str, second_run: datetime = SECOND_PUBLICATION
) -> DataFrame:
    """Publish the landings in two runs and return the raw layer. The second run overwrites only its own slices."""
    warehouse = Warehouse.temporary(spark)
    raw_views = Dataset(spark, data_dir).table("raw_views")
    in_first_run = F.col("landed_at") < timestamp_literal(second_run)
    ingest.publish_landings(warehouse, raw_views.filter(in_first_run))
    ingest.publish_landings(warehouse, raw_views.filter(~in_first_run))
    return ingest.read_slices(warehouse, raw_views.select(*SLICE_KEYS).distinct())


def import_raw_objects(
    spark: SparkSession, data_dir: str, prefix: str = OBJECT_PREFIX
) -> DataFrame:
    """Import one source's objects from a legacy raw bucket and return the raw layer."""
    warehouse = Warehouse.temporary(spark)
    ingest.import_raw_objects(
        warehouse, Dataset(spark, data_dir).table("raw_objects"), prefix
    )
    return warehouse.raw.read()
