"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators.dimensions import attach_names
from pagetide.plans.marts import read_marts
from pagetide.queries.trial import STAR_TABLES, create_temp_warehouse
from pagetide.schemas import VIEW_COUNTS, SLICE_KEYS
from pagetide.sources.dataset import Dataset
from pagetide.sources.warehouse import Warehouse
from pagetide.streaming import events, pageviews
from pagetide.streaming.runner import await_all


def stream_ingest_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each slice once all three channel responses have arrived, then return the raw layer."""
    warehouse = Warehouse.temporary(spark)
    pageviews.start_response_stream(
        warehouse, Dataset(spark, data_dir).stream("api_responses")
    ).awaitTermination()
    return warehouse.raw.read().select(*SLICE_KEYS, "ts", *VIEW_COUNTS)


def incremental_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw layer into the fact table and return the upserted rows with project and article names."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(dataset, *STAR_TABLES)
    pageviews.start_fact_merge_stream(
        warehouse, dataset.stream("raw_views")
    ).awaitTermination()
    upserted_df = (
        warehouse.fact.read()
        .filter("landed_at IS NOT NULL")
        .select("view_date", "page_id", *VIEW_COUNTS)
    )
    return attach_names(upserted_df, warehouse.directory())


def stream_correlation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested pair's monthly correlations of daily views, refreshed as slices arrive."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    pageviews.start_correlation_stream(
        warehouse, dataset.stream("raw_views"), dataset.table("report_requests")
    ).awaitTermination()
    return warehouse.table(pageviews.MONTHLY_CORRELATIONS).read()


def stream_slice_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run log and return the monthly counts of waiting, ready and loaded slices."""
    warehouse = Warehouse.temporary(spark)
    pageviews.start_run_log_stream(
        warehouse, Dataset(spark, data_dir).stream("slice_runs")
    ).awaitTermination()
    return warehouse.table(pageviews.PROGRESS_BOARD).read()


def stream_daily_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event feed, including late-arriving events, and return both daily marts."""
    warehouse = Warehouse.temporary(spark)
    await_all(
        events.start_event_streams(
            warehouse, Dataset(spark, data_dir).stream("quake_events")
        )
    )
    return read_marts(warehouse)


def stream_revised_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart built from only the latest version of each earthquake event."""
    warehouse = Warehouse.temporary(spark)
    events_df = Dataset(spark, data_dir).stream("quake_events")
    events.start_revision_stream(
        warehouse, events_df, state_partitions=spark.sparkContext.defaultParallelism
    ).awaitTermination()
    return warehouse.table(events.REVISED_MART).read()
