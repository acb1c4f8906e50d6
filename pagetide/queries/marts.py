"""Queries for the earthquake feed, its two daily marts and related reports."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.analytics import event_reports
from pagetide.plans import marts
from pagetide.plans.marts import MART_START
from pagetide.queries.trial import create_temp_warehouse
from pagetide.sources.dataset import Dataset
from pagetide.sources.warehouse import AVG_MART, COUNT_MART, Warehouse

LAST_MART_RUN = datetime(2026, 1, 16, 2)
# Each run is a (date to refresh, arrival time cutoff) pair.
DAILY_RUNS = ((date(2026, 1, 14), datetime(2026, 1, 15, 2)), (date(2026, 1, 15), None))


def load_quake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a typed table, flagging unparseable timestamps and magnitudes."""
    return marts.load_events(
        Warehouse.temporary(spark), Dataset(spark, data_dir).table("quake_events")
    )


def refresh_count_mart(
    spark: SparkSession,
    data_dir: str,
    first: date = MART_START,
    last: date | None = None,
) -> DataFrame:
    """Recompute a date range and return the daily event count mart."""
    dataset = Dataset(spark, data_dir)
    return marts.refresh_mart(
        create_temp_warehouse(dataset, "count_mart"),
        COUNT_MART,
        dataset.table("quake_events"),
        first,
        last,
    )


def refresh_avg_mart(
    spark: SparkSession,
    data_dir: str,
    first: date = MART_START,
    last: date | None = None,
) -> DataFrame:
    """Recompute a date range and return the daily average magnitude mart."""
    dataset = Dataset(spark, data_dir)
    return marts.refresh_mart(
        create_temp_warehouse(dataset, "avg_mart"),
        AVG_MART,
        dataset.table("quake_events"),
        first,
        last,
    )


def rebuild_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both marts from the full feed."""
    return marts.rebuild_marts(
        Warehouse.temporary(spark), Dataset(spark, data_dir).table("quake_events")
    )


def catch_up_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each mart's missing days whose upstream monthly load is complete, and return the added rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(dataset, "count_mart", "avg_mart")
    return marts.catch_up_marts(
        warehouse, dataset.table("quake_events"), dataset.table("slice_runs")
    )


def late_event_refresh(
    spark: SparkSession, data_dir: str, last_run: datetime = LAST_MART_RUN
) -> DataFrame:
    """Refresh both marts for days with events loaded after the last run, and return those days."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(dataset, "count_mart", "avg_mart")
    return marts.refresh_late_events(warehouse, dataset.table("quake_events"), last_run)


def daily_event_run(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[tuple[date, datetime | None]] = DAILY_RUNS,
) -> DataFrame:
    """Load new events and refresh one day per run, then return both marts with each date's stored event count."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(dataset, "count_mart", "avg_mart")
    for refresh_date, cutoff in runs:
        marts.run_daily_refresh(
            warehouse, dataset.table("quake_events"), refresh_date, cutoff
        )
    event_counts = (
        warehouse.table(marts.EVENTS)
        .read()
        .groupBy("event_date")
        .agg(F.count("*").alias("stored_events"))
    )
    mart_rows = marts.read_unpivoted_marts(warehouse)
    return (
        mart_rows.join(event_counts, "event_date", "left")
        .fillna({"stored_events": 0})
        .select(*mart_rows.columns, "stored_events")
    )


def mart_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's aggregates as of the scheduled run with the values including late-arriving events."""
    return event_reports.mart_drift(Dataset(spark, data_dir).table("quake_events"))


def quake_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts and magnitudes by week, month and quarter."""
    return event_reports.period_rollup(Dataset(spark, data_dir).table("quake_events"))


def approx_magnitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each day's magnitudes."""
    return event_reports.magnitude_quantiles(
        Dataset(spark, data_dir).table("quake_events")
    )
