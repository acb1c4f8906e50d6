"""Streaming updates to the daily earthquake marts. There is no watermark, so late data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.operators.events import daily_summary, dated_events, malformed_events
from pagetide.plans.marts import replace_days
from pagetide.session import temporary_settings
from pagetide.sources.table import TableSpec
from pagetide.sources.warehouse import Warehouse
from pagetide.streaming.runner import create_checkpointed_writer, for_each_batch

# Per-day state needs few partitions at any scale, because rows are partially aggregated before the shuffle.
DAILY_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}
# Per-event state grows with history, so it is stored on disk in RocksDB with changelog checkpointing.
EVENT_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

CURRENT_EVENTS = TableSpec(
    "stg",
    "current_events",
    "event_id bigint, event_date date, magnitude double",
    month_of="event_date",
    sorted_by=("event_date",),
    bucket_by=("event_date",),
)
REVISED_MART = TableSpec(
    "dm",
    "revised_mart",
    "event_date date, event_count bigint, avg_mag double",
    sorted_by=("event_date",),
)


def start_event_streams(
    warehouse: Warehouse, events_df: DataFrame, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Start one stream that updates both daily marts and one that quarantines malformed rows in ``streamed_events``."""
    replace_changed_days = partial(replace_days, warehouse, run_key="stream")
    daily_df = daily_summary(dated_events(events_df))
    with temporary_settings(warehouse.spark, DAILY_STATE_CONF):
        marts_query = for_each_batch(
            warehouse, "daily_marts", daily_df, replace_changed_days, trigger_interval
        )
    quarantine_writer = create_checkpointed_writer(
        warehouse, "unreadable_events", malformed_events(events_df), trigger_interval
    )
    return [
        marts_query,
        quarantine_writer.start(
            f"{warehouse.quarantine.folder}/streamed_events", format="parquet"
        ),
    ]


def start_revision_stream(
    warehouse: Warehouse,
    events_df: DataFrame,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``dm.revised_mart``, counting only the latest version of each event.

    The state tracks every date an event has had, so a revision identifies the dates to recompute without
    scanning the stored events for its previous version. ``state_partitions`` is fixed when the stream first
    starts, and defaults to the session's number of shuffle partitions.
    """
    events_table = warehouse.table(CURRENT_EVENTS)
    mart = warehouse.table(REVISED_MART)

    def upsert_revisions(batch_df: DataFrame) -> None:
        keys_df = batch_df.select("event_id", F.explode("days").alias("event_date"))
        events_table.replace_scope(keys_df, batch_df.select("event_id", "newest.*"))
        dates_df = keys_df.select("event_date").distinct()
        mart.replace_scope(
            dates_df,
            daily_summary(
                events_table.read_parts(events_table.parts_of(dates_df))
            ).join(dates_df, "event_date"),
        )

    version = F.struct("loaded_at", "event_date", "magnitude")
    latest_events_df = (
        dated_events(events_df)
        .filter(F.isnotnull("event_id"))
        .groupBy("event_id")
        .agg(F.max(version).alias("newest"), F.collect_set("event_date").alias("days"))
    )
    partition_conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with temporary_settings(warehouse.spark, EVENT_STATE_CONF | partition_conf):
        return for_each_batch(
            warehouse,
            "revised_mart",
            latest_events_df,
            upsert_revisions,
            trigger_interval,
        )
