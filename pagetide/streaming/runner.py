"""Helpers for running streaming queries that merge micro-batches into warehouse tables.

Spark can replay the last batch after a restart, so every handler must be idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagetide.sources.scratch import materialized
from pagetide.sources.warehouse import Warehouse


def create_checkpointed_writer(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    trigger_interval: str | None,
) -> DataStreamWriter:
    """Create a writer that triggers every ``trigger_interval``, or processes available data and stops if unset.

    The checkpoint is stored in the warehouse because it must have the same lifetime as the tables it tracks.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/checkpoints/{checkpoint_name}"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame], None],
    trigger_interval: str | None,
    preprocess: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Start a query that passes ``preprocess(batch_df)`` to ``handler``, materialized to avoid recomputation."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with materialized(preprocess(batch_df), warehouse.spark) as prepared_df:
            handler(prepared_df)

    return (
        create_checkpointed_writer(
            warehouse, checkpoint_name, stream_df, trigger_interval
        )
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for a group of streaming queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
