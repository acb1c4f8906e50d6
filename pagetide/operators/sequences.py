"""Lookahead operations on ordered histories that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.sources.scratch import materialize

CHANGES_PER_BLOCK = 4096


def with_next_position(
    df: DataFrame, keys: Sequence[str], position_col: str, block: Column, target: Column
) -> DataFrame:
    """Add ``next``: the smallest later position among rows with the same key where ``target`` is true.

    To handle skew, each key's history is partitioned by ``block``, which must be non-decreasing in ``position_col``.
    Each row searches its own block first, then falls back to a summary with one row per block.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    marked_df = df.withColumns(
        {"block": block, "target": F.when(target, F.col(position_col))}
    )
    row_window = Window.partitionBy(*keys, "block").orderBy(
        F.desc(position_col), F.asc_nulls_first("target")
    )
    block_window = Window.partitionBy(*keys).orderBy(F.desc("block"))
    blocks_df = marked_df.groupBy(*keys, "block").agg(F.min("target").alias("first"))
    blocks_df = blocks_df.select(
        *keys,
        "block",
        F.min("first").over(block_window.rowsBetween(*preceding_frame)).alias("beyond"),
    )
    return (
        marked_df.withColumn(
            "nearby", F.min("target").over(row_window.rowsBetween(*preceding_frame))
        )
        .join(blocks_df, [*keys, "block"])
        .select(*df.columns, F.coalesce("nearby", "beyond").alias("next"))
    )


def resolve_id_chains(id_changes_df: DataFrame) -> DataFrame:
    """Resolve each ``old_id`` to its final ``new_id`` and count the ``hops``, applying changes in ``change_id`` order.

    Each change links to the first later change of its ``new_id``. Pointer jumping doubles the lookahead on every
    iteration, so the number of joins is logarithmic in the longest chain. Chains always terminate, even those that
    return to their starting ID, because ``change_id`` strictly increases along them.
    """
    endpoints = F.array(
        F.struct(F.col("old_id").alias("id"), F.lit(True).alias("leaves")),
        F.struct(F.col("new_id").alias("id"), F.lit(False).alias("leaves")),
    )
    endpoints_df = id_changes_df.select(
        "change_id", "old_id", "new_id", F.inline(endpoints)
    )
    block = F.floor(F.col("change_id") / CHANGES_PER_BLOCK)
    successors_df = with_next_position(
        endpoints_df, ["id"], "change_id", block, F.col("leaves")
    ).filter(~F.col("leaves"))
    chains_df = materialize(
        successors_df.select(
            "change_id", "old_id", "new_id", F.lit(1).alias("hops"), "next"
        )
    )
    while not (unresolved_df := chains_df.filter(F.isnotnull("next"))).isEmpty():
        lookup_df = chains_df.select(
            F.col("change_id").alias("next"),
            F.struct("new_id", "hops", "next").alias("onward"),
        )
        extended_df = unresolved_df.join(lookup_df, "next").select(
            "change_id",
            "old_id",
            "onward.new_id",
            (F.col("hops") + F.col("onward.hops")).alias("hops"),
            "onward.next",
        )
        chains_df = materialize(
            chains_df.filter(F.isnull("next")).unionByName(extended_df)
        )
    earliest_chain = F.min_by(F.struct("new_id", "hops"), "change_id").alias("end")
    return chains_df.groupBy("old_id").agg(earliest_chain).select("old_id", "end.*")
