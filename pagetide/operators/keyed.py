"""Key-based set operations that emulate DELETE, UPDATE and MERGE."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the ``split_by_key_bitmap`` bitmap, regardless of the key count.
BITMAP_WORDS = 2**19


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``df`` against ``keys`` on all columns of ``keys``. Null keys never match."""
    return df.join(keys, keys.columns, "left_anti").select(df.columns)


def split_by_key_bitmap(
    df: DataFrame, keys: DataFrame, on: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against ``keys``, without shuffling it.

    Only a bitmap of the key hashes is broadcast, so possible matches still need an exact join. The ``on``
    expressions must have the same types on both sides.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), BITMAP_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("bitmap_word")).agg(
        F.bit_or(bit_mask).alias("bitmap_bits")
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col("bitmap_word"), "left")
    might_match = F.coalesce("bitmap_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(might_match).select(df.columns), joined.filter(
        ~might_match
    ).select(df.columns)


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum tuple of ``order_cols`` (nulls lowest) for each key, plus any ``extra_aggs``.

    Uses an aggregate instead of a window so that hot keys are reduced map-side before the shuffle.
    """
    aggregated = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols)).alias("winner"), *extra_aggs
    )
    return aggregated.select(*keys, "winner.*", *aggregated.columns[len(keys) + 1 :])


def remap_ids(df: DataFrame, id_col: str, id_mapping: DataFrame) -> DataFrame:
    """Remap ``id_col`` from ``old_id`` to ``new_id`` using ``id_mapping``. Unmapped values are unchanged."""
    id_mapping = id_mapping.select(
        F.col("old_id").alias(id_col), F.col("new_id").alias("moved_to")
    )
    return (
        df.join(id_mapping, id_col, "left")
        .withColumn(id_col, F.coalesce("moved_to", id_col))
        .select(df.columns)
    )
