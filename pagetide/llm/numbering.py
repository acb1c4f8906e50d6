"""Consecutive row numbers within a few very large groups, without shuffling a whole group to one task.

Each group is split into salt buckets by a hash. Rows are numbered within their bucket and then offset by the total
size of the preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm.columns import unique_column_name

# Total salt buckets across all groups. This caps the broadcast row count, unless there are more groups than this.
SALT_BUCKETS = 2**16


def salt_bucket(n_groups: int, *keys: Column | str) -> Column:
    return F.pmod(
        F.xxhash64(F.lit("lane"), *keys), F.lit(max(1, SALT_BUCKETS // n_groups))
    )


def number_rows(
    df: DataFrame,
    output_col: str,
    group_col: str,
    salt: Column,
    order_by: Sequence[Column | str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, a 0-based row number within each non-null group, ordered by ``salt`` and then ``order_by``.

    Pass precomputed (group, salt, row count) rows as ``sizes`` to avoid an extra pass over ``df``.
    """
    if sizes is None:
        sizes = (
            df.select(group_col, salt)
            .toDF("group", "lane")
            .groupBy("group", "lane")
            .count()
        )
    join_key = unique_column_name(df, "cell")
    offset_col = unique_column_name(df, "before")
    running_window = Window.partitionBy("group").orderBy("lane")
    offsets = sizes.toDF("group", "lane", "size").select(
        F.struct("group", "lane").alias(join_key),
        (F.sum("size").over(running_window) - F.col("size")).alias(offset_col),
    )
    return (
        df.withColumn(
            join_key, F.struct(F.col(group_col).alias("group"), salt.alias("lane"))
        )
        .join(F.broadcast(offsets), join_key, "left")
        .withColumn(
            output_col,
            F.col(offset_col)
            + F.row_number().over(Window.partitionBy(join_key).orderBy(*order_by))
            - 1,
        )
        .drop(join_key, offset_col)
    )
