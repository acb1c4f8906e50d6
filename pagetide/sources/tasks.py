"""Limit task size for sorts and aggregations over highly compressed tables. This tuning never affects results.

A daily view record takes about six bytes in Parquet and over a hundred in a sort or hash table, so a default Spark
input split expands to gigabytes. Likewise, with a fixed number of shuffle partitions, each one grows with the input.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.session import temporary_settings
from pagetide.sources import files
from pagetide.sources.scratch import materialize, materialized

SPLIT_BYTES = 8 * 2**20
SPLIT_ROWS = 2**21
PARTITIONS_PER_SPLIT = 4


def _file_sizes(df: DataFrame) -> Iterator[int]:
    return (files.size(df.sparkSession, unquote(path)) for path in df.inputFiles())


def get_input_bytes(df: DataFrame) -> int:
    """Return the total input file size of ``df``. Planner estimates are unreliable for joins and partitioned tables."""
    return sum(_file_sizes(df))


def _partitions(spark: SparkSession, input_bytes: int) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        PARTITIONS_PER_SPLIT * count_splits(input_bytes),
    )


def limit_task_size(
    spark: SparkSession, input_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily configure Spark to scale task count, not task size, with the input. No-op for a single split."""
    if input_bytes <= SPLIT_BYTES:
        return nullcontext()
    settings = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // 64,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * SPLIT_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": _partitions(
            spark, input_bytes
        ),
    }
    return temporary_settings(
        spark, {name: str(value) for name, value in settings.items()}
    )


def count_splits(input_bytes: int) -> int:
    return -(-input_bytes // SPLIT_BYTES)


def _has_oversized_split(scan: DataFrame) -> bool:
    """Check for splits over ``SPLIT_ROWS``. Skip counting if every file, and so every row group, fits in a split."""
    if all(size <= SPLIT_BYTES for size in _file_sizes(scan)):
        return False
    row_counts_df = scan.groupBy(F.spark_partition_id()).count()
    return not row_counts_df.filter(F.col("count") > SPLIT_ROWS).isEmpty()


@contextmanager
def short_splits(scan: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows of ``scan`` in bounded splits, regardless of row group size. Use inside ``limit_task_size``.

    A single task reads a whole Parquet row group, which may hold tens of millions of rows. If a task would exceed
    ``SPLIT_ROWS``, the data is rewritten to temporary files of at most that many rows, and each task reads one file.
    The result is valid only inside the block.
    """
    if not _has_oversized_split(scan):
        yield scan
        return
    settings = {
        "spark.sql.files.maxRecordsPerFile": str(SPLIT_ROWS),
        "spark.sql.files.openCostInBytes": str(SPLIT_BYTES),
    }
    with temporary_settings(scan.sparkSession, settings), materialized(
        scan
    ) as split_df:
        yield split_df


def run_with_small_splits(
    scan: DataFrame, job: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``job(scan)``. If its input exceeds one split, materialize it with bounded task and split sizes."""
    result_df = job(scan)
    input_bytes = get_input_bytes(result_df)
    if count_splits(input_bytes) <= 1:
        return result_df
    with limit_task_size(scan.sparkSession, input_bytes), short_splits(
        scan
    ) as split_df:
        return materialize(job(split_df))


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key``, scaling the partition count with the input size."""
    input_bytes = get_input_bytes(df)
    if count_splits(input_bytes) <= 1:
        return df.repartition(key)
    return df.repartition(_partitions(df.sparkSession, input_bytes), key)
