"""Query plan tuning helpers for expensive per-row work. None of them affects results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a scan, it is based on file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark estimates size from Parquet files, where runs of keys compress to almost nothing."""
    return df.hint("merge")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator, which stops the optimizer from inlining its expression into every filter."""
    return df.withColumn(name, F.explode(F.array(value)))


def repartition_small_scan(scan_df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits to use them. Large scans are left unchanged.

    Splits are based on compressed size, which is a poor estimate of the cost of processing highly compressed JSON.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores, partition_key)
        if 2 * estimate_size_bytes(scan_df) <= num_cores * MIN_SPLIT_BYTES
        else scan_df
    )
