"""Materialize intermediate results to shared storage, so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pagetide.sources.files import ManagedFolder


@cache
def _local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="pagetide-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_temp_folder()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the application exits, and return its path."""
    folder = ManagedFolder(spark, get_scratch_root(spark), label)
    folder.remove_at_exit()
    return folder.path


def _write_and_read(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back. The files are deleted when the application exits.

    This truncates lineage and isolates the result from later changes to its sources. Unlike a checkpoint, it also
    gives the planner accurate size statistics, so the result is broadcast if and only if it is small.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, get_scratch_root(spark), "rows")
    try:
        return _write_and_read(rows, folder.path, spark)
    finally:
        folder.remove_at_exit()


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on leaving the block. ``spark`` is the session that reads them."""
    spark = spark or rows.sparkSession
    folder = ManagedFolder(spark, get_scratch_root(spark), "rows")
    try:
        yield _write_and_read(rows, folder.path, spark)
    finally:
        folder.remove()
