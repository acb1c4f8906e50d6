"""SparkSession configuration for the jobs."""

import sys
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this cap, file listing launches one task per table partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Jobs run many short actions. These three settings reduce the per-action overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("pagetide").config(
        map=SPARK_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings within the block. A stream started inside it keeps its own copy of them.

    The block holds a lock shared across threads, so await such a stream only after exiting the block.
    """
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
