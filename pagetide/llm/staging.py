"""Staging tables for multi-step operators, kept on shared storage only as long as they are needed."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from pagetide.session import temporary_settings
from pagetide.sources.scratch import materialized

Stage = Callable[[DataFrame], DataFrame]


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame to shared storage. Its results are valid until the context exits.

    Upstream shuffle files are never read again once a table is written, so eager shuffle file cleanup is enabled.
    """
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with temporary_settings(spark, settings), ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))
