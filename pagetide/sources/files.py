"""File system utilities for the jobs, using whichever Hadoop file system Spark is configured for."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    # By default Spark ignores files a week older than the newest one, but late data must always be processed.
    "maxFileAge": "36500d",
}
# Split a large backlog into micro-batches of this size, so that an interruption does not lose all progress.
BYTES_PER_BATCH = 256 * 2**30


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(hadoop_path))


def count(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths under ``folder`` that match the glob pattern."""
    fs, glob_path = _get_filesystem_and_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    return len(fs.globStatus(glob_path))


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream with the given DDL ``schema``."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return (
        spark.readStream.schema(schema)
        .options(**STREAM_OPTIONS, **limit, **options)
        .parquet(path)
    )


class ManagedFolder:
    """A randomly named folder owned by this run. These are the only paths ever deleted from storage."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the folder if needed and mark it for deletion when the application exits."""
        if not self._system.exists(self._location):
            self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
