"""Readers for archives of many small files: JSON documents, and a raw layer with one Parquet object per slice.

Both listing and reading run on the executors. Spark's built-in file sources would hold millions of entries on the
driver, and they silently skip empty files and any name that starts with a period or an underscore.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.schemas import VIEW_COUNTS, OBJECT_RECORDS_DDL
from pagetide.session import pickle_module_by_value

pickle_module_by_value(__name__)

OBJECT_SCHEMA = pa.schema(
    [("timestamp", pa.timestamp("us")), *[(name, pa.int64()) for name in VIEW_COUNTS]]
)
RECORDS_TYPE = pa.list_(pa.struct(zip(["ts", *VIEW_COUNTS], OBJECT_SCHEMA.types)))
FILES_PER_BATCH = 256


@dataclass(frozen=True)
class Archive:
    """A directory in a PyArrow file system. Construct ``store`` yourself if it needs an endpoint or credentials.

    Each directory is listed by one task. If a directory is too large for that, pass a *manifest* such as an object
    store inventory: a DataFrame whose ``path`` lists files or directories (trailing slash) relative to the root.
    """

    store: FileSystem
    root: str

    @classmethod
    def at(cls, location: str) -> "Archive":
        """Return the archive at a URI or absolute path, which must be accessible from every executor."""
        store, root = FileSystem.from_uri(location)
        return cls(store, root.rstrip("/"))

    def _expand(
        self, paths_df: DataFrame, read_fn: Callable[[str], pa.Table], schema: str
    ) -> DataFrame:
        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for paths in batched(batch["path"].to_pylist(), FILES_PER_BATCH):
                    yield from pa.concat_tables(
                        map(read_fn, paths)
                    ).combine_chunks().to_batches()

        num_partitions = paths_df.sparkSession.sparkContext.defaultParallelism
        return paths_df.repartition(num_partitions, "path").mapInArrow(
            read_partition, schema
        )

    def _contents(self, path: str, recursive: bool) -> pa.Table:
        if not path.endswith("/"):
            return pa.table({"path": [path]})
        file_infos = self.store.get_file_info(
            FileSelector(path[:-1], recursive=recursive)
        )
        return pa.table(
            {
                "path": pa.array(
                    [info.path + "/" * (not info.is_file) for info in file_infos],
                    pa.string(),
                )
            }
        )

    def files(
        self, spark: SparkSession, levels: int, manifest: DataFrame | None = None
    ) -> DataFrame:
        """List every file's ``path``, repartitioning at each of the top ``levels`` directory levels."""
        paths_df = manifest or spark.range(1).select(F.lit("").alias("path"))
        paths_df = paths_df.select(
            F.concat(F.lit(f"{self.root}/"), "path").alias("path")
        ).dropna()
        for level in range(1, levels + 1):
            paths_df = self._expand(
                paths_df,
                partial(self._contents, recursive=level == levels),
                "path string",
            )
        return paths_df.filter(~F.col("path").endswith("/"))

    def _read_document(self, path: str) -> pa.Table:
        with self.store.open_input_stream(path) as source:
            return pa.table(
                {"path": [path], "body": [source.read().decode(errors="replace")]}
            )

    def documents(
        self, spark: SparkSession, manifest: DataFrame | None = None
    ) -> DataFrame:
        """Read each file as one successful API response.

        A file named ``<number>.json`` uses that number as its ``response_id``; other files use a hash of their path.
        """
        documents_df = self._expand(
            self.files(spark, 2, manifest),
            self._read_document,
            "path string, body string",
        )
        filename_id = F.regexp_extract("path", r"/(-?[0-9]+)\.json\z", 1).try_cast(
            "bigint"
        )
        return documents_df.withColumns(
            {
                "response_id": F.coalesce(filename_id, F.xxhash64("path")),
                "http_status": F.lit(200),
            }
        )

    def _read_object(self, path: str) -> pa.Table:
        with self.store.open_input_file(path) as source:
            try:
                table = (
                    ParquetFile(source)
                    .read(use_threads=False)
                    .select(OBJECT_SCHEMA.names)
                    .cast(OBJECT_SCHEMA)
                )
                records = table.rename_columns({"timestamp": "ts"}).to_pylist()
            except (pa.ArrowInvalid, KeyError):
                records = None
        key = path.removeprefix(f"{self.root}/")
        modified_at = self.store.get_file_info(path).mtime
        columns = [
            [key],
            pa.array([modified_at], pa.timestamp("us")),
            pa.array([records], RECORDS_TYPE),
        ]
        return pa.table(columns, ["object_key", "modified_at", "records"])

    def objects(
        self, spark: SparkSession, manifest: DataFrame | None = None
    ) -> DataFrame:
        """Read each Parquet file as one row, using its path relative to the root as ``object_key``."""
        schema = f"object_key string, modified_at timestamp_ntz, records {OBJECT_RECORDS_DDL}"
        objects_df = self._expand(
            self.files(spark, 3, manifest), self._read_object, schema
        )
        return objects_df.select(F.xxhash64("object_key").alias("object_id"), "*")
