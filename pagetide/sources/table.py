"""Parquet-backed catalog tables with idempotent upserts and deletes by key.

Parquet has no DELETE or MERGE, so a change rewrites only the affected partitions (*parts* in method names). A
partition is a month or, in a bucketed table, one hash bucket of a month. Spark's overwrite is not atomic, so the new
data is first written to a recovery copy. If a run is interrupted while overwriting, the next run completes the
overwrite from that copy. Concurrent writers to a table are not supported.
"""

import json
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide.functions.dates import in_date_range
from pagetide.operators.keyed import anti_join_keys, split_by_key_bitmap
from pagetide.operators.tuning import disable_broadcast
from pagetide.sources import files
from pagetide.sources.tasks import get_input_bytes, limit_task_size, count_splits

MONTH, BUCKET = "month_start", "bucket"
PENDING_MARKER = "_PENDING"
BUCKETS_MARKER = "_BUCKETS"
COPIES_PROPERTY = "pagetide.copies"
# Partitions with at least this multiple of their target file count are compacted on their next rewrite.
FRAGMENTATION_THRESHOLD = 4

# A partition name joins its partition values, such as "2024-01-01/3". The month is empty for rows with a null date.
PartitionNames = set[str]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and layout: partitioned by the month of ``month_of``, then by a hash of ``bucket_by``.

    ``optional`` columns default to null. With ``per_provider``, each page view provider gets a separate table.
    """

    layer: str
    name: str
    columns: str
    month_of: str | None = None
    sorted_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    per_provider: bool = False


@dataclass(frozen=True)
class Layer:
    """A catalog schema and the folder that holds its tables."""

    name: str
    folder: str


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is safe to use in both paths and SQL; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"A namespace, provider or run key holds only letters, digits and underscores: {name!r}"
        )
    return name


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _find_interrupted_overwrites(
    spark: SparkSession, recovery_root: str
) -> Iterator[tuple[str, list[str]]]:
    """Yield the path of each complete but not fully published recovery copy, with the partitions to truncate."""
    for recovery_path in files.list_children(spark, recovery_root):
        marker = f"{recovery_path}/{PENDING_MARKER}"
        if files.exists(spark, marker) and (
            marker_json := files.read_text(spark, marker)
        ):
            yield recovery_path, json.loads(marker_json)


def require_no_partial_overwrite(spark: SparkSession, table_name: str) -> None:
    """Raise if the named table is half overwritten. Views and tables from elsewhere always pass."""
    recovery_root = dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()).get(
        COPIES_PROPERTY
    )
    if recovery_root and any(_find_interrupted_overwrites(spark, recovery_root)):
        raise _partial_overwrite_error(table_name)


def _partial_overwrite_error(table_name: str) -> RuntimeError:
    return RuntimeError(
        f"{table_name} is half overwritten; wait for its job, or run that job again."
    )


def _partition_name_sql(exprs: Iterable[str]) -> str:
    """Return SQL that builds a partition name from the given partition value expressions."""
    return (
        f"array_join(array({', '.join(f'string({expr})' for expr in exprs)}), '/', '')"
    )


def _in_partitions(exprs: Iterable[str], partitions: PartitionNames) -> Column:
    return F.expr(
        f"{_partition_name_sql(exprs)} IN ({', '.join(map(sql_string, sorted(partitions)))})"
        if partitions
        else "false"
    )


def _get_distinct_partitions(df: DataFrame, exprs: Iterable[str]) -> PartitionNames:
    return {
        partition
        for (partition,) in df.selectExpr(_partition_name_sql(exprs))
        .distinct()
        .collect()
    }


class Table:
    """A warehouse table, read-only if ``writable`` is false.

    ``buckets`` applies only when the table is created. The count is stored with the data files and never changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        layer: Layer,
        staging: Layer,
        writable: bool = True,
        buckets: int = 1,
    ):
        """Register the table in the catalog if it is missing, picking up any existing files in its folder."""
        self.spark, self.spec = spark, spec
        self.name = f"{layer.name}.{spec.name}"
        self.folder = f"{layer.folder}/{spec.name}"
        self.schema = StructType.fromDDL(spec.columns)
        self._staging, self._writer = staging, writable
        self._copies = f"{staging.folder}/pending/{spec.layer}.{spec.name}"
        self.buckets = self._settle_buckets(buckets) if spec.bucket_by else 1
        self._partitioning = (
            {MONTH: f"trunc({spec.month_of}, 'month')"} if spec.month_of else {}
        )
        if self.buckets > 1:
            key_sql = ", ".join(
                f"CAST({name} AS {self.schema[name].dataType.simpleString()})"
                for name in spec.bucket_by
            )
            self._partitioning[BUCKET] = (
                f"int(pmod(xxhash64({key_sql}), {self.buckets}))"
            )
        if not spark.catalog.tableExists(self.name):
            files.make_folder(spark, self.folder)
            partition_ddl = ", ".join(
                f"{name} {'date' if name == MONTH else 'int'}"
                for name in self._partitioning
            )
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({spec.columns}) USING parquet "
                f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_ddl and f'PARTITIONED BY ({partition_ddl})'} "
                f"LOCATION {sql_string(self.folder)} TBLPROPERTIES ('{COPIES_PROPERTY}' = {sql_string(self._copies)})"
            )
        self._catch_up_with_storage()

    def refresh(self) -> None:
        """Sync the catalog table with storage, so that SQL queries by table name also see the current data."""
        self._catch_up_with_storage()
        self.spark.catalog.refreshTable(self.name)

    def read(self, months: Collection[date | None] | None = None) -> DataFrame:
        """Read all rows, or only the months containing the given dates. A ``None`` entry selects null dates."""
        if months is None:
            return self._scan(F.lit(True))
        month_filter = F.col(MONTH).isin(
            sorted({day.replace(day=1) for day in months if day})
        )
        return self._scan(
            month_filter | F.isnull(MONTH) if None in months else month_filter
        )

    def read_days(self, start: date | None, end: date | None) -> DataFrame:
        """Read the rows dated from ``start`` to ``end``, pruning month partitions outside that range."""
        return self._scan(
            in_date_range(MONTH, start and start.replace(day=1), end)
            & in_date_range(self.spec.month_of, start, end)
        )

    def read_months_of(self, df: DataFrame) -> DataFrame:
        """Read the existing rows for the months present in ``df``."""
        return self.read(
            [
                month
                for (month,) in df.selectExpr(self._partitioning[MONTH])
                .distinct()
                .collect()
            ]
        )

    def read_parts(self, partitions: PartitionNames | None) -> DataFrame:
        """Read the given partitions, or the whole table if ``partitions`` is ``None``."""
        return (
            self.read()
            if partitions is None
            else self._scan(_in_partitions(self._partitioning, partitions))
        )

    def read_near(
        self, keys_df: DataFrame, partitions: PartitionNames | None
    ) -> DataFrame:
        """Read all rows in ``partitions`` that match ``keys_df``, possibly with a few false positives."""
        return self._sift(self.read_parts(partitions), keys_df)[0]

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream. Rewriting a partition deletes its files and re-emits all its rows."""
        schema = self.spec.columns
        return files.stream_files(
            self.spark, self.folder, schema, files_per_batch, ignoreMissingFiles="true"
        )

    def parts_of(self, df: DataFrame) -> PartitionNames | None:
        """Return the partitions that the rows of ``df`` belong to, or ``None`` if the table is unpartitioned."""
        return (
            _get_distinct_partitions(df, self._partitioning.values())
            if self._partitioning
            else None
        )

    def in_parts(self, df: DataFrame, partitions: PartitionNames) -> DataFrame:
        return df.filter(_in_partitions(self._partitioning.values(), partitions))

    def ranged(
        self, df: DataFrame, key_cols: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Return ``df`` range-partitioned by table partition and key, and grouping columns that avoid a reshuffle."""
        group_cols = [*self._partitioning, *key_cols]
        return self._with_parts(df).repartitionByRange(*group_cols), group_cols

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return not (
            self._stored_parts() if self._partitioning else self.read().inputFiles()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name and cast them to its schema."""
        missing = set(self.spec.optional).difference(df.columns)
        return df.selectExpr(
            *[
                f"CAST({'NULL' if field.name in missing else field.name} AS {field.dataType.simpleString()}) {field.name}"
                for field in self.schema
            ]
        )

    def append(self, df: DataFrame) -> None:
        self._catch_up_with_storage()
        self._insert(self._gather(df), overwrite=False)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` may be derived from the table itself."""
        self.rewrite(self._stored_parts() if self._partitioning else None, df)

    def replace(
        self, df: DataFrame, key_cols: Sequence[str], run_key: str = "batch"
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys. The key must determine a row's partition."""
        if self._partitioning and not {self.spec.month_of, *self.spec.bucket_by} <= set(
            key_cols
        ):
            required_cols = ", ".join([self.spec.month_of, *self.spec.bucket_by])
            raise ValueError(
                f"A key of {self.name} must include {required_cols}, or it could span parts."
            )
        if self.is_new():
            self._insert(self._gather(df), overwrite=False)
            return
        with self.staged(df, run_key) as staged_df:
            self.replace_scope(staged_df.select(*key_cols), staged_df)

    def replace_scope(self, scope_df: DataFrame, df: DataFrame) -> None:
        """Delete all rows matching ``scope_df``, even those without a replacement, and insert ``df``.

        Partitions without matches are only appended to, so a few late rows do not trigger a rewrite.
        """
        df, matched_partitions = self.conform(df), None
        if self._partitioning:
            existing_partitions = self._stored_parts()
            existing_partitions = (
                existing_partitions and existing_partitions & self.parts_of(scope_df)
            )
            matched_partitions = existing_partitions and self._parts_matching(
                scope_df, existing_partitions
            )
            self.append(
                df.filter(
                    ~_in_partitions(self._partitioning.values(), matched_partitions)
                )
            )
            df = self.in_parts(df, matched_partitions)
        if matched_partitions is None or matched_partitions:
            self._replace_in(matched_partitions, scope_df, df)

    def merge(self, batch_df: DataFrame, transform: Transform) -> None:
        """Rewrite the partitions affected by ``batch_df`` by applying ``transform`` to their existing rows."""
        self._change(self.parts_of(batch_df), transform)

    def delete(
        self, keys_df: DataFrame, partitions: PartitionNames | None = None
    ) -> None:
        """Delete the rows matching ``keys_df``, searching only ``partitions`` if given."""

        def drop_matching_rows(existing_df: DataFrame) -> DataFrame:
            candidates_df, unaffected_df = self._sift(existing_df, keys_df)
            return unaffected_df.unionByName(
                anti_join_keys(candidates_df, disable_broadcast(keys_df))
            )

        self.update(keys_df, drop_matching_rows, partitions)

    def update(
        self,
        keys_df: DataFrame,
        transform: Transform,
        partitions: PartitionNames | None = None,
    ) -> None:
        """Rewrite the partitions with a match in ``keys_df`` by applying ``transform`` to their existing rows."""
        self._change(
            self._parts_matching(keys_df, partitions) if self._partitioning else None,
            transform,
        )

    def rewrite(
        self, partitions: PartitionNames | None, df: DataFrame, gathered: bool = False
    ) -> None:
        """Overwrite ``partitions`` (or the whole table, if it is unpartitioned) with ``df``.

        Rows that belong to any other existing partition raise an error, because they would overwrite its data. Set
        ``gathered`` if each partition's rows are already clustered in a few tasks, to publish without a shuffle.
        """
        existing_partitions = self._stored_parts() if self._partitioning else set()
        if not (
            existing_partitions & partitions
            if self._partitioning
            else not self.is_new()
        ):
            self._insert(self._gather(df), overwrite=False)
            return
        recovery_copy = files.ManagedFolder(self.spark, self._copies, "copy")
        try:
            self.conform(df).write.parquet(recovery_copy.path)
            output_partitions = (
                self.parts_of(self._read_folder(recovery_copy.path)) or set()
            )
            if unexpected := (output_partitions & existing_partitions).difference(
                partitions or ()
            ):
                raise ValueError(
                    f"Rows for {self.name} fall outside the parts being rewritten: {sorted(unexpected)}"
                )
        except Exception:
            recovery_copy.remove()
            raise
        partitions_to_truncate = sorted(
            existing_partitions.intersection(partitions or ()) - output_partitions
        )
        files.write_text(
            self.spark,
            f"{recovery_copy.path}/{PENDING_MARKER}",
            json.dumps(partitions_to_truncate),
        )
        self._publish(recovery_copy.path, partitions_to_truncate, gathered)
        recovery_copy.remove()

    @contextmanager
    def staged(self, df: DataFrame, run_key: str) -> Iterator[DataFrame]:
        """Yield ``df`` from a run-scoped staging table, which is dropped before and after use."""
        table_name = f"tmp_{self.spec.name}_{validate_identifier(run_key)}"
        qualified_name = f"{self._staging.name}.{table_name}"
        folder = files.ManagedFolder(self.spark, self._staging.folder, table_name)
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        try:
            self.conform(df).write.parquet(folder.path)
            yield self.spark.catalog.createTable(
                qualified_name, folder.path, "parquet", self.schema
            )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
            folder.remove()

    def _settle_buckets(self, requested_buckets: int) -> int:
        """Read or initialize the stored bucket count. A table with month partitions but no marker is unbucketed."""
        marker = f"{self.folder}/{BUCKETS_MARKER}"
        if files.exists(self.spark, marker):
            return int(files.read_text(self.spark, marker))
        if files.count(self.spark, self.folder, f"{MONTH}=*"):
            return 1
        files.write_text(self.spark, marker, str(requested_buckets))
        return requested_buckets

    def _catch_up_with_storage(self) -> None:
        """Register partitions written by other processes and complete any interrupted overwrites."""
        if self._partitioning:
            folder_count = files.count(
                self.spark,
                self.folder,
                "/".join(f"{name}=*" for name in self._partitioning),
            )
            if folder_count and folder_count > len(self._partitions()):
                self.spark.catalog.recoverPartitions(self.name)
        for recovery_path, partitions_to_truncate in _find_interrupted_overwrites(
            self.spark, self._copies
        ):
            if not self._writer:
                raise _partial_overwrite_error(self.name)
            self._publish(recovery_path, partitions_to_truncate)

    def _scan(self, condition: Column) -> DataFrame:
        self.refresh()
        return self.spark.table(self.name).filter(condition).drop(MONTH, BUCKET)

    def _change(self, partitions: PartitionNames | None, transform: Transform) -> None:
        if partitions is None or partitions:
            self.rewrite(partitions, transform(self.read_parts(partitions)))

    def _replace_in(
        self, partitions: PartitionNames | None, scope_df: DataFrame, df: DataFrame
    ) -> None:
        """Replace the rows matching ``scope_df``. Unaffected rows are shuffled only in tiny or fragmented input."""
        existing_df = self.read_parts(partitions)
        input_bytes = get_input_bytes(existing_df)

        def replace_matching_rows(target_df: DataFrame) -> DataFrame:
            return anti_join_keys(target_df, disable_broadcast(scope_df)).unionByName(
                df
            )

        if count_splits(input_bytes) <= 1:
            self.rewrite(partitions, replace_matching_rows(existing_df))
            return
        candidates_df, unaffected_df = self._sift(existing_df, scope_df)
        if len(existing_df.inputFiles()) >= FRAGMENTATION_THRESHOLD * max(
            len(partitions or ()), count_splits(input_bytes)
        ):
            self.rewrite(
                partitions,
                unaffected_df.unionByName(replace_matching_rows(candidates_df)),
            )
            return
        with limit_task_size(self.spark, input_bytes + get_input_bytes(df)):
            self.rewrite(
                partitions,
                unaffected_df.unionByName(
                    self._gather(replace_matching_rows(candidates_df))
                ),
                gathered=True,
            )

    def _sift(
        self, existing_df: DataFrame, keys_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into candidate matches and non-matches. Dates are truncated to months to keep the bitmap sparse."""
        typed_keys = {
            name: F.col(name).try_cast(self.schema[name].dataType)
            for name in keys_df.columns
        }
        bitmap_keys = [
            F.trunc(col, "month") if name == self.spec.month_of else col
            for name, col in typed_keys.items()
        ]
        return split_by_key_bitmap(existing_df, keys_df, bitmap_keys)

    def _parts_matching(
        self, keys_df: DataFrame, partitions: PartitionNames | None
    ) -> PartitionNames:
        """Return the partitions containing any of the keys. Stored keys are deduplicated before the shuffle."""
        partition_exprs = [
            f"{expr} AS {name}" for name, expr in self._partitioning.items()
        ]
        candidates_df = (
            self.read_near(keys_df, partitions)
            .selectExpr(*keys_df.columns, *partition_exprs)
            .distinct()
        )
        return _get_distinct_partitions(
            candidates_df.join(
                disable_broadcast(keys_df), keys_df.columns, "left_semi"
            ),
            self._partitioning,
        )

    def _read_folder(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _partitions(self) -> list[str]:
        return [
            path for (path,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def _stored_parts(self) -> PartitionNames:
        self._catch_up_with_storage()
        return {
            "/".join(re.findall(r"=([-0-9]*)", path)) for path in self._partitions()
        }

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return self.conform(df).withColumns(
            {name: F.expr(expr) for name, expr in self._partitioning.items()}
        )

    def _gather(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df``, coalescing small partitions and splitting large ones to produce well-sized files."""
        return (
            self._with_parts(df)
            .hint("rebalance", *self._partitioning)
            .drop(MONTH, BUCKET)
        )

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        if not self._writer:
            raise PermissionError(f"{self.name} was opened for reading only.")
        df = self._with_parts(df)
        if self.spec.sorted_by:
            df = df.sortWithinPartitions(*self._partitioning, *self.spec.sorted_by)
        df.write.insertInto(self.name, overwrite)

    def _publish(
        self,
        recovery_path: str,
        partitions_to_truncate: list[str],
        gathered: bool = False,
    ) -> None:
        """Overwrite from a recovery copy, truncate the partitions left without rows, and clear the pending marker."""
        df = self._read_folder(recovery_path)
        self._insert(df if gathered else self._gather(df), overwrite=True)
        empty_query = f"SELECT {', '.join(['NULL'] * len(self.schema))} WHERE false"
        for partition in partitions_to_truncate:
            values = [
                sql_string(value) if value else "NULL" for value in partition.split("/")
            ]
            partition_spec = ", ".join(
                f"{name} = {value}" for name, value in zip(self._partitioning, values)
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) {empty_query}"
            )
        files.write_text(self.spark, f"{recovery_path}/{PENDING_MARKER}", "")
