"""Warehouse layers, core table definitions, and storage for quarantined rows and run reports."""

import uuid
from dataclasses import dataclass, replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators.dimensions import StarSchema, page_directory
from pagetide.schemas import INPUT_SCHEMAS, PAGE_KEYS, PAGE_DAY_KEYS
from pagetide.sources import files
from pagetide.sources.scratch import create_scratch_folder
from pagetide.sources.table import (
    Layer,
    Table,
    TableSpec,
    validate_identifier,
    sql_string,
)

# Hash buckets per month for tables updated by page, in persistent and temporary warehouses respectively.
BUCKETS, TRIAL_BUCKETS = 16, 4
# The source slice and landing time of a fact row; null for rows restored from an external source.
FACT_LINEAGE_COLUMNS = ("interval_start", "landed_at")

RAW_VIEWS = TableSpec(
    "raw",
    "views",
    INPUT_SCHEMAS["raw_views"],
    month_of="interval_start",
    sorted_by=(*PAGE_KEYS, "ts"),
    bucket_by=tuple(PAGE_KEYS),
    per_provider=True,
)
SLICE_RUNS = TableSpec(
    "stg",
    "slice_runs",
    INPUT_SCHEMAS["slice_runs"],
    month_of="interval_start",
    per_provider=True,
)
PROJECTS = TableSpec("ods", "projects", INPUT_SCHEMAS["dim_project"])
PAGES = TableSpec(
    "ods", "pages", INPUT_SCHEMAS["dim_page"], sorted_by=("project_id", "page_name")
)
FACT = TableSpec(
    "ods",
    "fct_views",
    f"{INPUT_SCHEMAS['fact_views']}, interval_start date, landed_at timestamp_ntz",
    month_of="view_date",
    sorted_by=tuple(PAGE_DAY_KEYS),
    optional=FACT_LINEAGE_COLUMNS,
    bucket_by=("page_id",),
)
COUNT_MART = TableSpec(
    "dm", "count_mart", INPUT_SCHEMAS["count_mart"], sorted_by=("event_date",)
)
AVG_MART = TableSpec(
    "dm", "avg_mart", INPUT_SCHEMAS["avg_mart"], sorted_by=("event_date",)
)


@dataclass(frozen=True)
class RunOutputs:
    """Job side outputs, stored by kind and run key. A rerun with the same key overwrites its previous output."""

    spark: SparkSession
    folder: str

    def write(self, kind: str, run_key: str, df: DataFrame) -> None:
        path = f"{self.folder}/{validate_identifier(kind)}/run_key={validate_identifier(run_key)}"
        df.hint("rebalance").write.mode("overwrite").parquet(path)

    def read(self, kind: str, run_key: str | None = None) -> DataFrame:
        """Read the output of one run, or of all runs with a ``run_key`` column."""
        return self.spark.read.parquet(
            f"{self.folder}/{kind}" + (f"/run_key={run_key}" if run_key else "")
        )


class Warehouse:
    """Tables under one root folder, in the layers ``raw``, ``stg`` (staging), ``ods`` (operational) and ``dm``.

    Each layer is a catalog schema, named ``<namespace>_<layer>`` if a namespace is given. Schemas and tables are
    registered on first use, so the root folder alone is enough to reopen a warehouse in a new session. Open it
    with ``read_only`` for reports that may run concurrently with a job.

    Updating one page rewrites one of a month's ``buckets``. Choose the count so that each bucket holds a few hundred
    megabytes per month of the fact table. A table's bucket count is fixed at creation.

    Page views may come from several services. Each named ``provider`` has its own raw tables, run log, streaming state
    and side outputs, named ``<name>__<provider>`` in lower case. All providers share the dimension and fact tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "",
        read_only: bool = False,
        buckets: int = BUCKETS,
        provider: str = "",
    ):
        self.spark = spark
        self.namespace = namespace and validate_identifier(namespace)
        self.read_only = read_only
        self.root = files.qualify_path(spark, root)
        self.buckets = buckets
        self.provider = provider and validate_identifier(provider).lower()
        if read_only and not files.exists(spark, self.root):
            raise FileNotFoundError(f"There is no warehouse at {self.root}.")
        self.quarantine = RunOutputs(
            spark, self.for_provider(f"{self.root}/quarantine")
        )
        self.reports = RunOutputs(spark, self.for_provider(f"{self.root}/reports"))
        self._layers: dict[str, Layer] = {}
        self._tables: dict[TableSpec, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage that is deleted when the application exits."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"tmp_{uuid.uuid4().hex[:12]}",
            buckets=TRIAL_BUCKETS,
        )

    def for_provider(self, name: str) -> str:
        """Append the provider suffix, if any, to a table or folder name."""
        return f"{name}__{self.provider}" if self.provider else name

    def layer(self, name: str) -> Layer:
        if name not in self._layers:
            layer = Layer(
                f"{self.namespace}_{name}" if self.namespace else name,
                f"{self.root}/{name}",
            )
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {layer.name} LOCATION {sql_string(layer.folder)}"
            )
            location = dict(self.spark.sql(f"DESCRIBE SCHEMA {layer.name}").collect())[
                "Location"
            ]
            if files.qualify_path(self.spark, unquote(location)) != layer.folder:
                raise ValueError(
                    f"Schema {layer.name} already lives at {location}; choose another namespace."
                )
            self._layers[name] = layer
        return self._layers[name]

    def table(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            layer = self.layer(spec.layer)
            staging = self.layer("stg")
            resolved_spec = (
                replace(spec, name=self.for_provider(spec.name))
                if spec.per_provider
                else spec
            )
            self._tables[spec] = Table(
                self.spark,
                resolved_spec,
                layer,
                staging,
                not self.read_only,
                self.buckets,
            )
        return self._tables[spec]

    @property
    def raw(self) -> Table:
        return self.table(RAW_VIEWS)

    @property
    def projects(self) -> Table:
        return self.table(PROJECTS)

    @property
    def pages(self) -> Table:
        return self.table(PAGES)

    @property
    def fact(self) -> Table:
        return self.table(FACT)

    def directory(self) -> DataFrame:
        return page_directory(self.pages.read(), self.projects.read())

    def star(self, start: date | None = None, end: date | None = None) -> StarSchema:
        """Return the star schema, with the fact table optionally filtered to a date range."""
        return StarSchema(
            self.fact.read_days(start, end).drop(*FACT_LINEAGE_COLUMNS),
            self.pages.read(),
            self.projects.read(),
        )
