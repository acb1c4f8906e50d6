"""Test helpers for building small inputs, comparing results and injecting job failures."""

import json
import math
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.operators.dimensions import StarSchema
from pagetide.schemas import VIEW_COUNTS, INPUT_SCHEMAS
from pagetide.session import temporary_settings
from pagetide.sources import scratch
from pagetide.sources.table import Table
from pagetide.sources.warehouse import Warehouse

JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
MAR = date(2024, 3, 1)
NOON = datetime(2024, 3, 1, 12)

# Nullable columns per table, and tables that may contain duplicate rows.
NULLABLE_COLUMNS = {
    "tracked_pages": ["project", "article", "start_date"],
    "api_responses": ["http_status", "body"],
    "raw_views": ["ts", *VIEW_COUNTS],
    "dim_page": ["project_id", "page_name"],
    "fact_views": ["view_date", "page_id", *VIEW_COUNTS],
    "report_requests": [
        "subperiod_unit",
        "period_unit",
        "project_a",
        "page_b",
        "start_text",
        "end_text",
    ],
    "slice_runs": ["run_state"],
    "key_changes": ["change_kind", "page_id", "new_page_id"],
    "quake_events": ["event_id", "event_time", "mag"],
    "count_mart": ["event_date"],
    "avg_mart": ["event_date", "avg_mag"],
    "service_answers": ["http_status", "body"],
    "raw_objects": ["object_key", "records"],
}
TABLES_ALLOWING_DUPLICATES = (
    "tracked_pages",
    "api_responses",
    "raw_views",
    "fact_views",
    "quake_events",
    "count_mart",
    "avg_mart",
)


def write_dirty_copy(source_dir: Path, target_dir: Path) -> None:
    rng = np.random.default_rng(1)
    for name in INPUT_SCHEMAS:
        table = pa.parquet.read_table(source_dir / f"{name}.parquet")
        for column in NULLABLE_COLUMNS.get(name, []):
            with_nulls = pa.compute.if_else(
                pa.array(rng.random(len(table)) < 0.02), None, table[column]
            )
            table = table.set_column(
                table.column_names.index(column), column, with_nulls
            )
        duplicate_indices = rng.choice(
            len(table), len(table) // 20 if name in TABLES_ALLOWING_DUPLICATES else 0
        )
        shuffled_indices = rng.permutation(
            np.concatenate([np.arange(len(table)), duplicate_indices])
        )
        (target_dir / f"{name}.parquet").mkdir()
        for part, part_indices in enumerate(np.array_split(shuffled_indices, 3)):
            pa.parquet.write_table(
                table.take(part_indices),
                target_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    struct = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def bag(rows) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by about 1e-9."""
    actual, expected = (
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    ), pa.table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected) > 0
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (left, right) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            is_close = (
                name in float_columns
                and None not in (left, right)
                and math.isclose(left, right, abs_tol=1.1e-9)
            )
            assert is_close or left == right, (
                actual.slice(index, 1).to_pylist(),
                expected.slice(index, 1).to_pylist(),
            )


def make_daily_facts(page_id, daily_views, start: date = JAN) -> list[tuple]:
    """Build one fact row per view total, on consecutive days from ``start``."""
    return [
        (start + timedelta(day), page_id, views, 0, 0, views)
        for day, views in enumerate(daily_views)
    ]


def make_star(spark, facts, page_names=("A", "B")) -> StarSchema:
    """Build a star schema with page IDs starting at 1 and all pages in the ``en`` project."""
    pages = [(page_id, 1, name) for page_id, name in enumerate(page_names, 1)]
    return StarSchema(
        make_df(spark, "fact_views", facts),
        make_df(spark, "dim_page", pages),
        make_df(spark, "dim_project", [(1, "en")]),
    )


def store(warehouse, star: StarSchema) -> None:
    for table, df in zip((warehouse.fact, warehouse.pages, warehouse.projects), star):
        table.append(df)


def reopen_warehouse(warehouse, **options) -> Warehouse:
    """Reopen the warehouse directory under a new namespace to simulate a session with an empty catalog."""
    return Warehouse(
        warehouse.spark, warehouse.root, f"again_{uuid.uuid4().hex}", **options
    )


def next_month(start: date) -> date:
    return (start + timedelta(31)).replace(day=1)


def make_raw_rows(
    article: str,
    start: date,
    views=1,
    landed_at: datetime = NOON,
    days=None,
    project="en",
) -> list[tuple]:
    """Build daily raw rows for one slice, by default up to and including the first day of the next month."""
    end = next_month(start)
    start_ts = datetime(start.year, start.month, start.day)
    return [
        (
            project,
            article,
            start,
            end,
            start_ts + timedelta(day),
            views,
            0,
            0,
            views,
            landed_at,
        )
        for day in range((end - start).days + 1 if days is None else days)
    ]


def body(*items: tuple[str, object]) -> str:
    return json.dumps(
        {
            "items": [
                {"timestamp": timestamp, "views": views} for timestamp, views in items
            ]
        }
    )


def make_response(
    response_id, article, channel, payload, start=JAN, fetched_at=NOON, status=200
) -> tuple:
    return (
        response_id,
        "en",
        article,
        start,
        next_month(start),
        channel,
        fetched_at,
        status,
        payload,
    )


def answers(first_id: int, article: str, payload: str, **options) -> list[tuple]:
    """Build an API response with the same body for each of the three access channels."""
    channels = enumerate(("desktop", "mobile-web", "mobile-app"), first_id)
    return [
        make_response(response_id, article, channel, payload, **options)
        for response_id, channel in channels
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a job."""


@contextmanager
def stopped_at(table_name: str, moment: str):
    """Inject and expect a crash ``before``, ``during`` or ``after`` a table's first overwrite or non-empty append.

    A crash ``during`` the write persists one new row; an overwrite has already deleted the old rows by then.
    """
    original_insert = Table._insert

    def failing_insert(table, rows, overwrite):
        if table.spec.name != table_name or not overwrite and rows.isEmpty():
            return original_insert(table, rows, overwrite)
        if moment != "before":
            original_insert(
                table, rows.limit(1) if moment == "during" else rows, overwrite
            )
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Table, "_insert", failing_insert)
        yield


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans(spark):
    """Capture the untruncated final physical plan of each intermediate result written inside the block."""
    plans = []
    original_write = scratch._write_and_read

    def recording_write(rows, *args):
        plans.append(get_executed_plan(rows))
        return original_write(rows, *args)

    full_plan_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with pytest.MonkeyPatch.context() as patch, temporary_settings(
        spark, full_plan_conf
    ):
        patch.setattr(scratch, "_write_and_read", recording_write)
        yield plans
