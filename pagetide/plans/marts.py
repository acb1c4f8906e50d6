"""Daily earthquake marts: event count and mean magnitude.

A refresh replaces only the days that have events. Days without events get no new row and keep any existing one.
Malformed rows in the text feed are quarantined as ``events``.

The daily entry point is ``run_daily_refresh``, which parses only new rows and reads one month of the typed event
table. Jobs that work directly on the text feed parse all of it, once.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import timestamp_literal, in_date_range
from pagetide.operators.events import FeedDigest, daily_summary, parse_events
from pagetide.operators.keyed import anti_join_keys, union_all
from pagetide.operators.worklists import get_loaded_days
from pagetide.sources.scratch import materialize, materialized
from pagetide.sources.table import Table, TableSpec
from pagetide.sources.warehouse import AVG_MART, COUNT_MART, Warehouse

# First date covered by the marts.
MART_START = date(2025, 5, 1)
# Maps each mart to its value column.
MART_VALUE_COLUMNS = {COUNT_MART: "event_count", AVG_MART: "avg_mag"}

EVENTS = TableSpec(
    "ods",
    "fct_events",
    "event_id bigint, loaded_at timestamp_ntz, event_date date, magnitude double, problem string",
    month_of="event_date",
    sorted_by=("event_date",),
)
MART_RUNS = TableSpec("stg", "mart_runs", "loaded_through timestamp_ntz")
EVENT_LOADS = TableSpec("stg", "event_loads", "loaded_through timestamp_ntz")


def _get_watermark(log: Table) -> datetime | None:
    return log.read().agg(F.max("loaded_through")).first()[0]


def _watermark_run_key(watermark: datetime | None) -> str:
    return f"after_{watermark:%Y%m%d_%H%M%S_%f}" if watermark else "load"


@contextmanager
def _parse_and_quarantine(
    warehouse: Warehouse, events: DataFrame, run_key: str
) -> Iterator[DataFrame]:
    """Parse the events, copy malformed rows to quarantine, and yield all parsed rows."""
    original = F.when(
        F.isnotnull("problem"), F.struct(*events.columns, "problem")
    ).alias("original")
    with materialized(
        parse_events(events).select(*warehouse.table(EVENTS).schema.names, original)
    ) as parsed:
        warehouse.quarantine.write(
            "events",
            run_key,
            parsed.filter(F.isnotnull("problem")).select("original.*"),
        )
        yield parsed


@contextmanager
def _materialize_digest(
    events: DataFrame, is_new: Column | bool = True
) -> Iterator[FeedDigest]:
    with materialized(FeedDigest.digest(events, F.lit(is_new))) as df:
        yield FeedDigest(df)


def load_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Overwrite the typed event table with the full feed and return it. Use ``Table.read_days`` to read it by day."""
    with _parse_and_quarantine(warehouse, events, _watermark_run_key(None)) as parsed:
        warehouse.table(EVENTS).overwrite(parsed)
        warehouse.table(EVENT_LOADS).overwrite(
            parsed.agg(F.max("loaded_at").alias("loaded_through"))
        )
    return warehouse.table(EVENTS).read()


def append_events(
    warehouse: Warehouse, events: DataFrame, through: datetime | None = None
) -> None:
    """Append feed rows loaded after the watermark, up to and including ``through``, to the typed event table.

    The watermark advances only after the rows are written. Rows past the watermark left by an interrupted run are
    deleted first, so a retry neither loses nor duplicates events.
    """
    event_table = warehouse.table(EVENTS)
    log = warehouse.table(EVENT_LOADS)
    watermark = _get_watermark(log)
    is_new = (
        F.col("loaded_at") > timestamp_literal(watermark) if watermark else F.lit(True)
    )
    in_batch = (
        is_new & (F.col("loaded_at") <= timestamp_literal(through))
        if through
        else is_new
    )
    event_table.merge(event_table.read().filter(is_new), lambda df: df.filter(~is_new))
    with _parse_and_quarantine(
        warehouse, events.filter(in_batch), _watermark_run_key(watermark)
    ) as parsed:
        event_table.append(parsed)
        log.append(parsed.agg(F.max("loaded_at").alias("loaded_through")).dropna())


def read_marts(warehouse: Warehouse) -> DataFrame:
    """Return both marts joined on ``event_date``."""
    counts = warehouse.table(COUNT_MART).read()
    means = warehouse.table(AVG_MART).read()
    return counts.join(means, counts.event_date.eqNullSafe(means.event_date)).drop(
        means.event_date
    )


def replace_days(warehouse: Warehouse, days: DataFrame, run_key: str) -> None:
    """Upsert daily summary rows into both marts by ``event_date``."""
    for mart in MART_VALUE_COLUMNS:
        warehouse.table(mart).replace(days, ["event_date"], run_key)


def _range_run_key(start: date, end: date | None) -> str:
    return f"{start:%Y%m%d}_{end:%Y%m%d}" if end else f"{start:%Y%m%d}_on"


def refresh_mart(
    warehouse: Warehouse,
    mart: TableSpec,
    events: DataFrame,
    start: date = MART_START,
    end: date | None = None,
) -> DataFrame:
    """Recompute one mart from the text feed for the dates from ``start`` to ``end``, and return the full mart."""
    with _materialize_digest(events) as digest:
        malformed = digest.unreadable()
        if mart == COUNT_MART:
            malformed = malformed.filter(F.col("problem") == "bad_time")
        warehouse.quarantine.write("events", mart.name, malformed)
        days = digest.days().filter(in_date_range("event_date", start, end))
        warehouse.table(mart).replace(days, ["event_date"], _range_run_key(start, end))
    return warehouse.table(mart).read()


def refresh_from_stored_events(
    warehouse: Warehouse, start: date, end: date | None = None
) -> None:
    """Recompute both marts from the typed event table, reading only the monthly partitions in the date range."""
    with materialized(
        daily_summary(warehouse.table(EVENTS).read_days(start, end))
    ) as days:
        replace_days(warehouse, days, _range_run_key(start, end))


def run_daily_refresh(
    warehouse: Warehouse, events: DataFrame, day: date, through: datetime | None = None
) -> None:
    """Append new events loaded up to ``through``, then refresh ``day`` in both marts."""
    append_events(warehouse, events, through)
    refresh_from_stored_events(warehouse, day, day)


def rebuild_marts(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Rebuild both marts from the full feed. Events with no timestamp are grouped under a null date."""
    with _materialize_digest(events) as digest:
        warehouse.quarantine.write("events", "rebuild", digest.unreadable())
        for mart in MART_VALUE_COLUMNS:
            warehouse.table(mart).overwrite(digest.days())
    return read_marts(warehouse)


def read_unpivoted_marts(warehouse: Warehouse) -> DataFrame:
    """Return both marts in long format: (mart, event_date, mart_value)."""
    return union_all(
        warehouse.table(mart)
        .read()
        .selectExpr(f"'{mart.name}' mart", "event_date", f"double({column}) mart_value")
        for mart, column in MART_VALUE_COLUMNS.items()
    )


def catch_up_marts(
    warehouse: Warehouse, events: DataFrame, runs: DataFrame, start: date = MART_START
) -> DataFrame:
    """Backfill each mart's missing days in months that the run log shows as fully loaded. Return the inserted rows.

    Missing days in incomplete months are reported as ``waiting_days``.
    """
    value_columns = [
        F.col(column).cast("double").alias(mart.name)
        for mart, column in MART_VALUE_COLUMNS.items()
    ]
    loaded_days = get_loaded_days(runs).selectExpr("day AS event_date", "true AS ready")
    with _materialize_digest(events) as digest:
        warehouse.quarantine.write("events", "catch_up", digest.unreadable())
        days = digest.days().filter(in_date_range("event_date", start, None))
        expected = days.unpivot("event_date", value_columns, "mart", "mart_value")
        existing = read_unpivoted_marts(warehouse).drop("mart_value")
        missing = materialize(
            anti_join_keys(expected, existing).join(loaded_days, "event_date", "left")
        )

    warehouse.reports.write(
        "waiting_days",
        "latest",
        missing.filter(F.isnull("ready")).select("mart", "event_date"),
    )
    inserts = missing.filter("ready").select("mart", "event_date", "mart_value")
    for mart, column in MART_VALUE_COLUMNS.items():
        warehouse.table(mart).append(
            inserts.filter(F.col("mart") == mart.name).withColumnRenamed(
                "mart_value", column
            )
        )
    return inserts


def refresh_late_events(
    warehouse: Warehouse, events: DataFrame, initial_watermark: datetime
) -> DataFrame:
    """Recompute both marts for every day, however old, with rows loaded after the watermark. Return those days.

    The watermark advances only after both marts are written, so an interrupted run is safe to retry.
    ``initial_watermark`` is used until a run has recorded one.
    """
    runs = warehouse.table(MART_RUNS)
    watermark = _get_watermark(runs) or initial_watermark
    existing_counts = (
        read_unpivoted_marts(warehouse)
        .groupBy("event_date")
        .agg(F.count("*").alias("rows_replaced"))
    )
    with _materialize_digest(
        events, F.col("loaded_at") > timestamp_literal(watermark)
    ) as digest:
        warehouse.quarantine.write(
            "events", _watermark_run_key(watermark), digest.unreadable()
        )
        days = materialize(
            digest.days()
            .filter("event_date IS NOT NULL AND new_rows > 0")
            .join(existing_counts, "event_date", "left")
            .fillna({"rows_replaced": 0})
            .select("event_date", "new_rows", "event_count", "avg_mag", "rows_replaced")
        )
        replace_days(warehouse, days, _watermark_run_key(watermark))
        runs.append(
            digest.rows.filter("is_new")
            .agg(F.max("last_loaded_at").alias("loaded_through"))
            .dropna()
        )
    return days
