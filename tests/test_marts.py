"""Tests for the daily marts. The event feed, including its malformed values, is synthetic."""

import re
from datetime import date, datetime

import pytest

from pagetide.plans import marts
from pagetide.sources.warehouse import AVG_MART, COUNT_MART
from tests.support import bag, make_df, stopped_at, written_plans

MAY_1 = date(2025, 5, 1)
MAY_2 = date(2025, 5, 2)
MAY_3 = date(2025, 5, 3)
JUNE_1 = date(2025, 6, 1)
EARLY = datetime(2025, 6, 2)
LATE = datetime(2025, 7, 1)
FEED_ROWS = [
    (1, "2025-05-01T10:00:00Z", "1.0", EARLY),
    (2, "2025-05-01T23:30:00-05:00", "2.0", EARLY),
    (3, "2025-05-01", "n/a", LATE),
    (4, "2025-05-02", None, EARLY),
    (5, "pending", "4.0", EARLY),
    (6, None, "5.0", EARLY),
    (7, "2025-06-01", "3.0", EARLY),
]
STORED_ROWS = [(MAY_1, 70), (MAY_1, 71), (MAY_3, 72), (None, 73)]


@pytest.fixture
def feed(spark):
    return make_df(spark, "quake_events", FEED_ROWS)


@pytest.fixture
def filled(spark, warehouse):
    warehouse.table(COUNT_MART).append(make_df(spark, "count_mart", STORED_ROWS))
    warehouse.table(AVG_MART).append(make_df(spark, "avg_mart", [(MAY_2, 9.0)]))
    return warehouse


def read_quarantined_events(warehouse, run_key=None):
    return bag(
        warehouse.quarantine.read("events", run_key).select("event_id", "problem")
    )


def test_refresh_overwrites_only_days_in_range_with_events(filled, feed):
    with stopped_at("count_mart", "during"):
        marts.refresh_mart(filled, COUNT_MART, feed, MAY_1, MAY_3)
    assert bag(marts.refresh_mart(filled, COUNT_MART, feed, MAY_1, MAY_3)) == bag(
        [(MAY_1, 3), (MAY_2, 1), *STORED_ROWS[2:]]
    )
    assert bag(marts.refresh_mart(filled, AVG_MART, feed, MAY_1, MAY_3)) == bag(
        [(MAY_1, 1.5), (MAY_2, None)]
    )
    assert read_quarantined_events(filled, "count_mart") == bag([(5, "bad_time")])
    assert read_quarantined_events(filled, "avg_mart") == bag(
        [(3, "bad_mag"), (5, "bad_time")]
    )


def test_rebuild_overwrites_existing_rows(filled, feed):
    expected = [(MAY_1, 3, 1.5), (MAY_2, 1, None), (JUNE_1, 1, 3.0), (None, 1, 5.0)]
    assert bag(marts.rebuild_marts(filled, feed)) == bag(expected)


def test_backfill_defers_days_until_monthly_load_succeeds(spark, filled, feed):
    loads = [("A", MAY_1, JUNE_1, "failed"), ("A", MAY_1, JUNE_1, "success")]
    loads += [("A", JUNE_1, LATE.date(), "success"), ("B", JUNE_1, LATE.date(), None)]
    runs = make_df(
        spark,
        "slice_runs",
        [(index, "load", "en", *load, LATE) for index, load in enumerate(loads)],
    )
    assert bag(marts.catch_up_marts(filled, feed, runs)) == bag(
        [("count_mart", MAY_2, 1.0), ("avg_mart", MAY_1, 1.5)]
    )
    assert marts.catch_up_marts(filled, feed, runs).isEmpty()
    assert bag(filled.table(COUNT_MART).read()) == bag([*STORED_ROWS, (MAY_2, 1)])
    assert bag(filled.reports.read("waiting_days", "latest")) == bag(
        [("count_mart", JUNE_1), ("avg_mart", JUNE_1)]
    )


def test_watermark_advances_only_after_both_marts_are_written(filled, feed):
    with stopped_at("avg_mart", "before"):
        marts.refresh_late_events(filled, feed, EARLY)
    assert bag(
        marts.refresh_late_events(filled, feed, EARLY).drop("rows_replaced")
    ) == bag([(MAY_1, 1, 3, 1.5)])
    assert marts.refresh_late_events(filled, feed, EARLY).isEmpty()
    assert bag(filled.table(COUNT_MART).read()) == bag([(MAY_1, 3), *STORED_ROWS[2:]])
    assert bag(filled.table(AVG_MART).read()) == bag([(MAY_1, 1.5), (MAY_2, 9.0)])
    assert read_quarantined_events(filled) == bag([(3, "bad_mag")])


def test_typed_events_can_be_read_by_day(warehouse, feed):
    assert marts.load_events(warehouse, feed).count() == len(FEED_ROWS)
    assert bag(warehouse.table(marts.EVENTS).read_days(MAY_2, MAY_2)) == bag(
        [(4, EARLY, MAY_2, None, None)]
    )
    assert bag(warehouse.quarantine.read("events", "load")) == bag(
        [(*FEED_ROWS[2], "bad_mag"), (*FEED_ROWS[4], "bad_time")]
    )


def test_refresh_parses_feed_once(spark, filled, feed):
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_feed = feed.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        feed.schema,
    )
    marts.refresh_mart(filled, AVG_MART, instrumented_feed)
    marts.refresh_late_events(filled, instrumented_feed, EARLY)
    marts.catch_up_marts(filled, instrumented_feed, make_df(spark, "slice_runs", []))
    assert rows_read.value == 3 * len(FEED_ROWS)


def test_daily_refresh_appends_new_events_and_updates_only_target_day(filled, feed):
    marts.run_daily_refresh(filled, feed, MAY_1, EARLY)
    initial_files = set(filled.table(marts.EVENTS).read().inputFiles())
    for _ in range(2):
        marts.run_daily_refresh(filled, feed, MAY_2)
    assert initial_files < set(filled.table(marts.EVENTS).read().inputFiles())
    assert filled.table(marts.EVENTS).read().count() == len(FEED_ROWS)
    assert bag(filled.table(COUNT_MART).read()) == bag(
        [(MAY_1, 2), (MAY_2, 1), *STORED_ROWS[2:]]
    )
    assert bag(filled.table(AVG_MART).read()) == bag([(MAY_1, 1.5), (MAY_2, None)])
    assert read_quarantined_events(filled) == bag([(3, "bad_mag"), (5, "bad_time")])


@pytest.mark.parametrize(
    ("table", "moment"), [("fct_events", "during"), ("event_loads", "before")]
)
def test_interrupted_daily_refresh_does_not_lose_or_duplicate_events(
    filled, feed, table, moment
):
    feed = feed.union(feed)
    marts.load_events(filled, feed.filter("event_id != 3"))
    with stopped_at(table, moment):
        marts.run_daily_refresh(filled, feed, MAY_1)
    marts.run_daily_refresh(filled, feed, MAY_1)
    assert bag(filled.table(marts.EVENTS).read().select("event_id")) == bag(
        feed.select("event_id")
    )
    assert bag(filled.table(COUNT_MART).read()) == bag([(MAY_1, 6), *STORED_ROWS[2:]])


def test_single_day_refresh_prunes_event_scan_to_one_month_partition(filled, feed):
    marts.load_events(filled, feed)
    with written_plans(filled.spark) as plans:
        marts.refresh_from_stored_events(filled, MAY_2, MAY_2)
    [scan] = [
        line for plan in plans for line in plan.splitlines() if "FileScan" in line
    ]
    assert re.search(
        r"PartitionFilters: \[.*month_start#\d+ >= 2025-05-01.*month_start#\d+ <= 2025-05-02",
        scan,
    )
