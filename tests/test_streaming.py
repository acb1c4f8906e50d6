"""Streaming tests that replay input in three out-of-order micro-batches, crashing in the second and then restarting."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from pagetide.operators.dimensions import attach_names
from pagetide.plans.ingest import REJECTED_RESPONSES, publish_landings
from pagetide.plans.marts import read_marts
from pagetide.queries import ingest_sql, load_sql, marts_sql, steps_sql, streams_sql
from pagetide.queries.trial import STAR_TABLES, create_temp_warehouse
from pagetide.schemas import VIEW_COUNTS, INPUT_SCHEMAS, PAGE_KEYS, SLICE_KEYS
from pagetide.sources.dataset import Dataset
from pagetide.sources.files import stream_files
from pagetide.streaming import events, pageviews
from pagetide.streaming.runner import await_all
from tests.support import JAN, assert_same_rows, bag, make_df, make_raw_rows, stopped_at


@pytest.fixture
def replay(spark, rough_dir, tmp_path):
    def run_replay(table_name: str, start_streams, crash_at: tuple[str, str]):
        def process_available_files():
            queries = start_streams(
                stream_files(
                    spark, str(tmp_path), INPUT_SCHEMAS[table_name], files_per_batch=1
                )
            )
            await_all(queries if isinstance(queries, list) else [queries])

        first_file, second_file, third_file = sorted(
            Path(rough_dir, f"{table_name}.parquet").iterdir()
        )
        shutil.copy(third_file, tmp_path)
        process_available_files()
        shutil.copy(first_file, tmp_path)
        with stopped_at(*crash_at):
            process_available_files()
        shutil.copy(second_file, tmp_path)
        process_available_files()

    return run_replay


def test_ingests_slices_whose_channels_arrive_in_different_batches(
    warehouse, duck, replay
):
    replay(
        "api_responses",
        lambda stream_df: pageviews.start_response_stream(warehouse, stream_df),
        ("views", "during"),
    )
    assert_same_rows(
        warehouse.raw.read().select(*SLICE_KEYS, "ts", *VIEW_COUNTS),
        duck.sql(ingest_sql.LANDED_RESPONSES),
    )
    invalid_responses_sql = f"SELECT response_id, problem FROM ({steps_sql.PARSED_RESPONSES}) WHERE problem IS NOT NULL"
    assert_same_rows(
        warehouse.table(REJECTED_RESPONSES).read().select("response_id", "problem"),
        duck.sql(invalid_responses_sql),
    )


def test_streaming_load_matches_batch_merge(spark, rough_dir, duck, replay):
    warehouse = create_temp_warehouse(Dataset(spark, rough_dir), *STAR_TABLES)
    replay(
        "raw_views",
        lambda stream_df: pageviews.start_fact_merge_stream(warehouse, stream_df),
        ("fct_views", "during"),
    )
    named_fact_df = attach_names(warehouse.fact.read(), warehouse.directory()).select(
        *PAGE_KEYS, "view_date", *VIEW_COUNTS
    )
    assert_same_rows(
        named_fact_df,
        duck.sql(f"SELECT * EXCLUDE (page_id) FROM ({load_sql.MERGED_FACT})"),
    )


def test_fact_merge_streams_from_warehouse_raw_layer(spark, warehouse):
    for rows in (
        make_raw_rows("A", JAN) + make_raw_rows("B", JAN, 2),
        make_raw_rows("A", JAN, 3, datetime(2024, 4, 1)),
    ):
        publish_landings(warehouse, make_df(spark, "raw_views", rows))
        pageviews.start_fact_merge_stream(
            warehouse, warehouse.raw.stream()
        ).awaitTermination()
    assert bag(warehouse.fact.read().select("all_access_views")) == {(2,): 31, (3,): 31}


def test_correlation_stream_updates_monthly_correlations(
    spark, rough_dir, warehouse, duck, replay
):
    requests_df = Dataset(spark, rough_dir).table("report_requests")
    crash_at = "monthly_correlations", "before"
    replay(
        "raw_views",
        lambda stream_df: pageviews.start_correlation_stream(
            warehouse, stream_df, requests_df
        ),
        crash_at,
    )
    assert_same_rows(
        warehouse.table(pageviews.MONTHLY_CORRELATIONS).read(),
        duck.sql(streams_sql.MONTHLY_CORRELATIONS),
    )


def test_run_log_stream_updates_slice_state_counts(warehouse, duck, replay):
    replay(
        "slice_runs",
        lambda stream_df: pageviews.start_run_log_stream(warehouse, stream_df),
        ("slice_progress", "during"),
    )
    assert_same_rows(
        warehouse.table(pageviews.PROGRESS_BOARD).read(),
        duck.sql(streams_sql.SLICE_STATE_COUNTS),
    )


def test_replayed_batch_is_not_double_counted_in_marts(warehouse, duck, replay):
    replay(
        "quake_events",
        lambda stream_df: events.start_event_streams(warehouse, stream_df),
        ("count_mart", "after"),
    )
    assert_same_rows(read_marts(warehouse), duck.sql(streams_sql.DAILY_MARTS))
    invalid_events_sql = f"SELECT event_id, problem FROM ({marts_sql.TYPED_EVENTS}) WHERE problem IS NOT NULL"
    assert_same_rows(
        warehouse.quarantine.read("streamed_events").select("event_id", "problem"),
        duck.sql(invalid_events_sql),
    )


def test_revision_stream_counts_only_latest_version_of_each_event(
    warehouse, duck, replay
):
    replay(
        "quake_events",
        lambda stream_df: events.start_revision_stream(warehouse, stream_df),
        ("current_events", "after"),
    )
    assert_same_rows(
        warehouse.table(events.REVISED_MART).read(), duck.sql(streams_sql.REVISED_MART)
    )


def test_revision_stream_retracts_old_date_and_ignores_stale_versions(
    spark, warehouse, tmp_path
):
    original_conf = spark.conf.getAll
    for event_date, magnitude, load_day in (
        ("2025-05-31", "1", 2),
        ("2025-06-01", "2", 3),
        ("2025-04-01", "3", 1),
    ):
        revision_df = make_df(
            spark,
            "quake_events",
            [(1, event_date, magnitude, datetime(2025, 6, load_day))],
        )
        revision_df.write.mode("append").parquet(str(tmp_path))
        stream_df = stream_files(spark, str(tmp_path), INPUT_SCHEMAS["quake_events"])
        events.start_revision_stream(warehouse, stream_df).awaitTermination()
    assert bag(warehouse.table(events.REVISED_MART).read()) == bag(
        [(date(2025, 6, 1), 1, 2.0)]
    )
    assert spark.conf.getAll == original_conf
