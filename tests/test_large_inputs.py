"""Tests for broadcast, shuffle and task-size behavior on large inputs."""

import re
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pagetide.analytics import comparisons, quality, trends
from pagetide.operators import keyed
from pagetide.operators.pairing import PagePairs
from pagetide.operators.responses import (
    VALID_BODY_PATTERN,
    parse_responses,
    validate_responses,
)
from pagetide.operators.series import pack_weekly_views
from pagetide.plans.ingest import RESPONSES, fetch_missing_responses
from pagetide.plans.load import merge_raw
from pagetide.plans.maintenance import dedupe_fact
from pagetide.plans.monthly import resume_load
from pagetide.session import temporary_settings
from pagetide.sources import tasks
from pagetide.sources.view_service import RecordedService
from pagetide.sources.warehouse import SLICE_RUNS
from pagetide.streaming.pageviews import start_fact_merge_stream
from tests.support import (
    FEB,
    JAN,
    NOON,
    bag,
    body,
    make_df,
    make_raw_rows,
    make_daily_facts,
    make_star,
    stopped_at,
    store,
)

PAGES = range(1, 15)
MONDAY_VIEWS = {
    JAN + timedelta(weeks=week): 1 if week < 30 else 9 for week in range(60)
}
SMALL_SPLIT_BYTES = 200


@pytest.fixture
def plans(spark):
    """Provide a callable that returns the final plans of all queries since its last call, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    seen_ids = []

    def iter_new_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        newest_first = status_store.executionsList().reverseIterator()
        while (
            newest_first.hasNext()
            and (execution := newest_first.next()).executionId() not in seen_ids
        ):
            seen_ids.append(execution.executionId())
            yield execution

    def describe_plan(execution) -> str:
        nodes = status_store.planGraph(execution.executionId()).allNodes()
        return "\n".join(nodes.apply(index).desc() for index in range(nodes.size()))

    next(iter_new_executions(), None)
    return lambda: "\n".join(map(describe_plan, iter_new_executions()))


@pytest.fixture
def tiny_splits(monkeypatch):
    """Lower the split size so that a table of a few kilobytes is treated as large."""
    monkeypatch.setattr(tasks, "SPLIT_BYTES", 2048)


@pytest.fixture
def stepped_fact(spark, tmp_path, tiny_splits):
    """Return duplicated facts in several splits for two pages whose views step from 1 to 9 after 30 of 60 days."""
    rows = [
        row
        for page_id in (1, 2)
        for row in make_daily_facts(page_id, [1] * 30 + [9] * 30)
    ] * 2
    make_df(spark, "fact_views", rows).repartition(4).write.parquet(
        str(tmp_path / "fact")
    )
    return spark.read.parquet(str(tmp_path / "fact"))


@pytest.fixture
def one_row_group(spark, tmp_path, tiny_splits, monkeypatch):
    """Return duplicated Monday-only facts stored in a single Parquet row group the size of several splits."""
    monkeypatch.setattr(tasks, "SPLIT_ROWS", SMALL_SPLIT_BYTES)
    rows = [
        row
        for page_id in PAGES
        for monday, views in MONDAY_VIEWS.items()
        for row in make_daily_facts(page_id, [views], monday)
    ] * 2
    make_df(spark, "fact_views", rows).repartition(1).write.parquet(
        str(tmp_path / "fact"), compression="none"
    )
    return spark.read.parquet(str(tmp_path / "fact"))


@pytest.fixture
def january(spark, warehouse, monkeypatch) -> list[tuple]:
    """Store a multi-split fact table and return its rows: one month for 400 pages, plus two duplicates of one row."""
    monkeypatch.setattr(tasks, "SPLIT_BYTES", 8 * 1024)
    rows = [
        row
        for page_id in range(1, 401)
        for row in make_daily_facts(page_id, range(31 * page_id, 31 * page_id + 31))
    ]
    rows += make_daily_facts(1, [0]) * 2
    store(warehouse, make_star(spark, rows))
    return rows


@contextmanager
def shuffled_rows(spark):
    """Collect the shuffle write record count of each stage run inside the block."""
    context = spark._jsc.sc()

    def get_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, [])
            .iterator()
        )

    shuffle_counts = []
    baseline_stage_id = get_stages_newest_first().next().stageId()
    yield shuffle_counts
    stages = get_stages_newest_first()
    while (stage := stages.next()).stageId() > baseline_stage_id:
        shuffle_counts.append(stage.shuffleWriteRecords())


@contextmanager
def only_short_scans(spark):
    """Assert that no file scan task inside the block writes more shuffle records than the per-split row limit."""
    context = spark._jsc.sc()

    def get_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, [])
            .iterator()
        )

    shuffle_counts = []
    baseline_stage_id = get_stages_newest_first().next().stageId()
    yield
    stages = get_stages_newest_first()
    while (stage := stages.next()).stageId() > baseline_stage_id:
        if stage.inputRecords():
            stage_tasks = context.statusStore().taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            )
            task_metrics = (
                stage_tasks.apply(index).taskMetrics().get()
                for index in range(stage_tasks.size())
            )
            shuffle_counts += [
                metrics.shuffleWriteMetrics().recordsWritten()
                for metrics in task_metrics
            ]
    assert 0 < max(shuffle_counts) <= SMALL_SPLIT_BYTES


def assert_shuffle_partitions_match_input_size(plan: str, fact_df) -> None:
    """Assert that shuffles by page and date have enough partitions for the input size and the session config is restored."""
    conf = fact_df.sparkSession.conf
    min_partitions = tasks.PARTITIONS_PER_SPLIT * tasks.count_splits(
        tasks.get_input_bytes(fact_df)
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(page_id#\w+, \w+#\w+, (\d+)\)", plan
    )
    assert (
        min(map(int, partition_counts))
        >= min_partitions
        > int(conf.get("spark.sql.shuffle.partitions"))
    )
    assert conf.get("spark.sql.files.maxPartitionBytes", None) is None


@pytest.mark.parametrize("words", [1, keyed.BITMAP_WORDS])
def test_bitmap_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(keyed, "BITMAP_WORDS", words)
    df = make_df(spark, "id bigint", [(n,) for n in [None, *range(-300, 300)] * 2])
    keys = spark.range(-300, 300, 10)
    candidate_rows, unmatched_rows = map(
        bag, keyed.split_by_key_bitmap(df, keys, [F.col("id")])
    )
    assert candidate_rows + unmatched_rows == bag(df)
    assert unmatched_rows and not unmatched_rows & bag(keys)


def test_resume_load_does_not_broadcast_daily_keys(spark, warehouse, plans):
    run_log = [(1, "ingest", "en", "A", JAN, FEB, "success", NOON)]
    warehouse.table(SLICE_RUNS).append(make_df(spark, "slice_runs", run_log))
    store(warehouse, make_star(spark, make_daily_facts(1, [9]) * 2))
    plans()
    assert bag(
        resume_load(warehouse, make_df(spark, "raw_views", make_raw_rows("A", JAN)))
    ) == bag([("en", "A", JAN, 31, 2)])
    assert set(re.findall(r"(\w+Join) \[page_id#\w+, view_date#", plans())) == {
        "SortMergeJoin"
    }


def test_recorded_responses_are_scanned_once_across_request_batches(
    spark, warehouse, plans, tmp_path
):
    # These responses are synthetic.
    recorded_responses = [
        (n, f"en/desktop/all-agents/P{n}/daily/20240101/20240201", 200, body())
        for n in range(4)
    ]
    make_df(spark, "service_answers", recorded_responses).write.parquet(
        str(tmp_path / "answers")
    )
    service = RecordedService(spark.read.parquet(str(tmp_path / "answers")))
    tracked_pages = make_df(
        spark, "tracked_pages", [("en", f"P{n}", JAN) for n in range(4)]
    )
    fetch_missing_responses(warehouse, tracked_pages, FEB, service, wave_size=4)
    assert plans().count("FileScan parquet [answer_id") == 1
    stored_df = warehouse.table(RESPONSES).read().select("article", "body", "problem")
    assert bag(stored_df) == bag((f"P{n}", body(), None) for n in range(4))


def test_regex_fast_path_validation_matches_full_parsing(spark):
    # These response bodies, including the malformed ones, are synthetic.
    days = [
        f"{year}{month:02}{day:02}"
        for year in ("0000", 2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    bodies = [body((day + hour, 1)) for day in days for hour in ("00", "23", "24")]
    bodies += [
        body(("2024010100", views))
        for views in (0, -1, 1.5, None, "x", 10**18 - 1, 2**63 - 1, 2**63)
    ]
    valid_body = '{"items":[{"article":"Café","timestamp":"2024013100","views":10},{"timestamp":"2024020100","views":0}]}'
    bodies += [
        valid_body[:index] + replacement + valid_body[index + 1 :]
        for index in range(len(valid_body) + 1)
        for replacement in ["", *'0,"\\}\n ']
    ]
    bodies += [
        valid_body.replace("article", "views"),
        body(*[("2024010100", 1)] * 20_000),
        None,
    ]
    responses = make_df(
        spark,
        "http_status int, body string",
        [(status, text) for text in bodies for status in (200, 404, None)],
    )
    assert bag(validate_responses(responses)) == bag(
        parse_responses(responses).drop("items")
    )
    assert (200, valid_body) in bag(
        responses.filter(F.col("body").rlike(VALID_BODY_PATTERN))
    )


def test_reconciliation_scales_partitions_and_does_not_broadcast_weekly_rows(
    spark, stepped_fact, plans
):
    raw_df = make_df(spark, "raw_views", make_raw_rows("A", JAN))
    star = make_star(spark, [])._replace(fact=stepped_fact)
    assert bag(quality.reconcile_raw_to_fact(raw_df, star)) == bag(
        [("en", "A", JAN, FEB, 30, 1, 0, 0)]
    )
    plan = plans()
    assert set(re.findall(r"(\w+Join) \[page_id#\w+, week_start#", plan)) == {
        "SortMergeJoin"
    }
    assert_shuffle_partitions_match_input_size(plan, stepped_fact)


def with_first_page_reloaded(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if row[1] != 1] + make_daily_facts(1, [1] * 31)


def test_merge_does_not_shuffle_unchanged_rows(spark, warehouse, january):
    with shuffled_rows(spark) as shuffle_counts:
        merge_raw(warehouse, make_df(spark, "raw_views", make_raw_rows("A", JAN)))
    assert 0 < max(shuffle_counts) < 100
    assert bag(warehouse.star().fact) == bag(with_first_page_reloaded(january))


def test_large_merge_recovers_from_crash_and_preserves_null_keys(
    spark, warehouse, january
):
    null_key_rows = [(None, 1, 1, 1, 1, 3), (JAN, None, 1, 1, 1, 3)] * 2
    warehouse.fact.append(make_df(spark, "fact_views", null_key_rows))
    raw_df = make_df(spark, "raw_views", make_raw_rows("A", JAN))
    with stopped_at("fct_views", "during"):
        merge_raw(warehouse, raw_df)
    merge_raw(warehouse, raw_df)
    assert bag(warehouse.star().fact) == bag(
        with_first_page_reloaded(january) + null_key_rows
    )


def test_streaming_merge_does_not_shuffle_unchanged_rows_or_broadcast_daily_keys(
    spark, warehouse, january, plans
):
    for rows in (
        make_raw_rows("A", JAN),
        make_raw_rows("A", JAN, views=7, landed_at=NOON.replace(hour=1)),
    ):
        warehouse.raw.append(make_df(spark, "raw_views", rows))
        with shuffled_rows(spark) as shuffle_counts:
            start_fact_merge_stream(
                warehouse, warehouse.raw.stream()
            ).awaitTermination()
        assert 0 < max(shuffle_counts) < 100
        assert bag(warehouse.star().fact) == bag(with_first_page_reloaded(january))
    assert set(re.findall(r"(\w+Join) \[page_id#\w+, view_date#", plans())) == {
        "SortMergeJoin"
    }


def test_channel_correlation_scales_partitions_with_input_size(stepped_fact, plans):
    anticorrelated_df = stepped_fact.withColumn(
        "mobile_web_views", 10 - F.col("desktop_views")
    )
    assert bag(comparisons.channel_correlation(anticorrelated_df)) == bag(
        [(1, JAN, 60, -1.0), (2, JAN, 60, -1.0)]
    )
    assert_shuffle_partitions_match_input_size(plans(), stepped_fact)


def test_repartition_by_key_scales_partitions_with_input_size(stepped_fact):
    assert tasks.repartition_by_key(stepped_fact, "page_id").rdd.getNumPartitions() > 8


def test_fact_quality_scales_partitions_with_input_size(stepped_fact, plans):
    assert bag(quality.fact_quality(stepped_fact)) == bag(
        [(JAN, 124, 0, 0, 0, 62, 0), (FEB, 116, 0, 0, 0, 58, 0)]
    )
    assert_shuffle_partitions_match_input_size(plans(), stepped_fact)


def test_dedupe_shuffles_fact_table_once(spark, warehouse, january):
    with shuffled_rows(spark) as shuffle_counts:
        deduped_df = dedupe_fact(warehouse)
    assert len(january) <= sum(shuffle_counts) < 1.1 * len(january)
    assert bag(deduped_df.filter("copies > 1")) == bag([(1, JAN, 31, 0, 0, 31, 3)])
    assert bag(warehouse.star().fact) == bag(january[:-2])


def test_level_shifts_scales_partitions_with_input_size(stepped_fact, plans):
    expected_shift = (JAN.replace(day=31), 0.693147181, 2.302585093, 1.0)
    assert bag(trends.level_shifts(stepped_fact)) == bag(
        [(1, *expected_shift), (2, *expected_shift)]
    )
    assert_shuffle_partitions_match_input_size(plans(), stepped_fact)


def test_level_shifts_splits_large_row_group_across_tasks(spark, one_row_group):
    with only_short_scans(spark):
        shifts = trends.level_shifts(one_row_group)
    assert bag(shifts) == bag(
        (page_id, JAN + timedelta(weeks=30), 0.693147181, 2.302585093, 1.0)
        for page_id in PAGES
    )


def test_pack_weekly_views_splits_large_row_group_across_tasks(spark, one_row_group):
    with only_short_scans(spark):
        weekly_views = pack_weekly_views(one_row_group)
    monday_views = weekly_views.select("page_id", "week_start", F.col("views")[0])
    assert bag(monday_views) == bag(
        (page_id, *date_and_views)
        for page_id in PAGES
        for date_and_views in MONDAY_VIEWS.items()
    )


@pytest.mark.parametrize("last_page", [5, 12])
def test_page_pairs_split_large_row_group_across_tasks(spark, one_row_group, last_page):
    paired_page_ids = range(2, last_page + 1)
    pairs = PagePairs(
        make_df(
            spark,
            "page_id_a bigint, page_id_b bigint",
            [(1, page_id) for page_id in paired_page_ids],
        )
    )
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), only_short_scans(spark):
        daily_views = pairs.daily_views(one_row_group)
    expected = [
        (page_id, monday, views, views)
        for page_id in paired_page_ids
        for monday, views in MONDAY_VIEWS.items()
    ]
    assert bag(
        daily_views.select("page_id_b", "view_date", "views_a", "views_b")
    ) == bag(expected)


def test_quality_reports_split_large_row_group_across_tasks(spark, one_row_group):
    raw_df = make_df(spark, "raw_views", make_raw_rows("A", JAN))
    star = make_star(spark, [])._replace(fact=one_row_group)
    with only_short_scans(spark):
        quality_df = quality.fact_quality(one_row_group)
        reconciliation_df = quality.reconcile_raw_to_fact(raw_df, star)
    assert bag(quality_df.agg(F.sum("row_count"), F.sum("surplus_rows"))) == bag(
        [(1680, 840)]
    )
    assert bag(reconciliation_df) == bag([("en", "A", JAN, FEB, 5, 0, 26, 0)])


def test_only_oversized_splits_are_copied_and_temp_state_is_cleaned_up(
    spark, one_row_group
):
    single_page_df = one_row_group.filter("page_id = 1")
    with tasks.limit_task_size(spark, tasks.get_input_bytes(one_row_group)):
        with tasks.short_splits(single_page_df) as df:
            assert df is single_page_df
        with tasks.short_splits(one_row_group) as df:
            temp_files = [Path.from_uri(path) for path in df.inputFiles()]
            assert all(path.exists() for path in temp_files)
            assert bag(df) == bag(one_row_group)
    assert not any(path.exists() for path in temp_files)
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None
