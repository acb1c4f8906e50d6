"""Tests for the properties that let jobs scale to large and skewed input."""

import os
import random
import re
from string import ascii_uppercase
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pagetide.analytics.correlation_report import (
    answer_requests,
    validate_requests,
    spearman_by_period,
)
from pagetide.operators import pairing
from pagetide.operators.graph import connected_components
from pagetide.operators.pairing import PagePairs
from pagetide.operators.sequences import with_next_position
from pagetide.operators.skew import salted_join
from pagetide.plans.load import merge_raw
from pagetide.plans.maintenance import cascade_delete, cascade_update
from pagetide.queries import correlation, quality, traffic
from pagetide.session import temporary_settings
from pagetide.sources import files
from pagetide.sources.dataset import Dataset
from pagetide.sources.scratch import materialized, get_scratch_root
from tests.support import (
    JAN,
    bag,
    get_executed_plan,
    make_df,
    make_raw_rows,
    make_daily_facts,
    make_star,
    store,
    written_plans,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    "query",
    [
        correlation.spearman_by_period,
        correlation.rolling_correlation,
        correlation.project_correlation_matrix,
        quality.channel_alignment_loss,
        quality.reconcile_raw_to_fact,
        traffic.rolling_views,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_cartesian_joins_python_udfs_and_single_partitions(
    spark, data_root, query
):
    plan = get_executed_plan(query(spark, str(data_root / "sf0.001")))
    for forbidden in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "SinglePartition",
    ):
        assert forbidden not in plan


def capture_report_plans(spark, report, *args) -> list[str]:
    """Return the lines of all plans a report runs with auto-broadcast disabled, ending with its result plan."""
    with temporary_settings(spark, NO_BROADCAST_CONF), written_plans(spark) as plans:
        plans.append(get_executed_plan(report(*args)))
    return "\n".join(plans).splitlines()


def find_fact_scan(plan_lines: list[str]) -> str:
    """Return the plan line that scans the fact table, failing unless there is exactly one."""
    [scan] = [
        line for line in plan_lines if "FileScan" in line and "fact_views" in line
    ]
    return scan


def test_report_scans_fact_once_with_column_pruning_and_predicate_pushdown(
    spark, data_root
):
    dataset = Dataset(spark, str(data_root / "sf0.01"))
    requests_df = dataset.table("report_requests")
    single_request_df = make_df(spark, "report_requests", [requests_df.first()])
    all_requests_plans, single_request_plans = (
        capture_report_plans(spark, spearman_by_period, dataset.star(), df)
        for df in (requests_df, single_request_df)
    )
    assert (
        "struct<view_date:date,page_id:bigint,all_access_views:bigint>"
        in find_fact_scan(all_requests_plans)
    )
    assert "GreaterThanOrEqual(view_date" in find_fact_scan(
        all_requests_plans
    ) and "In(page_id" in find_fact_scan(single_request_plans)


def test_request_date_bounds_are_pushed_down_and_applied_before_request_shuffle(
    spark, data_root
):
    star = Dataset(spark, str(data_root / "sf0.01")).star()
    page = (
        star.directory.join(star.fact.filter("view_date = '2025-06-10'"), "page_id")
        .dropna()
        .first()
    )
    pair_names = (page.project, page.article) * 2
    date_ranges = [("2025-06-05", "2025-06-30"), ("2025-08-01", "2025-09-10")]
    requests_df = make_df(
        spark,
        "report_requests",
        [
            (index, "day", "month", *pair_names, *date_range)
            for index, date_range in enumerate(date_ranges)
        ],
    )
    plan_lines = capture_report_plans(
        spark,
        answer_requests,
        star.fact,
        validate_requests(requests_df, star.directory),
    )
    assert (
        "GreaterThanOrEqual(view_date,2025-06-05), LessThanOrEqual(view_date,2025-09-10)"
        in find_fact_scan(plan_lines)
    )
    shuffle_index = next(
        index
        for index, line in enumerate(plan_lines)
        if "Exchange hashpartitioning(request_id" in line
    )
    assert any(
        re.search(r"Join.*week_start#\d+ <= end_date", line)
        for line in plan_lines[shuffle_index:]
    )


def test_lagged_correlation_does_not_shuffle_after_pair_join(spark, data_root):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(
            correlation.lagged_correlation(spark, str(data_root / "sf0.001"))
        )
    assert "ArrowEvalPython" in plan and "Exchange" not in plan[: plan.index("Join")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_and_null_keys_without_aqe_skew_join(spark, how):
    page_id_expr = "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN id % 500 END AS page_id"
    fact_df = spark.range(9000).selectExpr(page_id_expr, "id")
    pages_df = spark.range(0, 500, 2).selectExpr("id page_id", "-id n")
    with temporary_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined_rows = (
            salted_join(fact_df, pages_df, "page_id", how)
            .select("*", F.spark_partition_id())
            .collect()
        )
    assert bag(row[:-1] for row in joined_rows) == bag(
        fact_df.join(pages_df, "page_id", how)
    )
    assert max(bag((row.page_id, row[-1]) for row in joined_rows).values()) < 3000 / 2.5


@pytest.mark.parametrize("change", ["merge", "delete", "rekey"])
def test_single_page_change_rewrites_only_affected_buckets(spark, warehouse, change):
    def get_files_by_page() -> dict[int, str]:
        return dict(
            warehouse.fact.read().select("page_id", F.input_file_name()).collect()
        )

    store(
        warehouse,
        make_star(
            spark,
            [
                row
                for page_id in range(1, 27)
                for row in make_daily_facts(page_id, [1, 2])
            ],
            ascii_uppercase,
        ),
    )
    files_before = get_files_by_page()
    requests_df = make_df(spark, "key_changes", [(1, change, None, 1, None, 99)])
    if change == "merge":
        merge_raw(warehouse, make_df(spark, "raw_views", make_raw_rows("A", JAN)))
    else:
        (cascade_delete if change == "delete" else cascade_update)(
            warehouse, requests_df
        )
    files_after = get_files_by_page()
    affected_dirs = {
        os.path.dirname(path)
        for path in (files_before[1], files_after.get(99, files_before[1]))
    }
    unaffected_files = {
        page_id: path
        for page_id, path in files_before.items()
        if os.path.dirname(path) not in affected_dirs
    }
    assert len(set(unaffected_files.values())) == warehouse.buckets - len(affected_dirs)
    assert (
        unaffected_files.items() <= files_after.items()
        and files_before[1] not in files_after.values()
    )
    assert files_after.keys() - {1, 99} == files_before.keys() - {1}


def test_pair_sharding_distributes_hot_page_across_partitions(spark):
    other_page_ids = range(2, 802)
    pairs_df = make_df(
        spark,
        "page_id_a bigint, page_id_b bigint",
        [(page_id, 1) for page_id in other_page_ids],
    )
    values_df = spark.range(1, 802).selectExpr("id AS page_id", "-id AS value")
    with temporary_settings(spark, NO_BROADCAST_CONF):
        joined_df = PagePairs(pairs_df, pairs_per_shard=10).attach(values_df)
        joined_rows = joined_df.select(
            "value_a", "value_b", F.spark_partition_id()
        ).collect()
    assert bag(row[:2] for row in joined_rows) == bag(
        (-page_id, -1) for page_id in other_page_ids
    )
    assert max(bag(row[2:] for row in joined_rows).values()) < len(other_page_ids) / 3


@pytest.mark.parametrize("listed_pages", [0, 10])
def test_sharding_preserves_all_days_with_either_pruning_strategy(
    spark, monkeypatch, listed_pages
):
    monkeypatch.setattr(pairing, "MAX_LISTED_PAGES", listed_pages)
    requested_pairs = [(1, 1), (1, 2), (3, 1), (4, 5)]
    pairs = PagePairs(
        make_df(spark, "page_id_a bigint, page_id_b bigint", requested_pairs),
        pairs_per_shard=1,
    )
    fact_df = make_df(
        spark,
        "fact_views",
        [
            row
            for page_id in range(7)
            for row in make_daily_facts(page_id, [page_id] * 9)
        ],
    )
    assert bag(pairs.daily_views(fact_df).select("views_a", "views_b")) == bag(
        requested_pairs * 9
    )


def test_next_position_skips_empty_blocks_and_blocks_without_matches(spark):
    rng = random.Random(3)
    rows = {
        (rng.randrange(2), rng.randrange(-200, 200), rng.random() < 0.2)
        for _ in range(200)
    }
    input_df = make_df(spark, "key int, at int, hit boolean", rows)
    result_df = with_next_position(
        input_df, ["key"], "at", F.floor(F.col("at") / 7), F.col("hit")
    )

    def find_next_position(key, position):
        return min(
            (
                row_position
                for row_key, row_position, is_match in rows
                if is_match and row_key == key and row_position > position
            ),
            default=None,
        )

    assert bag(result_df) == bag((*row, find_next_position(*row[:2])) for row in rows)


def test_connected_components_on_long_path_star_and_pair(spark):
    edges = [(node, node + 1) for node in range(299)] + [
        (2000, node) for node in range(1000, 1500)
    ]
    edges += [(5001, 5000), (5000, 5001), (7000, 7000)]
    expected = [(node, 0, 300) for node in range(300)] + [
        (node, 1000, 501) for node in [*range(1000, 1500), 2000]
    ]
    components_df = connected_components(make_df(spark, "x bigint, y bigint", edges))
    assert bag(components_df) == bag([*expected, (5000, 5000, 2), (5001, 5000, 2)])
    assert connected_components(make_df(spark, "x bigint, y bigint", [])).isEmpty()


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with materialized(spark.range(3)) as df:
        path = df.inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in path
    assert not files.exists(spark, path)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
