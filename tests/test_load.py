from datetime import datetime, timedelta

import pytest

from pagetide.operators.constraints import ConstraintError
from pagetide.operators.dimensions import assign_surrogate_keys
from pagetide.plans.layers import restore
from pagetide.plans.load import append_raw, merge_raw
from pagetide.plans.members import register_pages
from pagetide.plans.monthly import ingest_and_load, resume_load
from pagetide.sources.warehouse import SLICE_RUNS
from tests.support import (
    FEB,
    JAN,
    MAR,
    answers,
    bag,
    body,
    make_df,
    make_raw_rows,
    make_daily_facts,
    make_star,
    stopped_at,
    store,
)

NAMES_SCHEMA = "project string, article string"


@pytest.fixture
def two_months(spark):
    return make_df(
        spark, "raw_views", make_raw_rows("A", JAN) + make_raw_rows("A", FEB)
    )


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark):
    members = spark.range(20_000).selectExpr("concat('page ', id) AS name")
    first, second = (
        bag(assign_surrogate_keys(members.repartition(n), ["name"], 2**40))
        for n in (3, 11)
    )
    assert first == second
    assert sorted(member_id for member_id, _ in first) == list(
        range(2**40 + 1, 2**40 + 20_001)
    )


def test_registration_preserves_ids_and_recovers_from_crash_between_writes(
    spark, warehouse
):
    def register(*names):
        return {
            row[:2]: row[2:]
            for row in register_pages(
                warehouse, make_df(spark, NAMES_SCHEMA, names)
            ).collect()
        }

    first = register(("en", "B"), ("en", "A"), ("en", "A"), ("en", None))
    assert sorted(first.values()) == [(1, 1, True, True), (1, 2, True, True)]
    assert bag(warehouse.quarantine.read("names", "latest")) == bag(
        [("en", None, "null_name")]
    )
    with stopped_at("pages", "before"):
        register(("de", "A"))
    second = register(("en", "B"), ("de", "A"))
    assert second == {
        ("en", "B"): (*first["en", "B"][:2], False, False),
        ("de", "A"): (2, 3, False, True),
    }
    assert register(("de", "A")) == {("de", "A"): (2, 3, False, False)}
    assert (warehouse.projects.read().count(), warehouse.pages.read().count()) == (2, 3)


def test_new_surrogate_keys_do_not_collide_with_orphaned_foreign_keys(spark, warehouse):
    star = make_star(spark, make_daily_facts(90, [1]))
    store(warehouse, star._replace(pages=make_df(spark, "dim_page", [(1, 70, "Lost")])))
    append_raw(
        warehouse,
        make_df(spark, "raw_views", make_raw_rows("A", JAN, days=1, project="de")),
    )
    assert bag(warehouse.directory().filter("article = 'A'")) == bag(
        [("de", "A", 71, 91)]
    )


def test_append_does_not_deduplicate_overlapping_boundary_day(warehouse, two_months):
    append_raw(warehouse, two_months)
    date_counts = bag(warehouse.fact.read().select("view_date"))
    assert (date_counts.total(), date_counts[FEB,], date_counts[MAR,]) == (62, 2, 1)
    append_raw(warehouse, two_months, [FEB])
    assert warehouse.fact.read().count() == 92


@pytest.mark.parametrize("moment", ["before", "during", "after"])
def test_interrupted_merge_can_be_rerun(spark, warehouse, two_months, moment):
    unaffected_rows = make_daily_facts(2, [5, 5]) * 2 + [
        (None, 1, 1, 1, 1, 3),
        (JAN, None, 1, 1, 1, 3),
    ]
    store(warehouse, make_star(spark, unaffected_rows + make_daily_facts(1, [9]) * 3))
    with stopped_at("fct_views", moment):
        merge_raw(warehouse, two_months)
    merge_raw(warehouse, two_months)
    assert bag(warehouse.star().fact) == bag(
        unaffected_rows + make_daily_facts(1, [1] * 60)
    )


@pytest.mark.parametrize(
    ("table", "moment"),
    [("slice_runs", "before"), ("fct_views", "during"), ("fct_views", "after")],
)
def test_restarted_monthly_pipeline_appends_each_slice_once(
    spark, warehouse, table, moment
):
    store(warehouse, make_star(spark, make_daily_facts(1, [100])))
    responses = answers(1, "A", body(("2024010100", 1), ("2024020100", 2)))
    responses = make_df(
        spark,
        "api_responses",
        responses + answers(4, "A", body(("2024020100", 3)), start=FEB),
    )
    with stopped_at(table, moment):
        ingest_and_load(warehouse, responses)
    assert bag(ingest_and_load(warehouse, responses)) == bag(
        [("en", "A", 3, 4, FEB, 118)]
    )


def test_rerunning_completed_monthly_pipeline_is_noop(spark, warehouse):
    responses = make_df(
        spark, "api_responses", answers(1, "A", body(("2024010100", 1)))
    )
    assert ingest_and_load(warehouse, responses, [JAN]).count() == 1
    assert ingest_and_load(warehouse, responses).isEmpty()
    assert warehouse.fact.read().count() == 1


def test_resume_load_processes_only_ingested_slices_and_is_idempotent(spark, warehouse):
    future_timestamp = datetime.now() + timedelta(days=900)
    attempts = [
        ("A", "load", "success"),
        ("A", "ingest", "success"),
        ("B", "ingest", "success"),
        ("B", "ingest", None),
    ]
    attempts += [
        ("C", "ingest", "success"),
        ("C", "load", "success"),
        ("No rows", "ingest", "success"),
    ]
    run_log = [
        (n, job, "en", name, JAN, FEB, state, future_timestamp)
        for n, (name, job, state) in enumerate(attempts)
    ]
    warehouse.table(SLICE_RUNS).append(make_df(spark, "slice_runs", run_log))
    warehouse.raw.append(
        make_df(
            spark,
            "raw_views",
            [row for name in "ABC" for row in make_raw_rows(name, JAN)],
        )
    )
    store(warehouse, make_star(spark, make_daily_facts(1, [9]) * 2))
    assert bag(resume_load(warehouse)) == bag(
        [("en", "A", JAN, 31, 2), ("en", "No rows", JAN, 0, 0)]
    )
    assert resume_load(warehouse).isEmpty()
    assert bag(warehouse.star().fact) == bag(make_daily_facts(1, [1] * 31))


def test_restore_rejects_orphans_transitively_and_is_idempotent(spark, warehouse):
    pages = make_df(
        spark, "dim_page", [(1, 1, "A"), (2, 99, "B"), (3, None, None), (4, None, None)]
    )
    star = make_star(
        spark,
        [
            row
            for page_id in (1, 1, 2, 3, 98, None)
            for row in make_daily_facts(page_id, [1])
        ],
    )._replace(pages=pages)
    expected_counts = [
        ("ods.projects", 1, 0),
        ("ods.pages", 3, 1),
        ("ods.fct_views", 4, 2),
    ]
    for _ in range(2):
        assert bag(restore(warehouse, star)) == bag(expected_counts)
    rejected_df = warehouse.quarantine.read("fct_views").select("page_id", "problem")
    assert bag(rejected_df) == bag([(2, "unknown_page_id"), (98, "unknown_page_id")])
    assert all(
        spark.catalog.databaseExists(f"{warehouse.namespace}_{layer}")
        for layer in ("stg", "ods", "dm")
    )


def test_restore_fails_on_duplicate_page_name_before_writing(spark, warehouse):
    with pytest.raises(ConstraintError, match="unique key of pages"):
        restore(warehouse, make_star(spark, [], ["A", "A"]))
    assert warehouse.projects.is_new()
