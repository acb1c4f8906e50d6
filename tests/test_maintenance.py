import random

import pytest

from pagetide.operators import sequences
from pagetide.operators.key_changes import validate_rekeys, replay_page_rekeys
from pagetide.plans.maintenance import cascade_delete, cascade_update, dedupe_fact
from pagetide.plans.members import register_pages
from tests.support import (
    FEB,
    JAN,
    bag,
    make_df,
    make_daily_facts,
    make_star,
    stopped_at,
    store,
)


@pytest.fixture
def filled(spark, warehouse):
    """Return a warehouse with pages 1 and 2 in project 1, page 3 in project 2, and one orphaned fact row."""
    star = make_star(
        spark,
        make_daily_facts(1, [1])
        + make_daily_facts(2, [2], FEB)
        + make_daily_facts(3, [3])
        + make_daily_facts(9, [9]),
    )._replace(
        pages=make_df(spark, "dim_page", [(1, 1, "A"), (2, 1, "B"), (3, 2, "A")]),
        projects=make_df(spark, "dim_project", [(1, "en"), (2, "de")]),
    )
    store(warehouse, star)
    return warehouse


def make_change_requests(spark, change_type, *requests):
    """Build a key change DataFrame from (project_id, page_id, new_project_id, new_page_id) tuples."""
    return make_df(
        spark,
        "key_changes",
        [(index, change_type, *request) for index, request in enumerate(requests)],
    )


def test_project_delete_cascades_to_pages_and_facts_and_recovers_from_crash(
    spark, filled
):
    requests = make_change_requests(
        spark, "delete", (1, None, None, None), (None, 9, None, None)
    )
    with stopped_at("pages", "before"):
        cascade_delete(filled, requests)
    assert bag(filled.fact.read().select("page_id")) == bag([(3,), (9,)])
    for _ in range(2):
        cascade_delete(filled, requests)
        assert bag(filled.star().fact) == bag(
            make_daily_facts(3, [3]) + make_daily_facts(9, [9])
        )
        assert bag(filled.pages.read()) == bag([(3, 2, "A")])
        assert bag(filled.projects.read()) == bag([(2, "de")])


def test_deleted_ids_are_not_reused(spark, warehouse):
    names = make_df(spark, "project string, article string", [("en", "A")])
    for expected_id in (1, 2):
        assert register_pages(warehouse, names).first()[2:] == (
            expected_id,
            expected_id,
            True,
            True,
        )
        cascade_delete(
            warehouse,
            make_change_requests(spark, "delete", (expected_id, None, None, None)),
        )


def test_validate_rekeys_assigns_first_matching_verdict(spark):
    expected_verdicts = {
        (1, 10): "superseded",
        (1, 11): "accepted",
        (11, 12): "unknown_id",
        (2, 1): "target_in_use",
        (3, 30): "target_contested",
        (4, 30): "target_contested",
        (5, 10): "accepted",
    }
    requests = make_df(
        spark,
        "change_id long, old_id long, new_id long",
        [(n, *rekey) for n, rekey in enumerate(expected_verdicts)],
    )
    assert {
        row[1:3]: row.verdict
        for row in validate_rekeys(requests, spark.range(1, 6)).collect()
    } == expected_verdicts


@pytest.mark.parametrize(
    ("table", "moment"), [("fct_views", "during"), ("pages", "after")]
)
def test_interrupted_rekey_resumes_without_applying_chained_request(
    spark, filled, table, moment
):
    requests = make_change_requests(spark, "rekey", (2, 3, 20, 30), (20, 30, 21, 31))
    with stopped_at(table, moment):
        cascade_update(filled, requests)
    assert bag(cascade_update(filled, requests).select("verdict")) == {
        ("applied",): 2,
        ("unknown_id",): 2,
    }
    assert bag(filled.directory()) == bag(
        [("en", "A", 1, 1), ("en", "B", 1, 2), ("de", "A", 20, 30)]
    )
    assert dict(filled.fact.read().select("page_id", "all_access_views").collect()) == {
        1: 1,
        2: 2,
        30: 3,
        9: 9,
    }


def test_replay_page_rekeys_matches_sequential_reference(spark, monkeypatch):
    monkeypatch.setattr(sequences, "CHANGES_PER_BLOCK", 16)
    rng = random.Random(5)
    rekeys = [
        (rng.choice([0, rng.randrange(30)]), rng.randrange(30)) for _ in range(400)
    ]
    rekeys += [(100 + step, 100 + (step + 1) % 70) for step in range(70)]
    expected = {}
    for page_id in [*range(40), 100]:
        current_id, hops = page_id, 0
        for old_id, new_id in rekeys:
            if old_id == current_id:
                current_id, hops = new_id, hops + 1
        expected[page_id] = current_id, hops
    final_ids = [final_id for final_id, _ in expected.values()]
    requests = make_change_requests(
        spark,
        "rekey",
        *[(None, old_id, None, new_id) for old_id, new_id in rekeys],
        (None, 35, None, None)
    )
    replayed_df = replay_page_rekeys(
        requests, make_df(spark, "id bigint", [(page_id,) for page_id in expected])
    )
    assert expected[100] == (100, 70)
    assert bag(replayed_df) == bag(
        (page_id, final_id, hops, final_ids.count(final_id) > 1)
        for page_id, (final_id, hops) in expected.items()
    )


def test_dedupe_keeps_whole_rows_and_preserves_quarantine_on_rerun(spark, warehouse):
    expected_row = (JAN, 1, 2, None, 1, 9)
    null_key_row = (None, 1, 1, 1, 1, 3)
    warehouse.fact.append(
        make_df(
            spark,
            "fact_views",
            [
                expected_row,
                (JAN, 1, 1, 7, 1, 9),
                (JAN, 1, 50, 50, 50, None),
                null_key_row,
            ],
        )
    )
    assert dedupe_fact(warehouse).first().copies == 3
    assert dedupe_fact(warehouse).first().copies == 1
    assert bag(warehouse.star().fact) == bag([expected_row])
    assert bag(warehouse.quarantine.read("fct_views").drop("run_key")) == bag(
        [(*null_key_row, "null_key")]
    )
