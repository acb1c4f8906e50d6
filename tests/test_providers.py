"""Tests for two pageview providers sharing one warehouse. Their responses are synthetic."""

from datetime import timedelta

import pytest

from pagetide import cli
from pagetide.operators.dimensions import attach_names
from pagetide.plans.ingest import publish_landings
from pagetide.plans.monthly import ingest_and_load
from pagetide.sources.warehouse import Warehouse
from pagetide.streaming.pageviews import start_fact_merge_stream
from tests.support import JAN, NOON, answers, bag, body, make_df, make_raw_rows


@pytest.fixture
def mirror(spark, warehouse) -> Warehouse:
    return Warehouse(spark, warehouse.root, warehouse.namespace, provider="mirror")


def read_loaded_views(warehouse: Warehouse):
    return bag(
        attach_names(warehouse.fact.read(), warehouse.directory()).select(
            "article", "desktop_views"
        )
    )


def test_slice_completion_is_tracked_per_provider(spark, warehouse, mirror):
    for target, views in ((warehouse, 1), (mirror, 2)):
        ingest_and_load(
            target,
            make_df(
                spark, "api_responses", answers(1, "A", body(("2024010100", views)))
            ),
        )
    assert [
        target.raw.read().first().desktop_views for target in (warehouse, mirror)
    ] == [1, 2]
    assert (
        read_loaded_views(warehouse) == bag([("A", 2)])
        and warehouse.pages.read().count() == 1
    )


def test_providers_stream_independently_into_shared_fact_table(
    spark, warehouse, mirror
):
    earlier = NOON - timedelta(hours=1)
    mirror_rows = make_raw_rows("A", JAN, 2, earlier, days=1) + make_raw_rows(
        "B", JAN, 2, earlier, days=1
    )
    for target, rows in (
        (warehouse, make_raw_rows("A", JAN, 1, days=1)),
        (mirror, mirror_rows),
    ):
        publish_landings(target, make_df(spark, "raw_views", rows))
        query = start_fact_merge_stream(target, target.raw.stream())
        query.awaitTermination()
        assert query.lastProgress.batchId == 0
    assert read_loaded_views(warehouse) == bag([("A", 1), ("B", 2)])


def test_cli_writes_only_to_selected_provider(
    spark, warehouse, mirror, data_root, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    warehouse_args = [
        "--warehouse",
        warehouse.root,
        "--namespace",
        warehouse.namespace,
        "--provider",
        "Mirror",
    ]
    cli.main(["ingest", *warehouse_args, "--source", str(data_root / "sf0.001")])
    assert warehouse.raw.is_new() and not mirror.raw.is_new()
    assert (
        mirror.reports.read("unlanded_slices").columns
        and mirror.reports != warehouse.reports
    )


def test_rejects_invalid_provider_name(spark, warehouse):
    with pytest.raises(ValueError, match="provider"):
        Warehouse(spark, warehouse.root, provider="../other")
