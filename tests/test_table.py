from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from pagetide.sources import files
from pagetide.sources.table import TableSpec
from pagetide.sources.warehouse import Warehouse
from tests.support import (
    FEB,
    JAN,
    MAR,
    bag,
    get_executed_plan,
    make_df,
    reopen_warehouse,
    stopped_at,
)

SCHEMA = "day date, name string, value bigint"
MONTHLY = TableSpec("ods", "monthly", SCHEMA, "day", ("name",))
FLAT = TableSpec("ods", "flat", SCHEMA)
BUCKETED_SPEC = TableSpec(
    "ods", "bucketed", SCHEMA, "day", ("name",), bucket_by=("name",)
)
ROWS = [
    (JAN, "007", 1),
    (JAN, "007", 1),
    (JAN, "b", 2),
    (FEB, "007", 3),
    (None, "007", 4),
]


@pytest.fixture(params=[MONTHLY, FLAT, BUCKETED_SPEC], ids=lambda spec: spec.name)
def table(request, spark, warehouse):
    seeded_table = warehouse.table(request.param)
    seeded_table.append(make_df(spark, SCHEMA, ROWS).select("value", "name", "day"))
    return seeded_table


def test_replace_upserts_over_duplicate_keys_and_is_idempotent(spark, table):
    batch = [(JAN, "007", 10), (FEB, "b", 20), (MAR, "c", 30)]
    for _ in range(2):
        table.replace(make_df(spark, SCHEMA, batch), ["day", "name"])
        assert bag(table.read()) == bag(ROWS[2:] + batch)


def test_replace_with_empty_batch_is_noop(spark, table):
    table.replace(make_df(spark, SCHEMA, []), ["day", "name"])
    assert bag(table.read()) == bag(ROWS)


def test_delete_persists_even_when_partition_becomes_empty(spark, warehouse, table):
    table.delete(make_df(spark, "name string", [("007",)]))
    assert (
        bag(table.read())
        == bag(reopen_warehouse(warehouse).table(table.spec).read())
        == bag([(JAN, "b", 2)])
    )


def test_overwrite_can_read_from_target_table(table):
    table.overwrite(table.read().filter("value < 3").distinct())
    assert bag(table.read()) == bag(ROWS[1:3])


def test_next_writer_recovers_interrupted_overwrite_once(spark, warehouse, table):
    with stopped_at(table.spec.name, "during"):
        table.overwrite(table.read().filter("value < 3"))
    with pytest.raises(RuntimeError, match="half overwritten"):
        reopen_warehouse(warehouse, read_only=True).table(table.spec).read()
    reopened_table = reopen_warehouse(warehouse).table(table.spec)
    assert bag(reopened_table.read()) == bag(ROWS[:3])
    reopened_table.append(make_df(spark, SCHEMA, [(JAN, "c", 5)]))
    assert reopened_table.read().count() == 4


def test_replace_discovers_and_preserves_partition_written_via_another_catalog(
    spark, warehouse, table
):
    external_rows = [(MAR, "theirs", 1)]
    local_rows = [(MAR, "ours", 2)]
    reopen_warehouse(warehouse).table(table.spec).append(
        make_df(spark, SCHEMA, external_rows)
    )
    table.replace(make_df(spark, SCHEMA, local_rows), ["day", "name"])
    assert bag(table.read()) == bag(ROWS + external_rows + local_rows)


def test_overwrite_leaves_table_unchanged_when_query_fails(table):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(
            table.read().selectExpr("day", "name", "value DIV (value - 3) AS value")
        )
    assert bag(table.read()) == bag(ROWS)


def test_staged_replaces_stale_staging_table_and_cleans_up(spark, warehouse):
    table = warehouse.table(FLAT)
    staging_layer = warehouse.layer("stg")
    staging_table_name = f"{staging_layer.name}.tmp_flat_20240101"
    spark.catalog.createTable(
        staging_table_name, f"{warehouse.root}/leftover", "parquet", table.schema
    )
    with table.staged(make_df(spark, SCHEMA, ROWS), "20240101") as staged_df:
        assert bag(staged_df) == bag(spark.table(staging_table_name)) == bag(ROWS)
    assert not spark.catalog.tableExists(staging_table_name)
    assert files.list_children(spark, staging_layer.folder) == []


@pytest.mark.parametrize("table", [MONTHLY], indirect=True)
class TestMonths:
    def test_replace_rewrites_only_partitions_with_matching_keys(self, spark, table):
        files_before = set(table.read().inputFiles())
        table.replace(
            make_df(spark, SCHEMA, [(JAN, "b", 10), (FEB, "b", 20)]), ["day", "name"]
        )
        assert [
            path.split("/")[-2]
            for path in files_before - set(table.read().inputFiles())
        ] == [f"month_start={JAN}"]

    def test_read_days_prunes_month_partitions(self, table):
        filtered_df = table.read_days(date(2024, 1, 2), FEB)
        assert bag(filtered_df) == bag([ROWS[3]])
        assert "PartitionFilters: [isnotnull(month_start" in get_executed_plan(
            filtered_df
        )
        assert bag(table.read([date(2024, 2, 9), None])) == bag(ROWS[3:])


@pytest.mark.parametrize("table", [BUCKETED_SPEC], indirect=True)
class TestBuckets:
    def test_reopened_table_keeps_original_bucket_count(self, spark, warehouse, table):
        reopened_table = reopen_warehouse(warehouse, buckets=7).table(BUCKETED_SPEC)
        reopened_table.replace(make_df(spark, SCHEMA, ROWS[:1]), ["day", "name"])
        assert reopened_table.buckets == table.buckets and bag(
            reopened_table.read()
        ) == bag(ROWS[1:])

    def test_replace_key_must_include_bucket_columns(self, spark, table):
        with pytest.raises(ValueError, match="must include day, name"):
            table.replace(make_df(spark, SCHEMA, ROWS), ["day"])

    def test_merge_rejects_writes_to_unread_partitions(self, spark, table):
        with pytest.raises(ValueError, match="outside the parts"):
            table.merge(
                make_df(spark, SCHEMA, ROWS[:1]),
                lambda df: df.withColumn("day", F.lit(FEB)),
            )
        assert bag(table.read()) == bag(ROWS)


def test_unbucketed_partitions_remain_usable_with_bucketed_spec(spark, warehouse):
    warehouse.table(MONTHLY).append(make_df(spark, SCHEMA, ROWS))
    table = reopen_warehouse(warehouse).table(replace(MONTHLY, bucket_by=("name",)))
    table.replace(make_df(spark, SCHEMA, ROWS[:1]), ["day", "name"])
    assert bag(table.read()) == bag(ROWS[1:])


def test_read_only_warehouse_rejects_missing_root_and_writes(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, f"{warehouse.root}/misspelt", read_only=True)
    with pytest.raises(PermissionError):
        reopen_warehouse(warehouse, read_only=True).table(FLAT).append(
            make_df(spark, SCHEMA, ROWS)
        )


def test_rejects_conflicting_or_invalid_namespace(spark, warehouse, tmp_path):
    warehouse.layer("ods")
    with pytest.raises(ValueError, match="already lives"):
        Warehouse(spark, str(tmp_path), warehouse.namespace).layer("ods")
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, str(tmp_path), "a; DROP SCHEMA b")


def test_rejects_path_traversal_in_run_key(spark, warehouse):
    with pytest.raises(ValueError, match="run key"):
        warehouse.quarantine.write("events", "x/../..", spark.range(1))


def test_root_path_supports_spaces_and_quotes(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "team's data"), "spaced").table(
        BUCKETED_SPEC
    )
    table.append(make_df(spark, SCHEMA, ROWS))
    table.replace(make_df(spark, SCHEMA, ROWS[:1]), ["day", "name"])
    assert bag(table.read()) == bag(ROWS[1:])
