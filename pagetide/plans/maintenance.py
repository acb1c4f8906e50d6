"""Dimension and fact table maintenance: cascading deletes, key updates and deduplication."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import month_start
from pagetide.operators.constraints import key_violations, require_no_violations
from pagetide.operators.key_changes import (
    pages_to_delete,
    projects_to_delete,
    rekey_requests,
    validate_rekeys,
)
from pagetide.operators.keyed import max_per_key, remap_ids, union_all
from pagetide.operators.landings import MAX_TOTAL_ORDER
from pagetide.operators.series import drop_null_keys
from pagetide.operators.skew import salted_join
from pagetide.plans.members import get_max_ids
from pagetide.schemas import VIEW_COUNTS, PAGE_DAY_KEYS
from pagetide.sources.scratch import materialize, materialized
from pagetide.sources.table import Table, TableSpec
from pagetide.sources.tasks import get_input_bytes, limit_task_size
from pagetide.sources.warehouse import FACT_LINEAGE_COLUMNS, Warehouse

REKEY_LOG = TableSpec(
    "stg",
    "rekey_log",
    "dimension string, change_id bigint, old_id bigint, new_id bigint, verdict string",
)


def cascade_delete(warehouse: Warehouse, changes: DataFrame) -> None:
    """Delete the requested projects and pages along with all dependent rows.

    Child rows are deleted first, so an interrupted run leaves no orphans and a rerun can still find the dimension
    members left to delete.
    """
    get_max_ids(warehouse, remember=True)
    with materialized(
        pages_to_delete(changes, warehouse.pages.read(), warehouse.projects.read())
    ) as pages:
        page_ids = pages.toDF("page_id")
        warehouse.fact.update(
            page_ids, lambda df: salted_join(df, page_ids, "page_id", "left_anti")
        )
        warehouse.pages.delete(pages)
    warehouse.projects.delete(projects_to_delete(changes, warehouse.projects.read()))


def _rekey_facts(fact: Table, id_map: DataFrame) -> None:
    """Remap page ids in the fact table.

    A new id may belong in another bucket, so the source and target partitions are rewritten together.
    """
    id_map = id_map.select(F.col("old_id").alias("page_id"), "new_id")
    keys = (
        fact.read()
        .select("page_id", month_start("view_date").alias("view_date"))
        .distinct()
    )
    affected = keys.join(id_map, "page_id").select(
        "view_date", F.explode(F.array("page_id", "new_id")).alias("page_id")
    )
    mapped_id = F.coalesce("new_id", "page_id")
    fact.merge(
        affected,
        lambda df: salted_join(df, id_map, "page_id", "left").withColumn(
            "page_id", mapped_id
        ),
    )


def _apply_accepted_rekeys(warehouse: Warehouse) -> None:
    log = warehouse.table(REKEY_LOG)
    accepted = log.read().filter(F.col("verdict") == "accepted")
    if accepted.isEmpty():
        return
    project_id_map, page_id_map = (
        accepted.filter(F.col("dimension") == name) for name in ("project", "page")
    )
    projects = remap_ids(warehouse.projects.read(), "id", project_id_map)
    pages = remap_ids(
        remap_ids(warehouse.pages.read(), "id", page_id_map),
        "project_id",
        project_id_map,
    )
    require_no_violations(
        {
            f"primary key of {warehouse.projects.name}": key_violations(
                projects, ["id"], primary=True
            ),
            f"primary key of {warehouse.pages.name}": key_violations(
                pages, ["id"], primary=True
            ),
        }
    )
    get_max_ids(warehouse, remember=True)
    _rekey_facts(warehouse.fact, page_id_map)
    warehouse.pages.overwrite(pages)
    warehouse.projects.overwrite(projects)
    log.overwrite(log.read().replace("accepted", "applied", "verdict"))


def cascade_update(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Update project and page ids, and all foreign keys that reference them, in one batch. Return the rekey log.

    Validation results are logged before any table changes, so an interrupted run resumes from the log instead of
    revalidating against partially updated dimensions. Requests that are already in the log are skipped.
    """
    log = warehouse.table(REKEY_LOG)
    _apply_accepted_rekeys(warehouse)

    def validate_new_requests(dimension: str, dimension_table: Table) -> DataFrame:
        logged = log.read().filter(F.col("dimension") == dimension)
        requests = rekey_requests(changes, dimension).join(
            logged, "change_id", "left_anti"
        )
        return validate_rekeys(requests, dimension_table.read()).withColumn(
            "dimension", F.lit(dimension)
        )

    results = union_all(
        [
            validate_new_requests("project", warehouse.projects),
            validate_new_requests("page", warehouse.pages),
        ]
    )
    log.overwrite(log.read().unionByName(results))
    _apply_accepted_rekeys(warehouse)
    return log.read()


def dedupe_fact(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the fact table by page and day, keeping the highest counts. Return the rows with a ``copies`` count.

    Rows with a null key are quarantined under the fact table's name. Only partitions with duplicates or null keys are
    rewritten. A single shuffle co-locates both the duplicates of each key and the rows of each table partition.
    """
    fact = warehouse.fact
    null_key_rows = (
        fact.read()
        .filter(F.isnull("page_id") | F.isnull("view_date"))
        .drop(*FACT_LINEAGE_COLUMNS)
    )
    # These rows are permanently deleted from the fact table, so a later run must not overwrite this run's quarantine.
    run_key = f"dedupe_{uuid.uuid4().hex}"
    warehouse.quarantine.write(
        fact.spec.name, run_key, null_key_rows.withColumn("problem", F.lit("null_key"))
    )
    valid_rows = drop_null_keys(fact.read())
    with limit_task_size(warehouse.spark, get_input_bytes(valid_rows)):
        partitioned, group_keys = fact.ranged(valid_rows, PAGE_DAY_KEYS)
        deduped = materialize(
            max_per_key(
                partitioned, group_keys, MAX_TOTAL_ORDER, F.count("*").alias("copies")
            )
        )
        partitions = fact.parts_of(
            union_all(
                df.select(*PAGE_DAY_KEYS)
                for df in (null_key_rows, deduped.filter("copies > 1"))
            )
        )
        fact.rewrite(partitions, fact.in_parts(deduped, partitions), gathered=True)
    return deduped.select(*PAGE_DAY_KEYS, *VIEW_COUNTS, "copies")
