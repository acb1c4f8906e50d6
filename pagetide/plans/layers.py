"""Initialize a warehouse and restore its core tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.constraints import find_orphan_keys
from pagetide.operators.dimensions import StarSchema
from pagetide.operators.keyed import union_all
from pagetide.operators.skew import salted_join
from pagetide.plans.members import require_dimension_keys
from pagetide.sources.scratch import materialized
from pagetide.sources.table import Table
from pagetide.sources.warehouse import FACT, PAGES, PROJECTS, Warehouse

LAYERS = ("stg", "ods", "dm")
RESTORE_RUN = "restore"


def create_layers(warehouse: Warehouse) -> None:
    """Create the staging, operational and mart schemas, both dimensions and the fact table if they do not exist."""
    for layer in LAYERS:
        warehouse.layer(layer)
    for spec in (PROJECTS, PAGES, FACT):
        warehouse.table(spec).refresh()


def _restore_child_table(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    foreign_key: str,
    parent_table: Table,
) -> DataFrame:
    """Overwrite the table with rows whose foreign key is valid or null; quarantine and return the orphans.

    Rows are split by joining to the orphan keys, which are usually few, to avoid shuffling a large table.
    """
    with materialized(
        find_orphan_keys(df, foreign_key, parent_table.read()).select(foreign_key)
    ) as orphan_keys_df:
        orphans_df = salted_join(
            df, orphan_keys_df, foreign_key, "left_semi"
        ).withColumn("problem", F.lit(f"unknown_{foreign_key}"))
        warehouse.quarantine.write(table.spec.name, RESTORE_RUN, orphans_df)
        table.overwrite(salted_join(df, orphan_keys_df, foreign_key, "left_anti"))
    return warehouse.quarantine.read(table.spec.name, RESTORE_RUN)


def _count_restored_rows(table: Table, rejected_df: DataFrame | None) -> DataFrame:
    outcomes_df = table.read().select(F.lit(True).alias("stored"))
    if rejected_df is not None:
        outcomes_df = outcomes_df.unionByName(
            rejected_df.select(F.lit(False).alias("stored"))
        )
    return outcomes_df.select(
        F.lit(f"{table.spec.layer}.{table.spec.name}").alias("table_name"),
        F.count_if("stored").alias("rows_stored"),
        F.count_if(~F.col("stored")).alias("rows_rejected"),
    )


def restore(warehouse: Warehouse, source: StarSchema) -> DataFrame:
    """Overwrite projects, pages and facts from ``source``; return stored and rejected row counts.

    A primary or unique key violation fails the run before anything is written. Orphan rows are quarantined
    under their table's name, so rejecting a page also rejects its facts.
    """
    create_layers(warehouse)
    projects = warehouse.projects
    pages = warehouse.pages
    fact = warehouse.fact
    require_dimension_keys(source.projects, source.pages)
    projects.overwrite(source.projects)
    rejected_pages_df = _restore_child_table(
        warehouse, pages, source.pages, "project_id", projects
    )
    rejected_facts_df = _restore_child_table(
        warehouse, fact, source.fact, "page_id", pages
    )
    return union_all(
        [
            _count_restored_rows(projects, None),
            _count_restored_rows(pages, rejected_pages_df),
            _count_restored_rows(fact, rejected_facts_df),
        ]
    )
