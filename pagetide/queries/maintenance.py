"""Queries that delete dimension members, change their ids and deduplicate the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.dimensions import attach_page_id
from pagetide.operators.key_changes import replay_page_rekeys
from pagetide.operators.keyed import union_all
from pagetide.plans import maintenance
from pagetide.plans.members import register_pages
from pagetide.queries.trial import DIMENSION_TABLES, STAR_TABLES, create_temp_warehouse
from pagetide.schemas import PAGE_KEYS
from pagetide.sources.dataset import Dataset


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested deletes and return the remaining projects, pages and fact row counts per page."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(dataset, *STAR_TABLES)
    maintenance.cascade_delete(warehouse, dataset.table("key_changes"))
    fact, pages, projects = warehouse.star()
    members = union_all(
        [
            projects.selectExpr("'dim_project' AS table_name", "id AS member_id"),
            pages.selectExpr("'dim_page' AS table_name", "id AS member_id"),
            fact.selectExpr("'fact_views' AS table_name", "page_id AS member_id"),
        ]
    )
    return members.groupBy("table_name", "member_id").agg(
        F.count("*").alias("row_count")
    )


def cascade_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested id changes and return each page's old and new id, project and fact row count."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(dataset, *STAR_TABLES)
    results = maintenance.cascade_update(warehouse, dataset.table("key_changes"))
    id_mapping = results.filter(
        "dimension = 'page' AND verdict = 'applied'"
    ).selectExpr("old_id", "new_id AS id")
    fact_counts = (
        warehouse.fact.read()
        .groupBy(F.col("page_id").alias("id"))
        .agg(F.count("*").alias("fact_rows"))
    )
    return (
        warehouse.pages.read()
        .join(id_mapping, "id", "left")
        .join(fact_counts, "id", "left")
        .fillna({"fact_rows": 0})
        .selectExpr(
            "coalesce(old_id, id) AS old_page_id",
            "id AS page_id",
            "project_id",
            "fact_rows",
        )
    )


def register_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked page's id before the deletes and after re-registration. Deleted ids are never reused."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(dataset, *DIMENSION_TABLES)
    maintenance.cascade_delete(warehouse, dataset.table("key_changes"))
    registered = register_pages(
        warehouse, dataset.table("tracked_pages")
    ).withColumnRenamed("page_id", "current_id")
    outcome = (
        F.when(F.isnull("page_id"), "new")
        .when(F.col("new_page"), "recreated")
        .otherwise("kept")
    )
    return attach_page_id(registered, dataset.star().directory).select(
        *PAGE_KEYS,
        F.col("page_id").alias("old_page_id"),
        F.col("current_id").alias("page_id"),
        outcome.alias("outcome")
    )


def replay_id_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chained id changes to each page's final id."""
    dataset = Dataset(spark, data_dir)
    return replay_page_rekeys(dataset.table("key_changes"), dataset.table("dim_page"))


def dedupe_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table to one row per page and day, with the original row count for each key."""
    return maintenance.dedupe_fact(
        create_temp_warehouse(Dataset(spark, data_dir), "fact_views")
    )
