"""Resolve delete and rekey requests against the dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.sequences import resolve_id_chains
from pagetide.sources.scratch import materialize


def _delete_requests(changes: DataFrame, id_col: str) -> DataFrame:
    return (
        changes.filter(F.col("change_kind") == "delete")
        .select(F.col(id_col).alias("id"))
        .distinct()
    )


def projects_to_delete(changes: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the ``id`` of each existing project with a delete request."""
    return projects.join(
        _delete_requests(changes, "project_id"), "id", "left_semi"
    ).select("id")


def pages_to_delete(
    changes: DataFrame, pages: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return the ``id`` of each existing page to delete, either directly or by cascade from its project."""
    direct = pages.join(_delete_requests(changes, "page_id"), "id", "left_semi")
    cascaded = pages.join(
        projects_to_delete(changes, projects).toDF("project_id"),
        "project_id",
        "left_semi",
    )
    return direct.select("id").unionByName(cascaded.select("id")).distinct()


def rekey_requests(changes: DataFrame, dimension: str) -> DataFrame:
    """Return (change_id, old_id, new_id) for the complete rekey requests of the ``project`` or ``page`` dimension."""
    rekeys = changes.filter(F.col("change_kind") == "rekey")
    return rekeys.selectExpr(
        "change_id", f"{dimension}_id AS old_id", f"new_{dimension}_id AS new_id"
    ).dropna()


def _duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated values of ``column``, materialized so joins can broadcast them or split a skewed key."""
    duplicates = df.groupBy(column).count().filter(F.col("count") > 1)
    return materialize(duplicates.select(column, F.lit(True).alias("collides")))


def validate_rekeys(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each request in a batch, validating against the current members without chaining.

    The first matching verdict applies: ``unknown_id``, ``superseded`` by a later request for the same id,
    ``target_in_use`` by a member, ``target_contested`` by another request, or ``accepted``. Accepted old and new
    ids never overlap, so applying them is idempotent.
    """
    latest = requests.groupBy("old_id").agg(
        F.max(F.struct("change_id", "new_id")).alias("last")
    )
    candidates = materialize(
        latest.join(members.select(F.col("id").alias("old_id")), "old_id").select(
            "old_id", "last.*"
        )
    )
    in_use = candidates.join(
        members.select(F.col("id").alias("new_id")), "new_id", "left_semi"
    )
    conflicting = candidates.join(
        _duplicate_values(candidates, "new_id"), "new_id", "left_semi"
    )
    flagged = requests.join(
        candidates.select("old_id", F.col("change_id").alias("winner")),
        "old_id",
        "left",
    )
    for flag, rejected in (("in_use", in_use), ("contested", conflicting)):
        flagged = flagged.join(
            rejected.select("change_id", F.lit(True).alias(flag)), "change_id", "left"
        )
    verdict = (
        F.when(F.isnull("winner"), "unknown_id")
        .when(F.col("winner") != F.col("change_id"), "superseded")
        .when(F.col("in_use"), "target_in_use")
        .when(F.col("contested"), "target_contested")
        .otherwise("accepted")
    )
    return flagged.select("change_id", "old_id", "new_id", verdict.alias("verdict"))


def replay_page_rekeys(changes: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each page's final id after replaying all rekeys in order, and whether it collides with another page."""
    id_mapping = resolve_id_chains(rekey_requests(changes, "page")).withColumnRenamed(
        "old_id", "page_id"
    )
    final_ids = (
        pages.select(F.col("id").alias("page_id"))
        .join(id_mapping, "page_id", "left")
        .select(
            "page_id", F.coalesce("new_id", "page_id").alias("final_page_id"), "hops"
        )
    )
    flagged = final_ids.join(
        _duplicate_values(final_ids, "final_page_id"), "final_page_id", "left"
    )
    return flagged.fillna({"hops": 0, "collides": False}).select(
        "page_id", "final_page_id", "hops", "collides"
    )
