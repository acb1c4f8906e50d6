"""Get-or-create operations for members of the project and page dimensions."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.constraints import Key, require_valid_keys
from pagetide.operators.dimensions import (
    PAGE_KEY,
    PROJECT_KEY,
    assign_surrogate_keys,
    distinct_pages,
    with_stored_ids,
)
from pagetide.schemas import PAGE_KEYS
from pagetide.sources.scratch import materialize, materialized
from pagetide.sources.table import TableSpec
from pagetide.sources.warehouse import Warehouse

ID_WATERMARKS = TableSpec("stg", "id_marks", "project_id bigint, page_id bigint")


class MaxIds(NamedTuple):
    project_id: int
    page_id: int


def require_dimension_keys(projects: DataFrame, pages: DataFrame) -> None:
    """Raise ``ConstraintError`` if either dimension violates its primary key or unique key."""
    require_valid_keys(
        {
            "primary key of projects": Key(projects, ["id"], primary=True),
            "unique key of projects": Key(projects, PROJECT_KEY, primary=False),
            "primary key of pages": Key(pages, ["id"], primary=True),
            "unique key of pages": Key(pages, PAGE_KEY, primary=False),
        }
    )


def get_max_ids(warehouse: Warehouse, remember: bool = False) -> MaxIds:
    """Return the highest project id and page id ever stored or referenced, with a minimum of 0.

    Jobs set ``remember`` to persist them as watermarks before deleting or changing ids, so that no id is reused. The
    fact table is scanned only to initialize the watermarks; after that, all its ids come from the page dimension.
    """
    watermarks = warehouse.table(ID_WATERMARKS)
    is_first_run = watermarks.is_new()
    ids = watermarks.read().unionByName(
        warehouse.pages.read().selectExpr("project_id", "id AS page_id")
    )
    ids = ids.unionByName(
        warehouse.projects.read().selectExpr("id AS project_id"),
        allowMissingColumns=True,
    )
    if is_first_run:
        ids = ids.unionByName(
            warehouse.fact.read().select("page_id"), allowMissingColumns=True
        )
    max_ids = MaxIds(
        *ids.agg(
            *[F.greatest(F.max(name), F.lit(0)) for name in MaxIds._fields]
        ).first()
    )
    if remember or is_first_run:
        watermarks.append(
            warehouse.spark.sql(
                "SELECT :project_id AS project_id, :page_id AS page_id",
                max_ids._asdict(),
            )
        )
    return max_ids


def _assign_surrogate_keys(
    new_members: DataFrame, max_ids: MaxIds, has_new_projects: bool
) -> DataFrame:
    with_ids = assign_surrogate_keys(
        new_members.drop("page_id"), PAGE_KEYS, max_ids.page_id, "page_id"
    )
    if not has_new_projects:
        return with_ids
    projects = new_members.filter("new_project").select("project").distinct()
    with_ids = with_ids.join(
        assign_surrogate_keys(projects, ["project"], max_ids.project_id),
        "project",
        "left",
    )
    return with_ids.withColumn("project_id", F.coalesce("project_id", "id")).drop("id")


def _insert_members(
    warehouse: Warehouse, new_members: DataFrame, has_new_projects: bool
) -> None:
    """Validate new members and append them to the dimensions.

    Only the new members are validated: their names are not yet stored, and their ids exceed all previous ids.
    """
    projects = (
        new_members.filter("new_project")
        .selectExpr("project_id AS id", "project AS project_name")
        .distinct()
    )
    pages = new_members.selectExpr(
        "page_id AS id", "project_id", "article AS page_name"
    )
    require_dimension_keys(projects, pages)
    if has_new_projects:
        warehouse.projects.append(projects)
    warehouse.pages.append(pages)


@contextmanager
def registered(warehouse: Warehouse, rows: DataFrame) -> Iterator[DataFrame]:
    """Get or create each page in ``rows``, and yield its ids with ``new_project`` and ``new_page`` flags.

    Existing members keep their ids. If a run fails between the two dimension writes, the next inserts the missing rows.
    """
    with ExitStack() as stack:
        names = stack.enter_context(materialized(distinct_pages(rows)))
        id_lookup = with_stored_ids(
            names, warehouse.pages.read(), warehouse.projects.read()
        )
        id_lookup = stack.enter_context(materialized(id_lookup))
        members = id_lookup.withColumns(
            {"new_project": F.isnull("project_id"), "new_page": F.isnull("page_id")}
        )
        if (
            first_new := members.filter("new_page")
            .orderBy(F.desc("new_project"))
            .first()
        ):
            new_members = _assign_surrogate_keys(
                members.filter("new_page"),
                get_max_ids(warehouse),
                first_new.new_project,
            )
            new_members = stack.enter_context(materialized(new_members))
            _insert_members(warehouse, new_members, first_new.new_project)
            members = members.filter(~F.col("new_page")).unionByName(new_members)
        yield members


def register_pages(
    warehouse: Warehouse, names: DataFrame, run_key: str = "latest"
) -> DataFrame:
    """Get or create each distinct (project, article), and return its ids with ``new_project`` and ``new_page`` flags.

    Rows with a null project or article are quarantined as ``names``.
    """
    null_name_rows = names.filter(F.isnull("project") | F.isnull("article"))
    warehouse.quarantine.write(
        "names", run_key, null_name_rows.withColumn("problem", F.lit("null_name"))
    )
    with registered(warehouse, names) as members:
        return materialize(members)


def register_page(warehouse: Warehouse, project: str, article: str) -> int:
    """Return a page's id, creating the project and then the page if they do not exist."""
    name_df = (
        warehouse.spark.range(1).select(F.lit(project), F.lit(article)).toDF(*PAGE_KEYS)
    )
    with registered(warehouse, name_df) as members:
        return members.first().page_id
