"""Dimension lookups between page names and surrogate keys."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import constant_array
from pagetide.operators.skew import salted_join
from pagetide.schemas import PAGE_KEYS

PROJECT_KEY = ["project_name"]
PAGE_KEY = ["project_id", "page_name"]
NUMBERING_BUCKETS = 4096


class StarSchema(NamedTuple):
    """The fact table and its two dimensions."""

    fact: DataFrame
    pages: DataFrame
    projects: DataFrame

    @property
    def directory(self) -> DataFrame:
        return page_directory(self.pages, self.projects)


def page_directory(pages: DataFrame, projects: DataFrame) -> DataFrame:
    """Return (project, article, project_id, page_id) for every page. ``project`` is null if no project matches."""
    joined = pages.join(
        projects.select(F.col("id").alias("project_id"), "project_name"),
        "project_id",
        "left",
    )
    return joined.selectExpr(
        "project_name AS project", "page_name AS article", "project_id", "id AS page_id"
    )


def attach_page_id(df: DataFrame, directory: DataFrame, how: str = "left") -> DataFrame:
    return df.join(directory.select(*PAGE_KEYS, "page_id"), PAGE_KEYS, how)


def attach_names(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Prepend ``project`` and ``article`` columns, looked up by ``page_id``. Each is null if unknown."""
    return df.join(directory.select(*PAGE_KEYS, "page_id"), "page_id", "left").select(
        *PAGE_KEYS, *df.columns
    )


def in_named_projects(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Like ``attach_names``, but keep only pages with a non-null project name."""
    return df.join(
        directory.filter(F.isnotnull("project")).select(*PAGE_KEYS, "page_id"),
        "page_id",
    )


def attach_fact_names(
    fact: DataFrame, directory: DataFrame, how: str = "left"
) -> DataFrame:
    """Like ``attach_names``, but use a salted join because stored fact rows can be heavily skewed by page."""
    return salted_join(
        fact, directory.select(*PAGE_KEYS, "page_id"), "page_id", how
    ).select(*PAGE_KEYS, *fact.columns)


def distinct_pages(df: DataFrame) -> DataFrame:
    """Return the distinct (project, article) pairs where both are non-null."""
    return df.select(*PAGE_KEYS).dropna().distinct()


def with_stored_ids(
    names: DataFrame, pages: DataFrame, projects: DataFrame
) -> DataFrame:
    """Add ``project_id`` and ``page_id`` to (project, article). Each is null if missing from its dimension.

    Pages are first filtered to the requested titles, so a small batch never shuffles the whole dimension.
    """
    project_lookup = projects.selectExpr("project_name AS project", "id AS project_id")
    page_lookup = pages.selectExpr(
        "project_id", "page_name AS article", "id AS page_id"
    )
    page_lookup = page_lookup.join(names.select("article"), "article", "left_semi")
    joined = names.join(project_lookup, "project", "left").join(
        page_lookup, ["project_id", "article"], "left"
    )
    return joined.select(*PAGE_KEYS, "project_id", "page_id")


def assign_surrogate_keys(
    members: DataFrame, natural_key: Sequence[str], last_id: int, id_col: str = "id"
) -> DataFrame:
    """Assign consecutive ids starting at ``last_id + 1``. ``members`` must be unique on ``natural_key``.

    Each hash bucket is numbered independently and offset by the sizes of the preceding buckets. This avoids a
    single-partition window, and ids depend only on the set of keys, so task retries produce the same ids.
    """
    bucketed = members.withColumn(
        "bucket", F.pmod(F.xxhash64(*natural_key), NUMBERING_BUCKETS).cast("int")
    )
    bucket_sizes = dict(bucketed.groupBy("bucket").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(NUMBERING_BUCKETS)),
        initial=last_id,
    )
    row_number = F.row_number().over(Window.partitionBy("bucket").orderBy(*natural_key))
    surrogate_key = constant_array(offsets, "bigint")[F.col("bucket")] + row_number
    return bucketed.select(surrogate_key.alias(id_col), *members.columns)
