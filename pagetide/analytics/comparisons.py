"""Rank correlations for pairs derived from warehouse data rather than from requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.operators.dimensions import StarSchema, in_named_projects
from pagetide.operators.events import daily_summary, dated_events
from pagetide.operators.pairing import add_side_suffix, explode_paired_days
from pagetide.operators.ranking import (
    compute_rank_correlation,
    correlate_weeks_by_quarter,
)
from pagetide.operators.series import (
    daily_views,
    aggregate_page_days,
    max_measure,
    pack_weeks,
    unpack_weeks,
    pack_weekly_views,
)
from pagetide.schemas import CHANNEL_COUNTS
from pagetide.sources.scratch import materialize


def _daily_correlation_by_quarter(daily: DataFrame) -> DataFrame:
    return compute_rank_correlation(
        daily.withColumn("period", F.trunc("view_date", "quarter")),
        ["page_id", "period"],
        "days",
    )


def _top_page_weeks(weekly_views: DataFrame) -> DataFrame:
    """Return the weekly rows of each project's most viewed page, breaking ties by lowest page ID."""
    anchor_pages = (
        unpack_weeks(weekly_views, ["views"])
        .groupBy("project_id", "page_id")
        .agg(F.sum("views").alias("views"))
        .groupBy("project_id")
        .agg(F.min_by("page_id", F.struct(-F.col("views"), "page_id")).alias("page_id"))
    )
    return materialize(
        weekly_views.join(materialize(anchor_pages), ["project_id", "page_id"])
    )


def top_correlated_pages(
    star: StarSchema, top_n: int = 10, min_weeks: int = 10
) -> DataFrame:
    """Return the pages whose weekly totals correlate best with their project's most viewed page, per quarter.

    Including the week in the join key reduces skew from large projects. Spark applies the top-N limit within each
    task before shuffling a project's candidates to one partition.
    """
    page_projects = star.pages.select(
        F.col("id").alias("page_id"), "project_id"
    ).dropna()
    weekly_views = materialize(
        pack_weekly_views(star.fact).join(page_projects, "page_id")
    )
    join_keys = ["project_id", "week_start"]
    paired = (
        add_side_suffix(_top_page_weeks(weekly_views), "a", join_keys)
        .join(add_side_suffix(weekly_views, "b", join_keys), join_keys)
        .filter(F.col("page_id_a") != F.col("page_id_b"))
        .withColumnsRenamed({"page_id_a": "anchor_page_id", "page_id_b": "page_id"})
        .repartition("page_id")
    )
    rank_window = Window.partitionBy("project_id", "period").orderBy(
        F.desc("spearman_correlation"), "page_id"
    )
    return (
        correlate_weeks_by_quarter(
            explode_paired_days(paired), ["page_id", "anchor_page_id", "project_id"]
        )
        .filter((F.col("weeks") >= min_weeks) & F.isnotnull("spearman_correlation"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "project_id",
            "period",
            "place",
            "anchor_page_id",
            "page_id",
            "spearman_correlation",
        )
    )


def _correlate_across_projects(weekly_views: DataFrame, keys: list[str]) -> DataFrame:
    """Correlate packed weekly views between projects, matching rows on ``keys``.

    The output is inherently quadratic in the number of projects. Each join key has at most one row per project,
    regardless of the number of underlying pages or duplicates.
    """
    join_keys = [*keys, "week_start"]
    pair_keys = [*keys, "project_a", "project_b"]
    paired = add_side_suffix(weekly_views, "a", join_keys).join(
        add_side_suffix(weekly_views, "b", join_keys), join_keys
    )
    unique_pairs = paired.filter(F.col("project_a") < F.col("project_b")).repartition(
        *pair_keys
    )
    return correlate_weeks_by_quarter(explode_paired_days(unique_pairs), pair_keys)


def cross_project_correlation(star: StarSchema) -> DataFrame:
    """Compute the quarterly rank correlation of a title's weekly views for each pair of projects that share it."""
    titles = star.directory.dropna(subset=["project", "article"])
    project_count = F.count("*").over(Window.partitionBy("article"))
    shared_titles = materialize(
        titles.withColumn("projects", project_count).filter(F.col("projects") > 1)
    )
    weekly_views = in_named_projects(pack_weekly_views(star.fact), shared_titles)
    return _correlate_across_projects(
        weekly_views.selectExpr(
            "article AS page_name", "project", "week_start", "views"
        ),
        ["page_name"],
    )


def project_correlation_matrix(star: StarSchema) -> DataFrame:
    """Compute the quarterly rank correlation of total weekly views for each pair of projects."""
    page_days = unpack_weeks(
        in_named_projects(pack_weekly_views(star.fact), star.directory), ["views"]
    )
    return _correlate_across_projects(
        pack_weeks(page_days, ["project"], views=(F.sum, F.col("views"))), []
    )


def channel_correlation(fact: DataFrame) -> DataFrame:
    """Correlate desktop and mobile views per page and quarter, using days with all three channel counts."""
    mobile_measure = F.max, F.col("mobile_web_views") + F.col("mobile_app_views")
    complete_rows = fact.dropna(subset=CHANNEL_COUNTS)
    daily = aggregate_page_days(
        complete_rows,
        by_page=True,
        views_a=max_measure("desktop_views"),
        views_b=mobile_measure,
    )
    return _daily_correlation_by_quarter(daily)


def views_event_correlation(fact: DataFrame, events: DataFrame) -> DataFrame:
    """Correlate daily views with daily event counts per page and quarter, using days that have both."""
    daily_events = daily_summary(dated_events(events)).selectExpr(
        "event_date AS view_date", "event_count AS views_b"
    )
    # Safe to broadcast: one row per calendar day, regardless of feed size.
    event_counts = F.broadcast(materialize(daily_events))
    daily = daily_views(fact.join(event_counts, "view_date", "left_semi"), by_page=True)
    return _daily_correlation_by_quarter(
        daily.withColumnRenamed("views", "views_a").join(event_counts, "view_date")
    )
