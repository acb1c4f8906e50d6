"""Dashboard traffic aggregates by project and period. Duplicate fact rows are never double-counted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.dates import month_start, explode_periods
from pagetide.functions.statistics import quantile_estimates
from pagetide.operators.dimensions import StarSchema, in_named_projects
from pagetide.operators.series import (
    daily_views,
    aggregate_page_days,
    max_measure,
    drop_null_keys,
    presence_measure,
    unpack_weeks,
    pack_weekly_views,
)
from pagetide.schemas import CHANNEL_COUNTS
from pagetide.sources.scratch import materialize

PROJECT_MONTH = ["project", "view_month"]
# 2^14 registers give a relative standard error of 0.8%.
SKETCH_BITS = 14


def _view_month() -> Column:
    return month_start("view_date").alias("view_month")


def page_months(star: StarSchema) -> DataFrame:
    """Aggregate ``total_views`` and ``page_days`` by page and month, for pages in named projects."""
    by_page_month = daily_views(star.fact).groupBy("page_id", _view_month())
    totals = by_page_month.agg(
        F.sum("views").alias("total_views"), F.count("*").alias("page_days")
    )
    return in_named_projects(totals, star.directory)


def views_rollup(star: StarSchema) -> DataFrame:
    """Roll up views, page-days and distinct pages by project, year and month, with subtotals and a grand total."""
    monthly_views = page_months(star).withColumns(
        {"view_year": F.year("view_month"), "view_month": F.month("view_month")}
    )
    grain = F.lit(["month", "year", "project", "all"])[F.bit_count(F.grouping_id())]
    rollup = monthly_views.rollup("project", "view_year", "view_month").agg(
        grain.alias("grain"),
        F.sum("total_views").alias("total_views"),
        F.sum("page_days").alias("page_days"),
        F.count_distinct("page_id").alias("page_count"),
    )
    return rollup.select(
        "grain",
        "project",
        "view_year",
        "view_month",
        "total_views",
        "page_days",
        "page_count",
    )


def channel_mix(star: StarSchema) -> DataFrame:
    """Compute views per channel and the combined mobile web and app share, by project and month."""
    days = aggregate_page_days(
        star.fact,
        stored=presence_measure(),
        **{name: max_measure(name) for name in CHANNEL_COUNTS}
    )
    channel_sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in CHANNEL_COUNTS
    ]
    page_totals = days.groupBy("page_id", _view_month()).agg(*channel_sums)
    desktop, web, app = map(F.col, CHANNEL_COUNTS)
    project_totals = (
        in_named_projects(page_totals, star.directory)
        .groupBy("project", "view_month")
        .agg(*channel_sums)
    )
    return project_totals.withColumn(
        "mobile_share", F.try_divide(web + app, desktop + web + app)
    )


def _previous_month_ranks(monthly_views: DataFrame, top_pages: DataFrame) -> DataFrame:
    """Compute each top page's rank in the previous month by counting the pages that sort at or before it."""
    previous_month = monthly_views.select(
        "project",
        F.add_months("view_month", 1).alias("view_month"),
        "page_id",
        F.struct((-F.col("total_views")).alias("views"), "page_id").alias("standing"),
    )
    top_page_sort_keys = materialize(
        previous_month.join(top_pages, [*PROJECT_MONTH, "page_id"], "left_semi")
    )
    return (
        previous_month.select(*PROJECT_MONTH, F.col("standing").alias("rival"))
        .join(top_page_sort_keys, PROJECT_MONTH)
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy("view_month", "page_id")
        .agg(F.count("*").cast("int").alias("previous_place"))
    )


def top_pages_by_month(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return each project's most viewed pages per month, with their previous month's rank among all its pages.

    No single task ranks a whole project: Spark applies the top-N limit within each task before the shuffle.
    """
    monthly_views = materialize(page_months(star).drop("page_days"))
    rank = F.row_number().over(
        Window.partitionBy(*PROJECT_MONTH).orderBy(F.desc("total_views"), "page_id")
    )
    top_pages = materialize(
        monthly_views.withColumn("place", rank).filter(F.col("place") <= top_n)
    )
    return top_pages.join(
        _previous_month_ranks(monthly_views, top_pages),
        ["view_month", "page_id"],
        "left",
    ).select(
        *PROJECT_MONTH, "place", "page_id", "article", "total_views", "previous_place"
    )


def view_quantiles(star: StarSchema) -> DataFrame:
    """Count page-days and estimate the median and upper quantiles of daily views, by project and month."""
    weeks = in_named_projects(pack_weekly_views(star.fact), star.directory)
    by_project_month = (
        unpack_weeks(weeks, ["views"])
        .dropna(subset="views")
        .groupBy("project", _view_month())
    )
    return by_project_month.agg(
        F.count("*").alias("page_days"), *quantile_estimates("views")
    )


def active_pages(fact: DataFrame) -> DataFrame:
    """Estimate the number of distinct pages viewed in each week, month, quarter and year.

    One scan of the fact table builds weekly HyperLogLog sketches, split at month boundaries, to merge per period.
    """
    active = drop_null_keys(fact).filter(F.greatest(*CHANNEL_COUNTS) > 0)
    segment_start = F.greatest(
        F.trunc("view_date", "week"), month_start("view_date")
    ).alias("day")
    sketches = active.groupBy(segment_start).agg(
        F.hll_sketch_agg("page_id", SKETCH_BITS).alias("pages")
    )
    by_period = sketches.select(
        explode_periods("day", "week", "month", "quarter", "year"), "pages"
    ).groupBy("grain", "period")
    return by_period.agg(
        F.hll_sketch_estimate(F.hll_union_agg("pages")).alias("active_pages")
    )
