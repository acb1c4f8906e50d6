"""Operational monitoring reports: load latency, freshness, missing data and duplicate page registrations."""

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.analytics.quality import series_gaps
from pagetide.functions.dates import month_start
from pagetide.operators.dimensions import (
    StarSchema,
    attach_page_id,
    distinct_pages,
    in_named_projects,
)
from pagetide.operators.series import drop_null_keys
from pagetide.schemas import PAGE_KEYS, SLICE_KEYS
from pagetide.sources.scratch import materialize

# Tolerance for differences between means caused by floating-point summation order.
MART_TOLERANCE = 1e-9


def backfill_slices(star: StarSchema) -> DataFrame:
    """Return the monthly slices needed to backfill gaps in the fact table, each with its ``missing_days`` count."""
    months = F.explode(
        F.sequence(
            month_start("gap_start"), month_start("gap_end"), F.expr("INTERVAL 1 MONTH")
        )
    )
    overlap_days = (
        F.datediff(
            F.least("gap_end", F.last_day("interval_start")),
            F.greatest("gap_start", "interval_start"),
        )
        + 1
    )
    gaps = series_gaps(star.fact).withColumn("interval_start", months)
    missing_counts = gaps.groupBy("page_id", "interval_start").agg(
        F.sum(overlap_days).alias("missing_days")
    )
    slices = in_named_projects(missing_counts, star.directory).dropna(subset="article")
    return slices.select(
        *SLICE_KEYS,
        F.add_months("interval_start", 1).alias("interval_end"),
        "missing_days",
    )


def page_freshness(
    tracked_pages: DataFrame, star: StarSchema, grace_days: int = 1
) -> DataFrame:
    """Report how many days each tracked page's latest date lags the latest date across all pages.

    ``status`` is ``unregistered``, ``never_loaded``, ``behind`` or ``current``. The default one-day grace period
    accounts for the first day of the next month, which only unclipped loads include.
    """
    last_dates = materialize(
        drop_null_keys(star.fact)
        .groupBy("page_id")
        .agg(F.max("view_date").alias("last_date"))
    )
    (max_date,) = last_dates.agg(F.max("last_date")).first()
    days_behind = F.datediff(F.lit(max_date), "last_date")
    status = (
        F.when(F.isnull("page_id"), "unregistered")
        .when(F.isnull("last_date"), "never_loaded")
        .when(days_behind > grace_days, "behind")
        .otherwise("current")
    )
    pages = attach_page_id(distinct_pages(tracked_pages), star.directory).join(
        last_dates, "page_id", "left"
    )
    return pages.select(
        *PAGE_KEYS,
        "page_id",
        "last_date",
        days_behind.alias("days_behind"),
        status.alias("status"),
    )


def load_latency(runs: DataFrame) -> DataFrame:
    """Report slice counts, failed attempts and hours from interval end to first successful load, per interval."""
    is_successful_load = (F.col("job") == "load") & (F.col("run_state") == "success")
    latency_hours = (
        F.timestamp_diff(
            "SECOND", F.col("interval_end").cast("timestamp_ntz"), "logged_at"
        )
        / 3600
    )
    slice_stats = runs.groupBy(*SLICE_KEYS).agg(
        F.count_if(F.col("run_state") == "failed").alias("failures"),
        F.min(F.when(is_successful_load, latency_hours)).alias("hours"),
    )
    return slice_stats.groupBy("interval_start").agg(
        F.count("*").alias("slices"),
        F.count("hours").alias("loaded_slices"),
        F.sum("failures").alias("failed_attempts"),
        F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"),
    )


def mart_discrepancies(
    stored: DataFrame, recomputed: DataFrame, value_col: str
) -> DataFrame:
    """Reconcile a stored mart against the feed on ``value_col`` and return the mismatched days.

    ``problem`` is ``missing`` (no mart row), ``doubled`` (duplicate mart rows), ``no_events`` (no source events)
    or ``stale`` (values differ).
    """
    mart_by_day = stored.dropna(subset="event_date").groupBy("event_date")
    mart_by_day = mart_by_day.agg(
        F.count("*").alias("rows"),
        F.max(value_col).cast("double").alias("stored_value"),
    )
    feed_by_day = recomputed.select(
        "event_date",
        F.lit(True).alias("seen"),
        F.col(value_col).cast("double").alias("feed_value"),
    )
    stored_value = F.col("stored_value")
    feed_value = F.col("feed_value")
    problem = (
        F.when(F.isnull("rows"), "missing")
        .when(F.col("rows") > 1, "doubled")
        .when(F.isnull("seen"), "no_events")
        .when(
            (stored_value.isNull() != feed_value.isNull())
            | (F.abs(stored_value - feed_value) > MART_TOLERANCE),
            "stale",
        )
    )
    comparison = mart_by_day.join(feed_by_day, "event_date", "full").select(
        "event_date", problem.alias("problem"), stored_value, feed_value
    )
    return comparison.dropna(subset="problem")


def _normalise_name(name_col: str) -> Column:
    """Normalise a name for comparison: apply Unicode NFD, replace underscores with spaces, trim and lowercase."""

    @F.arrow_udf("string")
    def to_nfd(names: pa.Array) -> pa.Array:
        return pa.compute.utf8_normalize(names, "NFD")

    return F.lower(F.trim(F.translate(to_nfd(name_col), "_", " ")))


def find_name_variants(page_names: DataFrame) -> DataFrame:
    """Find pages whose names match after normalisation. Such variants split an article's history across series."""
    normalised_keys = ["plain_project", "plain_article"]
    pages = materialize(
        distinct_pages(page_names).withColumns(
            {f"plain_{name}": _normalise_name(name) for name in PAGE_KEYS}
        )
    )
    groups = pages.groupBy(*normalised_keys).agg(
        F.count("*").alias("spellings"), F.min(F.struct(*PAGE_KEYS)).alias("first")
    )
    return pages.join(
        materialize(groups.filter(F.col("spellings") > 1)), normalised_keys
    ).selectExpr(
        *PAGE_KEYS,
        "first.project AS group_project",
        "first.article AS group_article",
        "spellings",
    )
