"""Derive pending fetch, ingest and load work from the tracked pages, the responses and the run log."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import truncate_date
from pagetide.functions.urls import DEFAULT_SERVICE_URL, pageviews_url
from pagetide.schemas import CHANNELS, PAGE_KEYS, SLICE_KEYS

# Backfill start for pages without a start date.
DEFAULT_START = date(2020, 1, 1)
# One initial attempt plus three retries, an hour apart.
MAX_ATTEMPTS = 4
RETRY_DELAY = "INTERVAL 1 HOUR"

PROGRESS_COLUMNS = [
    "interval_end",
    "last_ingest",
    "last_landing",
    "last_load",
    "last_logged_at",
]


def deduplicate_tracked_pages(tracked_df: DataFrame) -> DataFrame:
    """Return one row per page with its earliest ``start_date``, dropping rows with null page keys."""
    start_date = F.coalesce("start_date", F.lit(DEFAULT_START))
    return (
        tracked_df.dropna(subset=PAGE_KEYS)
        .groupBy(*PAGE_KEYS)
        .agg(F.min(start_date).alias("start_date"))
    )


def build_backfill_slices(
    tracked_df: DataFrame, run_date: date, grain: str = "month"
) -> DataFrame:
    """Build a slice for every complete month or day between each page's start date and ``run_date``."""
    if grain not in ("month", "day"):
        raise ValueError(f"The grain is 'month' or 'day', not {grain!r}.")
    add_periods = F.add_months if grain == "month" else F.date_add
    start = add_periods(truncate_date(grain, F.date_sub("start_date", 1)), 1)
    end = truncate_date(grain, F.lit(run_date))
    num_periods = (
        F.months_between(end, start).cast("int")
        if grain == "month"
        else F.datediff(end, start)
    )
    return (
        deduplicate_tracked_pages(tracked_df)
        .filter(num_periods > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(0), num_periods - 1)))
        .select(*PAGE_KEYS, add_periods(start, F.col("step")).alias("interval_start"))
        .withColumn("interval_end", add_periods("interval_start", 1))
    )


def build_interval_slices(tracked_df: DataFrame, start: date, end: date) -> DataFrame:
    """Build the slices for a single run: one per page tracked from ``start`` or earlier."""
    active_pages_df = deduplicate_tracked_pages(tracked_df).filter(
        F.col("start_date") <= F.lit(start)
    )
    return active_pages_df.select(
        *PAGE_KEYS,
        F.lit(start).alias("interval_start"),
        F.lit(end).alias("interval_end"),
    )


def build_requests(
    slices_df: DataFrame, service_url: str = DEFAULT_SERVICE_URL
) -> DataFrame:
    """Build one request per slice and access channel, with its ``url``."""
    requests_df = slices_df.withColumn("channel", F.explode(F.lit(list(CHANNELS))))
    return requests_df.withColumn("url", pageviews_url(service_url))


def get_pending_requests(requests_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return requests that have no valid response and are under the attempt limit, with their ``attempts`` so far."""
    history_df = validated_df.groupBy(*SLICE_KEYS, "channel").agg(
        F.count_distinct("response_id").alias("attempts"),
        F.bool_or(F.isnull("problem")).alias("answered"),
    )
    status_df = requests_df.join(history_df, [*SLICE_KEYS, "channel"], "left").fillna(
        {"attempts": 0, "answered": False}
    )
    return status_df.filter(
        ~F.col("answered") & (F.col("attempts") < MAX_ATTEMPTS)
    ).drop("answered")


def get_requests_to_retry(parsed_df: DataFrame) -> DataFrame:
    """Return the channels of known slices that have no valid response, with their next retry time.

    ``retry_at`` is null if the channel was never requested or its attempts are ``exhausted``.
    """
    history = F.struct(
        F.count("*").alias("attempts"),
        F.bool_or(F.isnull("problem")).alias("answered"),
        F.max(F.struct("fetched_at", "response_id", "http_status")).alias("last"),
    )
    # Pivot and unpivot so that channels that were never requested also get a row.
    channels_df = (
        parsed_df.select(
            *SLICE_KEYS,
            "channel",
            "response_id",
            "fetched_at",
            "http_status",
            "problem",
        )
        .distinct()
        .groupBy(*SLICE_KEYS, "channel")
        .agg(history.alias("history"))
        .groupBy(*SLICE_KEYS)
        .pivot("channel", list(CHANNELS))
        .agg(F.max("history"))
        .unpivot(SLICE_KEYS, None, "channel", "history")
    )
    attempts = F.coalesce("history.attempts", F.lit(0))
    return channels_df.filter(~F.coalesce("history.answered", F.lit(False))).select(
        *SLICE_KEYS,
        "channel",
        attempts.alias("attempts"),
        F.col("history.last.http_status").alias("last_status"),
        F.when(
            attempts < MAX_ATTEMPTS,
            F.col("history.last.fetched_at") + F.expr(RETRY_DELAY),
        ).alias("retry_at"),
        (attempts >= MAX_ATTEMPTS).alias("exhausted"),
    )


def _attempt_sort_key() -> Column:
    return F.struct("logged_at", "run_id")


def combine_progress(progress_df: DataFrame) -> DataFrame:
    """Aggregate progress to one row per slice. Every column is a maximum, so order and duplicates do not matter."""
    return progress_df.groupBy(*SLICE_KEYS).agg(
        *[F.max(name).alias(name) for name in PROGRESS_COLUMNS]
    )


def slice_progress(runs: DataFrame) -> DataFrame:
    """Return each slice's last ingest attempt, last successful ingest and last successful load."""
    is_ingest = F.col("job") == "ingest"
    is_load = F.col("job") == "load"
    is_success = F.col("run_state") == "success"
    progress_cols = {
        "last_ingest": F.when(is_ingest, _attempt_sort_key()),
        "last_landing": F.when(is_ingest & is_success, _attempt_sort_key()),
        "last_load": F.when(is_load & is_success, _attempt_sort_key()),
        "last_logged_at": F.col("logged_at"),
    }
    return combine_progress(runs.withColumns(progress_cols))


def slice_state() -> Column:
    """Return ``ready`` if the last ingest succeeded, ``loaded`` if a successful load followed it, else ``waiting``."""
    is_landed = F.col("last_ingest") == F.col("last_landing")
    is_loaded = F.col("last_load") > F.col("last_landing")
    return (
        F.when(is_landed & is_loaded, "loaded")
        .when(is_landed, "ready")
        .otherwise("waiting")
    )


def get_slices_in_state(runs: DataFrame, state: str) -> DataFrame:
    return (
        slice_progress(runs)
        .filter(slice_state() == state)
        .select(*SLICE_KEYS, "interval_end")
    )


def get_pending_slices(runs: DataFrame) -> DataFrame:
    """Return pending slices with their next job and that job's failure count since the last successful ingest."""
    next_job = F.when(slice_state() == "waiting", "ingest").when(
        slice_state() == "ready", "load"
    )
    pending_df = (
        slice_progress(runs)
        .select(*SLICE_KEYS, next_job.alias("job"), "last_landing")
        .dropna(subset="job")
    )
    failures_df = runs.filter(F.col("run_state") == "failed").select(
        *SLICE_KEYS, "job", _attempt_sort_key().alias("failure")
    )
    is_after_last_landing = F.isnull("last_landing") | (
        F.col("failure") > F.col("last_landing")
    )
    return (
        pending_df.join(failures_df, [*SLICE_KEYS, "job"])
        .filter(is_after_last_landing)
        .select(*SLICE_KEYS, "job", F.lit(1).alias("failed"))
        .unionByName(pending_df.select(*SLICE_KEYS, "job", F.lit(0).alias("failed")))
        .groupBy(*SLICE_KEYS, F.col("job").alias("next_job"))
        .agg(F.sum("failed").alias("failed_attempts"))
        .withColumn("exhausted", F.col("failed_attempts") >= MAX_ATTEMPTS)
    )


def count_slices_by_state(progress_df: DataFrame) -> DataFrame:
    """Count the slices in each state per interval."""
    state_counts = [
        F.count_if(slice_state() == state).alias(f"{state}_slices")
        for state in ("waiting", "ready", "loaded")
    ]
    return progress_df.groupBy("interval_start").agg(
        *state_counts, F.max("last_logged_at").alias("last_logged_at")
    )


def get_loaded_days(runs: DataFrame) -> DataFrame:
    """Return each ``day`` of the intervals in which every page with a load attempt has loaded successfully."""
    interval_keys = ["interval_start", "interval_end"]
    return (
        runs.filter(
            (F.col("job") == "load") & (F.col("interval_start") < F.col("interval_end"))
        )
        .groupBy(*interval_keys, *PAGE_KEYS)
        .agg(F.bool_or(F.col("run_state").eqNullSafe("success")).alias("loaded"))
        .groupBy(*interval_keys)
        .agg(F.bool_and("loaded").alias("complete"))
        .filter("complete")
        .select(
            F.explode(
                F.sequence("interval_start", F.date_sub("interval_end", 1))
            ).alias("day")
        )
        .distinct()
    )
