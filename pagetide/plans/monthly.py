"""Monthly ingest and load pipeline, restartable from a log of completed slices."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import timestamp_literal
from pagetide.operators.dimensions import (
    assign_surrogate_keys,
    attach_names,
    attach_page_id,
)
from pagetide.operators.landings import (
    Intervals,
    clip_to_interval,
    filter_intervals,
    get_latest_landings,
)
from pagetide.operators.tuning import disable_broadcast
from pagetide.operators.worklists import get_slices_in_state
from pagetide.plans.ingest import ingest_responses, read_slices
from pagetide.plans.load import append_raw, merge_raw
from pagetide.schemas import PAGE_DAY_KEYS, SLICE_KEYS
from pagetide.sources.scratch import materialize, materialized
from pagetide.sources.warehouse import SLICE_RUNS, Warehouse


def record_success(warehouse: Warehouse, job: str, slices: DataFrame) -> None:
    """Log a successful attempt of ``job`` for each slice. New entries sort after earlier ones even with clock skew."""
    log = warehouse.table(SLICE_RUNS)
    monotonic_now = F.greatest(F.max("logged_at"), timestamp_literal(datetime.now(UTC)))
    max_run_id, logged_at = (
        log.read().agg(F.coalesce(F.max("run_id"), F.lit(0)), monotonic_now).first()
    )
    run_columns = {
        "job": F.lit(job),
        "run_state": F.lit("success"),
        "logged_at": timestamp_literal(logged_at),
    }
    log.append(
        assign_surrogate_keys(slices, SLICE_KEYS, max_run_id, "run_id").withColumns(
            run_columns
        )
    )


def _read_slices_in_state(
    warehouse: Warehouse, state: str, intervals: Intervals = None
) -> DataFrame:
    return get_slices_in_state(
        filter_intervals(warehouse.table(SLICE_RUNS).read(intervals), intervals), state
    )


def _summarize_loaded_pages(
    warehouse: Warehouse, loaded_slices: DataFrame
) -> DataFrame:
    """Return rows added, total rows, latest date and total views for each page that ``loaded_slices`` added rows to."""
    directory = warehouse.directory()
    join_keys = ["page_id", "interval_start"]
    loaded_keys = attach_page_id(loaded_slices, directory).select(
        *join_keys, F.lit(True).alias("added")
    )
    page_stats = (
        warehouse.fact.read()
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("rows"),
            F.max("view_date").alias("last"),
            F.sum("all_access_views").alias("views"),
        )
        .join(loaded_keys, join_keys, "left")
        .groupBy("page_id")
        .agg(
            F.sum(F.when(F.col("added"), F.col("rows"))).alias("rows_added"),
            F.sum("rows").alias("fact_rows"),
            F.max("last").alias("last_date"),
            F.sum("views").alias("total_views"),
        )
    )
    return attach_names(page_stats.dropna(subset="rows_added"), directory).drop(
        "page_id"
    )


def ingest_and_load(
    warehouse: Warehouse, responses: DataFrame, intervals: Intervals = None
) -> DataFrame:
    """Ingest the responses, append the ingested slices to the fact table, and summarize each page with new rows.

    A slice is loaded only after its ingest is logged, and is always skipped once its load is logged, so a restart at
    any point never appends a slice twice. Use ``merge_raw`` to apply revised counts to a completed slice.
    """
    ingested = ingest_responses(
        warehouse,
        responses,
        intervals,
        skip=_read_slices_in_state(warehouse, "loaded", intervals),
    )
    record_success(warehouse, "ingest", ingested)
    pending = materialize(_read_slices_in_state(warehouse, "ready", intervals))
    append_raw(warehouse, read_slices(warehouse, pending), once=True)
    record_success(warehouse, "load", pending)
    return _summarize_loaded_pages(warehouse, pending)


def _build_load_summary(
    warehouse: Warehouse, slices: DataFrame, raw: DataFrame
) -> DataFrame:
    """Count, per slice, the days to be loaded from ``raw`` and the existing fact rows they will replace."""
    incoming = attach_page_id(
        clip_to_interval(raw).select(*SLICE_KEYS, "view_date").distinct(),
        warehouse.directory(),
    )
    with materialized(incoming) as days:
        existing = warehouse.fact.read_near(
            days.select(*PAGE_DAY_KEYS), warehouse.fact.parts_of(days)
        )
        existing_counts = existing.groupBy(*PAGE_DAY_KEYS).count()
        slice_counts = (
            days.join(disable_broadcast(existing_counts), PAGE_DAY_KEYS, "left")
            .groupBy(*SLICE_KEYS)
            .agg(
                F.count("*").alias("days_loaded"), F.sum("count").alias("rows_replaced")
            )
        )
        return materialize(
            slices.select(*SLICE_KEYS)
            .join(disable_broadcast(slice_counts), SLICE_KEYS, "left")
            .fillna(0)
        )


def resume_load(warehouse: Warehouse, raw: DataFrame | None = None) -> DataFrame:
    """Merge slices not loaded since their last ingest. Return the days loaded and rows replaced per slice.

    Rows are read from ``raw`` if given, otherwise from the warehouse's raw layer. A slice is logged only after its
    rows are written, and the merge is idempotent, so the job can safely be interrupted at any point.
    """
    with materialized(_read_slices_in_state(warehouse, "ready")) as pending:
        interval_starts = [
            start for (start,) in pending.select("interval_start").distinct().collect()
        ]
        raw = filter_intervals(
            warehouse.raw.read(interval_starts) if raw is None else raw, interval_starts
        )
        with materialized(
            get_latest_landings(raw).join(
                disable_broadcast(pending), SLICE_KEYS, "left_semi"
            )
        ) as landings:
            summary = _build_load_summary(warehouse, pending, landings)
            merge_raw(warehouse, landings)
        record_success(warehouse, "load", pending)
    return summary
