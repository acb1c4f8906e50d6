"""Structured Streaming jobs for page views.

There is no watermark: late rows are always accepted, so state grows with history. State is kept in tables instead
of a state store, and a micro-batch reads and rewrites only the month partitions and page buckets it affects. Each
table holds a maximum per key, so the result is independent of arrival order, batch size and replayed batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.dates import month_start
from pagetide.operators.keyed import max_per_key, union_all
from pagetide.operators.landings import LATEST_LANDING_ORDER, winning_days
from pagetide.operators.pairing import SIDES, add_side_suffix
from pagetide.operators.ranking import compute_rank_correlation
from pagetide.operators.responses import (
    TYPED_ITEMS_SCHEMA,
    get_latest_responses,
    filter_valid_responses,
)
from pagetide.operators.tuning import disable_broadcast, repartition_small_scan
from pagetide.operators.worklists import (
    combine_progress,
    count_slices_by_state,
    slice_progress,
)
from pagetide.plans.ingest import (
    land_complete_slices,
    quarantine_responses,
    prepare_responses_for_storage,
)
from pagetide.plans.load import checked_facts
from pagetide.schemas import (
    CHANNEL_COUNTS,
    PAIR_NAME_KEYS,
    PAGE_KEYS,
    PAGE_DAY_KEYS,
    SLICE_KEYS,
    SLICE_DDL,
)
from pagetide.sources.scratch import materialized
from pagetide.sources.table import Table, TableSpec
from pagetide.sources.warehouse import Warehouse
from pagetide.streaming.runner import for_each_batch

RESPONSE_STRUCT = f"struct<fetched_at: timestamp_ntz, response_id: bigint, interval_end: date, items: {TYPED_ITEMS_SCHEMA}>"
ATTEMPT_STRUCT = "struct<logged_at: timestamp_ntz, run_id: bigint>"
VALUE_ORDER_COLUMNS = ("landed_at", "all_access_views")

LATEST_ANSWERS = TableSpec(
    "stg",
    "latest_answers",
    "project string, article string, interval_start date, "
    + ", ".join(f"{name} {RESPONSE_STRUCT}" for name in CHANNEL_COUNTS),
    month_of="interval_start",
    bucket_by=tuple(PAGE_KEYS),
    per_provider=True,
)
DAY_VALUES = TableSpec(
    "stg",
    "day_values",
    "project string, article string, view_date date, landed_at timestamp_ntz, all_access_views bigint",
    month_of="view_date",
    sorted_by=(*PAGE_KEYS, "view_date"),
    bucket_by=tuple(PAGE_KEYS),
    per_provider=True,
)
MONTHLY_CORRELATIONS = TableSpec(
    "dm",
    "monthly_correlations",
    "project_a string, page_a string, project_b string, page_b string, "
    "period date, paired_days bigint, spearman_correlation double",
    month_of="period",
    sorted_by=tuple(PAIR_NAME_KEYS),
    bucket_by=("project_a", "page_a"),
    per_provider=True,
)
SLICE_PROGRESS = TableSpec(
    "stg",
    "slice_progress",
    f"{SLICE_DDL}, last_ingest {ATTEMPT_STRUCT}, last_landing {ATTEMPT_STRUCT}, last_load {ATTEMPT_STRUCT}, "
    "last_logged_at timestamp_ntz",
    month_of="interval_start",
    bucket_by=tuple(PAGE_KEYS),
    per_provider=True,
)
PROGRESS_BOARD = TableSpec(
    "dm",
    "progress_board",
    "interval_start date, waiting_slices bigint, ready_slices bigint, loaded_slices bigint, "
    "last_logged_at timestamp_ntz",
    sorted_by=("interval_start",),
    per_provider=True,
)


def _read_affected_partitions(table: Table, batch_df: DataFrame) -> DataFrame:
    return table.read_parts(table.parts_of(batch_df))


def start_response_stream(
    warehouse: Warehouse, responses_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Land each slice once all three channels have a valid response, and again whenever a newer one arrives."""
    state_table = warehouse.table(LATEST_ANSWERS)
    latest_aggs = [F.max(channel).alias(channel) for channel in CHANNEL_COUNTS]

    def validate_batch(batch_df: DataFrame) -> DataFrame:
        return prepare_responses_for_storage(
            repartition_small_scan(batch_df, "response_id")
        )

    def process_batch(validated_df: DataFrame) -> None:
        quarantine_responses(warehouse, validated_df)
        valid_df = filter_valid_responses(validated_df)
        state_table.merge(
            valid_df,
            lambda existing_df: existing_df.unionByName(get_latest_responses(valid_df))
            .groupBy(*SLICE_KEYS)
            .agg(*latest_aggs),
        )
        affected_keys_df = valid_df.select(*SLICE_KEYS).distinct()
        land_complete_slices(
            warehouse,
            _read_affected_partitions(state_table, valid_df).join(
                affected_keys_df, SLICE_KEYS, "left_semi"
            ),
        )

    return for_each_batch(
        warehouse,
        warehouse.for_provider("ingest"),
        responses_df,
        process_batch,
        trigger_interval,
        validate_batch,
    )


def start_fact_merge_stream(
    warehouse: Warehouse, raw_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert raw rows into the fact table as they land.

    Each fact row stores its ``landed_at`` timestamp, so late data never overwrites newer data and no additional
    state is needed. Rows restored from another source have no such timestamp and are always overwritten.
    """

    def process_batch(daily_df: DataFrame) -> None:
        with checked_facts(warehouse, daily_df, one_per_day=True) as batch_df:
            keys_df = batch_df.select(*PAGE_DAY_KEYS)
            existing_df = warehouse.fact.read_near(
                keys_df, warehouse.fact.parts_of(batch_df)
            ).filter(F.isnotnull("landed_at"))
            with materialized(
                existing_df.join(disable_broadcast(keys_df), PAGE_DAY_KEYS, "left_semi")
            ) as matched_df:
                if matched_df.isEmpty():
                    warehouse.fact.replace_scope(keys_df, batch_df)
                else:
                    latest_df = max_per_key(
                        batch_df.unionByName(matched_df),
                        PAGE_DAY_KEYS,
                        LATEST_LANDING_ORDER,
                    )
                    warehouse.fact.replace(latest_df, PAGE_DAY_KEYS)

    return for_each_batch(
        warehouse,
        warehouse.for_provider("load"),
        raw_df,
        process_batch,
        trigger_interval,
        winning_days,
    )


def _get_affected_months(name_pairs_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return each (pair, period) for which either page has a daily row in the batch."""
    page_months_df = (
        daily_df.select(*PAGE_KEYS, month_start("view_date"))
        .distinct()
        .toDF("project", "page", "period")
    )
    side_dfs = [
        name_pairs_df.join(
            add_side_suffix(page_months_df, side, ["period"]),
            [f"project_{side}", f"page_{side}"],
        )
        for side in SIDES
    ]
    return union_all(side_dfs).distinct()


def _compute_monthly_correlations(
    pair_months_df: DataFrame, values_df: DataFrame
) -> DataFrame:
    # Both join keys include the date, which reduces skew from pages that appear in many pairs.
    pair_days_df = pair_months_df.withColumn(
        "view_date", F.explode(F.sequence("period", F.last_day("period")))
    )
    series_df = values_df.selectExpr(
        "project", "article AS page", "view_date", "all_access_views AS views"
    )
    for side in SIDES:
        pair_days_df = pair_days_df.join(
            add_side_suffix(series_df, side, ["view_date"]),
            [f"project_{side}", f"page_{side}", "view_date"],
        )
    return compute_rank_correlation(
        pair_days_df, [*PAIR_NAME_KEYS, "period"], "paired_days"
    )


def start_correlation_stream(
    warehouse: Warehouse,
    raw_df: DataFrame,
    requests_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update ``dm.monthly_correlations`` with the per-month correlation of daily views for every requested pair."""
    values_table = warehouse.table(DAY_VALUES)
    report_table = warehouse.table(MONTHLY_CORRELATIONS)

    def process_batch(daily_df: DataFrame) -> None:
        values_table.merge(
            daily_df,
            lambda existing_df: max_per_key(
                existing_df.unionByName(daily_df),
                [*PAGE_KEYS, "view_date"],
                VALUE_ORDER_COLUMNS,
            ),
        )
        with materialized(
            _get_affected_months(requests_df.select(*PAIR_NAME_KEYS), daily_df)
        ) as affected_df:
            report_table.replace(
                _compute_monthly_correlations(
                    affected_df, values_table.read_months_of(daily_df)
                ),
                [*PAIR_NAME_KEYS, "period"],
            )

    checkpoint_name = warehouse.for_provider("correlations")
    return for_each_batch(
        warehouse,
        checkpoint_name,
        raw_df,
        process_batch,
        trigger_interval,
        lambda batch_df: winning_days(batch_df, VALUE_ORDER_COLUMNS),
    )


def start_run_log_stream(
    warehouse: Warehouse, runs_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update ``dm.progress_board`` with the number of waiting, ready and loaded slices in each interval."""
    progress_table = warehouse.table(SLICE_PROGRESS)
    counts_table = warehouse.table(PROGRESS_BOARD)

    def process_batch(slices_df: DataFrame) -> None:
        progress_table.merge(
            slices_df,
            lambda existing_df: combine_progress(existing_df.unionByName(slices_df)),
        )
        counts_table.replace(
            count_slices_by_state(progress_table.read_months_of(slices_df)),
            ["interval_start"],
        )

    return for_each_batch(
        warehouse,
        warehouse.for_provider("progress"),
        runs_df,
        process_batch,
        trigger_interval,
        slice_progress,
    )
