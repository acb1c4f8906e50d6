"""Ingest data from the view service into the raw layer."""

import math
from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import timestamp_literal
from pagetide.functions.urls import DEFAULT_SERVICE_URL
from pagetide.operators.landings import Intervals, filter_intervals, get_latest_landings
from pagetide.operators.objects import (
    get_latest_objects,
    explode_object_records,
    validate_objects,
)
from pagetide.operators.responses import (
    align_channels,
    explode_channel_items,
    filter_complete_slices,
    explode_items,
    find_incomplete_slices,
    get_latest_responses,
    parse_responses,
    filter_valid_responses,
    validate_responses,
)
from pagetide.operators.tuning import repartition_small_scan
from pagetide.operators.worklists import (
    build_backfill_slices,
    build_requests,
    get_pending_requests,
)
from pagetide.schemas import INPUT_SCHEMAS, PAGE_KEYS, SLICE_KEYS
from pagetide.sources.scratch import materialize, materialized
from pagetide.sources.table import TableSpec
from pagetide.sources.tasks import get_input_bytes, limit_task_size
from pagetide.sources.view_service import RecordedService, ViewService
from pagetide.sources.warehouse import Warehouse

REQUESTS_PER_WAVE, TURNS = 50_000, 2**40
VALIDATED_RESPONSES_SCHEMA = f"{INPUT_SCHEMAS['api_responses']}, problem string"
RESPONSES = TableSpec(
    "raw",
    "responses",
    VALIDATED_RESPONSES_SCHEMA,
    month_of="interval_start",
    sorted_by=tuple(PAGE_KEYS),
    per_provider=True,
)
REJECTED_RESPONSES = TableSpec(
    "stg",
    "rejected_responses",
    VALIDATED_RESPONSES_SCHEMA,
    month_of="interval_start",
    per_provider=True,
)


def fetch_missing_responses(
    warehouse: Warehouse,
    tracked_df: DataFrame,
    run_date: date,
    service: ViewService | RecordedService,
    service_url: str = DEFAULT_SERVICE_URL,
    refetch: Collection[date] = (),
    stale_before: datetime | None = None,
    wave_size: int = REQUESTS_PER_WAVE,
) -> None:
    """Fetch and store a response for every completed month, page and channel that has no valid stored response.

    Each request gets four attempts across all runs. Requests are sent in batches of about ``wave_size``, each stored
    before the next starts, so an interrupted run or a lost executor repeats at most one batch. Recorded responses are
    replayed in a single pass instead: replay has no side effects, and each batch would scan the whole recording.

    To pick up revised counts or retry exhausted requests, list their intervals in ``refetch``. Responses fetched for
    them before ``stale_before`` (default: now) are then ignored. Pass the same timestamp to resume such a run.
    """
    responses_table = warehouse.table(RESPONSES)
    is_stale = F.col("fetched_at") < timestamp_literal(
        stale_before or datetime.now(UTC)
    )
    current_df = responses_table.read().filter(
        ~(is_stale & F.col("interval_start").isin(list(refetch)))
    )
    requests_df = get_pending_requests(
        build_requests(build_backfill_slices(tracked_df, run_date), service_url),
        current_df,
    )
    if isinstance(service, RecordedService):
        with materialized(requests_df) as pending_df:
            responses_df = service.fetch(pending_df)
            with limit_task_size(warehouse.spark, get_input_bytes(responses_df)):
                responses_table.append(validate_responses(responses_df))
        return
    # Sort by URL hash so that each batch can skip the files and row groups of other batches.
    url_hash = F.pmod(F.xxhash64("url"), F.lit(TURNS)).alias("turn")
    with materialized(
        requests_df.select("*", url_hash).sortWithinPartitions("turn")
    ) as pending_df:
        num_batches = math.ceil(pending_df.count() / wave_size)
        for batch_index in range(num_batches):
            in_batch = F.col("turn").between(
                TURNS * batch_index // num_batches,
                TURNS * (batch_index + 1) // num_batches - 1,
            )
            with materialized(
                service.fetch(pending_df.filter(in_batch))
            ) as responses_df:
                responses_table.append(
                    validate_responses(
                        repartition_small_scan(responses_df, "response_id")
                    )
                )


def prepare_responses_for_storage(responses_df: DataFrame) -> DataFrame:
    """Parse responses, keeping the items of valid responses and the raw bodies of invalid ones."""
    return parse_responses(responses_df).withColumn(
        "body", F.when(F.isnotnull("problem"), F.col("body"))
    )


def quarantine_responses(warehouse: Warehouse, validated_df: DataFrame) -> None:
    rejected_df = validated_df.filter(F.isnotnull("problem")).drop("items").distinct()
    warehouse.table(REJECTED_RESPONSES).replace(
        rejected_df, ["interval_start", "response_id"]
    )


def land_complete_slices(warehouse: Warehouse, latest_responses_df: DataFrame) -> None:
    """Replace each complete slice in the raw layer, even if its new responses contain no days."""
    warehouse.raw.replace_scope(
        filter_complete_slices(latest_responses_df).select(*SLICE_KEYS),
        align_channels(explode_channel_items(latest_responses_df)),
    )


def ingest_responses(
    warehouse: Warehouse,
    responses_df: DataFrame,
    intervals: Intervals = None,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Land and return the slices that have a valid response for all three channels, excluding those in ``skip``.

    Invalid responses go to ``stg.rejected_responses`` with their error code, and incomplete slices are reported
    as ``unlanded_slices``. A rerun replaces only its own slices.
    """
    with materialized(
        prepare_responses_for_storage(filter_intervals(responses_df, intervals))
    ) as validated_df:
        quarantine_responses(warehouse, validated_df)
        warehouse.reports.write(
            "unlanded_slices", "latest", find_incomplete_slices(validated_df)
        )
        complete_df = filter_complete_slices(
            get_latest_responses(filter_valid_responses(validated_df))
        )
        complete_df = materialize(
            complete_df
            if skip is None
            else complete_df.join(skip, SLICE_KEYS, "left_anti")
        )
    land_complete_slices(warehouse, complete_df)
    return complete_df.select(*SLICE_KEYS, "desktop_views.interval_end")


def parse_documents(
    warehouse: Warehouse, documents_df: DataFrame, run_key: str = "latest"
) -> DataFrame:
    """Return the typed items of valid documents and quarantine invalid ones as ``documents``.

    ``documents_df`` has ``response_id``, ``http_status`` and ``body``: a table of responses, or a folder read with
    ``Archive.documents``.
    """
    validated_df = materialize(prepare_responses_for_storage(documents_df))
    warehouse.quarantine.write(
        "documents",
        run_key,
        validated_df.filter(F.isnotnull("problem")).drop("items").distinct(),
    )
    return explode_items(validated_df)


def _upsert_landings(
    warehouse: Warehouse, landings_df: DataFrame, records_df: DataFrame
) -> None:
    """Upsert ``records_df`` for the slices in ``landings_df``, skipping slices that have a newer stored landing."""
    stored_df = warehouse.raw.read_parts(warehouse.raw.parts_of(landings_df))
    stored_df = stored_df.groupBy(*SLICE_KEYS).agg(
        F.max("landed_at").alias("stored_at")
    )
    updates_df = landings_df.join(stored_df, SLICE_KEYS, "left").filter(
        "stored_at IS NULL OR stored_at <= landed_at"
    )
    with materialized(updates_df.select(*SLICE_KEYS)) as slices_df:
        warehouse.raw.replace_scope(
            slices_df, records_df.join(slices_df, SLICE_KEYS, "left_semi")
        )


def publish_landings(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Upsert the latest landing of each slice in ``raw_df``, unless the raw layer has a newer one."""
    with materialized(get_latest_landings(raw_df)) as latest_df:
        _upsert_landings(
            warehouse, latest_df.select(*SLICE_KEYS, "landed_at").distinct(), latest_df
        )


def read_slices(warehouse: Warehouse, slices_df: DataFrame) -> DataFrame:
    """Read the given slices from the raw layer, scanning only their partitions."""
    return warehouse.raw.read_parts(warehouse.raw.parts_of(slices_df)).join(
        slices_df, SLICE_KEYS, "left_semi"
    )


def import_raw_objects(
    warehouse: Warehouse, objects_df: DataFrame, prefix: str = "", escaped: bool = False
) -> None:
    """Import the objects under ``prefix``, one per page and month, compacting them into large raw-layer files.

    ``objects_df`` is a table of objects or a folder read with ``Archive.objects``. Each slice gets its latest valid
    version, even an empty one, unless the raw layer has a newer landing. Invalid versions are quarantined as
    ``objects``.
    """
    with materialized(validate_objects(objects_df, prefix, escaped)) as validated_df:
        rejected_df = validated_df.filter(F.isnotnull("problem")).select(
            "object_id", "object_key", "modified_at", "problem"
        )
        warehouse.quarantine.write("objects", "latest", rejected_df)
        with materialized(get_latest_objects(validated_df)) as latest_df:
            _upsert_landings(warehouse, latest_df, explode_object_records(latest_df))
