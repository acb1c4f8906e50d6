"""Parse and validate the view service's JSON responses into one row per slice and day."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import parse_compact_timestamp
from pagetide.functions.numbers import parse_count, total_views
from pagetide.operators.tuning import evaluate_once, bind_once
from pagetide.schemas import CHANNEL_COUNTS, CHANNELS, VIEW_COUNTS, SLICE_KEYS

# Read both fields as strings so that a malformed value is detected instead of silently becoming null.
RAW_ITEMS_SCHEMA = "array<struct<timestamp: string, views: string>>"
TYPED_ITEMS_SCHEMA = "array<struct<ts: timestamp_ntz, views: bigint>>"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rest",
}

# Validation fast path: items with a valid hourly timestamp, a count and plain string fields. Leap days do not match.
_MONTH_DAY_PATTERN = r"(?:(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31)"
_STRING_FIELDS_PATTERN = (
    r'(?:"(?!timestamp"|views")\w{1,99}+": ?"[^"\\\x00-\x1f]{0,999}+", ?)*+'
)
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}" + _MONTH_DAY_PATTERN + r"(?:[01]\d|2[0-3])"
_ITEM_PATTERN = (
    r"\{"
    + _STRING_FIELDS_PATTERN
    + '"timestamp": ?"'
    + _TIMESTAMP_PATTERN
    + '", ?'
    + _STRING_FIELDS_PATTERN
    + r'"views": ?(?:0|[1-9]\d{0,17}+)\}'
)
VALID_BODY_PATTERN = (
    r'\A\{"items": ?\[' + _ITEM_PATTERN + "(?:, ?" + _ITEM_PATTERN + r")*+\]\}\n?\z"
)


def _parse_body(items_schema: str) -> Column:
    """Parse the body into a struct with ``items``; null unless it is exactly one object matching the schema.

    Spark's parser stops after the first JSON value, so the body is wrapped in an array to detect trailing content.
    The second element is a sentinel holding the body's hash, so a body cannot pass by closing the array itself.
    """
    body_hash = F.xxhash64("body").cast("string")
    wrapped_json = F.concat(
        F.lit('{"documents":['),
        F.col("body"),
        F.lit(',{"seal":"'),
        body_hash,
        F.lit('"}]}'),
    )
    schema = (
        f"documents array<struct<items: {items_schema}, seal: string>>, rest string"
    )

    def extract_document(wrapper: Column) -> Column:
        has_valid_sentinel = (F.size(wrapper.documents) == 2) & (
            F.get(wrapper.documents, 1).seal == body_hash
        )
        return F.when(
            wrapper.rest.isNull() & has_valid_sentinel, F.get(wrapper.documents, 0)
        )

    return bind_once(
        F.from_json(wrapped_json, schema, STRICT_JSON_OPTIONS), extract_document
    )


def typed_item(item: Column) -> Column:
    """Parse an item's string fields into (ts, views), or null if either is invalid. Missing views are allowed."""
    parsed_item = F.struct(
        parse_compact_timestamp(item.timestamp).alias("ts"),
        parse_count(item.views).alias("views"),
    )
    return bind_once(
        parsed_item,
        lambda parsed: F.when(
            parsed.ts.isNotNull() & (parsed.views.isNotNull() | item.views.isNull()),
            parsed,
        ),
    )


def _validate_document(document: Column) -> Column:
    # Only bodies that fail to match the schema are reparsed, with looser schemas, to classify the error.
    parse_error = (
        F.when(_parse_body("string").isNull(), "bad_json")
        .when(_parse_body("array<string>").isNull(), "no_items")
        .otherwise("bad_item")
    )

    def build_validation_result(items: Column) -> Column:
        problem = (
            F.when(F.isnull("http_status"), "no_answer")
            .when(F.col("http_status") != 200, "http_error")
            .when(document.isNull(), parse_error)
            .when(items.isNull(), "no_items")
            .when(F.exists(items, F.isnull), "bad_item")
        )
        return F.struct(problem.alias("problem"), items.alias("items"))

    return bind_once(
        F.transform(document["items"], typed_item), build_validation_result
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add ``problem`` (null if valid) and, for valid responses, ``items`` as an array of (ts, views).

    ``problem`` is the first error that applies: ``no_answer`` (no HTTP status), ``http_error`` (not 200), ``bad_json``
    (not one complete JSON object), ``no_items`` (no array of items) or ``bad_item`` (an item without a valid
    timestamp, or with views that are present but not a 64-bit integer).
    """
    validated_df = evaluate_once(
        responses_df,
        "verdict",
        bind_once(_parse_body(RAW_ITEMS_SCHEMA), _validate_document),
    )
    items = F.when(F.isnull("verdict.problem"), F.col("verdict.items"))
    return validated_df.withColumns(
        {"problem": F.col("verdict.problem"), "items": items}
    ).drop("verdict")


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Add only the ``problem`` column of ``parse_responses``. Bodies matching the fast-path regex skip JSON parsing."""
    matches_fast_path = (F.col("http_status") == 200) & F.col("body").rlike(
        VALID_BODY_PATTERN
    )
    return responses_df.withColumn(
        "problem",
        F.when(matches_fast_path, None).otherwise(
            bind_once(_parse_body(RAW_ITEMS_SCHEMA), _validate_document).problem
        ),
    )


def filter_valid_responses(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnull("problem"))


def explode_items(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate valid responses by ID and return one (response_id, item_index, ts, views) row per item."""
    documents_df = (
        filter_valid_responses(parsed_df)
        .select("response_id", "items")
        .dropDuplicates(["response_id"])
    )
    exploded_df = documents_df.select(
        "response_id", F.posexplode("items").alias("item_index", "item")
    )
    return exploded_df.select("response_id", "item_index", "item.*")


def aggregate_per_channel(
    agg_func: Callable[[Column], Column], value: Column
) -> list[Column]:
    """Build one aggregate of ``value`` per channel, aliased to that channel's count column."""
    return [
        agg_func(F.when(F.col("channel") == channel, value)).alias(name)
        for channel, name in CHANNELS.items()
    ]


def get_latest_responses(valid_df: DataFrame) -> DataFrame:
    """Return one row per slice with the latest response for each channel, or null if it has none.

    The three columns use the channels' count column names. Each is a struct that sorts by recency, so the
    results of two batches can be merged by taking the maximum again.
    """
    response = F.struct("fetched_at", "response_id", "interval_end", "items")
    return valid_df.groupBy(*SLICE_KEYS).agg(*aggregate_per_channel(F.max, response))


def filter_complete_slices(latest_responses_df: DataFrame) -> DataFrame:
    return latest_responses_df.dropna(subset=CHANNEL_COUNTS)


def find_incomplete_slices(parsed_df: DataFrame) -> DataFrame:
    """Return the slices that cannot be landed, with the ``missing_channels`` that have no valid response."""
    valid_flags = [
        F.bool_or((F.col("channel") == channel) & F.isnull("problem"))
        for channel in CHANNELS
    ]
    missing_channels = F.array_compact(
        F.array(
            *[
                F.when(~has_valid_response, channel)
                for channel, has_valid_response in zip(CHANNELS, valid_flags)
            ]
        )
    )
    return (
        parsed_df.groupBy(*SLICE_KEYS)
        .agg(missing_channels.alias("missing_channels"))
        .filter(F.size("missing_channels") > 0)
    )


def explode_channel_items(latest_responses_df: DataFrame) -> DataFrame:
    """Explode the items of complete slices into (slice, interval_end, landed_at, channel, ts, views) rows.

    A body without items yields one row with a null ``ts``. ``landed_at`` is the latest response's fetch time rather
    than the current time, so landing the same responses again is idempotent.
    """
    channel_structs = [
        F.struct(F.lit(channel).alias("channel"), f"{name}.items")
        for channel, name in CHANNELS.items()
    ]
    channels_df = filter_complete_slices(latest_responses_df).select(
        *SLICE_KEYS,
        "desktop_views.interval_end",
        F.greatest(*[f"{name}.fetched_at" for name in CHANNEL_COUNTS]).alias(
            "landed_at"
        ),
        F.inline(F.array(*channel_structs)),
    )
    return channels_df.select(
        *SLICE_KEYS, "interval_end", "landed_at", "channel", F.inline_outer("items")
    )


def align_channels(items_df: DataFrame) -> DataFrame:
    """Build raw-layer rows by matching desktop items to mobile items on timestamp and adding their total.

    Days without a desktop item are dropped, and duplicate timestamps within a body yield one row per combination.
    This is equivalent to two left joins from desktop, but preserves the partitioning by slice to avoid a
    shuffle. A group never holds more than the items of three bodies.
    """
    keys = [*SLICE_KEYS, "interval_end", "landed_at", "ts"]
    # Wrap each count in a struct so that collect_list preserves nulls.
    channel_aggs = aggregate_per_channel(
        lambda item: F.collect_list(item)["views"], F.struct("views")
    )
    return (
        items_df.filter(F.isnotnull("ts"))
        .groupBy(*keys)
        .agg(*channel_aggs)
        .withColumn("desktop_views", F.explode("desktop_views"))
        .withColumn("mobile_web_views", F.explode_outer("mobile_web_views"))
        .withColumn("mobile_app_views", F.explode_outer("mobile_app_views"))
        .withColumn("all_access_views", total_views())
        .select(*SLICE_KEYS, "interval_end", "ts", *VIEW_COUNTS, "landed_at")
    )
