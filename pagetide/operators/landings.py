"""Filter and deduplicate raw-layer rows for loading into the fact table."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.keyed import max_per_key
from pagetide.schemas import CHANNEL_COUNTS, VIEW_COUNTS, PAGE_KEYS, SLICE_KEYS

# Sort orders for deduplicating by page and day. The row with the greatest tuple of these columns is kept.
LATEST_LANDING_ORDER = ("landed_at", *VIEW_COUNTS, "interval_start")
MAX_TOTAL_ORDER = ("all_access_views", *CHANNEL_COUNTS, "landed_at", "interval_start")

Intervals = Collection[date] | None


def filter_intervals(df: DataFrame, intervals: Intervals) -> DataFrame:
    """Keep the rows whose ``interval_start`` is in ``intervals``, or all rows if ``intervals`` is None."""
    return (
        df
        if intervals is None
        else df.filter(F.col("interval_start").isin(list(intervals)))
    )


def get_latest_landings(
    raw: DataFrame, keys: Sequence[str] = tuple(SLICE_KEYS)
) -> DataFrame:
    """Return all rows of each slice's latest landing. ``landed_at`` in the join key limits skew from repeat loads."""
    latest = raw.groupBy(*keys).agg(F.max("landed_at").alias("landed_at"))
    return raw.join(latest, [*keys, "landed_at"], "left_semi").select(raw.columns)


def with_view_date(raw: DataFrame) -> DataFrame:
    """Replace ``ts`` with the fact table's ``view_date`` by casting it to a date."""
    return raw.withColumn("view_date", F.col("ts").cast("date")).drop("ts")


def is_within_interval() -> Column:
    """Check whether a day is in its slice's interval. The service also returns the next one's partial first day."""
    return (F.col("view_date") >= F.col("interval_start")) & (
        F.col("view_date") < F.col("interval_end")
    )


def clip_to_interval(raw: DataFrame) -> DataFrame:
    return with_view_date(raw).filter(is_within_interval())


def winning_days(
    raw: DataFrame, order: Sequence[str] = LATEST_LANDING_ORDER
) -> DataFrame:
    """Drop rows outside their interval and deduplicate to one row per page and day."""
    return max_per_key(clip_to_interval(raw), [*PAGE_KEYS, "view_date"], order)
