"""Additional reports on the earthquake feed. As in the two daily marts, duplicates and revisions are counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import explode_periods
from pagetide.functions.statistics import quantile_estimates
from pagetide.operators.events import dated_events

# A day's scheduled mart run starts at 02:00 UTC on the next day.
SCHEDULED_RUN_DELAY = "INTERVAL 26 HOURS"


def mart_drift(events: DataFrame) -> DataFrame:
    """Compare each day's metrics as of its scheduled run with the metrics including late-arriving rows."""
    is_on_time = F.col("loaded_at") <= F.col("event_date").cast(
        "timestamp_ntz"
    ) + F.expr(SCHEDULED_RUN_DELAY)
    by_day = dated_events(events).groupBy("event_date")
    return by_day.agg(
        F.count_if(is_on_time).alias("scheduled_count"),
        F.count("*").alias("final_count"),
        F.avg(F.when(is_on_time, F.col("magnitude"))).alias("scheduled_avg"),
        F.avg("magnitude").alias("final_avg"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def period_rollup(events: DataFrame) -> DataFrame:
    """Roll up event counts and magnitudes by week, month and quarter. Means are weighted by event, not by day."""
    by_day = dated_events(events).groupBy("event_date")
    daily_totals = by_day.agg(
        F.count("*").alias("events"),
        F.count("magnitude").alias("readable"),
        F.sum("magnitude").alias("total"),
        F.max("magnitude").alias("greatest"),
    )
    by_period = daily_totals.select(
        "*", explode_periods("event_date", "week", "month", "quarter")
    ).groupBy("grain", "period")
    return by_period.agg(
        F.sum("events").alias("event_count"),
        F.try_divide(F.sum("total"), F.sum("readable")).alias("avg_mag"),
        F.max("greatest").alias("max_mag"),
        F.count("*").alias("active_days"),
        F.min(F.struct(-F.col("events"), "event_date"))["event_date"].alias(
            "busiest_date"
        ),
    )


def magnitude_quantiles(events: DataFrame) -> DataFrame:
    """Return the daily count of non-null magnitudes with their approximate median and upper quantiles."""
    by_day = dated_events(events).dropna(subset="magnitude").groupBy("event_date")
    return by_day.agg(F.count("*").alias("mag_count"), *quantile_estimates("magnitude"))
