"""Parsing and daily aggregation of the text event feed."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import parse_event_date
from pagetide.functions.numbers import parse_measure


def parse_events(events: DataFrame) -> DataFrame:
    """Add ``event_date``, ``magnitude`` and ``problem`` (``bad_time`` or ``bad_mag``). Null inputs are not flagged."""
    parsed = events.withColumns(
        {
            "event_date": parse_event_date("event_time"),
            "magnitude": parse_measure(F.col("mag")),
        }
    )
    bad_time = F.isnotnull("event_time") & F.isnull("event_date")
    bad_mag = F.isnotnull("mag") & F.isnull("magnitude")
    return parsed.withColumn(
        "problem", F.when(bad_time, "bad_time").when(bad_mag, "bad_mag")
    )


def dated_events(events: DataFrame) -> DataFrame:
    """Return the parsed events with a non-null ``event_date``."""
    return parse_events(events).filter(F.isnotnull("event_date"))


def malformed_events(events: DataFrame) -> DataFrame:
    """Return the original rows that failed to parse, with the reason in ``problem``."""
    return (
        parse_events(events)
        .filter(F.isnotnull("problem"))
        .select(*events.columns, "problem")
    )


def daily_summary(parsed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by day: ``event_count`` over all rows, ``avg_mag`` over valid magnitudes, and any ``extra_aggs``."""
    return parsed.groupBy("event_date").agg(
        F.count("*").alias("event_count"),
        F.avg("magnitude").alias("avg_mag"),
        *extra_aggs
    )


class FeedDigest(NamedTuple):
    """Single-pass summary of a text feed: daily aggregates, with only malformed rows kept in full.

    Rows are also grouped by ``is_new``, a condition on the feed that is passed to ``digest``.
    """

    rows: DataFrame

    @staticmethod
    def digest(events: DataFrame, is_new: Column) -> DataFrame:
        malformed_row = F.when(
            F.isnotnull("problem"), F.struct(*events.columns, "problem")
        ).alias("original")
        grouped = parse_events(events).groupBy(
            "event_date", is_new.alias("is_new"), malformed_row
        )
        return grouped.agg(
            F.count("*").alias("events"),
            F.count("magnitude").alias("magnitudes"),
            F.sum("magnitude").alias("magnitude_sum"),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    def unreadable(self) -> DataFrame:
        """Return the equivalent of ``malformed_events`` for the new rows."""
        malformed = self.rows.filter("is_new AND original IS NOT NULL")
        return malformed.select(
            "original", F.explode(F.sequence(F.lit(1), "events"))
        ).select("original.*")

    def days(self) -> DataFrame:
        """Like ``daily_summary``, plus ``new_rows`` per day. Events with a null time are counted under a null date."""
        valid_time_rows = self.rows.filter(
            ~F.col("original.problem").eqNullSafe("bad_time")
        )
        return valid_time_rows.groupBy("event_date").agg(
            F.sum("events").alias("event_count"),
            F.try_divide(F.sum("magnitude_sum"), F.sum("magnitudes")).alias("avg_mag"),
            F.sum(F.when(F.col("is_new"), F.col("events")).otherwise(0)).alias(
                "new_rows"
            ),
        )
