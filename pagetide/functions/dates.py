"""Calendar arithmetic and strict date parsing. Invalid date strings parse to null."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar units supported in reports. Views have daily grain, so units of a day or less are treated as "day".
DAY_UNITS = ("microseconds", "milliseconds", "second", "minute", "hour", "day")
SHORT_UNITS = ("week", "month", "quarter", "year")
# Maps each unit to (length in years, start year of its first period).
LONG_UNITS = {"decade": (10, 0), "century": (100, 1), "millennium": (1000, 1)}
UNITS = (*DAY_UNITS, *SHORT_UNITS, *LONG_UNITS)

ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DOTTED_DATE = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def normalise_unit(text: Column | str) -> Column:
    """Return the unit in lower case, or null if it is not one of ``UNITS``."""
    return F.when(F.lower(text).isin(*UNITS), F.lower(text))


def truncate_date(unit: Column | str, day: Column | str) -> Column:
    """Truncate ``day`` to the start of the given calendar unit. Weeks start on Monday.

    ``unit`` is a case-insensitive unit name, or a column of names from ``normalise_unit``.
    """
    day = _to_column(day)
    if isinstance(unit, Column):
        period_start = F.when(unit.isin(*DAY_UNITS), day)
        for name in (*SHORT_UNITS, *LONG_UNITS):
            period_start = period_start.when(unit == name, truncate_date(name, day))
        return period_start
    unit = unit.lower()
    if unit in DAY_UNITS:
        return day
    if unit in SHORT_UNITS:
        return F.trunc(day, unit)
    if unit in LONG_UNITS:
        years, first_year = LONG_UNITS[unit]
        return F.make_date(
            F.year(day) - F.pmod(F.year(day) - first_year, years), F.lit(1), F.lit(1)
        )
    raise ValueError(f"Unknown calendar unit {unit!r}; choose from {', '.join(UNITS)}.")


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def explode_periods(day: Column | str, *units: str) -> Column:
    """Generate one (grain, period) row per unit, holding the unit name and ``day`` truncated to that unit."""
    periods = [
        F.struct(F.lit(unit).alias("grain"), truncate_date(unit, day).alias("period"))
        for unit in units
    ]
    return F.inline(F.array(*periods))


def in_date_range(
    day: Column | str, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether ``day`` is within the inclusive date range. A bound of ``None`` leaves that end unbounded."""
    on_or_after_start = (
        _to_column(day) >= F.lit(start_date) if start_date else F.lit(True)
    )
    return (
        on_or_after_start & (_to_column(day) <= F.lit(end_date))
        if end_date
        else on_or_after_start
    )


def parse_iso_date(text: Column) -> Column:
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_date_bound(text: Column | str) -> Column:
    """Parse a date formatted exactly as ``yyyy-MM-dd`` or ``MM.dd.yyyy``."""
    return parse_iso_date(F.regexp_replace(text, DOTTED_DATE, "$3-$1-$2"))


def parse_event_date(text: Column | str) -> Column:
    """Parse the date prefix of an event timestamp. The rest is ignored, so a UTC offset never changes the date."""
    return parse_iso_date(F.substring(F.ltrim(_to_column(text).cast("string")), 1, 10))


def parse_compact_timestamp(text: Column | str) -> Column:
    """Parse a ten-digit ``yyyyMMddHH`` timestamp."""
    text = _to_column(text)
    year, month, day, hour = (
        text.substr(*part).try_cast("int") for part in ((1, 4), (5, 2), (7, 2), (9, 2))
    )
    timestamp = F.try_make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0))
    return F.when(text.rlike(r"^(?!0000)[0-9]{10}\z"), timestamp)


def format_interval_key(day: Column | str, dashed: bool = False) -> Column:
    """Format an interval bound as ``yyyyMMdd``, or as ``yyyy-MM-dd`` if ``dashed``."""
    text = _to_column(day).cast("string")
    return text if dashed else F.translate(text, "-", "")


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a UTC datetime to a ``timestamp_ntz`` literal. A plain literal would use the local time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
