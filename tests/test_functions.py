from datetime import date, datetime
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetide.functions import dates, numbers, urls
from tests.support import make_df


def evaluate(spark, column_fn, values, data_type="string") -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def assert_parses_values(spark, parser, valid_cases: dict, invalid_inputs: list):
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", None])
    assert evaluate(spark, parser, expected) == expected


def test_date_bounds_are_parsed_strictly(spark):
    valid_cases = {"2024-02-29": date(2024, 2, 29), "02.03.2020": date(2020, 2, 3)}
    invalid_inputs = [
        "2023-02-29",
        "31.12.2025",
        "2020-1-1",
        " 2020-01-01",
        "2020-01-01\n",
        "2020",
        "0000-01-01",
    ]
    assert_parses_values(spark, dates.parse_date_bound, valid_cases, invalid_inputs)


def test_parse_event_date_uses_date_prefix(spark):
    valid_cases = dict.fromkeys(
        ["2025-05-01T23:30:00-05:00", "  2025-05-01 ", "2025-05-01x"], date(2025, 5, 1)
    )
    assert_parses_values(
        spark,
        dates.parse_event_date,
        valid_cases,
        ["2025-02-30T00:00:00Z", "pending", "2025-5-1", "\t2025-05-01"],
    )


def test_event_parsers_accept_timestamp_and_double_columns(spark):
    timestamp = datetime(2025, 5, 1, 23, 30)
    assert evaluate(spark, dates.parse_event_date, [timestamp], "timestamp_ntz") == {
        timestamp: timestamp.date()
    }
    assert evaluate(spark, numbers.parse_measure, [0.1, 1e-7], "double") == {
        0.1: 0.1,
        1e-7: 1e-7,
    }


def test_parse_compact_timestamp_accepts_only_valid_timestamps(spark):
    # The second timestamp falls in a daylight saving gap in the session time zone.
    valid_cases = {
        "2024022900": datetime(2024, 2, 29),
        "2024031002": datetime(2024, 3, 10, 2),
    }
    invalid_inputs = [
        "2023022900",
        "2024010124",
        "20240101",
        "202401010000",
        "2024 10100",
        "+024010100",
    ]
    assert_parses_values(
        spark, dates.parse_compact_timestamp, valid_cases, invalid_inputs
    )


def test_parse_count_accepts_only_64_bit_integers(spark):
    valid_cases = {"0": 0, "-3": -3, "007": 7, str(2**63 - 1): 2**63 - 1}
    assert_parses_values(
        spark,
        numbers.parse_count,
        valid_cases,
        [str(2**63), "1.0", "1e3", " 1", "n/a", "true"],
    )


def test_parse_measure_accepts_only_finite_decimals(spark):
    valid_cases = {" 1.5 ": 1.5, "+2": 2.0, "-.5": -0.5, "3.": 3.0, "1.2e+01": 12.0}
    assert_parses_values(
        spark,
        numbers.parse_measure,
        valid_cases,
        ["1,5", "n/a", "NaN", "Infinity", "1e999", "1.5d", "0x1p3", "."],
    )


def test_truncate_date_matches_for_string_and_column_units(spark):
    day = date(2021, 6, 15)
    period_starts = dict.fromkeys(dates.DAY_UNITS, day) | {
        "WEEK": date(2021, 6, 14),
        "month": date(2021, 6, 1),
        "Quarter": date(2021, 4, 1),
        "year": date(2021, 1, 1),
        "decade": date(2020, 1, 1),
        "century": date(2001, 1, 1),
        "millennium": date(2001, 1, 1),
    }
    assert_parses_values(
        spark,
        lambda unit: dates.truncate_date(dates.normalise_unit(unit), F.lit(day)),
        period_starts,
        ["fortnight", " week"],
    )
    truncated_row = (
        spark.range(1)
        .select([dates.truncate_date(unit, F.lit(day)) for unit in period_starts])
        .first()
    )
    assert list(truncated_row) == list(period_starts.values())


def test_century_truncation_maps_year_2000_to_1901(spark):
    last_day = date(2000, 12, 31)
    period_starts = evaluate(
        spark, lambda day: dates.truncate_date("century", day), [last_day], "date"
    )
    assert period_starts == {last_day: date(1901, 1, 1)}


@pytest.mark.usefixtures("spark")
def test_unknown_unit_name_raises():
    with pytest.raises(ValueError, match="fortnight"):
        dates.truncate_date("fortnight", "view_date")


def test_format_interval_key(spark):
    day = date(2024, 12, 30)
    assert evaluate(spark, dates.format_interval_key, [day], "date") == {
        day: "20241230"
    }
    assert evaluate(
        spark, lambda value: dates.format_interval_key(value, True), [day], "date"
    ) == {day: "2024-12-30"}


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), max_size=30))
def test_path_segments_follow_rfc_3986(spark, names):
    names = [*names, "AC/DC 100% + *~ %7E", "Дед Мороз", "O'Brien?=&"]
    assert evaluate(spark, urls.path_segment, names) == {
        name: quote(name.replace(" ", "_"), safe="") for name in names
    }
