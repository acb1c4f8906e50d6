"""Tests that compare reports with hand-computed results on small synthetic tables with ties, nulls and duplicates."""

from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from pagetide.queries import correlation, ingest, marts, operations, quality, traffic
from pagetide.sources.dataset import Dataset
from tests.support import (
    FEB,
    JAN,
    MAR,
    NOON,
    answers,
    bag,
    body,
    make_df,
    make_raw_rows,
    make_daily_facts,
)

LATER = NOON + timedelta(days=1)
PAGES = [
    (1, 1, "A"),
    (2, 1, "B"),
    (3, 2, "A"),
    (4, 3, "A"),
    (5, None, "Loose"),
    (6, 1, None),
]
PAIR_AB_REQUEST = (None, None, "en", "A", "en", "B", None, None)
DEFAULT_TABLES = {
    "dim_project": [(1, "en"), (2, "de"), (3, None)],
    "dim_page": PAGES,
    "report_requests": [
        (1, *PAIR_AB_REQUEST),
        (2, *PAIR_AB_REQUEST),
        (3, None, None, "en", "A", "en", "b", None, None),
    ],
}


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return JAN + timedelta(day_number - 1)


def make_monday_facts(page_id: int, weekly_views) -> list[tuple]:
    return [
        row
        for week, views in enumerate(weekly_views)
        for row in make_daily_facts(page_id, [views], day(1 + 7 * week))
    ]


# Rows that must not affect daily values: a duplicate with fewer views, a null total, and null keys.
NOISE_ROWS = [
    *make_daily_facts(1, [5]),
    *make_daily_facts(1, [None]),
    *make_daily_facts(None, [99]),
    (None, 1, 99, 0, 0, 99),
]
TIED, RISING = [10, 10, 20, 30], [1, 2, 3, 4]
# Only page 2 has a non-null value in the fifth week.
TWO_PAGE_FACTS = (
    make_monday_facts(1, [*TIED, None])
    + make_monday_facts(2, [*RISING, 9])
    + NOISE_ROWS
)
# Correlation between the ranks 1, 1, 3, 4 and 1, 2, 3, 4.
TIED_RISING_CORRELATION = 5.5 / sqrt(6.75 * 5)


def round_floats(rows):
    return bag(
        [round(value, 7) if isinstance(value, float) else value for value in row]
        for row in rows
    )


@pytest.fixture
def check(spark, monkeypatch):
    def assert_query_result(query, expected, **table_overrides):
        input_tables = DEFAULT_TABLES | table_overrides
        monkeypatch.setattr(
            Dataset,
            "table",
            lambda _, name: make_df(spark, name, input_tables.get(name, [])),
        )
        assert round_floats(query(spark, "").collect()) == round_floats(expected)

    return assert_query_result


def test_pearson_by_period(check):
    facts = (
        TWO_PAGE_FACTS
        + make_daily_facts(1, [7], date(2024, 4, 1))
        + make_daily_facts(2, [8], date(2024, 4, 1))
    )
    expected = [
        (1, 2, JAN, 4, 35 / sqrt(275 * 5), 35 / 275),
        (1, 2, date(2024, 4, 1), 1, None, None),
    ]
    check(correlation.pearson_by_period, expected, fact_views=facts)


def test_spearman_average_ranks(check):
    check(
        correlation.spearman_average_ranks,
        [(1, 2, JAN, 4, 4.5 / sqrt(4.5 * 5))],
        fact_views=TWO_PAGE_FACTS,
    )


def test_rolling_correlation(check):
    facts = (
        TWO_PAGE_FACTS
        + make_daily_facts(1, [1], day(99))
        + make_daily_facts(2, [9], day(99))
    )
    windows = [
        (1, 1, None),
        (8, 2, None),
        (15, 3, sqrt(3) / 2),
        (22, 4, TIED_RISING_CORRELATION),
        (99, 3, -0.5),
    ]
    check(
        correlation.rolling_correlation,
        [(1, 2, day(end_day), *metrics) for end_day, *metrics in windows],
        fact_views=facts,
    )


def test_duplicate_load_impact(check):
    facts = (
        make_monday_facts(1, [10, 20, 30, None])
        + make_monday_facts(2, [1, 5, 6, 9])
        + make_daily_facts(1, [10])
        + make_daily_facts(2, [1])
    )
    check(correlation.double_load_impact, [(1, 2, JAN, 3, 0.4, 1.0)], fact_views=facts)


def test_pair_series(check):
    request_params = [
        ("A", "B", "01.08.2024", "2024-01-15"),
        ("A", "A", "2023-12-31", "2024-01-01"),
        ("A", "B", "2024-01-23", "2024-12-31"),
        ("A", "B", " 2024-01-01", "2024-12-31"),
        ("A", None, "2024-01-01", "2024-12-31"),
    ]
    requests = [
        (request_id, "any", None, "en", article_a, "en", article_b, *date_range)
        for request_id, (article_a, article_b, *date_range) in enumerate(request_params)
    ]
    expected = [(0, day(8), 10, 2), (0, day(15), 20, 3), (1, JAN, 10, 10)]
    check(
        correlation.pair_series,
        expected,
        fact_views=TWO_PAGE_FACTS,
        report_requests=requests,
    )


def test_top_correlated_pages(check):
    weekly_views = {
        1: range(100, 110),
        2: range(10),
        6: range(10),
        7: range(10, 0, -1),
        8: [*range(9), None],
        9: [5] * 10,
    }
    facts = [
        row
        for page_id, views in weekly_views.items()
        for row in make_monday_facts(page_id, views)
    ] + NOISE_ROWS
    pages = PAGES + [(page_id, 1, str(page_id)) for page_id in (7, 8, 9)]
    expected = [(1, JAN, 1, 1, 2, 1.0), (1, JAN, 2, 1, 6, 1.0), (1, JAN, 3, 1, 7, -1.0)]
    check(correlation.top_correlated_pages, expected, fact_views=facts, dim_page=pages)


def test_cross_project_correlation(check):
    facts = (
        TWO_PAGE_FACTS
        + make_monday_facts(3, [*RISING, 9])
        + make_monday_facts(4, RISING)
    )
    check(
        correlation.cross_project_correlation,
        [("A", "de", "en", JAN, 4, TIED_RISING_CORRELATION)],
        fact_views=facts,
    )


def test_project_correlation_matrix(check):
    facts = (
        make_monday_facts(1, [10, 4, 20, 30])
        + make_monday_facts(2, [None, 6])
        + make_monday_facts(3, [*RISING, 9])
        + make_monday_facts(4, RISING)
        + NOISE_ROWS
    )
    check(
        correlation.project_correlation_matrix,
        [("de", "en", JAN, 4, TIED_RISING_CORRELATION)],
        fact_views=facts,
    )


def test_channel_correlation(check):
    counts = [
        (1, 10, 1, 0),
        (1, 5, 0, 1),
        (2, 10, 1, 1),
        (3, 20, 3, 0),
        (4, 30, 0, 4),
        (4, 0, 0, 0),
        (5, 1, 9, None),
    ]
    facts = [
        (day(day_number), 1, *channel_views, None)
        for day_number, *channel_views in counts
    ]
    check(
        correlation.channel_correlation,
        [(1, JAN, 4, TIED_RISING_CORRELATION)],
        fact_views=facts,
    )


def test_views_quake_correlation(check):
    events = [
        (1, f"{day(day_number)}T23:00:00-05:00", None, NOON)
        for day_number in RISING
        for _ in range(day_number)
    ]
    events += [(2, "2024-01-32", "1", NOON), (3, None, "1", NOON)]
    facts = make_daily_facts(1, [*TIED, 1]) + NOISE_ROWS
    expected = [(1, JAN, 4, TIED_RISING_CORRELATION)]
    check(
        correlation.views_quake_correlation,
        expected,
        fact_views=facts,
        quake_events=events,
    )


def test_pending_slices(check):
    run_histories = {
        "Done": ["ingest failed", "ingest success", "load success", "load failed"],
        "Landed again": [
            "ingest success",
            "load failed",
            "load success",
            "ingest success",
            "load failed",
        ],
        "Given up": ["ingest failed"] * 4,
        "Unknown state": ["ingest failed", "ingest success", "ingest"],
        "Never ingested": ["load success"],
    }
    attempts = [
        (article, *step.partition(" ")[::2])
        for article, steps in run_histories.items()
        for step in steps
    ]
    runs = [
        (run_id, job, "en", article, JAN, FEB, state or None, NOON)
        for run_id, (article, job, state) in enumerate(attempts)
    ]
    expected = [
        ("en", "Landed again", JAN, "load", 1, False),
        ("en", "Given up", JAN, "ingest", 4, True),
        ("en", "Unknown state", JAN, "ingest", 0, False),
        ("en", "Never ingested", JAN, "ingest", 0, False),
    ]
    check(ingest.pending_slices, expected, slice_runs=runs[::-1])


def test_check_unique_keys(check):
    expected = [
        ("fact_views", "1", "2024-01-01", "repeated", 2),
        ("fact_views", None, "2024-01-01", "null_key", 1),
        ("fact_views", "1", None, "null_key", 1),
        ("count_mart", "2024-01-01", None, "repeated", 2),
        ("avg_mart", None, None, "null_key", 2),
        ("tracked_pages", "en", "A", "repeated", 2),
    ]
    check(
        quality.check_unique_keys,
        expected,
        fact_views=NOISE_ROWS + make_daily_facts(2, [1, 1]),
        count_mart=[(JAN, 1), (JAN, 2), (FEB, 1)],
        avg_mart=[(None, 1.0), (None, 2.0), (JAN, None)],
        tracked_pages=[
            ("en", "A", JAN),
            ("en", "A", FEB),
            ("en", "a", JAN),
            ("en", None, JAN),
            ("en", None, JAN),
        ],
    )


def test_check_foreign_keys(check):
    facts = NOISE_ROWS + make_daily_facts(7, [1]) + make_daily_facts(70, [1]) * 3
    pages = [*PAGES, (7, 40, "X"), (8, 40, "Y")]
    check(
        quality.check_foreign_keys,
        [("dim_page", 40, 2), ("fact_views", 70, 3)],
        fact_views=facts,
        dim_page=pages,
    )


def test_restated_views(check):
    def make_raw_batch(ingested_at, views_by_day: dict):
        return [
            (
                "en",
                "A",
                JAN,
                FEB,
                datetime(2024, 1, day_number),
                0,
                0,
                0,
                total,
                ingested_at,
            )
            for day_number, total in views_by_day.items()
        ]

    raw_rows = make_raw_batch(
        NOON, {1: 5, 2: 5, 3: None, 4: None, 5: 5}
    ) + make_raw_batch(NOON, {1: 2})
    raw_rows += make_raw_batch(
        LATER, {1: 5, 2: 6, 3: None, 4: 7, 6: 8}
    ) + make_raw_rows("B", JAN)
    changes = [
        (2, "changed", 5, 6),
        (4, "changed", None, 7),
        (5, "removed", 5, None),
        (6, "added", None, 8),
    ]
    check(
        quality.restated_views,
        [
            ("en", "A", JAN, LATER, day(day_number), *rest)
            for day_number, *rest in changes
        ],
        raw_views=raw_rows,
    )


def test_reconcile_raw_to_fact(check):
    raw_rows = (
        make_raw_rows("A", JAN, 7) + make_raw_rows("A", JAN, 10, LATER, days=4) * 2
    )
    raw_rows += make_raw_rows("B", JAN, None, days=1) + make_raw_rows("Unknown", JAN)
    facts = (
        make_daily_facts(1, [10, 11, None])
        + make_daily_facts(1, [1, 1], day(31))
        + make_daily_facts(2, [None])
        + NOISE_ROWS
    )
    counts_by_article = {"A": (1, 2, 1, 1), "B": (1, 0, 0, 0), "Unknown": (0, 0, 31, 0)}
    expected = [
        ("en", article, JAN, FEB, *day_counts)
        for article, day_counts in counts_by_article.items()
    ]
    check(quality.reconcile_raw_to_fact, expected, raw_views=raw_rows, fact_views=facts)


def test_fact_quality(check):
    facts = (
        NOISE_ROWS
        + make_daily_facts(2, [3]) * 3
        + [(day(2), 2, 1, 1, 1, 4), (day(3), 2, 1, None, 1, 2)]
    )
    check(
        quality.fact_quality,
        [(JAN, 8, 1, 1, 2, 3, 1), (None, 1, 0, 0, 0, 0, 0)],
        fact_views=facts,
    )


def test_series_gaps(check):
    facts = (
        NOISE_ROWS
        + make_daily_facts(1, [None], day(3))
        + make_daily_facts(1, [1, 1], day(35)) * 2
        + make_daily_facts(2, [1, 2, 3])
    )
    check(
        quality.series_gaps,
        [(1, day(2), day(2), 1), (1, day(4), day(34), 31)],
        fact_views=facts,
    )


def test_views_rollup(check):
    facts = (
        make_daily_facts(1, [10, 20])
        + make_daily_facts(1, [3], FEB)
        + make_daily_facts(2, [4])
        + make_daily_facts(3, [5])
        + make_daily_facts(4, [99])
        + NOISE_ROWS
    )
    expected = [
        ("month", "en", 2024, 1, 34, 3, 2),
        ("month", "en", 2024, 2, 3, 1, 1),
        ("month", "de", 2024, 1, 5, 1, 1),
        ("year", "en", 2024, None, 37, 4, 2),
        ("year", "de", 2024, None, 5, 1, 1),
        ("project", "en", None, None, 37, 4, 2),
        ("project", "de", None, None, 5, 1, 1),
        ("all", None, None, None, 42, 5, 3),
    ]
    check(traffic.views_rollup, expected, fact_views=facts)


def test_channel_mix(check):
    facts = [
        (JAN, 1, 4, 1, None, 0),
        (JAN, 1, 3, 2, None, 0),
        (day(2), 2, 2, None, 2, 0),
        (JAN, 4, 9, 9, 9, 27),
    ]
    facts += [(FEB, 3, None, None, None, 7)]
    check(
        traffic.channel_mix,
        [("en", JAN, 6, 2, 2, 0.4), ("de", FEB, 0, 0, 0, None)],
        fact_views=facts,
    )


def test_top_pages_by_month(check):
    pages = [
        (page_id, 1, f"P{page_id}" if page_id > 1 else None) for page_id in range(1, 14)
    ]
    facts = [
        row for page_id in range(1, 13) for row in make_daily_facts(page_id, [6, 1])
    ] + NOISE_ROWS
    facts += (
        make_daily_facts(12, [9], FEB)
        + make_daily_facts(13, [9], FEB)
        + make_daily_facts(1, [2], MAR)
    )
    expected = [
        ("en", JAN, page_id, page_id, article, 7, None)
        for page_id, _, article in pages[:10]
    ]
    expected += [
        ("en", FEB, 1, 12, "P12", 9, 12),
        ("en", FEB, 2, 13, "P13", 9, None),
        ("en", MAR, 1, 1, None, 2, None),
    ]
    check(traffic.top_pages_by_month, expected, fact_views=facts, dim_page=pages)


def test_rolling_views(check):
    rows = [
        (1, 10, 10.0, 10.0, 1),
        (7, 20, 15.0, 15.0, 2),
        (8, 30, 25.0, 20.0, 3),
        (29, 40, 40.0, 30.0, 3),
    ]
    facts = [
        row
        for day_number, views, *_ in rows
        for row in make_daily_facts(1, [views], day(day_number))
    ] + NOISE_ROWS
    check(
        traffic.rolling_views,
        [(1, day(day_number), *metrics) for day_number, *metrics in rows],
        fact_views=facts,
    )


def test_year_over_year_views(check):
    next_jan = date(2025, 1, 1)
    next_feb = date(2025, 2, 1)
    facts = (
        make_daily_facts(1, [10, 20, None])
        + make_daily_facts(1, [0], FEB)
        + make_daily_facts(1, [30], next_jan)
        + make_daily_facts(1, [5], next_feb)
    )
    expected = [
        (1, JAN, 2, 15.0, None, None),
        (1, FEB, 1, 0.0, None, None),
        (1, next_jan, 1, 30.0, 15.0, 2.0),
        (1, next_feb, 1, 5.0, 0.0, None),
    ]
    check(traffic.year_over_year_views, expected, fact_views=facts + NOISE_ROWS)


def test_seasonal_profile(check):
    monthly_views = {1: [10] + [1] * 11, 2: [1] * 11 + [None], 3: [0] * 12}
    facts = [
        (date(2024, month, 1), page_id, 0, 0, 0, total)
        for page_id in monthly_views
        for month, total in enumerate(monthly_views[page_id], 1)
    ]
    expected = [(1, 1, 13.0, 6.5), *((1, month, 1.0, 0.5) for month in range(2, 13))]
    expected += [(3, month, 0.0, None) for month in range(1, 13)]
    check(
        traffic.seasonal_profile,
        expected,
        fact_views=facts + make_daily_facts(1, [16], date(2025, 1, 1)) + NOISE_ROWS,
    )


def test_view_spikes(check):
    baseline = [10] * 7 + [30] * 7
    daily_views = {
        1: [*baseline, 61],
        2: [*baseline, 60],
        3: [*baseline[1:], None, 999],
        4: [0] * 14 + [5],
    }
    facts = [
        row
        for page_id, views in daily_views.items()
        for row in make_daily_facts(page_id, views)
    ] + NOISE_ROWS
    check(traffic.view_spikes, [(1, day(15), 61, 20.0, 3.05)], fact_views=facts)


def test_mart_drift(check):
    cutoff = datetime(2024, 1, 2, 2)
    events = [(1, "2024-01-01", "1", cutoff)] * 2 + [
        (2, " 2024-01-01T23:30:00-05:00", "n/a", cutoff)
    ]
    events += [
        (3, "2024-01-01", " 4e0 ", cutoff + timedelta(seconds=1)),
        (4, "2024-01-02", None, NOON),
    ]
    expected = [
        (JAN, 3, 4, 1.0, 2.0, cutoff + timedelta(seconds=1)),
        (day(2), 0, 1, None, None, NOON),
    ]
    check(marts.mart_drift, expected, quake_events=[*events, (5, "soon", "9", NOON)])


def test_quake_period_rollup(check):
    readings = [(30, "1"), (30, "1"), (31, "4"), (31, "4,5"), (32, None)]
    events = [
        (1, str(day(day_number)), magnitude, NOON) for day_number, magnitude in readings
    ] + [(2, None, "9", NOON)]
    expected = [
        ("week", day(29), 5, 2.0, 4.0, 3, day(30)),
        ("month", JAN, 4, 2.0, 4.0, 2, day(30)),
        ("month", FEB, 1, None, None, 1, FEB),
        ("quarter", JAN, 5, 2.0, 4.0, 3, day(30)),
    ]
    check(marts.quake_period_rollup, expected, quake_events=events)


def test_gap_refetch_requests(check):
    def get_requests_without_base_url(spark, data_dir):
        requests_df = operations.gap_refetch_requests(spark, data_dir)
        return requests_df.selectExpr(
            "interval_start", "missing_days", "substring_index(url, '/', -7)"
        )

    facts = [
        row
        for page_id in (1, 4, 6)
        for day_number in (29, 35, 35)
        for row in make_daily_facts(page_id, [None], day(day_number))
    ]
    expected = [
        (interval_start, missing_days, f"en/{channel}/all-agents/A/daily/{date_range}")
        for interval_start, missing_days, date_range in (
            (JAN, 2, "20240101/20240201"),
            (FEB, 3, "20240201/20240301"),
        )
        for channel in ("desktop", "mobile-web", "mobile-app")
    ]
    check(get_requests_without_base_url, expected, fact_views=facts)


def test_page_freshness(check):
    page_keys = [
        ("en", "A"),
        ("en", "A"),
        ("en", "B"),
        ("de", "A"),
        ("de", "B"),
        ("en", None),
    ]
    expected = [
        ("en", "A", 1, day(2), 1, "current"),
        ("en", "B", 2, day(1), 2, "behind"),
        ("de", "A", 3, None, None, "never_loaded"),
        ("de", "B", None, None, None, "unregistered"),
    ]
    facts = (
        make_daily_facts(1, [1, None])
        + make_daily_facts(2, [1])
        + make_daily_facts(5, [1, 1, 1])
        + NOISE_ROWS
    )
    check(
        operations.page_freshness,
        expected,
        fact_views=facts,
        tracked_pages=[(*page_key, None) for page_key in page_keys],
    )


def test_load_latency(check):
    attempts = [
        ("A", "ingest", "failed", 1),
        ("A", "load", "success", 2),
        ("A", "load", "success", 9),
    ]
    attempts += [
        ("B", "load", "failed", 3),
        ("B", "load", "success", 5),
        ("C", "load", None, 6),
    ]
    runs = [
        (run_id, job, "en", article, JAN, FEB, state, datetime(2024, 2, 1, hour))
        for run_id, (article, job, state, hour) in enumerate(attempts)
    ]
    check(operations.load_latency, [(JAN, 3, 2, 2, 3.5, 5.0)], slice_runs=runs)


def test_mart_reconciliation(check):
    events = [
        (1, str(day(day_number)), magnitude, NOON)
        for day_number, magnitude in [(1, "2"), (1, "2"), (2, None), (3, "5")]
    ]
    expected = [
        ("count_mart", day(1), "stale", 1.0, 2.0),
        ("count_mart", day(2), "doubled", 1.0, 1.0),
        ("count_mart", day(4), "no_events", 7.0, None),
        ("avg_mart", day(3), "missing", None, 5.0),
    ]
    check(
        operations.mart_reconciliation,
        expected,
        quake_events=events,
        count_mart=[
            (day(1), 1),
            (day(2), 1),
            (day(2), 1),
            (day(3), 1),
            (day(4), 7),
            (None, 1),
        ],
        avg_mart=[(day(1), 2.0), (day(2), None)],
    )


def test_finds_page_name_variants(check):
    articles = ["a ", "a ", "Café au lait", "Café_au_lait", "Cafe au lait", None]
    expected = [("en", article, "en", "A", 2) for article in ("A", "a ")]
    expected += [("en", article, "en", articles[3], 2) for article in articles[2:4]]
    check(
        operations.lookalike_pages,
        expected,
        tracked_pages=[("en", article, None) for article in articles],
    )
