from datetime import date

import pytest

from pagetide.analytics.correlation_report import (
    paired_bucket_ranks,
    spearman_by_period,
)
from pagetide.analytics.pair_studies import change_correlation, lagged_correlation
from pagetide.operators.pairing import PagePairs
from pagetide.plans.layers import create_layers
from pagetide.plans.reports import (
    ReportRequest,
    correlate_pages,
    register_report_function,
    run_report_requests,
)
from pagetide.sources.warehouse import Warehouse
from tests.support import (
    FEB,
    JAN,
    MAR,
    bag,
    make_df,
    reopen_warehouse,
    make_daily_facts,
    make_star,
    stopped_at,
    store,
)

NAME_PAIRS_SCHEMA = "project_a string, page_a string, project_b string, page_b string"
CASES = {
    "plain": ([10, 20, 30, 40, 50], [1, 3, 2, 5, 4], 0.8),
    "ties share the lowest rank": ([10, 10, 10, 20, 30], [1, 2, 3, 4, 5], 0.892217816),
    "a null sum ranks last": ([10, 20, None], [1, 2, 3], 1.0),
    "constant": ([5, 5, 5], [1, 2, 3], None),
    "one bucket": ([5], [1], None),
    "reversed": ([10, 20, 30], [30, 20, 10], -1.0),
}
EDGE_CASE_NAMES = ('O\'Brien "x"; --', "AC/DC\\")


def make_pair_df(spark, page_a="A", page_b="B"):
    return make_df(spark, NAME_PAIRS_SCHEMA, [("en", page_a, "en", page_b)])


def test_spearman_ranking_rules_are_symmetric(spark):
    names, facts, requests, expected = [], [], [], {}
    for case, (left, right, correlation) in CASES.items():
        facts += make_daily_facts(len(names) + 1, left) + make_daily_facts(
            len(names) + 2, right
        )
        names += [f"{case} a", f"{case} b"]
        requests += [
            ("en", names[-2], "en", names[-1]),
            ("en", names[-1], "en", names[-2]),
        ] * 2
        expected |= dict.fromkeys(names[-2:], correlation)
    requests += [
        ("en", "plain a", "en", "unknown"),
        ("EN", "plain a", "en", "plain b"),
        (None, None, None, None),
    ]
    report_df = spearman_by_period(
        make_star(spark, facts, names),
        make_df(spark, NAME_PAIRS_SCHEMA, requests),
        "day",
        "month",
    )
    assert bag(report_df.select("page_a", "spearman_correlation")) == bag(
        expected.items()
    )


def test_day_duplicated_for_both_pages_is_counted_four_times(spark):
    facts = (
        make_daily_facts(1, [10, 20, 30])
        + make_daily_facts(1, [10])
        + make_daily_facts(2, [30, 20, 10])
        + make_daily_facts(2, [30])
    )
    buckets_df = paired_bucket_ranks(
        make_star(spark, facts), make_pair_df(spark), "day", "month"
    )
    assert bag(buckets_df.select("views_a", "views_b")) == bag(
        [(40, 120), (20, 20), (30, 10)]
    )


def test_sums_beyond_64_bits_rank_exactly(spark):
    facts = (
        make_daily_facts(1, [2**62, 2**62 + 1, 2**62 + 2])
        + make_daily_facts(2, [1, 2, 3]) * 8
    )
    assert (
        spearman_by_period(make_star(spark, facts), make_pair_df(spark), "day", "month")
        .first()
        .spearman_correlation
        == 1
    )


def test_pages_are_joined_on_date_before_aggregation(spark):
    facts = (
        make_daily_facts(1, [1, 2, None])
        + make_daily_facts(2, [10])
        + make_daily_facts(2, [30], date(2024, 1, 3))
    )
    week = paired_bucket_ranks(make_star(spark, facts), make_pair_df(spark)).first()
    assert (week.paired_days, week.views_a, week.views_b) == (2, 1, 40)


def test_week_is_split_at_quarter_boundary_and_bounds_are_inclusive(spark):
    monday = date(2020, 3, 30)
    wednesday = date(2020, 4, 1)
    star = make_star(spark, make_daily_facts(1, [16, 1, 2, 4, 8], date(2020, 3, 29)))
    buckets_df = paired_bucket_ranks(
        star, make_pair_df(spark, "A", "A"), first=monday, last=wednesday
    )
    expected = [(date(2020, 1, 1), monday, 3), (wednesday, monday, 4)]
    assert bag(buckets_df.select("period", "subperiod", "views_a")) == bag(expected)


def test_best_lag_matches_shift_and_non_overlapping_series_are_excluded(spark):
    values = [(day * day * 37) % 101 for day in range(40)]
    facts = (
        make_daily_facts(1, values)
        + make_daily_facts(2, values, date(2024, 1, 4))
        + make_daily_facts(3, values, date(2025, 1, 1))
    )
    pairs = PagePairs(
        make_df(spark, "page_id_a bigint, page_id_b bigint", [(1, 2), (2, 1), (1, 3)])
    )
    lags = lagged_correlation(pairs, make_df(spark, "fact_views", facts)).collect()
    assert len(lags) == 30
    assert bag(row[:5] for row in lags if row.is_best) == bag(
        [(1, 2, 3, 40, 1.0), (2, 1, -3, 40, 1.0)]
    )


def test_change_correlation_removes_shared_trend(spark):
    trending_series = [
        [100 * (day // 7) + sign * (day // 7 % 2) for day in range(70)]
        for sign in (1, -1)
    ]
    star = make_star(
        spark,
        make_daily_facts(1, trending_series[0])
        + make_daily_facts(2, trending_series[1]),
    )
    correlation_df = change_correlation(
        PagePairs.requested(make_pair_df(spark), star.directory), star.fact
    )
    assert correlation_df.first()[2:] == (JAN, 9, -1.0)


@pytest.fixture(scope="module")
def stored(spark):
    facts = (
        make_daily_facts(1, [1, 2, 3], MAR)
        + make_daily_facts(2, [3, 2, 1], MAR)
        + make_daily_facts(1, [7], FEB)
        + make_daily_facts(2, [7], FEB)
    )
    facts += (
        make_daily_facts(1, [10, 20, 30])
        + make_daily_facts(1, [10])
        + make_daily_facts(2, [30, 20, 10])
        + make_daily_facts(2, [30])
    )
    warehouse = Warehouse.temporary(spark)
    store(warehouse, make_star(spark, facts, EDGE_CASE_NAMES))
    register_report_function(
        spark,
        warehouse.fact.name,
        warehouse.pages.name,
        warehouse.projects.name,
        "stored_report",
    )
    return warehouse


def make_report_call(**overrides) -> ReportRequest:
    default_request = ReportRequest(
        "Hour",
        "MONTH",
        "en",
        EDGE_CASE_NAMES[0],
        "en",
        EDGE_CASE_NAMES[1],
        "01.01.2024",
        "2024-03-03",
    )
    return default_request._replace(**overrides)


def through_sql(warehouse, arguments: ReportRequest, function: str = "stored_report"):
    placeholders = ", ".join(f":{name}" for name in arguments._fields)
    return warehouse.spark.sql(
        f"SELECT * FROM {function}({placeholders})", arguments._asdict()
    )


@pytest.mark.parametrize("report", [through_sql, correlate_pages])
class TestSingleCall:
    def test_results_are_sorted_by_period(self, stored, report):
        assert report(stored, make_report_call()).collect() == [
            (JAN, 0.5),
            (FEB, None),
            (MAR, -1.0),
        ]

    def test_applies_coarse_units_and_date_bounds(self, stored, report):
        request = make_report_call(
            subperiod_unit="month", period_unit="century", start_text="2024-01-03"
        )
        assert report(stored, request).collect() == [(date(2001, 1, 1), 1.0)]

    def test_unknown_page_returns_no_rows(self, stored, report):
        assert report(stored, make_report_call(page_b="ac/dc")).isEmpty()

    @pytest.mark.parametrize(
        "mistake", [{"period_unit": "fortnight"}, {"end_text": "31.12.2024"}]
    )
    def test_invalid_unit_or_bound_raises(self, stored, report, mistake):
        with pytest.raises(Exception, match=next(iter(mistake.values()))):
            report(stored, make_report_call(**mistake)).collect()


def test_sql_function_works_on_reopened_warehouse_without_prior_read(spark, stored):
    reopened = reopen_warehouse(stored, read_only=True)
    create_layers(reopened)
    tables = [
        f"{reopened.namespace}_ods.{name}"
        for name in ("fct_views", "pages", "projects")
    ]
    register_report_function(spark, *tables, "reopened_report")
    assert through_sql(reopened, make_report_call(), "reopened_report").collect() == [
        (JAN, 0.5),
        (FEB, None),
        (MAR, -1.0),
    ]


def test_sql_function_registration_rejects_partially_overwritten_fact_table(
    spark, warehouse
):
    store(warehouse, make_star(spark, make_daily_facts(1, [1, 2])))
    with stopped_at("fct_views", "during"):
        warehouse.fact.overwrite(warehouse.fact.read())
    with pytest.raises(RuntimeError, match="half overwritten"):
        register_report_function(
            spark, warehouse.fact.name, warehouse.pages.name, warehouse.projects.name
        )


def test_batch_reports_errors_and_sorts_results_per_request(spark, stored, warehouse):
    requests = [
        make_report_call(),
        make_report_call(period_unit="season"),
        make_report_call(start_text="last spring"),
        make_report_call(start_text="2025-01-01"),
        make_report_call(),
    ]
    requests_df = make_df(
        spark,
        "report_requests",
        [(index, *request) for index, request in enumerate(requests)],
    )
    report_rows = run_report_requests(warehouse, stored.star(), requests_df).collect()
    assert [row.period for row in report_rows] == [JAN, FEB, MAR] * 2
    assert {row.request_id for row in report_rows} == {0, 4}
    errors_df = warehouse.reports.read("request_errors").select("request_id", "verdict")
    assert bag(errors_df) == bag([(1, "bad_unit"), (2, "bad_bound")])


def test_periods_are_sorted_within_each_pair(spark, stored):
    requests_df = make_df(
        spark,
        NAME_PAIRS_SCHEMA,
        [("en", a, "en", b) for a in EDGE_CASE_NAMES for b in EDGE_CASE_NAMES],
    )
    report_rows = spearman_by_period(
        stored.star(), requests_df, "day", "month"
    ).collect()
    assert [row.period for row in report_rows] == [JAN, FEB, MAR] * 4
