"""Validate approximations and models against exact results, brute-force references and held-out days."""

import math
from bisect import bisect_left, bisect_right
from datetime import date
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.analytics import estimates, patterns, similar_pages, trends
from pagetide.plans.reports import report_accuracy
from pagetide.queries import (
    correlation,
    correlation_sql,
    marts,
    marts_sql,
    traffic,
    traffic_sql,
)
from pagetide.sources.dataset import Dataset
from tests.support import bag, connect_duckdb, make_df, make_daily_facts


def index_by_key(rows, num_key_columns: int) -> dict:
    rows_by_key = {
        tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows
    }
    assert len(rows_by_key) == len(rows) > 0
    return rows_by_key


@pytest.fixture(params=["small", "rough"])
def sample(request, data_root, rough_dir) -> str:
    return rough_dir if request.param == "rough" else str(data_root / "sf0.001")


@pytest.fixture
def small_fact(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.001")).table("fact_views")


@pytest.mark.parametrize(
    ("query", "sql", "width"),
    [
        (traffic.approx_view_quantiles, traffic_sql.SORTED_DAILY_VALUES, 2),
        (marts.approx_magnitude_quantiles, marts_sql.SORTED_MAGNITUDES, 1),
    ],
    ids=["views", "magnitudes"],
)
def test_approx_quantiles_are_within_rank_error_bound(
    spark, rough_dir, duck, query, sql, width
):
    actual = index_by_key(query(spark, rough_dir).collect(), width)
    exact = index_by_key(duck.sql(sql).fetchall(), width)
    assert actual.keys() == exact.keys()
    for key, (count, *quantiles) in actual.items():
        (values,) = exact[key]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_approx_active_pages_are_within_five_percent(spark, rough_dir, duck):
    actual = index_by_key(traffic.approx_active_pages(spark, rough_dir).collect(), 2)
    exact = index_by_key(duck.sql(traffic_sql.EXACT_ACTIVE_PAGES).fetchall(), 2)
    assert actual.keys() == exact.keys()
    assert all(
        abs(actual[key][0] - page_count) <= max(2, 0.05 * page_count)
        for key, (page_count,) in exact.items()
    )


def test_p_values_match_independent_permutation_test(spark, rough_dir, duck):
    actual = index_by_key(
        correlation.correlation_significance(spark, rough_dir).collect(), 3
    )
    exact = index_by_key(duck.sql(correlation_sql.QUARTERLY_RANK_LISTS).fetchall(), 3)
    assert actual.keys() == exact.keys()
    rng = np.random.default_rng(99)
    permutations_by_size = {
        size: rng.random((20_000, size)).argsort() for size in range(8, 15)
    }
    permutations_by_size |= {
        size: np.array(list(permutations(range(size)))) for size in range(2, 8)
    }
    for key, (observed, ranks) in exact.items():
        a, b = (np.array(ranks) * len(ranks) - np.sum(ranks, axis=0)).T
        p_value = np.mean(np.abs(b[permutations_by_size[len(b)]] @ a) >= abs(a @ b))
        assert actual[key][0] == pytest.approx(observed, abs=2e-9)
        assert actual[key][1] == pytest.approx(
            p_value, abs=0.04 if len(b) > 7 else 1e-12
        )


def test_pair_search_has_90_percent_recall_and_no_false_positives(spark, sample):
    actual = index_by_key(
        correlation.approx_correlated_pairs(spark, sample).collect(), 3
    )
    exact = index_by_key(
        connect_duckdb(sample).sql(correlation_sql.ALL_CORRELATED_PAIRS).fetchall(), 3
    )
    assert actual.keys() <= exact.keys() and len(actual) >= 0.9 * len(exact)
    assert all(actual[key] == pytest.approx(exact[key], abs=2e-9) for key in actual)


def test_skewed_bucket_is_tiled_without_missing_or_duplicate_pairs(spark):
    daily_views = [(day // 7 * 17) % 53 for day in range(53 * 7)]
    facts = [
        row
        for page in range(30)
        for row in make_daily_facts(
            page, [value + page for value in daily_views], date(2019, 12, 30)
        )
    ]
    facts += make_daily_facts(
        30, [5] * len(daily_views), date(2019, 12, 30)
    ) + make_daily_facts(31, daily_views[:-7], date(2019, 12, 30))
    pairs_df = similar_pages.correlated_pairs(
        make_df(spark, "fact_views", facts), pages_per_tile=4
    )
    assert bag(pairs_df) == bag(
        (2020, a, b, 1.0) for a in range(30) for b in range(a + 1, 30)
    )


@pytest.mark.parametrize(
    ("query", "sql", "allowed_share"),
    [
        (traffic.forecast_page_views, traffic_sql.FORECAST_BASELINE, 1.0),
        (traffic.impute_mobile_views, traffic_sql.IMPUTATION_BASELINE, 0.8),
    ],
    ids=["forecast", "imputation"],
)
def test_model_beats_baseline_on_held_out_days(
    spark, sample, query, sql, allowed_share
):
    predictions = index_by_key(query(spark, sample).collect(), 2)
    baseline = index_by_key(connect_duckdb(sample).sql(sql).fetchall(), 2)
    assert {key: row[1] for key, row in predictions.items()} == {
        key: row[1] for key, row in baseline.items()
    }
    assert all(0 <= estimate < math.inf for estimate, _ in predictions.values())

    def mean_abs_log_error(rows: dict) -> float:
        return np.mean(
            [
                abs(np.log1p(pred) - np.log1p(actual))
                for pred, actual in rows.values()
                if actual is not None
            ]
        )

    assert mean_abs_log_error(predictions) < allowed_share * mean_abs_log_error(
        baseline
    )


@pytest.mark.parametrize(
    "origin", [date(2024, 4, 1), date(2024, 4, 4), date(2024, 4, 7)]
)
def test_forecast_aligns_weekly_seasonality_with_weekdays(spark, origin):
    fact_df = make_df(
        spark, "fact_views", make_daily_facts(1, [100, 200, 300, 400, 500, 10, 20] * 20)
    )
    forecasts = estimates.forecast_views(fact_df, origin).collect()
    assert [row.predicted_views for row in forecasts] == pytest.approx(
        [row.actual_views for row in forecasts], rel=0.1
    )
    assert len(forecasts) == 28


def test_forecast_does_not_depend_on_future_data_or_partitioning(small_fact):
    origin = date(2025, 10, 1)
    views = F.when(F.col("view_date") < origin, F.col("all_access_views")).otherwise(7)
    modified_df = small_fact.withColumn("all_access_views", views).repartition(5)
    expected_df, actual_df = (
        estimates.forecast_views(df, origin).drop("actual_views")
        for df in (small_fact, modified_df)
    )
    assert index_by_key(expected_df.collect(), 2) == index_by_key(
        actual_df.collect(), 2
    )


def test_imputation_does_not_depend_on_held_out_counts_or_partitioning(small_fact):
    views = F.when(F.dayofmonth("view_date").isin(10, 20), 7).otherwise(
        F.col("mobile_app_views")
    )
    modified_df = small_fact.withColumn("mobile_app_views", views).repartition(5)
    expected_df, actual_df = (
        estimates.impute_app_views(df).drop("actual_app_views")
        for df in (small_fact, modified_df)
    )
    assert index_by_key(expected_df.collect(), 2) == index_by_key(
        actual_df.collect(), 2
    )


def test_report_accuracy_records_model_errors(spark, warehouse):
    predictions_df = make_df(
        spark,
        "guess double, truth bigint, baseline double",
        [(3.0, 3, 1.0), (9.0, None, 0.0)],
    )
    assert report_accuracy(
        warehouse, "trial", predictions_df, "guess", "truth"
    ).columns == ["guess", "truth"]
    assert tuple(
        warehouse.reports.read("model_errors", "trial").first()
    ) == pytest.approx((1, 0, math.log(2)))


def test_clustering_converges_and_beats_weekend_quartile_baseline(spark, sample):
    pages, means = zip(
        *connect_duckdb(sample).sql(traffic_sql.WEEKDAY_MEANS).fetchall()
    )
    profiles = np.array(means) / np.mean(means, axis=1, keepdims=True)
    rows = sorted(traffic.cluster_weekday_profiles(spark, sample).collect())
    actual_pages, clusters, distances = map(np.array, zip(*rows))
    assert (
        tuple(actual_pages) == pages
        and set(clusters) == set(range(clusters.max() + 1))
        and clusters.max() < 4
    )
    centroid_distances = np.array(
        [
            ((profiles - profiles[clusters == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in set(clusters)
        ]
    )
    assert distances == pytest.approx(
        centroid_distances[clusters, np.arange(len(pages))], abs=1e-10
    )
    assert np.mean(distances <= centroid_distances.min(axis=0) + 1e-10) >= 0.98
    quartiles = np.array_split(
        profiles[np.argsort(profiles[:, 5:].sum(axis=1), kind="stable")], 4
    )
    assert distances.sum() <= sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
    )
    assert sorted(traffic.cluster_weekday_profiles(spark, sample).collect()) == rows


@pytest.mark.parametrize("pages", [0, 1, 6])
def test_identical_profiles_form_one_cluster(spark, pages):
    profiles_df = make_df(
        spark,
        "page_id bigint, profile array<double>",
        [(page, [1.0] * 7) for page in range(pages)],
    )
    assert bag(patterns.cluster_profiles(profiles_df)) == bag(
        (page, 0, 0.0) for page in range(pages)
    )


def test_clustering_breaks_weekend_ties_by_page_id(spark):
    profiles = [
        (page, [5.0 if day == page // 2 else 0.5 for day in range(5)] + [0.0, 0.0])
        for page in range(8)
    ]
    clustered_df = patterns.cluster_profiles(
        make_df(spark, "page_id bigint, profile array<double>", profiles)
    )
    assert bag(clustered_df) == bag((page, page // 2, 0.0) for page in range(8))


def test_empty_cluster_centroid_is_reinitialised(spark):
    profiles = [
        (page, [5.0 if day == page % 2 else 0.5 for day in range(5)] + [0.0, 0.0])
        for page in range(8)
    ]
    clustered_df = patterns.cluster_profiles(
        make_df(spark, "page_id bigint, profile array<double>", profiles)
    )
    assert bag(clustered_df.drop("page_id")) == {(0, 0.0): 4, (1, 0.0): 4}


def test_seasonal_components_match_svd(spark, sample):
    log_means = np.array(
        [
            row[0]
            for row in connect_duckdb(sample)
            .sql(traffic_sql.MONTHLY_LOG_MEANS)
            .fetchall()
        ]
    )
    profiles = log_means - log_means.mean(axis=1, keepdims=True)
    _, singular_values, vectors = np.linalg.svd(profiles - profiles.mean(axis=0))
    actual = np.array(
        sorted(traffic.seasonal_components(spark, sample).collect())
    ).reshape(3, 12, 4)
    for component, vector, singular_value in zip(actual, vectors, singular_values):
        assert component[:, 2] == pytest.approx(
            vector * np.sign(max(vector, key=abs)), abs=1e-9
        )
        assert component[:, 3] == pytest.approx(
            singular_value**2 / (singular_values**2).sum()
        )


def test_constant_series_have_no_seasonal_components(spark):
    facts = [
        row for page in range(5) for row in make_daily_facts(page, [7 * page + 3] * 366)
    ]
    assert patterns.seasonal_components(make_df(spark, "fact_views", facts)).isEmpty()


def test_level_shift_requires_min_segment_length_and_breaks_ties_by_earliest_date(
    spark,
):
    facts = (
        make_daily_facts(1, [0] * 30 + [9] * 28)
        + make_daily_facts(2, [3] * 60)
        + make_daily_facts(3, [1] * 28 + [-1] + [5] * 27)
    )
    facts += make_daily_facts(4, [2] * 28 + [40] * 28 + [2] * 28)
    shifts = index_by_key(
        trends.level_shifts(make_df(spark, "fact_views", facts)).collect(), 1
    )
    assert shifts.keys() == {(1,), (4,)}
    assert shifts[1,] == (date(2024, 1, 31), 0.0, round(math.log(10), 9), 1.0)
    assert shifts[4,][0] == date(2024, 1, 29)
