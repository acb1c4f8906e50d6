"""The correlation report and related queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import (
    comparisons,
    correlation_report,
    pair_studies,
    similar_pages,
)
from pagetide.analytics.correlation_report import (
    REPORT_END,
    REPORT_START,
    validate_requests,
)
from pagetide.operators.pairing import PagePairs
from pagetide.plans.reports import register_report_function, run_report_requests
from pagetide.schemas import PAIR_ID_KEYS
from pagetide.sources.dataset import Dataset
from pagetide.sources.warehouse import Warehouse


def _load_pairs_and_fact(
    spark: SparkSession, data_dir: str
) -> tuple[PagePairs, DataFrame]:
    data = Dataset(spark, data_dir)
    star = data.star()
    return PagePairs.requested(data.table("report_requests"), star.directory), star.fact


def spearman_by_period(
    spark: SparkSession,
    data_dir: str,
    subperiod: str = "week",
    period: str = "quarter",
    first: date = REPORT_START,
    last: date = REPORT_END,
) -> DataFrame:
    """Compute the Spearman correlation per period for each requested pair (by default, weekly views per quarter)."""
    data = Dataset(spark, data_dir)
    pairs = data.table("report_requests")
    return correlation_report.spearman_by_period(
        data.star(), pairs, subperiod, period, first, last
    )


def spearman_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each report request with its own units and date range, and register the ``page_correlation`` SQL function."""
    data = Dataset(spark, data_dir)
    star = data.star()
    views = [f"pagetide_{name}" for name in star._fields]
    for table, view in zip(star, views):
        table.createOrReplaceTempView(view)
    register_report_function(spark, *views)
    return run_report_requests(
        Warehouse.temporary(spark), star, data.table("report_requests")
    )


def check_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's parsed date range, page ids and validation result."""
    data = Dataset(spark, data_dir)
    validated = validate_requests(data.table("report_requests"), data.star().directory)
    return validated.select(
        "request_id", "start_date", "end_date", *PAIR_ID_KEYS, "verdict"
    )


def pair_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aligned daily views of each request's two pages within its date range."""
    data = Dataset(spark, data_dir)
    star = data.star()
    return correlation_report.pair_series(
        star.fact, validate_requests(data.table("report_requests"), star.directory)
    )


def paired_bucket_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly sums and ranks used to compute each pair's quarterly correlation."""
    data = Dataset(spark, data_dir)
    return correlation_report.paired_bucket_ranks(
        data.star(), data.table("report_requests")
    )


def double_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quarterly correlation with and without duplicate loads of the same day."""
    data = Dataset(spark, data_dir)
    return correlation_report.duplicate_load_impact(
        data.star(), data.table("report_requests")
    )


def pearson_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair's daily values per quarter."""
    return pair_studies.pearson_by_quarter(*_load_pairs_and_fact(spark, data_dir))


def spearman_average_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard Spearman correlation of weekly views per quarter.

    Duplicates and nulls are excluded, and ties get their average rank.
    """
    return pair_studies.spearman_with_average_ranks(
        *_load_pairs_and_fact(spark, data_dir)
    )


def change_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's yearly rank correlation of week-over-week changes.

    Using changes avoids spurious correlation from a shared trend.
    """
    return pair_studies.change_correlation(*_load_pairs_and_fact(spark, data_dir))


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's rank correlation over a 13-week sliding window."""
    return pair_studies.rolling_correlation(*_load_pairs_and_fact(spark, data_dir))


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's correlation at lags of up to a week to detect whether one page leads the other."""
    return pair_studies.lagged_correlation(*_load_pairs_and_fact(spark, data_dir))


def correlation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p-value of each pair's quarterly rank correlation."""
    return pair_studies.correlation_significance(*_load_pairs_and_fact(spark, data_dir))


def correlated_page_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages into connected components, using strongly correlated pairs as edges."""
    return pair_studies.correlated_groups(*_load_pairs_and_fact(spark, data_dir))


def top_correlated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pages most correlated with each project's most viewed page in each quarter."""
    return comparisons.top_correlated_pages(Dataset(spark, data_dir).star())


def cross_project_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the views of the same title across different projects."""
    return comparisons.cross_project_correlation(Dataset(spark, data_dir).star())


def project_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of projects' weekly traffic per quarter."""
    return comparisons.project_correlation_matrix(Dataset(spark, data_dir).star())


def channel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate desktop and mobile views per page and quarter."""
    return comparisons.channel_correlation(Dataset(spark, data_dir).table("fact_views"))


def views_quake_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each page's daily views with the daily earthquake count per quarter."""
    data = Dataset(spark, data_dir)
    return comparisons.views_event_correlation(
        data.table("fact_views"), data.table("quake_events")
    )


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all pages for pairs whose weekly views are correlated over a full year."""
    return similar_pages.correlated_pairs(Dataset(spark, data_dir).table("fact_views"))
