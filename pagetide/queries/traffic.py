"""Dashboard, trend and model queries over daily page views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import estimates, patterns, traffic, trends
from pagetide.plans.reports import publish_views_rollup, report_accuracy
from pagetide.sources.dataset import Dataset
from pagetide.sources.warehouse import Warehouse

FORECAST_ORIGIN = date(2026, 2, 1)


def _load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("fact_views")


def views_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard mart of views by project, year and month, with subtotals and a grand total."""
    return publish_views_rollup(
        Warehouse.temporary(spark), Dataset(spark, data_dir).star()
    )


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each project's monthly views by access channel."""
    return traffic.channel_mix(Dataset(spark, data_dir).star())


def top_pages_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's ten most viewed pages per month, with their previous month's rank."""
    return traffic.top_pages_by_month(Dataset(spark, data_dir).star())


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of daily page views per project and month."""
    return traffic.view_quantiles(Dataset(spark, data_dir).star())


def approx_active_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of viewed pages per week, month, quarter and year."""
    return traffic.active_pages(_load_fact(spark, data_dir))


def rolling_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's daily views with trailing 7-day and 28-day moving averages."""
    return trends.rolling_views(_load_fact(spark, data_dir))


def year_over_year_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's mean daily views per month with the same month of the previous year."""
    return trends.year_over_year(_load_fact(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's seasonal index for each month of the year."""
    return trends.seasonal_profile(_load_fact(spark, data_dir))


def view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when a page's views exceeded three times its median over the previous 28 days."""
    return trends.view_spikes(_load_fact(spark, data_dir))


def view_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each page's most likely level shift, which can cause spurious correlations."""
    return trends.level_shifts(_load_fact(spark, data_dir))


def forecast_page_views(
    spark: SparkSession, data_dir: str, origin: date = FORECAST_ORIGIN
) -> DataFrame:
    """Return a four-week forecast per page, with actual views where available."""
    forecasts_df = estimates.forecast_views(_load_fact(spark, data_dir), origin)
    return report_accuracy(
        Warehouse.temporary(spark),
        "forecast",
        forecasts_df,
        "predicted_views",
        "actual_views",
    )


def impute_mobile_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing mobile-app counts, and return both estimated and actual counts for holdout days."""
    imputed_df = estimates.impute_app_views(_load_fact(spark, data_dir))
    return report_accuracy(
        Warehouse.temporary(spark),
        "imputation",
        imputed_df,
        "estimated_app_views",
        "actual_app_views",
    )


def cluster_weekday_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pages by day-of-week traffic profile, such as weekday-heavy or weekend-heavy."""
    return patterns.cluster_profiles(
        patterns.weekday_profiles(_load_fact(spark, data_dir))
    )


def seasonal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three annual seasonal components that explain the most variance across pages."""
    return patterns.seasonal_components(_load_fact(spark, data_dir))
