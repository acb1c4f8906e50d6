"""Time series analysis of daily views. Windows are partitioned by page, so the date range bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.dates import month_start
from pagetide.functions.numbers import count_non_null, mean_non_null
from pagetide.functions.statistics import DECIMALS
from pagetide.operators.series import (
    daily_views,
    filter_non_negative,
    unpack_weeks,
    pack_weekly_views,
)
from pagetide.operators.tuning import evaluate_once
from pagetide.schemas import PAGE_DAY_KEYS


def _with_trailing_values(fact: DataFrame, lookback_days: int) -> DataFrame:
    """Return daily views with a ``before`` array of the preceding ``lookback_days`` days' views, null where missing.

    The window runs over packed weeks, because a sliding frame over days would be re-aggregated for every row.
    """
    lookback_weeks = -(-lookback_days // 7)
    page_window = Window.partitionBy("page_id").orderBy("monday")
    null_week = F.array_repeat(F.lit(None).cast("bigint"), 7)
    previous_weeks = [
        F.first("views").over(page_window.rangeBetween(offset, offset))
        for offset in range(-7 * lookback_weeks, 0, 7)
    ]
    span = F.concat(*[F.coalesce(week, null_week) for week in previous_weeks], "views")
    weeks = (
        pack_weekly_views(fact)
        .withColumn("monday", F.unix_date("week_start"))
        .withColumn("span", span)
    )
    start_index = F.datediff("view_date", "week_start") + (
        7 * lookback_weeks - lookback_days + 1
    )
    days = unpack_weeks(weeks, ["views"]).dropna(subset="views")
    return days.select(
        *PAGE_DAY_KEYS,
        "views",
        F.slice("span", start_index, lookback_days).alias("before"),
    )


def rolling_views(fact: DataFrame) -> DataFrame:
    """Return daily views with trailing 7-day and 28-day moving averages, ignoring missing days."""
    window_values = [*(f"before[{index}]" for index in range(27)), "views"]
    return _with_trailing_values(fact, 27).select(
        *PAGE_DAY_KEYS,
        "views",
        mean_non_null(window_values[-7:]).alias("mean_7"),
        mean_non_null(window_values).alias("mean_28"),
        count_non_null(window_values).alias("days_28"),
    )


def year_over_year(fact: DataFrame) -> DataFrame:
    """Compare each page's mean daily views per month with the same month of the previous year."""
    by_page_month = daily_views(fact, by_page=True).groupBy(
        "page_id", month_start("view_date").alias("view_month")
    )
    month_number = 12 * F.year("view_month") + F.month("view_month")
    previous_year_window = (
        Window.partitionBy("page_id").orderBy(month_number).rangeBetween(-12, -12)
    )
    return (
        by_page_month.agg(
            F.count("*").alias("days"), F.avg("views").alias("mean_views")
        )
        .withColumn("previous_mean", F.max("mean_views").over(previous_year_window))
        .withColumn("growth_ratio", F.try_divide("mean_views", "previous_mean"))
    )


def seasonal_profile(fact: DataFrame) -> DataFrame:
    """Compute each month's mean daily views relative to the average month, for pages with data in all 12 months."""
    page_window = Window.partitionBy("page_id")
    return (
        daily_views(fact, by_page=True)
        .groupBy("page_id", F.month("view_date").alias("month_of_year"))
        .agg(F.avg("views").alias("mean_views"))
        .withColumn(
            "seasonal_index",
            F.try_divide("mean_views", F.avg("mean_views").over(page_window)),
        )
        .withColumn("months", F.count("*").over(page_window))
        .filter(F.col("months") == 12)
        .drop("months")
    )


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1)) / 2
        + F.get(sorted_values, F.shiftright(size, 1)) / 2
    )


def view_spikes(
    fact: DataFrame, lookback_days: int = 28, min_values: int = 14, factor: float = 3.0
) -> DataFrame:
    """Find days when a page's views exceed ``factor`` times the median of the preceding ``lookback_days`` days."""
    # The minimum is a lower bound on the median, so this filters out most days before their window is sorted.
    candidates = _with_trailing_values(fact, lookback_days).filter(
        F.col("views") > factor * F.array_min("before")
    )
    return (
        evaluate_once(candidates, "before", F.sort_array(F.array_compact("before")))
        .filter(F.size("before") >= min_values)
        .select(*PAGE_DAY_KEYS, "views", _median(F.col("before")).alias("baseline"))
        .filter((F.col("baseline") > 0) & (F.col("views") > factor * F.col("baseline")))
        .withColumn("spike_ratio", F.col("views") / F.col("baseline"))
    )


def _candidate_change_points(fact: DataFrame) -> DataFrame:
    """Compute split statistics for each day of a non-constant series, taking it as the start of the second segment.

    ``earlier`` and ``later`` are the segment sizes. ``excess`` is the sum of the earlier log values' deviations
    from the page's ``mean``, and ``scatter`` is the total sum of squares around that mean.
    """
    page_window = Window.partitionBy("page_id").orderBy("view_date")
    full_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days = daily_views(filter_non_negative(fact), by_page=True).select(
        "*",
        F.avg(F.log1p("views")).over(full_window).alias("mean"),
        (F.min("views").over(full_window) < F.max("views").over(full_window)).alias(
            "varies"
        ),
    )
    deviation = F.log1p("views") - F.col("mean")
    count_before = F.row_number().over(page_window) - 1
    return days.filter("varies").select(
        *PAGE_DAY_KEYS,
        "mean",
        count_before.alias("earlier"),
        (F.count("*").over(full_window) - count_before).alias("later"),
        F.sum(deviation)
        .over(page_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("excess"),
        F.sum(deviation * deviation).over(full_window).alias("scatter"),
    )


def level_shifts(fact: DataFrame, min_segment_size: int = 28) -> DataFrame:
    """Find each page's most likely change point: the split of its log views that is best fitted by two means.

    A split's explained sum of squares is excess^2 * (1 / earlier + 1 / later), so one running sum scores all splits.
    """
    count_before, count_after, cusum, mean = map(
        F.col, ("earlier", "later", "excess", "mean")
    )
    explained_share = F.try_divide(
        cusum * cusum * (1 / count_before + 1 / count_after), F.col("scatter")
    )
    # Treat scores that differ only by floating-point noise as ties, and pick the earliest split.
    score = F.struct(F.rint(explained_share * 1e12), -count_before)
    return (
        _candidate_change_points(fact)
        .filter((count_before >= min_segment_size) & (count_after >= min_segment_size))
        .groupBy("page_id")
        .agg(F.max_by(F.struct("*"), score).alias("best"))
        .select("best.*")
        .select(
            "page_id",
            F.col("view_date").alias("shift_date"),
            F.round(mean + cusum / count_before, DECIMALS).alias("level_before"),
            F.round(mean - cusum / count_after, DECIMALS).alias("level_after"),
            F.round(explained_share, DECIMALS).alias("explained_share"),
        )
    )
