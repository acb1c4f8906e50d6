"""Models for forecasting daily views and imputing missing mobile-app views."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.dates import in_date_range
from pagetide.functions.numbers import count_non_null, mean_non_null
from pagetide.operators.series import (
    daily_views,
    aggregate_page_days,
    filter_non_negative,
    pack_weekly_views,
)
from pagetide.schemas import CHANNEL_COUNTS, PAGE_DAY_KEYS
from pagetide.sources.scratch import materialize

HORIZON_WEEKS = 4
# Window sizes, in weeks, of the moving averages that the forecast combines with the four-week average.
SIGNAL_WEEKS = (1, 13, 26)
MIN_HISTORY_DAYS = 56
# Round so that estimates are reproducible regardless of floating-point summation order.
WEIGHT_DECIMALS = 6
FORECAST_DECIMALS = 3


def mean_absolute_log_errors(
    predictions: DataFrame, prediction_col: str, actual_col: str
) -> DataFrame:
    """Return one row with the mean absolute error in ln(1 + count) for the model and the ``baseline`` column."""

    def log_mae(column: str) -> Column:
        return F.avg(F.abs(F.log1p(column) - F.log1p(actual_col)))

    return predictions.agg(
        F.count(actual_col).alias("rows_scored"),
        log_mae(prediction_col).alias("model_error"),
        log_mae("baseline").alias("baseline_error"),
    )


def _weekly_log_levels(fact: DataFrame, origin: date) -> DataFrame:
    """Return mean log views (``level``) per page and past week, adjusted for weekday seasonality (``rhythm``).

    ``age`` counts weeks back from the forecast origin, starting at 1 for the preceding seven days.
    """
    # Shift dates so that the origin falls on a Monday and the last packed week ends the day before it.
    shift = timedelta(origin.weekday())
    history = fact.filter(F.col("view_date") < F.lit(origin))
    log_exprs = [f"log1p(views[{day}])" for day in range(7)]
    weekday_effects = [
        F.avg(F.expr(log_expr) - F.col("mean")).over(Window.partitionBy("page_id"))
        for log_expr in log_exprs
    ]
    return (
        pack_weekly_views(
            history.withColumn("view_date", F.date_sub("view_date", shift.days))
        )
        .withColumn("mean", mean_non_null(log_exprs))
        .withColumn(
            "rhythm",
            F.array(*[F.coalesce(effect, F.lit(0.0)) for effect in weekday_effects]),
        )
        .select(
            "page_id",
            "rhythm",
            F.floor(F.datediff(F.lit(origin - shift), "week_start") / 7).alias("age"),
            count_non_null(log_exprs).alias("days"),
            mean_non_null(
                [
                    f"{log_expr} - rhythm[{day}]"
                    for day, log_expr in enumerate(log_exprs)
                ]
            ).alias("level"),
        )
    )


def _build_training_examples(weekly_levels: DataFrame) -> DataFrame:
    """Build features per page as of the end of each week, with the subsequent ``change`` in level as the target.

    ``level`` is the four-week moving average, and ``signals`` holds each other moving average minus ``level``.
    ``rhythm`` is set only on the latest week of pages with enough history; forecasts start from those rows.
    """
    page_window = Window.partitionBy("page_id").orderBy("age")

    def mean_level(start_offset: int, end_offset: int) -> Column:
        return F.avg("level").over(page_window.rangeBetween(start_offset, end_offset))

    recent_level = mean_level(0, HORIZON_WEEKS - 1)
    history_days = F.sum("days").over(
        page_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return weekly_levels.select(
        "page_id",
        recent_level.alias("level"),
        F.array(
            *[mean_level(0, span - 1) - recent_level for span in SIGNAL_WEEKS]
        ).alias("signals"),
        (mean_level(-HORIZON_WEEKS, -1) - recent_level).alias("change"),
        F.when(
            (F.row_number().over(page_window) == 1)
            & (history_days >= MIN_HISTORY_DAYS),
            F.col("rhythm"),
        ).alias("rhythm"),
    )


def _fit_weights(examples: DataFrame) -> list[float]:
    """Fit a ridge regression of ``change`` on ``signals``, collecting only the normal equations to the driver."""
    num_features = len(SIGNAL_WEEKS)
    features = [F.col("signals")[index] for index in range(num_features)]
    agg_exprs = [
        F.sum(left * right)
        for left in features
        for right in (*features, F.col("change"))
    ]
    totals = examples.dropna(subset="change").agg(*agg_exprs).first()
    equations = np.reshape(
        [total or 0.0 for total in totals], (num_features, num_features + 1)
    )
    return (
        np.linalg.solve(
            equations[:, :num_features] + np.eye(num_features),
            equations[:, num_features],
        )
        .round(WEIGHT_DECIMALS)
        .tolist()
    )


def forecast_views(fact: DataFrame, origin: date) -> DataFrame:
    """Forecast daily views for the four weeks starting at ``origin``, using only earlier data.

    The forecast level is a weighted combination of the page's 1-, 4-, 13- and 26-week moving averages. Weights are
    fitted on all historical weeks of all pages, and the page's weekday seasonality is added back.
    Pages need eight weeks of observations, with at least one in the last month. ``baseline`` is that month's mean,
    and ``actual_views`` is populated for days already in the fact table.
    """
    fact = filter_non_negative(fact)
    horizon_end = origin + timedelta(7 * HORIZON_WEEKS - 1)
    examples = materialize(_build_training_examples(_weekly_log_levels(fact, origin)))
    level_change = sum(
        weight * F.col("signals")[index]
        for index, weight in enumerate(_fit_weights(examples))
    )
    weekday_effect = F.col("rhythm")[F.datediff("view_date", F.lit(origin)) % 7]
    prediction = F.round(
        F.greatest(F.expm1(F.col("level") + level_change + weekday_effect), F.lit(0.0)),
        FORECAST_DECIMALS,
    )

    in_last_month = F.col("view_date").between(
        F.add_months(F.lit(origin), -1), F.date_sub(F.lit(origin), 1)
    )
    baselines = (
        daily_views(fact.filter(in_last_month))
        .groupBy("page_id")
        .agg(F.avg("views").alias("baseline"))
    )
    return (
        examples.dropna(subset="rhythm")
        .join(baselines, "page_id")
        .withColumn(
            "view_date", F.explode(F.sequence(F.lit(origin), F.lit(horizon_end)))
        )
        .join(
            daily_views(fact.filter(in_date_range("view_date", origin, horizon_end))),
            PAGE_DAY_KEYS,
            "left",
        )
        .select(
            *PAGE_DAY_KEYS,
            prediction.alias("predicted_views"),
            F.col("views").alias("actual_views"),
            "baseline",
        )
    )


def impute_app_views(
    fact: DataFrame, held_out_days: tuple[int, ...] = (10, 20), prior_views: int = 50
) -> DataFrame:
    """Impute app views for page-days that have no app count or fall on a held-out day of the month.

    The estimate is the day's desktop plus mobile-web views times the page's ratio of app to non-app views. The ratio
    is smoothed toward the global ratio with a pseudocount of ``prior_views``, which stabilises pages with little
    history. ``baseline`` uses only the global ratio.
    """
    desktop, web, app = map(F.col, CHANNEL_COUNTS)
    measures = {
        name: (F.max, F.when(F.col(name) >= 0, F.col(name))) for name in CHANNEL_COUNTS
    }
    daily = (
        aggregate_page_days(fact, by_page=True, **measures)
        .withColumn("others", desktop + web)
        .dropna(subset="others")
    )
    is_training_row = app.isNotNull() & ~F.dayofmonth("view_date").isin(*held_out_days)
    page_stats = materialize(
        daily.groupBy("page_id").agg(
            F.sum(F.when(is_training_row, app).otherwise(0)).alias("app_total"),
            F.sum(F.when(is_training_row, F.col("others")).otherwise(0)).alias(
                "others_total"
            ),
            F.collect_list(
                F.when(~is_training_row, F.struct("view_date", "others", app))
            ).alias("open_days"),
        )
    )
    global_ratio = (
        page_stats.agg(F.try_divide(F.sum("app_total"), F.sum("others_total"))).first()[
            0
        ]
        or 0.0
    )
    smoothed_ratio = (F.col("app_total") + prior_views * global_ratio) / (
        F.col("others_total") + prior_views
    )
    return page_stats.select(
        "page_id", smoothed_ratio.alias("ratio"), F.inline("open_days")
    ).select(
        *PAGE_DAY_KEYS,
        (F.col("others") * F.col("ratio")).alias("estimated_app_views"),
        app.alias("actual_app_views"),
        (F.col("others") * global_ratio).alias("baseline"),
    )
