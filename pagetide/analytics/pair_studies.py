"""Additional correlation analyses for requested page pairs, using only days on which both pages have a value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.kernels import (
    correlations_at_lags,
    permutation_p_value,
    tie_pattern,
)
from pagetide.functions.statistics import DECIMALS, pearson, pearson_of_ranks, slope
from pagetide.operators.graph import connected_components
from pagetide.operators.pairing import SIDES, PagePairs
from pagetide.operators.ranking import (
    sum_by_subperiod,
    correlate_ranks,
    compute_rank_correlation,
    correlate_weeks_by_quarter,
    with_ranks,
)
from pagetide.operators.series import pack_weekly_views
from pagetide.operators.tuning import evaluate_once
from pagetide.schemas import PAIR_ID_KEYS
from pagetide.sources.scratch import materialize


def _weekly_sums(pairs: PagePairs, fact: DataFrame) -> DataFrame:
    agg_exprs = [F.sum(name).alias(name) for name in ("views_a", "views_b")]
    return (
        pairs.daily_views(fact)
        .groupBy(*PAIR_ID_KEYS, "week_start")
        .agg(*agg_exprs, F.count("*").alias("days"))
    )


def pearson_by_quarter(pairs: PagePairs, fact: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of daily views and the regression slope of B on A, per quarter."""
    by_quarter = pairs.daily_views(fact).groupBy(
        *PAIR_ID_KEYS, F.trunc("view_date", "quarter").alias("period")
    )
    return by_quarter.agg(
        F.count("*").alias("paired_days"),
        pearson("views_a", "views_b").alias("pearson_correlation"),
        slope("views_a", "views_b").alias("slope"),
    )


def spearman_with_average_ranks(pairs: PagePairs, fact: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of weekly totals per quarter, using average ranks for ties."""
    return correlate_weeks_by_quarter(
        pairs.daily_views(fact), PAIR_ID_KEYS, average_ties=True
    )


def change_correlation(pairs: PagePairs, fact: DataFrame) -> DataFrame:
    """Compute the yearly rank correlation of week-over-week changes between consecutive complete weeks.

    Differencing removes spurious correlation caused by a shared trend or level shift.
    """
    pair_window = Window.partitionBy(*PAIR_ID_KEYS).orderBy("week_start")
    deltas = {
        name: F.col(name) - F.lag(name).over(pair_window)
        for name in ("views_a", "views_b")
    }
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(pair_window)) == 7
    )
    changes = (
        _weekly_sums(pairs, fact)
        .filter(F.col("days") == 7)
        .withColumns({**deltas, "adjoining": is_consecutive})
    )
    consecutive_changes = changes.filter("adjoining").withColumn(
        "period", F.trunc("week_start", "year")
    )
    return compute_rank_correlation(
        consecutive_changes, [*PAIR_ID_KEYS, "period"], "weeks"
    )


def rolling_correlation(
    pairs: PagePairs, fact: DataFrame, window_weeks: int = 13
) -> DataFrame:
    """Compute the rank correlation over a trailing window of calendar weeks, for each week with data.

    A value's minimum rank is its first position in the sorted array, which avoids a row sort per window.
    """
    rolling_window = (
        Window.partitionBy(*PAIR_ID_KEYS)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * (window_weeks - 1), 0)
    )
    windowed = _weekly_sums(pairs, fact).withColumn(
        "sums", F.collect_list(F.struct("views_a", "views_b")).over(rolling_window)
    )
    sorted_sums = F.struct(
        *[F.sort_array(f"sums.views_{side}").alias(side) for side in SIDES]
    )
    exploded = evaluate_once(windowed, "sorted", sorted_sums).select(
        *PAIR_ID_KEYS, "week_start", "sorted", F.inline("sums")
    )
    ranks = {
        f"rank_{side}": F.array_position(f"sorted.{side}", F.col(f"views_{side}"))
        for side in SIDES
    }
    return correlate_ranks(
        exploded.withColumns(ranks), [*PAIR_ID_KEYS, "week_start"], "weeks"
    )


def _collect_page_histories(weekly_views: DataFrame) -> DataFrame:
    """Return one row per page with its full ``history``, which holds at most one element per calendar day."""
    return (
        weekly_views.repartition("page_id")
        .groupBy("page_id")
        .agg(
            F.collect_list(
                F.struct(F.unix_date("week_start").alias("monday"), "views")
            ).alias("weeks")
        )
        .selectExpr(
            "page_id",
            "struct(weeks.monday AS mondays, flatten(weeks.views) AS views) AS history",
        )
    )


def lagged_correlation(
    pairs: PagePairs, fact: DataFrame, max_lag: int = 7
) -> DataFrame:
    """Compute the rank correlation of A's daily views with B's ``lag_days`` later, flagging the top lag ``is_best``.

    Each page's history is packed into one array, so a pair needs one joined row rather than one per day and lag.
    That row is never shuffled. Ties are broken by the smaller absolute lag, then by the negative lag.
    """
    histories = materialize(
        _collect_page_histories(pairs.restrict(pack_weekly_views(fact)))
    )

    def round_correlation(lag: Column) -> Column:
        return lag.withField("correlation", F.round(lag.correlation, DECIMALS))

    def sort_key(lag: Column) -> Column:
        return F.array(lag.correlation, -F.abs(lag.lag_days), -lag.lag_days)

    lags = F.transform(
        correlations_at_lags("history_a", "history_b", max_lag), round_correlation
    )
    max_sort_key = F.array_max(F.transform("lags", sort_key)).alias("best")
    pair_lags = evaluate_once(pairs.attach(histories), "lags", lags).select(
        *PAIR_ID_KEYS, "lags", max_sort_key
    )
    lag = F.col("lag")
    return (
        pair_lags.withColumn("lag", F.explode("lags"))
        .filter(lag.paired_days > 0)
        .select(
            *PAIR_ID_KEYS,
            "lag.lag_days",
            "lag.paired_days",
            lag.correlation.alias("spearman_correlation"),
            (lag.correlation.isNotNull() & (sort_key(lag) == F.col("best"))).alias(
                "is_best"
            ),
        )
    )


def correlation_significance(
    pairs: PagePairs, fact: DataFrame, num_permutations: int = 5040
) -> DataFrame:
    """Compute the quarterly rank correlation of weekly totals with a two-sided permutation test ``p_value``.

    The p-value is an estimate with a standard error of at most ``0.5 / sqrt(num_permutations)``.
    """
    group_keys = [*PAIR_ID_KEYS, "period"]
    ranked = with_ranks(
        sum_by_subperiod(pairs.daily_views(fact), PAIR_ID_KEYS, "week", "quarter"),
        group_keys,
    )
    quarterly_stats = ranked.groupBy(*group_keys).agg(
        pearson_of_ranks("rank_a", "rank_b").alias("spearman_correlation"),
        F.count("*").alias("weeks"),
        tie_pattern("rank_a").alias("ties_a"),
        tie_pattern("rank_b").alias("ties_b"),
    )
    p_value = permutation_p_value(
        "weeks", "ties_a", "ties_b", "spearman_correlation", num_permutations
    )
    valid_correlations = quarterly_stats.dropna(subset="spearman_correlation")
    return valid_correlations.select(
        *group_keys, "spearman_correlation", p_value.alias("p_value")
    )


def correlated_groups(
    pairs: PagePairs, fact: DataFrame, threshold: float = 0.7, min_weeks: int = 13
) -> DataFrame:
    """Group pages into connected components, using pairs with strongly correlated weekly totals as edges."""
    correlations = compute_rank_correlation(
        _weekly_sums(pairs, fact), PAIR_ID_KEYS, "weeks"
    )
    edges = correlations.filter(
        (F.col("weeks") >= min_weeks) & (F.col("spearman_correlation") >= threshold)
    )
    return connected_components(edges.select(*PAIR_ID_KEYS)).withColumnRenamed(
        "node", "page_id"
    )
