"""Vectorised statistics on pairs of time series, for two cases where row-based window functions would be far slower."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Input correlations are rounded, so even the observed permutation can score up to this much below the input value.
ROUNDING_TOLERANCE = 1e-8


def _dense_ranks_by_day(history: pa.StructScalar) -> tuple[int, np.ndarray]:
    """Return the history's first day number and the dense rank of each day's views from then on (0 if missing)."""
    mondays = history["mondays"].values.to_numpy()
    views = history["views"].values
    days = (mondays[:, None] - mondays.min() + np.arange(7)).ravel()
    ranks = np.zeros(days.max() + 1, np.int64)
    ranks[days[np.asarray(views.is_valid())]] = (
        1 + np.unique(views.drop_null().to_numpy(), return_inverse=True)[1]
    )
    return mondays.min(), ranks


def _min_ranks(dense_ranks: np.ndarray) -> np.ndarray:
    """Convert each row's dense ranks to zero-based min ranks with a counting sort, ignoring missing values (0)."""
    num_bins = dense_ranks.max(initial=0) + 1
    bins = dense_ranks + num_bins * np.arange(len(dense_ranks))[:, None]
    counts = np.bincount(bins.ravel(), minlength=num_bins * len(dense_ranks)).reshape(
        -1, num_bins
    )
    counts[:, 0] = 0
    return (counts.cumsum(axis=1) - counts).astype(float).take(bins)


def _correlate_at_lags(
    history_a: pa.StructScalar, history_b: pa.StructScalar, lags: np.ndarray
):
    (start_a, ranks_a), (start_b, ranks_b) = _dense_ranks_by_day(
        history_a
    ), _dense_ranks_by_day(history_b)
    day_in_b = np.arange(len(ranks_a)) + start_a - start_b
    overlap = (day_in_b + lags.max() >= 0) & (day_in_b + lags.min() < len(ranks_b))
    ranks_a = ranks_a[overlap]
    shifted_b = np.pad(ranks_b, 1).take(
        day_in_b[overlap] + lags[:, None] + 1, mode="clip"
    )
    paired = (ranks_a > 0) & (shifted_b > 0)
    a = _min_ranks(ranks_a * paired)
    b = _min_ranks(shifted_b * paired)
    paired_days = paired.sum(axis=1)

    def scaled_covariance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return paired_days * np.einsum("ij,ij->i", left, right) - left.sum(
            axis=1
        ) * right.sum(axis=1)

    with np.errstate(invalid="ignore"):
        return paired_days, scaled_covariance(a, b) / np.sqrt(
            scaled_covariance(a, a) * scaled_covariance(b, b)
        )


def correlations_at_lags(history_a: str, history_b: str, max_lag: int) -> Column:
    """Compute the paired-day count and rank correlation of A(t) and B(t + lag) for lags in ``[-max_lag, max_lag]``.

    Each history is a struct of ``mondays`` (day numbers, in any order) and ``views`` (seven entries per Monday).
    """
    lags = np.arange(-max_lag, max_lag + 1)

    @F.arrow_udf(
        "array<struct<lag_days: int, paired_days: bigint, correlation: double>>"
    )
    def correlate(histories_a: pa.Array, histories_b: pa.Array) -> pa.Array:
        n_pairs = len(histories_a)
        counts = np.empty((n_pairs, len(lags)), np.int64)
        correlations = np.empty((n_pairs, len(lags)))
        for row, histories in enumerate(zip(histories_a, histories_b)):
            counts[row], correlations[row] = _correlate_at_lags(*histories, lags)
        results = pa.StructArray.from_arrays(
            [
                np.tile(lags, n_pairs).astype(np.int32),
                counts.ravel(),
                pa.array(correlations.ravel(), from_pandas=True),
            ],
            ["lag_days", "paired_days", "correlation"],
        )
        return pa.ListArray.from_arrays(np.arange(n_pairs + 1) * len(lags), results)

    return correlate(history_a, history_b)


def tie_pattern(rank_col: str) -> Column:
    """Aggregate ranks into a bitmask. Together with the group size (at most 63), it determines all the ranks."""
    return F.expr(f"bit_or(shiftleft(1L, int({rank_col}) - 1))")


def _normalised_ranks(size: int, pattern: int) -> np.ndarray:
    positions = np.arange(size)
    ranks = np.maximum.accumulate(positions * ((pattern >> positions) & 1))
    centred = ranks - ranks.mean()
    return centred / (np.linalg.norm(centred) or 1.0)


def _sample_permutations(size: int, count: int) -> np.ndarray:
    """Draw a stratified sample of permutations, one from each of ``count`` equal strata.

    Each draw's digits in the factorial number system give the swaps of a Fisher-Yates shuffle.
    """
    rows = np.arange(count)
    draws = (rows + np.random.default_rng(size).random(count)) / count
    perms = np.tile(np.arange(size), (count, 1))
    for i in range(size - 1):
        digits, draws = np.divmod(draws * (size - i), 1)
        j = i + digits.astype(int)
        perms[rows, i], perms[rows, j] = perms[rows, j], perms[rows, i]
    return perms


def permutation_p_value(
    size: str, pattern_a: str, pattern_b: str, correlation: str, num_permutations: int
) -> Column:
    """Compute a two-sided permutation test p-value for the rank correlation of A and B.

    The null distribution depends only on the size and the two tie patterns, so it is built once per combination.
    Permutations are seeded by the size alone, so results do not depend on partitioning or task retries.
    """

    @F.arrow_udf("double")
    def p_value(
        size: pa.Array, pattern_a: pa.Array, pattern_b: pa.Array, correlation: pa.Array
    ) -> pa.Array:
        keys = np.column_stack([size, pattern_a, pattern_b])
        groups, group_ids, counts = np.unique(
            keys, axis=0, return_inverse=True, return_counts=True
        )
        perms = {
            n: _sample_permutations(n, num_permutations) for n in set(groups[:, 0])
        }
        observed = np.abs(correlation.to_numpy(zero_copy_only=False))
        p_values = np.empty(len(size))
        for (n, ties_a, ties_b), rows in zip(
            groups, np.split(np.argsort(group_ids), counts.cumsum())
        ):
            null_dist = np.sort(
                np.abs(
                    _normalised_ranks(n, ties_b)[perms[n]]
                    @ _normalised_ranks(n, ties_a)
                )
            )
            p_values[rows] = 1 - np.searchsorted(
                null_dist, observed[rows] - ROUNDING_TOLERANCE
            ) / len(null_dist)
        return pa.array(p_values)

    return p_value(size, pattern_a, pattern_b, correlation)
