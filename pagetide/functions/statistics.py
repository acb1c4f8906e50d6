"""Statistical aggregates. Correlations are null for a constant series, where Spark's ``corr`` raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 9


def pearson(x: str, y: str) -> Column:
    return F.round(
        F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))), DECIMALS
    )


def slope(x: str, y: str) -> Column:
    """Compute the least-squares slope of ``y`` on ``x``."""
    return F.round(F.try_divide(F.covar_pop(x, y), F.var_pop(x)), DECIMALS)


def pearson_of_ranks(x: str, y: str) -> Column:
    """Compute the Pearson correlation from raw sums. Rank sums are exact, so the result is independent of row order."""

    def scaled_cov(left: Column, right: Column) -> Column:
        return F.count("*") * F.sum(left * right) - F.sum(left) * F.sum(right)

    a = F.col(x).cast("double")
    b = F.col(y).cast("double")
    return F.round(
        F.try_divide(scaled_cov(a, b), F.sqrt(scaled_cov(a, a) * scaled_cov(b, b))),
        DECIMALS,
    )


def quantile_estimates(column: str) -> list[Column]:
    """Estimate ``p50``, ``p90`` and ``p99`` from one sketch. Each is an actual value with at most 0.01% rank error."""
    estimates = F.percentile_approx(column, [0.5, 0.9, 0.99], accuracy=10_000)
    return [
        estimates[index].alias(name) for index, name in enumerate(("p50", "p90", "p99"))
    ]
