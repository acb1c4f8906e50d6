"""Primary, unique and foreign key checks for tables that cannot enforce them."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.keyed import union_all


class ConstraintError(ValueError):
    """Raised when rows about to be published violate a key constraint."""


class Key(NamedTuple):
    rows: DataFrame
    columns: Sequence[str]
    primary: bool


def _has_null_key(keys: Sequence[str]) -> Column:
    return reduce(or_, map(F.isnull, keys))


def key_violations(df: DataFrame, keys: Sequence[str], primary: bool) -> DataFrame:
    """Return the key values that violate the constraint, with their ``problem`` and ``row_count``.

    Nulls violate a primary key (``null_key``) but never a unique key. Duplicate non-null values violate
    both (``repeated``).
    """
    has_null = _has_null_key(keys)
    problem = F.when(has_null, "null_key").when(F.col("row_count") > 1, "repeated")
    key_counts = (
        (df if primary else df.filter(~has_null))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.select(*keys, problem.alias("problem"), "row_count").filter(
        F.isnotnull("problem")
    )


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return the non-null ``foreign_key`` values that match no parent ``id``, with their ``row_count``."""
    key_counts = (
        child_df.filter(F.isnotnull(foreign_key))
        .groupBy(foreign_key)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(
        parent_df.select(F.col("id").alias(foreign_key)), foreign_key, "left_anti"
    )


def _raise_on_violations(violations: DataFrame) -> None:
    failures = violations.groupBy("rule").agg(F.count("*"), F.min("example")).collect()
    if failures:
        raise ConstraintError(
            "; ".join(
                f"{rule}: {count} violations, such as {row}"
                for rule, count, row in failures
            )
        )


def _format_violations(rule: str, df: DataFrame, *extra_cols: Column) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"),
        F.to_json(F.struct("*")).alias("example"),
        *extra_cols,
    )


def require_no_violations(violations: dict[str, DataFrame]) -> None:
    """Run the named checks in one query and raise ``ConstraintError`` with an example row for each failed check."""
    _raise_on_violations(
        union_all(_format_violations(rule, df) for rule, df in violations.items())
    )


def require_valid_keys(keys: dict[str, Key]) -> None:
    """Validate all keys in one shuffle. Like ``require_no_violations`` on the ``key_violations`` of each key."""
    key_values = union_all(
        _format_violations(
            rule, df.select(*columns), _has_null_key(columns).alias("holds_null")
        ).filter(F.lit(primary) | ~F.col("holds_null"))
        for rule, (df, columns, primary) in keys.items()
    )
    _raise_on_violations(
        key_values.groupBy(*key_values.columns)
        .count()
        .filter("holds_null OR count > 1")
    )
