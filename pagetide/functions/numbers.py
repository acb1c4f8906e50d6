"""Strict numeric parsing, row-wise arithmetic and array literals."""

import json
import sys
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.schemas import CHANNEL_COUNTS

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_count(text: Column) -> Column:
    """Parse a 64-bit integer, returning null for invalid input."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_measure(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces. Return null if invalid."""
    trimmed = F.trim(text.cast("string"))
    value = trimmed.try_cast("double")
    return F.when(
        trimmed.rlike(DECIMAL_PATTERN) & (F.abs(value) <= sys.float_info.max), value
    )


def total_views() -> Column:
    """Sum the three channel counts. Return null if any is missing, so a partial total is never stored."""
    desktop, web, app = map(F.col, CHANNEL_COUNTS)
    return F.try_add(F.try_add(desktop, web), app)


def count_non_null(exprs: Sequence[str]) -> Column:
    """Count the non-null SQL expressions in each row."""
    return F.expr(" + ".join(f"bigint(({expr}) IS NOT NULL)" for expr in exprs))


def mean_non_null(exprs: Sequence[str]) -> Column:
    """Average the non-null SQL expressions in each row. Unlike ``aggregate`` over an array, this supports codegen."""
    return F.try_divide(
        F.expr(" + ".join(f"coalesce(double({expr}), 0)" for expr in exprs)),
        count_non_null(exprs),
    )


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal in one JVM call, where ``lit`` would make one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
