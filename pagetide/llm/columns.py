"""Column helpers that let operators handle DataFrames with arbitrary extra columns and duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add the fields of a struct as columns."""
    name = unique_column_name(df, "fields")
    return (
        df.withColumn(name, struct)
        .withColumns({field: F.col(name)[field] for field in fields})
        .drop(name)
    )


def row_identity(key_col: str, content_col: str) -> Column:
    """Build a composite row key that sorts by key (``id``, nulls last) and then by content hash.

    It is never null, so it is safe as a join key. Rows share it only if both their key and content match.
    """
    return F.struct(
        F.isnull(key_col).alias("unnamed"),
        F.col(key_col).alias("id"),
        F.xxhash64(content_col).alias("digest"),
    )


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2.0**52
