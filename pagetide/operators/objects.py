"""Legacy raw layer with one object per page and month, where the slice is identified only by the object key.

An objects table has one row per version: ``object_id``, ``object_key``, ``modified_at`` and ``records``, which is
null if the object could not be read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.dates import parse_compact_timestamp
from pagetide.operators.keyed import max_per_key
from pagetide.schemas import VIEW_COUNTS, SLICE_KEYS

# <project>/<article>/<yyyyMMdd>/<the same yyyyMMdd>...parquet. Article names may contain slashes.
OBJECT_KEY_PATTERN = r"(?s)\A([^/]+)/(.+)/([0-9]{8})/\3[^/]*\.parquet\z"


def validate_objects(
    objects: DataFrame, prefix: str = "", url_encoded: bool = False
) -> DataFrame:
    """Parse the slice columns from each key after ``prefix`` and add ``problem``, which is null for valid versions.

    The first matching problem applies: ``outside_prefix``, ``bad_key`` (including marker and temporary files),
    ``bad_start`` (not the first of a month) or ``unreadable``. Set ``url_encoded`` if names are percent-encoded.
    """
    relative_key = F.substr("object_key", F.lit(len(prefix) + 1))
    project, article, start = (
        F.regexp_extract(relative_key, OBJECT_KEY_PATTERN, group) for group in (1, 2, 3)
    )
    if url_encoded:
        project, article = (
            F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
            for name in (project, article)
        )
    interval_start = parse_compact_timestamp(F.concat(start, F.lit("00"))).cast("date")
    problem = (
        F.when(~F.col("object_key").startswith(prefix), "outside_prefix")
        .when(
            F.isnull("project") | F.isnull("article") | (F.col("project") == ""),
            "bad_key",
        )
        .when(~F.dayofmonth("interval_start").eqNullSafe(1), "bad_start")
        .when(F.isnull("records"), "unreadable")
    )
    parsed = objects.withColumns(
        {"project": project, "article": article, "interval_start": interval_start}
    )
    return parsed.withColumn("problem", problem)


def get_latest_objects(validated: DataFrame) -> DataFrame:
    """Return each slice's latest valid version, with ``landed_at``. Ties are broken by the highest ``object_id``."""
    valid_objects = validated.filter(F.isnull("problem")).withColumnRenamed(
        "modified_at", "landed_at"
    )
    return max_per_key(valid_objects, SLICE_KEYS, ["landed_at", "object_id", "records"])


def explode_object_records(latest_objects: DataFrame) -> DataFrame:
    """Explode each object's ``records`` into raw-layer rows."""
    exploded = latest_objects.select(
        "*",
        F.add_months("interval_start", 1).alias("interval_end"),
        F.inline("records"),
    )
    return exploded.select(*SLICE_KEYS, "interval_end", "ts", *VIEW_COUNTS, "landed_at")
