"""Find pages with correlated weekly views in a year, using locality-sensitive hashing (LSH) to avoid a cross join.

Rank correlation is the cosine similarity of centred rank vectors, so random hyperplanes (Charikar, STOC 2002) hash
correlated pages to the same bucket with a known probability. Only pages that share a bucket are compared, and
tasks emit only pairs that meet the threshold. To handle skew, large buckets are split into tiles and each pair of
tiles is one unit of work, which spreads a hot bucket over many tasks without losing candidate pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.statistics import DECIMALS
from pagetide.operators.series import daily_views
from pagetide.schemas import PAIR_ID_KEYS
from pagetide.session import pickle_module_by_value
from pagetide.sources.scratch import materialize

pickle_module_by_value(__name__)

BUCKET = ["iso_year", "band", "bucket"]
MAX_WEEKS = 53
PAGES_PER_TILE = 1024


def yearly_rank_profiles(fact: DataFrame) -> DataFrame:
    """Compute the ``ranks`` of weekly mean views per page and ISO year, skipping incomplete or constant years."""
    week_start = F.trunc("view_date", "week").alias("week_start")
    weeks = (
        daily_views(fact, by_page=True)
        .groupBy("page_id", week_start)
        .agg(F.avg("views").alias("views"))
    )
    weeks = weeks.withColumn("iso_year", F.year(F.date_add("week_start", 3)))
    ranked = weeks.withColumn(
        "rank",
        F.rank().over(Window.partitionBy("page_id", "iso_year").orderBy("views")),
    )
    ranks_by_week = F.sort_array(
        F.collect_list(
            F.struct("week_start", F.col("rank").cast("tinyint").alias("rank"))
        )
    )
    profiles = ranked.groupBy("page_id", "iso_year").agg(
        ranks_by_week["rank"].alias("ranks")
    )
    weeks_in_year = F.weekofyear(F.make_date("iso_year", F.lit(12), F.lit(28)))
    return profiles.filter(
        (F.size("ranks") == weeks_in_year) & (F.array_max("ranks") > 1)
    )


def choose_hyperplanes(
    bits: int, threshold: float, miss_rate: float, seed: int
) -> np.ndarray:
    """Generate random hyperplane normals with shape (weeks, bands, bits).

    Uses enough bands that a pair exactly at the threshold shares no bucket with probability at most ``miss_rate``.
    """
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    num_bands = (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )
    return np.random.default_rng(seed).standard_normal((MAX_WEEKS, num_bands, bits))


def _centre_ranks(ranks: pa.ListArray) -> np.ndarray:
    """Centre rank vectors on zero, scaling them to whole numbers so that their products stay exact."""
    week_counts = ranks.value_lengths().to_numpy()[:, None]
    mask = np.arange(MAX_WEEKS) < week_counts
    vectors = np.zeros(mask.shape)
    vectors[mask] = ranks.flatten().to_numpy()
    return (vectors * week_counts - vectors.sum(axis=1, keepdims=True)) * mask


def _lsh_buckets(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    return (np.tensordot(vectors, planes, 1) > 0) @ (
        1 << np.arange(planes.shape[2], dtype=np.int32)
    )


def _pairs_above_threshold(
    left: pa.StructArray,
    right: pa.StructArray,
    earlier_planes: np.ndarray,
    threshold: float,
):
    """Return ids and correlations of cross-tile pairs that meet ``threshold`` and collided in no earlier band."""
    a = _centre_ranks(left.field("ranks"))
    b = _centre_ranks(right.field("ranks"))
    correlations = a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))
    rows, columns = np.nonzero(correlations >= threshold)
    if len(rows):
        for bucket_a, bucket_b in zip(
            _lsh_buckets(a, earlier_planes).T, _lsh_buckets(b, earlier_planes).T
        ):
            no_collision = bucket_a[rows] != bucket_b[columns]
            rows = rows[no_collision]
            columns = columns[no_collision]
    ids_a = left.field("page_id").to_numpy()
    ids_b = right.field("page_id").to_numpy()
    return ids_a[rows], ids_b[columns], correlations[rows, columns]


def _assign_buckets(profiles: DataFrame, planes: np.ndarray) -> DataFrame:
    """Explode each profile into one row per ``band``, with its LSH ``bucket`` in that band."""

    @F.arrow_udf("array<int>")
    def hash_ranks(ranks: pa.Array) -> pa.Array:
        bucket_ids = _lsh_buckets(_centre_ranks(ranks), planes)
        return pa.ListArray.from_arrays(
            np.arange(len(bucket_ids) + 1) * bucket_ids.shape[1], bucket_ids.ravel()
        )

    hashed = materialize(profiles.withColumn("buckets", hash_ranks("ranks")))
    return hashed.select(
        "iso_year", "page_id", "ranks", F.posexplode("buckets").alias("band", "bucket")
    )


def _tile_pairs(bucketed_profiles: DataFrame, pages_per_tile: int) -> DataFrame:
    """Split each bucket into tiles and return one row per unordered pair of its tiles, including self-pairs."""
    tile_counts = bucketed_profiles.groupBy(*BUCKET).agg(
        F.ceil(F.count("*") / pages_per_tile).alias("tiles")
    )
    tile = F.pmod(F.xxhash64("page_id"), F.col("tiles"))
    page = F.struct("page_id", "ranks")
    return (
        bucketed_profiles.join(
            materialize(tile_counts.filter(F.col("tiles") > 1)), BUCKET, "left"
        )
        .fillna({"tiles": 1})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {"tile_a": F.least(tile, "other"), "tile_b": F.greatest(tile, "other")}
        )
        .groupBy(*BUCKET, "tile_a", "tile_b")
        .agg(
            *[
                F.collect_list(F.when(tile == F.col(f"tile_{side}"), page)).alias(
                    f"pages_{side}"
                )
                for side in "ab"
            ]
        )
        .selectExpr(
            "iso_year", "band", "tile_a = tile_b AS same_tile", "pages_a", "pages_b"
        )
    )


def correlated_pairs(
    fact: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 0.04,
    bits: int = 12,
    seed: int = 0,
    pages_per_tile: int = PAGES_PER_TILE,
) -> DataFrame:
    """Find page pairs whose weekly mean views have a rank correlation of at least ``threshold``, per ISO year.

    Returned correlations are exact. A qualifying pair is missed with probability at most ``miss_rate``, regardless
    of the fact table's size. Increasing ``bits`` by one halves the bucket size and needs a sixth more bands. The
    default suits a million pages; add one bit each time the page count doubles.
    """
    profiles = yearly_rank_profiles(fact)
    planes = choose_hyperplanes(bits, threshold, miss_rate, seed)
    relaxed_threshold = threshold - 10.0**-DECIMALS

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for year, band, same_tile, left, right in zip(*batch.columns):
                ids_a, ids_b, correlations = _pairs_above_threshold(
                    left.values,
                    right.values,
                    planes[:, : band.as_py()],
                    relaxed_threshold,
                )
                is_unique_pair = ids_a < ids_b if same_tile.as_py() else ids_a != ids_b
                if is_unique_pair.any():
                    columns = [
                        pa.repeat(year, len(ids_a)),
                        np.minimum(ids_a, ids_b),
                        np.maximum(ids_a, ids_b),
                        correlations,
                    ]
                    yield pa.record_batch(
                        columns, ["iso_year", *PAIR_ID_KEYS, "spearman_correlation"]
                    ).filter(is_unique_pair)

    tile_pairs = _tile_pairs(_assign_buckets(profiles, planes), pages_per_tile)
    pairs = tile_pairs.mapInArrow(
        compare_tiles,
        "iso_year int, page_id_a bigint, page_id_b bigint, spearman_correlation double",
    )
    rounded = pairs.withColumn(
        "spearman_correlation", F.round("spearman_correlation", DECIMALS)
    )
    return rounded.filter(F.col("spearman_correlation") >= threshold)
