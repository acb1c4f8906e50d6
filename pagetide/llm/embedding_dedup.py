"""Exact near-duplicate detection for embeddings, using tiled comparison along their principal axes.

Unit vectors are rotated so that their leading components carry the most energy. Two tiles are compared by accumulating
partial dot products a few components at a time. The remaining contribution is bounded by the product of the two suffix
norms, so a pair is pruned as soon as it cannot reach the threshold, usually after the first few components.

Tiles are slabs along the first axis, and tiles too far apart on it are never compared. Without a dominant direction,
few tile pairs can be skipped, so the work grows quadratically with the vector count, though per-task memory does not.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.columns import row_identity
from pagetide.llm.links import (
    LINK_STATS_SCHEMA,
    LinkAccumulator,
    assign_components,
    collapse_exact_duplicates,
)
from pagetide.llm.staging import staging
from pagetide.llm.vectors import Tiling, as_matrix, is_valid_vector
from pagetide.sources.scratch import materialize

SLABS = 4096
# Number of steps in which dot products are accumulated, and number of vectors on each side of a block.
STEPS, BLOCK = 4, 512
# Bounds are computed in single precision. This per-component margin exceeds their rounding error.
ROUNDING_TOLERANCE = 2.0**-22


def _unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = _rescale_rows(as_matrix(vectors, dim))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow when squaring. Cosine similarities are unchanged."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def principal_axes(df: DataFrame, dim: int) -> np.ndarray:
    """Return the principal axes of the normalised ``vector`` values as orthonormal columns, by descending eigenvalue.

    The vectors are not centred, as that would change their cosines. Only the summed second moments are collected.
    """

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _unit_vectors(batch["vector"], dim)
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            [np.arange(moments.size), moments.ravel()], ["entry", "moment"]
        )

    partial_sums_df = df.select("vector").mapInArrow(
        sum_second_moments, "entry long, moment double"
    )
    sums = (
        partial_sums_df.groupBy("entry").agg(F.sum("moment").alias("moment")).toArrow()
    )
    moments = np.bincount(
        sums["entry"].to_numpy(), sums["moment"].to_numpy(), dim * dim
    )
    return np.linalg.eigh(moments.reshape(dim, dim)).eigenvectors[:, ::-1]


def _split_with_residual_norms(rotated: np.ndarray) -> list[np.ndarray]:
    """Split the components into ``STEPS`` chunks, appending to each the norm of all remaining components."""
    offsets = np.linspace(0, rotated.shape[1], STEPS + 1).astype(int)
    return [
        np.column_stack(
            [rotated[:, start:end], np.linalg.norm(rotated[:, end:], axis=1)]
        ).astype(np.float32)
        for start, end in zip(offsets, offsets[1:])
    ]


def _prune_block(
    chunks: list[np.ndarray], rows: np.ndarray, columns: np.ndarray, cutoff: float
):
    """Prune a block to the rows and columns of candidate pairs whose cosine similarity could reach ``cutoff``."""
    partial_dot = None
    for chunk in chunks:
        upper_bound = chunk[rows] @ chunk[columns].T
        if partial_dot is not None:
            upper_bound += partial_dot
        elif rows[0] == columns[0]:
            upper_bound[np.tril_indices_from(upper_bound)] = -np.inf
        row_mask = upper_bound.max(axis=1) >= cutoff
        if not row_mask.any():
            return rows[:0], columns[:0]
        rows = rows[row_mask]
        upper_bound = upper_bound[row_mask]
        column_mask = upper_bound.max(axis=0) >= cutoff
        columns = columns[column_mask]
        partial_dot = upper_bound[:, column_mask] - np.outer(
            chunk[rows, -1], chunk[columns, -1]
        )
    return rows, columns


def _compare_tiles(tile_pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    accumulator = LinkAccumulator(tile_pair)
    vectors = _rescale_rows(as_matrix(tile_pair["vector"], len(axes)))
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    chunks = _split_with_residual_norms(vectors @ axes / np.sqrt(sq_norms)[:, None])
    left, right = (
        np.flatnonzero(tile_pair[side].to_numpy()) for side in ("is_left", "is_right")
    )
    same_tile = np.array_equal(left, right)
    cutoff = threshold - ROUNDING_TOLERANCE * (len(axes) + 4 * STEPS)
    for i in range(0, len(left), BLOCK):
        for j in range(i if same_tile else 0, len(right), BLOCK):
            rows, columns = _prune_block(
                chunks, left[i : i + BLOCK], right[j : j + BLOCK], cutoff
            )
            if len(rows):
                cosines = (
                    vectors[rows]
                    @ vectors[columns].T
                    / np.sqrt(np.outer(sq_norms[rows], sq_norms[columns]))
                )
                row, column = np.nonzero(
                    (cosines >= threshold) & (not same_tile or rows[:, None] < columns)
                )
                accumulator.add(rows[row], columns[column], cosines[row, column])
    return accumulator.table()


def _assign_tile_pairs(
    nodes_df: DataFrame, axis: np.ndarray, threshold: float, tile_size: int
) -> DataFrame:
    """Replicate each node once per candidate tile, with the tile pair as the grouping key ``cell``."""

    @F.arrow_udf("long")
    def assign_slab(vectors: pa.Array) -> pa.Array:
        return pa.array(
            ((_unit_vectors(vectors, len(axis)) @ axis + 1) * SLABS / 2)
            .astype(int)
            .clip(0, SLABS - 1)
        )

    bucketed_df = nodes_df.withColumn("slab", assign_slab("vector"))
    tiling = Tiling.of(
        dict(bucketed_df.groupBy("slab").count().collect()), SLABS, tile_size
    )
    # Unit vectors that meet the threshold are at most this many slabs apart on any axis.
    radius = int(np.sqrt(2 - 2 * threshold) * SLABS / 2) + 2

    @F.arrow_udf("own long, first long, count long")
    def assign_tiles(slabs: pa.Array, hashes: pa.Array) -> pa.Array:
        slabs = slabs.to_numpy()
        span = tiling.span(
            np.maximum(slabs - radius, 0), np.minimum(slabs + radius, SLABS - 1)
        )
        return pa.StructArray.from_arrays(
            [tiling.tile(slabs, hashes.to_numpy()), *span], ["own", "first", "count"]
        )

    tiled_df = bucketed_df.withColumn(
        "tiles", assign_tiles("slab", F.xxhash64("fingerprint"))
    )
    own = F.col("tiles.own")
    first = F.col("tiles.first")
    other = F.col("other")
    return tiled_df.withColumn(
        "other", F.explode(F.sequence(first, first + F.col("tiles.count") - 1))
    ).select(
        F.array(F.least(own, other), F.greatest(own, other)).alias("cell"),
        (own <= other).alias("is_left"),
        (own >= other).alias("is_right"),
        "node",
        "copies",
        "vector",
    )


def link_embeddings(
    df: DataFrame,
    threshold: float = 0.95,
    tile_size: int = 8192,
    key: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link every pair of rows whose cosine similarity, in double precision, is at least ``threshold``.

    Returns each row's key, ``n_links``, ``component_id`` (the smallest key in its connected component, nulls last) and
    ``kept`` (whether its key equals ``component_id``). Each task holds two tiles of about ``tile_size`` vectors; the
    tile size does not affect the result.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked. Shorter vectors are
    zero-padded. Duplicate rows are preserved and linked to each other. Empty input gives empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    fingerprint = F.struct(
        F.xxhash64("vector").alias("first"),
        F.xxhash64(F.lit(1), "vector").alias("second"),
    )
    members_df = df.select(row_identity(key, vector_col), vector_col).toDF(
        "identity", "vector"
    )
    members_df = members_df.withColumn(
        "fingerprint", F.when(is_valid_vector("vector"), fingerprint)
    )
    with staging(df.sparkSession) as stage:
        nodes_df = stage(collapse_exact_duplicates(members_df))
        axes = principal_axes(
            nodes_df, nodes_df.agg(F.max(F.size("vector"))).first()[0] or 1
        )

        def compare(tile_pair: pa.Table) -> pa.Table:
            return _compare_tiles(tile_pair, axes, threshold)

        link_stats_df = stage(
            _assign_tile_pairs(nodes_df, axes[:, 0], threshold, tile_size)
            .groupBy("cell")
            .applyInArrow(compare, LINK_STATS_SCHEMA)
        )
        linked_df = materialize(
            assign_components(members_df, nodes_df, link_stats_df, stage)
        )
    row_id = F.col("identity.id")
    min_id = F.col("leader.id")
    return linked_df.select(
        row_id.alias(key),
        "n_links",
        min_id.alias("component_id"),
        row_id.eqNullSafe(min_id).alias("kept"),
    )
