"""Approximate nearest neighbour search over balanced posting lists (based on SPANN; Chen et al., NeurIPS 2021).

Each vector is assigned to its nearest centroid's posting list, and boundary vectors are replicated to a few more. A
query finds nearby centroids by graph search, keeps those within a ratio of the nearest centroid's distance, and scans
their lists exhaustively. This probe ratio is calibrated at build time against a brute-force search for sample queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm.batches import to_list_array, concat_ranges
from pagetide.llm.centroids import (
    CentroidGraph,
    block_slices,
    paired_distances,
    squared_distances,
)
from pagetide.llm.vectors import Tiling, as_matrix, is_valid_vector
from pagetide.sources.scratch import materialize

NEIGHBOUR_SCHEMA = "query_id long, id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching an index.

    ``sample_size`` caps the number of vectors used to fit centroids, and ``trials`` the number used to calibrate
    recall. There is one posting list per ``list_size`` vectors, up to ``max_lists``. A task scans at most roughly
    ``tile_size`` postings for ``block_size`` queries, so oversized lists are split across tasks, never truncated.
    """

    neighbours: int = 10
    recall: float = 0.98
    list_size: int = 128
    max_lists: int = 8192
    replicas: int = 4
    closure: float = 1.1
    sample_size: int = 2**17
    trials: int = 512
    tile_size: int = 2**14
    block_size: int = 2**15
    seed: int = 0


@dataclass(frozen=True)
class Index:
    """A nearest neighbour index. ``postings`` holds every valid row as (``id``, ``vector``, ``lists``)."""

    postings: DataFrame
    graph: CentroidGraph
    tiling: Tiling
    ratio: float
    settings: IndexSettings


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = df.select(F.col(key).cast("long"), vector).toDF("id", "vector")
    return vectors.filter(F.isnotnull("id") & is_valid_vector("vector"))


def _top_k_per_query(
    candidates: list[tuple[np.ndarray, ...]], count: int
) -> tuple[np.ndarray, ...]:
    """Reduce (query, id, distance) candidates to the ``count`` nearest distinct ids per query."""
    queries, ids, distances = map(np.concatenate, zip(*candidates))
    order = np.lexsort((distances, ids, queries))
    order = order[
        (np.diff(queries[order], prepend=-1) != 0)
        | (ids[order] != np.roll(ids[order], 1))
    ]
    order = order[np.lexsort((distances[order], queries[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < count
    ]
    return queries[order], ids[order], distances[order]


class TopKScanner:
    """Tracks the running top-k nearest neighbours of a set of queries, excluding self-matches."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, count: int):
        self.ids = ids
        self.queries = queries
        self.count = count
        self.finds = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self.held = 0
        self.limits = np.full(len(queries), np.inf)

    def meet(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Compare the queries at ``query_rows`` with ``vectors``, whose ``ids`` must be distinct.

        Fast approximate distances select the candidates, and exact distances rank them.
        """
        for block in block_slices(len(query_rows), len(ids)):
            block_rows = query_rows[block]
            sq_distances = squared_distances(self.queries[block_rows], vectors)
            not_self = self.ids[block_rows, None] != ids
            if len(ids) > self.count:
                kth = np.partition(
                    np.where(not_self, sq_distances, np.inf), self.count - 1, axis=1
                )[:, self.count - 1]
                self.limits[block_rows] = np.minimum(self.limits[block_rows], kth)
            tolerance = 1e-11 * (
                self.limits[block_rows]
                + np.square(self.queries[block_rows]).sum(axis=1)
            )
            row, column = np.nonzero(
                not_self
                & (sq_distances <= (self.limits[block_rows] + tolerance)[:, None])
            )
            self.finds.append(
                (
                    block_rows[row],
                    ids[column],
                    paired_distances(self.queries, block_rows[row], vectors, column),
                )
            )
            self.held += len(row)
            if self.held > 4 * self.count * len(self.ids):
                self.finds, self.held = [_top_k_per_query(self.finds, self.count)], 0

    def result(self) -> pa.RecordBatch:
        query_rows, ids, distances = _top_k_per_query(self.finds, self.count)
        return pa.record_batch(
            [self.ids[query_rows], ids, distances], ["query_id", "id", "score"]
        )


def _rank_neighbours(candidates: DataFrame, count: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return deduplicated.withColumn("rank", rank).filter(F.col("rank") <= count)


def _calibrate_probe_ratio(
    postings: DataFrame, graph: CentroidGraph, sample: pa.Table, settings: IndexSettings
) -> float:
    """Return the smallest probe ratio at which the sample queries reach the target recall."""
    dim = graph.centres.shape[1]
    ids = sample["id"].to_numpy()
    queries = as_matrix(sample["vector"], dim)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scanner = TopKScanner(ids, queries, settings.neighbours)
        for batch in batches:
            scanner.meet(
                np.arange(len(ids)),
                batch["id"].to_numpy(),
                as_matrix(batch["vector"], dim),
            )
        yield scanner.result()

    ground_truth = _rank_neighbours(
        postings.select("id", "vector").mapInArrow(
            brute_force_search, NEIGHBOUR_SCHEMA
        ),
        settings.neighbours,
    )
    distances = {
        id: np.linalg.norm(graph.centres - query, axis=1)
        for id, query in zip(ids.tolist(), queries)
    }
    required_ratios = [
        distances[query_id][list_ids].min() / min_distance
        for query_id, list_ids in postings.join(F.broadcast(ground_truth), "id")
        .select("query_id", "lists")
        .collect()
        if (min_distance := distances[query_id].min()) > 0
    ]
    return float(
        np.quantile(required_ratios or [1], settings.recall, method="higher")
    ) * (1 + 1e-9)


def build_index(
    df: DataFrame,
    settings: IndexSettings = IndexSettings(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> Index:
    """Index every row that has an integer key and a valid vector. The postings persist until the application ends.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component. Shorter vectors are
    zero-padded. Rows are deduplicated by key, keeping the lexicographically smallest vector.
    """
    vectors = _select_valid_vectors(df, key, vector)
    n_vectors, dim = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    n_lists = int(np.clip(-(-n_vectors // settings.list_size), 1, settings.max_lists))
    # Pre-filter to roughly the limit, so that each task does not have to return a full-size sample.
    sample_hash = F.pmod(
        F.xxhash64(F.lit(settings.seed), "id"), F.lit(max(n_vectors, 1))
    )
    sample = (
        vectors.filter(sample_hash < settings.sample_size)
        .orderBy(sample_hash, "id")
        .limit(settings.sample_size)
        .toArrow()
    )
    points = as_matrix(sample["vector"], dim) if len(sample) else np.zeros((1, dim))
    graph = CentroidGraph.fit(points, n_lists, settings.seed)

    @F.arrow_udf("array<int>")
    def assign_lists(batch: pa.Array) -> pa.Array:
        vector_rows, list_ids = graph.assign(
            as_matrix(batch, dim), settings.replicas, settings.closure
        )
        return to_list_array(
            list_ids.astype(np.int32), np.bincount(vector_rows, minlength=len(batch))
        )

    deduplicated = vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    postings = materialize(deduplicated.withColumn("lists", assign_lists("vector")))
    list_sizes = dict(
        postings.select(F.explode("lists")).groupBy("col").count().collect()
    )
    ratio = _calibrate_probe_ratio(postings, graph, sample[: settings.trials], settings)
    return Index(
        postings,
        graph,
        Tiling.of(list_sizes, len(graph.centres), settings.tile_size),
        ratio,
        settings,
    )


def _plan_probes(index: Index, queries: DataFrame) -> DataFrame:
    """Return one row per query and probed ``tile``, with the ``lists`` to scan in that tile."""
    graph = index.graph
    tiling = index.tiling
    ratio = index.ratio
    dim = index.graph.centres.shape[1]
    # This many postings guarantee enough distinct neighbours after dropping replicas and the self-match.
    min_postings = (index.settings.neighbours + 1) * index.settings.replicas

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(len(batch), len(graph.neighbours)):
                vectors = as_matrix(batch["vector"][block], dim)[:, :dim]
                query_rows, list_ids = graph.search(
                    vectors, ratio, np.diff(tiling.starts), min_postings
                )
                first_tiles, tile_counts = tiling.span(list_ids, list_ids)
                probes = np.column_stack(
                    [
                        np.repeat(query_rows, tile_counts),
                        concat_ranges(first_tiles, tile_counts),
                    ]
                )
                probes, sizes = np.unique(probes, axis=0, return_counts=True)
                routed = (
                    batch[block]
                    .take(probes[:, 0])
                    .append_column("tile", pa.array(probes[:, 1]))
                )
                yield routed.append_column(
                    "lists",
                    to_list_array(
                        np.repeat(list_ids, tile_counts).astype(np.int32), sizes
                    ),
                )

    vector_type = queries.schema["vector"].dataType.simpleString()
    return queries.mapInArrow(
        route_queries, f"id long, vector {vector_type}, tile long, lists array<int>"
    )


def _scan_lists(index: Index, probes: DataFrame) -> DataFrame:
    """Find each query's nearest neighbours per probed tile. Tiles with many queries are split across tasks."""
    tiling = index.tiling
    dim = index.graph.centres.shape[1]
    k = index.settings.neighbours

    @F.arrow_udf("long")
    def assign_tile(list_ids: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(tiling.tile(list_ids.to_numpy(), hashes.to_numpy()))

    def scan_tile(queries: pa.Table, postings: pa.Table) -> pa.Table:
        scanner = TopKScanner(
            queries["id"].to_numpy(), as_matrix(queries["vector"], dim), k
        )
        ids = postings["id"].to_numpy()
        list_ids = postings["list"].to_numpy()
        vectors = as_matrix(postings["vector"], scanner.queries.shape[1])
        query_lists = queries["lists"].combine_chunks()
        query_rows = query_lists.value_parent_indices().to_numpy()
        probed_lists = query_lists.flatten().to_numpy()
        for list_id in np.intersect1d(list_ids, probed_lists):
            scanner.meet(
                query_rows[probed_lists == list_id],
                ids[list_ids == list_id],
                vectors[list_ids == list_id],
            )
        return pa.table(scanner.result())

    probes = materialize(probes)
    block_counts = probes.groupBy("tile").agg(
        F.ceil(F.count("*") / index.settings.block_size).alias("blocks")
    )
    queries = probes.join(block_counts, "tile").select(
        "tile", F.pmod(F.xxhash64("id"), "blocks"), "id", "vector", "lists"
    )
    postings = index.postings.select("id", "vector", F.explode("lists").alias("list"))
    postings = postings.withColumn("tile", assign_tile("list", F.xxhash64("id"))).join(
        block_counts, "tile"
    )
    postings = postings.select(
        "tile",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        "id",
        "vector",
        "list",
    )
    grouped = [
        df.toDF("tile", "block", *df.columns[2:]).groupBy("tile", "block")
        for df in (queries, postings)
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(scan_tile, NEIGHBOUR_SCHEMA)


def search(
    index: Index, queries: DataFrame, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return each query's nearest neighbours as (``query_id``, 1-based ``rank``, key, ``score``).

    The row with the query's own key is excluded. ``score`` is the Euclidean distance in double precision, and ties
    go to the smaller key. Queries are validated and deduplicated as in ``build_index``. The result is empty if
    ``queries`` or the index is empty.
    """
    queries = (
        _select_valid_vectors(queries, key, vector)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = _scan_lists(index, _plan_probes(index, queries))
    return _rank_neighbours(candidates, index.settings.neighbours).select(
        "query_id", "rank", F.col("id").alias(key), "score"
    )
