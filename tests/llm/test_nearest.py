import numpy as np
import pytest

from pagetide.llm.centroids import CentroidGraph, squared_distances
from pagetide.llm.nearest import IndexSettings, build_index, search
from pagetide.llm.queries import nearest_neighbours
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    INVALID_VECTORS,
    with_conflicting_columns,
)
from tests.support import bag, make_df


def compute_recall(results, vectors: np.ndarray, query_ids: range) -> float:
    """Return mean recall@10 against brute force and assert that ranks and scores are correct. IDs start at 0."""
    recalls = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        ground_truth = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        rows = sorted(
            (row.score, row.vec_id, row["rank"])
            for row in results
            if row.query_id == query_id
        )
        scores, vec_ids, ranks = map(list, zip(*rows))
        assert (
            ranks == list(range(1, 11))
            and query_id not in vec_ids
            and len(set(vec_ids)) == 10
        )
        assert scores == pytest.approx(distances[vec_ids], rel=1e-12, abs=0)
        recalls.append(len(set(vec_ids) & set(ground_truth)) / 10)
    return np.mean(recalls)


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(30, 12))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.3, (3000, 12)
    )


def test_recall_with_many_duplicates_and_split_posting_lists(spark, clustered):
    vectors = np.random.default_rng(1).permutation(
        np.vstack([clustered, clustered[[0] * 1500]])
    )
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(
        embeddings_df,
        IndexSettings(list_size=32, sample_size=2000, tile_size=400, block_size=20),
    )
    assert index.postings.count() == len(vectors)
    assert (
        compute_recall(
            search(index, embeddings_df.filter("vec_id % 25 = 0")).collect(),
            vectors,
            range(0, 4500, 25),
        )
        >= 0.95
    )
    probes, _ = index.graph.search(
        clustered[:100], index.ratio, np.diff(index.tiling.starts), 44
    )
    assert len(probes) < 0.15 * 100 * len(index.graph.centres)


def test_posting_lists_are_balanced_and_only_boundary_vectors_are_replicated(clustered):
    graph = CentroidGraph.fit(clustered, 60, seed=0)
    distances = np.sqrt(squared_distances(clustered, graph.centres))
    assert np.bincount(distances.argmin(axis=1)).max() <= 2.5 * 50
    row_indices, list_ids = graph.assign(clustered, replicas=4, closure=1.1)
    assert set(enumerate(distances.argmin(axis=1))) < set(zip(row_indices, list_ids))
    assert (
        distances[row_indices, list_ids]
        <= 1.1 * distances.min(axis=1)[row_indices] + 1e-9
    ).all()


def test_graph_search_finds_nearly_all_lists_from_full_scan(clustered):
    graph = CentroidGraph.fit(clustered, 600, seed=0)
    distances = np.sqrt(squared_distances(clustered[:200], graph.centres))
    expected = set(
        zip(*np.nonzero(distances <= 1.5 * distances.min(axis=1, keepdims=True)))
    )
    assert len(
        set(zip(*graph.search(clustered[:200], 1.5, np.full(600, 5), 1))) & expected
    ) >= 0.98 * len(expected)


def test_probes_next_nearest_lists_until_enough_candidates(clustered):
    graph = CentroidGraph.fit(clustered, 60, seed=0)
    _, list_ids = graph.search(clustered[:1], 1.0, np.full(60, 4), 11)
    assert set(list_ids) == set(
        squared_distances(clustered[:1], graph.centres)[0].argsort()[:3]
    )


def test_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (1, [1.0]),
        (4, [4.0, 5.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_df(
            spark,
            EMBEDDINGS_SCHEMA,
            [*valid_rows, (None, [1.0]), *enumerate(INVALID_VECTORS, 10)],
        )
    )
    neighbours_df = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10 OR vec_id IS NULL"),
    )
    assert bag(neighbours_df) == bag(
        [(0, 1, 3, 0.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0), (0, 4, 4, 5.0)]
    )


@pytest.mark.parametrize("indexed", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, indexed):
    queries_df = make_df(spark, EMBEDDINGS_SCHEMA, [(0, [1.0, 2.0])])
    assert (
        search(
            build_index(make_df(spark, EMBEDDINGS_SCHEMA, indexed)), queries_df
        ).collect()
        == []
    )


def test_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = np.array(
        [
            row.embedding
            for row in sorted(
                spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
            )
        ]
    )
    neighbours_df = nearest_neighbours(spark, data_dir)
    assert (
        neighbours_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert (
        compute_recall(neighbours_df.collect(), vectors, range(0, len(vectors), 100))
        >= 0.9
    )
