import numpy as np
import pytest

from pagetide.llm.embedding_dedup import (
    _split_with_residual_norms,
    _prune_block,
    link_embeddings,
    principal_axes,
)
from pagetide.llm.queries import embedding_components
from pagetide.llm.queries_sql import EMBEDDING_COMPONENTS
from pagetide.session import temporary_settings
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    INVALID_VECTORS,
    compute_degrees_and_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, bag, make_df


@pytest.mark.parametrize(
    ("tile_size", "merge_partitions"), [(100, "false"), (5000, "true")]
)
def test_clusters_chains_and_duplicates_match_brute_force(
    spark, tile_size, merge_partitions
):
    rng = np.random.default_rng(0)
    angles = np.linspace(0, 5, 25)
    cluster = rng.normal(size=16) + rng.normal(0, 0.25, (400, 16))
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((25, 14))])
    scattered = rng.normal(size=(700, 16)) * 0.8 ** np.arange(16)
    vectors = rng.permutation(
        np.vstack([cluster, chain, scattered, cluster[[0] * 50], 1000 * scattered[:20]])
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = [
        (*row, row[0] == row[2])
        for row in compute_degrees_and_components(unit_vectors @ unit_vectors.T >= 0.95)
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge_partitions}
    ):
        linked_df = link_embeddings(
            make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
            tile_size=tile_size,
        )
    assert bag(linked_df) == bag(expected)


def test_edge_case_rows_and_threshold_boundary(spark):
    cases = [
        ((1, [1.0, 0.0, 0.0]), (2, 1, True)),
        ((2, [4.0, 3.0, 0.0]), (2, 1, False)),
        ((None, [2.0**900]), (2, 1, False)),
        ((3, [4.0, -3.0000001, 0.0]), (0, 3, True)),
        ((4, [0.0, 0.0, 1e-300]), (1, 4, True)),
        ((4, [0.0, 0.0, 1e-300]), (1, 4, True)),
        *(
            ((vec_id, vector), (0, vec_id, True))
            for vec_id, vector in enumerate(INVALID_VECTORS * 2, 10)
        ),
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, [row for row, _ in cases])
    )
    assert bag(link_embeddings(embeddings_df, 0.8)) == bag(
        (row[0], *expected) for row, expected in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, [])).collect() == []


def test_principal_axes_are_sorted_by_descending_energy(spark):
    vectors = np.random.default_rng(0).normal(size=(500, 3)) * [1, 20, 5]
    axes = principal_axes(
        make_df(spark, "vector array<double>", zip(vectors.tolist())), 3
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]


def test_similarity_bounds_prune_vectors_that_cannot_match():
    vectors = np.random.default_rng(0).normal(size=(400, 64))
    vectors[300] = vectors[7] + 0.1 * vectors[300]
    steps = _split_with_residual_norms(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    halves = np.split(np.arange(400), 2)
    assert len(_prune_block(steps[:1], *halves, 0.95)[0]) < 20
    assert [side.tolist() for side in _prune_block(steps, *halves, 0.95)] == [
        [7],
        [300],
    ]


def test_query_matches_reference_sql(spark, small_corpus_dir, small_corpus):
    assert_same_rows(
        embedding_components(spark, small_corpus_dir),
        small_corpus.sql(EMBEDDING_COMPONENTS),
    )
