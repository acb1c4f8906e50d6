import numpy as np
import pytest

from pagetide.llm import jaccard_join as module
from pagetide.llm.jaccard_join import LSHForest, drop_near_duplicates, jaccard_join
from pagetide.llm.queries import near_duplicate_classes
from pagetide.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    apply_random_edits,
    compute_degrees_and_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, bag, make_df


def make_word_sequence(first: int, last: int) -> str:
    return " ".join(f"w{i}" for i in range(first, last + 1))


def brute_force_jaccard_components(texts: list[str]) -> list[tuple]:
    tokenized = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    return compute_degrees_and_components(
        np.array(
            [
                [5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets]
                for a in shingle_sets
            ]
        )
    )


@pytest.fixture
def searched_depths(monkeypatch) -> list[int]:
    depths, original_verify = [], module._verify
    monkeypatch.setattr(
        module,
        "_verify",
        lambda *args: depths.append(args[-1]) or original_verify(*args),
    )
    return depths


def test_clusters_chains_and_duplicates_match_brute_force_across_small_tiles(spark):
    rng = np.random.default_rng(0)
    cluster = [
        " ".join(
            apply_random_edits(make_word_sequence(0, 119).split(), rng.integers(5), rng)
        )
        for _ in range(150)
    ]
    chain = [make_word_sequence(1000 + 8 * step, 1099 + 8 * step) for step in range(40)]
    shared_prefix_texts = [
        f"{make_word_sequence(0, 59)} {make_word_sequence(5000 + 100 * step, 5019 + 100 * step)}"
        for step in range(30)
    ]
    texts = rng.permutation(cluster + chain + shared_prefix_texts).tolist()
    docs = documents(spark, texts)
    forest = LSHForest(tile_size=16)
    expected = brute_force_jaccard_components(texts)
    assert bag(jaccard_join(docs, forest)) == bag(expected)
    assert bag(drop_near_duplicates(docs, forest).select("doc_id")) == bag(
        {row[2:] for row in expected}
    )


def test_deduplicating_dense_cluster_skips_tile_comparisons(spark, monkeypatch):
    row_counts, original_verify = [], module._verify
    monkeypatch.setattr(
        module,
        "_verify",
        lambda df, *args: row_counts.append(df.count()) or original_verify(df, *args),
    )
    docs = documents(
        spark, [f"{make_word_sequence(0, 199)} end{i}" for i in range(300)]
    )
    assert [row.doc_id for row in drop_near_duplicates(docs).collect()] == [0]
    assert set(row_counts) == {0}


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = make_word_sequence(100, 150_000)
    cases = [
        ((1, make_word_sequence(0, 13)), (1, 1)),
        ((2, make_word_sequence(0, 11)), (1, 1)),
        ((3, make_word_sequence(20, 32)), (0, 3)),
        ((4, make_word_sequence(20, 30)), (0, 4)),
        ((5, "Short  text"), (3, 5)),
        ((5, "Short  text"), (3, 5)),
        ((6, "short\ntext"), (3, 5)),
        ((None, "short text"), (3, 5)),
        ((6, "the same key with another text"), (0, 6)),
        ((None, "alone and without a key"), (0, None)),
        ((7, None), (0, 7)),
        ((8, ""), (0, 8)),
        ((9, " "), (0, 9)),
        ((10, long_text), (1, 10)),
        ((11, f"another start {long_text}"), (1, 10)),
        ((12, make_word_sequence(100, 100_000)), (0, 12)),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [row for row, _ in cases])
    )
    assert bag(jaccard_join(docs)) == bag(
        (row[0], *expected) for row, expected in cases
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert bag(deduplicated_df.select("doc_id")) == bag(
        (doc_id,) for doc_id in (1, 3, 4, 5, 6, None, 7, 8, 9, 10, 12)
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("shorter_by", "depths"), [(1, [7]), (10, [7, 6])])
def test_prefix_depth_decreases_only_while_estimated_recall_is_too_low(
    spark, searched_depths, shorter_by, depths
):
    texts = [
        make_word_sequence(100 * pair, 100 * pair + 53 - num_trimmed)
        for pair in range(30)
        for num_trimmed in (0, shorter_by)
    ]
    link_counts_df = jaccard_join(
        documents(spark, texts), LSHForest(recall=0.9999)
    ).select("n_links")
    assert bag(link_counts_df) == {(1,): 60}
    assert searched_depths == depths


def test_path_collision_rate_matches_recall_model():
    forest = LSHForest()
    pairs = [
        [
            forest.shingles(make_word_sequence(100 * pair, 100 * pair + last))
            for last in (53, 43)
        ]
        for pair in range(500)
    ]
    paths = np.array([forest.paths(pair) for pair in pairs])
    assert (paths[:, 0] == paths[:, 1]).mean() == pytest.approx(0.8**7, abs=0.01)
    assert (paths[:, 0] >> 16 == paths[:, 1] >> 16).mean() == pytest.approx(
        0.8**5, abs=0.01
    )


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1, trees=2)


def test_query_matches_reference_sql(spark, small_corpus_dir, small_corpus):
    assert_same_rows(
        near_duplicate_classes(spark, small_corpus_dir),
        small_corpus.sql(NEAR_DUPLICATE_CLASSES),
    )
