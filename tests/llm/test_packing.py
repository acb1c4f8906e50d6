from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagetide.llm.packing import (
    chunk_texts,
    chunk_token_ids,
    optimal_boundaries,
    pack_sequences,
)
from pagetide.llm.queries import training_batches
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import bag, make_df


def compute_padded_size(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= length)
        for length, count in histogram.items()
    )


def assert_valid_batches(rows, token_budget: int) -> None:
    batches = defaultdict(list)
    boundaries = sorted({row.padded_length for row in rows})
    for row in rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(boundary for boundary in boundaries if boundary >= row.n_tokens)
        )
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert sorted(row.batch_slot for row in batch) == list(range(len(batch)))
        assert len(batch) * length <= token_budget
        partial_batch_counts[length] += len(batch) < token_budget // length
    assert max(partial_batch_counts.values()) <= 1


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    lengths = sorted(histogram)
    boundaries = optimal_boundaries(
        np.array(lengths),
        np.array([histogram[length] for length in lengths]),
        num_buckets,
    )
    candidates = combinations(lengths[:-1], min(num_buckets, len(lengths)) - 1)
    assert len(boundaries) <= num_buckets
    assert compute_padded_size(histogram, boundaries) == min(
        compute_padded_size(histogram, [*inner_boundaries, lengths[-1]])
        for inner_boundaries in candidates
    )


def test_packing_matches_hand_computed_example(spark):
    docs = documents(spark, ["w " * length for length in (1, 2, 2, 3, 3, 9, 10)])
    rows = pack_sequences(chunk_texts(docs), buckets=2, token_budget=10).collect()
    assert bag((row.padded_length, row.batch_id) for row in rows) == {
        (3, 0): 3,
        (3, 1): 2,
        (10, 2): 1,
        (10, 3): 1,
    }


def test_packs_edge_case_rows_and_long_texts_without_data_loss(spark):
    long_text = "  " + "wörd \n" * 20_001
    rows = [
        (None, "no key"),
        (1, None),
        (2, ""),
        (3, " " * 500),
        (4, "a b"),
        (4, "a b"),
        (5, long_text),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    packed = sorted(
        pack_sequences(chunk_texts(docs, 100), buckets=3, token_budget=250).collect(),
        key=lambda row: row.piece,
    )
    assert bag((row.doc_id, row.text) for row in packed if row.doc_id != 5) == bag(
        rows[:-1]
    )
    assert "".join(row.text for row in packed if row.doc_id == 5) == long_text
    assert all(row.n_tokens == len((row.text or "").split()) <= 100 for row in packed)
    assert_valid_batches(packed, 250)
    assert_input_columns_preserved(packed[0], "piece", "bucket", "n_tokens")
    assert pack_sequences(chunk_texts(documents(spark, []))).collect() == []


def test_splits_token_ids_into_chunks(spark):
    docs = make_df(
        spark,
        "doc_id bigint, ids array<int>",
        [(1, [1, 2, 3, 4, 5]), (2, []), (3, None)],
    )
    chunks_df = pack_sequences(chunk_token_ids(docs, 2)).select(
        "doc_id", "piece", "ids", "n_tokens"
    )
    expected = [
        (1, 0, [1, 2], 2),
        (1, 1, [3, 4], 2),
        (1, 2, [5], 1),
        (2, 0, [], 0),
        (3, 0, None, 0),
    ]
    assert sorted(map(tuple, chunks_df.collect())) == expected


def test_rejects_sequence_longer_than_token_budget(spark):
    with pytest.raises(ValueError, match="longer than the budget"):
        pack_sequences(chunk_texts(documents(spark, ["w " * 11])), token_budget=10)


def test_query_packs_every_word(spark, corpus_dir):
    texts = dict(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = training_batches(spark, corpus_dir).collect()
    reconstructed = defaultdict(str)
    for row in sorted(rows, key=lambda row: row.piece):
        reconstructed[row.doc_id] += row.text
    assert reconstructed == texts
    assert_valid_batches(rows, 2**16)
