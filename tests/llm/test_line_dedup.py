from fractions import Fraction

import numpy as np
import pytest

from pagetide.llm.line_dedup import drop_similar_lines, remove_similar_lines
from pagetide.llm.queries import deduplicated_lines
from pagetide.llm.queries_sql import DEDUPLICATED_LINES
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    documents,
    apply_random_edits,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, bag, make_df


def brute_force_line_dedup(texts: list[str], threshold: Fraction) -> list[tuple]:
    seen_word_sets, results = [], []
    for doc_id, text in enumerate(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            words = set(line.split())
            if not words or not any(
                len(words & other) >= threshold * len(words | other)
                for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_matches_brute_force_across_line_lengths(spark, threshold):
    rng, lines = np.random.default_rng(0), []
    for num_words in [*range(12), 20, 40, 60, 64, 70, 130, 300]:
        for _ in range(3):
            words = [
                f"w{word_id}"
                for word_id in rng.choice(2 * num_words + 3, num_words, replace=False)
            ]
            lines += [
                " ".join(
                    apply_random_edits(words, rng.integers(num_words // 2 + 2), rng)
                )
                for _ in range(12)
            ]
    texts = [
        "\n".join(doc_lines)
        for doc_lines in np.array_split(rng.permutation(lines), 150)
    ]
    expected = brute_force_line_dedup(texts, threshold)
    assert 0.2 < sum(row[3] for row in expected) / len(lines) < 0.95
    assert bag(remove_similar_lines(documents(spark, texts), float(threshold))) == bag(
        expected
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    long_line = " ".join(f"w{n}" for n in range(50_000))
    many_lines = "\n".join(f"line{n}" for n in range(20_000))
    cases = [
        ((1, "a b c d e\n\nd\tc b  a a\r\n \na b c"), ("a b c d e\n\n \na b c", 5, 1)),
        ((2, "a b c d f\nA B C D E"), ("A B C D E", 2, 1)),
        ((3, "twice\ntwice"), ("twice", 2, 1)),
        ((3, "twice\ntwice"), ("twice", 2, 1)),
        ((4, "twice"), ("", 1, 1)),
        ((4, "the same key"), ("the same key", 1, 0)),
        ((None, "no key\nlast of all"), ("no key", 2, 1)),
        ((5, None), (None, 0, 0)),
        ((6, ""), ("", 1, 0)),
        ((7, long_line), (long_line, 1, 0)),
        ((8, f"{many_lines}\nand {long_line}"), (many_lines, 20_001, 1)),
        ((9, "last of all"), ("last of all", 1, 0)),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [row for row, _ in cases])
    )
    rows = remove_similar_lines(docs).collect()
    actual = bag((row.doc_id, row.text, row.n_lines, row.n_removed) for row in rows)
    assert actual == bag((row[0], *expected) for row, expected in cases)
    assert_input_columns_preserved(rows[0], "n_lines")


def test_drops_documents_emptied_by_deduplication(spark):
    docs = documents(spark, ["a b", "a b\n", "a b\nc", "", None])
    assert bag(drop_similar_lines(docs)) == bag(
        [(0, "a b"), (2, "c"), (3, ""), (4, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_corpus_dir, small_corpus):
    assert_same_rows(
        deduplicated_lines(spark, small_corpus_dir),
        small_corpus.sql(DEDUPLICATED_LINES),
    )
