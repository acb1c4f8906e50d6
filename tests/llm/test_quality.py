"""Quality classifier tests. The prose and spam samples are synthetic."""

import numpy as np
import pytest

from pagetide.llm.quality import (
    CHUNK,
    OVERLAP,
    PADDING,
    ByteNetwork,
    split_byte_chunks,
    drop_low_quality,
    score_quality,
    train_classifier,
)
from pagetide.llm.queries import quality_scores
from pagetide.llm.training import labelled_sample
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import bag, make_df

LABELS_SCHEMA = "doc_id bigint, quality int"
WORDS = "the river runs past an old mill where people gather in summer to talk and sing".split()


def make_random_text(num_words: int, seed: int = 0, separator: str = " ") -> str:
    return separator.join(np.random.default_rng(seed).choice(WORDS, num_words))


@pytest.fixture(scope="module")
def examples(spark):
    clean_texts = [make_random_text(20 + 9 * i, i) for i in range(40)]
    spam_texts = [
        make_random_text(8 * i, i) + make_random_text(80, i, "$$$ ") for i in range(20)
    ]
    labels = [
        (doc_id, int(doc_id < len(clean_texts)))
        for doc_id in range(len(clean_texts) + len(spam_texts))
    ]
    return with_conflicting_columns(
        documents(spark, clean_texts + spam_texts)
    ), make_df(spark, LABELS_SCHEMA, [*labels, (None, 0), (1, None)])


@pytest.fixture(scope="module")
def network(examples):
    return train_classifier(*examples, steps=100)


@pytest.mark.parametrize(
    "size", [0, 1, CHUNK, CHUNK + 1, 2 * CHUNK - OVERLAP, 2 * CHUNK - OVERLAP + 1, 3000]
)
def test_chunks_overlap_and_cover_full_text(size):
    text = "".join(np.random.default_rng(size).choice(list("abcdefgh"), size))
    chunks, counts = split_byte_chunks(["before", text])
    decoded_chunks = [
        chunk.tobytes().rstrip(bytes([PADDING])).decode() for chunk in chunks[1:]
    ]
    assert counts.tolist() == [1, len(decoded_chunks)]
    assert all(chunk in text for chunk in decoded_chunks)
    assert all(
        any(text[offset : offset + OVERLAP] in chunk for chunk in decoded_chunks)
        for offset in range(size)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: value.shape for name, value in ByteNetwork.untrained(rng).weights.items()
    }
    network = ByteNetwork(
        {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    )
    batch = split_byte_chunks(
        [make_random_text(150), "", make_random_text(60, 1, "!! ")]
    )
    labels = np.array([1, 1, 0])

    def loss(name: str, delta: np.ndarray) -> float:
        probabilities = ByteNetwork(
            network.weights | {name: network.weights[name] + delta}
        ).probabilities(*batch)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.gradients(*batch, labels).items():
        delta = rng.normal(0, 1e-7, shapes[name])
        assert (loss(name, delta) - loss(name, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_scoring_detects_spam_at_any_position_and_handles_edge_cases(spark, network):
    long_prose = make_random_text(100_000, 99)
    spam = make_random_text(100_000, 98, "$$$ ")
    texts = [
        long_prose,
        long_prose + spam,
        spam + long_prose,
        "the mill",
        "the mill",
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, zip([1, 2, 3, 4, 4, 5, None], texts))
    )
    rows = score_quality(docs_df.coalesce(1), network).collect()
    scores = [row.score for row in rows]
    assert scores[0] > 0.9 and max(scores[1:3]) < 0.1
    assert scores[3] == pytest.approx(scores[4]) and scores[5] == pytest.approx(
        scores[6]
    )
    assert all(0 <= score <= 1 for score in scores)
    assert_input_columns_preserved(rows[0], "score")
    filtered_df = drop_low_quality(docs_df.filter("doc_id <= 3"), network)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]
    assert score_quality(documents(spark, []), network).collect() == []


def test_training_does_not_depend_on_partitioning(examples, network):
    retrained = train_classifier(*(df.repartition(3) for df in examples), steps=100)
    assert all(
        np.array_equal(retrained.weights[name], value)
        for name, value in network.weights.items()
    )


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "unlabelled")],
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [(1, 0), (1, 1), (2, 0), (3, 7), (9, 1)])
    sample_df = labelled_sample(docs_df, labels_df, "quality", 2, "doc_id", "text")
    assert bag(sample_df.select("label", "text")) == bag([(1, "b"), (0, None)])
    assert (
        labelled_sample(docs_df, labels_df, "quality", 1, "doc_id", "text").count() == 1
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_falls_back_to_smoothed_prior_without_both_classes(spark, labels, score):
    docs_df = documents(spark, ["one", "two"])
    scored_df = score_quality(
        docs_df, train_classifier(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 2)


def test_held_out_accuracy(spark, corpus_dir):
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    held_out_df = (
        quality_scores(spark, corpus_dir).filter("held_out").join(labels_df, "doc_id")
    )
    actual, predicted = np.array(held_out_df.select("quality", "predicted").collect()).T
    assert predicted[actual == 1].mean() >= 0.97
    assert predicted[actual == 0].mean() <= 0.2
