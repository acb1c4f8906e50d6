"""Toxicity scoring tests. All sample texts, including the insults, are synthetic."""

import math
import zlib

import numpy as np
import pytest

from pagetide.llm.queries import toxicity_scores
from pagetide.llm.toxicity import (
    BASE_LEXICON,
    Lexicon,
    Matcher,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import make_df

LEXICON = Lexicon(
    {"idiot*": 6, "loser": 5, "trash": 5, "worthless": 5, "ass": 5, "shut up": 3},
    ["trash can"],
    -3,
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!", ["idiot*"]),
        ("idiots, idiotic loser", ["idiot*", "idiot*", "loser"]),
        (
            "1d10t 1oser l0$er tr@sh id!ot worthle$$",
            ["idiot*", "loser", "loser", "trash", "idiot*", "worthless"],
        ),
        ("іdіоt ＴＲＡＳＨ 𝐥𝐨𝐬𝐞𝐫", ["idiot*", "trash", "loser"]),
        ("lo​ser tra̶sh", ["loser", "trash"]),
        (
            "LOSER!! trash$$$ loser!!trash @loser trash!loser",
            ["loser", "trash"] * 3 + ["loser"],
        ),
        ("Shut,\n  up", ["shut up"]),
        ("a closer class of losers in room 455", []),
        ("the trash can holds trash, and trash cannot", ["trash", "trash"]),
        ("a TR4SH-can", []),
    ],
)
def test_matcher_finds_expected_terms(text, terms):
    hits, _ = Matcher(LEXICON).find(text)
    assert sorted(list(LEXICON.weights)[index] for index in hits) == sorted(terms)


def test_scoring_uses_term_weights_and_length_and_handles_edge_cases(spark):
    texts = [
        "idiot loser",
        "idiot loser",
        "fine " * 1498 + "idiot loser",
        "fine " * 300_000 + "trash",
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, zip([1, 1, 2, 3, 4, None], texts))
    )
    rows = score_toxicity(docs_df.coalesce(1), LEXICON).collect()
    logits = [11 / math.sqrt(1.004)] * 2 + [11 / 2, 5 / math.sqrt(601.002), 0, 0]
    assert [row.score for row in rows] == pytest.approx(
        [1 / (1 + math.exp(3 - logit)) for logit in logits]
    )
    assert [row.terms for row in rows] == [["idiot*", "loser"]] * 3 + [
        ["trash"],
        [],
        [],
    ]
    assert_input_columns_preserved(rows[0], "score", "terms")
    assert score_toxicity(documents(spark, [])).collect() == []
    assert score_toxicity(docs_df, Lexicon({})).filter("n_hits > 0").isEmpty()


def test_learns_new_toxic_terms_without_overfitting_to_duplicates(spark):
    rng = np.random.default_rng(0)
    common_words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(60)]

    def make_text(*extra_words: str) -> str:
        return " ".join([*rng.choice(common_words, 30), *extra_words])

    clean_texts = [make_text() for _ in range(300)] + [
        make_text("zebra") for _ in range(4)
    ]
    toxic_texts = [make_text("snarf") for _ in range(15)] + [
        make_text("snarf", "zebra")
    ] * 40
    labels = [
        (doc_id, int(doc_id >= len(clean_texts)))
        for doc_id in range(len(clean_texts) + len(toxic_texts))
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_texts, *toxic_texts, None])
    )
    lexicon = learn_lexicon(
        docs_df,
        make_df(
            spark, LABELS_SCHEMA, [*labels, (0, None), (None, 1), (len(labels), 0)]
        ),
    )
    scored_df = score_toxicity(
        documents(spark, [make_text("5NARF"), make_text("zebra"), make_text()]), lexicon
    ).orderBy("doc_id")
    assert [row.score >= 0.5 for row in scored_df.collect()] == [True, False, False]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_falls_back_to_base_lexicon_without_both_classes(spark, labels):
    assert (
        learn_lexicon(
            documents(spark, ["you idiot"]), make_df(spark, LABELS_SCHEMA, labels)
        )
        == BASE_LEXICON
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = (
        toxicity_scores(spark, data_dir)
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    actual, predicted = np.array(
        [(row.toxic, row.predicted) for row in scores if row.held_out]
    ).T
    assert predicted[actual == 1].mean() >= 0.9
    assert predicted[actual == 0].mean() <= 0.01
