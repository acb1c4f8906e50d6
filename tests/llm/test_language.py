import zlib
from collections import Counter

import numpy as np
import pytest

from pagetide.llm import language
from pagetide.llm.language import (
    Encoder,
    drop_unknown_languages,
    identify_language,
    learn_prototypes,
)
from pagetide.llm.queries import document_languages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import make_df

EXAMPLES = [
    ("the weather is rather nice and the children are playing in the garden", "en"),
    ("das Wetter ist schön und die Kinder spielen nicht in der Schule", "de"),
    ("погода хорошая и дети играют в саду", "ru"),
    ("this one has no language", None),
    (None, "fr"),
    ("12345", "es"),
]


@pytest.fixture(scope="module")
def prototypes(spark):
    return learn_prototypes(
        with_conflicting_columns(make_df(spark, "text string, lang string", EXAMPLES))
    )


def compute_reference_profile(encoder: Encoder, normalized_text: str) -> np.ndarray:
    padded = f" {normalized_text} "
    profile = np.zeros(encoder.dimensions)
    for trigram, count in Counter(
        padded[i : i + 3] for i in range(len(normalized_text))
    ).items():
        a, b, c = encoder.letter_vectors(np.array(list(map(ord, trigram))))
        profile += count**0.5 * np.roll(a, 2) * np.roll(b, 1) * c
    return profile / np.linalg.norm(profile)


def test_profiles_match_reference_regardless_of_block_size(monkeypatch):
    encoder = Encoder(500)
    expected = [
        compute_reference_profile(encoder, "the cat the hat"),
        np.zeros(500),
        compute_reference_profile(encoder, "é 𠀀字"),
    ]
    texts = ["The cat, 2 THE hat!", "...", "É 𠀀字"]
    assert encoder.profiles(texts) == pytest.approx(np.array(expected), abs=1e-6)
    for name in ("LETTERS_PER_STEP", "TEXTS_PER_BLOCK", "TRIGRAMS_PER_BLOCK"):
        monkeypatch.setattr(language, name, 2)
    assert encoder.profiles(texts) == pytest.approx(np.array(expected), abs=1e-6)


def test_profiles_depend_on_letter_order():
    forward_profile, reversed_profile = Encoder(2048).profiles(["abcdef", "fedcba"])
    assert abs(forward_profile @ reversed_profile) < 0.1


def test_prediction_uses_full_text_and_handles_edge_case_rows(spark, prototypes):
    mostly_german = (
        "the weather is nice. "
        + "die Kinder spielen in der Schule und das Wetter ist schön " * 20_000
    )
    texts = [
        "the other children",
        "the other children",
        "дети в саду",
        mostly_german,
        None,
        "",
        "12 + 3!",
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, zip([1, 1, None, 2, 3, 4, 5], texts))
    )
    rows = identify_language(docs.coalesce(1), prototypes).collect()
    assert prototypes.languages == ["de", "en", "ru"]
    assert [row.lang_pred for row in rows] == [
        "en",
        "en",
        "ru",
        "de",
        "und",
        "und",
        "und",
    ]
    assert [0.3 < row.score <= 1 for row in rows[:4]] + [
        row.score == 0 for row in rows[4:]
    ] == [True] * 7
    assert_input_columns_preserved(rows[0], "score", "lang_pred")
    assert identify_language(documents(spark, []), prototypes).collect() == []


def test_drops_texts_in_unknown_languages(spark, prototypes):
    docs = documents(spark, ["the garden", "今日は天気がいいです", None, "42"])
    assert [row.text for row in drop_unknown_languages(docs, prototypes).collect()] == [
        "the garden"
    ]


@pytest.mark.parametrize(
    ("examples", "expected"), [([], "und"), ([("same", "yy"), ("same", "xx")], "xx")]
)
def test_handles_empty_training_set_and_tied_scores(spark, examples, expected):
    prototypes = learn_prototypes(make_df(spark, "text string, lang string", examples))
    assert (
        identify_language(documents(spark, ["same"]), prototypes).first().lang_pred
        == expected
    )


def test_held_out_accuracy(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows = document_languages(spark, corpus_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99
