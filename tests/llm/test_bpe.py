import hashlib
import json
import os
import struct
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagetide.llm import bpe
from pagetide.llm.queries import VOCABULARY, token_round_trips
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import bag, get_executed_plan, make_df

BYTE_VOCABULARY = "byte_bpe_50k.json"
EDGE_CASE_TEXTS = [
    "",
    " \n\t ",
    "It's what they'RE  doing, isn't it?\r\n2024 ½ ٣",
    "<|startoftext|>a<|endoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|>",
    "ΟΔΟΣ İstanbul Straße ǅ é Å ﬁ",
    "a\x1cb\x85c\xa0d᠎e​f g\x00h",
    "日本語のテキスト 👩‍👩‍👧 한글",
    ":\U000323b0 e\u0898\u0323 \u0378",
    "aaaaaaa " + "a" * bpe.SHORT_WORD_LENGTH + " " + "a" * (bpe.SHORT_WORD_LENGTH + 1),
    "".join(np.random.default_rng(0).choice(list("etaoinshé"), 20_000)),
]


def get_vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=[VOCABULARY, BYTE_VOCABULARY])
def both(request):
    return bpe.load_vocabulary(get_vocabulary_path(request.param)), Tokenizer.from_file(
        get_vocabulary_path(request.param)
    )


def assert_matches_reference_tokenizer(tokenizer_pair, texts: list[str]) -> None:
    vocabulary, reference_tokenizer = tokenizer_pair
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded = vocabulary.encode(texts)
    assert encoded.to_pylist() == expected
    assert vocabulary.decode(encoded).to_pylist() == [
        reference_tokenizer.decode(ids, False) for ids in expected
    ]


def test_edge_case_texts_match_reference_individually_and_batched(both):
    for texts in [EDGE_CASE_TEXTS, *([text] for text in EDGE_CASE_TEXTS)]:
        assert_matches_reference_tokenizer(both, texts)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_arbitrary_texts_match_reference(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_byte_vocabulary_round_trips_every_row(spark):
    vocabulary = bpe.load_vocabulary(get_vocabulary_path(BYTE_VOCABULARY))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (7, "twice"),
        (7, "twice"),
        (8, "many words " * 500_000),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert bag((row.doc_id, row.decoded) for row in decoded) == bag(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert_input_columns_preserved(decoded[0], "ids")
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    vocabulary = bpe.load_vocabulary(get_vocabulary_path(BYTE_VOCABULARY))
    letter_id, lead_byte_id = vocabulary.inner_ids[[ord("a"), 0xE6]].tolist()
    ids_df = make_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([letter_id, None, -1, 10**6, letter_id],), ([lead_byte_id],)],
    )
    assert [
        row.decoded for row in bpe.decode(ids_df.coalesce(1), vocabulary).collect()
    ] == ["", "", "aa", "�"]


@pytest.mark.parametrize("part", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unsupported_vocabularies(part):
    definition = json.loads(Path(get_vocabulary_path(VOCABULARY)).read_bytes())
    with pytest.raises(ValueError):
        bpe.Vocabulary(definition | {part: {"type": "Metaspace"}})


def test_query_matches_reference_and_encodes_once(spark, corpus_dir):
    reference_tokenizer = Tokenizer.from_file(get_vocabulary_path(VOCABULARY))
    expected = []
    for doc_id, text in (
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference_tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result_df = token_round_trips(spark, corpus_dir)
    assert get_executed_plan(result_df).count("there_and_back(") == 1
    assert bag(result_df) == bag(expected)
