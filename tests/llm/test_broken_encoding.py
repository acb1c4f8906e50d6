"""Check that text with invalid UTF-8 bytes gives the same results as text with those bytes replaced by U+FFFD."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.llm import bpe
from pagetide.llm.jaccard_join import drop_near_duplicates
from pagetide.llm.language import identify_language, learn_prototypes
from pagetide.llm.line_dedup import drop_similar_lines
from pagetide.llm.packing import chunk_texts
from pagetide.llm.quality import split_byte_chunks, fit_network, score_quality
from pagetide.llm.queries import VOCABULARY
from pagetide.llm.toxicity import learn_lexicon, score_toxicity
from tests.support import bag, make_df

# Synthetic corrupt text: a Latin-1 letter, a byte that is never valid in UTF-8 and a truncated multi-byte sequence.
INVALID_UTF8 = b"the caf\xe9 is run by an idiot \xff who charges ten \xe2\x82"


@pytest.fixture(scope="module")
def docs(spark):
    """Return the invalid UTF-8 document, its sanitized copy and an unrelated document."""
    rows = enumerate(
        [
            INVALID_UTF8,
            INVALID_UTF8.decode(errors="replace").encode(),
            b"a calm and friendly note",
        ]
    )
    return make_df(spark, "doc_id bigint, text binary", rows).withColumn(
        "text", F.col("text").cast("string")
    )


def toxicity(docs):
    labels_df = docs.selectExpr("doc_id", "doc_id < 2 AS toxic")
    return score_toxicity(docs, learn_lexicon(docs, labels_df)).select(
        "doc_id", "score"
    )


def language(docs):
    return identify_language(
        docs, learn_prototypes(docs.withColumn("lang", F.lit("en")))
    ).select("doc_id", "score")


def quality(docs):
    examples = [split_byte_chunks([text])[0] for text in ("$$$ ### $$$", "plain words")]
    return score_quality(
        docs, fit_network(examples, np.array([0, 1]), steps=5, seed=0)
    ).select("doc_id", "score")


def tokens(docs):
    vocabulary = bpe.load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    )
    return bpe.round_trip(docs, vocabulary).select("doc_id", "ids_sha256")


def words(docs):
    return chunk_texts(docs).select("doc_id", "n_tokens")


@pytest.mark.parametrize("measure", [toxicity, language, quality, tokens, words])
def test_invalid_utf8_gives_same_result_as_sanitized_text(docs, measure):
    values = dict(measure(docs).collect())
    assert values[0] == pytest.approx(values[1]) and values[0] != values[2]


@pytest.mark.parametrize("drop", [drop_near_duplicates, drop_similar_lines])
def test_sanitized_text_is_dropped_as_duplicate(docs, drop):
    assert bag(drop(docs).select("doc_id")) == bag([(0,), (2,)])
