"""Queries that run each corpus operator with its production settings, as functions of (spark, data_dir)."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm import bpe
from pagetide.llm.corpus import Corpus, is_label_holdout, is_language_holdout
from pagetide.llm.embedding_dedup import link_embeddings
from pagetide.llm.jaccard_join import jaccard_join
from pagetide.llm.language import identify_language, learn_prototypes
from pagetide.llm.line_dedup import remove_similar_lines
from pagetide.llm.nearest import build_index, search
from pagetide.llm.packing import chunk_texts, pack_sequences
from pagetide.llm.quality import QUALITY_THRESHOLD, score_quality, train_classifier
from pagetide.llm.sharding import Topology, assign_shards, locate_shard
from pagetide.llm.toxicity import TOXICITY_THRESHOLD, learn_lexicon, score_toxicity

SHARDS = 8
VOCABULARY = "word_bpe_49k.json"


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement across eight shards, its text checksum, and its shard after adding a ninth."""
    sharded = assign_shards(
        Corpus(spark, data_dir).table("documents"), Topology.uniform(SHARDS)
    )
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        locate_shard("doc_id", Topology.uniform(SHARDS + 1))["shard"].alias(
            "grown_shard"
        ),
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_label_holdout().alias("held_out"), "score", predicted, *extra_cols
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and matched terms, using a lexicon learned from 80% of the labels."""
    corpus = Corpus(spark, data_dir)
    lexicon = learn_lexicon(corpus.table("documents"), corpus.training_labels())
    return _select_predictions(
        score_toxicity(corpus.documents(), lexicon),
        TOXICITY_THRESHOLD,
        "n_hits",
        "terms",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard_join(Corpus(spark, data_dir).documents()).select(
        "doc_id", "class_id", "n_links"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every embedding whose id is divisible by 100."""
    embeddings = Corpus(spark, data_dir).table("embeddings")
    return search(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 100 == 0)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using prototypes learned from two thirds of the documents."""
    docs = Corpus(spark, data_dir).documents()
    held_out = is_language_holdout()
    predictions = identify_language(docs, learn_prototypes(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity >= 0.8 with an earlier line in the corpus."""
    return remove_similar_lines(Corpus(spark, data_dir).documents()).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk documents into sequences of up to 4,096 words, in batches of up to 65,536 words including padding."""
    return pack_sequences(
        chunk_texts(Corpus(spark, data_dir).documents().select("doc_id", "text"))
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count (cosine similarity >= 0.95), connected component and ``kept`` flag."""
    return link_embeddings(Corpus(spark, data_dir).table("embeddings"))


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
    """
    vocabulary = bpe.load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    )
    decoded = bpe.round_trip(Corpus(spark, data_dir).documents(), vocabulary)
    return decoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, using a network trained on 80% of the labels."""
    corpus = Corpus(spark, data_dir)
    network = train_classifier(corpus.table("documents"), corpus.training_labels())
    return _select_predictions(
        score_quality(corpus.documents(), network), QUALITY_THRESHOLD
    )
