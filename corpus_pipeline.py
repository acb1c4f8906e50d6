"""Corpus preprocessing pipeline: quality and language filtering, line and document deduplication, and sequence packing.

Each stage takes the Spark session, the previous stage's output and the corpus directory, which holds the training
data for the two filters. All stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.corpus import Corpus, is_language_holdout
from pagetide.llm.jaccard_join import drop_near_duplicates
from pagetide.llm.language import drop_unknown_languages, learn_prototypes
from pagetide.llm.line_dedup import drop_similar_lines
from pagetide.llm.packing import chunk_texts, pack_sequences
from pagetide.llm.quality import drop_low_quality, train_classifier
from pagetide.operators.tuning import repartition_small_scan
from pagetide.session import build_session
from pagetide.sources.files import ManagedFolder
from pagetide.sources.scratch import get_scratch_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the byte-level quality classifier."""
    corpus = Corpus(spark, sf_dir)
    classifier = train_classifier(corpus.table("documents"), corpus.training_labels())
    return drop_low_quality(repartition_small_scan(docs, "doc_id"), classifier)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters or match none of the corpus languages."""
    prototypes = learn_prototypes(
        Corpus(spark, sf_dir).documents().filter(~is_language_holdout())
    )
    return drop_unknown_languages(repartition_small_scan(docs, "doc_id"), prototypes)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, then drop documents left with no words."""
    deduplicated = drop_similar_lines(repartition_small_scan(docs, "doc_id"))
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(repartition_small_scan(docs, "doc_id"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence with its text and batch position. Long documents are chunked, not dropped."""
    return pack_sequences(
        chunk_texts(repartition_small_scan(docs, "doc_id").drop("n_chars"))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result.

    Each stage's output is materialized in the shared scratch directory and deleted once the next stage completes.
    The final output is kept until the application exits.
    """
    docs = Corpus(spark, sf_dir).table("documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = ManagedFolder(spark, get_scratch_root(spark), name)
        result = stage(spark, docs, sf_dir)
        try:
            result.write.parquet(folder.path)
        finally:
            folder.remove_at_exit()
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training batches."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the batches")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
