"""Reader for a corpus directory of documents, labels and embeddings, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from pagetide.llm.training import in_fold
from pagetide.operators.tuning import repartition_small_scan


def is_label_holdout() -> Column:
    """Flag the 20% of documents whose labels are held out from training to evaluate model accuracy."""
    return in_fold("doc_id", 5, 0)


def is_language_holdout() -> Column:
    return in_fold("doc_id", 3, 1)


@dataclass(frozen=True)
class Corpus:
    """Tables: documents (doc_id, text, lang), labels (doc_id, quality, toxic), embeddings (vec_id, embedding)."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def documents(self) -> DataFrame:
        return repartition_small_scan(self.table("documents"), "doc_id")

    def training_labels(self) -> DataFrame:
        return self.table("labels").filter(~is_label_holdout())
