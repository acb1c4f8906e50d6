"""Shared training utilities: fold assignment, bounded sampling of labelled texts and an optimiser."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key_col: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the key as a string, modulo ``num_folds``, is ``fold``. False for null keys."""
    return (F.crc32(F.col(key_col).cast("string")) % num_folds).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    size: int,
    key_col: str,
    text_col: str,
) -> DataFrame:
    """Return (``draw``, ``text``, ``label``) for at most ``size`` labelled documents, sampled by key hash.

    Labels other than 0 and 1 are ignored. Duplicate keys resolve to the maximum label and text. Keys are sampled
    before any text is read and no text is broadcast, so only the sampled texts are shuffled.
    """
    labelled = labels.select(
        F.col(key_col).alias("id"), F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    texts = docs.select(F.col(key_col).alias("id"), F.col(text_col).alias("text"))
    labelled = (
        labelled.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    sampled_keys = (
        labelled.withColumn("draw", F.xxhash64("id")).orderBy("draw").limit(size)
    )
    return (
        texts.join(F.broadcast(sampled_keys), "id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser (Kingma and Ba, ICLR 2015). Updates the weight arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            m_hat = self.means[name] / (1 - 0.9**self.steps)
            v_hat = self.squares[name] / (1 - 0.99**self.steps)
            self.weights[name] -= learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)
