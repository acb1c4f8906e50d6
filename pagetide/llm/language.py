"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram binds its letters by multiplying their vectors, each rotated
by its distance from the trigram's end. A text's profile bundles (sums) its trigram vectors, and a language's prototype
bundles the profiles of its texts. A text is assigned the language whose prototype has the highest cosine similarity.
"""

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.batches import CharacterMap, text_slices
from pagetide.llm.columns import with_struct_fields

UNDETERMINED = "und"
# Approximate maximum chance score of a text that shares no trigrams with a language, at 2,048 dimensions.
CHANCE_SCORE = 0.05
# A trigram's three code points are packed into one integer.
LETTER_BITS = 21
# These limit the size of a task's working arrays and do not affect results.
LETTERS_PER_STEP = 2**20
TEXTS_PER_BLOCK = 96
TRIGRAMS_PER_BLOCK = 2048


@dataclass(frozen=True)
class Prototypes:
    """Language prototypes, stored as one unit vector per language."""

    languages: list[str]
    vectors: np.ndarray


def _letter_or_space(character: str) -> str:
    return character.casefold() if unicodedata.category(character)[0] in "LM" else " "


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


class Encoder:
    """Encodes texts as profiles. Letter vectors are hash-derived, so they match across tasks for any alphabet."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self.characters = CharacterMap(_letter_or_space)

    def letter_vectors(self, codes: np.ndarray) -> np.ndarray:
        num_bytes = -(-self.dimensions // 8)
        digests = b"".join(
            hashlib.shake_128(code.to_bytes(4)).digest(num_bytes)
            for code in codes.tolist()
        )
        bits = np.unpackbits(
            np.frombuffer(digests, np.uint8).reshape(-1, num_bytes),
            axis=1,
            count=self.dimensions,
        )
        return 2 * bits.astype(np.int8) - 1

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        vectors = np.ones((len(trigrams), self.dimensions), np.int8)
        for offset in range(3):
            codes, inverse = np.unique(
                (trigrams >> offset * LETTER_BITS) % 2**LETTER_BITS, return_inverse=True
            )
            vectors *= np.roll(self.letter_vectors(codes), offset, axis=1)[inverse]
        return vectors

    def count_trigrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's distinct trigrams and their counts, with words separated and padded by single spaces."""
        letters = " ".join(
            unicodedata.normalize("NFC", text).translate(self.characters).split()
        )
        if not any(map(str.isalpha, letters)):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        padded, partial_counts = f" {letters} ", []
        for start in range(0, len(letters), LETTERS_PER_STEP):
            codes = np.frombuffer(
                padded[start : start + LETTERS_PER_STEP + 2].encode("utf-32-le"), "<i4"
            ).astype(int)
            trigrams = (codes[:-2] << LETTER_BITS | codes[1:-1]) << LETTER_BITS | codes[
                2:
            ]
            partial_counts.append(np.unique(trigrams, return_counts=True))
        if len(partial_counts) == 1:
            return partial_counts[0]
        trigrams, counts = np.hstack(partial_counts)
        trigrams, inverse = np.unique(trigrams, return_inverse=True)
        return trigrams, np.bincount(inverse, counts)

    def _bundle(self, histograms: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Sum each text's trigram vectors, weighted by sqrt(count) so that a repeated word does not dominate."""
        text_indices = np.repeat(
            np.arange(len(histograms)), [len(trigrams) for trigrams, _ in histograms]
        )
        vocabulary, columns = np.unique(
            np.concatenate([trigrams for trigrams, _ in histograms]),
            return_inverse=True,
        )
        sqrt_counts = np.sqrt(np.concatenate([counts for _, counts in histograms]))
        bundles = np.zeros((len(histograms), self.dimensions), np.float32)
        for start in range(0, len(vocabulary), TRIGRAMS_PER_BLOCK):
            block = vocabulary[start : start + TRIGRAMS_PER_BLOCK]
            in_block = (columns >= start) & (columns < start + len(block))
            weights = np.zeros((len(histograms), len(block)), np.float32)
            weights[text_indices[in_block], columns[in_block] - start] = sqrt_counts[
                in_block
            ]
            bundles += weights @ self.bind(block).astype(np.float32)
        return bundles

    def profiles(self, texts: list[str]) -> np.ndarray:
        """Return one unit vector per text, or a zero vector for a text without letters."""
        histograms = [self.count_trigrams(text) for text in texts]
        # Texts with the same most frequent trigram share most others, so grouping them reduces binding work per block.
        order = np.argsort(
            [
                trigrams[counts.argmax()] if len(counts) else 0
                for trigrams, counts in histograms
            ]
        )
        profiles = np.empty((len(texts), self.dimensions), np.float32)
        for start in range(0, len(texts), TEXTS_PER_BLOCK):
            block = order[start : start + TEXTS_PER_BLOCK]
            profiles[block] = _normalise_rows(
                self._bundle([histograms[row] for row in block])
            )
        return profiles


def learn_prototypes(
    docs: DataFrame, dimensions: int = 2048, text: str = "text", language: str = "lang"
) -> Prototypes:
    """Build prototypes from all labelled documents that contain a letter. Each task emits one vector per language."""

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = Encoder(dimensions), {}
        for batch in batches:
            labels = iter(batch["language"].to_pylist())
            for texts in text_slices(batch["text"]):
                for profile, label in zip(encoder.profiles(texts), labels):
                    sums[label] = sums.get(label, 0) + profile.astype(float)
        for label, total in sums.items():
            if total.any():
                yield pa.record_batch([[label], [total]], ["language", "total"])

    labelled = docs.select(language, text).toDF("language", "text").dropna()
    partials = labelled.mapInArrow(sum_profiles, "language string, total array<double>")
    sums = (
        partials.select("language", F.posexplode("total"))
        .groupBy("language", "pos")
        .agg(F.sum("col").alias("value"))
    )
    ordered_values = F.sort_array(F.collect_list(F.struct("pos", "value")))["value"]
    rows = sorted(sums.groupBy("language").agg(ordered_values).collect())
    vectors = np.array([vector for _, vector in rows]).reshape(-1, dimensions)
    return Prototypes(
        [label for label, _ in rows], _normalise_rows(vectors).astype(np.float32)
    )


def _nearest_language(text: str, prototypes: Prototypes) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(prototypes.vectors.shape[1])
        labels = pa.array([*prototypes.languages, UNDETERMINED])
        for batch in batches:
            for texts in text_slices(batch):
                profiles = encoder.profiles(texts)
                similarities = profiles @ prototypes.vectors.T
                undetermined = np.where(profiles.any(axis=1), -np.inf, np.inf)
                best_indices = np.column_stack([similarities, undetermined]).argmax(
                    axis=1
                )
                scores = np.minimum(similarities.max(axis=1, initial=0), 1).astype(
                    float
                )
                yield pa.StructArray.from_arrays(
                    [labels.take(best_indices), scores], ["lang_pred", "score"]
                )

    return predict_udf(text)


def identify_language(
    docs: DataFrame, prototypes: Prototypes, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to that language's prototype (0 if negative).

    Texts are read in full, regardless of length. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if there are no prototypes. Ties resolve to the first language by name. Rows are classified
    independently, without a shuffle, and duplicates are preserved. Empty input produces empty output.
    """
    return with_struct_fields(
        docs, _nearest_language(text, prototypes), "lang_pred", "score"
    )


def drop_unknown_languages(
    docs: DataFrame,
    prototypes: Prototypes,
    threshold: float = CHANCE_SCORE,
    text: str = "text",
) -> DataFrame:
    """Return the rows whose ``identify_language`` score exceeds ``threshold``, unchanged."""
    return docs.filter(_nearest_language(text, prototypes)["score"] > threshold)
