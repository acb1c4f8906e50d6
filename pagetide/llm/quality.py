"""Document quality scoring with a small byte-level convolutional network.

Each text is split into overlapping chunks that cover all of it. A chunk's byte embeddings pass through a convolution,
max pooling and a hidden layer. The hidden activations are mean- and max-pooled across chunks to produce one
probability, so the score reflects both the overall quality and the worst passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.batches import lengths_to_offsets, concat_ranges, text_slices
from pagetide.llm.training import Adam, labelled_sample, sigmoid

# Minimum score to keep a document. It is below 0.5 because dropping a good text costs more than keeping a bad one.
QUALITY_THRESHOLD = 0.3
CHUNK, OVERLAP = 256, 32
# These bytes never occur in UTF-8. The first pads short texts, and the second masks bytes during training.
PADDING, HIDDEN_BYTE = 0xFF, 0xFE
EMBEDDING = 8
WIDTH = 6
STRIDE = 2
FILTERS = 32
HIDDEN = 16
# A byte 4-gram counts as a repeat if it also occurs at most this many bytes earlier.
REPEAT_WINDOW = 20
CHUNKS_PER_BLOCK = 32
TEXTS_PER_STEP, CHUNKS_PER_TEXT_AND_STEP = 32, 6


def split_byte_chunks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks as rows of bytes, and the chunk count per text. A text's last chunk is aligned to its end."""
    encoded = [text.encode().ljust(CHUNK, bytes([PADDING])) for text in texts]
    sizes = np.fromiter(map(len, encoded), np.int64)
    counts = 1 - (CHUNK - sizes) // (CHUNK - OVERLAP)
    offsets = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * (CHUNK - OVERLAP),
        np.repeat(sizes - CHUNK, counts),
    )
    starts = np.repeat(lengths_to_offsets(sizes)[:-1], counts) + offsets
    return (
        sliding_window_view(np.frombuffer(b"".join(encoded), np.uint8), CHUNK)[starts],
        counts,
    )


def _padding_and_repeat_ratios(chunks: np.ndarray) -> np.ndarray:
    """Return each chunk's padding and repeated 4-gram ratios, which narrow, max-pooled filters cannot measure."""
    bigrams = chunks[:, :-1].astype(np.uint32) << 8 | chunks[:, 1:]
    fourgrams = bigrams[:, :-2] << 16 | bigrams[:, 2:]
    is_repeat = np.zeros(fourgrams.shape, bool)
    is_content = chunks != PADDING
    for distance in range(1, REPEAT_WINDOW + 1):
        is_repeat[:, distance:] |= fourgrams[:, distance:] == fourgrams[:, :-distance]
    sizes = is_content.sum(axis=1)
    return np.column_stack(
        [
            1 - sizes / CHUNK,
            (is_repeat & is_content[:, 3:]).sum(axis=1) / np.maximum(sizes, 1),
        ]
    )


@dataclass(frozen=True)
class ByteNetwork:
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialise a network that scores every text as 0.5."""
        weights = {
            "embedding": rng.normal(0, 0.3, (256, EMBEDDING)),
            "filters": rng.normal(
                0, (WIDTH * EMBEDDING) ** -0.5, (FILTERS, WIDTH * EMBEDDING)
            ),
            "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS + 2, HIDDEN)),
            "hidden_bias": np.zeros(HIDDEN),
            "output": np.zeros(2 * HIDDEN),
            "bias": np.zeros(1),
        }
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations, indexed by (filter, chunk, position)."""
        embedded = (
            self.weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
        )
        windows = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[
            :, :: STRIDE * EMBEDDING
        ]
        flat = np.ascontiguousarray(windows).reshape(-1, WIDTH * EMBEDDING)
        return (self.weights["filters"] @ flat.T).reshape(FILTERS, len(chunks), -1)

    def _combine(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the dense layers, returning hidden activations per chunk, and pooled features and a logit per text."""
        hidden = np.tanh(
            features @ self.weights["hidden"] + self.weights["hidden_bias"]
        )
        starts = lengths_to_offsets(counts)[:-1]
        pooled = np.hstack(
            [
                np.add.reduceat(hidden, starts) / counts[:, None],
                np.maximum.reduceat(hidden, starts),
            ]
        )
        return hidden, pooled, pooled @ self.weights["output"] + self.weights["bias"]

    def probabilities(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        blocks = np.split(
            chunks, range(CHUNKS_PER_BLOCK, len(chunks), CHUNKS_PER_BLOCK)
        )
        features = [
            np.hstack(
                [self._convolve(block).max(axis=2).T, _padding_and_repeat_ratios(block)]
            )
            for block in blocks
        ]
        return sigmoid(self._combine(np.vstack(features), counts)[-1])

    def gradients(
        self,
        chunks: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        mask: np.ndarray | bool = False,
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss, masking the bytes in ``mask`` before the convolution.

        Max pooling backpropagates only through each filter's argmax window.
        """
        ratios = _padding_and_repeat_ratios(chunks)
        chunks = np.where(mask, HIDDEN_BYTE, chunks)
        activations = self._convolve(chunks)
        max_positions = activations.argmax(axis=2)[:, :, None]
        features = np.hstack(
            [np.take_along_axis(activations, max_positions, axis=2)[:, :, 0].T, ratios]
        )
        hidden, pooled, logits = self._combine(features, counts)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        is_max = hidden == pooled[text_idx, HIDDEN:]
        ratios = (
            is_max
            / np.add.reduceat(is_max, lengths_to_offsets(counts)[:-1], dtype=int)[
                text_idx
            ]
        )
        w_mean, w_max = np.split(self.weights["output"], 2)
        grad_hidden = (
            grad_logits[text_idx, None]
            * (w_mean / counts[text_idx, None] + w_max * ratios)
            * (1 - hidden**2)
        )
        grad_features = self.weights["hidden"][:FILTERS] @ grad_hidden.T
        window_bytes = chunks[
            np.arange(len(chunks))[:, None], max_positions * STRIDE + np.arange(WIDTH)
        ]
        # Accumulate the gradient per (filter, kernel position, byte value).
        flat_idx = (
            np.arange(FILTERS * WIDTH).reshape(FILTERS, 1, WIDTH) * 256 + window_bytes
        )
        grad_bytes = np.bincount(
            flat_idx.ravel(), np.repeat(grad_features, WIDTH), FILTERS * WIDTH * 256
        ).reshape(-1, 256)
        return {
            "embedding": grad_bytes.T @ self.weights["filters"].reshape(-1, EMBEDDING),
            "filters": (grad_bytes @ self.weights["embedding"]).reshape(FILTERS, -1),
            "hidden": features.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": pooled.T @ grad_logits,
            "bias": grad_logits.sum(keepdims=True),
        }


def fit_network(
    examples: list[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train on the examples' chunks in class-balanced mini-batches, then correct the bias for the true class prior.

    About half of the texts have a random set of byte values masked, so that the filters learn all signals of low
    quality instead of relying on the first one that separates the classes.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    negatives, positives = (np.flatnonzero(labels == label) for label in (0, 1))
    optimiser = Adam(network.weights)
    for step in range(steps if len(negatives) and len(positives) else 0):
        batch_rows = np.concatenate(
            [
                rng.choice(class_rows, TEXTS_PER_STEP // 2)
                for class_rows in (negatives, positives)
            ]
        )
        batch = [
            rng.permutation(examples[row])[:CHUNKS_PER_TEXT_AND_STEP]
            for row in batch_rows
        ]
        chunks = np.vstack(batch)
        counts = np.fromiter(map(len, batch), int)
        value_mask = rng.random((len(batch), 256)) < rng.uniform(
            -0.8, 0.8, (len(batch), 1)
        )
        mask = np.take_along_axis(
            np.repeat(value_mask, counts, axis=0), chunks, axis=1
        ) & (chunks != PADDING)
        gradients = network.gradients(chunks, counts, labels[batch_rows], mask)
        regularised = {
            name: gradient + 3e-4 * network.weights[name]
            for name, gradient in gradients.items()
        }
        optimiser.step(regularised, 0.02 * (1 - step / steps))
    network.weights["bias"] += np.log((len(positives) + 1) / (len(negatives) + 1))
    return network


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    max_chunks: int = 32,
    steps: int = 600,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> ByteNetwork:
    """Fit a network on up to ``max_examples`` labelled documents, with up to ``max_chunks`` evenly spaced chunks each.

    The defaults cap the collected sample at 64 MiB. Training is deterministic for the same rows and seed, regardless
    of partitioning. If either class is missing, every text scores the smoothed positive rate (0.5 with no examples).
    """

    @F.arrow_udf("binary")
    def sample_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                chunks, counts = split_byte_chunks(texts)
                indices = [
                    np.linspace(0, count - 1, min(count, max_chunks))
                    .round()
                    .astype(int)
                    for count in counts
                ]
                yield pa.array(
                    [
                        chunks[offset + rows].tobytes()
                        for offset, rows in zip(lengths_to_offsets(counts), indices)
                    ]
                )

    sample = labelled_sample(docs, labels, label, max_examples, key, text)
    rows = sorted(
        sample.select("draw", "label", sample_chunks("text").alias("chunks")).collect()
    )
    examples = [np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK) for row in rows]
    return fit_network(examples, np.array([row.label for row in rows]), steps, seed)


def _predict_probability(text: str, network: ByteNetwork) -> Column:
    @F.arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                yield pa.array(network.probabilities(*split_byte_chunks(texts)))

    return predict(text)


def score_quality(
    docs: DataFrame, network: ByteNetwork, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the document is of good quality. Requires no shuffle.

    Texts are never truncated. A null text is treated as empty, and an empty text is scored as one chunk of padding.
    Rows are scored independently, so duplicates are preserved. Empty input produces empty output.
    """
    return docs.withColumn("score", _predict_probability(text, network))


def drop_low_quality(
    docs: DataFrame,
    network: ByteNetwork,
    threshold: float = QUALITY_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, with their columns unchanged."""
    return docs.filter(_predict_probability(text, network) >= threshold)
