"""Synthetic test documents and brute-force reference implementations."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "terms",
    "shard",
    "slot",
    "cell",
    "before",
    "lane",
    "group",
    "identity",
    "document",
    "blocks",
    "cleaned",
    "fields",
    "position",
    "content",
    "piece",
    "bucket",
    "n_tokens",
    "n_lines",
    "ids",
    "copy",
    "node",
    "vector",
    "id",
    "label",
    "Language",
    "count",
    "a.b",
)
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("own").alias(name) for name in CONFLICTING_COLUMNS])


def assert_input_columns_preserved(row, *overwritten_columns: str) -> None:
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "own"} == set(
        overwritten_columns
    )
    assert len(set(row.__fields__)) == len(row)


def apply_random_edits(
    words: list[str], num_edits: int, rng: np.random.Generator
) -> list[str]:
    """Return a copy of ``words`` with up to ``num_edits`` random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.integers(len(words) + 1)
        words[position : position + rng.integers(2)] = [f"new{rng.integers(10**6)}"][
            : rng.integers(2)
        ]
    return words


def compute_degrees_and_components(adjacency: np.ndarray) -> list[tuple[int, int, int]]:
    """Return (node, degree, smallest node in its connected component) from a symmetric adjacency matrix."""
    adjacency = adjacency & ~np.eye(len(adjacency), dtype=bool)
    labels = np.arange(len(adjacency))
    while (
        (new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = new_labels
    return list(
        zip(range(len(adjacency)), adjacency.sum(axis=1).tolist(), labels.tolist())
    )
