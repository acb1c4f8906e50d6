"""Training batches that minimise padding, using optimal length buckets and a token budget per batch.

``chunk_texts`` or ``chunk_token_ids`` splits documents into sequences that fit the model, and ``pack_sequences``
batches them.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.batches import lengths_to_offsets
from pagetide.llm.columns import unique_column_name
from pagetide.llm.numbering import salt_bucket, number_rows
from pagetide.sources.scratch import materialize

MAX_LENGTH = 4096


def _explode_chunks(docs: DataFrame, column: str, chunks: Column) -> DataFrame:
    position_col = unique_column_name(docs, "position")
    chunk_col = unique_column_name(docs, "content")
    exploded = docs.select("*", F.posexplode(chunks).alias(position_col, chunk_col))
    return exploded.withColumns(
        {column: F.col(chunk_col), "piece": F.col(position_col)}
    ).drop(position_col, chunk_col)


def _slice_tokens(tokens: Column, length: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens), F.lit(1)), F.lit(length))
    return F.transform(starts, lambda start: F.slice(tokens, start, length))


def chunk_token_ids(
    docs: DataFrame, max_length: int = MAX_LENGTH, ids: str = "ids"
) -> DataFrame:
    """Return one row per chunk of at most ``max_length`` ids, adding its 0-based index ``piece`` and ``n_tokens``.

    A null or empty array produces one chunk with zero tokens.
    """
    chunked = _explode_chunks(docs, ids, _slice_tokens(F.col(ids), max_length))
    return chunked.withColumn("n_tokens", F.coalesce(F.array_size(ids), F.lit(0)))


def chunk_texts(
    docs: DataFrame, max_length: int = MAX_LENGTH, text: str = "text"
) -> DataFrame:
    """Chunk texts like ``chunk_token_ids``, with words as tokens. Concatenating the chunks restores the text."""
    words = F.array(F.regexp_extract_all(text, F.lit(r"\s*\S+\s*|\s+"), 0))
    chunks = F.transform(
        words,
        lambda tokens: F.transform(
            _slice_tokens(tokens, max_length), lambda s: F.array_join(s, "")
        ),
    )
    # A word and its separator take at least two bytes, so texts up to this size never need splitting.
    may_exceed_limit = F.octet_length(text) > 2 * max_length
    chunked = _explode_chunks(
        docs, text, F.when(may_exceed_limit, chunks[0]).otherwise(F.array(text))
    )
    return chunked.withColumn(
        "n_tokens", F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+"))
    )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Return the upper bounds of at most ``buckets`` buckets that minimise padding for a length histogram.

    ``lengths`` must be ascending. In the dynamic programming table, ``min_cost[b, j]`` is the minimum padded size of
    the ``j`` shortest lengths in ``b`` buckets. Ties go to the lower boundaries.
    """
    buckets = min(buckets, len(lengths))
    prefix_sums = lengths_to_offsets(counts).astype(float)
    min_cost = np.full((buckets + 1, len(lengths) + 1), np.inf)
    min_cost[0, 0] = 0
    previous_end = np.zeros(min_cost.shape, int)
    for end in range(1, len(lengths) + 1):
        costs = min_cost[:-1, :end] + lengths[end - 1] * (
            prefix_sums[end] - prefix_sums[:end]
        )
        previous_end[1:, end], min_cost[1:, end] = costs.argmin(axis=1), costs.min(
            axis=1
        )
    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = previous_end[bucket, end]
    return boundaries[::-1]


def pack_sequences(
    sequences: DataFrame,
    buckets: int = 16,
    token_budget: int = 2**16,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``batch_slot`` to the output of a ``chunk_*`` function.

    Each sequence is padded to its bucket's upper bound. A batch holds as many padded sequences from one bucket as fit
    in ``token_budget``, and only a bucket's last batch may hold fewer. Batch ids and slots are consecutive from 0,
    and a hash of ``key`` randomises the sequence order. Only the histogram is collected, with one row per length.

    All rows are preserved, including duplicates and null keys. An empty sequence goes to the shortest bucket and is
    all padding. Empty input produces empty output. Raises ValueError if a sequence exceeds the token budget.
    """
    if buckets < 1 or token_budget < 1:
        raise ValueError("At least one bucket and one token per batch are needed.")
    salt = salt_bucket(buckets, key, "piece")
    length = F.least(F.greatest("n_tokens", F.lit(1)), F.lit(token_budget + 1))
    salted_counts = materialize(
        sequences.select(length, salt)
        .toDF("n_tokens", "lane")
        .groupBy("n_tokens", "lane")
        .count()
    )
    lengths, counts = np.array(
        sorted(salted_counts.groupBy("n_tokens").sum("count").collect()) or [(1, 0)]
    ).T
    if lengths[-1] > token_budget:
        raise ValueError(
            f"A sequence is longer than the budget of {token_budget} tokens; cut it shorter."
        )

    boundaries = np.array(optimal_boundaries(lengths, counts, buckets))
    batch_sizes = token_budget // boundaries
    bucket_counts = np.diff(
        lengths_to_offsets(counts)[np.searchsorted(lengths, boundaries, side="right")],
        prepend=0,
    )
    batch_offsets = lengths_to_offsets(-(-bucket_counts // batch_sizes))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return F.lit(values.tolist())[F.col("bucket")]

    bucket = F.size(
        F.filter(
            F.lit(boundaries.tolist()), lambda boundary: boundary < F.col("n_tokens")
        )
    )
    sizes = (
        salted_counts.withColumn("bucket", bucket)
        .groupBy("bucket", "lane")
        .sum("count")
    )
    numbered = number_rows(
        sequences.withColumn("bucket", bucket),
        "batch_id",
        "bucket",
        salt,
        [key, "piece"],
        sizes,
    )
    position = F.col("batch_id")
    batch_size = lookup_by_bucket(batch_sizes)
    return numbered.withColumns(
        {
            "batch_id": lookup_by_bucket(batch_offsets)
            + F.floor(position / batch_size),
            "batch_slot": (position % batch_size).cast("int"),
            "padded_length": lookup_by_bucket(boundaries),
        }
    )
