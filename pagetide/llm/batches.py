"""Helpers for converting text and ragged arrays between Arrow batches and NumPy within a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_PER_SLICE = 2**22


def as_text(text: pa.Scalar) -> str:
    """Decode a scalar, mapping null to an empty string and invalid UTF-8 (which Parquet and Spark allow) to U+FFFD."""
    return str(text.as_buffer() or b"", errors="replace")


def text_slices(
    texts: pa.Array, target_bytes: int = BYTES_PER_SLICE
) -> Iterator[list[str]]:
    """Yield the texts in order, decoded with ``as_text``, in lists of about ``target_bytes``. Texts are never split."""
    texts = texts.fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    for start, stop in zip([0, *split_points], [*split_points, len(texts)]):
        if stop > start:
            yield list(map(as_text, texts[start:stop]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class CharacterMap(dict):
    """A lazy ``str.translate`` table that applies ``rule`` on a character's first lookup and caches the result."""

    def __init__(self, rule: Callable[[str], str]):
        super().__init__()
        self.rule = rule

    def __missing__(self, code_point: int) -> str:
        self[code_point] = self.rule(chr(code_point))
        return self[code_point]
