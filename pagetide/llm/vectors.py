"""Shared embedding utilities: vector validation, dense matrix conversion and bounded-size tiling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.llm.batches import lengths_to_offsets


def is_valid_vector(vector_col: str) -> Column:
    """Return false for a vector that is null, empty or all zeros, or has a null or non-finite component."""
    all_finite = F.forall(vector_col, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(vector_col, lambda component: component != 0),
        F.lit(False),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int) -> np.ndarray:
    """Stack valid vectors as float64 rows, zero-padded to the greater of ``min_width`` and the longest vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=min_width)) < lengths[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


@dataclass(frozen=True)
class Tiling:
    """Packs consecutive bins of known sizes into tiles. Small bins share a tile, and large bins span several."""

    starts: np.ndarray
    tile_size: int

    @classmethod
    def of(cls, counts: dict[int, int], num_bins: int, tile_size: int) -> "Tiling":
        return cls(
            lengths_to_offsets([counts.get(bin_id, 0) for bin_id in range(num_bins)]),
            tile_size,
        )

    def tile(self, bins: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
        """Return each row's tile index, given its bin and any hash of the row."""
        sizes = np.maximum(self.starts[bins + 1] - self.starts[bins], 1)
        return (self.starts[bins] + row_hashes % sizes) // self.tile_size

    def span(
        self, first_bins: np.ndarray, last_bins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first tile index and the tile count for each range of bins."""
        start = self.starts[first_bins]
        end = self.starts[last_bins + 1]
        first_tile = start // self.tile_size
        return first_tile, np.where(
            end > start, (end - 1) // self.tile_size - first_tile + 1, 0
        )
