"""Represent a text as a set of hashed word shingles (n-grams)."""

import numpy as np
import xxhash

# An odd multiplier derived from the golden ratio, used to mix the bits of a 64-bit hash.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the lowercased text's ``width``-word shingles.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, text.lower().split())), np.uint64
    )
    width = min(width, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        hashes = (hashes ^ hashes >> 29) * HASH_MULTIPLIER + word_hashes[
            offset : offset + len(hashes)
        ]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
