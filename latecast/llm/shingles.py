"""Compute word shingles as sorted sets of 64-bit hashes, and their MinHash signatures."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Number of shingles permuted per batch, to bound memory use on very long texts.
_STRIDE = 2048

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``shingle_size``-word shingles.

    A shorter text produces one shingle, and an empty text produces none. Words are split on ASCII
    whitespace, and only A-Z are lowercased.
    """
    for text in texts.cast(pa.large_binary()):
        words = (text.as_py() or b"").lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            yield hashes
            continue
        n_shingles = max(len(words) - shingle_size + 1, 1)
        shingles = np.zeros(n_shingles, np.uint64)
        for offset in range(min(shingle_size, len(words))):
            shingles = (shingles + hashes[offset : offset + n_shingles]) * _GOLDEN_RATIO
            shingles ^= shingles >> 32
        shingles.sort()
        yield shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def permutations(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each defining a permutation of the 64-bit hash space."""
    return np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(count)], np.uint64
    )


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the MinHash signature (minimum hash per permutation), or empty for an empty set."""
    batch_minima = [
        np.multiply.outer(multipliers, shingles[start : start + _STRIDE]).min(axis=1)
        for start in range(0, len(shingles), _STRIDE)
    ]
    return (np.min(batch_minima, axis=0) if batch_minima else shingles).view(np.int64)
