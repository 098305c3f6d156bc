"""Word shingling and MinHash signatures."""

from __future__ import annotations

from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLES_PER_STEP = 512


def split_words(text: str) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return text.encode().lower().split()


def shingles(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``width`` consecutive words.

    Input shorter than ``width`` produces a single shingle, and empty input produces none.
    """
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash for each of the :func:`shingles`. ``words`` must not be empty."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    weights = _multipliers(min(width, len(words)))
    sorted_hashes = np.sort(mix64(np.convolve(word_hashes, weights, "valid")))
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


def min_hashes(hashes: np.ndarray, count: int) -> np.ndarray:
    """Compute a MinHash signature using ``count`` permutations of the low 32 bits of ``hashes``."""
    values = hashes.astype(np.uint32)
    multipliers = _multipliers(count).astype(np.uint32)
    signature = np.full(count, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), SHINGLES_PER_STEP):
        permuted = values[start : start + SHINGLES_PER_STEP, None] * multipliers
        np.minimum(signature, permuted.min(axis=0), out=signature)
    return signature


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@cache
def _multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1
