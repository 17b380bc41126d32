"""Word shingles of a text as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def words_of(text: str | None) -> list[bytes]:
    """The text's words, A-Z lower-cased: runs without blanks, tabs or line ends."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values; each ``salt`` gives another one."""
    mixed = (values ^ np.uint64(salt * 0xD1342543DE82EF95 % 2**64)) * _MULTIPLIER
    mixed = (mixed ^ (mixed >> _SHIFT)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> _SHIFT)


def ngram_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words in order; a shorter text is one run of all of them."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    last = len(words) - size + 1
    run = mix(hashes[:last], size)
    for k in range(1, size):
        run = mix(run + hashes[k : k + last], k)
    return run


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(ngram_hashes(words_of(text), size))
