"""Words of a text as 64-bit hashes in numpy arrays, and rolling hashes over runs of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)


# Rows whose words or tokens a task holds at a time.
PART_ROWS = 256


def in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames of at most PART_ROWS rows."""
    for batch in batches:
        for first in range(0, len(batch), PART_ROWS):
            yield batch.iloc[first : first + PART_ROWS]


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The runs of characters other than ASCII white space, in UTF-8; ``lower`` turns A-Z into a-z."""
    if not text:
        return []
    raw = text.encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(hashes: np.ndarray, width: int, step: np.uint64 = _STEP) -> np.ndarray:
    """One hash per run of ``width`` consecutive words; empty if there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out *= step
        out += hashes[i : i + n]
    return out


def shingle_set(text: str | None, width: int, lower: bool = True) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    hashes = word_hashes(split_words(text, lower))
    if 0 < len(hashes) < width:
        return rolling_hashes(hashes, len(hashes)) ^ np.uint64(len(hashes))
    return np.unique(rolling_hashes(hashes, width))
