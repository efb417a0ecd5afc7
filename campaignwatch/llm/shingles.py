"""Word shingles of a text as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; words are split at ASCII blanks, A-Z lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = pd.util.hash_array(np.array(words, object), categorize=False)
    width = min(width, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        found = mixed(found * np.uint64(0x9E3779B97F4A7C15) + each[i:len(words) - width + 1 + i])
    return np.unique(found)
