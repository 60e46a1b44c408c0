"""Words and runs of consecutive words as Spark expressions and as NumPy arrays."""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def word_array(text: Column, separators: str = r"\s+") -> Column:
    """Lower-cased words of a text in order; NULL and blank texts have none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), separators), "")


def word_runs(words: Column, k: int) -> Column:
    """For every position the struct of the ``k`` words from there on.

    The fields are named 0 .. k-1; the last k-1 positions lack words at their end (NULL).
    """
    return F.arrays_zip(*[(words if i == 0 else F.slice(words, i + 1, F.size(words))).alias(str(i)) for i in range(k)])


def run_hash(run: str, k: int, seed: int | None = None) -> Column:
    """64-bit hash of one struct of ``word_runs``."""
    salt = [] if seed is None else [F.lit(seed)]
    return F.xxhash64(*salt, *[F.col(f"{run}.`{i}`") for i in range(k)])


def whole_run(run: str, position: str, k: int) -> Column:
    """Whether a position starts a full run; a text shorter than ``k`` words is one run."""
    return F.col(f"{run}.`{k - 1}`").isNotNull() | (F.col(position) == 0)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    out = (values ^ (values >> _SHIFT)) * _MIX
    return (out ^ (out >> _SHIFT)) * _MIX


def shingle_hashes(text: str | None, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words in text order; a shorter text is one run, an empty one none."""
    found = (text or "").lower().encode("utf-8", "replace").split()
    words = mixed(np.fromiter(map(crc32, found), np.uint64, len(found)))
    if not len(words):
        return words
    k = min(k, len(words))
    runs = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        runs = runs * _MIX + words[i : len(words) - k + 1 + i]
    return mixed(runs)
