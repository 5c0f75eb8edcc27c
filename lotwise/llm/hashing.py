"""Deterministic hash-based sampling and permutation, reproducible across task retries and reruns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FEISTEL_ROUNDS = 6


def hash_sample(
    df: DataFrame, key_col: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows by the hash of ``key_col``. A prefilter limits the sort to about twice that."""
    key_hash = F.xxhash64(key_col)
    return (
        df.filter(F.pmod(key_hash, F.lit(max(total_rows, 1))) < 2 * sample_size + 64)
        .orderBy(key_hash)
        .limit(sample_size)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a pseudorandom permutation of ``range(size)`` determined by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results. The
    permutation is never materialized.
    """
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    values = indices.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key + 1)
            left, right = right, left ^ (splitmix64(key ^ right) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
