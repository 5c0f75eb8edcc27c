"""Arrays and a priority queue that spill to disk when they exceed a task's memory limit.

Spill files are anonymous temporary files in Spark's local directories and are deleted when the task ends. They
hold no state that a later task needs.
"""

from __future__ import annotations

import os
import tempfile
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np


def allocate_array(size: int, dtype: np.dtype, memory_limit: int) -> np.ndarray:
    """Allocate a zero-filled array, backed by a memory-mapped file if it exceeds ``memory_limit`` bytes."""
    if size * np.dtype(dtype).itemsize <= memory_limit:
        return np.zeros(size, dtype)
    with _create_spill_file() as file:
        return np.memmap(file, dtype, "w+", shape=size).view(np.ndarray)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, using radix sort when the key range is small."""
    if not len(keys) or keys.max() - keys.min() < 1 << 16:
        return np.argsort(
            (keys - keys.min(initial=np.iinfo(keys.dtype).max)).astype(np.uint16),
            kind="stable",
        )
    index_bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


class BucketQueue:
    """A monotone priority queue of integer tuples that is pushed and popped a block at a time.

    A block has one row per field, and its first row holds the keys. Equal keys are popped in FIFO order.
    ``bounds`` partitions the keys into buckets. Multi-key buckets must fit in memory; single-key buckets need not.
    """

    def __init__(self, bounds: np.ndarray, num_fields: int, memory_limit: int):
        self._bounds = bounds
        self._fields = num_fields
        self._free = memory_limit
        self._buckets = [deque() for _ in bounds[1:]]
        self._file: BinaryIO | None = None

    def push(self, block: np.ndarray) -> None:
        """Add tuples that are sorted by key. They must not belong to a bucket before the one being drained."""
        offsets = np.searchsorted(block[0], self._bounds)
        nonempty = np.flatnonzero(np.diff(offsets))
        for bucket, start, end in zip(
            nonempty.tolist(),
            offsets[nonempty].tolist(),
            offsets[nonempty + 1].tolist(),
        ):
            self._buckets[bucket].append(self._store(block[:, start:end]))

    def drain(self, block_size: int) -> Iterator[tuple[np.ndarray, int]]:
        """Yield blocks of about ``block_size`` tuples in order, each with the minimum key that may still be pushed."""
        for runs, low, high in zip(
            self._buckets, self._bounds.tolist(), self._bounds[1:].tolist()
        ):
            is_single_key = high == low + 1
            while runs:
                loaded_runs, count = [], 0
                while runs and (count < block_size or not is_single_key):
                    loaded_runs.append(self._load(runs.popleft()))
                    count += loaded_runs[-1].shape[1]
                block = np.concatenate(loaded_runs, axis=1)
                yield (
                    (block, low)
                    if is_single_key
                    else (block.take(stable_argsort(block[0]), axis=1), high)
                )
        if self._file:
            self._file.close()

    def _store(self, run: np.ndarray) -> np.ndarray | tuple[int, int]:
        if run.nbytes <= self._free:
            self._free -= run.nbytes
            return run.copy()
        self._file = self._file or _create_spill_file()
        return self._file.seek(0, os.SEEK_END), self._file.write(run.tobytes())

    def _load(self, run: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(run, np.ndarray):
            self._free += run.nbytes
            return run
        offset, length = run
        self._file.seek(offset)
        return np.frombuffer(self._file.read(length), np.int64).reshape(
            self._fields, -1
        )


def _create_spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)
