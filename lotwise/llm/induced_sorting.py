"""Build the suffix array and longest common prefix (LCP) array of one shard by external induced sorting.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (ALENEX 2013). A suffix
is S-type if it sorts before the next one, otherwise L-type. An S-type suffix that follows an L-type one is an LMS
(leftmost S-type, or S*) suffix. Given the sorted LMS suffixes, an ascending pass over a priority queue induces the
L-type suffixes, and a descending pass the S-type ones. The LMS suffixes are sorted by assigning a lexicographic
name to each LMS substring and recursively sorting the string of names.

The queues hold (key, position, LCP) tuples and are processed one block at a time. The queues and all arrays
spill to disk, so a shard of n symbols needs O(sqrt(n)) memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np

from lotwise.llm.spill import BucketQueue, allocate_array, stable_argsort

# Positions of consecutive suffixes in sort order, and the LCP of each with its predecessor.
Run = tuple[np.ndarray, np.ndarray]

_SAMPLES_PER_BUCKET = 32


def sorted_suffixes(
    text: np.ndarray, depth: int, memory_limit: int, block: int | None = None
) -> Iterator[Run]:
    """Yield all suffixes in descending order, with LCP values capped at ``depth``.

    ``text`` holds positive integers followed by a zero sentinel. No queue or array keeps more than
    ``memory_limit`` bytes in memory.
    """
    if not 0 < depth < 1 << 16:
        raise ValueError("depth must be between 1 and 65,535")
    for predecessors, positions, lcps in with_predecessors(
        _RecursionLevel(text, depth, memory_limit, block).suffixes(), len(text) - 1
    ):
        # An induced LCP excludes a trailing run of equal symbols if its two occurrences differ in suffix type.
        yield positions, lcps + _common_prefix_lengths(
            text, predecessors + lcps, positions + lcps, depth - lcps
        )


def with_predecessors(
    runs: Iterable[Run], prev_position: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each non-empty run as (predecessor positions, positions, LCP values)."""
    for positions, lcps in runs:
        if len(positions):
            yield np.append(prev_position, positions[:-1]), positions, lcps
            prev_position = positions[-1]


class _RecursionLevel:
    """The string at one recursion level, stored as codes: twice the symbol, plus one for an S-type suffix."""

    def __init__(
        self, text: np.ndarray, depth: int, memory_limit: int, block: int | None
    ):
        self.size = len(text)
        self.depth = depth
        self.memory = memory_limit
        self.given_block = block
        self.block = block or math.isqrt(1024 * len(text))
        self.keys = 2 << int(text.max()).bit_length()
        self.codes = allocate_array(
            self.size, np.min_scalar_type(self.keys), memory_limit
        )
        self.codes[-1] = 1
        for start, end in reversed(list(self._spans(self.size - 1))):
            symbols = text[start:end]
            next_symbols = text[start + 1 : end + 1]
            is_s_type = np.append(symbols < next_symbols, self.codes[end] & 1)
            mismatch_idx = np.where(
                symbols != next_symbols, np.arange(end - start), end - start
            )
            self.codes[start:end] = (
                2 * symbols.astype(np.int64)
                + is_s_type[np.minimum.accumulate(mismatch_idx[::-1])[::-1]]
            )

    def suffixes(self) -> Iterator[Run]:
        """Yield all suffixes in descending order, with the LCP values of their codes."""
        return self._induce(
            self._turned(self._sorted_stars()) if self.size > 1 else [], carry=True
        )

    def _sorted_stars(self) -> Iterator[Run]:
        lms_positions, lms_ids = self._stars()
        last_idx = len(lms_positions) - 1
        seeds = (
            (lms_positions[start:end], np.zeros(end - start, np.int64))
            for start, end in self._spans(len(lms_positions))
        )
        induced_ids = (
            lms_ids[positions] for positions, _ in self._induce(seeds, carry=False)
        )
        by_substring = (
            (ids[ids > 0].astype(np.int64) - 1, None) for ids in induced_ids
        )
        names = allocate_array(
            len(lms_positions), np.min_scalar_type(len(lms_positions)), self.memory
        )
        num_distinct = 0
        for previous, current, _ in with_predecessors(by_substring, last_idx):
            lengths = (
                lms_positions.take(current + 1, mode="clip")
                - lms_positions[current]
                + 1
            )
            is_new = (
                _common_prefix_lengths(
                    self.codes, lms_positions[previous], lms_positions[current], lengths
                )
                < lengths
            )
            names[current] = num_distinct + np.cumsum(is_new)
            num_distinct += int(is_new.sum())
        np.subtract(num_distinct, names, out=names)

        reduced = _RecursionLevel(names, self.depth, self.memory, self.given_block)
        for previous, current, name_lcps in with_predecessors(
            reduced.suffixes(), last_idx
        ):
            positions = lms_positions[current]
            base_lcps = np.minimum(
                lms_positions[current + name_lcps] - positions, self.depth
            )
            extensions = _common_prefix_lengths(
                self.codes,
                lms_positions[previous] + base_lcps,
                positions + base_lcps,
                self.depth - base_lcps,
            )
            yield positions, base_lcps + extensions

    def _stars(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the LMS positions and a lookup from text position to 1-based LMS id (zero if not LMS)."""
        lms_positions = allocate_array(self.size // 2 + 1, np.int64, self.memory)
        lms_ids = allocate_array(self.size, np.min_scalar_type(self.size), self.memory)
        count = 0
        for start, end in self._spans(self.size - 1):
            positions = (
                start
                + 1
                + np.flatnonzero(
                    self.codes[start + 1 : end + 1] & ~self.codes[start:end] & 1
                )
            )
            lms_positions[count : count + len(positions)] = positions
            lms_ids[positions] = count + 1 + np.arange(len(positions))
            count += len(positions)
        return lms_positions[:count], lms_ids

    def _induce(self, lms_runs: Iterable[Run], carry: bool) -> Iterator[Run]:
        l_type_runs = (
            block[1:].compress(block[0] & 1 == 0, axis=1)
            for block in self._sweep(lms_runs, 0, carry)
        )
        for block in self._sweep(self._turned(l_type_runs), self.keys - 1, carry):
            yield block[1], block[2]
        # The sentinel has no successor, so it is never induced.
        yield np.array([self.size - 1]), np.array([0])

    def _sweep(
        self, seeds: Iterable[Run], xor_mask: int, carry: bool
    ) -> Iterator[np.ndarray]:
        """Pop suffixes in key order, pushing the suffix one position earlier whenever it has an even key.

        Keys equal codes in an ascending pass. In a descending pass, ``xor_mask`` inverts their order and parity.
        """
        queue = BucketQueue(self._bounds(xor_mask), 3, self.memory)
        for positions, lcps in seeds:
            keys = self.codes[positions] ^ xor_mask
            block = np.array([keys, positions, lcps], np.int64)
            queue.push(
                block
                if (keys[1:] >= keys[:-1]).all()
                else block.take(stable_argsort(keys), axis=1)
            )
        minima = _LcpMinima(self.keys, self.depth, self.memory)
        last_key = -1
        for block, min_key in queue.drain(self.block):
            source_idx, target_keys = self._inducing(block[1], xor_mask)
            if (target_keys < min_key).any():
                block = self._with_chains(
                    block, source_idx[target_keys < min_key], xor_mask, min_key, carry
                )
                source_idx, target_keys = self._inducing(block[1], xor_mask, min_key)
            keys, positions, lcps = block
            order = stable_argsort(target_keys)
            source_idx = source_idx.take(order)
            target_keys = target_keys.take(order)
            induced = np.zeros((3, len(order)), np.int64)
            induced[0], induced[1] = target_keys, positions.take(source_idx) - 1
            if carry:
                lcps[keys != np.append(last_key, keys[:-1])], last_key = 0, keys[-1]
                induced[2] = np.minimum(
                    minima.since_last(lcps, source_idx, target_keys) + 1, self.depth
                )
            queue.push(induced)
            yield block

    def _inducing(
        self, positions: np.ndarray, xor_mask: int, min_key: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of suffixes that induce a suffix with a key of at least ``min_key``, and those keys."""
        prev_keys = self.codes.take(positions - 1) ^ xor_mask
        source_idx = (
            (prev_keys & 1 == 0) & (prev_keys >= min_key) & (positions > 0)
        ).nonzero()[0]
        return source_idx, prev_keys.take(source_idx)

    def _with_chains(
        self,
        block: np.ndarray,
        roots: np.ndarray,
        xor_mask: int,
        end_key: int,
        carry: bool,
    ) -> np.ndarray:
        """Merge a popped block with the suffixes it induces, directly or transitively, within its own key range.

        Induced suffixes follow existing tuples with the same key, in the order of the suffixes that induce them.
        """
        steps = [block[1, roots]]
        parents_by_step = [np.arange(len(roots))]
        offset = 0
        active = parents_by_step[0]
        while len(active):
            parents_by_step.append(offset + active)
            offset += len(steps[-1])
            steps.append(steps[-1][active] - 1)
            active, target_keys = self._inducing(steps[-1], xor_mask)
            active = active[target_keys < end_key]
        positions = np.concatenate(steps)
        parents = np.concatenate(parents_by_step)
        keys = (self.codes[positions] ^ xor_mask).astype(np.int64)
        insertion_order = np.append(
            roots, np.full(len(keys) - len(roots), block.shape[1])
        )
        rank = keys * (block.shape[1] + 1) + insertion_order
        for _ in range((len(steps) - 1).bit_length()):
            rank = np.unique(rank, return_inverse=True)[1]
            rank = rank * len(rank) + rank[parents]
            parents = parents[parents]
        induced_idx = len(roots) + np.argsort(rank[len(roots) :])
        insert_idx = np.searchsorted(block[0], keys[induced_idx], "right")
        fields = zip(block, (keys[induced_idx], positions[induced_idx], 0))
        merged = np.array([np.insert(old, insert_idx, new) for old, new in fields])
        if carry:
            idx = insert_idx + np.arange(len(insert_idx))
            merged[2, idx] = _common_prefix_lengths(
                self.codes,
                merged[1, idx - 1],
                merged[1, idx],
                np.full(len(idx), self.depth),
            )
        return merged

    def _bounds(self, xor_mask: int) -> np.ndarray:
        """Sample boundaries for buckets of about one block each. A key that fills a block gets its own bucket."""
        sample_idx = np.random.default_rng(0).integers(
            self.size, size=_SAMPLES_PER_BUCKET * (2 * self.size // self.block)
        )
        splitters = np.sort(self.codes[sample_idx] ^ xor_mask)[
            ::_SAMPLES_PER_BUCKET
        ].astype(np.int64)
        hot_keys = splitters[1:][splitters[1:] == splitters[:-1]]
        return np.unique(np.concatenate([[0, self.keys], splitters, hot_keys + 1]))

    def _turned(self, runs: Iterable[Run]) -> Iterator[Run]:
        """Yield the given suffixes in reverse order."""
        positions = allocate_array(
            self.size, np.min_scalar_type(self.size), self.memory
        )
        lcps = allocate_array(self.size + 1, np.uint16, self.memory)
        count = 0
        for run_positions, run_lcps in runs:
            (
                positions[count : count + len(run_positions)],
                lcps[count : count + len(run_positions)],
            ) = (run_positions, run_lcps)
            count += len(run_positions)
        for start, end in reversed(list(self._spans(count))):
            yield positions[start:end][::-1].astype(np.int64), lcps[
                start + 1 : end + 1
            ][::-1]

    def _spans(self, size: int) -> Iterator[tuple[int, int]]:
        return (
            (start, min(start + self.block, size))
            for start in range(0, size, self.block)
        )


class _LcpMinima:
    """Track the minimum LCP popped since each key was last induced.

    The LCP of two suffixes induced consecutively under one key is one more than the LCP of their source
    suffixes, which is the minimum LCP popped between those sources.
    """

    def __init__(self, num_keys: int, depth: int, memory_limit: int):
        self._popped = 0
        self._last_induced = allocate_array(num_keys, np.int64, memory_limit)
        self._last_at_most = np.full(depth + 1, -1)

    def since_last(
        self, lcps: np.ndarray, source_idx: np.ndarray, target_keys: np.ndarray
    ) -> np.ndarray:
        """Consume a block and return the minimum LCP since each of the sorted ``target_keys`` was last induced."""
        boundaries = np.flatnonzero(
            np.diff(target_keys.astype(np.int64), prepend=-1, append=-1)
        )
        first_idx = boundaries[:-1]
        last_idx = boundaries[1:] - 1
        starts = np.roll(source_idx, 1) + 1
        starts[first_idx] = 0
        min_lcps = _range_minima(lcps, starts, source_idx + 1)
        prior_minima = np.searchsorted(
            self._last_at_most, self._last_induced[target_keys[first_idx]], "right"
        )
        min_lcps[first_idx] = np.minimum(min_lcps[first_idx], prior_minima)

        self._last_induced[target_keys[last_idx]] = self._popped + source_idx[last_idx]
        self._last_at_most[lcps] = self._popped + np.arange(len(lcps))
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        self._popped += len(lcps)
        return min_lcps


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over non-empty ranges using a sparse table."""
    size = len(values)
    table = np.empty((size.bit_length(), size), np.uint16)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    return np.minimum(
        table.take(levels * size + starts),
        table.take(levels * size + ends - (1 << levels)),
    ).astype(int)


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP of the suffixes at each pair of distinct positions, capped at ``limits``."""
    lcps = np.zeros(len(left), np.int64)
    pending = np.flatnonzero((limits > 0) & (left != right))
    offset = 0
    while len(pending):
        width = 1 if offset < 4 else min(2 * offset, 32)
        window = np.arange(offset, offset + width)[:, None]
        matches = text.take(left[pending] + window, mode="clip") == text.take(
            right[pending] + window, mode="clip"
        )
        all_match = matches.all(axis=0)
        if width > 1:
            lcps[pending] = offset + matches.argmin(axis=0)
        pending = pending[all_match]
        offset = offset + width
        lcps[pending] = offset
        pending = pending[limits[pending] > offset]
    return np.minimum(lcps, limits)
