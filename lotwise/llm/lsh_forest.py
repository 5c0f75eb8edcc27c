"""Word shingling and an LSH forest over MinHash signatures (Bawa, Condie and Ganesan, WWW 2005).

Each tree encodes a document as a label of MinHash digits. The sorted labels form a prefix trie in which each
node covers a contiguous range. Two sets with Jaccard similarity s share a prefix of r digits with probability
s**r, so shortening the matched prefixes raises recall by a known amount at each step.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from lotwise.llm.hashing import splitmix64

_DIGIT_BITS = 7
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest that finds pairs at or above similarity ``threshold`` with probability at least ``recall``."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    trees: int = 32
    depth: int = 8

    def __post_init__(self):
        if self.depth * _DIGIT_BITS + self.trees.bit_length() > 64:
            raise ValueError("a label must fit 64 bits; use fewer or shallower trees")
        if self.recall_at(np.ones(self.trees)) < self.recall:
            raise ValueError(
                "even prefixes of one digit miss the target recall; use more trees"
            )

    def recall_at(self, prefix_lengths: np.ndarray) -> float:
        """Return the probability that a pair at the threshold collides in any tree, given per-tree prefix lengths."""
        return 1 - np.prod(1 - self.threshold**prefix_lengths)

    @cached_property
    def ascent(self) -> list[np.ndarray]:
        """Per-tree prefix lengths for each search level, shortened from full labels until the target recall is met."""
        levels = [np.full(self.trees, self.depth)]
        while self.recall_at(levels[-1]) < self.recall:
            prefix_lengths = levels[-1].copy()
            for tree in range(self.trees):
                if self.recall_at(prefix_lengths) < self.recall:
                    prefix_lengths[tree] -= 1
            levels.append(prefix_lengths)
        return levels

    def shingles(self, text: str) -> np.ndarray:
        """Return sorted, distinct 64-bit hashes of lowercased word shingles. A text with too few words yields one."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().encode().split()), np.uint64
        )
        hashes = np.zeros(max(len(word_hashes) - self.shingle_words + 1, 1), np.uint64)
        for offset in range(min(self.shingle_words, len(word_hashes))):
            hashes = splitmix64(hashes + word_hashes[offset : offset + len(hashes)])
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def subtries(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return a key per set and tree that identifies the highest trie node a search from that set can reach."""
        prefix_lengths = self.ascent[-1]
        signatures = self._signatures(shingle_sets, prefix_lengths.max())
        node_keys = np.tile(
            np.arange(self.trees, dtype=np.uint64) << 32, (len(shingle_sets), 1)
        )
        for digit in range(prefix_lengths.max()):
            node_keys = np.where(
                digit < prefix_lengths,
                splitmix64(node_keys + signatures[:, digit]),
                node_keys,
            )
        return node_keys.view(np.int64)

    def labels(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return a label per set and tree, prefixed with the tree index so one sorted array holds the whole forest."""
        digits = splitmix64(self._signatures(shingle_sets, self.depth)) >> (
            64 - _DIGIT_BITS
        )
        labels = np.arange(self.trees, dtype=np.uint64)
        for digit in range(self.depth):
            labels = labels << _DIGIT_BITS | digits[:, digit]
        return labels

    def search(
        self, index_labels: np.ndarray, query_labels: np.ndarray, eligible: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``eligible`` (query, indexed set) pairs whose label prefixes collide in the forest.

        Each query starts with its full labels and shortens the prefixes until it reaches the target recall. A query
        that has matched all of its eligible candidates already has full recall, so it stops early at that depth.
        """
        order = np.argsort(index_labels, axis=None)
        trie = index_labels.ravel()[order]
        positions = (
            np.argsort(order).astype(np.int32).reshape(index_labels.shape).T.copy()
        )
        unmatched = eligible.copy()
        for prefix_lengths in self.ascent:
            active_queries = np.flatnonzero(unmatched.any(axis=1))
            if not len(active_queries):
                break
            suffix_mask = (
                (1 << _DIGIT_BITS * (self.depth - prefix_lengths)) - 1
            ).astype(np.uint64)
            start = np.searchsorted(
                trie, query_labels[active_queries] & ~suffix_mask, "left"
            ).astype(np.int32)
            end = np.searchsorted(
                trie, query_labels[active_queries] | suffix_mask, "right"
            ).astype(np.int32)
            unmatched[active_queries] &= ~(
                (start[..., None] <= positions) & (positions < end[..., None])
            ).any(axis=1)
        return eligible & ~unmatched

    def _signatures(
        self, shingle_sets: list[np.ndarray], num_digits: int
    ) -> np.ndarray:
        """Compute each set's MinHash signature, using one 32-bit permutation per digit and tree."""
        multipliers = (
            splitmix64(
                np.arange(1, num_digits * self.trees + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        signatures = np.full(
            (len(shingle_sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers[:, None] * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return signatures.reshape(len(shingle_sets), num_digits, self.trees).astype(
            np.uint64
        )
