"""Exact token counts, updated incrementally after edits without re-encoding the whole document.

Each document is stored as a segment tree. Leaves hold runs of complete pre-tokens, and each node stores the
character and token counts of its subtree. An edit locates the affected leaves by character offset, re-tokenizes
them along with any context the split pattern depends on, and propagates the new counts to the root. Trees use
ordinary columns, so they can be persisted as a table and edited in a later job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import Columns, add_columns, rows_to_columns
from lotwise.llm.bpe import SPLIT_LOOKAHEAD, Encoder, pre_tokenize
from lotwise.llm.edits import clamp_edit_range, normalize_edits
from lotwise.llm.tables import text_or_empty
from lotwise.llm.tokenizer import Tokenizer

_LEAF_PIECES = 16
# A leaf may grow to this multiple of its initial size before the tree is rebuilt.
_LEAF_SLACK = 4
_TREE_SCHEMA = "segments array<string>, char_sums array<int>, token_sums array<int>, n_tokens bigint, encoded_chars bigint"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``text`` with its segment tree (``segments``, ``char_sums``, ``token_sums``) and ``n_tokens``.

    ``encoded_chars`` is the number of characters encoded in this step. Null or empty text has no tokens, and text
    is never truncated. All rows, including duplicates, are preserved. Other columns pass through unless they
    share a name with an output column.
    """
    return add_columns(
        docs,
        [text_or_empty()],
        partial(_build_tree_batch, tokenizer),
        _TREE_SCHEMA,
        drop=["text"],
    )


def apply_edits(trees: DataFrame, edits: Column, tokenizer: Tokenizer) -> DataFrame:
    """Apply an array of ``edits.edit`` structs to each tree in order, each to the result of the previous edit.

    Edit ranges are clamped to the text. A null array, edit or ``start`` is a no-op; a null ``delete`` or
    ``insert`` is treated as empty. The result has the same columns as ``trees`` and can be edited again.
    """
    inputs = [F.col("segments"), F.col("char_sums"), F.col("token_sums"), edits]
    return add_columns(
        trees, inputs, partial(_apply_edit_batch, tokenizer), _TREE_SCHEMA
    )


def current_text() -> Column:
    """Reconstruct the text from a tree's segments."""
    return F.array_join("segments", "")


class SegmentTree:
    """Character and token counts in heap layout: root at index 1, children of i at 2i and 2i + 1, leaves last."""

    def __init__(
        self,
        encoder: Encoder,
        segments: list[str],
        char_sums: list[int],
        token_sums: list[int],
    ):
        self.encoder = encoder
        self.segments = segments
        self.char_sums = char_sums
        self.token_sums = token_sums
        self.encoded_chars = 0

    @classmethod
    def of(cls, encoder: Encoder, text: str) -> SegmentTree:
        tree = cls(encoder, [], [], [])
        tree._lay_out(*tree._leaves(pre_tokenize(text), _LEAF_PIECES))
        return tree

    def as_row(self) -> tuple:
        return (
            self.segments,
            self.char_sums,
            self.token_sums,
            self.token_sums[1],
            self.encoded_chars,
        )

    def replace(self, start: int, delete: int, insert: str) -> None:
        start, end = clamp_edit_range(start, delete, self.char_sums[1])
        first_leaf, region_start = self._locate(start - SPLIT_LOOKAHEAD)
        last_leaf, _ = self._locate(end - 1)
        old_text = "".join(self.segments[first_leaf : last_leaf + 1])
        region = (
            old_text[: start - region_start] + insert + old_text[end - region_start :]
        )
        region_end = region_start + len(old_text)
        # Extend the region until a new pre-token boundary matches an old one. Later pre-tokens are then unchanged.
        while True:
            lookahead_leaf, _ = self._locate(
                region_end + max(SPLIT_LOOKAHEAD - 1, len(region) // 8)
            )
            lookahead = "".join(self.segments[last_leaf + 1 : lookahead_leaf + 1])
            pre_tokens = pre_tokenize(region + lookahead)
            excess_chars = len(lookahead)
            while excess_chars > 0:
                excess_chars -= len(pre_tokens.pop())
            if not excess_chars:
                return self._refill(first_leaf, last_leaf + 1, pre_tokens)
            region = region + lookahead
            region_end = region_end + len(lookahead)
            last_leaf = lookahead_leaf

    def _locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start of the leaf containing character ``offset``, clamped to the text."""
        sums = self.char_sums
        num_leaves = len(self.segments)
        offset = max(min(offset, sums[1] - 1), 0)
        node, node_start = 1, 0
        while node < num_leaves:
            node *= 2
            if offset >= node_start + sums[node]:
                node_start = node_start + sums[node]
                node = node + 1
        return node - num_leaves, node_start

    def _refill(self, start: int, end: int, pre_tokens: list[str]) -> None:
        """Distribute pre-tokens across a range of leaves and update their ancestors' sums."""
        num_leaves = len(self.segments)
        num_slots = end - start
        if len(pre_tokens) > num_slots * _LEAF_PIECES * _LEAF_SLACK:
            counts = self.token_sums[num_leaves:]
            self.segments[start:end], counts[start:end] = self._leaves(
                pre_tokens, _LEAF_PIECES
            )
            return self._lay_out(
                *zip(*(leaf for leaf in zip(self.segments, counts) if leaf[0]))
            )
        segments, counts = self._leaves(
            pre_tokens, max(-(-len(pre_tokens) // num_slots), 1)
        )
        self.segments[start:end] = segments + [""] * (num_slots - len(segments))
        low = num_leaves + start
        high = num_leaves + end - 1
        self.char_sums[low : high + 1] = map(len, self.segments[start:end])
        self.token_sums[low : high + 1] = counts + [0] * (num_slots - len(counts))
        self._sum_up(low, high)

    def _leaves(
        self, pre_tokens: list[str], leaf_size: int
    ) -> tuple[list[str], list[int]]:
        groups = [
            pre_tokens[i : i + leaf_size] for i in range(0, len(pre_tokens), leaf_size)
        ]
        segments = list(map("".join, groups))
        self.encoded_chars += sum(map(len, segments))
        return segments, list(map(self.encoder.count, groups))

    def _lay_out(self, segments: Sequence[str], counts: Sequence[int]) -> None:
        num_leaves = 1 << max(len(segments) - 1, 0).bit_length()
        self.segments = [*segments, *[""] * (num_leaves - len(segments))]
        self.char_sums = [*[0] * num_leaves, *map(len, self.segments)]
        self.token_sums = [
            *[0] * num_leaves,
            *counts,
            *[0] * (num_leaves - len(counts)),
        ]
        self._sum_up(num_leaves, num_leaves + len(segments) - 1)

    def _sum_up(self, low: int, high: int) -> None:
        chars, tokens = self.char_sums, self.token_sums
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                chars[node] = chars[2 * node] + chars[2 * node + 1]
                tokens[node] = tokens[2 * node] + tokens[2 * node + 1]


def _build_tree_batch(tokenizer: Tokenizer, texts: pa.Array) -> Columns:
    encoder = tokenizer.encoder
    return rows_to_columns(
        SegmentTree.of(encoder, text).as_row() for text in texts.to_pylist()
    )


def _apply_edit_batch(
    tokenizer: Tokenizer,
    segments: pa.Array,
    chars: pa.Array,
    tokens: pa.Array,
    edits: pa.Array,
) -> Columns:
    encoder, rows = tokenizer.encoder, []
    stored_trees = zip(
        *(column.to_numpy(zero_copy_only=False) for column in (segments, chars, tokens))
    )
    for arrays, doc_edits in zip(stored_trees, edits.to_pylist()):
        tree = SegmentTree(encoder, *(values.tolist() for values in arrays))
        for edit in normalize_edits(doc_edits):
            tree.replace(*edit)
        rows.append(tree.as_row())
    return rows_to_columns(rows)
