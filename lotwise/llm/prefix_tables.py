"""Incremental tokenization for appends and edits, using a last-token table stored with each text.

The tables for a text's pre-tokens are concatenated in ``last_tokens``, one entry per byte, and token ids are recovered
by backtracking through them. This is a regular column, so it can be stored and edited in a later job without a shuffle.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import Columns, add_columns, rows_to_columns
from lotwise.llm.bpe import NO_TOKEN, Encoder, pre_tokenize
from lotwise.llm.edits import clamp_edit_range, edit, normalize_edits
from lotwise.llm.tables import text_or_empty
from lotwise.llm.tokenizer import Tokenizer

# The start of a whitespace run is always a pre-token boundary, regardless of the surrounding text.
_NEXT_SEAM = regex.compile(r"\S\s")
_LAST_SEAM = regex.compile(r"\S\s", regex.REVERSE)
_PREFIX_TABLE_SCHEMA = "text string, last_tokens array<int>, token_ids array<int>"


def build_prefix_tables(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``last_tokens`` and ``token_ids`` for each text, replacing any existing columns with those names.

    Null text becomes an empty string, and no text is truncated. Duplicate rows and other columns are preserved.
    """
    return add_columns(
        docs,
        [text_or_empty()],
        partial(_build_table_batch, tokenizer),
        _PREFIX_TABLE_SCHEMA,
    )


def edit_texts(
    encoded_docs: DataFrame, edits: Column, tokenizer: Tokenizer
) -> DataFrame:
    """Apply an array of ``edits.edit`` structs to each text in order, re-encoding only the affected regions.

    Edits are clamped to the text bounds, and null edits are no-ops. The result can be edited again.
    """
    return add_columns(
        encoded_docs,
        [F.col("text"), F.col("last_tokens"), edits],
        partial(_apply_edit_batch, tokenizer),
        _PREFIX_TABLE_SCHEMA,
    )


def append_texts(
    encoded_docs: DataFrame, suffix: Column, tokenizer: Tokenizer
) -> DataFrame:
    """Append ``suffix``, treating null as empty. Token ids match a full re-encoding, even when appending mid-word."""
    return edit_texts(
        encoded_docs,
        F.array(edit(F.length("text"), F.lit(0), suffix.cast("string"))),
        tokenizer,
    )


class PrefixTable:
    """A text and, for each byte, the last token of the pre-token prefix that ends with that byte."""

    def __init__(self, encoder: Encoder, text: str, last_tokens: list[int]):
        self.encoder = encoder
        self.text = text
        self.last_tokens = last_tokens

    @classmethod
    def of(cls, encoder: Encoder, text: str) -> PrefixTable:
        table = cls(encoder, "", [])
        table.replace(0, 0, text)
        return table

    def ids(self) -> list[int]:
        return self.encoder.read_ids([NO_TOKEN, *self.last_tokens])

    def as_row(self) -> tuple:
        return self.text, self.last_tokens, self.ids()

    def replace(self, start: int, delete_count: int, replacement: str) -> None:
        text = self.text
        start, end = clamp_edit_range(start, delete_count, len(text))
        prev_match = _LAST_SEAM.search(text, 0, start)
        next_match = _NEXT_SEAM.search(text, end)
        left = prev_match.start() + 1 if prev_match else 0
        right = next_match.start() + 1 if next_match else len(text)
        old_text = text[left:right]
        new_text = text[left:start] + replacement + text[end:right]
        byte_offset = len(text[:left].encode())
        region = slice(byte_offset, byte_offset + len(old_text.encode()))
        self.last_tokens[region] = self._mended(
            old_text, self.last_tokens[region], new_text
        )
        self.text = text[:left] + new_text + text[right:]

    def _mended(self, old_text: str, entries: list[int], new_text: str) -> list[int]:
        """Return entries for ``new_text``, reusing those of unchanged pre-tokens and of the longest removed one."""
        old_pieces, new_pieces = (
            [piece.encode() for piece in pre_tokenize(region)]
            for region in (old_text, new_text)
        )
        tables = {
            piece: entries[end - len(piece) : end]
            for piece, end in zip(old_pieces, accumulate(map(len, old_pieces)))
        }
        longest_removed = max(tables.keys() - new_pieces, key=len, default=b"")
        for piece in set(new_pieces) - tables.keys():
            tables[piece] = self.encoder.piece_table(
                piece, longest_removed, tables.get(longest_removed, ())
            )
        return [entry for piece in new_pieces for entry in tables[piece]]


def _build_table_batch(tokenizer: Tokenizer, texts: pa.Array) -> Columns:
    encoder = tokenizer.encoder
    return rows_to_columns(
        PrefixTable.of(encoder, text).as_row() for text in texts.to_pylist()
    )


def _apply_edit_batch(
    tokenizer: Tokenizer, texts: pa.Array, last_tokens: pa.Array, edits: pa.Array
) -> Columns:
    encoder, rows = tokenizer.encoder, []
    for text, entries, changes in zip(
        texts.to_pylist(), last_tokens.to_numpy(zero_copy_only=False), edits.to_pylist()
    ):
        table = PrefixTable(encoder, text, entries.tolist())
        for change in normalize_edits(changes):
            table.replace(*change)
        rows.append(table.as_row())
    return rows_to_columns(rows)
