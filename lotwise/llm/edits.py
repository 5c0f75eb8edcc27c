"""Helpers for building text edits as struct columns and reading them in Python workers."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F


def edit(start: Column, delete_len: Column, insert_text: Column) -> Column:
    """Build an edit that replaces ``delete_len`` characters at zero-based offset ``start`` with ``insert_text``."""
    return F.struct(
        start.cast("int").alias("start"),
        delete_len.cast("int").alias("delete"),
        insert_text.alias("insert"),
    )


def normalize_edits(edits: list[dict | None] | None) -> Iterator[tuple[int, int, str]]:
    """Yield a row's edits as tuples. Skip a null array, edit or ``start``; treat null ``delete`` or ``insert`` as empty."""
    for entry in edits or ():
        if entry and entry["start"] is not None:
            yield entry["start"], entry["delete"] or 0, entry["insert"] or ""


def clamp_edit_range(start: int, delete_len: int, text_len: int) -> tuple[int, int]:
    """Return the start and end offsets of the deleted range, clamped to a text of ``text_len`` characters."""
    start = min(max(start, 0), text_len)
    return start, min(start + max(delete_len, 0), text_len)
