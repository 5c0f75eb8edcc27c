"""Exact substring deduplication for a corpus, using sharded suffix arrays.

Identical byte windows must be colocated in one shard, so each window is keyed by its anchor (minimizer): the
minimum hash of its shorter substrings. Consecutive windows with the same anchor form a chunk. Chunks are counted
before any text is shuffled: an anchor that occurs once cannot have duplicates, and identical chunks need only one
representative. The remaining chunks are concatenated into shards and their suffixes are sorted. A window is a
duplicate if its suffix shares a prefix of at least the window length with an adjacent suffix. To avoid hot keys,
an anchor with too many distinct chunks is split recursively using longer anchors, up to the full window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lotwise.llm.batches import Columns, rows_to_columns, map_columns, map_rows
from lotwise.llm.induced_sorting import sorted_suffixes, with_predecessors
from lotwise.llm.spill import allocate_array
from lotwise.llm.tables import ROW_KEY, row_key, text_or_empty
from lotwise.operators.joins import skew_join
from lotwise.storage import checkpoint

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 1 << 17
_PERIODIC_WINDOWS = 64
# Each split reduces the number of candidate anchors per window by this factor.
_SPLIT_FACTOR = 20
# 0 terminates a shard and 1 follows each chunk, so byte values are offset by 2.
_SEPARATOR, _FIRST_BYTE = 1, 2

_CHUNKS_SCHEMA = f"row {ROW_KEY}, base int, start int, size int, anchor bigint, digest bigint, recurs boolean"
_SPANS_SCHEMA = f"row {ROW_KEY}, start int, end int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start int, end int>>, kept binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Performance settings that do not affect the result.

    Once a shard reaches ``shard_bytes``, it is flushed at the next anchor boundary. An anchor is split if it has
    more than ``anchor_pieces`` distinct chunks. Each sort queue or array spills to disk above ``memory`` bytes.
    """

    shard_bytes: int = 2 << 20
    anchor_pieces: int = 4096
    memory: int = 32 << 20


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 400, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once.

    Returns, per input row, ``doc_id``, ``n_bytes``, ``removed`` (merged spans, as ``start`` and ``end``
    offsets) and ``kept`` (the remaining bytes; a span boundary may split a character). All occurrences are
    removed, including overlapping ones within a document. Matches never cross document boundaries.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Duplicate rows count as separate
    occurrences. A null ``doc_id`` is preserved. Text is never truncated, and other columns are ignored.
    """
    texts = docs.select(
        row_key().alias("row"), text_or_empty().cast("binary").alias("data")
    )
    spans = _find_duplicate_spans(texts, length, length - length // 4, sharding)
    spans_by_doc = spans.groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    texts_with_spans = texts.join(spans_by_doc, "row", "left").select(
        "row", "data", "spans"
    )
    return map_columns(texts_with_spans, _remove_spans, _RESULT_SCHEMA)


def _find_duplicate_spans(
    texts: DataFrame, length: int, choices: int, sharding: ShardingConfig
) -> DataFrame:
    """Return spans covering the duplicate windows in ``texts``, using ``choices`` candidate anchors per window.

    ``texts`` contains either whole documents or chunks starting at document offset ``base``.
    """
    join_keys = [name for name in texts.columns if name != "data"]
    with_base = texts if "base" in join_keys else texts.withColumn("base", F.lit(0))
    chunks = checkpoint(
        map_columns(
            with_base.select("row", "base", "data"),
            partial(_pieces, length, choices),
            _CHUNKS_SCHEMA,
        )
    )
    shared_anchors = (
        chunks.groupBy("anchor")
        .agg(F.expr("count(*) > 1 OR any(recurs)").alias("shared"))
        .filter("shared")
    )
    candidates = checkpoint(skew_join(chunks, shared_anchors, ["anchor"], "left_semi"))

    location = F.struct("row", "base", "start", "size")
    distinct_chunks = checkpoint(
        candidates.groupBy("anchor", "digest").agg(
            F.count("*").alias("copies"), F.min(location).alias("at")
        )
    )
    duplicate_chunks = skew_join(
        candidates,
        distinct_chunks.filter("copies > 1"),
        ["anchor", "digest"],
        "left_semi",
    )
    is_skewed = (F.count("*") > sharding.anchor_pieces) & F.lit(choices > 1)
    anchor_stats = distinct_chunks.groupBy("anchor").agg(
        F.min("copies").alias("fewest"), is_skewed.alias("crowded")
    )
    unresolved = checkpoint(
        skew_join(
            distinct_chunks, anchor_stats.filter("fewest = 1"), ["anchor"]
        ).select("at.*", "anchor", "crowded")
    )

    def fetch_chunk_data(selected: DataFrame) -> DataFrame:
        ranges = selected.groupBy(*join_keys).agg(
            F.collect_list(F.struct("anchor", "base", "start", "size")).alias("cuts")
        )
        exploded = texts.join(ranges, join_keys).select("row", "data", F.inline("cuts"))
        return exploded.selectExpr(
            "anchor",
            "row",
            "base + start AS base",
            "substring(data, start + 1, size) AS data",
        )

    shards = (
        fetch_chunk_data(unresolved.filter("NOT crowded"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    spans = map_rows(
        shards, partial(_find_spans_by_shard, length, sharding), _SPANS_SCHEMA
    )
    spans = spans.union(
        duplicate_chunks.selectExpr("row", "base + start", "base + start + size")
    )
    if unresolved.filter("crowded").count():
        skewed_chunks = checkpoint(
            fetch_chunk_data(unresolved.filter("crowded")).drop("anchor")
        )
        spans = spans.union(
            _find_duplicate_spans(
                skewed_chunks, length, max(choices // _SPLIT_FACTOR, 1), sharding
            )
        )
    return spans


def _pieces(
    length: int, choices: int, rows: pa.Array, bases: pa.Array, texts: pa.Array
) -> Columns:
    """Split texts into chunks of windows sharing an anchor. ``recurs`` flags anchors repeated within a window batch."""
    results = []
    for row_index, data in enumerate(texts.to_pylist()):
        for offset in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
            batch = data[offset : offset + _WINDOW_BATCH_SIZE + length - 1]
            hashes = _rolling_hashes(batch, length - choices + 1)
            min_hashes = _sliding_minima(hashes, choices)
            starts = _find_chunk_starts(hashes, min_hashes, choices)
            sizes, anchors = (
                np.diff(starts, append=len(min_hashes)) + (length - 1),
                min_hashes[starts],
            )
            sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
            recurs = (
                sorted_hashes.searchsorted(anchors, "right")
                - sorted_hashes.searchsorted(anchors)
                > 1
            )
            digests = [
                xxh3_64_intdigest(batch[a:b])
                for a, b in zip(starts.tolist(), (starts + sizes).tolist())
            ]
            results.append(
                (
                    np.full(len(starts), row_index),
                    offset + starts,
                    sizes,
                    anchors,
                    np.uint64(digests),
                    recurs,
                )
            )
    if not results:
        return []
    row_indices, starts, sizes, anchors, digests, recurs = map(
        np.concatenate, zip(*results)
    )
    return (
        rows.take(row_indices),
        bases.take(row_indices),
        starts,
        sizes,
        anchors.view(np.int64),
        digests.view(np.int64),
        recurs,
    )


def _find_chunk_starts(
    hashes: np.ndarray, min_hashes: np.ndarray, choices: int
) -> np.ndarray:
    """Return offsets where the anchor changes, plus period-aligned splits that cut periodic text into equal chunks."""
    starts = np.append(True, min_hashes[1:] != min_hashes[:-1]).nonzero()[0]
    ends = np.append(starts[1:], len(min_hashes))
    boundaries = [starts]
    for run in (ends - starts > choices + _PERIODIC_WINDOWS).nonzero()[0]:
        start, end = starts[run], ends[run]
        anchor_offsets = start + np.flatnonzero(hashes[start:end] == min_hashes[start])
        boundaries.append(
            anchor_offsets[
                :: -(-_PERIODIC_WINDOWS * len(anchor_offsets) // (end - start))
            ]
        )
    return starts if len(boundaries) == 1 else np.unique(np.concatenate(boundaries))


def _rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """Return the polynomial hash of every substring of ``width`` bytes."""
    powers, inverses = _hash_base_powers(len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        np.frombuffer(data, np.uint8) * powers[1 : len(data) + 1], out=prefix_sums[1:]
    )
    return (prefix_sums[width:] - prefix_sums[:-width]) * inverses[
        : len(data) - width + 1
    ]


@cache
def _hash_base_powers(bits: int) -> list[np.ndarray]:
    exponents = np.arange(1 << bits, dtype=np.uint64)
    return [
        np.uint64(base) ** exponents
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    ]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_spans_by_shard(
    length: int, sharding: ShardingConfig, pieces: Iterator[tuple]
) -> Iterator[tuple]:
    """Pack chunks into shards and yield each shard's duplicate spans. ``pieces`` must be sorted by anchor."""
    shard = _Shard(sharding.memory)
    for _, anchor_chunks in groupby(pieces, key=lambda chunk: chunk[0]):
        for _, row, base, data in anchor_chunks:
            shard.add(row, base, data)
        if shard.size >= sharding.shard_bytes:
            yield from shard.repeats(length)
            shard = _Shard(sharding.memory)
    yield from shard.repeats(length)


class _Shard:
    """A buffer of concatenated chunks that can spill to disk."""

    def __init__(self, memory_limit: int):
        self.size, self._memory = 0, memory_limit
        self._text = allocate_array(1, np.uint16, memory_limit)
        self._pieces: list[tuple] = []

    def add(self, row: dict, base: int, data: bytes) -> None:
        end = self.size + len(data)
        if end + 2 > len(self._text):
            old_text, self._text = self._text, allocate_array(
                2 * (end + 2), np.uint16, self._memory
            )
            self._text[: self.size] = old_text[: self.size]
        self._text[self.size : end] = np.frombuffer(data, np.uint8) + np.uint16(
            _FIRST_BYTE
        )
        self._text[end] = _SEPARATOR
        self._pieces.append((row, base, self.size, end))
        self.size = end + 1

    def repeats(self, length: int) -> Iterator[tuple]:
        """Yield the row key and the start and end document offsets of each run of duplicate windows."""
        is_duplicate = allocate_array(self.size + 1, bool, self._memory)
        suffixes = sorted_suffixes(self._text[: self.size + 1], length, self._memory)
        for predecessors, positions, lcp_lengths in with_predecessors(
            suffixes, self.size
        ):
            is_match = lcp_lengths >= length
            is_duplicate[predecessors[is_match]] = is_duplicate[positions[is_match]] = (
                True
            )
        for row, base, start, end in self._pieces:
            # A window that crosses a chunk boundary contains a separator, so it cannot match one within a chunk.
            bounds = np.flatnonzero(
                np.diff(
                    is_duplicate[start : end - length + 1], prepend=False, append=False
                )
            ).tolist()
            yield from (
                (row, base + run_start, base + run_end + length - 1)
                for run_start, run_end in zip(bounds[::2], bounds[1::2])
            )


def _remove_spans(rows: pa.Array, texts: pa.Array, spans: pa.Array) -> Columns:
    def remove_doc_spans(data: bytes, doc_spans: list[dict] | None) -> tuple:
        merged = []
        for start, end in sorted(
            (span["start"], span["end"]) for span in doc_spans or ()
        ):
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(merged[-1][1], end)
            else:
                merged.append((start, end))
        bounds = [0, *(offset for span in merged for offset in span), len(data)]
        return (
            len(data),
            merged,
            b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        )

    return rows.field("doc_id"), *rows_to_columns(
        map(remove_doc_spans, texts.to_pylist(), spans.to_pylist())
    )
