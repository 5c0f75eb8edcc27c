"""Block-level sampling that mixes data sources according to target weights.

Each source's documents are concatenated in a pseudorandom order and split into blocks with a fixed word count.
Each output shard samples multinomial block counts per source, each source's draws are mapped to its blocks by
a new permutation in every epoch, and the blocks are joined by index. Only sizes and offsets are shuffled until
the text is requested, and no step gathers all of a source's documents or blocks in one place.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import Columns, add_columns, map_groups
from lotwise.llm.hashing import permute, splitmix64
from lotwise.llm.tables import deduplicate_by_row_key, row_key, text_or_empty
from lotwise.operators.joins import skew_join
from lotwise.operators.ranking import add_running_total
from lotwise.storage import checkpoint

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
_WORD_AND_WHITESPACE = re.compile(WORD + r"[\x20\x09-\x0D]*")
# Shards per stripe. Each stripe is sampled by one task and has its own share of every source.
_STRIPE_SHARDS = 32
# Wrapping the source in a struct makes the join key null-safe.
_STREAM_KEY_TYPE = "struct<source: string>"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``row`` key, ``source`` and ``size`` in words. This is the only scan of the text."""
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint")
    return checkpoint(
        docs.select(
            row_key("source").alias("row"),
            F.col("source").cast("string"),
            size.alias("size"),
        )
    )


@dataclass(frozen=True)
class Mix:
    """A sampled mix. ``documents`` holds offsets within each source's stream; ``slots`` lists each shard's blocks."""

    documents: DataFrame
    slots: DataFrame
    block_words: int

    @classmethod
    def draw(
        cls,
        doc_sizes: DataFrame,
        weights: DataFrame,
        volume: float,
        max_epochs: float,
        block_words: int = 1024,
        shard_blocks: int = 256,
        seed: int = 0,
    ) -> Mix:
        """Sample ``volume`` times the total word count according to ``weights``, a table of ``source`` and ``weight``.

        Each source's target is capped at ``max_epochs`` times its size, and the excess is redistributed to the
        others. Each source contributes its target, rounded to whole words; only its tail block and its final draw
        can be partial. The result is deterministic for a given input and seed.

        Null is treated as a regular source, and sources without a positive weight contribute nothing. Null and blank
        texts have size zero, and long texts span multiple blocks. Duplicate rows count as separate documents. Empty
        input produces an empty mix.
        """
        keyed_docs = doc_sizes.withColumn("stream", F.struct("source"))
        sources = keyed_docs.groupBy("stream").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("docs")
        )
        max_weights = weights.groupBy(F.struct("source").alias("stream")).agg(
            F.expr("double(max(weight)) AS weight")
        )
        sources = _allocate_word_targets(
            checkpoint(sources.join(max_weights, "stream", "left")), volume, max_epochs
        )

        hashed = skew_join(keyed_docs, sources, ["stream"]).withColumn(
            "drawn", F.xxhash64("row", F.lit(seed))
        )
        chunk = F.pmod("drawn", F.ceil(F.sqrt("docs")))
        sort_key = F.struct("drawn", "row")
        chunked = checkpoint(hashed.withColumns({"chunk": chunk, "order": sort_key}))
        with_offsets = add_running_total(
            chunked, ["stream"], "chunk", "order", "size", "end"
        )
        documents = with_offsets.selectExpr(
            "row", "stream", "size", "source_size", "target", "end - size AS offset"
        )
        return cls(
            checkpoint(documents),
            checkpoint(_assign_slots(sources, block_words, shard_blocks, seed)),
            block_words,
        )

    def spans(self) -> DataFrame:
        """Map each sampled word range (``start`` to ``end``) to its position ``at`` in a ``slot`` of a ``shard``."""
        block_words = self.block_words
        block_ids = F.expr(
            f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
        )
        doc_blocks = self.documents.filter("size > 0").withColumn(
            "block", F.explode(block_ids)
        )
        spans = doc_blocks.join(self.slots, ["stream", "block"]).selectExpr(
            *self.documents.columns,
            "shard",
            "slot",
            "epoch",
            f"greatest(offset - block * {block_words}, 0) AS at",
            f"greatest(block * {block_words} - offset, 0) AS start",
            f"least(block * {block_words} + words - offset, size) AS end",
        )
        return spans.filter("end > start")

    def usage(self) -> DataFrame:
        """Return the words ``taken`` per document, with ``doc_id``, ``size`` and its source's name, size and target."""
        columns = self.documents.columns
        zero_usage = self.documents.selectExpr("*", "0L AS taken")
        span_usage = (
            self.spans()
            .selectExpr(*columns, "end - start AS taken")
            .union(zero_usage.filter("size > 0"))
        )
        # Duplicate rows differ only by offset, and empty documents share offsets, so they bypass the aggregation.
        totals = (
            span_usage.groupBy(*columns)
            .agg(F.sum("taken").alias("taken"))
            .union(zero_usage.filter("size = 0"))
        )
        return totals.select(
            "row.doc_id", "size", "source_size", "target", "taken", "stream.source"
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the packed blocks: one row per ``shard`` and ``slot``, with its ``source`` and ``words``."""
        by_document = self.spans().groupBy("row", "offset")
        spans = by_document.agg(
            F.expr("collect_list(struct(shard, slot, at, start, end)) AS spans")
        )
        texts = deduplicate_by_row_key(
            docs.select("doc_id", "text", "source"), "source"
        ).join(spans, "row")
        words = F.explode(
            F.array(F.regexp_extract_all("doc.text", F.lit(WORD), 0))
        ).alias("words")
        exploded_spans = texts.select("doc.source", "spans", words).select(
            "source", "words", F.inline("spans")
        )
        parts = exploded_spans.withColumn(
            "part", F.expr("struct(at, slice(words, start + 1, end - start) AS words)")
        )
        packed = F.flatten(F.sort_array(F.collect_list("part"))["words"])
        return parts.groupBy("shard", "slot", "source").agg(packed.alias("words"))

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents with all columns of ``docs``, one row per document and epoch.

        If an epoch samples only part of a document, its text is reduced to the sampled words.
        """
        epoch_ranges = (
            self.spans()
            .groupBy("row", "offset", "size", "epoch")
            .agg(
                F.expr(
                    "IF(sum(end - start) < size, sort_array(collect_list(array(start, end))), NULL) AS ranges"
                )
            )
        )
        sampled_docs = (
            deduplicate_by_row_key(docs, "source")
            .join(epoch_ranges, "row")
            .select("doc", "ranges")
        )
        text_to_slice = F.when(F.col("ranges").isNotNull(), F.col("doc.text"))
        sliced = add_columns(
            sampled_docs,
            [text_to_slice, F.col("ranges")],
            _extract_excerpts,
            "cut string",
        )
        return sliced.select(
            F.col("doc").withField("text", F.coalesce("cut", "doc.text")).alias("doc")
        ).select("doc.*")


def _allocate_word_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate word targets by weight, repeatedly redistributing the excess from capped to uncapped sources."""
    weight = F.when(F.col("weight") > 0, F.col("weight"))
    max_words = max_epochs * F.col("source_size")
    total_target = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    allocation, prev_num_capped = F.lit(0.0), None
    while True:
        is_capped = weight.isNotNull() & (allocation > max_words)
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                F.least(F.coalesce(allocation, F.lit(0.0)), max_words.cast("double")),
            )
        allocation = (total_target - (capped_words or 0)) * weight / uncapped_weight
        prev_num_capped = num_capped


def _assign_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per sampled block: ``shard``, ``slot``, ``stream``, ``epoch``, ``block`` and size in ``words``."""
    quotas = sources.selectExpr(
        "stream", "source_size", "CAST(round(target) AS bigint) AS quota"
    ).filter("quota > 0")
    full_epoch_draws = f"(quota DIV source_size) * ceil(source_size / {block_words})"
    quotas = quotas.withColumn(
        "draws",
        F.expr(f"{full_epoch_draws} + ceil(quota % source_size / {block_words})"),
    )
    stripes = max(
        -(
            -(quotas.agg(F.sum("draws")).first()[0] or 0)
            // (shard_blocks * _STRIPE_SHARDS)
        ),
        1,
    )
    shares = quotas.selectExpr(
        "*", f"xxhash64(stream, {seed}L) AS key", f"least(draws, {stripes}) AS shares"
    )
    assignments = shares.selectExpr(
        "*", "explode(sequence(0, shares - 1)) AS share"
    ).selectExpr(
        "stream",
        "key",
        "source_size",
        "quota",
        f"(share * {stripes} DIV shares + pmod(key, {stripes})) % {stripes} AS stripe",
        "draws * share DIV shares AS first",
        "draws * (share + 1) DIV shares AS past",
    )
    schema = f"shard bigint, slot int, stream {_STREAM_KEY_TYPE}, epoch int, block bigint, words int"
    return map_groups(
        assignments,
        ["stripe"],
        partial(_sample_stripe, stripes, block_words, shard_blocks, seed),
        schema,
    )


def _sample_stripe(
    stripes: int, block_words: int, shard_blocks: int, seed: int, shares: pa.RecordBatch
) -> Columns:
    """Sample blocks for a stripe's shards, weighting sources by remaining draws so each share is met exactly."""
    shares = shares.sort_by("key")
    stripe, key, size, quota, draw_start, draw_end = (
        shares[name].to_numpy()
        for name in ("stripe", "key", "source_size", "quota", "first", "past")
    )
    rng = np.random.default_rng([seed, stripe[0]])
    remaining, shards = draw_end - draw_start, []
    while remaining.any():
        counts = np.zeros_like(remaining)
        capacity = min(shard_blocks, remaining.sum())
        while counts.sum() < capacity:
            sampled = np.minimum(
                rng.multinomial(capacity - counts.sum(), remaining / remaining.sum()),
                remaining,
            )
            counts = counts + sampled
            remaining = remaining - sampled
        shards.append(rng.permutation(np.arange(len(remaining)).repeat(counts)))
    source = np.concatenate(shards)
    draw = np.empty_like(source)
    draw[np.argsort(source, kind="stable")] = np.concatenate(
        [np.arange(*span) for span in zip(draw_start, draw_end)]
    )

    size, full_blocks = size[source], size[source] // block_words
    epoch, position = np.divmod(draw, -(-size // block_words))
    # Keep the partial tail block last in every epoch, so a draw's position determines how many words precede it.
    block = position.copy()
    is_full = position < full_blocks
    permutation_keys = splitmix64(key[source].view(np.uint64) + epoch.astype(np.uint64))
    block[is_full] = permute(
        position[is_full], full_blocks[is_full], permutation_keys[is_full]
    )
    word_counts = np.minimum(
        np.minimum(size, quota[source] - epoch * size) - position * block_words,
        block_words,
    )
    shard, slot = np.divmod(np.arange(len(source)), shard_blocks)
    return (
        shard * stripes + stripe[0],
        slot,
        shares["stream"].take(source),
        epoch,
        block,
        word_counts,
    )


def _extract_excerpts(texts: pa.Array, ranges: pa.Array) -> Columns:
    def extract_excerpt(text: str, spans: list[list[int]]) -> str:
        words = _WORD_AND_WHITESPACE.findall(text)
        return "".join("".join(words[start:end]) for start, end in spans).rstrip(
            " \t\n\v\f\r"
        )

    return [
        [
            spans and extract_excerpt(text, spans)
            for text, spans in zip(texts.to_pylist(), ranges.to_pylist())
        ]
    ]
