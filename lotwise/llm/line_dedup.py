"""Drop boilerplate lines, including those whose variable fields differ, using a log-template tree.

The tree has a fixed depth, as in Drain (He et al., ICWS 2017): tokens that look like variables are masked, and a
line is routed to a leaf by its token count and leading tokens. The line's tokens with the highest support in that
leaf are kept, and the rest become wildcards. Unlike merging lines incrementally, this is order-independent, runs
in linear time, and lets a large leaf be aggregated across many tasks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lotwise.llm.batches import Columns, rows_to_columns, map_columns, map_rows
from lotwise.llm.expressions import let
from lotwise.llm.tables import ROW_KEY, row_key, text_or_empty
from lotwise.operators.joins import skew_join
from lotwise.storage import checkpoint

WILDCARD = b"<*>"
# A token containing any of these characters is treated as a number, date, address or path.
_VARIABLE_MARKERS = b"0123456789@/"
_LETTER = re.compile(rb"[A-Za-z\x80-\xff]")
_LINES_SCHEMA = f"row {ROW_KEY}, number int, size int, leaf bigint, wording bigint"
_TEMPLATES_SCHEMA = "leaf bigint, wording bigint, template bigint"


@dataclass(frozen=True)
class TemplateTree:
    """Fixed-depth parse tree that maps lines to templates.

    Lines with the same template share their token count, their first ``leading`` tokens and at least a
    ``similarity`` fraction of their words. A leaf with more than ``leaf_bytes`` of distinct lines is counted by
    distributed aggregation, which gives the same result.
    """

    leading: int = 2
    similarity: float = 0.6
    leaf_bytes: int = 256 << 10

    def tokens(self, line: bytes) -> list[bytes]:
        """Tokenize a line and mask its variables, unless no word would remain, as in a row of numbers."""
        tokens = line.split()
        if len(line.translate(None, _VARIABLE_MARKERS)) == len(line):
            return tokens
        masked = [
            (
                token
                if len(token.translate(None, _VARIABLE_MARKERS)) == len(token)
                else WILDCARD
            )
            for token in tokens
        ]
        return masked if any(map(_LETTER.search, masked)) else tokens

    def leaf(self, tokens: Sequence[bytes]) -> bytes:
        return b" ".join([b"%d" % len(tokens), *tokens[: self.leading]])

    def template(self, tokens: Sequence[bytes], support: Sequence[int]) -> bytes:
        """Build a line's template. ``support`` counts the leaf's distinct lines with each token at that position."""
        sorted_support = sorted(
            (count for token, count in zip(tokens, support) if token != WILDCARD),
            reverse=True,
        )
        min_support = min(
            sorted_support[
                : max(
                    math.ceil(self.similarity * len(sorted_support)), self.leading + 1
                )
            ],
            default=0,
        )
        return b" ".join(
            token if count >= min_support else WILDCARD
            for token, count in zip(tokens, support)
        )


def drop_template_lines(
    docs: DataFrame,
    min_docs: int = 5,
    keep_first: bool = True,
    tree: TemplateTree = TemplateTree(),
    count_as: str = "",
) -> DataFrame:
    """Remove lines from ``docs`` whose template occurs in at least ``min_docs`` distinct texts.

    With ``keep_first``, the text with the smallest ``doc_id`` keeps a template's lines, so that no template is lost
    from the corpus. ``count_as`` names a column to add, or replace, with the number of lines dropped.

    All rows and columns are preserved, regardless of column names. Lines are split on line feeds. Blank lines are
    kept, null and empty texts are unchanged, and texts and lines are never truncated. Identical texts and duplicate
    rows count as one text and get the same output. Repetition within one text does not cause a line to be dropped.
    A null ``doc_id`` sorts last.
    """
    keyed_docs = docs.select(row_key().alias("row"), F.struct("*").alias("doc"))
    texts = docs.select(
        row_key().alias("row"), text_or_empty().cast("binary").alias("text")
    )
    lines = checkpoint(map_columns(texts, partial(_route_lines, tree), _LINES_SCHEMA))
    frequent_leaves = lines.groupBy("leaf").count().filter(F.col("count") >= min_docs)
    lines = checkpoint(skew_join(lines, frequent_leaves, ["leaf"], "left_semi"))

    parsed_lines = skew_join(
        lines, _extract_templates(lines, keyed_docs, tree), ["leaf", "wording"]
    )
    template_docs = parsed_lines.groupBy("leaf", "template", "row.content").agg(
        F.min("row").alias("row")
    )
    doc_frequencies = template_docs.groupBy("leaf", "template").agg(
        F.count("*").alias("texts"), F.min("row").alias("first")
    )
    lines_to_drop = skew_join(
        parsed_lines,
        doc_frequencies.filter(F.col("texts") >= min_docs),
        ["leaf", "template"],
    )
    lines_to_drop = (
        lines_to_drop.filter("row.content != first.content")
        if keep_first
        else lines_to_drop
    )

    by_document = lines_to_drop.groupBy("row").agg(
        F.collect_set("number").alias("dropped")
    )
    annotated_docs = keyed_docs.join(by_document, "row", "left")
    text = F.col("doc.text")
    line_numbers = F.col("dropped")
    doc = F.col("doc").withField(
        "text",
        F.when(line_numbers.isNull(), text).otherwise(
            _remove_lines(text, line_numbers)
        ),
    )
    if count_as:
        doc = doc.withField(
            f"`{count_as}`", F.coalesce(F.array_size(line_numbers), F.lit(0))
        )
    return annotated_docs.select(F.inline(F.array(doc)))


def _route_lines(tree: TemplateTree, rows: pa.Array, texts: pa.Array) -> Columns:
    records = [
        (
            doc_idx,
            line_number,
            len(line),
            xxh3_64_intdigest(tree.leaf(tokens)),
            xxh3_64_intdigest(b" ".join(tokens)),
        )
        for doc_idx, text in enumerate(texts.to_pylist())
        for line_number, line in enumerate(text.split(b"\n"))
        if (tokens := tree.tokens(line))
    ]
    doc_indices, *columns = np.array(records, np.uint64).reshape(-1, 5).view(np.int64).T
    return rows.take(doc_indices), *columns


def _extract_templates(
    lines: DataFrame, keyed_docs: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return the template of each distinct masked line (``wording``), fetching only one occurrence of each."""
    distinct_lines = lines.groupBy("leaf", "wording").agg(
        F.min(F.struct("row", "number", "size")).alias("at")
    )
    leaves = distinct_lines.groupBy("leaf").agg(
        (F.sum("at.size") > tree.leaf_bytes).alias("crowded")
    )
    line_refs = checkpoint(skew_join(distinct_lines, leaves, ["leaf"]))
    text_field = [
        name.lower() for name in keyed_docs.schema["doc"].dataType.names
    ].index("text")

    def fetch(refs: DataFrame) -> DataFrame:
        by_document = refs.groupBy("at.row").agg(
            F.expr("collect_list(struct(leaf, wording, at.number)) AS wanted")
        )
        # Selecting whole documents lets this join and the final one reuse the same shuffle of the corpus.
        matched_docs = keyed_docs.join(by_document, "row").select("doc", "wanted")
        return map_columns(
            matched_docs,
            partial(_fetch_lines, text_field),
            "leaf bigint, wording bigint, line binary",
        )

    by_leaf = (
        fetch(line_refs.filter("NOT crowded"))
        .repartition("leaf")
        .sortWithinPartitions("leaf")
    )
    templates = map_rows(
        by_leaf, partial(_extract_small_leaf_templates, tree), _TEMPLATES_SCHEMA
    )
    large_leaf_refs = line_refs.filter("crowded")
    return (
        templates.union(
            _extract_large_leaf_templates(fetch(large_leaf_refs).distinct(), tree)
        )
        if large_leaf_refs.count()
        else templates
    )


def _fetch_lines(text_field: int, docs: pa.StructArray, wanted: pa.Array) -> Columns:
    records = []
    for text, refs in zip(
        docs.field(text_field).cast(pa.binary()).to_pylist(), wanted.to_pylist()
    ):
        lines = text.split(b"\n")
        records += [(ref["leaf"], ref["wording"], lines[ref["number"]]) for ref in refs]
    return rows_to_columns(records)


def _extract_small_leaf_templates(
    tree: TemplateTree, lines: Iterator[tuple]
) -> Iterator[tuple]:
    for leaf, leaf_lines in groupby(lines, key=lambda line: line[0]):
        tokens_by_hash = {
            line_hash: tree.tokens(line) for _, line_hash, line in leaf_lines
        }
        support = Counter(chain.from_iterable(map(enumerate, tokens_by_hash.values())))
        for line_hash, tokens in tokens_by_hash.items():
            yield leaf, line_hash, _hash_template(
                tree.template(
                    tokens, [support[pos_token] for pos_token in enumerate(tokens)]
                )
            )


def _extract_large_leaf_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    def tokenize_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((leaf, line_hash, tree.tokens(line)) for leaf, line_hash, line in rows)

    def build_templates(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (leaf, line_hash, _hash_template(tree.template(tokens, support)))
            for leaf, line_hash, tokens, support in rows
        )

    tokens = map_rows(
        lines, tokenize_lines, "leaf bigint, wording bigint, tokens array<binary>"
    )
    exploded = tokens.select(
        "leaf", "wording", F.posexplode("tokens").alias("place", "token")
    )
    token_support = skew_join(
        exploded,
        exploded.groupBy("leaf", "place", "token").count(),
        ["leaf", "place", "token"],
    )
    ordered_tokens = F.sort_array(
        F.collect_list(F.struct("place", "token", "count"))
    ).alias("cells")
    lines_with_support = (
        token_support.groupBy("leaf", "wording")
        .agg(ordered_tokens)
        .select("leaf", "wording", "cells.token", "cells.count")
    )
    return map_rows(lines_with_support, build_templates, _TEMPLATES_SCHEMA)


def _hash_template(template: bytes) -> int:
    return xxh3_64_intdigest(template) - (1 << 63)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
