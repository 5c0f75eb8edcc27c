"""A text quality classifier whose features and rules are all column expressions, so scoring takes a single scan."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.expressions import let
from lotwise.llm.hashing import hash_sample
from lotwise.llm.rule_ensemble import RuleEnsemble
from lotwise.llm.tables import text_or_empty
from lotwise.storage import checkpoint, read_json, write_json


def text_statistics(text: Column) -> Column:
    """Return a struct of language-independent features of the full text. All are finite, even for empty text."""

    def compute_features(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        marks = parts["marks"]
        n_chars, n_words, n_lines = (
            F.greatest(n, F.lit(1))
            for n in (parts["chars"], F.size(words), F.size(lines))
        )
        terminated_lines = F.filter(
            lines,
            lambda line: F.right(F.rtrim(line), F.lit(1)).isin(".", "?", "!", '"'),
        )
        features = {
            "words": F.size(words),
            "chars_per_word": n_chars / n_words,
            "words_per_line": n_words / n_lines,
            "distinct_word_share": parts["vocabulary"] / n_words,
            "vocabulary_growth": F.log1p(parts["vocabulary"]) / F.log1p(n_words),
            "distinct_line_share": F.size(F.array_distinct(lines)) / n_lines,
            "ended_line_share": F.size(terminated_lines) / n_lines,
            "capital_share": F.regexp_count(marks, F.lit(r"\p{Lu}")) / n_chars,
            "digit_share": F.regexp_count(marks, F.lit(r"\p{N}")) / n_chars,
            "stops_per_word": F.regexp_count(marks, F.lit("[.,;:]")) / n_words,
            "symbols_per_word": F.regexp_count(marks, F.lit(r"[^\p{L}\p{M}\p{N}.,;:]"))
            / n_words,
        }
        return F.struct(
            *(value.cast("double").alias(name) for name, value in features.items())
        )

    def parse_text(words: Column) -> Column:
        return F.struct(
            words.alias("words"),
            F.size(F.array_distinct(words)).alias("vocabulary"),
            F.array_remove(F.split(text, "\n"), "").alias("lines"),
            F.regexp_replace(text, r"[\p{Ll}\p{Lo}\s]+", "").alias("marks"),
            F.length(text).alias("chars"),
        )

    return let(
        let(F.regexp_extract_all(text, F.lit(r"\S+"), 0), parse_text), compute_features
    )


@dataclass(frozen=True)
class QualityClassifier:
    rules: RuleEnsemble

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
    ) -> QualityClassifier:
        """Train on the text of at most ``sample_rows`` labelled documents to predict ``labels.quality``.

        Labels that are null, have no ``doc_id`` or match no document are ignored. Rows are deduplicated, and the
        lowest label is used when a document has several. If there are no labels, every score is 0.5.
        """
        valid_labels = (
            labels.select("doc_id", "quality")
            .dropna()
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        valid_labels = checkpoint(
            valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
        )
        sampled_labels = checkpoint(
            hash_sample(valid_labels, "doc_id", sample_rows, valid_labels.count())
        )
        examples = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        features = examples.select(
            "doc_id",
            "quality",
            F.explode(F.array(text_statistics(text_or_empty()))).alias("of"),
        )
        sample = (
            features.groupBy("doc_id", "quality")
            .agg(F.min("of").alias("of"))
            .select("doc_id", "quality", "of.*")
        )
        _, quality, *feature_values = (
            np.array(sorted(sample.collect()), float).reshape(-1, len(sample.columns)).T
        )
        return cls(
            RuleEnsemble.fit(
                dict(zip(sample.columns[2:], feature_values)),
                (quality > 0).astype(float),
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules to a single JSON file, for review or for filtering unlabelled corpora."""
        write_json(spark, path, self.rules.describe())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        return cls(RuleEnsemble.from_description(read_json(spark, path)))

    def score(self) -> Column:
        """Return the probability that ``text`` is high quality. Null is scored as empty, and no text is truncated."""
        return let(text_statistics(text_or_empty()), self.rules.chance)

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows that score at least ``min_score``, preserving duplicates and all columns."""
        return docs.filter(self.score() >= min_score)
