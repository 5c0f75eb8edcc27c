"""TF-IDF vectors of titles, stored in long format to support a vocabulary of any size.

``titles`` has a unique ``id`` and a ``name`` column. ``vectors`` has ``id``, ``term`` and ``weight`` columns.
A title with no in-vocabulary terms gets one row with a null term and weight 0, so that no title is dropped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwise.frames import from_records
from lotwise.functions.numbers import stable_sum
from lotwise.functions.text import fill_null, tokens, trigrams
from lotwise.operators.joins import fits_broadcast, lookup_join
from lotwise.operators.title_matrix import TitleBlock, TitleMatrix
from lotwise.storage import TempCheckpoints, checkpoint, write_table

_MIN_TITLES_PER_TASK = 5_000
_MAX_TITLES_PER_TASK = 100_000

# Spark ML needs vectors of bounded width: the highest-weighted terms get dedicated slots, the rest use feature hashing.
_DEDICATED_SLOTS = 1024
_HASHED_SLOTS = 1024


@dataclass(frozen=True)
class Vocabulary:
    """A table of every ``term`` with its ``doc_count`` and smoothed ``idf``."""

    table: DataFrame

    @classmethod
    def fit(cls, titles: DataFrame, stop_words: DataFrame) -> Vocabulary:
        words = titles.select(
            F.explode(F.array_distinct(tokens(F.col("name")))).alias("term")
        )
        doc_counts = words.groupBy("term").agg(F.count("*").alias("doc_count"))
        terms = doc_counts.join(
            stop_words.select(F.col("word").alias("term")), "term", "left_anti"
        )
        return cls(
            checkpoint(
                terms.withColumn(
                    "idf", F.log((1 + titles.count()) / (1 + F.col("doc_count"))) + 1
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Vocabulary:
        return cls(spark.read.parquet(location))

    def save(self, location: str) -> Vocabulary:
        return Vocabulary(write_table(self.table, location))

    def transform(self, titles: DataFrame) -> DataFrame:
        """Return L2-normalised TF-IDF vectors with each term's ``occurrences``. Out-of-vocabulary words are ignored."""
        words = titles.select(
            "id", F.explode_outer(tokens(F.col("name"))).alias("term")
        )
        idf_lookup = self.table.select("term", "idf", "doc_count")
        with_idf = lookup_join(
            words, idf_lookup, "term", small=self._small, counts="doc_count"
        ).repartition(_tasks(titles), "id")
        known_term = F.when(F.col("idf").isNotNull(), F.col("term")).alias("term")
        term_counts = with_idf.groupBy("id", known_term, "idf").agg(
            F.count("*").cast("int").alias("occurrences")
        )
        tfidf = F.col("occurrences") * F.col("idf")
        ordered_window = Window.partitionBy("id").orderBy("term")
        title_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        weight = fill_null(tfidf / F.sqrt(F.sum(tfidf * tfidf).over(title_window)), 0.0)
        return term_counts.select("id", "term", "occurrences", weight.alias("weight"))

    def matrix(self, titles: DataFrame, scratch: TempCheckpoints) -> TitleMatrix:
        """Return the ``transform`` vectors as a block matrix, shuffling whole titles without exploding their tokens."""
        by_id = (
            titles.select("id", "name").repartition(_tasks(titles), "id").groupBy("id")
        )
        words = by_id.agg(F.flatten(F.collect_list(tokens(F.col("name")))))
        return TitleMatrix.of_words(words, self.table.select("term", "idf"), scratch)

    @cached_property
    def _small(self) -> bool:
        return fits_broadcast(self.table)


def select_titles(rows: DataFrame, id_column: str) -> DataFrame:
    return rows.select(F.col(id_column).alias("id"), "name")


def sum_term_weights(vectors: DataFrame) -> DataFrame:
    """Compute the sum of weights (``total``) and the sum of squared weights (``mass``) for each ``term``."""
    weight = F.col("weight")
    by_term = vectors.dropna().groupBy("term")
    return by_term.agg(
        stable_sum(weight).alias("total"), stable_sum(weight * weight).alias("mass")
    )


def select_top_terms(totals: DataFrame, num_terms: int) -> DataFrame:
    """Return the top ``num_terms`` terms by ``mass``, with a zero-based ``slot`` index and a broadcast hint."""
    top_terms = totals.orderBy(F.desc("mass"), "term").limit(num_terms).collect()
    slots = [{"term": row.term, "slot": slot} for slot, row in enumerate(top_terms)]
    return F.broadcast(
        from_records(totals.sparkSession, slots, {"term": "string", "slot": "int"})
    )


def to_fixed_width_vectors(matrix: TitleMatrix) -> DataFrame:
    """Return a fixed-width sparse Spark ML ``features`` vector and a ``has_terms`` flag for each ``id``."""
    width = _DEDICATED_SLOTS + _HASHED_SLOTS
    totals = checkpoint(sum_term_weights(matrix.entries()))
    slot = F.coalesce("slot", _DEDICATED_SLOTS + F.pmod(F.hash("term"), _HASHED_SLOTS))
    slots = totals.join(
        select_top_terms(totals, _DEDICATED_SLOTS), "term", "left"
    ).select("term", F.array(slot))

    def sum_by_slot(block: TitleBlock, term_slots: np.ndarray) -> dict:
        flat_indices, inverse = np.unique(
            block.owners() * width + term_slots[block.columns, 0].astype(int),
            return_inverse=True,
        )
        offsets = flat_indices.searchsorted(np.arange(len(block.ids) + 1) * width)
        return {
            "indices": pa.ListArray.from_arrays(
                offsets, (flat_indices % width).astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                offsets, np.bincount(inverse, np.rint(block.weights * 1e6)) / 1e6
            ),
        }

    slot_weights = matrix.title_rows(
        matrix.beside((slots, 1)),
        sum_by_slot,
        "indices array<int>, values array<double>",
    )
    sparse = F.struct(
        F.lit(0).alias("type"), F.lit(width).alias("size"), "indices", "values"
    )
    # A JSON round trip is the only way to build a sparse ML vector from columns without leaving the JVM.
    features = F.from_json(
        F.to_json(F.struct(sparse.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )
    return slot_weights.select(
        "id",
        features["vector"].alias("features"),
        F.expr("size(indices) > 0 AS has_terms"),
    )


def count_frequent_trigrams(
    df: DataFrame, column: str, vocabulary_size: int
) -> DataFrame:
    """Count occurrences of the column's most frequent word trigrams for each ``listing_id``."""
    words = df.select("listing_id", tokens(F.col(column)).alias("words"))
    listing_trigrams = words.select(
        "listing_id", F.explode(trigrams(F.col("words"))).alias("trigram")
    )
    totals = listing_trigrams.groupBy("trigram").agg(
        F.count("*").alias("total_occurrences")
    )
    vocabulary = totals.orderBy(F.desc("total_occurrences"), "trigram").limit(
        vocabulary_size
    )
    return (
        listing_trigrams.join(F.broadcast(vocabulary), "trigram")
        .groupBy("listing_id", "trigram")
        .agg(
            F.count("*").cast("int").alias("occurrences"),
            F.max("total_occurrences").alias("total_occurrences"),
        )
    )


def _tasks(titles: DataFrame) -> int:
    """Choose a partition count that uses the available cores and limits the tokens each task counts and sorts."""
    num_titles = titles.count()
    num_cores = titles.sparkSession.sparkContext.defaultParallelism
    return max(
        2,
        min(num_titles // _MIN_TITLES_PER_TASK, num_cores),
        math.ceil(num_titles / _MAX_TITLES_PER_TASK),
    )
