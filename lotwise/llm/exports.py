"""Jobs that apply one operator and export the transformed corpus. See ``jobs`` for the reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.frames import ensure_parallelism
from lotwise.llm.jaccard_join import drop_near_duplicates
from lotwise.llm.jobs import MIN_QUALITY_SCORE, build_mix, fit_quality
from lotwise.llm.substring_dedup import remove_duplicate_substrings
from lotwise.llm.tables import read_corpus
from lotwise.llm.tokenizer import Tokenizer


def good_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the documents that pass the quality classifier."""
    return fit_quality(spark, source).keep_good(
        _read_documents(spark, source), MIN_QUALITY_SCORE
    )


def unique_documents(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster."""
    return drop_near_duplicates(_read_documents(spark, source))


def texts_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes, returning the remaining bytes and the removed spans."""
    return remove_duplicate_substrings(_read_documents(spark, source))


def mixed_blocks(spark: SparkSession, source: str) -> DataFrame:
    """Return the weighted source mixture as blocks of words, each assigned a shard and slot."""
    docs = read_corpus(spark, source, "documents")
    return build_mix(docs).blocks(docs)


def encoded_documents(
    spark: SparkSession, source: str, ranks: str | None = None
) -> DataFrame:
    """Tokenize documents, replacing their text with token IDs."""
    return Tokenizer.load(spark, ranks).encode(_read_documents(spark, source))


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return ensure_parallelism(read_corpus(spark, source, "documents"))
