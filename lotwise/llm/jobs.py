"""Jobs that run each corpus operator with production settings on its full table in a ``source`` directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.frames import ensure_parallelism
from lotwise.llm.jaccard_join import jaccard_classes
from lotwise.llm.line_dedup import drop_template_lines
from lotwise.llm.mixing import Mix, compute_document_sizes
from lotwise.llm.multi_index import nearest_neighbours
from lotwise.llm.quality import QualityClassifier
from lotwise.llm.substring_dedup import remove_duplicate_substrings
from lotwise.llm.tables import read_corpus
from lotwise.llm.token_counts import count_tokens
from lotwise.llm.tokenizer import Tokenizer
from lotwise.llm.url_filter import Rule, classify_urls
from lotwise.llm.voronoi_join import top_inner_products
from lotwise.operators.ranking import add_row_numbers

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
MIN_QUALITY_SCORE = 0.3
# Weights are assigned to sources round-robin. The mix has 1.5x the input word count and at most two epochs per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MIX_EPOCHS = 2
QUERY_INTERVAL = 50


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard threshold 0.8 on five-word shingles."""
    return jaccard_classes(_read_documents(spark, source))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much of each document is covered by duplicate 400-byte substrings, and hash the remainder."""
    return remove_duplicate_substrings(_read_documents(spark, source)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the rules or the character models trained from them."""
    return classify_urls(read_corpus(spark, source, "pages"), URL_RULES)


def token_round_trip(
    spark: SparkSession, source: str, ranks: str | None = None
) -> DataFrame:
    """Encode and decode each text, and return digests of the token ids and the decoded bytes."""
    return (
        Tokenizer.load(spark, ranks)
        .round_trip(_read_documents(spark, source))
        .selectExpr(
            "doc_id",
            "CAST(size(token_ids) AS bigint) AS n_tokens",
            "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
            "sha2(decoded, 256) AS decoded_sha256",
        )
    )


def token_trees(
    spark: SparkSession, source: str, ranks: str | None = None
) -> DataFrame:
    """Return each document's token count, with the tree used to keep the count exact after edits."""
    return count_tokens(_read_documents(spark, source), Tokenizer.load(spark, ranks))


def approximate_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Use the multi-index to find five approximate nearest neighbours by cosine for every fiftieth embedding."""
    return nearest_neighbours(
        read_corpus(spark, source, "embeddings"), F.col("vec_id") % QUERY_INTERVAL == 0
    )


def exact_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the top five neighbours by integer inner product for every fiftieth embedding."""
    return top_inner_products(
        read_corpus(spark, source, "embeddings"), F.col("vec_id") % QUERY_INTERVAL == 0
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the labels of the 20% holdout set."""
    score = fit_quality(spark, source).score().alias("score")
    scored = _read_documents(spark, source).select(
        "doc_id", _is_holdout().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def mixed_sources(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted mix."""
    return build_mix(read_corpus(spark, source, "documents")).usage()


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate lines whose template occurs in at least five distinct texts, and count the dropped lines."""
    return drop_template_lines(_read_documents(spark, source), count_as="n_dropped")


def fit_quality(spark: SparkSession, source: str) -> QualityClassifier:
    """Fit the quality classifier on the labels outside the holdout set."""
    labels = read_corpus(spark, source, "labels").filter(~_is_holdout())
    return QualityClassifier.fit(read_corpus(spark, source, "documents"), labels)


def build_mix(docs: DataFrame) -> Mix:
    """Build the production mix. Weights are assigned to sources in code point order, nulls last."""
    doc_sizes = compute_document_sizes(docs)
    sources = add_row_numbers(
        doc_sizes.select("source").distinct(),
        "turn",
        [F.asc_nulls_last("source")],
        start=0,
    ).rows
    weight = F.lit(list(SOURCE_WEIGHTS))[
        (F.col("turn") % len(SOURCE_WEIGHTS)).cast("int")
    ]
    return Mix.draw(
        doc_sizes,
        sources.select("source", weight.alias("weight")),
        MIX_VOLUME,
        MIX_EPOCHS,
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return ensure_parallelism(
        read_corpus(spark, source, "documents").select("doc_id", "text")
    )


def _is_holdout() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
