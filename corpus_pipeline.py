"""Training data pipeline: quality filtering, boilerplate removal, deduplication, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and processes the
full output of the previous stage. All stages except the last preserve arbitrary input columns. Null text is
treated as empty, nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.frames import ensure_parallelism
from lotwise.llm.jaccard_join import drop_near_duplicates
from lotwise.llm.jobs import MIN_QUALITY_SCORE, build_mix, fit_quality
from lotwise.llm.line_dedup import drop_template_lines
from lotwise.llm.tables import read_corpus
from lotwise.llm.tokenizer import Tokenizer
from lotwise.sources.outputs import JobOutput


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in ``sf_dir``. Duplicates score the same."""
    return fit_quality(spark, sf_dir).keep_good(docs, MIN_QUALITY_SCORE)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines. All rows are retained, even if their text becomes empty."""
    return _recompute_n_chars(drop_template_lines(ensure_parallelism(docs)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate near-duplicates, duplicate rows and empty texts, keeping the lowest document ID per group."""
    return drop_near_duplicates(ensure_parallelism(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by mixture weight, truncated to the sampled words. Texts without words are dropped."""
    return _recompute_n_chars(build_mix(docs).take(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids`` and ``n_tokens``; ``decodes`` flags a lossless round trip."""
    hashed_df = ensure_parallelism(docs).withColumn(
        "text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)
    )
    decoded_df = Tokenizer.load(spark).round_trip(hashed_df)
    checks = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "decodes": F.sha2("decoded", 256) == F.col("text_sha256"),
    }
    return decoded_df.withColumns(checks).drop("decoded")


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes Parquet under ``output``, which the next stage reads."""
    job_output = JobOutput(spark, output)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = job_output.table(f"corpus_{name}", stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
