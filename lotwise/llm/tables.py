"""Corpus table schemas and the row keys that operators use to identify documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.schemas import Schema
from lotwise.sources.tables import table_location

TABLES: dict[str, Schema] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "pages": {"page_id": "bigint", "url": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}

ROW_KEY = "struct<unnamed: boolean, doc_id: bigint, content: bigint>"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, selecting and casting columns to match its declared schema."""
    raw_df = spark.read.parquet(table_location(data_dir, name))
    return raw_df.select(
        [F.col(column).cast(data_type) for column, data_type in TABLES[name].items()]
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key(*extra_columns: str) -> Column:
    """Build a key from ``doc_id`` and a content hash, so texts with null or reused ids remain distinct.

    Keys sort by ``doc_id``, nulls last. Only duplicate rows share a key.
    """
    doc_id = F.col("doc_id").cast("bigint")
    # Match the exact type that tasks return. Otherwise joins would need a cast, causing a second shuffle.
    return F.struct(
        doc_id.isNull(), doc_id, F.xxhash64(text_or_empty(), *extra_columns)
    ).cast(ROW_KEY)


def deduplicate_by_row_key(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one ``doc`` struct of all input columns per ``row`` key. Tasks drop duplicates before the shuffle."""
    keyed = docs.select(
        row_key(*extra_columns).alias("row"), F.struct("*").alias("doc")
    )
    row_number = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    return keyed.withColumn("copy", row_number).filter("copy = 1").drop("copy")
