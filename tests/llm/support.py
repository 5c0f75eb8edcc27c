"""Helpers for building small test corpora and checking results. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "row",
    "doc",
    "count",
    "group",
    "root",
    "size",
    "score",
    "id",
    "vector",
    "cell",
    "digest",
    "data",
    "host",
    "rule",
    "leaf",
    "dropped",
    "ranges",
    "cut",
    "copy",
    "stream",
    "c0",
    "of",
    "quality",
    "_digest",
    "a.b",
)


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def perturb_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


def make_df(spark, rows, schema: str = "doc_id bigint, text string") -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def keeps_clashing_columns(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CLASHING_COLUMNS
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_after_executor_loss(df: DataFrame) -> list:
    """Collect ``df`` before and after a simulated executor loss, assert that the rows match, and return them.

    The simulation discards all shuffle outputs and cached blocks.
    """
    rows_before = df.collect()
    sc = df.sparkSession.sparkContext
    for cached_rdd in sc._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows_after = df.collect()
    assert sorted(map(repr, rows_after)) == sorted(map(repr, rows_before))
    return rows_after
