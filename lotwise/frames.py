"""Helpers for creating, reshaping and repartitioning DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.schemas import Schema, to_ddl


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame without using a Python worker, matching record fields to ``schema`` by name."""
    parsed = F.from_json(
        F.lit(json.dumps(list(records))),
        f"array<struct<{to_ddl(schema)}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Aggregate in a single pass and return one row per struct of aggregates, even for empty input."""
    return df.agg(F.array(*agg_structs).alias("figures")).select(F.inline("figures"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work. Skip the shuffle if there are enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
