"""Data profiling for raw string columns: cardinality, missing values and nullity correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.frames import aggregate_to_rows, from_records
from lotwise.functions.numbers import constant_array
from lotwise.functions.text import is_missing, null_if_missing

# A sketch of 2^15 buckets has a standard error of 0.6%.
_SKETCH_BITS = 15


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, missing count and exact count of distinct non-missing values."""
    unpivoted = df.selectExpr(
        *(f"string(`{name}`) AS `{name}`" for name in df.columns)
    ).unpivot([], None, "column_name", "value")
    counts = unpivoted.groupBy(
        "column_name", null_if_missing(F.col("value")).alias("value")
    ).count()
    stats = counts.groupBy("column_name").agg(
        F.sum("count").alias("total_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("missing_rows"),
        F.count("value").alias("distinct_values"),
    )
    type_records = [
        {"column_name": name, "data_type": dtype} for name, dtype in df.dtypes
    ]
    column_types = from_records(
        df.sparkSession, type_records, {"column_name": "string", "data_type": "string"}
    )
    return column_types.join(stats, "column_name", "left").fillna(0)


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each string column's non-missing count and HyperLogLog distinct count estimate in one pass."""
    normalised = df.select(
        *(null_if_missing(F.col(name)).alias(name) for name in columns)
    )
    agg_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("present_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(name, _SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )
        for name in columns
    ]
    return aggregate_to_rows(normalised, agg_exprs)


def count_markers(df: DataFrame, column: str, markers: Sequence[str]) -> DataFrame:
    """Count the rows where ``column`` contains each marker substring."""
    agg_exprs = [
        F.struct(
            F.lit(marker).alias("marker"),
            F.count_if(F.col(column).contains(marker)).alias("listings"),
        )
        for marker in markers
    ]
    return aggregate_to_rows(df, agg_exprs)


def count_presence_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows by ``presence`` mask, which has one character per column: '1' if populated, '0' if missing."""
    presence = F.concat(
        *(F.when(is_missing(F.col(name)), "0").otherwise("1") for name in columns)
    )
    counts = df.groupBy(presence.alias("presence")).agg(F.count("*").alias("listings"))
    return counts.select(
        "presence",
        F.regexp_count("presence", F.lit("1")).alias("present_fields"),
        "listings",
    )


def compute_nullity_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the nullity correlation (phi coefficient) of each pair of partially missing columns from pattern counts."""
    sorted_columns = sorted(columns)
    pairs = [
        {"column_a": a, "at_a": pos_a, "column_b": b, "at_b": pos_b}
        for (pos_a, a), (pos_b, b) in combinations(
            enumerate(sorted_columns, start=1), 2
        )
    ]
    pair_patterns = count_presence_patterns(df, sorted_columns).select(
        "*",
        F.inline(
            constant_array(
                pairs, "struct<column_a string, at_a int, column_b string, at_b int>"
            )
        ),
    )

    def count_matching(pattern: str) -> Column:
        return F.expr(
            f"sum(if(substr(presence, at_a, 1) || substr(presence, at_b, 1) = '{pattern}', listings, 0D))"
        )

    neither, only_b, only_a, both = map(count_matching, ("00", "01", "10", "11"))
    denominator = F.sqrt(
        (both + only_a) * (neither + only_b) * (both + only_b) * (neither + only_a)
    )
    phi = F.try_divide(both * neither - only_a * only_b, denominator)
    correlations = (
        pair_patterns.groupBy("column_a", "column_b")
        .agg(phi.alias("correlation"))
        .dropna()
    )
    return correlations.withColumn(
        "correlation", F.expr("greatest(-1D, least(1D, correlation))")
    )
