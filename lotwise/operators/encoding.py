"""Categorical feature encoders. Fitted mappings are stored as DataFrames to support any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.numbers import stable_sum
from lotwise.operators.joins import fits_broadcast, lookup_join
from lotwise.operators.ranking import add_row_numbers
from lotwise.storage import checkpoint, read_json, write_json, write_table

UNSEEN_CODE = -1

# A category's mean gets weight 0.5 at 20 rows; every 10 rows more or fewer shift the sigmoid input by one.
SMOOTHING_MIDPOINT_ROWS = 20
SMOOTHING = 10


@dataclass(frozen=True)
class _Encoder:
    """Base encoder whose lookup table has one row per ``feature`` and ``feature_value``, with a ``listings`` count."""

    table: DataFrame

    @cached_property
    def _small(self) -> bool:
        return fits_broadcast(self.table)

    def _replace(
        self, df: DataFrame, feature: str, encoding_col: str, default: Column
    ) -> DataFrame:
        mapping = self.table.filter(F.col("feature") == feature).select(
            F.col("feature_value").alias(feature),
            F.col(encoding_col).alias("_number"),
            "listings",
        )
        # Even if the full table is too large to broadcast, a single feature's mapping may still fit.
        joined = lookup_join(
            df, mapping, feature, small=self._small or None, counts="listings"
        )
        return joined.withColumn(feature, F.coalesce("_number", default)).select(
            *df.columns
        )


@dataclass(frozen=True)
class OrdinalEncoder(_Encoder):
    """Encodes each feature's categories as zero-based integers in code-point order."""

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> OrdinalEncoder:
        unpivoted = df.unpivot([], list(features), "feature", "feature_value")
        value_counts = unpivoted.groupBy("feature", "feature_value").agg(
            F.count("*").alias("listings")
        )
        numbered = add_row_numbers(
            value_counts.dropna(), "position", ["feature", "feature_value"]
        ).rows
        feature_ranges = numbered.groupBy("feature").agg(
            F.min("position").alias("start"), F.count("*").alias("book_size")
        )
        return cls(
            numbered.join(F.broadcast(feature_ranges), "feature").selectExpr(
                "feature",
                "feature_value",
                "int(position - start) AS code",
                "int(book_size) AS book_size",
                "listings",
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OrdinalEncoder:
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> OrdinalEncoder:
        return OrdinalEncoder(write_table(self.table, path))

    def transform(
        self, df: DataFrame, features: Sequence[str], strict: bool = False
    ) -> DataFrame:
        """Replace categories with their codes. Null and unseen values map to -1, or fail the job if ``strict``."""
        for feature in features:
            unseen_error = F.raise_error(
                F.concat_ws(" ", F.lit(f"no code for {feature}"), feature)
            )
            df = self._replace(
                df, feature, "code", unseen_error if strict else F.lit(UNSEEN_CODE)
            )
        return df


@dataclass(frozen=True)
class TargetEncoder(_Encoder):
    """Encodes each category as its target mean, shrinking rarer categories more strongly towards the global mean."""

    prior: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        midpoint_rows: float = SMOOTHING_MIDPOINT_ROWS,
        smoothing: float = SMOOTHING,
    ) -> TargetEncoder:
        groups = df.unpivot(
            [target], list(features), "feature", "feature_value"
        ).groupBy("feature", "feature_value")
        sums = checkpoint(
            groups.agg(
                F.count("*").alias("listings"), stable_sum(F.col(target)).alias("total")
            )
        )
        prior_df = sums.filter(F.col("feature") == features[0]).agg(
            stable_sum(F.col("total")) / F.sum("listings")
        )
        prior = prior_df.first()[0]
        category_mean = F.col("total") / F.col("listings")
        global_mean = F.lit(prior).cast("double")
        weight = 1 / (1 + F.exp((midpoint_rows - F.col("listings")) / smoothing))
        table = sums.select(
            "feature",
            "feature_value",
            "listings",
            category_mean.alias("target_mean"),
            global_mean.alias("prior"),
            (global_mean + weight * (category_mean - global_mean)).alias("encoding"),
        )
        return cls(table, prior)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TargetEncoder:
        return cls(
            spark.read.parquet(f"{path}/encodings"),
            read_json(spark, f"{path}/prior.json"),
        )

    def save(self, path: str) -> TargetEncoder:
        write_json(self.table.sparkSession, f"{path}/prior.json", self.prior)
        return replace(self, table=write_table(self.table, f"{path}/encodings"))

    def transform(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Replace categories with their encodings. Null and unseen values fall back to the prior."""
        for feature in features:
            df = self._replace(
                df, feature, "encoding", F.lit(self.prior).cast("double")
            )
        return df
