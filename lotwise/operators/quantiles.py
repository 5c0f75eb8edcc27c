"""Exact quantiles and outlier fences.

Spark's ``percentile`` collects every distinct value of a group in one task. To avoid that, this module computes
value counts, range-partitions them, and derives ranks from running totals within and across partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.operators.ranking import add_running_total
from lotwise.storage import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's fences lie 1.5 interquartile ranges outside the quartiles; both bounds are inclusive.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Quartiles:
    """A five-number summary and its row count, ``rows``. All five statistics are None for empty input."""

    rows: int = 0
    minimum: float | None = None
    q1: float | None = None
    median: float | None = None
    q3: float | None = None
    maximum: float | None = None

    @property
    def lower_fence(self) -> Column:
        return F.lit(
            self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1) if self.rows else None
        ).cast("double")

    @property
    def upper_fence(self) -> Column:
        return F.lit(
            self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1) if self.rows else None
        ).cast("double")

    def within_fences(self, value: Column) -> Column:
        return value.between(
            self.lower_fence - FENCE_TOLERANCE, self.upper_fence + FENCE_TOLERANCE
        )


def value_counts(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct non-null ``value`` of a column and its count (``rows``) per group."""
    non_null = df.filter(F.col(column).isNotNull())
    return non_null.groupBy(*group_by, F.col(column).alias("value")).agg(
        F.count("*").alias("rows")
    )


def add_cumulative_counts(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add the cumulative row count ``up_to`` and the group totals ``all_rows`` and ``all_values`` to value counts."""
    ranges = checkpoint(
        counts.repartitionByRange(*group_by, "value").withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    return add_running_total(
        ranges,
        group_by,
        "range_no",
        "value",
        "rows",
        "up_to",
        all_rows=F.col("rows"),
        all_values=F.lit(1),
    )


def quantile(probability: float) -> Column:
    """Build an aggregate expression for a linearly interpolated quantile over ``add_cumulative_counts`` output."""
    position = (F.col("all_rows") - 1) * probability
    lower = F.min(F.when(F.col("up_to") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("up_to") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def group_quantiles(
    counts: DataFrame, group_by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each group's row count (``rows``), ``mean`` and named quantiles from value counts."""
    groups = add_cumulative_counts(counts, group_by).groupBy(*group_by)
    return groups.agg(
        F.sum("rows").alias("rows"),
        (F.sum(F.col("value") * F.col("rows")) / F.sum("rows")).alias("mean"),
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def exact_quartiles(counts: DataFrame) -> Quartiles:
    """Compute the exact five-number summary from ungrouped value counts."""
    probabilities = {"minimum": 0.0, **QUARTILES, "maximum": 1.0}
    summary = group_quantiles(
        counts.withColumn("whole", F.lit(0)), ["whole"], probabilities
    )
    summary_rows = summary.select("rows", *probabilities).collect()
    return Quartiles(*summary_rows[0]) if summary_rows else Quartiles()


def approximate_quartiles(
    df: DataFrame, column: str, accuracy: int = 10_000
) -> Quartiles:
    """Estimate quartiles in a single pass, with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(column, list(QUARTILES.values()), accuracy)
    count, minimum, maximum, quartiles = df.agg(
        F.count(column), F.min(column), F.max(column), estimates
    ).first()
    return Quartiles(count, minimum, *quartiles, maximum) if count else Quartiles()
