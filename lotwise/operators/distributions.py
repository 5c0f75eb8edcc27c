"""Summary statistics for box plots, histograms and density curves."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.frames import aggregate_to_rows, from_records
from lotwise.functions.text import fill_null
from lotwise.operators.quantiles import Quartiles

# Prevents rounding error from putting a value on a bin's lower edge into the previous bin.
_EDGE_TOLERANCE = 1e-9

# KDE groups values into bins 1/64 of a bandwidth wide and truncates the kernel at nine bandwidths.
_BINS_PER_BANDWIDTH = 64
_KERNEL_CUTOFF = 9.0


class ColumnStats(NamedTuple):
    rows: int
    minimum: float
    maximum: float
    deviation: float | None


def compute_box_plot_stats(value_counts: DataFrame, quartiles: Quartiles) -> DataFrame:
    """Compute a single row of box plot statistics from value counts."""
    is_inlier = quartiles.within_fences(F.col("value"))
    summary_fields = ("minimum", "q1", "median", "q3", "maximum")
    return value_counts.agg(
        F.lit(quartiles.rows).cast("bigint").alias("listings"),
        *(
            F.lit(getattr(quartiles, name)).cast("double").alias(name)
            for name in summary_fields
        ),
        quartiles.lower_fence.alias("lower_fence"),
        quartiles.upper_fence.alias("upper_fence"),
        F.min(F.when(is_inlier, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(is_inlier, F.col("value"))).alias("upper_whisker"),
        fill_null(F.sum(F.when(~is_inlier, F.col("rows"))), 0).alias("outliers"),
    )


def auto_bin_count(quartiles: Quartiles) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts."""
    if not quartiles.rows:
        return 1
    num_bins = math.log2(quartiles.rows) + 1
    if quartiles.q3 > quartiles.q1:
        value_range = quartiles.maximum - quartiles.minimum
        num_bins = max(
            num_bins,
            value_range
            * quartiles.rows ** (1 / 3)
            / (2 * (quartiles.q3 - quartiles.q1)),
        )
    return math.ceil(min(num_bins, 2**63 - 1))


def compute_sparse_histograms(
    value_counts: DataFrame, quartiles: Quartiles, binnings: Mapping[str, int]
) -> DataFrame:
    """Compute an equal-width histogram for each named bin count in ``binnings``, omitting empty bins."""
    low = quartiles.minimum or 0.0
    high = quartiles.maximum or 0.0
    bin_specs = [
        _bin_spec(name, low, high, num_bins) for name, num_bins in binnings.items()
    ]
    binned = value_counts.select(
        "value", "rows", F.inline(F.array(*bin_specs))
    ).withColumn("bin_no", _bin_index())
    return _count_bins(binned).withColumnRenamed("label", "binning")


def compute_dense_histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Compute an equal-width histogram per column (named in ``label``), including empty bins."""
    column_stats = _collect_column_stats(df, columns)
    bin_specs = [
        _bin_spec(name, stats.minimum or 0.0, stats.maximum or 0.0, num_bins)
        for name, stats in column_stats.items()
    ]
    specs_with_values = [
        spec.withField("value", F.col(name)) for name, spec in zip(columns, bin_specs)
    ]
    binned = df.select(F.inline(F.array(*specs_with_values))).withColumns(
        {"bin_no": _bin_index(), "rows": F.lit(1)}
    )
    nonempty_columns = [name for name, stats in column_stats.items() if stats.rows]
    zero_count_bins = (
        df.sparkSession.range(1, numPartitions=1)
        .select(F.inline(F.array(*bin_specs)))
        .filter(F.col("label").isin(nonempty_columns))
        .select(
            "*",
            F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin_no"),
            F.lit(0).alias("rows"),
        )
    )
    return _count_bins(binned.drop("value").unionByName(zero_count_bins))


def compute_kde_curves(
    df: DataFrame, columns: Sequence[str], num_points: int
) -> DataFrame:
    """Compute a Gaussian KDE per column (named in ``label``) on an evenly spaced grid, using Scott's bandwidth.

    Values are first aggregated into narrow bins. Each bin contributes only to grid points within the kernel cutoff.
    """
    records = [
        {
            "label": name,
            "rows": stats.rows,
            "low": stats.minimum,
            "step": (stats.maximum - stats.minimum) / (num_points - 1),
            "bandwidth": stats.deviation * stats.rows ** (-1 / 5),
        }
        for name, stats in _collect_column_stats(df, columns).items()
        if stats.rows and stats.maximum > stats.minimum
    ]
    schema = {
        "label": "string",
        "rows": "bigint",
        "low": "double",
        "step": "double",
        "bandwidth": "double",
    }
    kde_params = from_records(df.sparkSession, records, schema)
    low = F.col("low")
    step = F.col("step")
    bandwidth = F.col("bandwidth")

    values = df.unpivot([], list(columns), "label", "value").join(
        F.broadcast(kde_params), "label"
    )
    binned = values.groupBy(
        *schema, F.floor((F.col("value") - low) / bandwidth * _BINS_PER_BANDWIDTH)
    ).agg(F.avg("value").alias("centre"), F.count("*").alias("weight"))

    def get_grid_position(num_bandwidths: float) -> Column:
        return (F.col("centre") + bandwidth * num_bandwidths - low) / step

    nearby_points = F.sequence(
        F.greatest(F.floor(get_grid_position(-_KERNEL_CUTOFF)), F.lit(0)),
        F.least(F.ceil(get_grid_position(_KERNEL_CUTOFF)), F.lit(num_points - 1)),
    )
    contributions = binned.select(
        *schema, "centre", "weight", F.explode(nearby_points).alias("point_no")
    )
    zero_weight_grid = kde_params.select(
        *schema, low, F.lit(0), F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    x = low + F.col("point_no") * step
    kernel = F.exp(F.pow((x - F.col("centre")) / bandwidth, 2) / -2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        contributions.union(zero_weight_grid)
        .groupBy("label", F.col("point_no").cast("int").alias("point_no"), x.alias("x"))
        .agg(F.sum(kernel * F.col("weight") / F.col("rows")).alias("density"))
    )


def compute_skewness_kurtosis(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute population skewness and excess kurtosis per column (named in ``label``); null for constant columns."""

    def build_stats_struct(name: str) -> Column:
        has_variance = F.min(name) < F.max(name)
        return F.struct(
            F.lit(name).alias("label"),
            F.count(name).alias("listings"),
            F.when(has_variance, F.skewness(name)).alias("skewness"),
            F.when(has_variance, F.kurtosis(name)).alias("excess_kurtosis"),
        )

    return aggregate_to_rows(df, map(build_stats_struct, columns))


def _collect_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    stats_row = df.agg(
        *(
            F.struct(F.count(name), F.min(name), F.max(name), F.stddev(name))
            for name in columns
        )
    ).first()
    return {name: ColumnStats(*stats) for name, stats in zip(columns, stats_row)}


def _bin_spec(label: str, low: float, high: float, num_bins: int) -> Column:
    num_bins = num_bins if high > low else 1
    return F.struct(
        F.lit(label).alias("label"),
        F.lit(num_bins).cast("bigint").alias("bins"),
        F.lit(low).alias("low"),
        F.lit((high - low) / num_bins).alias("width"),
    )


def _bin_index() -> Column:
    index = F.floor(
        F.try_divide(F.col("value") - F.col("low"), "width") + _EDGE_TOLERANCE
    )
    return F.least(index, F.col("bins") - 1)


def _count_bins(binned: DataFrame) -> DataFrame:
    bin_counts = binned.groupBy("label", "bins", "low", "width", "bin_no").agg(
        F.sum("rows").alias("listings")
    )
    edge = F.col("low") + F.col("bin_no") * F.col("width")
    return bin_counts.select(
        "label",
        "bin_no",
        "bins",
        edge.alias("lower_edge"),
        (edge + F.col("width")).alias("upper_edge"),
        "listings",
    )
