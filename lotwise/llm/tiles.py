"""All-pairs comparison of two sets of rows within each group, using tiles of bounded size.

Each ``group`` has a build side and a probe side (``visitor`` is true), and every probe row must be compared with
every build row. A large group is partitioned into a grid: build rows are hashed into ``part`` buckets and probe
rows into ``lane`` buckets, and a tile pairs one bucket from each side. Rows are replicated once per tile rather
than once per comparison.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import Columns, map_groups
from lotwise.operators.joins import skew_join


def assign_tiles(df: DataFrame, id_column: str, row_weight: Column) -> DataFrame:
    """Replicate each row for every ``tile`` it belongs to. Groups with an empty build or probe side are dropped.

    ``df`` needs a ``group`` and a boolean ``visitor`` column. ``row_weight`` is the fraction of a bucket a row fills.
    """
    # Decimal sums are order-independent, so a retried task computes the same grid.
    is_probe = F.col("visitor")
    decimal_weight = row_weight.cast("decimal(18, 9)")
    grid_sizes = df.groupBy("group").agg(
        F.ceil(F.sum(F.when(~is_probe, decimal_weight))).cast("bigint").alias("parts"),
        F.ceil(F.sum(F.when(is_probe, decimal_weight))).cast("bigint").alias("lanes"),
    )
    with_grid_size = skew_join(
        df, grid_sizes.filter("parts > 0 AND lanes > 0"), ["group"]
    )
    num_replicas = F.when(is_probe, F.col("parts")).otherwise(F.col("lanes"))
    replicated = with_grid_size.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    build_bucket = F.when(is_probe, F.col("copy")).otherwise(
        F.pmod(F.xxhash64(id_column), "parts")
    )
    probe_bucket = F.when(is_probe, F.pmod(F.xxhash64(id_column), "lanes")).otherwise(
        F.col("copy")
    )
    return replicated.select(
        *df.columns,
        F.struct("group", build_bucket.alias("part"), probe_bucket.alias("lane")).alias(
            "tile"
        ),
    )


def solve_tiles(
    df: DataFrame,
    tile_func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Call ``tile_func`` with the build rows and probe rows of each tile."""

    def process_tile(tile: pa.RecordBatch) -> Columns:
        return tile_func(
            tile.filter(pc.invert(tile["visitor"])), tile.filter(tile["visitor"])
        )

    return map_groups(df, ["tile"], process_tile, schema)
