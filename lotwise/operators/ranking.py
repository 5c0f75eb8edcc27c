"""Deduplication, row numbering and running totals without shuffling a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.numbers import constant_array
from lotwise.storage import checkpoint, settle

# monotonically_increasing_id stores the row's position in the lower 33 bits and the partition ID in the upper bits.
_POSITION_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Each task shuffles only one row per key."""
    value_columns = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_columns), F.struct(*order_by)).alias("_winner")
    )
    return first_rows.select(*keys, "_winner.*")


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str] = (),
    start: int = 1,
) -> NumberedRows:
    """Add consecutive row numbers, sorted by ``order_by`` if given, and return the rows with their count.

    Rows are range-partitioned and checkpointed so that executor loss can't change the numbering. Each row
    number is the row's position within its partition plus the total size of the preceding partitions.
    """
    source, materialise = (
        (df.orderBy(*order_by), settle) if order_by else (df, checkpoint)
    )
    checkpointed = materialise(
        source.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    partition_sizes = dict(checkpointed.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=start,
        )
    )
    row_number = constant_array(offsets, "bigint")[partition_id] + F.col(
        output_col
    ).bitwiseAND((1 << _POSITION_BITS) - 1)
    return NumberedRows(
        checkpointed.withColumn(output_col, row_number), sum(partition_sizes.values())
    )


def add_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    chunk_col: str,
    order_by: str,
    value_col: str,
    output_col: str,
    **group_sums: Column,
) -> DataFrame:
    """Add the inclusive running total of ``value_col`` per group as ``output_col``, plus group totals for ``group_sums``.

    Groups must be split into consecutive chunks of bounded size, numbered by ``chunk_col``. Windows then run over
    the rows of one chunk and over the totals of a group's chunks, never over a whole group.
    """
    sums = {output_col: F.col(value_col), **group_sums}
    chunk_totals = df.groupBy(*group_by, chunk_col).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    group_window = Window.partitionBy(*group_by)
    chunk_offset = F.sum(output_col).over(group_window.orderBy(chunk_col)) - F.col(
        output_col
    )
    offsets = chunk_totals.withColumns(
        {
            output_col: chunk_offset,
            **{name: F.sum(name).over(group_window) for name in group_sums},
        }
    )
    chunk_window = (
        Window.partitionBy(*group_by, chunk_col)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    chunk_running_total = F.sum(value_col).over(chunk_window)
    return df.join(offsets, [*group_by, chunk_col]).withColumn(
        output_col, F.col(output_col) + chunk_running_total
    )
