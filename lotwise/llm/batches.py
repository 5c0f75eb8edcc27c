"""Helpers for applying Python functions to size-limited Arrow batches.

Each batch is buffered off-heap several times, in both the JVM and the Python worker, and long texts reach Spark's
64 MB default. A smaller limit is therefore applied unless the session sets its own. This does not affect results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from lotwise.session import limit_arrow_batch_size, ship_package

_SLICE_BYTES = 2 << 20
_OUTPUT_ROWS = 4096

Columns = Sequence[Sequence]


def map_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to batches of a few megabytes. It takes Arrow columns and returns the output columns."""
    spark_schema, arrow_schema = _prepare_schemas(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            yield _to_batch(func(*batch.columns), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream the rows of each partition through ``func`` as tuples. Output rows must be small."""
    spark_schema, arrow_schema = _prepare_schemas(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = func(
            row
            for batch in _slice_batches(batches)
            for row in zip(*(col.to_pylist() for col in batch.columns))
        )
        while chunk := list(islice(output_rows, _OUTPUT_ROWS)):
            yield _to_batch(rows_to_columns(chunk), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller is responsible for bounding group size."""
    spark_schema, arrow_schema = _prepare_schemas(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_batch(func(group.combine_chunks().to_batches()[0]), arrow_schema)]
        )

    return df.groupBy(*group_cols).applyInArrow(process_group, spark_schema)


def add_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Columns],
    schema: str,
    drop: Iterable[str] = (),
) -> DataFrame:
    """Append the columns that ``func`` computes from ``input_cols``, replacing any with the same name."""
    added_schema = StructType.fromDDL(schema)
    excluded_names = {name.lower() for name in (*added_schema.names, *drop)}
    keep_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in excluded_names
    ]
    fields = [df.schema[i] for i in keep_indices] + added_schema.fields
    # Rename columns by position to avoid collisions with the caller's column names.
    wide_df = df.select("*", *input_cols)
    renamed_df = wide_df.toDF(*(f"c{i}" for i in range(len(wide_df.columns))))
    input_df = renamed_df.select(
        [
            f"c{i}"
            for i in [*keep_indices, *range(len(df.columns), len(wide_df.columns))]
        ]
    )
    output_schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
    )
    mapped_df = map_columns(
        input_df,
        lambda *cols: [*cols[: len(keep_indices)], *func(*cols[len(keep_indices) :])],
        output_schema,
    )
    return mapped_df.toDF(*(field.name for field in fields))


def rows_to_columns(rows: Iterable[tuple]) -> Columns:
    return list(zip(*rows))


def list_column(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def _prepare_schemas(
    df: DataFrame, schema: str | StructType
) -> tuple[StructType, pa.Schema]:
    spark = df.sparkSession
    ship_package(spark)
    limit_arrow_batch_size(spark)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _SLICE_BYTES // max(batch.nbytes, 1))
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, len(batch), rows_per_slice)
        )


def _to_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        list(columns) or [[] for _ in arrow_schema], schema=arrow_schema
    )
