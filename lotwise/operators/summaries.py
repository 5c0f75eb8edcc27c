"""Tree aggregation of a DataFrame into a small array summary, for sums too wide for efficient SQL aggregation."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import ship_package

Summary = TypeVar("Summary")

_TASKS_PER_GROUP = 1024


def tree_aggregate_batches(
    df: DataFrame,
    summarise_batch: Callable[[pa.RecordBatch], Summary],
    combine: Callable[[Summary, Summary], Summary],
    zero_value: Summary,
) -> Summary:
    """Summarise each Arrow batch and combine the results per partition, then per partition group, then on the driver."""

    def reduce_to_batch(summaries: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"summary": [pickle.dumps(reduce(combine, summaries, zero_value))]}
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return reduce_to_batch(map(summarise_batch, filter(len, batches)))

    def aggregate_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from reduce_to_batch(map(pickle.loads, batch["summary"].to_pylist()))

    ship_package(df.sparkSession)
    group_id = F.floor(F.spark_partition_id() / _TASKS_PER_GROUP)
    grouped = (
        df.mapInArrow(aggregate_partition, "summary binary")
        .withColumn("group", group_id)
        .repartition("group")
    )
    partial_results = grouped.mapInArrow(aggregate_group, "summary binary").collect()
    return reduce(
        combine, (pickle.loads(row.summary) for row in partial_results), zero_value
    )
