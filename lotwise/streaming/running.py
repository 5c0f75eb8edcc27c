"""Run a streaming query with an available-now or processing-time trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lotwise.session import ship_package
from lotwise.sources.outputs import JobOutput


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_output: JobOutput,
    name: str,
    trigger_interval: str | None,
) -> None:
    """Process the available input and stop, or run indefinitely given a ``trigger_interval`` such as '1 minute'.

    The checkpoint is stored in the job's output directory, so a restart with the same directory resumes from
    it. A restart may replay the last micro-batch, so ``process_batch`` must be idempotent.
    """
    # Ship the package up front: files added inside a micro-batch only reach tasks in the stream's own session.
    ship_package(job_output.spark)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", job_output.path(f"progress/{name}")
    )
    writer.trigger(**trigger).start().awaitTermination()
