"""Streaming ingestion of CSV lot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.schemas import RAW_LISTING_SCHEMA
from lotwise.sources.csv_files import CsvFiles, watch_folder
from lotwise.sources.lots import parse_lot_records
from lotwise.sources.outputs import JobOutput
from lotwise.sources.tables import table_location
from lotwise.storage import checkpoint, write_table
from lotwise.streaming.running import run_stream

LOADED_RECORD_SCHEMA = {"file_path": "string", **RAW_LISTING_SCHEMA}


def stream_listing_lots(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = 10_000,
    every: str | None = None,
) -> DataFrame:
    """Append valid records from each new file in ``lots/`` to one table and rejected records to another.

    Records have no key to deduplicate on, so each micro-batch is written to its own partition. Replaying a
    batch overwrites that partition, which keeps the write idempotent.
    """
    job_output = JobOutput(spark, output)
    listings_path, rejects_path = (
        table_location(job_output.folder, name)
        for name in ("streamed_listings", "streamed_rejects")
    )

    def load_batch(new_files_df: DataFrame, batch_id: int) -> None:
        records_df = checkpoint(
            parse_lot_records(CsvFiles.read(spark, source, "lots", new_files_df))
        )
        is_valid = F.col("reason").isNull()
        write_table(
            records_df.filter(~is_valid).select("file_path", "record", "reason"),
            f"{rejects_path}/batch={batch_id}",
        )
        write_table(
            records_df.filter(is_valid).select(*LOADED_RECORD_SCHEMA),
            f"{listings_path}/batch={batch_id}",
        )

    run_stream(
        watch_folder(spark, source, "lots", files_per_batch),
        load_batch,
        job_output,
        "lots",
        every,
    )
    return job_output.read("streamed_listings", LOADED_RECORD_SCHEMA)
