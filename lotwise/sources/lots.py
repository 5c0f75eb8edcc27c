"""Parse and summarise lots, which are CSV dumps of the raw listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.schemas import RAW_LISTING_SCHEMA
from lotwise.sources.csv_files import CsvFiles


def parse_lot_records(files: CsvFiles) -> DataFrame:
    """Parse lot files into raw listings. Rejected rows have a ``reason`` and retain their raw ``record``."""
    parsed_id = F.when(
        F.col("id").rlike(r"\A-?[0-9]+\z"), F.col("id").try_cast("bigint")
    )
    reason = F.coalesce(
        "reason", F.when(parsed_id.isNull(), "id is not a 64-bit integer")
    )
    parsed_records = files.named_records(list(RAW_LISTING_SCHEMA)).withColumns(
        {"id": parsed_id, "reason": reason}
    )
    return parsed_records.withColumn(
        "record", F.when(F.col("reason").isNotNull(), F.col("record"))
    )


def summarise_lot_files(files: CsvFiles, records: DataFrame) -> DataFrame:
    """Count each file's header columns, missing columns, and accepted and rejected records."""
    counts = records.groupBy("file_path").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count("reason").alias("rejected"),
    )
    return (
        files.headers()
        .join(counts, "file_path", "left")
        .select(
            "file_path",
            F.size("header").alias("header_columns"),
            F.size(F.array_except(F.lit(list(RAW_LISTING_SCHEMA)), "header")).alias(
                "absent_columns"
            ),
            "accepted",
            "rejected",
            F.col("accepted").isNull().alias("is_empty"),
        )
        .fillna(0, ["accepted", "rejected"])
    )
