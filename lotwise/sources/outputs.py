"""Write a job's output tables, files and reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.frames import from_records
from lotwise.operators.joins import anti_join_stored
from lotwise.operators.pages import PageFilter
from lotwise.schemas import Schema, to_ddl
from lotwise.sources.csv_files import read_csv, write_csv
from lotwise.sources.tables import table_location
from lotwise.storage import (
    checkpoint,
    exists,
    new_checkpoint_path,
    write_json,
    write_table,
)

log = logging.getLogger("lotwise")


class JobOutput:
    """A job's output folder. Jobs write only to their own subpaths, never to the folder itself."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_checkpoint_path(spark))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame backed by the written files."""
        return write_table(df, table_location(self.folder, name))

    def read(self, name: str, schema: Schema) -> DataFrame:
        """Read an output table, or return an empty DataFrame if it does not exist yet."""
        location = table_location(self.folder, name)
        if not exists(self.spark, location):
            return from_records(self.spark, [], schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(location).select(*schema)

    def csv(self, name: str, df: DataFrame) -> None:
        """Write a folder of CSV files with headers, overwriting any existing output."""
        write_csv(df, self.path(name))

    def lines(self, name: str, df: DataFrame) -> None:
        """Write a single string column as plain text lines, overwriting any existing output."""
        df.write.mode("overwrite").text(self.path(name))

    def append_table(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only rows whose key is not yet in the Parquet table, so reruns are idempotent."""
        location = table_location(self.folder, name)
        if exists(self.spark, location):
            df = anti_join_stored(
                df, df.sparkSession.read.schema(df.schema).parquet(location), key_cols
            )
        df.write.mode("append").parquet(location)

    def append_csv(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only rows whose key is not yet in the CSV folder, so reruns are idempotent."""
        if exists(self.spark, self.path(name)):
            df = anti_join_stored(
                df, read_csv(self.spark, self.path(name), dict(df.dtypes)), key_cols
            )
        write_csv(df, self.path(name), mode="append")

    def set_aside(self, name: str, df: DataFrame, *columns: str) -> DataFrame:
        """Write ``columns`` of rows with a rejection ``reason`` to a quarantine table and return the valid rows."""
        is_rejected = F.col("reason").isNotNull()
        self.table(name, df.filter(is_rejected).select(*columns, "reason"))
        return df.filter(~is_rejected).drop("reason")

    def screen(self, page_kind: str) -> PageFilter:
        """Sets unreadable pages aside as ``unreadable_<kind>_pages``, so that they can't pass as empty ones."""
        return lambda pages: self.set_aside(
            f"unreadable_{page_kind}_pages", checkpoint(pages), "fetch_id"
        )

    def report(self, name: str, *records: Mapping[str, object]) -> None:
        """Log a small set of metrics and save them to ``reports/<name>.json``."""
        for record in records:
            log.info(
                "%s: %s",
                name,
                ", ".join(f"{key}={value}" for key, value in record.items()),
            )
        write_json(self.spark, self.path(f"reports/{name}.json"), records)

    def report_rows(self, name: str, summary: DataFrame) -> None:
        """Collect a summary to the driver and report it. Its row count must not grow with the input data."""
        self.report(name, *(row.asDict() for row in summary.collect()))
