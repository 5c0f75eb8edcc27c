"""Jobs that process CSV exports: product files, listing lots, start URLs and proxy lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.text import first
from lotwise.schemas import PRODUCT_FIELDS, RAW_LISTING_SCHEMA
from lotwise.sources.csv_files import CsvFiles, read_csv
from lotwise.sources.lots import parse_lot_records, summarise_lot_files
from lotwise.sources.outputs import JobOutput
from lotwise.sources.tables import read_table
from lotwise.storage import checkpoint


def combine_csv_exports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Union the product files in ``bak/`` by column name and write them as one CSV table."""
    out = JobOutput(spark, output)
    records = checkpoint(
        CsvFiles.read(spark, source, "bak").named_records(PRODUCT_FIELDS)
    )
    products = out.set_aside("rejected_products", records, "file_path", "record").drop(
        "record"
    )
    out.csv("combined_products", products)
    return products


def export_listing_lot(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the scraped listings as a CSV lot, then read it back and return the result."""
    out = JobOutput(spark, output)
    out.csv("lots", read_table(spark, source, "scraped_links"))
    return read_csv(spark, out.path("lots"), RAW_LISTING_SCHEMA)


def load_listing_lots(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the lots in ``lots/`` into one table, reporting rejected records and empty files."""
    out = JobOutput(spark, output)
    files = CsvFiles.read(spark, source, "lots")
    records = checkpoint(parse_lot_records(files))
    out.table(
        "empty_lots",
        summarise_lot_files(files, records).filter("is_empty").select("file_path"),
    )
    accepted = out.set_aside("rejected_records", records, "file_path", "record").drop(
        "record"
    )
    return out.table("loaded_listings", accepted)


def lot_file_check(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate each lot before loading: report its columns, valid and invalid records, and whether it is empty."""
    files = CsvFiles.read(spark, source, "lots")
    summary = checkpoint(summarise_lot_files(files, parse_lot_records(files)))
    JobOutput(spark, output).table(
        "empty_lots", summary.filter("is_empty").select("file_path")
    )
    return summary


def start_url_list(spark: SparkSession, source: str) -> DataFrame:
    """Read start URLs, with their record numbers, from the first field of the headerless files in ``navs/``."""
    records = CsvFiles.read(spark, source, "navs").plain_records()
    return records.select("file_path", "record_no", first(F.col("fields")).alias("url"))


def proxy_address_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the hosts and ports listed in ``proxies/`` as plain ``ip:port`` lines."""
    records = CsvFiles.read(spark, source, "proxies").named_records(["ip", "port"])
    line = F.when(F.col("reason").isNull(), F.concat("ip", F.lit(":"), "port"))
    lines = checkpoint(records.select(line.alias("address_line"))).dropna()
    JobOutput(spark, output).lines("proxy_addresses", lines)
    return lines
