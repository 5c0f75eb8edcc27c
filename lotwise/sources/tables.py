"""Read input tables and enforce their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lotwise.operators.joins import fits_broadcast
from lotwise.operators.ranking import keep_first_per_key
from lotwise.schemas import TABLE_SCHEMAS, Schema, to_ddl
from lotwise.storage import exists

# A streamed row's position in fetch order.
POSITION_SCHEMA: Schema = {"place": "array<bigint>"}

# Source types that may be cast to each declared type.
_ACCEPTED_TYPES = {
    "string": {"string"},
    "int": {"tinyint", "smallint", "int", "bigint"},
    "bigint": {"tinyint", "smallint", "int", "bigint"},
    "double": {"tinyint", "smallint", "int", "bigint", "float", "double"},
    "timestamp": {"timestamp", "timestamp_ntz"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def table_location(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def revisions_location(folder: str, name: str) -> str:
    return table_location(folder, f"{name}_revisions")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<folder>/<name>.parquet`` and validate it against its declared schema.

    If a stream has revised a row of a keyed table, the earliest revision in fetch order replaces it.
    All jobs read through this function, so they never see superseded rows.
    """
    df = conform_to_schema(
        spark.read.parquet(table_location(folder, name)), TABLE_SCHEMAS[name]
    )
    if not exists(spark, revisions_path := revisions_location(folder, name)):
        return df
    revised_rows = keep_first_per_key(
        spark.read.schema(to_ddl({**TABLE_SCHEMAS[name], **POSITION_SCHEMA})).parquet(
            revisions_path
        ),
        ["id"],
        ["place"],
    )
    revised_ids = revised_rows.select("id")
    unchanged_rows = df.join(
        F.broadcast(revised_ids) if fits_broadcast(revised_ids) else revised_ids,
        "id",
        "left_anti",
    )
    return unchanged_rows.unionByName(revised_rows.drop("place"))


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, picking up Parquet files as they are added."""
    reader = stream_reader(spark, files_per_batch).schema(to_ddl(TABLE_SCHEMAS[name]))
    # The streaming file source rejects a path to a single file; a glob works for both files and directories.
    return reader.parquet(table_location(folder, "{" + name + "}"))


def read_database_table(
    spark: SparkSession, jdbc_url: str, name: str, num_partitions: int, **options: str
) -> DataFrame:
    """Read one of the three keyed tables over JDBC in parallel, partitioned by id range."""
    bounds_query = f"(SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {name}) extent"
    min_id, max_id = spark.read.jdbc(jdbc_url, bounds_query, properties=options).first()
    df = spark.read.jdbc(
        jdbc_url,
        name,
        "id",
        min_id or 0,
        max_id or 0,
        num_partitions,
        properties=options,
    )
    return conform_to_schema(df, TABLE_SCHEMAS[name])


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Validate ``df`` against ``schema``, then select the declared columns and cast them to their declared types."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'absent')}"
        for name, dtype in schema.items()
        if actual_types.get(name) not in _ACCEPTED_TYPES[dtype] | {"void"}
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )
