"""Read and write the project's CSV dialect, and parse folders of CSV files with differing headers.

Spark's CSV reader applies one header to all files, can't detect an extra empty field, and reads a file with
quoted line breaks in a single task. External files are therefore split into records and fields here.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.frames import ensure_parallelism
from lotwise.functions.numbers import constant_array
from lotwise.functions.text import first, null_if_missing
from lotwise.operators.joins import lookup_join
from lotwise.operators.ranking import add_running_total
from lotwise.schemas import Schema, to_ddl
from lotwise.sources.tables import (
    read_table,
    stream_reader,
    stream_table,
    table_location,
)
from lotwise.storage import absolute_path, checkpoint, exists, list_scan_files

WHOLE_FILE_LIMIT_SETTING = "spark.lotwise.wholeFileBytes"
_DEFAULT_WHOLE_FILE_BYTES = 16 << 20

_CSV_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A field is quoted only if it starts with a quote and has a matching closing quote. All quantifiers are
# possessive, which avoids backtracking and stack growth regardless of input length.
_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED}")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_BYTE_ORDER_MARK = r"\A\x{feff}"
_RECORD = rf"\G(?:{_BYTE_ORDER_MARK})?+(?:\r?\n|\r\z)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_ENDS_IN_QUOTES = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'
_UNPAIRED_QUOTE = r'(?<!")(?:"")*+"'


def write_csv(df: DataFrame, location: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).options(**_DIALECT).csv(location)


def read_csv(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read files written by ``write_csv``, converting null tokens to null. A header mismatch is an error."""
    # Only string columns can contain line breaks; without them, files remain splittable across tasks.
    options = {
        **_DIALECT,
        "multiLine": "string" in schema.values(),
        "enforceSchema": False,
    }
    df = spark.read.schema(to_ddl(schema)).options(**options).csv(location)
    return df.withColumns(
        {
            name: null_if_missing(F.col(name))
            for name, dtype in schema.items()
            if dtype == "string"
        }
    )


def watch_folder(
    spark: SparkSession, source: str, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream one row per new export file. Pass each micro-batch to ``CsvFiles.read`` as ``batch_df``."""
    if _has_export_table(spark, source):
        return stream_table(spark, source, "export_files", files_per_batch)
    schema_ddl = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    reader = (
        stream_reader(spark, files_per_batch).format("binaryFile").schema(schema_ddl)
    )
    return reader.load(f"{source}/{folder}", **_CSV_LISTING_OPTIONS).select(
        F.col("_metadata.file_path").alias("address")
    )


@dataclass(frozen=True)
class CsvFiles:
    """The ``.csv`` files in an export folder, excluding subfolders.

    Exports are stored either in the ``export_files`` table or as plain files in the source folder.
    ``whole`` holds small files as ``file_path`` and ``file_text``; these need no shuffle. ``scattered`` holds the
    records of any large files, distributed across partitions as ``file_path``, ``record_no`` and ``record``.
    """

    whole: DataFrame
    scattered: DataFrame | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: str,
        folder: str,
        batch_df: DataFrame | None = None,
    ) -> CsvFiles:
        """Read all files in the folder, or only those in a micro-batch from ``watch_folder``."""
        max_bytes = int(
            spark.conf.get(WHOLE_FILE_LIMIT_SETTING, str(_DEFAULT_WHOLE_FILE_BYTES))
        )
        if _has_export_table(spark, source):
            files = _filter_direct_children(
                (
                    read_table(spark, source, "export_files")
                    if batch_df is None
                    else batch_df
                ),
                folder,
            )
            is_large = F.octet_length("file_text") > max_bytes
            small_files = files.filter(~is_large)
            large_files = files.filter(is_large)
            parse_records = _records_from_whole_files
        else:
            file_texts, lines = (
                _read_plain_files(spark, source, folder, whole_text, batch_df)
                for whole_text in (True, False)
            )
            is_large = F.col("file_size") > max_bytes
            small_files = file_texts.filter(~is_large).select(
                "file_path", F.col("value").alias("file_text")
            )
            if batch_df is None:
                small_files = small_files.union(
                    _list_empty_files(spark, source, folder)
                )
            large_files = lines.filter(is_large)
            parse_records = _records_from_lines
        large_file_records = (
            None
            if large_files.isEmpty()
            else checkpoint(
                parse_records(large_files).repartition("file_path", "record_no")
            )
        )
        return cls(ensure_parallelism(small_files), large_file_records)

    def plain_records(self) -> DataFrame:
        """Return ``file_path``, a 1-based ``record_no`` and ``fields`` for each record of headerless files."""
        records = _records_from_whole_files(self.whole)
        if self.scattered is not None:
            records = records.union(self.scattered)
        return records.select(
            "file_path", "record_no", _fields(F.col("record")).alias("fields")
        )

    def headers(self) -> DataFrame:
        """Return each ``file_path`` with its first record's fields as ``header`` (empty if it has no records)."""
        record = F.nullif(F.regexp_extract("file_text", _RECORD, 1), F.lit(""))
        first_records = self.whole.select("file_path", record.alias("record"))
        if self.scattered is not None:
            first_records = first_records.union(
                self.scattered.filter("record_no = 1").drop("record_no")
            )
        return first_records.select(
            "file_path", F.coalesce(_fields(F.col("record")), F.array()).alias("header")
        )

    def named_records(self, columns: Sequence[str]) -> DataFrame:
        """Return the data records, mapping fields to ``columns`` by name using each file's own header.

        A column is null if the file lacks it, the record is too short or the value is a null token. Each row
        also has its ``file_path``, the raw ``record``, and a rejection ``reason`` that is null for valid records.
        """
        positions = F.transform(
            F.lit(list(columns)),
            lambda name: F.array_position("header", name).cast("int") - 1,
        )
        layout_cols = (
            "file_path",
            F.size("header").alias("width"),
            positions.alias("positions"),
        )
        records = (
            self.whole.select(
                "file_path", _split_records(F.col("file_text")).alias("records")
            )
            .withColumn("header", _fields(first(F.col("records"))))
            .select(*layout_cols, "records")
            .withColumn("record", F.explode(F.slice("records", 2, F.size("records"))))
            .drop("records")
        )
        if self.scattered is not None:
            headers = self.scattered.filter("record_no = 1").withColumn(
                "header", _fields(F.col("record"))
            )
            data_records = self.scattered.filter("record_no > 1")
            records_with_layout = lookup_join(
                data_records, checkpoint(headers.select(*layout_cols)), "file_path"
            )
            records = records.unionByName(records_with_layout.drop("record_no"))
        parsed_records = records.withColumn("fields", _fields(F.col("record"))).select(
            "file_path",
            "record",
            F.when(
                F.size("fields") > F.col("width"), "more fields than the header"
            ).alias("reason"),
            F.transform(
                "positions", lambda index: null_if_missing(F.get("fields", index))
            ).alias("values"),
        )
        value_cols = (
            F.col("values")[index].alias(name) for index, name in enumerate(columns)
        )
        return parsed_records.select("file_path", *value_cols, "record", "reason")


def _split_records(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, r'\A"((?:[^"]++|"")*+)"?', "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1),
        unquote,
    )


def _records_from_whole_files(files: DataFrame) -> DataFrame:
    records = files.select(
        "file_path",
        F.posexplode(_split_records(F.col("file_text"))).alias("position", "record"),
    )
    return records.selectExpr("file_path", "position + 1L AS record_no", "record")


def _records_from_lines(lines: DataFrame) -> DataFrame:
    """Reassemble lines read in parallel into the same records that a whole-file read produces.

    A line starts a record unless it begins inside quotes. Each line's final quote state is computed for both
    possible initial states; these transitions are composed within each split, then across the file's splits.
    """
    line = F.col("value")
    split_keys = ["file_path", "file_block_start"]
    transition_cols = {
        "line_no": F.monotonically_increasing_id(),
        "from_outside": line.rlike(_ENDS_IN_QUOTES),
        "from_inside": F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES),
        "closes": line.rlike(_UNPAIRED_QUOTE),
    }
    lines = checkpoint(
        _with_quote_state(lines.withColumns(transition_cols), split_keys, "line_no")
    )
    split_transitions = lines.groupBy(split_keys).agg(
        F.expr(
            "max_by(IF(after_outside, from_inside, from_outside), line_no) AS from_outside"
        ),
        F.expr(
            "max_by(IF(after_inside, from_inside, from_outside), line_no) AS from_inside"
        ),
        F.expr("any(closes) AS closes"),
    )
    split_start_states = _with_quote_state(
        split_transitions, ["file_path"], "file_block_start"
    ).selectExpr(
        *split_keys,
        "after_outside AS enters_inside",
        "closed_later AS closed_in_later_split",
    )
    has_closing_quote = F.expr("closes OR closed_later OR closed_in_later_split")
    starts_in_quotes = (
        F.expr("IF(enters_inside, after_inside, after_outside)") & has_closing_quote
    )
    record_lines = lines.join(split_start_states, split_keys).filter(
        starts_in_quotes | ~line.isin("", "\r")
    )
    flagged_lines = checkpoint(
        record_lines.select(
            *split_keys,
            "line_no",
            "value",
            (~starts_in_quotes).cast("int").alias("starts"),
        )
    )
    numbered_lines = add_running_total(
        flagged_lines,
        ["file_path"],
        "file_block_start",
        "line_no",
        "starts",
        "record_no",
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("file_block_start", "line_no", "value")))[
            "value"
        ],
        "\n",
    )
    return numbered_lines.groupBy("file_path", "record_no").agg(
        F.regexp_replace(record_text, r"\r\z", "").alias("record")
    )


def _with_quote_state(
    transitions: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Flag whether each row starts inside quotes, for both initial states, and whether a later row ``closes`` them.

    A transition preserves, toggles or resets the state, so the state is a parity count since the window's last reset.
    """
    partition_window = Window.partitionBy(*partition_cols)
    preceding_window = partition_window.orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_flip_counts = transitions.withColumn(
        "flips", F.count_if("from_outside").over(preceding_window)
    )
    flips_at_reset = F.max(
        F.when(F.col("from_outside") == F.col("from_inside"), F.col("flips"))
    ).over(preceding_window)
    state_cols = {
        "after_outside": (F.col("flips") - F.coalesce(flips_at_reset, F.lit(0))) % 2
        == 1,
        "after_inside": (F.col("flips") - F.coalesce(flips_at_reset, F.lit(-1))) % 2
        == 1,
        "closed_later": F.max(
            F.when(F.col("closes"), F.col(order_col)).otherwise(-1)
        ).over(partition_window)
        > F.col(order_col),
    }
    return with_flip_counts.withColumns(state_cols)


def _has_export_table(spark: SparkSession, source: str) -> bool:
    return exists(spark, table_location(source, "export_files"))


def _filter_direct_children(files: DataFrame, folder: str) -> DataFrame:
    path = F.col("file_path")
    return files.filter(
        path.startswith(f"{folder}/")
        & path.rlike(rf"\A{re.escape(folder)}/[^/]*\.csv\z")
    )


def _read_plain_files(
    spark: SparkSession,
    source: str,
    folder: str,
    whole_text: bool,
    batch_df: DataFrame | None,
) -> DataFrame:
    """Read whole files or lines as ``value``, with ``file_path`` relative to ``source``, file size and split offset."""
    text_df = spark.read.text(
        f"{source}/{folder}", wholetext=whole_text, lineSep="\n", **_CSV_LISTING_OPTIONS
    )
    file_uri = F.col("_metadata.file_path")
    if batch_df is not None:
        text_df = text_df.filter(
            F.array_contains(
                constant_array(batch_df.toArrow()[0].to_pylist(), "string"), file_uri
            )
        )
    path = _relative_file_path(spark, source, file_uri)
    return _filter_direct_children(
        text_df.select(
            path, "_metadata.file_size", "_metadata.file_block_start", "value"
        ),
        folder,
    )


def _list_empty_files(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Find empty files, which Spark's readers list but return no rows for."""
    scan = spark.read.format("binaryFile").load(
        f"{source}/{folder}", **_CSV_LISTING_OPTIONS
    )
    all_files = list_scan_files(scan).select(
        _relative_file_path(spark, source, F.col("address"))
    )
    non_empty_files = scan.select(
        _relative_file_path(spark, source, F.col("_metadata.file_path"))
    )
    return _filter_direct_children(
        all_files.join(non_empty_files, "file_path", "left_anti"), folder
    ).withColumn("file_text", F.lit(""))


def _relative_file_path(spark: SparkSession, source: str, file_uri: Column) -> Column:
    path = F.regexp_replace(
        F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B"))),
        "^[^/]*(?://[^/]*)?",
        "",
    )
    return F.substr(
        path, F.lit(len(absolute_path(spark, source).rstrip("/")) + 2)
    ).alias("file_path")
