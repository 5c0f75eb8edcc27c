"""Reference implementations of the file jobs, using the standard library's CSV reader."""

import csv
import io
import re
from pathlib import Path

from lotwise.functions.text import NULL_TOKENS
from lotwise.schemas import RAW_LISTING_SCHEMA
from tests.support import read_table_rows


def parse_csv_files(source_dir: str, folder: str) -> dict[str, list[list[str]]]:
    return {
        row["file_path"]: [
            record
            for record in csv.reader(io.StringIO(row["file_text"], newline=""))
            if record
        ]
        for row in read_table_rows(source_dir, "export_files")
        if re.fullmatch(rf"{folder}/[^/]*\.csv", row["file_path"])
    }


def read_named_columns(source_dir: str, folder: str, columns) -> list[dict]:
    rows = []
    for path, records in parse_csv_files(source_dir, folder).items():
        for record in (
            record for record in records[1:] if len(record) <= len(records[0])
        ):
            values = {
                name: value
                for name, value in zip(records[0], record)
                if value not in NULL_TOKENS
            }
            rows.append(
                {"file_path": path, **{name: values.get(name) for name in columns}}
            )
    return rows


def read_lot_rows(source_dir: str) -> list[dict]:
    integer_id_rows = (
        row
        for row in read_named_columns(source_dir, "lots", RAW_LISTING_SCHEMA)
        if re.fullmatch("-?[0-9]+", row["id"] or "")
    )
    return [
        row | {"id": int(row["id"])}
        for row in integer_id_rows
        if -(2**63) <= int(row["id"]) < 2**63
    ]


def unpack_export_files(rows: list[dict], output_dir: Path) -> str:
    for row in rows:
        (output_dir / row["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / row["file_path"]).write_bytes(row["file_text"].encode())
    return str(output_dir)
