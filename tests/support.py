"""Test helpers for building small tables and comparing results."""

import csv
import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lotwise.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(folder: Path, part: str = "part-0", **tables: Iterable[dict]) -> str:
    """Write one Parquet part file to each named table, filling missing columns with nulls."""
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[name].items()
            }
        )
        table_path = folder / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), table_path / f"{part}.parquet"
        )
    return str(folder)


def read_table_rows(folder, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def read_csv_rows(folder: Path) -> list[dict]:
    rows = []
    for part_path in folder.glob("part-*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def report(folder, name: str) -> list[dict]:
    return json.loads(Path(folder, "reports", f"{name}.json").read_text())


def run_sql(folder: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            table_path = Path(folder, f"{name}.parquet")
            if table_path.exists():
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'"
                )
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring row and column order and comparing floats within a tolerance."""

    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        return repr([v for v in values if not isinstance(v, float)]), [
            v for v in values if isinstance(v, float)
        ]

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row.keys() != expected_row.keys() or not all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ):
            assert actual_row == expected_row


def assert_merged(
    merged_rows: list[dict], initial_rows: list[dict], expected_inserts: list[dict]
) -> None:
    """Assert that the initial rows are unchanged and the expected rows were inserted with unique, higher IDs."""
    existing_rows = [
        {k: v for k, v in row.items() if k != "is_new"}
        for row in merged_rows
        if not row["is_new"]
    ]
    inserted_rows = [
        {k: v for k, v in row.items() if k not in ("id", "is_new")}
        for row in merged_rows
        if row["is_new"]
    ]
    assert_same_rows(existing_rows, initial_rows)
    assert_same_rows(inserted_rows, expected_inserts)
    assert len({row["id"] for row in merged_rows}) == len(merged_rows)
    max_initial_id = max((row["id"] for row in initial_rows), default=0)
    assert all(row["id"] > max_initial_id for row in merged_rows if row["is_new"])


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def rmsle(actual, predicted) -> float:
    return rmse(np.log1p(np.maximum(actual, 0)), np.log1p(np.maximum(predicted, 0)))


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a streaming query that stopped after writing its last micro-batch but before committing it."""
    commit_file = max(
        output_dir.glob("progress/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
