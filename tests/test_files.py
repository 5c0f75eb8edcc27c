import random

import pytest

from lotwise.plans import files
from lotwise.schemas import PRODUCT_FIELDS, RAW_LISTING_SCHEMA
from lotwise.sources.csv_files import CsvFiles
from tests.plain_files import (
    read_lot_rows,
    read_named_columns,
    parse_csv_files,
    unpack_export_files,
)
from tests.support import assert_same_rows, read_csv_rows, collect_rows, read_table_rows


def test_exports_are_unioned_by_column_name(spark, source, tmp_path):
    expected = read_named_columns(source, "bak", PRODUCT_FIELDS)
    for _ in range(2):
        assert_same_rows(
            collect_rows(files.combine_csv_exports(spark, source, str(tmp_path))),
            expected,
        )
    written = [
        {name: value or None for name, value in row.items()}
        for row in read_csv_rows(tmp_path / "combined_products")
    ]
    assert_same_rows(written, expected)


def test_lots_are_loaded_and_validated(spark, source, tmp_path):
    accepted = read_lot_rows(source)
    assert_same_rows(
        collect_rows(files.load_listing_lots(spark, source, str(tmp_path))), accepted
    )
    summary = []
    for path, records in parse_csv_files(source, "lots").items():
        header = records[0] if records else []
        accepted_count = sum(row["file_path"] == path for row in accepted)
        header_stats = {
            "header_columns": len(header),
            "absent_columns": len(RAW_LISTING_SCHEMA.keys() - header),
        }
        counts = {
            "accepted": accepted_count,
            "rejected": len(records[1:]) - accepted_count,
            "is_empty": len(records) < 2,
        }
        summary.append({"file_path": path, **header_stats, **counts})
    assert_same_rows(collect_rows(files.lot_file_check(spark, source)), summary)
    assert len(read_table_rows(tmp_path, "rejected_records")) == sum(
        row["rejected"] for row in summary
    )
    assert len(read_table_rows(tmp_path, "empty_lots")) == sum(
        row["is_empty"] for row in summary
    )


def test_start_urls_keep_their_order(spark, source):
    expected = [
        {"file_path": path, "record_no": record_no, "url": record[0]}
        for path, records in parse_csv_files(source, "navs").items()
        for record_no, record in enumerate(records, start=1)
    ]
    assert_same_rows(collect_rows(files.start_url_list(spark, source)), expected)


def test_proxy_lines_are_written_as_plain_text(spark, source, tmp_path):
    complete_rows = (
        row
        for row in read_named_columns(source, "proxies", ["ip", "port"])
        if row["ip"] and row["port"]
    )
    expected = sorted(f"{row['ip']}:{row['port']}" for row in complete_rows)
    lines_df = files.proxy_address_lines(spark, source, str(tmp_path))
    assert sorted(row.address_line for row in lines_df.collect()) == expected
    written = "".join(
        part.read_text() for part in (tmp_path / "proxy_addresses").glob("part-*")
    )
    assert sorted(written.splitlines()) == expected


@pytest.mark.parametrize(
    "job",
    [
        files.combine_csv_exports,
        files.load_listing_lots,
        files.lot_file_check,
        files.start_url_list,
    ],
)
def test_unpacked_files_match_packed_table(spark, odd, tmp_path, job):
    input_dir = unpack_export_files(
        read_table_rows(odd, "export_files"), tmp_path / "with space"
    )
    assert_same_rows(collect_rows(job(spark, input_dir)), collect_rows(job(spark, odd)))


@pytest.mark.parametrize(
    "job", [files.combine_csv_exports, files.lot_file_check, files.start_url_list]
)
def test_parallel_read_matches_whole_file_read(spark, odd, tmp_path, configure, job):
    expected = collect_rows(job(spark, odd))
    input_dir = unpack_export_files(read_table_rows(odd, "export_files"), tmp_path)
    configure("spark.lotwise.wholeFileBytes", 12)
    assert_same_rows(collect_rows(job(spark, odd)), expected)
    configure(
        "spark.sql.files.maxPartitionBytes",
        20_000 if job is files.lot_file_check else 9,
    )
    assert_same_rows(collect_rows(job(spark, input_dir)), expected)


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_unescaped_and_unclosed_quotes_do_not_drop_records(
    spark, tmp_path, configure, limit
):
    names = {key: f"item {key}" for key in range(300)}
    names |= {10: '15" laptop', 20: 'two\n"lines"', 30: '3" x 5"', 40: "open"}
    raw_names = names | {20: '"two\n""lines"""', 40: '"open'}
    text = "\N{ZERO WIDTH NO-BREAK SPACE}id,name\n" + "".join(
        f"{key},{name}\n" for key, name in raw_names.items()
    )
    configure("spark.lotwise.wholeFileBytes", limit)
    configure("spark.sql.files.maxPartitionBytes", 200)
    loaded_df = files.load_listing_lots(
        spark,
        unpack_export_files([{"file_path": "lots/a.csv", "file_text": text}], tmp_path),
    )
    assert dict(loaded_df.select("id", "name").collect()) == names


def test_random_quoting_parses_identically_in_whole_and_split_files(
    spark, tmp_path, configure
):
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", "\n", "\n", "\r\n", "\r", "a", "b"]
    texts = ("".join(rng.choices(tokens, k=50)) for _ in range(40))
    input_dir = unpack_export_files(
        [
            {"file_path": f"navs/{i}.csv", "file_text": text}
            for i, text in enumerate(texts)
        ],
        tmp_path,
    )
    expected = sorted(CsvFiles.read(spark, input_dir, "navs").plain_records().collect())
    configure("spark.lotwise.wholeFileBytes", 0)
    configure("spark.sql.files.maxPartitionBytes", 14)
    assert (
        sorted(CsvFiles.read(spark, input_dir, "navs").plain_records().collect())
        == expected
    )


def test_exported_lot_round_trips(spark, odd, tmp_path):
    files.export_listing_lot(spark, odd, str(tmp_path))
    exported = collect_rows(files.export_listing_lot(spark, odd, str(tmp_path)))
    assert len(exported) == len(read_table_rows(odd, "scraped_links"))
    assert_same_rows(
        collect_rows(files.load_listing_lots(spark, str(tmp_path)).drop("file_path")),
        exported,
    )
