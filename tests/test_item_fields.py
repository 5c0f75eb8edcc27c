import pytest

from lotwise.plans import item_fields
from lotwise.schemas import MAX_FIELD_LENGTHS
from tests import plain_crawler as plain
from tests.support import assert_same_rows, collect_rows, read_table_rows

JOBS = (
    item_fields.listing_offer_fields,
    item_fields.listing_catalog_fields,
    item_fields.listing_delivery_fields,
    item_fields.listing_seller_fields,
    item_fields.listing_demand_fields,
)


def expected_item_fields(source: str) -> list[dict]:
    return [
        {
            "fetch_id": row["fetch_id"],
            "url": plain.canonicalise_url(row["url"]),
            **plain.item_fields(row["html"]),
        }
        for row in plain.deduplicate_and_sort(read_table_rows(source, "item_pages"))
    ]


@pytest.mark.parametrize("job", JOBS)
def test_fields_match_reference_parser(spark, source, job):
    result_df = job(spark, source)
    assert_same_rows(
        collect_rows(result_df),
        [
            {name: row[name] for name in result_df.columns}
            for row in expected_item_fields(source)
        ],
    )


def test_reference_parser_handles_edge_case_page(odd):
    fields = next(row for row in expected_item_fields(odd) if row["fetch_id"] == 4)
    expected = {
        "price": "",
        "us_price": "US $6",
        "category": "A & B/C/D/E",
        "brand": " N/A",
        "description_url": "/d?a=1&b=2",
        "located_in": "X",
        "return_policy": "",
        "seller_item_sold": "12K",
        "trending": "Yes/1",
        "watchers": "",
    }
    assert {name: fields[name] for name in expected} == expected


def test_length_cap_report(spark, source):
    expected = []
    for name, cap in MAX_FIELD_LENGTHS.items():
        lengths = [
            len(row[name])
            for row in expected_item_fields(source)
            if row[name] is not None
        ]
        truncated_count = sum(length > cap for length in lengths)
        expected.append(
            {
                "column_name": name,
                "cap": cap,
                "max_length": max(lengths, default=None),
                "cut_values": truncated_count,
            }
        )
    assert_same_rows(
        collect_rows(item_fields.length_cap_report(spark, source)), expected
    )
