import random

import pytest

from lotwise.frames import from_records
from lotwise.operators.chains import follow_pagination
from tests.support import report


def test_multi_source_traversal_numbers_pages_from_nearest_start(
    spark, as_on_a_cluster
):
    rng, max_pages = random.Random(3), 6
    next_pages = [
        rng.choice([0, rng.randrange(90), page + 1, page + 1]) for page in range(90)
    ]
    expected, frontier = {}, set(range(0, 90, 9))
    start_pages = [{"start_id": 0, "url": str(page)} for page in frontier]
    for page_no in range(1, max_pages + 1):
        expected |= dict.fromkeys(frontier, page_no)
        frontier = {next_pages[page] for page in frontier} - {90, *expected}
    pages = [
        {"fetch_id": page, "url": str(page), "next_url": str(next_page)}
        for page, next_page in enumerate(next_pages)
    ]
    visits_df = follow_pagination(
        from_records(spark, start_pages, {"start_id": "bigint", "url": "string"}),
        from_records(
            spark, pages, {"fetch_id": "bigint", "url": "string", "next_url": "string"}
        ),
        max_pages,
    )
    assert dict(visits_df.select("fetch_id", "page_no").collect()) == expected
