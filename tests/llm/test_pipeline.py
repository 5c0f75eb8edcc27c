from collections import Counter

import pytest

import corpus_pipeline
from lotwise.llm.tables import TABLES
from lotwise.schemas import to_ddl
from lotwise.storage import write_table
from tests.llm.support import make_df, keeps_clashing_columns, with_clashing_columns
from tests.support import read_table_rows


def test_each_stage_consumes_previous_stage_output(spark, small, tmp_path, library_ids):
    corpus_pipeline.run(spark, small, str(tmp_path))
    *stage_outputs, encoded = (
        read_table_rows(tmp_path, f"corpus_{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    filtered, line_deduped, doc_deduped, mixed = (
        Counter((row["doc_id"], row["text"]) for row in rows) for rows in stage_outputs
    )
    assert all(
        list(row) == list(TABLES["documents"]) for rows in stage_outputs for row in rows
    )
    assert all(
        row["n_chars"] == len(row["text"]) for rows in stage_outputs for row in rows
    )

    retained_ids = {doc_id for doc_id, _ in filtered}
    label_matches = [
        (row["doc_id"] in retained_ids) == row["quality"]
        for row in read_table_rows(small, "labels")
    ]
    assert sum(label_matches) > 0.97 * len(label_matches)
    assert {
        doc_id for doc_id, _ in line_deduped
    } == retained_ids and line_deduped != filtered
    assert doc_deduped < line_deduped and len({text for _, text in doc_deduped}) == len(
        doc_deduped
    )
    word_counts = [
        sum(len(text.split()) for _, text in rows.elements())
        for rows in (doc_deduped, mixed)
    ]
    assert (
        word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=10)
        and dict(iter(mixed)).keys() <= dict(iter(doc_deduped)).keys()
    )
    expected = Counter(
        (doc_id, tuple(library_ids(text))) for doc_id, text in mixed.elements()
    )
    assert (
        Counter((row["doc_id"], tuple(row["token_ids"])) for row in encoded) == expected
    )
    assert all(
        row["decodes"] and row["n_tokens"] == len(row["token_ids"]) for row in encoded
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_long_texts_extra_columns_and_empty_input(
    spark, tiny, tmp_path, name, stage
):
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(tiny, "labels") if row["quality"]
    }
    text = max(
        (
            row["text"]
            for row in read_table_rows(tiny, "documents")
            if row["doc_id"] in high_quality_ids
        ),
        key=len,
    )
    rows = [(1, text, None, None, None)] * 2 + [
        (2, None, "en", "a", 0),
        (3, "", "en", "a", 0),
        (None,) * 5,
    ]
    docs = with_clashing_columns(
        make_df(
            spark,
            [*rows, (4, "x" * 300_000, None, "a", 1)],
            to_ddl(TABLES["documents"]),
        )
    )
    result = write_table(stage(spark, docs, tiny), str(tmp_path / name)).collect()
    id_counts = Counter(row.doc_id for row in result)
    expected = {
        "quality": 2,
        "line_dedup": 2,
        "near_duplicates": 1,
        "mixing": pytest.approx(3, abs=1),
        "bpe": 2,
    }
    assert id_counts[1] == expected[name] and keeps_clashing_columns(result)
    assert stage(spark, docs.limit(0), tiny).collect() == []
