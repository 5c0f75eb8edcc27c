import pytest

from lotwise.llm.__main__ import parse, run
from tests.support import read_table_rows


@pytest.fixture
def result_of(spark, tiny, tmp_path):
    def run_and_read_result(job: str) -> list[dict]:
        run(
            spark,
            parse(
                [job, "--source", tiny, "--result", str(tmp_path / f"{job}.parquet")]
            ),
        )
        return read_table_rows(tmp_path, job)

    return run_and_read_result


@pytest.fixture
def texts(tiny) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_table_rows(tiny, "documents")}


def test_job_writes_result(result_of, texts, library_ids):
    token_counts = {row["doc_id"]: row["n_tokens"] for row in result_of("token_trees")}
    assert token_counts == {
        doc_id: len(library_ids(text)) for doc_id, text in texts.items()
    }


def test_encoded_documents_match_tiktoken(result_of, texts, library_ids):
    token_ids = {
        row["doc_id"]: row["token_ids"] for row in result_of("encoded_documents")
    }
    assert token_ids == {doc_id: library_ids(text) for doc_id, text in texts.items()}


def test_good_documents_match_positive_predictions(result_of, texts):
    expected = {
        row["doc_id"]: texts[row["doc_id"]]
        for row in result_of("quality_scores")
        if row["predicted"]
    }
    assert {
        row["doc_id"]: row["text"] for row in result_of("good_documents")
    } == expected


def test_unique_documents_keeps_first_document_per_class(result_of, texts):
    expected = {
        row["class_id"]: texts[row["class_id"]]
        for row in result_of("similar_documents")
    }
    assert {
        row["doc_id"]: row["text"] for row in result_of("unique_documents")
    } == expected


def test_texts_without_repeats_removes_only_reported_spans(result_of, texts):
    rows = result_of("texts_without_repeats")
    assert len(rows) == len(texts) and any(row["removed"] for row in rows)
    for row in rows:
        expected = bytearray(texts[row["doc_id"]].encode())
        for span in reversed(row["removed"]):
            del expected[span["start"] : span["end"]]
        assert row["kept"] == expected


def test_mixed_blocks_increases_word_count_by_50_percent(result_of, texts):
    num_words = sum(len(text.encode().split()) for text in texts.values())
    assert sum(len(row["words"]) for row in result_of("mixed_blocks")) == pytest.approx(
        1.5 * num_words, abs=10
    )
