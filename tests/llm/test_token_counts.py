import random
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotwise.llm.bpe import encoder_for, pre_tokenize
from lotwise.llm.edits import edit
from lotwise.llm.token_counts import (
    SegmentTree,
    apply_edits,
    count_tokens,
    current_text,
)
from tests.llm.support import (
    make_df,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)

# Text fragments whose pre-tokenization depends on the adjacent fragments.
TEXTS = st.lists(
    st.sampled_from(
        [" ", "  ", "\n", "'", "'r", "e", "l", "s", "é", "7", ".", "x y " * 40]
    ),
    max_size=60,
)


@settings(max_examples=400, deadline=None)
@given(
    TEXTS,
    st.lists(
        st.tuples(st.floats(0, 1), st.sampled_from([0, 1, 2, 50, 900]), TEXTS),
        max_size=6,
    ),
)
def test_incremental_counts_match_full_encoding(
    rank_file, library_ids, fragments, edits
):
    text = "".join(fragments)
    tree = SegmentTree.of(encoder_for(rank_file), text)
    for relative_offset, delete_count, insert_fragments in edits:
        start = round(relative_offset * len(text))
        insert_text = "".join(insert_fragments)
        tree.replace(start, delete_count, insert_text)
        text = text[:start] + insert_text + text[start + delete_count :]
        assert "".join(tree.segments) == text
        assert set(accumulate(map(len, tree.segments))) <= set(
            accumulate(map(len, pre_tokenize(text)), initial=0)
        )
        assert (tree.char_sums[1], tree.token_sums[1]) == (
            len(text),
            len(library_ids(text)),
        )


def test_edit_at_any_offset_uses_left_and_right_context(rank_file, library_ids):
    text = "".join(
        random.Random(0).choices(["'", "'r", "'l", " ", "  ", "\n", "e", "1"], k=400)
    )
    for start in range(len(text) + 1):
        for delete_count, insert_text in (
            (0, "e"),
            (0, "l"),
            (0, " "),
            (1, ""),
            (1, "'"),
        ):
            tree = SegmentTree.of(encoder_for(rank_file), text)
            tree.replace(start, delete_count, insert_text)
            assert tree.token_sums[1] == len(
                library_ids(text[:start] + insert_text + text[start + delete_count :])
            )


def test_edits_persisted_trees_without_full_reencoding(
    spark, tokenizer, library_ids, tmp_path
):
    long_text = random_text(random.Random(0), 100_000)
    cases = [
        (
            long_text,
            [(300_000, 5, " new words "), (0, 0, "A")],
            "A" + long_text[:300_000] + " new words " + long_text[300_005:],
        ),
        (None, [(7, 7, "from nothing")], "from nothing"),
        ("", None, ""),
        ("all goes", [(-5, 99, None)], ""),
        (
            "unchanged",
            [None, (None, 1, "x"), (2, None, None), (2, -3, "")],
            "unchanged",
        ),
    ]
    rows = [(i or None, text, edits) for i, (text, edits, _) in enumerate(cases)]
    schema = "doc_id bigint, text string, edits array<struct<start: int, delete: int, insert: string>>"
    docs = with_clashing_columns(make_df(spark, rows + rows[3:], schema)).withColumn(
        "n_tokens", F.lit("stale")
    )
    count_tokens(docs, tokenizer).write.parquet(str(tmp_path / "trees"))
    trees_df = spark.read.parquet(str(tmp_path / "trees")).withColumn(
        "before", F.col("n_tokens")
    )
    edited_df = apply_edits(trees_df, F.col("edits"), tokenizer).withColumn(
        "first_cost", F.col("encoded_chars")
    )
    twice_edited_df = apply_edits(
        edited_df, F.array(edit(F.lit(10**9), F.lit(0), F.lit("!"))), tokenizer
    )
    result = (
        twice_edited_df.withColumn("text", current_text())
        .drop("segments", "char_sums", "token_sums")
        .collect()
    )
    assert len(result) == 7 and keeps_clashing_columns(result)
    for row in result:
        original_text, _, edited_text = cases[row.doc_id or 0]
        assert (
            row.text == edited_text + "!" and row.first_cost + row.encoded_chars < 1000
        )
        assert (row.before, row.n_tokens) == (
            len(library_ids(original_text or "")),
            len(library_ids(edited_text + "!")),
        )


def test_empty_input_returns_no_counts(spark, tokenizer):
    trees_df = count_tokens(make_df(spark, []), tokenizer)
    assert (
        apply_edits(
            trees_df, F.array(edit(F.lit(0), F.lit(0), F.lit(""))), tokenizer
        ).collect()
        == []
    )
