import math
import random
import re
from collections import Counter, defaultdict

import pytest

from lotwise.llm import jobs
from lotwise.llm.line_dedup import TemplateTree, drop_template_lines
from tests.llm.support import (
    collect_after_executor_loss,
    make_df,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tests.support import read_table_rows


def brute_force(texts: dict[int, str]) -> dict[int, str]:
    """Remove template lines by comparing all lines that share a token count and leading tokens."""

    def tokenize(line: str) -> tuple:
        masked = tuple(
            None if re.search("[0-9@/]", token) else token for token in line.split()
        )
        return (
            masked
            if any(re.search("[A-Za-z]|[^\0-\x7f]", token or "") for token in masked)
            else tuple(line.split())
        )

    leaves = defaultdict(set)
    doc_ids_by_template = defaultdict(list)
    for line in (
        tokenize(line) for text in texts.values() for line in text.split("\n")
    ):
        leaves[len(line), line[:2]].add(line)

    def extract_template(line: tuple) -> tuple:
        support = [
            sum(other[i] == token for other in leaves[len(line), line[:2]])
            for i, token in enumerate(line)
        ]
        ranked = sorted(
            (count for count, token in zip(support, line) if token), reverse=True
        )
        min_support = ranked[min(max(math.ceil(0.6 * len(ranked)), 3), len(ranked)) - 1]
        return line[:2], tuple(
            token if count >= min_support else None
            for token, count in zip(line, support)
        )

    for doc_id, text in texts.items():
        for line in filter(None, map(tokenize, text.split("\n"))):
            doc_ids_by_template[extract_template(line)].append(doc_id)

    def should_keep_line(doc_id: int, line: tuple) -> bool:
        matching_ids = doc_ids_by_template[extract_template(line)] if line else [doc_id]
        return (
            len({texts[other_id] for other_id in matching_ids}) < 5
            or texts[doc_id] == texts[min(matching_ids)]
        )

    lines_by_doc = {doc_id: text.split("\n") for doc_id, text in texts.items()}
    return {
        doc_id: "\n".join(
            line
            for line in lines_by_doc[doc_id]
            if should_keep_line(doc_id, tokenize(line))
        )
        for doc_id in texts
    }


@pytest.mark.parametrize(
    ("tree", "keep_first"),
    [(TemplateTree(), True), (TemplateTree(leaf_bytes=50), False)],
)
def test_drops_only_template_lines_even_in_oversized_leaves(spark, tree, keep_first):
    rng, docs, expected = random.Random(0), [], []
    for doc_id in [*range(30), None]:
        body_lines = [
            random_text(rng, 20),
            "",
            f"Posted by {random_text(rng, 7)}",
            f"{doc_id} | 7",
        ]
        body_lines += ["Only four texts say this"] * (doc_id in range(4))
        # The names and email addresses in these footers are synthetic.
        footer = [
            f"Posted by {random_text(rng, 1)} in the {random_text(rng, 1)} forum last week",
            "All rights reserved.",
        ]
        footer += [
            f"{rng.randrange(999)} readers wrote to {random_text(rng, 1)}@mail.test today"
        ]
        text = "\n".join([footer[0], *body_lines, *footer[1:]])
        docs.append((doc_id, text))
        expected.append(
            (doc_id, text, 0)
            if doc_id == 0 and keep_first
            else (doc_id, "\n".join(body_lines), 3)
        )
    docs.append((39, docs[0][1]))
    expected.append((39, *expected[0][1:]))
    unchanged_docs = [
        (40, None),
        (41, ""),
        (42, "la la\n" * 9),
        (43, random_text(rng, 100_000)),
        *[(44, "Same text")] * 3,
    ]
    unchanged_docs += [(doc_id, "Same text") for doc_id in range(45, 52)]
    input_df = with_clashing_columns(make_df(spark, docs + unchanged_docs))
    rows = drop_template_lines(
        input_df, keep_first=keep_first, tree=tree, count_as="gone"
    ).collect()
    actual = Counter((row.doc_id, row.text, row.gone) for row in rows)
    assert actual == Counter(
        expected + [(*doc, 0) for doc in unchanged_docs]
    ) and keeps_clashing_columns(rows)


def test_deduplicated_lines_job_matches_brute_force(spark, small):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(small, "documents")}
    rows = collect_after_executor_loss(jobs.deduplicated_lines(spark, small))
    assert {row.doc_id: row.text for row in rows} == brute_force(texts)
    assert all(bool(row.n_dropped) == (row.text != texts[row.doc_id]) for row in rows)
    assert 0 < sum(bool(row.n_dropped) for row in rows) < len(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(make_df(spark, [])).collect() == []
