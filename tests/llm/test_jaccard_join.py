import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lotwise.llm import jaccard_join, jobs
from lotwise.llm.components import connected_components
from lotwise.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from lotwise.llm.lsh_forest import LSHForest
from lotwise.llm.tiles import solve_tiles
from tests.llm.support import (
    collect_after_executor_loss,
    make_df,
    keeps_clashing_columns,
    random_text,
    perturb_text,
    with_clashing_columns,
)
from tests.support import read_table_rows


def brute_force(docs: list[tuple]) -> Counter:
    """Compute the expected ``(doc_id, class_id, n_links, n_copies)`` rows by comparing all pairs."""
    doc_words = [(text or "").lower().encode().split() for _, text in docs]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in doc_words
    ]
    link_counts = Counter()
    duplicate_counts = Counter()
    classes = [{i} for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        sizes = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if 5 * sizes[0] >= 4 * sizes[1] and 9 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 4 * sum(sizes):
            link_counts.update((a, b))
            duplicate_counts.update(
                (a, b) if shingle_sets[a] == shingle_sets[b] else ()
            )
            if classes[a] is not classes[b]:
                classes[a] |= classes[b]
                for member in classes[a]:
                    classes[member] = classes[a]
    class_ids = [
        min((docs[i][0] for i in members if docs[i][0] is not None), default=None)
        for members in classes
    ]
    return Counter(
        (doc_id, class_ids[i], link_counts[i], duplicate_counts[i])
        for i, (doc_id, _) in enumerate(docs)
    )


def edge_case_documents() -> list[tuple]:
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    long_text = random_text(rng, 30_000)
    chain = [random_text(rng, 100)]
    for _ in range(12):
        chain.append(perturb_text(rng, chain[-1], 2))
    eight_words = random_text(rng, 8)
    texts = [
        None,
        "",
        " \n",
        "one",
        "One",
        "two words",
        eight_words,
        f"{eight_words} more",
        f"{eight_words} and more",
    ]
    texts += [
        long_text,
        perturb_text(rng, long_text, 300),
        long_text[: len(long_text) // 2],
        *chain,
        *(random_text(rng, 60) for _ in range(30)),
    ]
    texts += [perturb_text(rng, base_text, rng.randint(0, 3)) for _ in range(60)]
    return [
        *enumerate(texts),
        (20, texts[20]),
        (None, base_text),
        (None, random_text(rng, 9)),
        (3, random_text(rng, 9)),
    ]


def test_classes_and_links_match_brute_force_when_skewed_group_is_tiled(
    spark, as_on_a_cluster
):
    docs = edge_case_documents()
    actual = jaccard_classes(
        with_clashing_columns(make_df(spark, docs)), tile_sets=12
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force(docs)


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Record the input row count of each ``solve_tiles`` call."""
    row_counts = []

    def solve_tiles_spy(df, *args):
        row_counts.append(df.count())
        return solve_tiles(df, *args)

    monkeypatch.setattr(jaccard_join, "solve_tiles", solve_tiles_spy)
    return row_counts


def test_dense_cluster_counts_links_and_compares_only_outliers(spark, seats):
    rng = random.Random(4)
    base_text = random_text(rng, 150)
    texts = [
        perturb_text(rng, base_text, num_edits)
        for num_edits in [1] * 400 + [2, 3, 3, 4]
    ]
    docs = list(enumerate(texts + texts[:3]))
    assert Counter(
        map(tuple, jaccard_classes(make_df(spark, docs), tile_sets=20).collect())
    ) == brute_force(docs)
    # An all-pairs comparison would replicate each text to about 40 tiles.
    assert sum(seats) < 6 * len(docs)


def test_dedup_of_sparse_cluster_skips_already_connected_pairs(spark, seats):
    rng = random.Random(5)
    base_text = random_text(rng, 150)
    # Texts with two edits rarely match each other, but they do match texts with one edit.
    docs = list(
        enumerate(
            perturb_text(rng, base_text, num_edits)
            for num_edits in [3, 6, 9] + [1, 2, 2] * 130
        )
    )
    deduplicated = drop_near_duplicates(make_df(spark, docs), tile_sets=20).collect()
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {class_id for _, class_id, _, _ in brute_force(docs)}
    )
    assert sum(seats) < 6 * len(docs)


def test_dedup_keeps_first_document_per_class_when_skewed_group_is_tiled(spark):
    docs = [(i, text) for i, (_, text) in enumerate(edge_case_documents())]
    deduplicated = drop_near_duplicates(make_df(spark, docs), tile_sets=12).collect()
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {class_id for _, class_id, _, _ in brute_force(docs)}
    )


def test_similar_documents_job_matches_brute_force(spark, small):
    docs = [(row["doc_id"], row["text"]) for row in read_table_rows(small, "documents")]
    assert Counter(
        map(tuple, collect_after_executor_loss(jobs.similar_documents(spark, small)))
    ) == brute_force(docs)


def test_dedup_keeps_one_document_per_class_and_preserves_columns(spark):
    rng = random.Random(2)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    docs = [
        (5, text),
        (2, perturb_text(rng, text, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, ""),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(make_df(spark, docs))
    ).collect()
    assert sorted(row.doc_id for row in deduplicated) == [
        2,
        7,
        8,
    ] and keeps_clashing_columns(deduplicated)


def test_empty_input_returns_no_classes(spark):
    assert jaccard_classes(make_df(spark, [])).collect() == []


@pytest.mark.parametrize("recall", [0.5, 0.9, 0.99])
def test_lsh_forest_shortens_prefixes_only_until_target_recall(recall):
    forest = LSHForest(recall=recall, trees=4)
    rng = np.random.default_rng(0)
    shingles = rng.integers(2**64, size=(600, 100), dtype=np.uint64)
    index_labels = forest.labels(list(shingles[:, :90]))
    query_labels = forest.labels(list(shingles[:, 10:]))
    observed_recall = (
        forest.search(index_labels, query_labels, np.eye(600, dtype=bool)).sum() / 600
    )
    assert observed_recall == pytest.approx(
        forest.recall_at(forest.ascent[-1]), abs=0.05
    )
    assert (
        all(forest.recall_at(level) < recall for level in forest.ascent[:-1])
        and observed_recall > recall - 0.05
    )


def test_lsh_forest_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="more trees"):
        LSHForest(threshold=0.1, trees=2)


def test_connected_components_on_long_shuffled_path_and_star(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((1000, leaf) for leaf in range(900, 1001))]
    roots = dict(connected_components(make_df(spark, edges, "a int, b int")).collect())
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        range(901, 1001), 900
    )
