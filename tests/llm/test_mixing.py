import random
from collections import Counter

import numpy as np
import pytest

from lotwise.llm import jobs
from lotwise.llm.hashing import permute
from lotwise.llm.mixing import Mix, compute_document_sizes
from tests.llm.support import (
    collect_after_executor_loss,
    make_df,
    keeps_clashing_columns,
    with_clashing_columns,
)
from tests.support import read_table_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {
    "hot": 1.0,
    "b": 2.0,
    "tiny": 5.0,
    None: 1.0,
    "unwanted": 0.0,
    "wordless": 1.0,
}


def reference_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: float
) -> dict:
    targets, uncapped_sources = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    excess = volume * sum(sizes.values())
    while excess > 0 and uncapped_sources:
        total_weight = sum(weights[source] for source in uncapped_sources)
        targets |= {
            source: targets[source] + excess * weights[source] / total_weight
            for source in uncapped_sources
        }
        capped_sources = {
            source
            for source in uncapped_sources
            if targets[source] > max_epochs * sizes[source]
        }
        excess = sum(
            targets[source] - max_epochs * sizes[source] for source in capped_sources
        )
        targets, uncapped_sources = (
            targets | {source: max_epochs * sizes[source] for source in capped_sources},
            uncapped_sources - capped_sources,
        )
    return targets


def corpus() -> list[tuple]:
    """Build a test corpus in which each word encodes its document ID and position."""
    rng = random.Random(0)
    sources = ["hot"] * 90 + ["b"] * 70 + [None] * 60 + ["unwanted", "unlisted"]
    sizes = [5000, *(rng.randint(1, 80) for _ in sources[1:])]
    docs = [
        (doc_id, "\t".join(f"{doc_id}:{i}" for i in range(sizes[doc_id])), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*docs, (300, "300:0", "tiny"), (301, None, "b"), (302, " \x0b", "wordless")]


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(make_df(spark, corpus(), DOCUMENT_SCHEMA))


def make_mix(docs, seed: int = 0) -> Mix:
    weights_df = make_df(
        docs.sparkSession, WEIGHTS.items(), "source string, weight double"
    )
    return Mix.draw(
        compute_document_sizes(docs),
        weights_df,
        volume=0.8,
        max_epochs=2.5,
        block_words=16,
        shard_blocks=8,
        seed=seed,
    )


@pytest.fixture(scope="module")
def mix(docs) -> Mix:
    return make_mix(docs)


@pytest.fixture(scope="module")
def usage(mix) -> list:
    return collect_after_executor_loss(mix.usage())


def test_sampled_word_counts_match_source_targets(usage):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in corpus():
        sizes[source] += len((text or "").split())
    targets = reference_targets(sizes, WEIGHTS, 0.8, 2.5)
    for row in usage:
        sampled_counts[row.source] += row.taken
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        epochs = row.target / max(row.source_size, 1)
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size
    assert len(usage) == len(corpus()) and sampled_counts == pytest.approx(
        targets, abs=0.5
    )


def test_blocks_have_fixed_length_and_contain_sampled_words(docs, mix, usage):
    blocks = mix.blocks(docs).collect()
    assert (
        len({(row.shard, row.slot) for row in blocks}) == len(blocks)
        and max(row.slot for row in blocks) == 7
    )
    assert (
        max(Counter(row.source for row in blocks if len(row.words) != 16).values()) <= 3
    )
    words_per_doc = Counter(
        int(word.split(":")[0]) for row in blocks for word in row.words
    )
    assert words_per_doc == Counter({row.doc_id: row.taken for row in usage})
    blocks_per_shard = Counter(row.shard for row in blocks if row.source == "b")
    assert len(set(blocks_per_shard.values())) > 3 and np.mean(
        list(blocks_per_shard.values())
    ) == pytest.approx(4, abs=0.3)


def test_documents_are_repeated_and_truncated_consistently_with_blocks(docs, mix):
    sampled_rows = mix.take(docs).collect()
    text_by_id = {doc_id: text for doc_id, text, _ in corpus()}
    block_word_counts = Counter(
        word for row in mix.blocks(docs).collect() for word in row.words
    )
    assert (
        Counter(word for row in sampled_rows for word in row.text.split("\t"))
        == block_word_counts
    )
    assert {row.text == text_by_id[row.doc_id] for row in sampled_rows} == {
        True,
        False,
    } and keeps_clashing_columns(sampled_rows)


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(
    spark, docs, usage, as_on_a_cluster
):
    assert Counter(
        make_mix(make_df(spark, corpus()[::-1], DOCUMENT_SCHEMA).repartition(5))
        .usage()
        .collect()
    ) == Counter(usage)
    assert Counter(make_mix(docs, seed=1).usage().collect()) != Counter(usage)


def test_mix_includes_duplicate_rows_and_null_ids(spark):
    docs = make_df(
        spark,
        [(1, "a b", "x"), (1, "a b", "x"), (None, "c", "x"), (2, "d " * 95, "y")],
        DOCUMENT_SCHEMA,
    )
    mix = jobs.build_mix(docs)
    assert Counter((row.doc_id, row.taken) for row in mix.usage().collect()) == {
        (1, 4): 2,
        (None, 2): 1,
        (2, 140): 1,
    }
    assert Counter(row.doc_id for row in mix.take(docs).collect()) == {
        1: 4,
        None: 2,
        2: 2,
    }
    assert Counter(
        word for row in mix.blocks(docs).collect() for word in row.words
    ) == dict(a=4, b=4, c=2, d=140)


def test_usage_reports_each_duplicate_empty_document(spark):
    docs = make_df(
        spark,
        [(1, None, "x"), (1, None, "x"), (1, "", "x"), (2, "a b", "x")],
        DOCUMENT_SCHEMA,
    )
    assert Counter(
        (row.doc_id, row.taken) for row in jobs.build_mix(docs).usage().collect()
    ) == {(1, 0): 3, (2, 3): 1}


def test_job_assigns_source_weights_in_code_point_order(spark, tiny):
    sizes = Counter()
    for doc in read_table_rows(tiny, "documents"):
        sizes[doc["source"]] += len(doc["text"].encode().split())
    targets = reference_targets(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    usage_pdf = jobs.mixed_sources(spark, tiny).toPandas()
    assert usage_pdf.groupby("source").target.max().to_dict() == pytest.approx(targets)
    assert usage_pdf.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, abs=0.5
    )
    assert (usage_pdf.taken <= 2 * usage_pdf["size"]).all()


def test_empty_input_returns_empty_mix(spark):
    assert jobs.build_mix(make_df(spark, [], DOCUMENT_SCHEMA)).usage().collect() == []


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_different_keys_produce_valid_uncorrelated_permutations(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        size < 1000
        or np.abs(np.corrcoef([first, second, np.arange(size)]) - np.eye(3)).max() < 0.1
    )
