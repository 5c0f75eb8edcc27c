"""Shuffle and storage costs of the title operators must scale with terms per block, not entries times vector width."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.operators import tfidf
from lotwise.operators.clustering import fit_kmeans, assign_ward_clusters
from lotwise.operators.tfidf import Vocabulary
from lotwise.operators.title_matrix import TitleMatrix, to_list_array
from lotwise.storage import TempCheckpoints

TITLES, WORDS = 6000, 8


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def list_checkpoint_files(spark) -> set[Path]:
    return set(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).rglob("part-*")
    )


@pytest.fixture
def vectors(spark):
    word_exprs = ", ".join(
        f"concat('w', pmod(hash(id, {position}), 150))" for position in range(WORDS)
    )
    titles_df = spark.range(TITLES).selectExpr(
        "id", f"concat_ws(' ', {word_exprs}) AS name"
    )
    vocabulary = Vocabulary.fit(
        titles_df, spark.range(0).selectExpr("string(id) AS word")
    )
    return lambda: vocabulary.transform(titles_df)


def test_block_projection_matches_dense_product_for_long_empty_and_null_id_titles(
    spark,
):
    rng = np.random.default_rng(0)
    dense = rng.random((5, 700)) * (rng.random((5, 700)) < 0.02)
    directions = rng.random((700, 3))
    dense[0], dense[1], directions[0], ids = 0.5, 0, 0, [7, -1, None, 3, 4]
    entries = [
        (ids[row], f"w{term}", float(dense[row, term]))
        for row, term in zip(*dense.nonzero())
    ]
    matrix = TitleMatrix.of(
        spark.createDataFrame(
            [*entries, (-1, None, 0.0)], "id int, term string, weight double"
        )
    )
    term_vectors = [(f"w{term}", directions[term].tolist()) for term in range(1, 700)]
    blocks = matrix.beside(
        (spark.createDataFrame(term_vectors, "term string, numbers array<double>"), 3)
    )
    projected_df = matrix.title_rows(
        blocks,
        lambda block, basis: {"dots": to_list_array(block.project(basis))},
        "dots array<double>",
    )
    actual = dict(projected_df.collect())
    assert np.allclose([actual[title_id] for title_id in ids], dense @ directions)


def test_kmeans_shuffles_less_than_one_distance_per_title_and_centroid(
    spark, vectors, configure
):
    configure("spark.lotwise.broadcastBytes", 0)
    centroids, _ = fit_kmeans(vectors().filter("id < 300"), 50)
    vectors_df = vectors().checkpoint()
    bytes_before = get_shuffle_write_bytes(spark)
    assert len(centroids.nearest(vectors_df).collect()) == TITLES
    assert get_shuffle_write_bytes(spark) - bytes_before < TITLES * 50 * 8


def test_ward_clustering_does_not_checkpoint_full_coordinates(spark, vectors):
    points_df = spark.range(2000).selectExpr(
        "id", "transform(sequence(1, 50), at -> hash(id, at) / 2e9) AS coordinates"
    )
    files_before = list_checkpoint_files(spark)
    clustered_df = assign_ward_clusters(points_df, 4, pieces=16)
    assert clustered_df.select("group").distinct().count() == 4
    assert (
        sum(file.stat().st_size for file in list_checkpoint_files(spark) - files_before)
        < 2000 * 50 * 8
    )


def test_tfidf_partitions_stay_close_to_max_titles_per_task(vectors, monkeypatch):
    monkeypatch.setattr(tfidf, "_MAX_TITLES_PER_TASK", 300)
    partition_counts = (
        vectors()
        .groupBy(F.spark_partition_id())
        .agg(F.count_distinct("id").alias("titles"))
        .collect()
    )
    assert (
        sum(row.titles for row in partition_counts) == TITLES
        and max(row.titles for row in partition_counts) < 400
    )


def test_extra_kmeans_iterations_add_no_per_title_shuffle_or_checkpoint_cost(
    spark, monkeypatch
):
    num_titles = 40_000
    entries_df = spark.range(num_titles).selectExpr(
        "id", "concat('w', pmod(hash(id), 30)) AS term", "1D AS weight"
    )
    matrix, costs = TitleMatrix.of(entries_df), []
    monkeypatch.setattr("lotwise.operators.clustering._SETTLED_SHARE", -1)
    for steps in (1, 3):
        monkeypatch.setattr("lotwise.operators.clustering._MAX_EXACT_STEPS", steps)
        bytes_before = get_shuffle_write_bytes(spark)
        files_before = list_checkpoint_files(spark)
        _, assignments_df = fit_kmeans(matrix, 5)
        costs.append(
            (
                get_shuffle_write_bytes(spark) - bytes_before,
                len(list_checkpoint_files(spark) - files_before),
            )
        )
        assert assignments_df.count() == num_titles
    assert costs[1][0] - costs[0][0] < 2 * num_titles and costs[1][1] <= costs[0][1] + 1


def test_matrix_from_titles_matches_matrix_from_entries_with_under_half_the_shuffle(
    spark,
):
    def collect_entries(matrix: TitleMatrix) -> dict:
        entries_by_id = {}
        for block in matrix.blocks.values().collect():
            pairs = iter(
                zip(block.terms.take(block.columns).to_pylist(), block.weights.tolist())
            )
            entries_by_id |= {
                title_id: [next(pairs) for _ in range(n)]
                for title_id, n in zip(block.ids.to_pylist(), block.lengths)
            }
        return entries_by_id

    word_exprs = ", ".join(
        f"concat('w', pmod(hash(id, {position}), 150))" for position in range(WORDS)
    )
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, "w1 W1"),
        (-4, "été w2 zz"),
        (-4, "w2"),
        (None, "w3"),
        (-5, "w4 w5 " * 300),
    ]
    generated_df = spark.range(TITLES).selectExpr(
        "id", f"concat_ws(' ', {word_exprs}) AS name"
    )
    titles_df = generated_df.union(
        spark.createDataFrame(edge_cases, "id bigint, name string")
    )
    vocabulary = Vocabulary.fit(titles_df, spark.sql("SELECT 'w1' AS word"))
    bytes_before = get_shuffle_write_bytes(spark)
    expected = collect_entries(TitleMatrix.of(vocabulary.transform(titles_df)))
    bytes_after_baseline = get_shuffle_write_bytes(spark)
    with TempCheckpoints() as checkpoints:
        assert collect_entries(vocabulary.matrix(titles_df, checkpoints)) == expected
    assert (
        get_shuffle_write_bytes(spark) - bytes_after_baseline
        < (bytes_after_baseline - bytes_before) / 2
    )


def test_ward_clustering_shuffles_coordinates_only_once(spark):
    points_df = spark.range(8000).selectExpr(
        "id", "transform(sequence(1, 50), at -> hash(id, at) / 2e9) AS coordinates"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assign_ward_clusters(points_df, 2, pieces=4)
    assert get_shuffle_write_bytes(spark) - bytes_before < 1.5 * 8000 * 50 * 8
