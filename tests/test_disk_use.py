"""Test that long-running jobs clean up the shuffle and checkpoint files of completed steps."""

import hashlib
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.models import forest
from lotwise.models.catalog import load_model
from lotwise.models.trees import TreeSettings
from lotwise.operators.splits import split_holdout
from lotwise.storage import TempCheckpoints, checkpoint
from tests.test_title_costs import list_checkpoint_files
from tests.test_trees import (
    HUBER_BOOSTING,
    ROWS,
    collect_predictions,
    make_training_set,
)


@pytest.fixture(scope="module")
def data(spark):
    training_set = make_training_set(spark, ROWS)
    training_set.grid(TreeSettings.bins)
    return training_set


def live_shuffles(spark) -> set[str]:
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    return set(tracker.shuffleStatuses().keys().mkString(" ").split())


def size(files: set[Path]) -> int:
    return sum(file.stat().st_size for file in files)


def test_holdout_split_does_not_retain_shuffle_or_hashes(spark):
    listings_df = checkpoint(spark.range(20_000).toDF("listing_id"))
    shuffles_before = live_shuffles(spark)
    files_before = list_checkpoint_files(spark)
    split_df = split_holdout(listings_df).rows
    # Allow one shuffle for the partition counts, which has one row per partition.
    assert len(live_shuffles(spark) - shuffles_before) <= 1
    assert size(list_checkpoint_files(spark) - files_before) < 16 * 20_000
    expected = sorted(
        range(20_000),
        key=lambda listing_id: hashlib.md5(f"42:{listing_id}".encode()).hexdigest(),
    )
    assert [
        row.listing_id for row in split_df.orderBy("shuffle_rank").collect()
    ] == expected


def test_temp_checkpoints_deletes_only_its_own_checkpoints(spark):
    input_df = checkpoint(spark.range(5))
    files_before = list_checkpoint_files(spark)
    with TempCheckpoints() as temp_checkpoints:
        assert (
            temp_checkpoints.keep(input_df).count()
            == temp_checkpoints.keep(input_df.rdd).count()
            == 5
        )
        with pytest.raises(KeyError):
            temp_checkpoints.drop(input_df)
    assert not list_checkpoint_files(spark) - files_before and input_df.count() == 5


@pytest.mark.parametrize("branch_rows", [0, len(ROWS)])
def test_boosting_cleans_up_shuffles(spark, data, branch_rows):
    shuffles_before = live_shuffles(spark)
    model = replace(
        HUBER_BOOSTING, tree=TreeSettings(7), iterations=1, branch_rows=branch_rows
    ).fit(data)
    assert len(model.trees[1]) > 64 and not live_shuffles(spark) - shuffles_before


def test_batched_forest_training_cleans_up_shuffles_and_produces_same_trees(
    spark, data, monkeypatch
):
    estimator = forest.RandomForest(trees=4)
    shuffle_snapshots = []
    original_grow_branches = forest.grow_branches
    expected = sorted(estimator.fit(data).pieces.collect())
    shuffles_before = live_shuffles(spark)
    monkeypatch.setattr(forest, "_ROWS_PER_BATCH", 2 * data.count)
    monkeypatch.setattr(
        forest,
        "grow_branches",
        lambda *args: shuffle_snapshots.append(live_shuffles(spark))
        or original_grow_branches(*args),
    )
    assert sorted(estimator.fit(data).pieces.collect()) == expected
    assert (
        len(shuffle_snapshots) == 2
        and shuffle_snapshots[1] <= shuffle_snapshots[0]
        and not live_shuffles(spark) - shuffles_before
    )


def test_large_forest_prediction_cleans_up_shuffles_between_batches(
    spark, data, configure, monkeypatch
):
    model = forest.RandomForest(trees=3).fit(data)
    shuffle_snapshots = []
    original_batch_votes = forest.Forest._batch_votes
    expected = collect_predictions(model, data.rows)
    max_tree_bytes = max(
        tree_bytes
        for _, tree_bytes in model.pieces.groupBy("tree")
        .agg(F.sum(F.length("nodes")))
        .collect()
    )
    configure("spark.lotwise.broadcastBytes", max_tree_bytes)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(
        forest.Forest,
        "_batch_votes",
        lambda *args: shuffle_snapshots.append(live_shuffles(spark))
        or original_batch_votes(*args),
    )
    assert np.array_equal(collect_predictions(model, data.rows), expected)
    assert len(shuffle_snapshots) == 2 and shuffle_snapshots[1] <= shuffle_snapshots[0]


def test_moving_forest_overwrites_saved_model_and_deletes_checkpoints(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(forest, "_ROWS_PER_BATCH", data.count)
    files_before = list_checkpoint_files(spark)
    model = forest.RandomForest(trees=2).fit(data)
    expected = sorted(model.pieces.collect())
    model.save(spark, str(tmp_path))
    moved_model = model.move_to(spark, str(tmp_path))
    assert not list_checkpoint_files(spark) - files_before
    assert (
        sorted(moved_model.pieces.collect())
        == sorted(load_model(spark, str(tmp_path)).pieces.collect())
        == expected
    )
