"""Check the storage, shuffle and compute costs of random forests and batched boosting fits."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.models import adaboost, boosting, growth, trees
from lotwise.models.boosting import FitSpec, boost
from lotwise.models.compression import CompressedArray
from lotwise.models.forest import RandomForest
from lotwise.models.histograms import Histogram, decide_on_histograms
from lotwise.models.packing import pack_nodes, unpack_nodes
from lotwise.models.training_set import CheckpointedBlocks
from lotwise.models.trees import Rows, TreeSettings
from lotwise.operators.splits import TrainingSubset
from lotwise.session import ship_package
from tests.test_title_costs import list_checkpoint_files, get_shuffle_write_bytes
from tests.test_trees import (
    FEATURE_MATRIX,
    HUBER_BOOSTING,
    ROWS,
    make_rows,
    collect_predictions,
    make_training_set,
)


@pytest.fixture(scope="module")
def data(spark):
    return make_training_set(spark, ROWS)


def make_binned_rows(num_rows: int) -> Rows:
    rng = np.random.default_rng(0)
    bins = np.column_stack(
        [rng.integers(0, num_bins, num_rows) for num_bins in (256, 1, 2, 40, 3, 2)]
    ).astype(np.uint8)
    return Rows(
        bins,
        np.rint(rng.normal(bins[:, 3], 30) * 1000),
        rng.integers(1, 4, num_rows).astype(np.uint8),
    )


@pytest.mark.parametrize(
    "settings",
    [TreeSettings(), TreeSettings(12, 3, 9, feature_share=0.6, huber_threshold=4e4)],
)
def test_splits_from_rows_match_splits_from_histograms(settings):
    rows = make_binned_rows(6000)
    tree = trees.create_root()
    while (tree["state"] == trees.OPEN).any():
        leaf_ids = trees.find_leaves(tree, rows.bins)
        assert np.array_equal(
            leaf_ids,
            trees.find_leaves(tree, rows.bins, np.zeros(len(leaf_ids), np.intp)),
        )
        active = np.flatnonzero(tree["state"][leaf_ids] == trees.OPEN)
        tree_from_rows = trees.apply_splits(
            tree,
            trees.best_splits_from_rows(
                tree, rows.take(active), leaf_ids[active], settings
            ),
            settings,
        )
        splits = trees.best_splits(
            tree, trees.split_histogram(tree, rows, leaf_ids, settings), settings
        )
        tree = trees.apply_splits(tree, splits, settings)
        assert np.array_equal(tree_from_rows, tree)


def test_packed_nodes_take_under_a_quarter_of_raw_size_and_raw_nodes_stay_readable(
    data,
):
    packed = (
        RandomForest(trees=2)
        .fit(data)
        .pieces.orderBy(F.length("nodes").desc())
        .first()
        .nodes
    )
    nodes = unpack_nodes(packed)
    assert len(packed) < nodes.nbytes / 4 and pack_nodes(nodes) == packed
    assert np.array_equal(unpack_nodes(nodes.tobytes()), nodes)


def test_forest_over_broadcast_limit_is_not_collected_and_preserves_duplicate_ids(
    data, configure, monkeypatch
):
    model = RandomForest(trees=6, branch_rows=100).fit(data)
    duplicated_df = data.rows.union(data.rows)
    expected = collect_predictions(model, duplicated_df)
    original_collect = type(duplicated_df).collect

    def guarded_collect(df):
        assert "nodes" not in df.columns
        return original_collect(df)

    configure("spark.lotwise.broadcastBytes", 20_000)
    monkeypatch.setattr(type(duplicated_df), "collect", guarded_collect)
    assert np.array_equal(collect_predictions(model, duplicated_df), expected)


def boost_and_capture_states(data, fits, monkeypatch) -> tuple[list, list]:
    states = []
    original_exit = CheckpointedBlocks.__exit__
    monkeypatch.setattr(
        CheckpointedBlocks,
        "__exit__",
        lambda self, *_: states.extend(self.blocks.collect()) or original_exit(self),
    )
    return boost(data, fits, 2, keep=range(len(fits))).models, list(states)


def test_large_batch_is_partitioned_by_fit_and_stores_four_bytes_per_residual(
    spark, monkeypatch
):
    monkeypatch.setattr("lotwise.models.training_set._MAX_BLOCK_RESIDUALS", 9000)
    fits = [
        FitSpec(
            replace(HUBER_BOOSTING, tree=TreeSettings(2)), TrainingSubset(1000 * size)
        )
        for size in range(1, 9)
    ]
    _, states = boost_and_capture_states(
        make_training_set(spark, make_rows(9000, seed=4)), fits, monkeypatch
    )
    assert min(len(state.block.ids) for state in states) > 4000
    assert sum(
        residuals.nbytes for state in states for residuals in state.residuals.values()
    ) == 4 * 9000 * len(fits)


def test_fits_share_computation_only_while_their_trees_are_identical(data, monkeypatch):
    size_limits = (5, 4), (5, 10), (120, 10)
    learners = [
        replace(
            HUBER_BOOSTING,
            tree=TreeSettings(3, *min_sizes),
            iterations=2,
            branch_rows=0,
        )
        for min_sizes in size_limits
    ]
    models, states = boost_and_capture_states(
        data, [FitSpec(learner, data.everything) for learner in learners], monkeypatch
    )
    assert all(set(state.residuals) == {0, 2} for state in states)
    for learner, model in zip(learners, models):
        assert np.array_equal(
            model.predict_matrix(FEATURE_MATRIX),
            learner.fit(data).predict_matrix(FEATURE_MATRIX),
        )


def test_boosting_does_not_shuffle_rows_of_large_table(data, monkeypatch):
    learner = replace(HUBER_BOOSTING, iterations=1)
    expected = learner.fit(data).predict_matrix(FEATURE_MATRIX)
    monkeypatch.setattr(boosting, "_MOST_SHUFFLED_ROWS", len(ROWS) - 1)
    monkeypatch.setattr(
        growth, "grow_branches", lambda *_: pytest.fail("rows were shuffled")
    )
    assert np.array_equal(learner.fit(data).predict_matrix(FEATURE_MATRIX), expected)


@pytest.mark.parametrize(
    "array",
    [
        np.array([-0.0, 0.1, 2.0**80, np.nan, -np.inf]),
        np.arange(600, dtype=np.uint16).reshape(3, -1).T,
        np.arange(-9, 9)[::2],
        np.ones(1, np.uint8),
        np.zeros((0, 4), np.uint8),
    ],
)
def test_compression_is_lossless(array):
    restored = CompressedArray.of(array).array()
    assert (restored.dtype, restored.shape, restored.tobytes()) == (
        array.dtype,
        array.shape,
        array.tobytes(),
    )


def test_histogram_aggregation_shuffles_under_six_bytes_per_cell(spark):
    width, num_nodes, num_blocks = 512, 128, 3

    def build_histograms(block_id: int) -> list[tuple[int, Histogram]]:
        rng = np.random.default_rng(block_id)
        num_cells = width * num_nodes
        weights = rng.integers(1, 20, num_cells).astype(float)
        totals = np.rint(rng.normal(0, 1e5, num_cells))
        return [(0, Histogram(width, np.arange(num_cells), weights, totals))]

    ship_package(spark)
    bytes_before = get_shuffle_write_bytes(spark)
    block_ids_rdd = spark.sparkContext.range(num_blocks, numSlices=num_blocks)
    aggregated = decide_on_histograms(
        block_ids_rdd,
        build_histograms,
        lambda _, histogram: histogram.totals,
        num_nodes,
    )
    assert np.array_equal(
        aggregated[0],
        sum(build_histograms(block_id)[0][1].totals for block_id in range(num_blocks)),
    )
    assert (
        get_shuffle_write_bytes(spark) - bytes_before
        < 6 * width * num_nodes * num_blocks
    )


def test_forest_shuffles_under_four_bytes_per_row_and_tree(spark):
    large_data = make_training_set(spark, make_rows(6000, seed=5))
    forest = RandomForest(trees=60, tree=TreeSettings(max_depth=3))
    large_data.grid(forest.tree.bins)
    bytes_before = get_shuffle_write_bytes(spark)
    assert forest.fit(large_data).pieces.filter("node > 0").count() == 2 * forest.trees
    assert (
        get_shuffle_write_bytes(spark) - bytes_before
        < 4 * large_data.count * forest.trees
    )


@pytest.mark.parametrize(("rate", "most_passes"), [(0.001, 7), (1.0, 12)])
def test_adaboost_aggregates_all_levels_in_one_pass_and_matches_level_wise_growth(
    data, monkeypatch, rate, most_passes
):
    learner = adaboost.AdaBoost(iterations=4, rate=rate, tree_depth=3)
    passes = []
    monkeypatch.setattr(
        growth,
        "decide_on_histograms",
        lambda *args: passes.append(1) or decide_on_histograms(*args),
    )
    model = learner.fit(data)
    assert len(model.members) == 4 and len(passes) <= most_passes

    def grow_level_wise(blocks, sample, settings, _):
        return [growth.grow_trees(blocks, sample, {0: settings}, branch_rows=0)[0]]

    monkeypatch.setattr(adaboost, "grow_like", grow_level_wise)
    assert model.describe() == learner.fit(data).describe()


@pytest.mark.parametrize(("rows", "batches"), [(300_000, 1), (5_000_000, 10)])
def test_fits_are_batched_up_to_residual_limit(data, monkeypatch, rows, batches):
    fits = [
        FitSpec(replace(HUBER_BOOSTING, tree=TreeSettings(3)), TrainingSubset(size))
        for size in range(1000)
    ]
    batch_sizes = []

    def record_batch_size(_, batch, iterations, measure):
        batch_sizes.append(len(batch))
        return boosting.BoostingResult([], {iterations: batch})

    monkeypatch.setattr(data, "count", rows)
    monkeypatch.setattr(boosting, "boost", record_batch_size)
    assert boosting.staged_errors(data, fits, [2]) == {2: fits}
    assert len(batch_sizes) == batches


def test_checkpointed_blocks_retain_at_most_two_checkpoints_and_preserve_input_checkpoint(
    spark,
):
    input_rdd = spark.sparkContext.parallelize([0], 1)
    input_rdd.checkpoint()
    input_rdd.count()
    files_before = list_checkpoint_files(spark)
    with CheckpointedBlocks(input_rdd, every=2) as checkpointed:
        for step in range(9):
            assert checkpointed.blocks.collect() == [step]
            assert 1 <= len(list_checkpoint_files(spark) - files_before) <= 2
            checkpointed.blocks.unpersist(blocking=True)
            checkpointed.advance(lambda x: x + 1)
    assert not list_checkpoint_files(spark) - files_before
    assert input_rdd.collect() == [0]


def test_fits_with_same_sampling_share_row_mask_and_sampled_bins(data, monkeypatch):
    fits = [
        FitSpec(
            replace(HUBER_BOOSTING, tree=TreeSettings(2), rate=rate), data.everything
        )
        for rate in (0.1, 0.5)
    ]
    _, states = boost_and_capture_states(
        data, [*fits, FitSpec(fits[0].settings, TrainingSubset(300))], monkeypatch
    )
    for state in states:
        assert state.drawn[0] is state.drawn[1] is not state.drawn[2]
        first_sample, second_sample, subset_sample = (
            boosting._get_sampled_rows(range(3), state, fit_index)
            for fit_index in range(3)
        )
        assert first_sample.bins is second_sample.bins and not np.array_equal(
            first_sample.target, second_sample.target
        )
        assert np.array_equal(subset_sample.bins, state.block.features[state.drawn[2]])


def test_non_binding_size_limits_need_no_extra_split_search(data, monkeypatch):
    calls = []
    for name in ("best_splits", "apply_splits"):
        monkeypatch.setattr(
            trees,
            name,
            lambda *args, original=getattr(trees, name): calls.append(1)
            or original(*args),
        )
    learners = [
        replace(HUBER_BOOSTING, tree=TreeSettings(1, min_leaf))
        for min_leaf in range(1, 10)
    ]
    boost(data, [FitSpec(learner, data.everything) for learner in learners], 1)
    assert len(calls) == 2


def test_best_splits_per_variant_matches_separate_searches():
    rows, tree = make_binned_rows(3000), trees.create_root()
    variants = [
        TreeSettings(8, min_leaf, min_split)
        for min_split in (80, 2, 200)
        for min_leaf in (1, 30, 5)
    ]
    while (tree["state"] == trees.OPEN).any():
        histogram = trees.split_histogram(
            tree, rows, trees.find_leaves(tree, rows.bins), variants[0]
        )
        splits_by_variant = trees.best_splits_per_variant(tree, histogram, variants).T
        assert np.array_equal(
            splits_by_variant,
            [trees.best_splits(tree, histogram, variant) for variant in variants],
        )
        tree = trees.apply_splits(tree, splits_by_variant[0], variants[0])


def test_tiles_are_packed_evenly_into_default_parallelism_partitions(
    spark, data, monkeypatch
):
    fits = [FitSpec(HUBER_BOOSTING, TrainingSubset(25 * size)) for size in range(1, 25)]
    partition_sizes = []
    expected = boost(data, fits, 0, measure=[0]).errors
    original_exit = CheckpointedBlocks.__exit__

    def record_partition_sizes(states, *_):
        partition_sizes.extend(states.blocks.glom().map(len).collect())
        original_exit(states)

    monkeypatch.setattr("lotwise.models.training_set._MAX_BLOCK_RESIDUALS", len(ROWS))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    monkeypatch.setattr(CheckpointedBlocks, "__exit__", record_partition_sizes)
    assert (
        boost(data, fits, 0, measure=[0]).errors == expected
        and partition_sizes == [4] * 6
    )


def test_forest_core_share_limits_parallelism_without_changing_trees(
    spark, data, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    all_cores_df, half_cores_df = (
        RandomForest(trees=4, core_share=share).fit(data).pieces for share in (1.0, 0.5)
    )
    task_counts = [
        df.filter("node > 0").select(F.spark_partition_id()).distinct().count()
        for df in (all_cores_df, half_cores_df)
    ]
    assert task_counts[1] <= 3 < task_counts[0] and sorted(
        half_cores_df.collect()
    ) == sorted(all_cores_df.collect())


@pytest.mark.parametrize("shape", [(50, 4), (50, 1), (1, 4)])
def test_compression_preserves_column_major_bin_layout(shape):
    bins = np.asfortranarray(np.random.default_rng(0).integers(0, 256, shape, np.uint8))
    restored = CompressedArray.of(bins).array()
    assert restored.flags.f_contiguous and np.array_equal(restored, bins)
