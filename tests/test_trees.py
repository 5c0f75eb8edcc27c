"""Check the distributed tree learners against a brute-force reference that tries every split of the raw values."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwise.models import training_set
from lotwise.models.adaboost import AdaBoost
from lotwise.models.boosting import GradientBoosting, FitSpec, boost
from lotwise.models.catalog import load_model
from lotwise.models.forest import RandomForest
from lotwise.models.linear import LeastSquares
from lotwise.models.training_set import CheckpointedBlocks, TrainingSet, hash_uniform
from lotwise.models.trees import TreeSettings, find_leaves
from lotwise.operators.splits import Holdout, TrainingSubset
from tests.support import rmse

FEATURES = ["a", "b", "c"]
HUBER_BOOSTING = GradientBoosting(
    TreeSettings(max_depth=7, min_leaf=2, feature_share=0.7),
    iterations=3,
    row_share=0.8,
    huber_quantile=0.9,
)


def make_rows(num_rows: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    a, b, c = (
        rng.integers(0, cardinality, num_rows).astype(float)
        for cardinality in (40, 12, 2)
    )
    target = np.sin(a / 6) + c * b / 8 + rng.standard_t(3, num_rows) / 10
    ranks = np.arange(1, num_rows + 1)
    return pd.DataFrame(
        {
            "listing_id": ranks * 3 - 50,
            "train_rank": ranks,
            "a": a,
            "b": b,
            "c": c,
            "y": target,
        }
    )


ROWS = make_rows(600, seed=0)
FEATURE_MATRIX = ROWS[FEATURES].to_numpy()


def make_training_set(spark, rows: pd.DataFrame) -> TrainingSet:
    return TrainingSet(
        Holdout(spark.createDataFrame(rows.assign(subset="train")), len(rows)),
        FEATURES,
        "y",
    )


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    return make_training_set(spark, ROWS)


def collect_predictions(model, df) -> np.ndarray:
    return model.predict(df, "p").toPandas().sort_values("listing_id").p.to_numpy()


def compute_reference_leaves(
    target: np.ndarray, settings: TreeSettings, weight: np.ndarray | None = None
) -> list[np.ndarray]:
    """Grow a tree best-first using exhaustive split search and return the row indices of each leaf."""
    weight = np.ones(len(target)) if weight is None else weight

    def compute_sse(rows):
        return (
            weight[rows]
            @ (target[rows] - np.average(target[rows], weights=weight[rows])) ** 2
        )

    def find_best_split(rows, depth):
        candidates = [(0.0, ())]
        for column in (
            FEATURE_MATRIX[rows].T
            if depth < settings.max_depth and len(rows) >= settings.min_split
            else ()
        ):
            for children in (
                (rows[column <= threshold], rows[column > threshold])
                for threshold in np.unique(column)
            ):
                if min(map(len, children)) >= settings.min_leaf:
                    candidates.append(
                        (compute_sse(rows) - sum(map(compute_sse, children)), children)
                    )
        return *max(candidates, key=lambda candidate: candidate[0]), rows, depth

    leaves = [find_best_split(np.arange(len(target)), 0)]
    while len(leaves) != settings.max_leaves and leaves[-1][0] > 1e-12:
        _, children, _, depth = leaves.pop()
        leaves = sorted(
            [*leaves, *(find_best_split(rows, depth + 1) for rows in children)],
            key=lambda leaf: leaf[0],
        )
    return [rows for _, _, rows, _ in leaves]


@pytest.mark.parametrize("branch_rows", [0, 100_000])
@pytest.mark.parametrize(
    "tree",
    [
        TreeSettings(max_depth=4, min_leaf=9, min_split=40),
        TreeSettings(max_leaves=11, min_leaf=20),
    ],
)
def test_squared_loss_boosting_matches_reference(data, tree, branch_rows):
    expected = np.full(len(ROWS), ROWS.y.mean())
    for _ in range(3):
        residuals = ROWS.y.to_numpy() - expected
        for rows in compute_reference_leaves(residuals, tree):
            expected[rows] += 0.5 * residuals[rows].mean()
    model = GradientBoosting(tree, iterations=3, rate=0.5, branch_rows=branch_rows).fit(
        data
    )
    assert collect_predictions(model, data.rows) == pytest.approx(expected, abs=1e-4)


def test_huber_step_matches_friedman_update(data):
    tree = TreeSettings(max_depth=3, min_leaf=10)
    median = np.quantile(ROWS.y, 0.5, method="inverted_cdf")
    model = GradientBoosting(tree, iterations=1, rate=1.0, huber_quantile=0.8).fit(data)
    initial_predictions = model.after(0).predict_matrix(FEATURE_MATRIX)
    assert initial_predictions == pytest.approx(median, abs=0.02)
    residuals = ROWS.y.to_numpy() - initial_predictions
    expected = initial_predictions.copy()
    threshold = np.quantile(np.abs(residuals), 0.8, method="inverted_cdf")
    for rows in compute_reference_leaves(residuals.clip(-threshold, threshold), tree):
        leaf_median = np.quantile(residuals[rows], 0.5, method="inverted_cdf")
        expected[rows] += (
            leaf_median
            + (residuals[rows] - leaf_median).clip(-threshold, threshold).mean()
        )
    assert model.predict_matrix(FEATURE_MATRIX) == pytest.approx(expected, abs=1e-3)


def test_huber_loss_is_robust_to_price_outliers(spark):
    outlier_data = make_training_set(
        spark, ROWS.assign(y=ROWS.y.where(ROWS.index >= 12, 80.0))
    )
    test_rows = make_rows(600, seed=1)
    squared_learner = GradientBoosting(
        TreeSettings(max_depth=4, min_leaf=10), iterations=8, rate=0.4
    )
    huber_rmse, squared_loss_rmse = (
        rmse(
            test_rows.y,
            learner.fit(outlier_data).predict_matrix(test_rows[FEATURES].to_numpy()),
        )
        for learner in (replace(squared_learner, huber_quantile=0.95), squared_learner)
    )
    assert huber_rmse < 0.3 and huber_rmse < squared_loss_rmse / 5


def test_model_is_independent_of_block_size_and_branch_rows(data, monkeypatch):
    expected = HUBER_BOOSTING.fit(data).predict_matrix(FEATURE_MATRIX)
    assert np.array_equal(
        replace(HUBER_BOOSTING, branch_rows=0).fit(data).predict_matrix(FEATURE_MATRIX),
        expected,
    )
    monkeypatch.setattr(training_set, "_MAX_BLOCK_ROWS", 34)
    assert data.blocks().getNumPartitions() == 18
    assert np.array_equal(
        replace(HUBER_BOOSTING, branch_rows=150)
        .fit(data)
        .predict_matrix(FEATURE_MATRIX),
        expected,
    )


def test_training_recovers_from_loss_of_all_cached_blocks(data, monkeypatch):
    learner = replace(HUBER_BOOSTING, iterations=12)
    original_advance = CheckpointedBlocks.advance
    expected = learner.fit(data).predict_matrix(FEATURE_MATRIX)

    def unpersist_and_advance(self, update_fn):
        self.blocks.unpersist(blocking=True)
        original_advance(self, update_fn)

    monkeypatch.setattr(CheckpointedBlocks, "advance", unpersist_and_advance)
    assert np.array_equal(learner.fit(data).predict_matrix(FEATURE_MATRIX), expected)


def test_batched_fits_match_separate_fits_and_ignore_held_out_rows(spark, data):
    subsets = [
        TrainingSubset(600, range(101, 301)),
        TrainingSubset(250, range(1, 51)),
        TrainingSubset(3, range(1, 4)),
    ]
    batched_models = HUBER_BOOSTING.fit_each(data, subsets)
    permuted_rows = ROWS.assign(
        y=np.concatenate([ROWS.y[:100], ROWS.y[100:300][::-1], ROWS.y[300:]])
    )
    separate_model = HUBER_BOOSTING.fit_each(
        make_training_set(spark, permuted_rows), subsets[:1]
    )[0]
    assert np.array_equal(
        separate_model.predict_matrix(FEATURE_MATRIX),
        batched_models[0].predict_matrix(FEATURE_MATRIX),
    )

    staged_errors = boost(
        data, [FitSpec(HUBER_BOOSTING, subset) for subset in subsets], 3, measure=[1, 3]
    ).errors
    for iterations, errors in staged_errors.items():
        predictions = batched_models[1].after(iterations).predict_matrix(FEATURE_MATRIX)
        squared_errors = (predictions - ROWS.y) ** 2
        assert errors[1] == pytest.approx(
            (squared_errors[50:250].mean(), squared_errors[:50].mean()), rel=1e-4
        )
        assert errors[2].train_mse is None


def test_trees_respect_max_leaves_and_min_leaf_size(data):
    model = GradientBoosting(
        TreeSettings(max_leaves=31, min_leaf=12, feature_share=0.4), iterations=3
    ).fit(data)
    for tree in model.trees[1:]:
        _, leaf_sizes = np.unique(
            find_leaves(tree, model.grid.to_bins(FEATURE_MATRIX)), return_counts=True
        )
        assert (
            len(tree) == 2 * len(leaf_sizes) - 1
            and len(leaf_sizes) <= 31
            and leaf_sizes.min() >= 12
        )


@pytest.mark.parametrize("branch_rows", [40, 100_000])
def test_fully_grown_tree_predicts_mean_per_feature_vector_on_skewed_data(
    spark, branch_rows
):
    rows = ROWS.copy()
    rows.loc[:200, FEATURES] = (7.0, 3.0, 1.0)
    skewed_data = make_training_set(spark, rows)
    model = RandomForest(trees=1, bootstrap=False, branch_rows=branch_rows).fit(
        skewed_data
    )
    assert collect_predictions(model, skewed_data.rows) == pytest.approx(
        rows.groupby(FEATURES).y.transform("mean"), abs=1e-4
    )


def test_forest_outperforms_single_tree_on_unseen_rows(spark, data):
    test_rows = make_rows(600, seed=1)
    test_df = spark.createDataFrame(test_rows)
    forest = RandomForest(trees=20).fit(data)
    forest_predictions = collect_predictions(forest, test_df)
    tree_predictions = collect_predictions(RandomForest(1, False).fit(data), test_df)
    assert rmse(test_rows.y, forest_predictions) < 0.95 * rmse(
        test_rows.y, tree_predictions
    )


def test_forest_predictions_match_across_broadcast_batched_and_row_routed_scoring(
    data, configure, monkeypatch
):
    model = RandomForest(trees=6, branch_rows=100).fit(data)
    assert (
        "Exchange"
        not in model.predict(data.rows, "p")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    expected = collect_predictions(model, data.rows)
    tree_sizes = sorted(
        size
        for _, size in model.pieces.groupBy("tree")
        .agg(F.sum(F.length("nodes")))
        .collect()
    )
    monkeypatch.setattr("lotwise.models.forest._ROWS_PER_LANE", 10)
    for broadcast_limit in (2 * tree_sizes[-1], tree_sizes[2], 1000):
        configure("spark.lotwise.broadcastBytes", broadcast_limit)
        assert np.array_equal(collect_predictions(model, data.rows), expected)


def test_fit_raises_when_upper_tree_levels_exceed_size_limit(data, monkeypatch):
    monkeypatch.setattr("lotwise.models.growth._MOST_CROWN_BYTES", 200)
    with pytest.raises(ValueError, match="too large"):
        RandomForest(trees=1, branch_rows=1).fit(data)


def test_tree_separates_all_distinct_values_given_enough_bins(spark):
    rows = make_rows(3000, seed=3).assign(
        a=np.arange(3000.0), b=0.0, c=0.0, y=np.arange(3000.0) / 7
    )
    high_cardinality_data = make_training_set(spark, rows)
    model = RandomForest(trees=1, bootstrap=False, tree=TreeSettings(bins=4096)).fit(
        high_cardinality_data
    )
    assert collect_predictions(model, high_cardinality_data.rows) == pytest.approx(
        rows.y, abs=1e-3
    )


def test_price_outlier_does_not_reduce_precision_for_other_rows(spark):
    rows = ROWS.assign(a=ROWS.c, b=0.0, y=20 + 80 * ROWS.c)
    rows.loc[0, ["a", "y"]] = 2.0, 1e8
    model = GradientBoosting(TreeSettings(max_depth=2), iterations=8, rate=0.8).fit(
        make_training_set(spark, rows)
    )
    # Every tree separates the three prices, so each iteration scales every residual by 1 - rate = 0.2.
    expected = rows.y + (rows.y.mean() - rows.y) * 0.2**8
    assert model.predict_matrix(rows[FEATURES].to_numpy()) == pytest.approx(
        expected, abs=1e-3
    )


def test_adaboost_reweights_rows_for_each_tree(data):
    model = AdaBoost(iterations=3, rate=1.0, tree_depth=2).fit(data)
    target = ROWS.y.to_numpy()
    sample_weight = np.ones(len(ROWS))
    expected = np.zeros(len(ROWS))
    assert len(model.members) == 3
    for estimator, estimator_weight in zip(model.members, model.votes):
        for rows in compute_reference_leaves(
            target, TreeSettings(max_depth=2), sample_weight
        ):
            expected[rows] = np.average(target[rows], weights=sample_weight[rows])
        loss = np.abs(target - expected) / np.abs(target - expected).max()
        beta = sample_weight @ loss / (sample_weight @ (1 - loss))
        assert estimator.predict_matrix(FEATURE_MATRIX) == pytest.approx(
            expected, abs=1e-4
        )
        assert estimator_weight == pytest.approx(-np.log(beta), rel=1e-4)
        sample_weight *= beta ** (1 - loss)


def test_adaboost_stops_early_on_perfect_or_uninformative_fit(spark):
    linear_rows = ROWS.assign(y=2 * ROWS.a - ROWS.b)
    uninformative_rows = ROWS.assign(a=1.0, b=1.0, c=1.0, y=[0.0, 1.0] * 300)
    for rows, expected in ((linear_rows, linear_rows.y), (uninformative_rows, 0.5)):
        model = AdaBoost().fit(make_training_set(spark, rows))
        assert len(model.members) == 1
        assert model.predict_matrix(rows[FEATURES].to_numpy()) == pytest.approx(
            expected, abs=1e-9
        )


@pytest.mark.parametrize(
    "learner",
    [
        HUBER_BOOSTING,
        RandomForest(trees=3),
        LeastSquares(),
        AdaBoost(iterations=2),
        AdaBoost(2, tree_depth=2),
    ],
)
def test_reloaded_model_predictions_match_regardless_of_column_order(
    spark, data, tmp_path, learner
):
    model = learner.fit(data)
    model.save(spark, str(tmp_path))
    reordered_df = data.rows.select(*reversed(data.rows.columns))
    assert np.array_equal(
        collect_predictions(load_model(spark, str(tmp_path)), reordered_df),
        collect_predictions(model, data.rows),
    )


def test_binning_balances_high_cardinality_features_and_isolates_rare_values(spark):
    rows = make_rows(5120, seed=2).assign(
        a=np.exp(np.arange(5120) / 200), c=[1.0] + [2.0] * 5119
    )
    bins = make_training_set(spark, rows).grid(256).to_bins(rows[FEATURES].to_numpy())
    assert len(np.unique(bins[:, 0])) == 256 and np.bincount(bins[:, 0]).max() <= 30
    assert list(np.bincount(bins[:, 2])) == [1, 5119]


def test_hash_uniform_is_uniform_and_uncorrelated_across_seeds():
    first, second = (hash_uniform(np.arange(-5000, 5000), seed) for seed in (42, 43))
    assert np.histogram(first, 10, (0, 1))[0] == pytest.approx(1000, rel=0.1)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.03
