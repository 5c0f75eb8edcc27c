"""Compare the linear models with NumPy reference implementations on the full feature table."""

from functools import cache

import numpy as np
import pandas as pd
import pytest
from lotwise.operators.features import TABULAR_FEATURES
from lotwise.plans import features_sql, linear
from tests.support import assert_same_rows, report, rmse, rmsle, collect_rows, run_sql

FEATURES = list(TABULAR_FEATURES)


@cache
def feature_table(source: str) -> pd.DataFrame:
    folds = pd.DataFrame(run_sql(source, features_sql.FOLD_ASSIGNMENT))
    return pd.DataFrame(run_sql(source, features_sql.HOLDOUT_FEATURES)).merge(
        folds, "left", "listing_id"
    )


def load_subset(source: str, name: str) -> pd.DataFrame:
    return feature_table(source).query("subset == @name")


def fit(
    df: pd.DataFrame, weights: np.ndarray | None = None, ridge: float = 0.0
) -> dict[str, float]:
    weights = np.ones(len(df)) if weights is None else weights
    nonconstant_cols = [name for name in FEATURES if np.ptp(df[name]) > 1e-9]
    design = (
        df[nonconstant_cols].assign(intercept=1.0).to_numpy()
        * np.sqrt(weights)[:, None]
    )
    augmented = np.vstack(
        [
            design,
            np.sqrt(ridge) * np.eye(len(nonconstant_cols), len(nonconstant_cols) + 1),
        ]
    )
    target = np.concatenate(
        [df.price_log * np.sqrt(weights), np.zeros(len(nonconstant_cols))]
    )
    scale = np.abs(augmented).max(axis=0)
    solution = np.linalg.lstsq(augmented / scale, target)[0] / scale
    return dict.fromkeys(FEATURES, 0.0) | dict(
        zip([*nonconstant_cols, "intercept"], solution)
    )


def predict(df: pd.DataFrame, coefficients: dict[str, float]) -> np.ndarray:
    return (
        df[FEATURES].to_numpy() @ [coefficients[name] for name in FEATURES]
        + coefficients["intercept"]
    )


def assert_lasso_optimum(
    matrix: np.ndarray, residuals: np.ndarray, coefficients, penalty: float
) -> None:
    assert residuals.mean() == pytest.approx(0, abs=1e-9)
    for neg_gradient, coefficient in zip(
        (matrix - matrix.mean(axis=0)).T @ residuals / len(matrix), coefficients
    ):
        assert (
            neg_gradient == pytest.approx(np.sign(coefficient) * penalty, abs=1e-6)
            if coefficient
            else abs(neg_gradient) <= penalty
        )


@pytest.mark.parametrize(
    ("job", "ridge"),
    [(linear.linear_price_model, 0.0), (linear.ridge_price_model, 1.0)],
)
def test_coefficients(spark, source, job, ridge):
    assert dict(job(spark, source).collect()) == pytest.approx(
        fit(load_subset(source, "train"), ridge=ridge), rel=1e-8
    )


def test_lasso_satisfies_kkt_conditions(spark, source, tmp_path):
    coefficients = dict(
        linear.lasso_price_model(spark, source, str(tmp_path)).collect()
    )
    train = load_subset(source, "train")
    residuals = train.price_log.to_numpy() - predict(train, coefficients)
    assert_lasso_optimum(
        train[FEATURES].to_numpy(),
        residuals,
        [coefficients[name] for name in FEATURES],
        0.5,
    )
    assert coefficients["trending"] == 0 and report(tmp_path, "lasso")[0]["converged"]


def test_scores(spark, source):
    coefficients = fit(load_subset(source, "train"))
    expected = []
    for name, subset_df in feature_table(source).groupby("subset"):
        predicted = predict(subset_df, coefficients)
        error = rmse(subset_df.price_log, predicted)
        scores = {
            "rmsle_log": rmsle(subset_df.price_log, predicted),
            "rmsle_price": rmsle(np.expm1(subset_df.price_log), np.expm1(predicted)),
            "clipped_rows": int((predicted < 0).sum()),
        }
        expected.append(
            {
                "subset": name,
                "listings": len(subset_df),
                "mse": error**2,
                "rmse": error,
                **scores,
            }
        )
    assert_same_rows(collect_rows(linear.linear_model_scores(spark, source)), expected)


def test_cross_validation(spark, source):
    train = load_subset(source, "train")
    folds = [train[train.fold5 == fold] for fold in range(5)]
    errors = [
        rmse(fold_df.price_log, predict(fold_df, fit(train.drop(fold_df.index))))
        for fold_df in folds
    ]
    summary = {"mean_rmse": float(np.mean(errors)), "std_rmse": float(np.std(errors))}
    expected = [
        {
            "fold": fold,
            "listings": len(fold_df),
            "neg_mse": -(error**2),
            "rmse": error,
            **summary,
        }
        for fold, (fold_df, error) in enumerate(zip(folds, errors))
    ]
    assert_same_rows(collect_rows(linear.linear_cv_scores(spark, source)), expected)


def test_adaboost(spark, source):
    train = load_subset(source, "train")
    test = load_subset(source, "test")
    sample_weights = np.full(len(train), 1 / len(train))
    estimator_preds = []
    estimator_weights = []
    for _ in range(50):
        coefficients = fit(train, sample_weights)
        errors = np.abs(train.price_log.to_numpy() - predict(train, coefficients))
        loss = errors / errors.max()
        beta = sample_weights @ loss / (1 - sample_weights @ loss)
        assert beta < 1
        estimator_preds.append(predict(test, coefficients))
        estimator_weights.append(-0.001 * np.log(beta))
        sample_weights *= beta ** (0.001 * (1 - loss))
        sample_weights /= sample_weights.sum()
    medians = [
        min(
            p
            for p in preds
            if (preds <= p) @ estimator_weights >= sum(estimator_weights) / 2
        )
        for preds in np.transpose(estimator_preds)
    ]
    expected = (
        test[["listing_id", "price_log"]]
        .assign(predicted_log=medians, rounds=50)
        .to_dict("records")
    )
    assert_same_rows(
        collect_rows(linear.adaboost_linear_prices(spark, source)), expected
    )
