"""Linear models of log price on the tabular features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.frames import from_records
from lotwise.models.catalog import LEARNERS
from lotwise.models.linear import LinearModel
from lotwise.models.training_set import TrainingSet
from lotwise.models.validation import FOLDS, cross_validate
from lotwise.operators.features import TABULAR_FEATURES, encode_holdout
from lotwise.operators.metrics import mse, rmse, rmsle
from lotwise.operators.splits import Holdout
from lotwise.plans.inputs import load_listing_holdout
from lotwise.sources.outputs import JobOutput
from lotwise.storage import checkpoint


def linear_price_model(spark: SparkSession, source: str) -> DataFrame:
    """Fit ordinary least squares (OLS) on log price and return the coefficients."""
    _, data = _prepare_training_data(spark, source)
    return _coefficients_to_df(data, LEARNERS["linear"].fit(data))


def ridge_price_model(spark: SparkSession, source: str) -> DataFrame:
    """Fit ridge regression (penalty 1) on log price and return the coefficients."""
    _, data = _prepare_training_data(spark, source)
    return _coefficients_to_df(data, LEARNERS["ridge"].fit(data))


def lasso_price_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit lasso regression (penalty 0.5) on log price, report whether it converged and return the coefficients."""
    _, data = _prepare_training_data(spark, source)
    lasso = LEARNERS["lasso"]
    model = lasso.fit(data)
    JobOutput(spark, output).report(
        "lasso", {"converged": model.converged, "max_iterations": lasso.max_iterations}
    )
    return _coefficients_to_df(data, model)


def adaboost_linear_prices(spark: SparkSession, source: str) -> DataFrame:
    """Predict test-set log prices with AdaBoost, using the weighted median of its linear base models."""
    holdout, data = _prepare_training_data(spark, source)
    model = LEARNERS["adaboost"].fit(data)
    predictions = model.predict(holdout.test, "predicted_log")
    return predictions.select(
        "listing_id",
        "price_log",
        "predicted_log",
        F.lit(len(model.members)).alias("rounds"),
    )


def linear_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute OLS error metrics for the train and test sets, on both the log and price scales."""
    holdout, data = _prepare_training_data(spark, source)
    predictions = (
        LEARNERS["linear"]
        .fit(data)
        .predict(holdout.rows.filter(F.lit(data.count > 0)), "predicted_log")
    )
    subsets = predictions.withColumn(
        "predicted_price", F.expm1("predicted_log")
    ).groupBy("subset")
    return subsets.agg(
        F.count("*").alias("listings"),
        mse("price_log", "predicted_log").alias("mse"),
        rmse("price_log", "predicted_log").alias("rmse"),
        rmsle("price_log", "predicted_log").alias("rmsle_log"),
        rmsle("price", "predicted_price").alias("rmsle_price"),
        F.count_if(F.col("predicted_log") < 0).alias("clipped_rows"),
    )


def linear_cv_scores(spark: SparkSession, source: str) -> DataFrame:
    """Cross-validate OLS on five folds, returning per-fold errors and the mean and standard deviation of RMSE."""
    holdout, data = _prepare_training_data(spark, source)
    predictions, _ = cross_validate(LEARNERS["linear"], holdout, data, "predicted_log")
    folds = predictions.filter(F.lit(data.count >= FOLDS)).groupBy("fold")
    scores = folds.agg(
        F.count("*").alias("listings"),
        (-mse("price_log", "predicted_log")).alias("neg_mse"),
        rmse("price_log", "predicted_log").alias("rmse"),
    )
    summary = scores.selectExpr(
        "collect_list(struct(*)) AS folds",
        "avg(rmse) AS mean_rmse",
        "stddev_pop(rmse) AS std_rmse",
    )
    return summary.select(F.inline("folds"), "mean_rmse", "std_rmse")


def _prepare_training_data(
    spark: SparkSession, source: str
) -> tuple[Holdout, TrainingSet]:
    encoded = encode_holdout(
        load_listing_holdout(spark, source, "price", "price_log", *TABULAR_FEATURES)
    )
    holdout = Holdout(checkpoint(encoded.rows), encoded.train_count)
    return holdout, TrainingSet(holdout, TABULAR_FEATURES, "price_log")


def _coefficients_to_df(data: TrainingSet, model: LinearModel) -> DataFrame:
    terms = (
        [*zip(model.features, model.coefficients), ("intercept", model.intercept)]
        if data.count
        else []
    )
    records = [
        {"term": term, "coefficient": coefficient} for term, coefficient in terms
    ]
    return from_records(
        data.rows.sparkSession, records, {"term": "string", "coefficient": "double"}
    )
