import math

import numpy as np
import pytest

from lotwise.frames import from_records
from lotwise.functions.text import NULL_TOKENS
from lotwise.operators.distributions import (
    compute_kde_curves,
    compute_dense_histograms,
    compute_skewness_kurtosis,
)
from lotwise.operators.quantiles import group_quantiles, value_counts
from lotwise.operators.targets import fit_boxcox
from lotwise.plans import cleaning_sql, prices, profiling, targets, targets_sql
from lotwise.sources.tables import read_table
from tests.support import report, collect_rows, run_sql, read_table_rows


def make_single_column_df(spark, values):
    return from_records(
        spark, [{"x": float(value)} for value in values], {"x": "double"}
    )


def log_likelihood(values, exponent: float) -> float:
    """Return the Box-Cox log-likelihood, dividing values by their geometric mean to avoid overflow."""
    logs = np.log(np.array(values, np.longdouble))
    transformed = np.expm1(exponent * (logs - logs.mean())) / exponent
    return -logs.sum() - len(logs) / 2 * np.log(transformed.var())


def assert_optimal_exponent(values, exponent: float) -> None:
    assert all(
        log_likelihood(values, exponent) > log_likelihood(values, exponent + step)
        for step in (-2e-6, 2e-6)
    )


def assert_matches_exact_kde(curve: list[dict], values: np.ndarray) -> None:
    curve = sorted(curve, key=lambda row: row["point_no"])
    xs = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    expected = np.exp(-(((xs[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    assert [row["x"] for row in curve] == pytest.approx(xs)
    assert [row["density"] for row in curve] == pytest.approx(
        expected, abs=1e-3 * expected.max()
    )


def test_quantiles_are_exact_across_range_partitions(spark, as_on_a_cluster):
    rng = np.random.default_rng(0)
    hot_values = [*[5.0] * 400, *rng.normal(5, 2, 700)]
    groups = {
        "hot": hot_values,
        "one": [3.0],
        "two": [1.0, 2.0],
        "ties": [1.0] * 9 + [7.0],
    }
    records = [
        {"group": name, "x": value}
        for name, values in groups.items()
        for value in [*values, None]
    ]
    counts = value_counts(
        from_records(spark, records, {"group": "string", "x": "double"}), "x", ["group"]
    )
    probabilities = {
        "low": 0.0,
        "tenth": 0.1,
        "middle": 0.5,
        "upper": 0.95,
        "high": 1.0,
    }
    actual = collect_rows(group_quantiles(counts, ["group"], probabilities))
    assert len(actual) == len(groups)
    for row in actual:
        expected = np.quantile(groups[row["group"]], list(probabilities.values()))
        assert [row[name] for name in probabilities] == pytest.approx(
            expected, rel=1e-12
        )


def test_approximate_iqr_fences_are_within_rank_error(spark, source):
    sorted_prices = sorted(
        row["price"] for row in run_sql(source, cleaning_sql.LISTINGS_WITH_FENCES)
    )
    actual = prices.approx_price_fences(spark, source).first()
    count = len(sorted_prices)
    for probability, estimate in ((0.25, actual.q1), (0.75, actual.q3)):
        assert sorted_prices[math.floor((probability - 0.001) * count) - 1] <= estimate
        assert estimate <= sorted_prices[math.ceil((probability + 0.001) * count)]
    assert actual.upper_fence == actual.q3 + 1.5 * (actual.q3 - actual.q1)
    outlier_count = sum(
        not actual.lower_fence - 1e-9 <= price <= actual.upper_fence + 1e-9
        for price in sorted_prices
    )
    assert (actual.listings, actual.outliers) == (count, outlier_count)


def test_distinct_estimates_are_within_five_percent(spark, source):
    listings = read_table_rows(source, "scraped_links")
    estimates = profiling.approx_distinct_values(spark, source).collect()
    assert len(estimates) == 22
    for name, non_null_count, estimate in estimates:
        non_null_values = [
            row[name] for row in listings if row[name] not in (None, *NULL_TOKENS)
        ]
        assert non_null_count == len(non_null_values)
        assert estimate == pytest.approx(len(set(non_null_values)), rel=0.05)


def test_boxcox_lambda_is_optimal_for_listing_prices(spark, source):
    values = np.array(
        [row["price"] for row in run_sql(source, targets_sql.USABLE_LISTINGS)]
    )
    count, exponent, likelihood = targets.boxcox_lambda(spark, source).first()
    assert count == len(values)
    assert_optimal_exponent(values, exponent)
    transformed = (values**exponent - 1) / exponent
    expected_likelihood = (exponent - 1) * np.log(values).sum() - count / 2 * np.log(
        transformed.var()
    )
    assert likelihood == pytest.approx(expected_likelihood, rel=1e-10)


@pytest.mark.parametrize(
    "values",
    [
        [100.0] * 30 + [99.0, 97.0],
        [100.0] * 30 + [101.0, 104.0],
        [1e-200, 1.0, 2.0, 3.0, 1e250],
        [1e12, 2e12, 9e12],
    ],
)
def test_fit_boxcox_handles_extreme_inputs(spark, values):
    assert_optimal_exponent(
        values, fit_boxcox(make_single_column_df(spark, values), "x").exponent
    )


def test_target_densities_match_exact_kde(spark, source):
    curves = collect_rows(targets.target_density(spark, source))
    target_rows = run_sql(source, targets_sql.TARGET_TRANSFORMS)
    for name in targets.TARGETS:
        assert_matches_exact_kde(
            [row for row in curves if row["target"] == name],
            np.array([row[name] for row in target_rows]),
        )


def test_kde_handles_extreme_outliers(spark):
    values = np.array([*np.random.default_rng(1).normal(size=3000), -1e4, 3e4])
    assert_matches_exact_kde(
        collect_rows(
            compute_kde_curves(make_single_column_df(spark, values), ["x"], 200)
        ),
        values,
    )


def test_distribution_statistics_handle_constant_column(spark):
    constant_df = make_single_column_df(spark, [0.1] * 7)
    assert fit_boxcox(constant_df, "x") == (7, None, None)
    assert compute_dense_histograms(constant_df, ["x"], 50).collect() == [
        ("x", 0, 1, 0.1, 0.1, 7)
    ]
    assert compute_skewness_kurtosis(constant_df, ["x"]).collect() == [
        ("x", 7, None, None)
    ]
    assert compute_kde_curves(constant_df, ["x"], 200).isEmpty()
