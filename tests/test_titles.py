"""Check clusters and latent components against dense linear algebra on the full title matrix."""

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from lotwise.operators.clustering import merge_by_ward
from lotwise.plans import titles_sql
from tests.support import report, run_sql, read_table_rows


@cache
def title_matrix(source: str) -> pd.DataFrame:
    weights = pd.DataFrame(run_sql(source, titles_sql.LISTING_TFIDF))
    ids = sorted(
        row["listing_id"] for row in read_table_rows(source, "priced_listings")
    )
    return (
        weights.pivot(index="listing_id", columns="term", values="weight")
        .reindex(ids)
        .fillna(0.0)
    )


@cache
def true_components(source: str) -> tuple[np.ndarray, pd.DataFrame]:
    matrix = title_matrix(source)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    top_indices = np.flatnonzero(eigenvalues > 1e-9)[::-1][:100]
    return np.sqrt(eigenvalues[top_indices]), matrix @ eigenvectors[:, top_indices]


def compute_squared_distances(
    points: pd.DataFrame, centroids: pd.DataFrame
) -> pd.DataFrame:
    return (-2 * points @ centroids.T + (centroids**2).sum(axis=1)).add(
        (points**2).sum(axis=1), axis=0
    )


def compute_unexplained_variance_ratio(
    points: pd.DataFrame, groups: pd.Series
) -> float:
    residuals = points - points.groupby(groups).transform("mean")
    return (residuals**2).sum().sum() / ((points - points.mean()) ** 2).sum().sum()


def assert_equal_vectors_share_group(matrix: pd.DataFrame, groups: pd.Series) -> None:
    assert (
        groups.groupby(pd.util.hash_pandas_object(matrix.round(9), index=False))
        .nunique()
        .max()
        == 1
    )


def assert_k_means_invariants(matrix: pd.DataFrame, clusters: pd.Series) -> np.ndarray:
    """Assert the k-means invariants and return each row's squared distance to its assigned centroid."""
    distances = compute_squared_distances(matrix, matrix.groupby(clusters).mean())
    assigned_distances = distances.to_numpy()[
        np.arange(len(matrix)), distances.columns.get_indexer(clusters)
    ]
    assert list(clusters.index) == list(matrix.index) and clusters.between(0, 49).all()
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.97
    assert clusters.nunique() >= min(45, len(matrix.round(9).drop_duplicates()) - 1)
    assert compute_unexplained_variance_ratio(matrix, clusters) < 0.92
    assert_equal_vectors_share_group(matrix, clusters)
    return assigned_distances


def test_ward_merging_matches_brute_force():
    rng = np.random.default_rng(0)
    means = rng.normal(size=(14, 3))
    sizes = rng.integers(1, 9, 14)

    def compute_sse(group):
        points = means[list(group)].repeat(sizes[list(group)], axis=0)
        return ((points - points.mean(axis=0)) ** 2).sum()

    groups = {frozenset([index]) for index in range(14)}
    while len(groups) > 4:
        a, b = min(
            combinations(groups, 2),
            key=lambda pair: compute_sse(pair[0] | pair[1])
            - sum(map(compute_sse, pair)),
        )
        groups = groups - {a, b} | {a | b}
    labels = merge_by_ward(means, sizes, 4)
    assert {
        frozenset(np.flatnonzero(labels == group).tolist()) for group in range(4)
    } == groups
