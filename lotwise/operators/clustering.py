"""K-means on sparse title vectors, and Ward's hierarchical clustering on dense points."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.numbers import SLICE_SCALES, constant_array, stable_sum
from lotwise.functions.text import fill_null
from lotwise.operators.tfidf import to_fixed_width_vectors
from lotwise.operators.title_matrix import TitleBlock, TitleMatrix, to_list_array
from lotwise.storage import TempCheckpoints, read_json, settle, write_json, write_table

log = logging.getLogger("lotwise")

# K-means has converged once at most this fraction of rows is closer to another centroid than to the assigned one.
_SETTLED_SHARE = 0.01
_MAX_EXACT_STEPS = 100

_MIN_POINTS_PER_TASK = 1 << 12
_MAX_POINTS_PER_TASK = 1 << 20

_NEAREST_CLUSTER_SCHEMA = "cluster int, squared_distance double"


class _ClusterAssignments(NamedTuple):
    """A block's title IDs, assigned clusters, squared distances to the assigned centroids, and nearest clusters."""

    ids: pa.Array
    clusters: np.ndarray
    distances: np.ndarray
    nearest: np.ndarray
    misplaced: int


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids stored as one row per ``term``, with their squared norms (None for an empty cluster)."""

    table: DataFrame
    squared_lengths: list[float | None]

    @classmethod
    def of(
        cls,
        matrix: TitleMatrix,
        labels: RDD[tuple[int, np.ndarray]],
        clusters: int,
        checkpoints: TempCheckpoints,
    ) -> Centroids:
        """Compute each cluster's mean vector from the per-block cluster assignments in ``labels``."""
        counts = labels.values().map(
            lambda block_labels: np.bincount(block_labels, minlength=clusters)
        )
        totals = counts.fold(np.zeros(clusters, int), np.add).tolist()
        sizes = {cluster: total for cluster, total in enumerate(totals) if total}
        cluster_size = constant_array(
            [sizes.get(cluster) for cluster in range(clusters)], "bigint"
        )[F.col("cluster")]
        labelled_blocks = matrix.numbered_beside(notes=labels).values()
        partial_sums = matrix.rows(
            labelled_blocks,
            _sum_term_weights_by_cluster,
            "term string, cluster int, slices array<double>",
        )
        weight_sum = sum(F.sum(F.col("slices")[i]) for i in range(len(SLICE_SCALES)))
        means = partial_sums.groupBy("term", "cluster").agg(
            (weight_sum / cluster_size).alias("mean")
        )
        sparse = F.map_from_entries(F.collect_list(F.struct("cluster", "mean")))
        dense = F.transform(
            constant_array(range(clusters), "int"),
            lambda i: fill_null(F.col("means")[i], 0.0),
        )
        by_term = means.groupBy("term").agg(sparse.alias("means"))
        table = checkpoints.keep(by_term.select("term", dense.alias("coordinates")))
        entries = table.select(F.posexplode("coordinates").alias("cluster", "mean"))
        squared_norms = dict(
            entries.groupBy("cluster")
            .agg(stable_sum(F.col("mean") * F.col("mean")))
            .collect()
        )
        return cls(
            table,
            [
                squared_norms.get(cluster, 0.0) if cluster in sizes else None
                for cluster in range(clusters)
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Centroids:
        return cls(
            spark.read.parquet(f"{path}/terms"),
            read_json(spark, f"{path}/squared_lengths.json"),
        )

    def save(self, path: str) -> Centroids:
        write_json(
            self.table.sparkSession,
            f"{path}/squared_lengths.json",
            self.squared_lengths,
        )
        return replace(self, table=write_table(self.table, f"{path}/terms"))

    def nearest(self, vectors: DataFrame | TitleMatrix) -> DataFrame:
        """Return the nearest ``cluster`` per ``id`` and its ``squared_distance`` (null if there are no centroids)."""
        matrix = TitleMatrix.of(vectors)
        squared_norms = self.squared_lengths

        def assign_nearest(titles: TitleBlock, centroids: np.ndarray) -> dict:
            return _find_nearest_cluster(
                _squared_distances(titles, centroids, squared_norms)
            )

        return matrix.title_rows(
            matrix.beside((self.table, len(squared_norms))),
            assign_nearest,
            _NEAREST_CLUSTER_SCHEMA,
        )

    def compare(
        self, matrix: TitleMatrix, labels: RDD[tuple[int, np.ndarray]]
    ) -> RDD[tuple[int, _ClusterAssignments]]:
        """Compare each title's assigned cluster in ``labels`` with its nearest cluster, block by block."""
        squared_norms = self.squared_lengths

        def compare_block(
            block: TitleBlock, centroids: np.ndarray, clusters: np.ndarray
        ) -> _ClusterAssignments:
            remaining, results = clusters, []
            for titles in block.slices():
                assigned, remaining = np.split(remaining, [len(titles.ids)])
                distances = _squared_distances(titles, centroids, squared_norms)
                results.append(
                    (
                        distances[np.arange(len(assigned)), assigned],
                        distances.min(axis=1),
                        distances.argmin(axis=1),
                    )
                )
            assigned_distances, min_distances, nearest = map(
                np.concatenate, zip(*results)
            )
            num_misassigned = np.count_nonzero(
                assigned_distances > min_distances + 1e-10
            )
            return _ClusterAssignments(
                block.ids,
                clusters,
                assigned_distances,
                nearest.astype(clusters.dtype),
                num_misassigned,
            )

        return matrix.numbered_beside(
            (self.table, len(squared_norms)), notes=labels
        ).mapValues(lambda args: compare_block(*args))


def fit_kmeans(
    vectors: DataFrame | TitleMatrix, clusters: int, seed: int = 0
) -> tuple[Centroids, DataFrame]:
    """Fit k-means and return the centroids, plus the ``cluster`` and ``squared_distance`` to its centroid per ``id``.

    Spark ML broadcasts dense centroids, which doesn't scale with the vocabulary, so it is only used to initialize
    on fixed-width vectors. Exact iterations then run on the full vocabulary. Titles and their labels stay in their
    blocks, so each iteration shuffles only per-term sums and the centroid rows that each block needs.
    """
    matrix = TitleMatrix.of(vectors)
    with TempCheckpoints() as checkpoints:
        labels = _initial_labels(matrix, clusters, seed, checkpoints)
        for _ in range(_MAX_EXACT_STEPS):
            stale_checkpoints = checkpoints.kept
            centroids = Centroids.of(matrix, labels, clusters, checkpoints)
            members = checkpoints.keep(centroids.compare(matrix, labels))
            checkpoints.drop(*stale_checkpoints)
            num_misassigned, num_rows = (
                members.values()
                .map(lambda x: (x.misplaced, len(x.ids)))
                .fold((0, 0), np.add)
            )
            if num_misassigned <= _SETTLED_SHARE * num_rows:
                break
            labels = members.mapValues(lambda x: x.nearest)
        else:
            log.warning(
                "k-means stopped with %d of %d rows nearer to another centre",
                num_misassigned,
                num_rows,
            )
        assignments = matrix.rows(
            members,
            _assignments_to_rows,
            f"{matrix.id_field}, {_NEAREST_CLUSTER_SCHEMA}",
        )
        return replace(centroids, table=settle(centroids.table)), settle(assignments)


def assign_ward_clusters(
    points: DataFrame, num_groups: int, pieces: int = 256, seed: int = 0
) -> DataFrame:
    """Cluster rows by ``coordinates`` using Ward linkage and add the label as ``group``.

    Merging individual points would require all pairwise comparisons, so k-means first reduces them to ``pieces``
    micro-clusters. These are merged using their sizes as weights, which gives the exact Ward cost of every merge.
    The points are high-dimensional, so no copy of them is retained after fitting.
    """
    has_coordinates = F.size("coordinates") > 0
    vectors = points.withColumn("features", array_to_vector("coordinates"))
    clustered = _run_spark_kmeans(vectors, pieces, 10, seed, has_coordinates)
    summary = (
        clustered.filter(has_coordinates)
        .groupBy("cluster")
        .agg(F.count("*"), Summarizer.mean(F.col("features")))
    )
    group_labels = np.zeros(pieces, int)
    if cluster_stats := sorted(summary.collect()):
        cluster_ids, sizes, means = zip(*cluster_stats)
        group_labels[list(cluster_ids)] = merge_by_ward(
            np.array([mean.toArray() for mean in means]), np.array(sizes), num_groups
        )
    return clustered.select(
        *points.columns,
        constant_array(group_labels.tolist(), "int")[F.col("cluster")].alias("group"),
    )


def merge_by_ward(means: np.ndarray, sizes: np.ndarray, num_groups: int) -> np.ndarray:
    """Return each micro-cluster's group after repeatedly merging the pair that least increases the sum of squares."""
    means, sizes, group_labels = (
        means.astype(float),
        sizes.astype(float),
        np.arange(len(sizes)),
    )
    while len(sizes) > num_groups:
        squared_norms = (means**2).sum(axis=1)
        cost = (
            np.add.outer(squared_norms, squared_norms) - 2 * means @ means.T
        ) / np.add.outer(1 / sizes, 1 / sizes)
        np.fill_diagonal(cost, np.inf)
        target, source = sorted(np.unravel_index(cost.argmin(), cost.shape))
        means[target] = np.average(
            means[[target, source]], axis=0, weights=sizes[[target, source]]
        )
        sizes[target] += sizes[source]
        means = np.delete(means, source, axis=0)
        sizes = np.delete(sizes, source)
        group_labels = np.where(
            group_labels == source, target, group_labels - (group_labels > source)
        )
    return group_labels


def _initial_labels(
    matrix: TitleMatrix, clusters: int, seed: int, checkpoints: TempCheckpoints
) -> RDD[tuple[int, np.ndarray]]:
    """Compute initial cluster labels for each block's titles using Spark ML k-means."""
    with TempCheckpoints() as init_checkpoints:
        clustered = _run_spark_kmeans(
            init_checkpoints.keep(to_fixed_width_vectors(matrix)),
            clusters,
            20,
            seed,
            F.col("has_terms"),
        )
        labelled_blocks = matrix.numbered_beside(
            (clustered.select("id", F.array("cluster")), 1)
        )
        return checkpoints.keep(
            labelled_blocks.mapValues(
                lambda pair: pair[1].ravel().astype(np.min_scalar_type(clusters))
            )
        )


def _sum_term_weights_by_cluster(
    block: TitleBlock, clusters: np.ndarray
) -> Iterator[dict]:
    """Sum the block's weights by term and cluster, using the same exact fixed-point slices as ``stable_sum``."""
    num_clusters = int(clusters.max()) + 1
    keys, inverse = np.unique(
        block.columns.astype(np.int64) * num_clusters + clusters.repeat(block.lengths),
        return_inverse=True,
    )
    remainder = block.weights
    sums = np.zeros((len(keys), len(SLICE_SCALES)))
    for i, scale in enumerate(SLICE_SCALES):
        rounded = np.rint(remainder * scale) / scale
        remainder, sums[:, i] = remainder - rounded, np.bincount(inverse, rounded)
    term_ids, cluster_ids = np.divmod(keys, num_clusters)
    yield {
        "term": block.terms.take(term_ids),
        "cluster": cluster_ids.astype(np.int32),
        "slices": to_list_array(sums),
    }


def _assignments_to_rows(_: int, members: _ClusterAssignments) -> Iterator[dict]:
    yield {
        "id": members.ids,
        "cluster": members.clusters.astype(np.int32),
        "squared_distance": members.distances,
    }


def _squared_distances(
    titles: TitleBlock, centroids: np.ndarray, squared_norms: list[float | None]
) -> np.ndarray:
    """Compute squared distances from unit or zero vectors to all centroids. Empty clusters get infinite distance."""
    squared_norm_array = np.array(
        [np.inf if value is None else value for value in squared_norms]
    )
    return np.abs(
        (titles.lengths > 0)[:, None]
        - 2 * titles.project(centroids)
        + squared_norm_array
    )


def _find_nearest_cluster(distances: np.ndarray) -> dict:
    clusters = distances.argmin(axis=1).astype(np.int32)
    min_distances = distances.min(axis=1)
    return {
        "cluster": clusters,
        "squared_distance": pa.array(min_distances, mask=np.isinf(min_distances)),
    }


def _run_spark_kmeans(
    df: DataFrame,
    clusters: int,
    max_iterations: int,
    seed: int,
    training_filter: Column,
) -> DataFrame:
    """Fit Spark ML k-means on ``features`` and add the predicted ``cluster``.

    Duplicates are collapsed into one weighted point so they can't dominate the initial centroids. Points are
    partitioned and sorted by hash so initialization doesn't depend on the input partitioning. Spark ML evaluates
    its input plan four times, so the points are checkpointed during the fit to avoid repeating the shuffle.
    """
    features = df.filter(training_filter).select("features")
    num_points = (
        features.select(F.xxhash64("features"), F.hash("features")).distinct().count()
    )
    if num_points < 2:
        return df.withColumn("cluster", F.lit(0))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(num_points // _MIN_POINTS_PER_TASK, parallelism),
        num_points // _MAX_POINTS_PER_TASK,
    )
    weighted_points = (
        features.repartition(num_partitions, "features").groupBy("features").count()
    )
    sorted_points = weighted_points.sortWithinPartitions(F.xxhash64("features"))
    kmeans = KMeans(
        k=min(clusters, num_points),
        maxIter=max_iterations,
        initMode="random",
        seed=seed,
        weightCol="count",
    )
    with TempCheckpoints() as checkpoints:
        return (
            kmeans.setPredictionCol("cluster")
            .fit(checkpoints.keep(sorted_points))
            .transform(df)
        )
