"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, VLDB 2012).

An extra dimension projects all rows onto the unit sphere, reducing maximum inner product search to nearest
neighbour search. Rows and queries are then partitioned by nearest pivot. Per-cell statistics bound the k-th
neighbour distance of every query in a cell, so each row is replicated only to the query groups that may need
it, and each group is searched independently. Bounds are only used for pruning: scores are exact integers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.batches import Columns, list_column, map_columns
from lotwise.llm.vectors import (
    TileSize,
    Vectors,
    matrix,
    nearest_centres,
    empty_matches,
    search_cells,
    search_distinct,
    squared_distances,
)
from lotwise.storage import checkpoint

# Caps the size of the cell summaries and limits the broadcast table of bounds to 8 MiB.
_MAX_PIVOTS = 1024
# Well above the floating-point error of a distance on the unit sphere.
_TOLERANCE = 1e-5
_MAX_SCORE = np.iinfo(np.int64).max
_VECTOR_SCHEMA = "id bigint, vector array<bigint>"


class InnerProduct:
    kind = "bigint"

    def factors(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.astype(float)

    def exact(self, query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        if (np.abs(self.factors(vectors)) @ np.abs(self.factors(query))).max(
            initial=0
        ) < _MAX_SCORE / 2:
            return vectors @ query
        return (
            (vectors.astype(object) @ query.astype(object))
            .clip(-_MAX_SCORE, _MAX_SCORE)
            .astype(np.int64)
        )


def top_inner_products(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    tile_size: TileSize = TileSize(),
) -> DataFrame:
    """Return the ``k`` highest-scoring other rows for each query row as ``query_id, rank, vec_id, score``.

    Each component x is quantized to ``floor(scale * x)``, and the score is the inner product of the quantized
    vectors; both saturate at the 64-bit limits. Ties are broken by ascending ``vec_id``. With fewer than ``k``
    candidates, all are returned; empty input gives an empty result. Zero vectors are included; see
    ``Vectors.of`` for nulls, mismatched lengths and duplicate rows. Columns other than ``vec_id``,
    ``embedding`` and those in ``is_query`` are ignored.
    """

    def knn_join(distinct_vectors: Vectors) -> DataFrame:
        return search_cells(
            *plan_join(distinct_vectors, k, tile_size.queries),
            InnerProduct(),
            k,
            tile_size,
        ).drop("cell")

    vectors = Vectors.of(embeddings, is_query, lambda x: F.floor(x * scale))
    return (
        search_distinct(vectors, k, knn_join)
        if vectors.queries
        else empty_matches(vectors, InnerProduct())
    )


def plan_join(
    vectors: Vectors, k: int, queries_per_group: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows, replicated to each query group that needs them, and the queries with their group and cells."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    max_norm = math.sqrt(vectors.rows.agg(F.max(squared_norm)).first()[0]) or 1.0
    # Self-matches are excluded, so the bounds must cover k + 1 rows.
    rows_df, row_summary = _partition_by_pivot(vectors, max_norm, k + 1)
    queries_df, query_summary = _partition_by_pivot(vectors, None, 1)

    pivot_distances = np.sqrt(
        squared_distances(query_summary.pivots, row_summary.pivots)
    )
    upper_bounds = row_summary.kth_distance(
        pivot_distances + query_summary.radii[:, None]
    )
    # A row closer to its pivot than this threshold is beyond the upper bound for every query in the query cell.
    thresholds = (
        pivot_distances - (query_summary.radii + upper_bounds)[:, None] - _TOLERANCE
    )
    groups = _group_query_cells(query_summary, queries_per_group)
    group_thresholds = np.array(
        [thresholds[groups == group].min(axis=0) for group in range(groups.max() + 1)]
    )

    shared = rows_df.sparkSession.sparkContext.broadcast(
        (row_summary, groups, group_thresholds.T.copy())
    )
    routed_df = map_columns(
        rows_df,
        partial(_route_rows, shared),
        f"{_VECTOR_SCHEMA}, cell int, groups array<int>",
    )
    probes_df = map_columns(
        queries_df,
        partial(_route_queries, shared),
        f"{_VECTOR_SCHEMA}, group int, cells array<int>",
    )
    return (
        routed_df.select("id", "vector", "cell", F.explode("groups").alias("group")),
        probes_df,
    )


@dataclass(frozen=True)
class _CellSummary:
    """Per-cell statistics: pivot, row count, radius and the smallest row-to-pivot distances."""

    pivots: np.ndarray
    counts: np.ndarray
    radii: np.ndarray
    closest: np.ndarray

    def kth_distance(self, pivot_distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each point's k-th neighbour distance, given upper bounds on its pivot distances."""
        kth = self.closest.shape[1] - 1
        return np.array(
            [
                np.partition((row[:, None] + self.closest).ravel(), kth)[kth]
                for row in pivot_distances
            ]
        )


def _partition_by_pivot(
    vectors: Vectors, longest: float | None, k: int
) -> tuple[DataFrame, _CellSummary]:
    """Assign rows to the Voronoi cells of sampled pivots. If ``longest`` is None, assign only the queries."""
    df, count = (
        (vectors.rows, vectors.count)
        if longest
        else (vectors.rows.filter("query"), vectors.queries)
    )
    sample = vectors.sample(
        min(2 * math.isqrt(count), _MAX_PIVOTS), queries=not longest
    )
    pivots = np.unique(_project_to_sphere(matrix(sample["vector"]), longest), axis=0)
    assign = partial(_assign_cells, pivots, longest)
    assigned_df = checkpoint(
        map_columns(
            df.select("id", "vector"),
            assign,
            f"{_VECTOR_SCHEMA}, cell int, distance double",
        )
    )

    summary = _CellSummary(
        pivots,
        np.zeros(len(pivots), int),
        np.zeros(len(pivots)),
        np.full((len(pivots), k), np.inf),
    )
    for cell, size, radius in (
        assigned_df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        summary.counts[cell], summary.radii[cell] = size, radius
    rank_col = (
        F.row_number()
        .over(Window.partitionBy("cell").orderBy("distance"))
        .alias("place")
    )
    for cell, rank, distance in (
        assigned_df.select("cell", rank_col, "distance")
        .filter(F.col("place") <= k)
        .collect()
    ):
        summary.closest[cell, rank - 1] = distance
    return assigned_df, summary


def _project_to_sphere(vectors: np.ndarray, longest: float | None) -> np.ndarray:
    """Divide rows by the maximum norm, ``longest``, and append a coordinate that gives them unit length.

    Queries (``longest`` is None) are normalised and zero-padded instead.
    """
    points = vectors.astype(float)
    if not longest:
        return np.pad(
            points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1),
            [(0, 0), (0, 1)],
        )
    points /= longest
    return np.column_stack(
        [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
    )


def _assign_cells(
    pivots: np.ndarray, longest: float | None, ids: pa.Array, vectors: pa.ListArray
) -> Columns:
    points = _project_to_sphere(matrix(vectors), longest)
    cells = nearest_centres(points, pivots)
    return ids, vectors, cells, np.linalg.norm(points - pivots[cells], axis=1)


def _group_query_cells(cells: _CellSummary, queries_per_group: int) -> np.ndarray:
    """Group neighbouring query cells so that a row needed by several of them is replicated only once."""
    distances = squared_distances(cells.pivots, cells.pivots)
    groups = np.full(len(distances), -1)
    while len(unassigned := np.flatnonzero(groups < 0)):
        neighbours = unassigned[np.argsort(distances[unassigned[0], unassigned])]
        num_cells = np.cumsum(cells.counts[neighbours]).searchsorted(
            queries_per_group, "right"
        )
        groups[neighbours[: max(num_cells, 1)]] = groups.max() + 1
    return groups


def _route_rows(
    shared: Broadcast,
    ids: pa.Array,
    vectors: pa.Array,
    cells: pa.Array,
    distances: pa.Array,
) -> Columns:
    _, _, thresholds = shared.value
    row_groups = [
        np.flatnonzero(dist >= thresholds[cell])
        for cell, dist in zip(cells.to_numpy(), distances.to_numpy())
    ]
    return (
        ids,
        vectors,
        cells,
        list_column(np.concatenate(row_groups), [len(groups) for groups in row_groups]),
    )


def _route_queries(
    shared: Broadcast, ids: pa.Array, vectors: pa.Array, cells: pa.Array, _: pa.Array
) -> Columns:
    """Return each query's group and the cells to probe.

    Cells are pruned when their ball or bisector bound exceeds the query's own bound, which is tighter than its cell's.
    """
    summary, groups, _ = shared.value
    probes = []
    for points in np.array_split(
        _project_to_sphere(matrix(vectors), None), -(-len(ids) // TileSize().queries)
    ):
        distances = np.sqrt(squared_distances(points, summary.pivots))
        lower_bounds = np.maximum(
            distances - summary.radii,
            (distances - distances.min(axis=1, keepdims=True)) / 2,
        )
        probes += map(
            np.flatnonzero,
            lower_bounds <= summary.kth_distance(distances)[:, None] + _TOLERANCE,
        )
    return (
        ids,
        vectors,
        groups[cells.to_numpy()],
        list_column(np.concatenate(probes), [len(probe) for probe in probes]),
    )
