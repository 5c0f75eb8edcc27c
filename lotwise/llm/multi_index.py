"""Approximate cosine search with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

The two halves of each unit vector are quantised separately, so K centroids per half give K * K cells. A query
probes cells in order of increasing summed distance until its candidate budget is reached, then ranks the
candidates exactly. The budget is calibrated to the target recall using brute-force results for sampled queries.
"""

from __future__ import annotations

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import Columns, map_columns, map_rows
from lotwise.llm.vectors import (
    TileSize,
    Vectors,
    best_matches,
    match_schema,
    matrix,
    nearest_centres,
    empty_matches,
    search_cells,
    search_distinct,
    squared_distances,
    rank_top_k,
)
from lotwise.storage import checkpoint

log = logging.getLogger("lotwise")

# Limits the cell size table, which is broadcast to every task, to 8 MiB.
_MAX_CENTROIDS = 1024
_ENTRIES_PER_CELL, _LLOYD_STEPS = 16, 15


class Cosine:
    kind = "double"

    def factors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = _rescale(vectors)
        return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

    def exact(self, query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        query = _rescale(query)
        vectors = _rescale(vectors)
        return (vectors * query).sum(axis=1) / (
            np.sqrt((query**2).sum()) * np.sqrt((vectors**2).sum(axis=1))
        )


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, k: int = 5, recall: float = 0.96
) -> DataFrame:
    """Return each query row's approximate top ``k`` other rows by cosine similarity: ``query_id, rank, vec_id, score``.

    Ties are broken by the smaller ``vec_id``. If there are fewer than ``k`` candidates, all are returned; empty input
    returns no rows. Zero vectors are excluded; see ``Vectors.of`` for nulls, mismatched dimensions and duplicate rows.
    Columns other than ``vec_id``, ``embedding`` and those in ``is_query`` are ignored. Every vector is indexed, and a
    duplicated vector is indexed under each of its ids that could win a tie-break.
    """

    def search(distinct_vectors: Vectors) -> DataFrame:
        index = MultiIndex.build(distinct_vectors)
        return index.search(
            distinct_vectors.rows.filter("query"),
            k,
            index.budget_for(distinct_vectors, k, recall),
        )

    vectors = Vectors.of(
        embeddings.filter(F.exists("embedding", lambda x: x != 0)), is_query
    )
    return (
        search_distinct(vectors, k, search)
        if vectors.queries
        else empty_matches(vectors, Cosine())
    )


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the front and back subvectors. Cell ``i * len(back) + j`` pairs centroids i and j."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> Codebooks:
        return cls(
            *(_fit_kmeans(half, num_centroids) for half in _split_subvectors(sample))
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        front, back = _split_subvectors(vectors)
        return nearest_centres(front, self.front) * len(self.back) + nearest_centres(
            back, self.back
        )

    def distances(self, query: np.ndarray) -> list[np.ndarray]:
        return [
            squared_distances(half, codebook)[0]
            for half, codebook in zip(
                _split_subvectors(query[None]), (self.front, self.back)
            )
        ]

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by increasing distance. The heap holds only the frontier of the sorted distance grid."""
        front_dists, back_dists = self.distances(query)
        row_offsets = (np.argsort(front_dists) * len(back_dists)).tolist()
        columns = np.argsort(back_dists).tolist()
        front_dists = np.sort(front_dists).tolist()
        back_dists = np.sort(back_dists).tolist()
        frontier = [(front_dists[0] + back_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield row_offsets[i] + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(frontier, (front_dists[i] + back_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(row_offsets):
                heapq.heappush(frontier, (front_dists[i + 1] + back_dists[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. ``entries`` holds every row with its ``cell``; ``sizes`` counts entries per cell."""

    codebooks: Codebooks
    entries: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(cls, vectors: Vectors, sample_rows: int = 16_384) -> MultiIndex:
        """Fit the centroids on at most ``sample_rows`` rows, and index all rows."""
        num_centroids = min(
            math.ceil(math.sqrt(vectors.count / _ENTRIES_PER_CELL)), _MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(
            matrix(vectors.sample(sample_rows)["vector"]), num_centroids
        )
        schema = "id bigint, vector array<double>, cell int"
        entries = checkpoint(
            map_columns(
                vectors.rows.select("id", "vector"), partial(_file, codebooks), schema
            )
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(len(codebooks.front) * len(codebooks.back), np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(codebooks, entries, sizes)

    def budget_for(
        self, vectors: Vectors, k: int, recall: float, sample_queries: int = 512
    ) -> int:
        """Return the smallest per-query candidate budget that reaches the target ``recall`` on sampled queries."""
        queries = vectors.sample(sample_queries, queries=True)
        brute_force_matches = map_columns(
            self.entries,
            partial(_brute_force_search, queries, k),
            match_schema(Cosine()),
        )
        ground_truth = rank_top_k(brute_force_matches, k).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        true_cells = ground_truth["cell"].to_numpy()
        min_budgets = []
        for query_id, query in zip(queries["id"].to_numpy(), matrix(queries["vector"])):
            distances = np.add.outer(*self.codebooks.distances(query)).ravel()
            for cell in true_cells[query_ids == query_id]:
                min_budgets.append(
                    self.sizes[distances <= distances[cell]].sum()
                    - self.sizes[cell]
                    + 1
                )
        budget = max(
            int(np.quantile(min_budgets or [0], recall, method="higher")), k + 1
        )
        sampled_recall = np.mean(np.array(min_budgets or [0]) <= budget)
        log.info(
            "multi-index: sampled recall is %.3f with %d of %d entries per query",
            sampled_recall,
            budget,
            vectors.count,
        )
        return budget

    def search(
        self, queries: DataFrame, k: int, budget: int, tile: TileSize = TileSize()
    ) -> DataFrame:
        """Return the top ``k`` of at least ``budget`` candidates for each ``id`` and ``vector`` in ``queries``."""
        sizes = queries.sparkSession.sparkContext.broadcast(self.sizes)
        # Group consecutive cells into about one tile of entries each; oversized groups are split.
        cells_per_group = max(
            1, len(self.sizes) * tile.rows // int(self.sizes.sum()) * 3 // 4
        )
        select_cells = partial(
            _select_probe_cells, self.codebooks, sizes, budget, cells_per_group
        )
        schema = "group bigint, id bigint, vector array<double>, cells array<int>"
        probes = checkpoint(
            map_rows(queries.select("id", "vector"), select_cells, schema)
        )
        entries = self.entries.withColumn(
            "group", F.floor(F.col("cell") / cells_per_group)
        )
        return search_cells(entries, probes, Cosine(), k, tile).drop("cell")


def _file(codebooks: Codebooks, ids: pa.Array, vectors: pa.ListArray) -> Columns:
    return ids, vectors, codebooks.cells(matrix(vectors))


def _brute_force_search(queries: pa.RecordBatch, k: int, *entries: pa.Array) -> Columns:
    batch = pa.record_batch(list(entries), names=["id", "vector", "cell"])
    step = TileSize().rows
    matches = [
        best_matches(Cosine(), k, batch.slice(offset, step), queries)
        for offset in range(0, len(batch), step)
    ]
    return list(map(np.concatenate, zip(*matches)))


def _select_probe_cells(
    codebooks: Codebooks,
    sizes: Broadcast,
    budget: int,
    cells_per_group: int,
    queries: Iterator,
) -> Iterator:
    cell_sizes = sizes.value.tolist()
    for query_id, vector in queries:
        cells_by_group, remaining_budget = {}, budget
        for cell in codebooks.walk(np.array(vector)):
            if cell_sizes[cell]:
                cells_by_group.setdefault(cell // cells_per_group, []).append(cell)
                remaining_budget -= cell_sizes[cell]
                if remaining_budget <= 0:
                    break
        yield from (
            (group, query_id, vector, cells) for group, cells in cells_by_group.items()
        )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(Cosine().factors(vectors), 2, axis=1)


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[
        np.random.default_rng(0).permutation(len(points))[:num_centroids]
    ]
    for _ in range(_LLOYD_STEPS):
        assignments = nearest_centres(points, centroids)
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale by a power of two to avoid overflow and underflow when squaring. Cosine similarity is preserved exactly."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])
