"""Shared vector search utilities: input validation, cell assignment and tiled top-k ranking of probed cells."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.batches import Columns
from lotwise.llm.hashing import hash_sample
from lotwise.llm.tiles import assign_tiles, solve_tiles
from lotwise.operators.joins import skew_join
from lotwise.storage import checkpoint

_POINT_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Vectors:
    """Validated vectors. ``rows`` has a unique ``id``, a ``vector`` of ``width`` dimensions and a ``query`` flag."""

    rows: DataFrame
    width: int
    count: int
    queries: int

    @classmethod
    def of(
        cls,
        embeddings: DataFrame,
        is_query: Column,
        convert: Callable[[Column], Column] | None = None,
    ) -> Vectors:
        """Build from a table of ``vec_id`` and ``embedding``, applying ``convert`` to each component.

        Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
        zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
        """
        vector = F.col("embedding").cast("array<double>")
        is_finite = F.forall(
            vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
        )
        valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
        renamed = valid_df.select(
            F.col("vec_id").cast("bigint"), vector, is_query
        ).toDF("id", "vector", "query")
        rows = checkpoint(
            renamed.groupBy("id").agg(
                F.min("vector").alias("vector"), F.bool_or("query").alias("query")
            )
        )
        max_width, count, num_queries = rows.agg(
            F.max(F.size("vector")), F.count("*"), F.count_if("query")
        ).first()
        width = max(max_width or 0, 2)
        padded = F.concat(
            "vector", F.array_repeat(F.lit(0.0), width - F.size("vector"))
        )
        converted = F.transform(padded, convert) if convert else padded
        return cls(rows.withColumn("vector", converted), width, count, num_queries)

    def sample(self, size: int, queries: bool = False) -> pa.RecordBatch:
        """Collect up to ``size`` rows, sampling only query rows if ``queries`` is set. Requires a non-empty input."""
        rows, total = (
            (self.rows.filter("query"), self.queries)
            if queries
            else (self.rows, self.count)
        )
        return (
            hash_sample(rows, "id", size, total)
            .toArrow()
            .sort_by("id")
            .combine_chunks()
            .to_batches()[0]
        )


@dataclass(frozen=True)
class TileSize:
    """Target numbers of rows and queries that a task compares at a time."""

    rows: int = 2048
    queries: int = 1024


class SimilarityMetric(Protocol):
    """A similarity metric with a fast matrix-product form for candidate selection and an exact form for reranking."""

    kind: str

    def factors(self, vectors: np.ndarray) -> np.ndarray:
        """Return float64 vectors whose inner products equal the scores, up to rounding error."""

    def exact(self, query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return exact scores. Identical vectors get identical scores regardless of their position."""


def matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        + (centroids**2).sum(axis=1)
        - 2 * points @ centroids.T,
        0,
    )


def nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = (
        points[i : i + _POINT_BATCH_SIZE]
        for i in range(0, len(points), _POINT_BATCH_SIZE)
    )
    return np.concatenate(
        [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def search_distinct(
    vectors: Vectors, k: int, search: Callable[[Vectors], DataFrame]
) -> DataFrame:
    """Run a top-``k`` ``search`` on at most ``k + 2`` copies of each vector, then map results back to all queries."""
    hashed = vectors.rows.withColumn("hash", F.xxhash64("vector"))
    hot_hashes = checkpoint(
        hashed.groupBy("hash").count().filter(F.col("count") > k + 2)
    )
    if not hot_hashes.count():
        return search(vectors)
    redundant = checkpoint(
        _find_redundant_duplicates(
            checkpoint(skew_join(hashed, hot_hashes, ["hash"], "left_semi")), k
        )
    )
    num_dropped, num_dropped_queries = redundant.agg(
        F.count("*"), F.count_if("query")
    ).first()
    rows = checkpoint(vectors.rows.join(redundant, "id", "left_anti"))
    matches = search(
        Vectors(
            rows,
            vectors.width,
            vectors.count - num_dropped,
            vectors.queries - num_dropped_queries,
        )
    )
    query_mapping = (
        redundant.union(rows.select("id", "query", "id"))
        .filter("query")
        .selectExpr("id AS query_id", "stand_in")
    )
    return skew_join(
        query_mapping, matches.withColumnRenamed("query_id", "stand_in"), ["stand_in"]
    ).select(matches.columns)


def search_cells(
    entries: DataFrame,
    probes: DataFrame,
    measure: SimilarityMetric,
    k: int,
    tile_size: TileSize,
) -> DataFrame:
    """Return the top ``k`` entries for each query from the cells it probes.

    Both inputs have ``group``, ``id`` and ``vector``. Entries also have a ``cell``, and probes the ``cells`` to search.
    """
    build_side = entries.withColumn("visitor", F.lit(False))
    probe_side = probes.withColumn("visitor", F.lit(True))
    row_weight = F.when(F.col("visitor"), 1 / tile_size.queries).otherwise(
        1 / tile_size.rows
    )
    tiles = assign_tiles(
        build_side.unionByName(probe_side, allowMissingColumns=True), "id", row_weight
    )
    return rank_top_k(
        solve_tiles(tiles, partial(_search_tile, measure, k), match_schema(measure)), k
    )


def match_schema(measure: SimilarityMetric) -> str:
    return f"query_id bigint, vec_id bigint, score {measure.kind}, cell int"


def rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Rank matches and keep the top ``k`` per query. Each task applies the limit locally before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    ).filter(F.col("rank") <= k)


def empty_matches(vectors: Vectors, measure: SimilarityMetric) -> DataFrame:
    return vectors.rows.selectExpr(
        "id query_id", "0 rank", "id vec_id", f"CAST(0 AS {measure.kind}) score"
    ).limit(0)


def best_matches(
    measure: SimilarityMetric,
    k: int,
    entries: pa.RecordBatch,
    queries: pa.RecordBatch,
    blocks=None,
) -> Columns:
    """Return each query's top ``k`` entries, excluding itself. ``blocks`` pairs query and entry indices to compare."""
    ids = entries["id"].to_numpy()
    vectors = matrix(entries["vector"])
    cells = entries["cell"].to_numpy()
    query_ids = queries["id"].to_numpy()
    query_vectors = matrix(queries["vector"])
    left = measure.factors(query_vectors)
    right = measure.factors(vectors)
    approx_scores = np.full((len(left), len(right)), -np.inf)
    for query_indices, entry_indices in (
        [(slice(None), slice(None))] if blocks is None else blocks
    ):
        approx_scores[query_indices, entry_indices] = (
            left[query_indices] @ right[entry_indices].T
        )
    approx_scores[query_ids[:, None] == ids] = -np.inf
    error_scale = (
        8 * left.shape[1] * np.finfo(float).eps * np.linalg.norm(right, axis=1).max()
    )

    matches = []
    for query_id, query, scores, tolerance in zip(
        query_ids,
        query_vectors,
        approx_scores,
        error_scale * np.linalg.norm(left, axis=1),
    ):
        candidates = np.flatnonzero(scores > -np.inf)
        if len(candidates) > k:
            candidates = candidates[
                scores[candidates]
                >= np.partition(scores[candidates], -k)[-k] - tolerance
            ]
        exact_scores = measure.exact(query, vectors[candidates])
        top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
        matches.append(
            (
                np.full(len(top_k), query_id),
                ids[candidates[top_k]],
                exact_scores[top_k],
                cells[candidates[top_k]],
            )
        )
    return list(map(np.concatenate, zip(*matches)))


def _find_redundant_duplicates(df: DataFrame, k: int) -> DataFrame:
    """Return the ``id``, ``query`` flag and representative (``stand_in``) of each duplicate the search can skip.

    Ties go to the smaller id, so only the first ``k + 1`` copies of a vector can appear in any query's top ``k``.
    Queries among the remaining copies therefore share the same result, and the one with the largest id
    represents them all.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    cutoffs = (
        df.withColumn("turn", row_number)
        .filter(F.col("turn") == k + 1)
        .selectExpr("vector", "id AS last_rival")
    )
    representatives = df.groupBy("vector").agg(
        F.expr("max(IF(query, id, NULL)) AS stand_in")
    )
    with_cutoffs = skew_join(df, cutoffs.join(representatives, "vector"), ["vector"])
    return with_cutoffs.filter(
        "id > last_rival AND id IS DISTINCT FROM stand_in"
    ).select("id", "query", "stand_in")


def _search_tile(
    measure: SimilarityMetric, k: int, entries: pa.RecordBatch, probes: pa.RecordBatch
) -> Columns:
    entries = entries.sort_by("cell")
    cells, starts = np.unique(entries["cell"].to_numpy(), return_index=True)
    probed_cells = probes["cells"].flatten().to_numpy()
    order = np.argsort(probed_cells)
    probed_cells = probed_cells[order]
    query_indices = probes["cells"].value_parent_indices().to_numpy()[order]
    bounds = zip(
        probed_cells.searchsorted(cells),
        probed_cells.searchsorted(cells, "right"),
        starts,
        [*starts[1:], None],
    )
    blocks = [
        (query_indices[low:high], slice(start, end))
        for low, high, start, end in bounds
        if high > low
    ]
    return best_matches(measure, k, entries, probes, blocks)
