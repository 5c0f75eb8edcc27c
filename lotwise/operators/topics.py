"""Latent Dirichlet allocation (LDA) on title vectors, using batch variational Bayes (Blei, Ng and Jordan, 2003).

Topics are stored as a table with one row per term, so every term has its own weights regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.operators.clustering import assign_ward_clusters
from lotwise.operators.latent import fit_latent_space
from lotwise.operators.title_matrix import TitleBlock, TitleMatrix, to_list_array
from lotwise.storage import checkpoint

_PASSES, _STEPS_PER_TITLE = 10, 20
# Weights are summed in fixed point (multiples of 2^-24), which is exact, so topics don't depend on task order.
_FIXED_POINT_SCALE = float(1 << 24)


def fit_topic_mixtures(vectors: DataFrame, k: int) -> DataFrame:
    """Fit ``k`` topics and return their proportions per ``id`` as ``coordinates``, uniform for titles with no terms."""
    matrix = TitleMatrix.of(vectors)
    if not matrix.blocks.values().map(lambda block: len(block.terms)).sum():
        return (
            vectors.select("id")
            .distinct()
            .withColumn("coordinates", F.array_repeat(F.lit(1 / k), k))
        )
    contribs = _initialise_topics(matrix.worded(), k)
    for _ in range(_PASSES):
        weights = checkpoint(
            contribs.groupBy("term").agg(_sum_topic_weights("parts", k))
        )
        topic_sums, vocab_size = weights.agg(
            _sum_topic_weights("weights", k), F.count("*")
        ).first()
        blocks = matrix.beside((weights, k))
        totals = np.array(topic_sums) + vocab_size / k
        contribs = matrix.rows(
            blocks,
            partial(_term_topic_contributions, totals),
            "term string, parts array<double>",
        )
    return checkpoint(
        matrix.rows(
            blocks,
            partial(_topic_proportions, totals),
            f"{matrix.id_field}, coordinates array<double>",
        )
    )


def _initialise_topics(matrix: TitleMatrix, k: int) -> DataFrame:
    """Seed topics by clustering titles on latent direction. Random initialisation stalls on documents this short."""
    points = fit_latent_space(matrix, k).points
    norm = F.sqrt(F.aggregate("coordinates", F.lit(1e-18), lambda acc, x: acc + x * x))
    direction = F.transform("coordinates", lambda x: F.round(x / F.col("length"), 6))
    directions = checkpoint(
        points.withColumn("length", norm).select(
            "id", "length", direction.alias("coordinates")
        )
    )
    clusters = assign_ward_clusters(directions, k).selectExpr("id", "group AS label")
    initial_weights = F.array(
        *(F.expr(f"IF(label = {topic}, weight, 0D)") for topic in range(k))
    )
    return matrix.entries(clusters).select("term", initial_weights.alias("parts"))


def _sum_topic_weights(column: str, k: int) -> Column:
    sums = (
        f"sum(rint({column}[{i}] * {_FIXED_POINT_SCALE}D)) / {_FIXED_POINT_SCALE}D"
        for i in range(k)
    )
    return F.expr(f"array({', '.join(sums)})").alias("weights")


def _term_topic_contributions(
    totals: np.ndarray, block: TitleBlock, weights: np.ndarray
) -> Iterator[dict]:
    sums = np.zeros(weights.T.shape)
    for chunk, _, contribs in _infer_topics(totals, block, weights):
        for term_sums, topic_contribs in zip(
            sums, np.rint(contribs * _FIXED_POINT_SCALE).T
        ):
            term_sums += np.bincount(chunk.columns, topic_contribs, len(term_sums))
    yield {"term": block.terms, "parts": to_list_array(sums.T / _FIXED_POINT_SCALE)}


def _topic_proportions(
    totals: np.ndarray, block: TitleBlock, weights: np.ndarray
) -> Iterator[dict]:
    for chunk, mixtures, _ in _infer_topics(totals, block, weights):
        proportions = np.full((len(chunk.ids), len(totals)), 1 / len(totals))
        proportions[chunk.lengths > 0] = mixtures / mixtures.sum(axis=1, keepdims=True)
        yield {"id": chunk.ids, "coordinates": to_list_array(proportions)}


def _infer_topics(
    totals: np.ndarray, block: TitleBlock, weights: np.ndarray
) -> Iterator[tuple]:
    """Run the E-step, yielding each slice, its non-empty titles' mixtures and its per-entry topic contributions."""
    prior = 1 / len(totals)
    term_likelihood = np.exp(_digamma(weights + prior) - _digamma(totals))
    for chunk in block.slices():
        lengths = chunk.lengths[chunk.lengths > 0]
        likelihood = term_likelihood[chunk.columns]
        starts = lengths.cumsum() - lengths
        mixtures = np.ones((len(lengths), len(totals)))
        for _ in range(_STEPS_PER_TITLE):
            contribs = likelihood * np.exp(_digamma(mixtures)).repeat(lengths, axis=0)
            contribs *= (chunk.weights / contribs.sum(axis=1))[:, None]
            mixtures = prior + np.add.reduceat(contribs, starts)
        yield chunk, mixtures, contribs


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma by its asymptotic series, using the recurrence relation to shift the argument up by six."""
    z = x + 6
    inv_square = 1 / (z * z)
    series = (
        np.log(z)
        - 0.5 / z
        - inv_square * (1 / 12 - inv_square * (1 / 120 - inv_square / 252))
    )
    return series - sum(1 / (x + step) for step in range(6))
