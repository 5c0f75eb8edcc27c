import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.llm import jobs
from lotwise.llm.logistic_regression import fit_logistic, sigmoid
from lotwise.llm.quality import QualityClassifier, text_statistics
from lotwise.llm.rule_ensemble import RuleEnsemble
from tests.llm.support import (
    make_df,
    keeps_clashing_columns,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)
from tests.support import read_table_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_computes_statistics_for_short_text(spark):
    statistics = (
        spark.range(1)
        .select(text_statistics(F.lit("Él va, va.\n\n42 ## va.")))
        .first()[0]
        .asDict()
    )
    assert statistics == pytest.approx(
        {
            "words": 6,
            "chars_per_word": 21 / 6,
            "words_per_line": 3,
            "distinct_word_share": 5 / 6,
            "vocabulary_growth": np.log(6) / np.log(7),
            "distinct_line_share": 1,
            "ended_line_share": 1,
            "capital_share": 1 / 21,
            "digit_share": 2 / 21,
            "stops_per_word": 3 / 6,
            "symbols_per_word": 2 / 6,
        }
    )


def test_lasso_satisfies_optimality_conditions():
    rng, penalty = np.random.default_rng(0), 0.02
    features = rng.random((2000, 12)) < 0.5
    labels = rng.random(2000) < sigmoid(3 * features[:, 0] - 2 * features[:, 1] - 0.5)
    bias, weights = fit_logistic(features, labels.astype(float), np.ones(2000), penalty)
    gradient = features.T @ (sigmoid(bias + features @ weights) - labels) / 2000
    assert (
        list(np.flatnonzero(weights)) == [0, 1]
        and np.abs(gradient[2:]).max() <= penalty
    )
    assert gradient[:2] == pytest.approx([-penalty, penalty], abs=1e-4)


def test_rule_ensemble_learns_conjunction_and_compiles_to_spark_expression(spark):
    features = np.random.default_rng(0).random((3000, 3))
    statistics = dict(zip("abc", features.T))
    labels = (features[:, 0] > 0.6) & (features[:, 1] <= 0.5)
    ensemble = RuleEnsemble.fit(
        {name: values[:2000] for name, values in statistics.items()},
        labels[:2000] * 1.0,
    )
    top_rule = max(ensemble.weights, key=lambda rule: abs(ensemble.weights[rule]))
    assert {condition.statistic for condition in top_rule} == {"a", "b"} and len(
        ensemble.weights
    ) < 25
    assert " and " in str(ensemble).splitlines()[1]
    rule_masks = {
        rule: np.all([condition.holds(statistics) for condition in rule], axis=0)
        for rule in ensemble.weights
    }
    expected = sigmoid(
        ensemble.bias
        + sum(weight * rule_masks[rule] for rule, weight in ensemble.weights.items())
    )[2000:]
    holdout_df = make_df(
        spark, features[2000:].tolist(), "a double, b double, c double"
    )
    assert [
        row[0] for row in holdout_df.select(ensemble.chance(F.struct(*"abc"))).collect()
    ] == pytest.approx(expected)
    assert np.mean((expected > 0.5) == labels[2000:]) > 0.98


def test_classifies_holdout_documents_without_python_udfs(spark, small):
    scored_df = jobs.quality_scores(spark, small)
    labels = read_table_rows(small, "labels")
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    assert len(rows_by_id) == len(
        read_table_rows(small, "documents")
    ) and not re.search("Python|Arrow", get_executed_plan(scored_df))
    assert all(
        row.held_out == held_out(doc_id) and row.predicted == (row.score >= 0.3)
        for doc_id, row in rows_by_id.items()
    )
    label_matches = [
        rows_by_id[row["doc_id"]].predicted == row["quality"]
        for row in labels
        if held_out(row["doc_id"])
    ]
    assert np.mean(label_matches) > 0.95


def test_holdout_labels_do_not_leak_into_training(spark, tiny, tmp_path):
    flipped_labels = [
        (row["doc_id"], row["quality"] ^ held_out(row["doc_id"]))
        for row in read_table_rows(tiny, "labels")
    ]
    make_df(spark, flipped_labels[::-1], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{tiny}/documents.parquet")
    assert jobs.fit_quality(spark, str(tmp_path)) == jobs.fit_quality(spark, tiny)


def test_classifier_save_load_round_trip(spark, tiny, tmp_path):
    classifier = jobs.fit_quality(spark, tiny)
    model_path = str(tmp_path / "quality.json")
    classifier.save(spark, model_path)
    assert (
        classifier.rules.weights
        and QualityClassifier.load(spark, model_path) == classifier
    )


def test_fit_and_filter_handle_edge_case_rows(spark):
    rng = random.Random(0)
    docs = [
        (doc_id, random_text(rng, 40) + "." if doc_id % 2 else "BUY!! " * doc_id)
        for doc_id in range(120)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(120)),
        (2, 1),
        (None, 1),
        (3, None),
        (999, 0),
    ]
    train_df = with_clashing_columns(
        make_df(spark, [*docs, docs[1], (None, "x"), (4, None)])
    )
    classifier = QualityClassifier.fit(
        train_df, make_df(spark, labels, LABEL_SCHEMA), sample_rows=90
    )
    unseen_docs = [(1, random_text(rng, 40) + ".")] * 2 + [
        (None, random_text(rng, 40) + "."),
        (2, "BUY!! " * 200_000),
    ]
    retained_rows = classifier.keep_good(
        with_clashing_columns(make_df(spark, unseen_docs)), 0.3
    ).collect()
    assert [row.doc_id for row in retained_rows] == [
        1,
        1,
        None,
    ] and keeps_clashing_columns(retained_rows)
    (null_score,), (empty_score,) = (
        make_df(spark, [(1, None), (2, "")]).select(classifier.score()).collect()
    )
    assert 0 < null_score == empty_score < 1


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_smoothed_prior_without_both_classes(spark, labels, score):
    docs = make_df(spark, [(1, "a"), (2, "b")])
    classifier = QualityClassifier.fit(docs, make_df(spark, labels, LABEL_SCHEMA))
    assert [
        row[0] for row in docs.select(classifier.score()).collect()
    ] == pytest.approx([score, score])
    assert classifier.keep_good(make_df(spark, []), 0.3).collect() == []
