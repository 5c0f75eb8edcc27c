"""URL filtering with allow/block rules, falling back to a character-level likelihood-ratio classifier.

Labelled and rule-matched URLs train two variable-order Markov models, one for accepted URLs and one for rejected.
Executors run only built-in expressions. Only a small histogram is collected to the driver, for calibration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.expressions import logistic
from lotwise.llm.logistic_regression import fit_logistic
from lotwise.operators.joins import skew_join
from lotwise.storage import checkpoint

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_START, _END = "\x02", "\x03"
# The empty context backs off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 256
_CALIBRATION_FOLDS = 5
_CLASSES = ("accepted", "rejected")


class Rule(NamedTuple):
    """A rule matching ``host``, including subdomains, and a ``path`` prefix. ``verdict`` is allow or block."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 5,
    threshold: float = 0.5,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``allow_chance`` per input row.

    The host follows the first ``://`` and has its ASCII letters lowercased. A null URL or one without ``://`` has
    an empty host and path. The longest matching rule applies, with ties broken by list order. Unmatched URLs are
    allowed if ``allow_chance`` is at least ``threshold``; all are allowed if either class has no examples.

    Training examples are the rule-matched URLs plus optional ``labels``, a table of ``url`` and a boolean
    ``accepted``. Null labels are ignored, and a URL with conflicting labels is treated as rejected.

    URLs are never truncated, and null is treated as empty. Duplicate rows get the same verdict but count once
    in training. A null ``page_id`` is preserved, and other columns are ignored.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    parsed = pages.select(
        "page_id", url.alias("url"), host.alias("host"), path.alias("path")
    )
    digest = F.unhex(F.md5("url"))
    with_rules = parsed.withColumns(
        {"fit": _longest_matching_rule(rules), "digest": digest}
    )
    url_labels = with_rules.select(
        "url", (F.col("fit.verdict") == "allow").alias("accepted")
    )
    url_labels = (
        url_labels
        if labels is None
        else url_labels.union(labels.select(url, F.col("accepted").cast("boolean")))
    )
    urls = checkpoint(
        url_labels.groupBy("url").agg(F.bool_and("accepted").alias("accepted"))
    ).withColumn("digest", digest)

    is_holdout = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    model = MarkovRatio.fit(
        urls.filter(F.col("accepted").isNotNull() & ~is_holdout), order
    )
    urls_to_score = urls.select(
        "digest", "url", F.when(is_holdout, F.col("accepted")).alias("accepted")
    )
    ratios = checkpoint(model.ratios(urls_to_score))
    probability = F.lit(1.0)
    if urls.agg(F.count_distinct("accepted")).first()[0] == len(_CLASSES):
        probability = _fit_platt_scaling(ratios.filter("accepted IS NOT NULL"))
    scored = skew_join(
        with_rules,
        ratios.select("digest", probability.alias("allow_chance")),
        ["digest"],
    )
    model_verdict = F.when(F.col("allow_chance") >= threshold, "allow").otherwise(
        "block"
    )
    verdict = F.coalesce("fit.verdict", model_verdict).alias("verdict")
    return scored.select("page_id", "host", "path", "fit.rule", verdict, "allow_chance")


@dataclass(frozen=True)
class MarkovRatio:
    """Two character-level Markov models with Witten-Bell smoothing, stored as count tables.

    ``grams`` holds n-gram counts, and ``contexts`` holds each context's total count and number of distinct
    next characters. Rare contexts are pruned, so the effective order depends on the training data.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, order: int, min_support: int = 3) -> MarkovRatio:
        """Fit character n-gram counts on ``examples``, which must have a ``url`` and a boolean ``accepted``."""
        by_ngram = examples.select(
            "accepted", F.explode(_char_ngrams(order)).alias("gram")
        ).groupBy("gram")
        counts = by_ngram.agg(
            F.expr("count_if(accepted) AS accepted"),
            F.expr("count_if(NOT accepted) AS rejected"),
        )
        suffix_counts = counts.select(
            F.explode(_suffixes("gram", order)).alias("gram"), *_CLASSES
        )
        ngrams = checkpoint(
            suffix_counts.groupBy("gram").agg(
                *(F.sum(label).alias(label) for label in _CLASSES)
            )
        )
        contexts = ngrams.groupBy(_ngram_context().alias("context")).agg(
            *(F.sum(label).alias(f"{label}_total") for label in _CLASSES),
            *(
                F.count_if(F.col(label) > 0).alias(f"{label}_kinds")
                for label in _CLASSES
            ),
        )
        return cls(
            order,
            ngrams,
            checkpoint(
                contexts.filter(
                    F.expr("accepted_total + rejected_total") >= min_support
                )
            ),
        )

    def ratios(self, urls: DataFrame, common_grams: int = 20_000) -> DataFrame:
        """Replace ``url`` with ``ratio``, its per-character log-likelihood ratio of accepted to rejected.

        The other columns must be small and form a unique key. The ``common_grams`` most frequent n-grams are
        broadcast, which scores most characters without a shuffle and removes hot keys from the remaining join.
        """
        key_columns = [name for name in urls.columns if name != "url"]
        url_ngrams = urls.select(
            *key_columns, F.explode(_char_ngrams(self.order)).alias("longest")
        )
        ngram_scores = checkpoint(self._evidence(url_ngrams.groupBy("longest").count()))
        common = F.broadcast(
            checkpoint(
                ngram_scores.orderBy(F.desc("count"), "longest")
                .limit(common_grams)
                .drop("count")
            )
        )
        rare = skew_join(
            url_ngrams.join(common, "longest", "left_anti"),
            ngram_scores.drop("count"),
            ["longest"],
        )
        scored = url_ngrams.join(common, "longest").unionByName(rare)
        return scored.groupBy(*key_columns).agg(
            F.avg("evidence").cast("double").alias("ratio")
        )

    def _evidence(self, ngrams: DataFrame) -> DataFrame:
        """Compute the log-likelihood ratio of each n-gram's last character, as a decimal for order-independent sums."""
        levels = ngrams.select(
            "*", F.posexplode(_suffixes("longest", self.order)).alias("level", "gram")
        )
        with_contexts = skew_join(
            levels.withColumn("context", _ngram_context()),
            self.contexts,
            ["context"],
            "left",
        )
        with_counts = skew_join(with_contexts, self.grams, ["gram"], "left")
        count_columns = [
            f"{label}{suffix}"
            for label in _CLASSES
            for suffix in ("", "_total", "_kinds")
        ]
        sorted_levels = F.sort_array(F.collect_list(F.struct("level", *count_columns)))
        backoff_counts = with_counts.groupBy(ngrams.columns).agg(
            sorted_levels.alias("ladder")
        )

        def estimate_probability(label: str) -> Column:
            def interpolate(backoff_prob: Column, level: Column) -> Column:
                count = F.coalesce(level[label], F.lit(0))
                total = level[f"{label}_total"]
                num_distinct = level[f"{label}_kinds"]
                return F.when(
                    total > 0,
                    (count + num_distinct * backoff_prob) / (total + num_distinct),
                ).otherwise(backoff_prob)

            return F.aggregate("ladder", F.lit(1 / _ALPHABET_SIZE), interpolate)

        log_ratio = F.log(
            estimate_probability("accepted") / estimate_probability("rejected")
        )
        return backoff_counts.select(
            *ngrams.columns, log_ratio.cast("decimal(12, 8)").alias("evidence")
        )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host = F.col("host")
    path = F.col("path")
    matches = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        outcome = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        matches.append(F.when(is_match, outcome))
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _char_ngrams(order: int) -> Column:
    """Return the character n-grams of length ``order + 1`` in ``url``, padded with start and end markers."""
    padded = F.concat(F.lit(_START * order), "url", F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))


def _suffixes(ngram_column: str, order: int) -> Column:
    return F.array(
        *(F.right(ngram_column, F.lit(size)) for size in range(1, order + 2))
    )


def _ngram_context() -> Column:
    return F.left("gram", F.length("gram") - 1)


def _fit_platt_scaling(holdout: DataFrame) -> Column:
    """Calibrate ``ratio`` with Platt scaling. Smoothing bounds the ratios, so the collected histogram stays small."""
    histogram = sorted(
        holdout.groupBy(F.round("ratio", 2), "accepted").count().collect()
    )
    ratio, accepted, count = np.array(histogram, float).reshape(-1, 3).T
    num_positive = count @ accepted
    num_negative = count @ (1 - accepted)
    if not num_positive or not num_negative:
        return logistic(F.col("ratio"))
    smoothed_labels = np.where(
        accepted, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    bias, (slope,) = fit_logistic(ratio[:, None], smoothed_labels, count, penalty=0)
    return logistic(bias + float(slope) * F.col("ratio"))
