import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lotwise.llm import jobs
from lotwise.llm.url_filter import MarkovRatio, Rule, classify_urls
from tests.llm.support import (
    collect_after_executor_loss,
    make_df,
    get_executed_plan,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id bigint, url string"

# Synthetic URLs mapped to their expected host, path and matching rule.
EXPECTED_URL_PARTS = {
    "http://a.example.net/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/"),
    "HTTPS://Example.NET/EN/#top": ("example.net", "/EN/", "net/"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
    "http://net/": ("net", "/", "net/"),
    "http://a.net": ("a.net", "", None),
    "http://a.net:80/": ("a.net:80", "/", None),
    "http://internet/": ("internet", "/", None),
    "x://ÄB.org/fr/\n😀": ("Äb.org", "/fr/\n😀", "org/fr/"),
    "://example.com/de/http://b.org/fr/": (
        "example.com",
        "/de/http://b.org/fr/",
        "example.com/de/",
    ),
    "http://example.com?/de/": ("example.com", "", None),
    "example.com/de/": ("", "", None),
    "http://long.org/" + "é" * 100_000: ("long.org", "/" + "é" * 100_000, None),
    "": ("", "", None),
    None: ("", "", None),
}


def log_likelihood(
    url: str, class_urls: list[str], all_urls: list[str], order: int
) -> float:
    def extract_transitions(text: str) -> list[tuple[str, str]]:
        padded = "\x02" * order + text + "\x03"
        return [
            (padded[i - size : i], padded[i])
            for i in range(order, len(padded))
            for size in range(order + 1)
        ]

    context_counts = Counter(
        context
        for train_url in all_urls
        for context, _ in extract_transitions(train_url)
    )
    transition_counts = defaultdict(Counter)
    for context, symbol in (
        transition
        for train_url in class_urls
        for transition in extract_transitions(train_url)
    ):
        transition_counts[context][symbol] += 1
    total = 0.0
    for context, symbol in extract_transitions(url):
        prob = 1 / 256 if not context else prob
        if (symbol_counts := transition_counts[context]) and context_counts[
            context
        ] >= 3:
            prob = (symbol_counts[symbol] + len(symbol_counts) * prob) / (
                symbol_counts.total() + len(symbol_counts)
            )
        total += math.log(prob) if len(context) == order else 0
    return total / (len(url) + 1)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    urls = list(EXPECTED_URL_PARTS)
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in jobs.URL_RULES}
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[0])]
    rows = collect_after_executor_loss(
        classify_urls(
            with_clashing_columns(make_df(spark, pages, PAGE_SCHEMA)), jobs.URL_RULES
        )
    )
    assert Counter(row[:4] for row in rows) == Counter(
        (page_id, *EXPECTED_URL_PARTS[url]) for page_id, url in pages
    )
    for row in rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "allow" if row.allow_chance >= 0.5 else "block"
        )


def test_ratios_match_reference_markov_model(spark, as_on_a_cluster):
    accepted = ["abcabc", "abd", "bcab", "😀ab"]
    rejected = ["xyzx", "axy", "zzzzy"]
    examples = [(url, url in accepted) for url in accepted + rejected]
    model = MarkovRatio.fit(
        make_df(spark, examples, "url string, accepted boolean"), order=3
    )
    urls = ["abcab", "zzy", "q😀a", ""]
    ratios = dict(
        model.ratios(
            make_df(spark, enumerate(urls), PAGE_SCHEMA), common_grams=5
        ).collect()
    )
    for page_id, url in enumerate(urls):
        log_likelihoods = [
            log_likelihood(url, class_urls, accepted + rejected, 3)
            for class_urls in (accepted, rejected)
        ]
        assert ratios[page_id] == pytest.approx(
            log_likelihoods[0] - log_likelihoods[1], abs=1e-7
        )


def test_models_generalise_to_hosts_without_matching_rule(spark):
    rng = random.Random(0)
    words_by_label = {
        True: ["news", "science", "archive"],
        False: ["casino", "pills", "jackpot"],
    }
    hosts = [
        ("good.test", True),
        ("bad.test", False),
        ("other.test", True),
        ("other.test", False),
    ] * 150
    urls = [
        f"http://{host}/{'-'.join(rng.choices(words_by_label[is_allowed], k=4))}/{i}"
        for i, (host, is_allowed) in enumerate(hosts)
    ]
    rules = [Rule("allow", "good.test", "/"), Rule("block", "bad.test", "/")]
    classified_rows = (
        classify_urls(make_df(spark, enumerate(urls), PAGE_SCHEMA), rules)
        .where("rule IS NULL")
        .collect()
    )
    assert len(classified_rows) == 300 and all(
        (row.verdict == "allow") == hosts[row.page_id][1] for row in classified_rows
    )
    assert (
        np.mean(
            [(row.allow_chance - hosts[row.page_id][1]) ** 2 for row in classified_rows]
        )
        < 0.02
    )


def test_models_train_on_labels_without_rules(spark):
    rng = random.Random(1)
    words_by_label = (["casino", "pills", "jackpot"], ["news", "science", "archive"])
    # Synthetic URLs; those at odd indices should be allowed.
    urls = [
        f"http://any.test/{'-'.join(rng.choices(words_by_label[i % 2], k=4))}/{i}"
        for i in range(400)
    ]
    label_rows = [(url, bool(i % 2)) for i, url in enumerate(urls[:300])]
    label_rows += [(urls[0], True), (urls[1], None), (None, True)]
    labels_df = with_clashing_columns(
        make_df(spark, label_rows, "url string, accepted boolean")
    )
    classified_rows = classify_urls(
        make_df(spark, list(enumerate(urls))[300:], PAGE_SCHEMA), [], labels=labels_df
    ).collect()
    assert len(classified_rows) == 100 and all(
        (row.verdict == "allow") == row.page_id % 2 for row in classified_rows
    )


@pytest.mark.parametrize("rules", [[], [Rule("block", "bad.test", "/")]])
def test_unmatched_urls_default_to_allow_without_both_classes(spark, rules):
    classified_df = classify_urls(
        make_df(
            spark, [(1, "http://bad.test/"), (2, "http://bad.tests/")], PAGE_SCHEMA
        ),
        rules,
    )
    assert sorted(classified_df.select("page_id", "verdict").collect()) == [
        (1, "block" if rules else "allow"),
        (2, "allow"),
    ]


def test_empty_input_returns_no_verdicts(spark):
    assert (
        classify_urls(make_df(spark, [], PAGE_SCHEMA), jobs.URL_RULES).collect() == []
    )


def test_job_prunes_html_column_and_uses_no_python_udfs(spark, tiny):
    assert not re.search(
        "html|Python|Arrow|Pandas", get_executed_plan(jobs.url_verdicts(spark, tiny))
    )
