import math
import random
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lotwise.frames import from_records
from lotwise.functions import numbers, text, urls


def assert_maps(spark, column_fn, expected: dict, input_type: str = "string") -> None:
    input_df = from_records(
        spark, [{"given": value} for value in expected], {"given": input_type}
    )
    assert (
        dict(input_df.select("given", column_fn(F.col("given"))).collect()) == expected
    )


def test_canonical_url_drops_query_fragment_and_trailing_path_parameters(spark):
    expected = {
        "HTTPS://Host:80/A%20/?q#f": "https://Host:80/A%20/",
        "http://h/a;x/b;y;z?u=/;": "http://h/a;x/b",
        "http://h;x": "http://h;x",
        "http://h/a;x\n": "http://h/a",
        "http://h#a?b": "http://h",
        "ftp://h/a": None,
        " http://h": None,
        "/itm/1?to=http://h": None,
        None: None,
    }
    assert_maps(spark, urls.canonical_url, expected)
    assert_maps(spark, urls.canonical_url, {url: url for url in expected.values()})


def test_resolve_link_matches_rfc_3986_examples(spark):
    expected = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "g?y#s": "http://a/b/c/g?y",
        "#s": "http://a/b/c/d;p?q",
        ";x": "http://a/b/c/;x",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../g": "http://a/b/g",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "/../g": "http://a/g",
        "g.": "http://a/b/c/g.",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g/../h": "http://a/b/c/h",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "http:g": "http:g",
        "?": "http://a/b/c/d;p?",
        "g//h": "http://a/b/c/g//h",
        "https://x/y/../z": "https://x/z",
    }
    assert_maps(
        spark,
        lambda href: urls.resolve_link(F.lit("http://a/b/c/d;p?q#f"), href),
        expected,
    )
    assert_maps(
        spark,
        lambda href: urls.resolve_link(F.lit("http://a"), href),
        {"g": "http://a/g"},
    )


def test_parse_price_keeps_only_digits_and_decimal_point(spark):
    expected = {
        "C $1,249.00": 1249.0,
        "24,99 $": 2499.0,
        "0": 0.0,
        "$1.00 to $2.00": None,
        " ": None,
        "1.#IND": None,
    }
    assert_maps(spark, numbers.parse_price, expected)


def test_parse_short_count(spark):
    valid = {
        "5": 5.0,
        "1000": 1e3,
        "1K": 1e3,
        "5K": 5e3,
        "1M": 1e6,
        "5M": 5e6,
        "2 K": 2e3,
        ".5M": 5e5,
        "1e3": 1e3,
    }
    invalid = [
        "A",
        "5k",
        "5f",
        "5d",
        "1,204",
        "1_000",
        "10K+",
        "1.5KM",
        "K",
        ".",
        "1e",
        "NaN",
        "1e308K",
        "",
        None,
    ]
    assert_maps(spark, numbers.parse_short_count, valid | dict.fromkeys(invalid))


def test_strict_parse_short_count_rejects_invalid_but_allows_missing_values(spark):
    parse_strict = partial(numbers.parse_short_count, strict=True)
    assert_maps(spark, parse_strict, {"5K": 5e3, "N/A": None})
    with pytest.raises(PySparkException, match="not a count: 5k"):
        assert_maps(spark, parse_strict, {"5k": None})


def test_whole_short_count_is_exact(spark):
    expected = {
        "32.3K": 32300,
        "1.005K": 1005,
        "0.0019K": 1,
        "-2.7": -2,
        "1e-999": 0,
        "0e99999999999": 0,
        "00012e-1": 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854.775808M": -(2**63),
        "9223372036854775808": None,
        "1e99999999999": None,
        "5k": None,
    }
    assert_maps(spark, numbers.whole_short_count, expected)


@pytest.mark.parametrize("exponent", [-1.5, 0.0, 1e-12, 0.3])
def test_boxcox_round_trips(spark, exponent):
    def round_trip(value):
        return F.round(
            numbers.inverse_boxcox(numbers.boxcox(value, exponent), exponent), 6
        )

    assert_maps(
        spark, round_trip, {0.01: 0.01, 1.0: 1.0, 159.99: 159.99, 0.0: None}, "double"
    )


def test_inverse_boxcox_returns_zero_outside_domain(spark):
    assert_maps(
        spark,
        lambda value: numbers.inverse_boxcox(value, 0.5),
        {-2.0: 0.0, -3.0: 0.0},
        "double",
    )


def test_clip_lower_preserves_null(spark):
    assert_maps(
        spark,
        lambda value: numbers.clip_lower(value, 0.0),
        {-1.0: 0.0, 2.0: 2.0, None: None},
        "double",
    )


def test_stable_sum_is_accurate_and_order_independent(spark):
    rng = random.Random(0)
    values = [rng.uniform(0, 6) for _ in range(3000)]
    df = from_records(spark, [{"x": value} for value in values], {"x": "double"})
    sums = {
        df.repartition(num_partitions).agg(numbers.stable_sum(F.col("x"))).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert len(sums) == 1
    assert sums.pop() == pytest.approx(math.fsum(values), rel=1e-15)


def test_first_number_respects_word_boundaries(spark):
    assert_maps(
        spark,
        text.first_number,
        {"1,204": "1", "24h, 007 left": "007", "a_1 \xe92": "", "": ""},
    )


def test_trimmed_strips_unicode_whitespace(spark):
    zero_width_text = "\N{ZERO WIDTH SPACE}a"
    assert_maps(
        spark,
        text.trimmed,
        {"\xa0\n a b\N{IDEOGRAPHIC SPACE}": "a b", zero_width_text: zero_width_text},
    )


def test_trigrams_skip_single_characters(spark):
    expected = {"Aa b cc-DD ee": ["aa cc dd", "cc dd ee"], "aa bb": [], "": []}
    assert_maps(spark, lambda title: text.trigrams(text.tokens(title)), expected)


def test_long_json_arrays_are_fully_parsed(spark):
    comments = ['say "hi"'] * 20_000
    json_text = "[" + ", ".join(['"say \\"hi\\""'] * len(comments)) + "]"
    assert_maps(
        spark,
        text.json_strings,
        {json_text: comments, json_text[:-1]: None, '["a",]': None},
    )
