"""Column expressions for parsing numbers from listing text, plus numeric helpers."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.text import is_missing, fill_null, trimmed, remove_phrases

# Captures the sign, integer part, fractional part and exponent of a decimal number.
_DECIMAL = r"\A([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_BIGINT_DIGITS = 19

# Fixed-point scales for stable_sum. Each rounds the residual from the previous one to a multiple of 1 / scale.
SLICE_SCALES = (2.0**10, 2.0**32, 2.0**54)


def is_finite(number: Column) -> Column:
    """Return false for null, infinities and NaN, which Spark orders above infinity."""
    return number.isNotNull() & (F.abs(number.cast("double")) < math.inf)


def parse_price(text: Column) -> Column:
    """Parse a price from its digits and decimal point. Return null if they don't form a single valid number."""
    digits = F.regexp_replace(F.when(~is_missing(text), text), "[^0-9.]+", "")
    return F.nullif(digits.try_cast("double"), F.lit(math.inf))


def parse_short_count(text: Column, strict: bool = False) -> Column:
    """Parse counts such as 901, 4.8K or 2.1M. Invalid non-missing text yields null, or raises if ``strict``."""
    number, suffix_exponent = _split_suffix(text)
    count = F.regexp_extract(number, _DECIMAL, 0).try_cast("double") * F.pow(
        F.lit(10.0), suffix_exponent
    )
    parsed = F.when(F.abs(count) < math.inf, count)
    return (
        parsed.when(
            ~is_missing(text), F.raise_error(F.concat(F.lit("not a count: "), text))
        )
        if strict
        else parsed
    )


def whole_short_count(text: Column) -> Column:
    """Parse an abbreviated count and truncate it to a bigint. Return null on invalid input or overflow.

    The decimal point is shifted in the string because 32.3 * 1000 is just below 32300 in floating point.
    """
    number, suffix_exponent = _split_suffix(text)
    sign, int_part, frac_part, exponent = (
        F.regexp_extract(number, _DECIMAL, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(int_part, frac_part), F.lit("0"))
    width = (
        F.length(digits)
        - F.length(frac_part)
        + fill_null(exponent.try_cast("double"), 0)
        + suffix_exponent
    )
    width = F.greatest(F.least(width, F.lit(_BIGINT_DIGITS + 1)), F.lit(0)).cast("int")
    return F.when(
        number.rlike(_DECIMAL),
        F.concat(sign, F.lit("0"), F.rpad(digits, width, "0")).try_cast("bigint"),
    )


def parse_status(text: Column, number: Column) -> Column:
    """Return the status of parsing ``text`` into ``number``: 'missing', 'invalid' or 'parsed'."""
    return (
        F.when(is_missing(text), "missing")
        .when(number.isNull(), "invalid")
        .otherwise("parsed")
    )


def boxcox(value: Column, exponent: float | None) -> Column:
    """Apply the Box-Cox transform. Return null for non-positive values or if ``exponent`` is None."""
    if exponent is None:
        return F.lit(None).cast("double")
    return F.expm1(F.log(value) * exponent) / exponent if exponent else F.log(value)


def inverse_boxcox(value: Column, exponent: float) -> Column:
    """Invert ``boxcox``. Values outside the range of the transform map to 0."""
    if not exponent:
        return F.exp(value)
    return F.when(value * exponent <= -1, 0.0).otherwise(
        F.exp(F.log1p(value * exponent) / exponent)
    )


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip values at ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < lower_bound, lower_bound).otherwise(value)


def stable_sum(value: Column) -> Column:
    """Sum doubles deterministically, regardless of task completion order.

    Each value is split into three fixed-point components with few enough bits that billions of them sum exactly.
    Fitted features feed tree learners, where a difference in the last bit can change the whole model.
    """
    total = F.lit(0.0)
    for scale in SLICE_SCALES:
        component = F.rint(value * scale) / scale
        total = total + F.sum(component)
        value = value - component
    return total


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, passing all values to the JVM in one call. Catalyst folds it to a constant."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def _split_suffix(text: Column) -> tuple[Column, Column]:
    """Split an abbreviated count into its numeric part and the power of ten for its K or M suffix."""
    is_thousands = text.contains("K")
    number = F.when(is_thousands, remove_phrases(text, "K")).otherwise(
        remove_phrases(text, "M")
    )
    return trimmed(number), F.when(is_thousands, 3).when(
        text.contains("M"), 6
    ).otherwise(0)
