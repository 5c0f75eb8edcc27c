"""Column expressions shared by multiple operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row wherever the optimizer moves the expression."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
