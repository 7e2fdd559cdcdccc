"""Validation helpers for numeric measures that may be null, zero, infinite or NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(name: str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so NaN is rejected too."""
    return (F.col(name) > -math.inf) & (F.col(name) < math.inf)


def is_positive(name: str) -> Column:
    """Check whether a value is finite and positive. Both predicates are pushed down to Parquet."""
    return (F.col(name) > 0) & (F.col(name) < math.inf)


def finite_or_null(name: str) -> Column:
    """Return the column's value if it is finite, otherwise null."""
    return F.when(is_finite(name), F.col(name))


def positive_or_null(name: str) -> Column:
    """Return the column's value if it is finite and positive, otherwise null."""
    return F.when(is_positive(name), F.col(name))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range from `low` to `high`, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def log_bucket(value: Column | str, width: float) -> Column:
    """Return a positive value's bucket index, using buckets of `width` on a natural-log scale."""
    return F.floor(F.log(value) / width)
