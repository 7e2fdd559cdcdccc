"""Surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOL_KEY_SPACE = 100_000_000
NAME_KEY_COLUMNS = ("coin_name",)


def symbol_key(key_columns: Sequence[str] = NAME_KEY_COLUMNS) -> Column:
    """Compute a new coin's key: the absolute Murmur3 hash of `key_columns` modulo the key space.

    The hash is cast to long first because `abs` overflows on the minimum 32-bit integer.
    Keys of different coins can collide.
    """
    return F.abs(F.hash(*key_columns).cast("long")) % SYMBOL_KEY_SPACE


def batch_id(source: Column) -> Column:
    """Compute a deterministic 63-bit batch ID from `source`, such as a bronze object key."""
    return F.shiftrightunsigned(F.xxhash64(source), 1)
