"""Shared helpers for reading document tables and materializing intermediate results.

A document table has an integer `doc_id` column and a `text` column. Operators first select the
columns they need, or pack the whole row into a struct, to avoid name collisions between input
columns and their own temporary columns.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.runtime import freeze, session_settings


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def long_id(col_name: str = "doc_id") -> Column:
    """Cast the column to a 64-bit integer."""
    return F.col(col_name).cast("long").alias(col_name)


def row_key() -> Column:
    """Build a document join key that handles null ids and ids shared by different texts.

    The key stays evenly distributed, so heavily duplicated texts do not cause skew.
    """
    return F.struct(long_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "key"
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Free the shuffle files of DataFrames created in this context as soon as their action ends."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and free its upstream shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return freeze(df.select("*"))
