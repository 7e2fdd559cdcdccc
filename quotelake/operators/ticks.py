"""Validate silver ticks and select first appends, the latest append and the latest quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.clock import timestamp_ntz_literal
from quotelake.operators.calendar import with_date_key

UNNAMED = "unnamed"
TIMELESS = "timeless"
OFF_CALENDAR = "off_calendar"


def has_coin_identity() -> Column:
    """Check that both `symbol` and `coin_name` are non-null."""
    return F.col("symbol").isNotNull() & F.col("coin_name").isNotNull()


def count_rows_per_append(ticks: DataFrame) -> DataFrame:
    """Return the row count, as `size`, for each `batch_id` and `loaded_at`."""
    return ticks.groupBy("batch_id", "loaded_at").agg(F.count("*").alias("size"))


def get_first_appends(ticks: DataFrame) -> DataFrame:
    """Return `loaded_at` and `size` for each batch's first append. Later appends are retries."""
    first_append = F.min(F.struct("loaded_at", "size")).alias("first")
    return (
        count_rows_per_append(ticks)
        .groupBy("batch_id")
        .agg(first_append)
        .select("batch_id", "first.*")
    )


def validate_ticks(ticks: DataFrame, dates: DataFrame) -> DataFrame:
    """Add `date_key` and a rejection `reason`, which is null if the tick can be loaded as a fact."""
    reason = (
        F.when(~has_coin_identity(), UNNAMED)
        .when(F.col("tick_time").isNull(), TIMELESS)
        .when(F.col("date_key").isNull(), OFF_CALENDAR)
    )
    return with_date_key(ticks, dates).withColumn("reason", reason)


def get_latest_append(df: DataFrame) -> DataFrame:
    """Return all rows with the latest `loaded_at`, breaking ties by the highest `batch_id`.

    Both values are collected first so that predicate pushdown can skip all other files.
    """
    appends_df = df.select("loaded_at", "batch_id")
    latest = appends_df.orderBy(F.desc("loaded_at"), F.desc("batch_id")).first()
    if latest is None:
        return df
    return df.filter(
        (F.col("loaded_at") == timestamp_ntz_literal(latest.loaded_at))
        & (F.col("batch_id") == latest.batch_id)
    )


def latest_quotes(ticks: DataFrame) -> DataFrame:
    """Return each coin's latest tick, breaking ties by latest `loaded_at`, then highest measures."""
    tick = F.struct("tick_time", "loaded_at", *schemas.MEASURES)
    return (
        ticks.filter(has_coin_identity() & F.col("tick_time").isNotNull())
        .groupBy(*schemas.COIN_COLUMNS)
        .agg(F.max(tick).alias("latest"))
        .select(*schemas.COIN_COLUMNS, "latest.*")
    )
