"""Streaming ingestion of ticks through the bronze, silver and gold layers.

The streaming loads share their ledgers with the batch jobs, so a lake can switch between the two.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake import schemas
from quotelake.functions.clock import DAY, now
from quotelake.plans.gold import load_gold
from quotelake.plans.landing import load_silver
from quotelake.sources.lake import Lake
from quotelake.streaming.runner import (
    MicroBatch,
    Runner,
    idempotent_append_sink,
    drop_late_rows,
)

Clock = Callable[[], datetime]


def bronze_to_silver(
    lake: Lake, runner: Runner, clock: Clock = now
) -> list[StreamingQuery]:
    """Append each new bronze object to silver exactly once, even if it is redelivered."""

    def load_batch(batch: MicroBatch) -> None:
        load_silver(lake, batch.rows, clock())

    return [runner.start("bronze_to_silver", lake.bronze.stream(), load_batch)]


def silver_to_gold(
    ticks: DataFrame, lake: Lake, runner: Runner, clock: Clock = now
) -> list[StreamingQuery]:
    """Load each batch of the silver stream into the symbol dimension and the minute fact table."""

    def load_batch(batch: MicroBatch) -> None:
        load_gold(lake, batch.rows, clock())

    return [runner.start("silver_to_gold", ticks, load_batch)]


def distinct_ticks(
    ticks: DataFrame, lake: Lake, runner: Runner, expiry: timedelta = DAY
) -> list[StreamingQuery]:
    """Deduplicate a stream of ticks.

    Ticks with a null `tick_time`, or loaded more than `expiry` after it, are routed to
    `expired_ticks`. A tick therefore only has to be tracked for `expiry`, which bounds the state.

    `dropDuplicates` would shuffle all duplicates of a tick to one task. An aggregation merges them
    before the shuffle, and a tick is new if all its occurrences are in the same micro-batch.
    """
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    batch_timestamp = F.current_timestamp()
    is_new = F.min("micro_batch") == F.max("micro_batch")
    new_ticks = (
        drop_late_rows(ticks, expiry)
        .withColumn("micro_batch", batch_timestamp)
        .groupBy("event_time", *schemas.TICK.names)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
    )
    is_on_time = F.col("loaded_at") <= F.col("tick_time") + F.lit(expiry)
    expired_ticks = ticks.filter(~is_on_time | F.isnull("tick_time"))
    return [
        runner.start(
            "distinct_ticks",
            new_ticks,
            idempotent_append_sink(lake.distinct_ticks),
            mode="update",
        ),
        runner.start(
            "expired_ticks", expired_ticks, idempotent_append_sink(lake.expired_ticks)
        ),
    ]
