"""Structured Streaming query runner and watermarks based on load time."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.clock import MICROSECOND, as_instant, epoch_micros
from quotelake.functions.numbers import clamp
from quotelake.runtime import session_settings, get_shuffle_partitions
from quotelake.sources.files import Location
from quotelake.sources.tables import Table

# Spark tracks watermarks at millisecond precision.
WATERMARK_STEP = timedelta(milliseconds=1)
TIME_SCALE_FACTOR = WATERMARK_STEP // MICROSECOND
# Timestamps are clamped to this limit (in the year 2223) to avoid overflow when scaled.
_MAX_TIMESTAMP_MICROS = 8 * 10**15

# Default to the RocksDB state store so state can outgrow the heap. Session config takes precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. `repeated` marks a retry, whose rows may already be partially written."""

    rows: DataFrame
    number: int
    repeated: bool


Sink = Callable[[MicroBatch], None]


@dataclass(frozen=True)
class Runner:
    """Starts streaming queries with checkpoint locations under `checkpoints`.

    `every` is the trigger interval. If it is unset, queries process the available data and stop.
    `partitions` is the shuffle partition count. It defaults to the session setting and is fixed
    by a query's first run.
    """

    checkpoints: str
    every: timedelta | None = None
    partitions: int | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        sink: Sink,
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Write `stream_df` to `sink` in micro-batches, resuming from the checkpoint for `name`."""
        spark = stream_df.sparkSession
        attempt_marker = self._last_attempt(spark, name)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_retry = attempt_marker.exists() and attempt_marker.note() != str(
                batch_id - 1
            )
            attempt_marker.mark(str(batch_id))
            sink(MicroBatch(batch_df, batch_id, is_retry))

        writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.every))
        conf = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        conf["spark.sql.shuffle.partitions"] = str(
            self.partitions or get_shuffle_partitions(spark)
        )
        with session_settings(spark, {**conf, **(settings or {})}):
            return writer.start(checkpointLocation=f"{self.checkpoints}/{name}")

    def last_batch(self, spark: SparkSession, name: str) -> int | None:
        """Return the ID of the query's last attempted micro-batch, or None if there is none."""
        batch_id = self._last_attempt(spark, name).note()
        return None if batch_id is None else int(batch_id)

    def _last_attempt(self, spark: SparkSession, name: str) -> Location:
        return Location(spark, f"{self.checkpoints}/{name}.attempt")


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def idempotent_append_sink(table: Table, keys: Sequence[str] | None = None) -> Sink:
    """Return a sink that appends each micro-batch exactly once.

    If `keys` is given, skip rows whose key is already in the table, whichever job wrote it.
    """

    def append_batch(batch: MicroBatch) -> None:
        if keys:
            table.append_new(batch.rows, keys)
        else:
            table.append(batch.rows, batch.repeated)

    return append_batch


def with_load_time_watermark(
    stream_df: DataFrame,
    delay: timedelta,
    predicate: Column,
    to_timestamp: Callable[[str], Column] = as_instant,
) -> DataFrame:
    """Filter by `predicate` and add `tick_time` as `event_time`, watermarked by `loaded_at`.

    Spark normally advances the watermark from event time. A single far-future tick would then
    make all subsequent ticks late, and a crawl outage would delay completed hourly windows. Here
    the watermark trails the maximum load time by `delay`, and its metadata is copied to
    `event_time` so windows treat that column as watermarked. Rows must arrive in `loaded_at` order.

    `predicate` must reference the load time as `clock`. This prevents predicate pushdown below
    the watermark, so rows that are filtered out still advance it.
    """
    watermarked_df = stream_df.withColumn("clock", to_timestamp("loaded_at"))
    watermarked_df = watermarked_df.withWatermark("clock", format_interval(delay))
    return (
        watermarked_df.withColumn("event_time", to_timestamp("tick_time"))
        .withMetadata("event_time", watermarked_df.schema["clock"].metadata)
        .filter(predicate)
        .drop("clock")
    )


def drop_late_rows(stream_df: DataFrame, max_delay: timedelta) -> DataFrame:
    """Keep rows loaded at most `max_delay` after `tick_time` and apply a load-time watermark."""
    delay_micros = F.unix_micros("clock") - F.unix_micros("event_time")
    is_on_time = delay_micros <= max_delay // MICROSECOND
    return with_load_time_watermark(stream_df, max_delay + WATERMARK_STEP, is_on_time)


def drop_late_rows_scaled(stream_df: DataFrame, max_delay: timedelta) -> DataFrame:
    """Like `drop_late_rows`, but with timestamps multiplied by `TIME_SCALE_FACTOR`.

    Watermarks ignore microseconds. Scaling turns each microsecond into a full watermark step, so
    a window closes as soon as `max_delay` is exceeded by one microsecond. Window durations must
    be scaled by the same factor.
    """

    def to_scaled_timestamp(col_name: str) -> Column:
        micros = clamp(
            epoch_micros(col_name), -_MAX_TIMESTAMP_MICROS, _MAX_TIMESTAMP_MICROS
        )
        return F.timestamp_micros(micros * TIME_SCALE_FACTOR)

    scaled_delay_micros = max_delay // MICROSECOND * TIME_SCALE_FACTOR
    is_on_time = F.unix_micros("clock") - scaled_delay_micros <= F.unix_micros(
        "event_time"
    )
    return with_load_time_watermark(
        stream_df,
        max_delay * TIME_SCALE_FACTOR + WATERMARK_STEP,
        is_on_time,
        to_scaled_timestamp,
    )


def format_interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for windows, watermarks and triggers."""
    return f"{duration // WATERMARK_STEP} milliseconds"
