"""Alerts raised from a stream of minute facts. Late-arriving facts are ignored."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake import schemas
from quotelake.functions.clock import DAY, HOUR
from quotelake.functions.numbers import positive_or_null
from quotelake.operators.sequences import explode_date_range
from quotelake.runtime import materialize_with_metrics, run_concurrently
from quotelake.sources.lake import Lake
from quotelake.sources.tables import Table
from quotelake.streaming.runner import (
    TIME_SCALE_FACTOR,
    MicroBatch,
    Runner,
    idempotent_append_sink,
    drop_late_rows_scaled,
    format_interval,
)

MAX_DELAY = timedelta(minutes=30)

_JUMP_KEY = ["symbol_key", "tick_time"]
_RECENT_QUOTE_SCHEMA = schemas.columns(
    symbol_key=schemas.LONG,
    tick_time=schemas.TIME,
    price=schemas.DOUBLE,
    loaded_at=schemas.TIME,
    judged=schemas.FLAG,
)


def silent_coins(
    facts: DataFrame,
    lake: Lake,
    runner: Runner,
    silence: timedelta = DAY,
    max_delay: timedelta = MAX_DELAY,
) -> list[StreamingQuery]:
    """Append an alert whenever a key has not been seen for longer than `silence`.

    An alert is emitted when a session window closes. Sessions are merged before the shuffle, so
    a hot key (a pinned coin) shuffles one row per task and session rather than one per fact.
    """
    session = F.session_window(
        "event_time", format_interval(silence * TIME_SCALE_FACTOR)
    )
    alerts = (
        drop_late_rows_scaled(facts, max_delay)
        .groupBy("symbol_key", session)
        .agg(F.max("tick_time").alias("last_seen"))
        .withColumn("alert_time", F.col("last_seen") + F.lit(silence))
    )
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    sink = idempotent_append_sink(lake.silence_alerts, ["symbol_key", "last_seen"])
    return [runner.start("silent_coins", alerts, sink, settings=settings)]


@dataclass(frozen=True)
class PriceJumpDetector:
    """Detects quotes whose price ratio to the key's previous quote is outside `normal_ratios`.

    The previous quote must be at most `max_gap` earlier. A quote is evaluated once the watermark
    (the latest `loaded_at` minus `max_delay`) passes it, when no new fact can update or precede it.

    Recent quotes are kept in a state table next to the checkpoint. Unlike per-key state in
    Python, this allows map-side aggregation of hot keys (pinned coins) and lets `flush` access
    the state.
    """

    lake: Lake
    runner: Runner
    normal_ratios: tuple[float, float] = (0.9, 1.1)
    max_gap: timedelta = HOUR
    max_delay: timedelta = MAX_DELAY
    name: str = "price_jumps"

    def start(self, facts: DataFrame) -> list[StreamingQuery]:
        """Start detecting price jumps in a stream of facts."""
        is_on_time = F.col("loaded_at") <= F.col("tick_time") + F.lit(self.max_delay)
        price = F.when(is_on_time, positive_or_null("price")).alias("price")
        quotes = facts.select(
            *_JUMP_KEY, price, "loaded_at", F.lit(False).alias("judged")
        )
        return [self.runner.start(self.name, quotes, self._advance)]

    def flush(self) -> None:
        """Evaluate the pending quotes. Call this after the input has ended."""
        batch_id = self.runner.last_batch(self.lake.spark, self.name)
        if batch_id is not None:
            state_table = self._recent_quotes(batch_id)
            self.lake.jump_alerts.append_new(self._jumps(state_table.read()), _JUMP_KEY)
            state_table.rewrite(state_table.revise().withColumn("judged", F.lit(True)))

    def _advance(self, batch: MicroBatch) -> None:
        combined_df = batch.rows.unionByName(
            self._recent_quotes(batch.number - 1).read()
        )
        max_aggs = [
            F.max(name).alias(name) for name in ("price", "loaded_at", "judged")
        ]
        quotes, metrics = materialize_with_metrics(
            combined_df.groupBy(_JUMP_KEY).agg(*max_aggs),
            clock=F.max("loaded_at").cast("string"),
        )
        quotes = quotes.filter(F.col("price").isNotNull())
        watermark = F.lit(metrics["clock"]).cast("timestamp_ntz") - F.lit(
            self.max_delay
        )
        is_final = F.col("tick_time") < watermark
        alerts = MicroBatch(
            self._jumps(quotes.filter(is_final)), batch.number, batch.repeated
        )
        retained_df = quotes.filter(
            F.col("tick_time") >= watermark - F.lit(self.max_gap)
        )
        run_concurrently(
            self.lake.spark,
            lambda: idempotent_append_sink(self.lake.jump_alerts, _JUMP_KEY)(alerts),
            lambda: self._recent_quotes(batch.number).overwrite(
                retained_df.withColumn("judged", F.col("judged") | is_final)
            ),
        )

    def _recent_quotes(self, batch_id: int) -> Table:
        """Return the state table for a micro-batch.

        Batches alternate between two tables, so a retry finds the previous batch's state intact.
        """
        path = f"{self.runner.checkpoints}/{self.name}.quotes/{batch_id % 2}"
        return Table(self.lake.spark, path, _RECENT_QUOTE_SCHEMA)

    def _jumps(self, quotes: DataFrame) -> DataFrame:
        """Return the price jumps among quotes that have not been evaluated yet.

        A day's last quotes are copied into the next day's window partition, only as `lag` input.
        """
        time = F.col("tick_time")
        ratio = F.col("price_ratio")
        window = Window.partitionBy("symbol_key", "day").orderBy(time)
        return (
            quotes.withColumn(
                "day", explode_date_range(time, time + F.lit(self.max_gap))
            )
            .withColumn("previous_time", F.lag(time).over(window))
            .withColumn("previous_price", F.lag("price").over(window))
            .withColumn("price_ratio", F.col("price") / F.col("previous_price"))
            .filter(~F.col("judged") & (F.col("day") == F.unix_date(time.cast("date"))))
            .filter(time - F.col("previous_time") <= F.lit(self.max_gap))
            .filter(~ratio.between(*self.normal_ratios))
        )
