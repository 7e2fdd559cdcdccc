"""Entry points that run the streaming jobs against a snapshot.

The snapshot's history is replayed into a sandbox in `deliveries` batches, ordered by load time.
The job is restarted for each batch, so it has to resume from its checkpoint every time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake import schemas
from quotelake.functions.clock import timestamp_ntz_literal
from quotelake.operators.lookup import Lookup, row_weight
from quotelake.runtime import get_shuffle_partitions
from quotelake.sources.snapshot import Sandbox, open_snapshot
from quotelake.sources.tables import Table, as_they_are
from quotelake.sources.warehouse import FACT_DAY
from quotelake.streaming import alerts, ingest
from quotelake.streaming.runner import Runner, await_streams

DELIVERIES = 3


def stream_bronze_to_silver(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Append each uploaded bronze object to silver exactly once, however late it arrives.

    Returns the silver table, which matches the result of the batch load.
    """
    lines = open_snapshot(spark, folder).bronze_lines.read()
    lake = Sandbox(spark)
    uploads = lines.groupBy("object_key").agg(
        F.max("modified_at").alias("loaded_at"), row_weight()
    )
    for batch_df in _split_by_load_time(
        Lookup(uploads, ["object_key"]).attach(lines), deliveries
    ):
        lake.bronze.restore(batch_df)
        await_streams(ingest.bronze_to_silver(lake, Runner(lake.path("checkpoints"))))
    return lake.silver.read().select("object_key", "line_no", *schemas.TICK.names)


def stream_silver_to_gold(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Load each silver batch into the gold star schema on first arrival and return the facts."""
    snapshot = open_snapshot(spark, folder)
    lake = Sandbox(spark, silver=snapshot.silver, dates=snapshot.dates)
    lake.extend(symbols=snapshot.symbols)
    _replay(snapshot.silver, lake, deliveries, ingest.silver_to_gold)
    return lake.minute_facts.read().select(*schemas.FACT.names, "batch_id")


def stream_deduplicate_ticks(
    spark: SparkSession,
    folder: str,
    deliveries: int = DELIVERIES,
    expiry: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Drop retried batches and duplicate rows from the tick stream and return the distinct ticks.

    Ticks that arrive more than `expiry` late cannot be deduplicated and go to `expired_ticks`.
    """
    ticks = open_snapshot(spark, folder).silver
    lake = Sandbox(spark)
    _replay(ticks, lake, deliveries, ingest.distinct_ticks, expiry=expiry)
    return lake.distinct_ticks.read()


def stream_price_jump_alerts(
    spark: SparkSession,
    folder: str,
    deliveries: int = DELIVERIES,
    normal_ratios: tuple[float, float] = (0.9, 1.1),
    max_gap: timedelta = timedelta(minutes=60),
) -> DataFrame:
    """Return alerts for quotes that differ from the coin's previous one by over 10% by default."""
    facts = open_snapshot(spark, folder).minute_facts
    lake = Sandbox(spark)
    detector = alerts.PriceJumpDetector(
        lake, _create_runner(lake, facts), normal_ratios, max_gap
    )
    _replay(facts, lake, deliveries, lambda stream, *_: detector.start(stream))
    detector.flush()
    return lake.jump_alerts.read()


def stream_silent_coin_alerts(
    spark: SparkSession,
    folder: str,
    deliveries: int = DELIVERIES,
    silence: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return alerts for coins that are missing from the listing for longer than `silence`."""
    facts = open_snapshot(spark, folder).minute_facts
    lake = Sandbox(spark)
    _replay(facts, lake, deliveries, alerts.silent_coins, silence=silence)
    return lake.silence_alerts.read()


def _create_runner(lake: Sandbox, source: Table) -> Runner:
    """Create a runner with fewer state partitions for small inputs, as Spark never merges them."""
    num_partitions = max(2 * source.read().rdd.getNumPartitions(), 1)
    return Runner(
        lake.path("checkpoints"),
        partitions=min(num_partitions, get_shuffle_partitions(lake.spark)),
    )


def _replay(
    source: Table,
    lake: Sandbox,
    deliveries: int,
    job: Callable[..., Sequence[StreamingQuery]],
    **options: timedelta,
) -> None:
    feed = replace(lake.table("feed", source.schema), append_only=True)
    runner = _create_runner(lake, source)
    for batch_df in _split_by_load_time(source.read(), deliveries):
        feed.append(batch_df, layout=as_they_are)
        await_streams(job(feed.stream(), lake, runner, **options))


def _split_by_load_time(df: DataFrame, deliveries: int) -> Iterator[DataFrame]:
    """Split `df` into `deliveries` batches that cover equal intervals of `loaded_at`."""
    min_time, max_time = df.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if min_time is None:
        return
    interval = (max_time - min_time) // deliveries + timedelta(microseconds=1)
    loaded_at = F.col("loaded_at")
    for start in (min_time + interval * i for i in range(deliveries)):
        yield df.filter(
            (loaded_at >= timestamp_ntz_literal(start))
            & (loaded_at < timestamp_ntz_literal(start + interval))
        )
