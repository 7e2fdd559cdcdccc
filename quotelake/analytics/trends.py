"""Per-coin price time series: changes, resampling, candles, moving averages and risk metrics."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.clock import (
    CRAWL_INTERVAL,
    DAY,
    EPOCH,
    HOUR,
    MICROSECOND,
    day_of,
    epoch_micros,
    floor_time,
    hour_from_number,
    hour_number,
    timestamp_ntz_literal,
    seconds_between,
)
from quotelake.operators.lookup import Lookup
from quotelake.operators.series import (
    hourly_window,
    compute_hourly_closes,
    filter_valid_prices,
    get_quotes,
    with_returns,
)
from quotelake.runtime import materialize_with_metrics, get_shuffle_partitions

# Lookback windows for the price changes reported by the listing, in hours.
WINDOW_HOURS = {"1h": 1, "24h": 24, "7d": 168}
# Smoothing factors for the standard 12- and 26-period exponential moving averages (EMAs).
EMA_ALPHAS = {"ema_fast": 2 / 13, "ema_slow": 2 / 27}

# Period length for partitioning price changes, chosen so only 1/8 of the quotes are replicated.
_PERIOD = 8 * max(WINDOW_HOURS.values()) * HOUR
# Skew threshold (four facts per crawl). Keys that exceed it use one-hour periods instead.
_MAX_FACTS_PER_PERIOD = 4 * (_PERIOD // CRAWL_INTERVAL)
# Number of closes per EMA block, small enough that the weights cannot overflow.
_EMA_BLOCK_SIZE = 256
_MEAN_PARTS = ("total", "count")


def signed_changes(
    facts: DataFrame, tolerance: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute percent changes from the latest quote as of each window's start, within `tolerance`.

    All three as-of lookups share one pass over the prices, partitioned by key and period. Only
    quotes needed by a later period are replicated. Facts with a null key or timestamp are dropped.
    """
    prices = (
        filter_valid_prices(facts).select("symbol_key", "tick_time", "price").dropna()
    )
    period_window = Window.partitionBy("symbol_key", "period").orderBy("at")

    def pct_change(lookback: timedelta) -> Column:
        base_quote = F.max(F.struct("at", "price")).over(
            _cumulative_window(period_window, lookback // MICROSECOND)
        )
        is_within_tolerance = (
            base_quote["at"] >= F.col("at") - (lookback + tolerance) // MICROSECOND
        )
        return F.when(
            is_within_tolerance, 100 * (F.col("price") / base_quote["price"] - 1)
        )

    changes = {
        f"change_{name}": pct_change(hours * HOUR)
        for name, hours in WINDOW_HOURS.items()
    }
    return (
        _bucket_by_period(prices, tolerance)
        .repartition(get_shuffle_partitions(facts.sparkSession), "symbol_key", "period")
        .withColumn("at", epoch_micros("tick_time"))
        .withColumns(changes)
        .filter(~F.col("is_copy"))
        .select(*prices.columns, *changes)
    )


def on_grid(
    facts: DataFrame, max_age: timedelta = HOUR, step: timedelta = CRAWL_INTERVAL
) -> DataFrame:
    """Forward-fill each key's latest quote onto a time grid while its age is below `max_age`.

    Only the last quote at or before each grid time can appear in the output, so facts are first
    aggregated to at most one row per key and grid time, regardless of how many facts a key has.
    """

    def previous_grid_time(timestamp: Column) -> Column:
        return floor_time(timestamp - F.lit(MICROSECOND), step)

    latest_quotes = (
        filter_valid_prices(facts)
        .groupBy(
            "symbol_key",
            (previous_grid_time(F.col("tick_time")) + F.lit(step)).alias("first"),
        )
        .agg(F.max(F.struct("tick_time", "price")).alias("quote"))
    )
    superseded_at = F.lead("first").over(
        Window.partitionBy("symbol_key").orderBy("first")
    )
    expires_at = F.least(superseded_at, F.col("quote.tick_time") + F.lit(max_age))
    num_steps = F.ceil(seconds_between("first", expires_at) / int(step.total_seconds()))
    return (
        latest_quotes.withColumn("steps", num_steps.cast("int"))
        .filter(F.col("steps") > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
        .withColumn("grid_time", F.col("first") + F.col("step") * F.lit(step))
        .select(
            "symbol_key",
            "grid_time",
            "quote.price",
            (F.col("grid_time") - F.col("quote.tick_time"))
            .cast("long")
            .alias("age_seconds"),
        )
    )


def candles(facts: DataFrame) -> DataFrame:
    """Build hourly and daily OHLC candles for each key.

    After repartitioning by key and day, the hourly and daily aggregations need no further shuffle.
    """
    hourly_candles = (
        filter_valid_prices(facts)
        .groupBy("symbol_key", "tick_time")
        .agg(F.max("price").alias("high"), F.min("price").alias("low"))
        .withColumn("day", day_of("tick_time"))
        .repartition("symbol_key", "day")
        .groupBy("symbol_key", "day", F.hour("tick_time").alias("hour"))
        .agg(
            F.min_by("high", "tick_time").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("high", "tick_time").alias("close"),
            F.count("*").alias("crawls"),
        )
    )
    agg_exprs = {
        "open_price": F.min_by("open", "hour"),
        "high_price": F.max("high"),
        "low_price": F.min("low"),
        "close_price": F.max_by("close", "hour"),
        "crawl_count": F.sum("crawls"),
    }
    start = F.col("day").cast("timestamp_ntz") + F.coalesce(
        "own_hour", F.lit(0)
    ) * F.lit(HOUR)
    return (
        hourly_candles.withColumn("own_hour", F.explode(F.array("hour", F.lit(None))))
        .groupBy("symbol_key", "day", "own_hour")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select(
            F.when(F.isnull("own_hour"), "day").otherwise("hour").alias("grain"),
            "symbol_key",
            start.alias("period_start"),
            *agg_exprs,
        )
    )


def moving_averages(facts: DataFrame) -> DataFrame:
    """Compute the average price over each trailing window at each of a key's crawl times.

    Each window is summed in three parts: the remainder of its first clock hour, the full hours in
    between, and the current hour so far. This avoids subtraction, which would lose precision when
    a tiny price follows a large one, and limits every crawl-level window to one hour.
    """
    crawl_totals = (
        filter_valid_prices(facts)
        .groupBy("symbol_key", "tick_time")
        .agg(F.sum("price").alias("total"), F.count("*").alias("count"))
        .withColumn("hour_no", hour_number("tick_time"))
    )

    def sum_window(metric: str, hours: int) -> Column:
        full_hours_sum = (
            F.coalesce(f"whole_{metric}_{hours}", F.lit(0)) if hours > 1 else 0
        )
        return (
            F.col(f"rest_{metric}_{hours}")
            + full_hours_sum
            + F.col(f"current_{metric}")
        )

    averages = [
        (sum_window("total", hours) / sum_window("count", hours)).alias(
            f"avg_price_{name}"
        )
        for name, hours in WINDOW_HOURS.items()
    ]
    facts_24h = sum_window("count", WINDOW_HOURS["24h"]).alias("facts_24h")
    sums = _sum_partial_hours(crawl_totals).join(
        _sum_full_hours(crawl_totals), ["symbol_key", "hour_no"]
    )
    return sums.select("symbol_key", "tick_time", *averages, facts_24h)


def _sum_full_hours(crawl_totals: DataFrame) -> DataFrame:
    """For each key and hour, sum the full hours inside each trailing window ending in that hour."""
    hourly_totals = crawl_totals.groupBy("symbol_key", "hour_no").agg(
        *[F.sum(c).alias(c) for c in _MEAN_PARTS]
    )
    sums = {
        f"whole_{metric}_{hours}": F.sum(metric).over(
            hourly_window().rangeBetween(1 - hours, -1)
        )
        for metric in _MEAN_PARTS
        for hours in WINDOW_HOURS.values()
        if hours > 1
    }
    return hourly_totals.withColumns(sums).drop(*_MEAN_PARTS)


def _sum_partial_hours(crawl_totals: DataFrame) -> DataFrame:
    """For each crawl, sum the current hour so far and the remainder of each window's first hour.

    Each crawl is exploded into its own hour (`span` 0) and the hour in which it leaves each window.
    """
    hour_window = Window.partitionBy("symbol_key", "hour_no")
    elapsed_window = _cumulative_window(hour_window.orderBy("past_hour"))
    remainder_window = _cumulative_window(
        hour_window.orderBy(F.desc("past_hour"), "span")
    )

    def sum_for_span(metric: str, span: int) -> Column:
        return F.sum(F.when(F.col("span") == span, F.col(metric)).otherwise(0))

    remainder_sums = {
        f"rest_{metric}_{hours}": sum_for_span(metric, hours).over(remainder_window)
        for metric in _MEAN_PARTS
        for hours in WINDOW_HOURS.values()
    }
    return (
        crawl_totals.withColumn(
            "past_hour", F.pmod(epoch_micros("tick_time"), HOUR // MICROSECOND)
        )
        .withColumn("span", F.explode(F.lit([0, *WINDOW_HOURS.values()])))
        .withColumn("hour_no", F.col("hour_no") + F.col("span"))
        .withColumns(remainder_sums)
        .filter(F.col("span") == 0)
        .withColumns(
            {
                f"current_{metric}": F.sum(metric).over(elapsed_window)
                for metric in _MEAN_PARTS
            }
        )
    )


def time_weighted_prices(
    facts: DataFrame, max_hold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute daily average prices weighted by quote duration, capped at `max_hold` or midnight."""
    day_window = Window.partitionBy("symbol_key", "day").orderBy("tick_time")
    next_quote_time = F.lead("tick_time").over(day_window)
    day_end = F.col("day").cast("timestamp_ntz") + F.lit(DAY)
    expires_at = F.least(next_quote_time, F.col("tick_time") + F.lit(max_hold), day_end)
    covered_seconds = F.sum("held").cast("double")
    return (
        get_quotes(facts)
        .withColumn("day", day_of("tick_time"))
        .withColumn("held", seconds_between("tick_time", expires_at))
        .groupBy("symbol_key", "day")
        .agg(
            (F.sum(F.col("price") * F.col("held")) / covered_seconds).alias(
                "weighted_price"
            ),
            covered_seconds.alias("covered_seconds"),
        )
    )


def risk_summary(facts: DataFrame) -> DataFrame:
    """Compute each key's overall price change, hourly volatility and maximum drawdown."""
    running_max = F.max("close").over(_cumulative_window(hourly_window()))
    return (
        with_returns(compute_hourly_closes(facts))
        .withColumn("drawdown", 1 - F.col("close") / running_max)
        .groupBy("symbol_key")
        .agg(
            F.count("*").alias("close_count"),
            F.count("log_return").alias("return_count"),
            (F.max_by("close", "hour_no") / F.min_by("close", "hour_no")).alias(
                "price_ratio"
            ),
            F.stddev_samp("log_return").alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def smoothed_closes(facts: DataFrame) -> DataFrame:
    """Compute fast and slow EMAs of each key's hourly closes over its full history.

    The recurrence is solved in blocks to keep execution in the JVM. Within a block it is a running
    sum of weighted closes; the carry-over from earlier blocks is a fold over their final values.
    """
    block_window = _cumulative_window(
        Window.partitionBy("symbol_key", "block").orderBy("hour_no")
    )
    preceding_window = hourly_window().rowsBetween(Window.unboundedPreceding, -1)
    step = F.col("index") % _EMA_BLOCK_SIZE

    def compute_block_ema(alpha: float) -> Column:
        weighted_close = F.col("close") * F.when(F.col("index") == 0, 1.0).otherwise(
            alpha
        )
        decay = F.pow(1 - alpha, step)
        return F.sum(weighted_close / decay).over(block_window) * decay

    def add_carryover(block_ema: Column, alpha: float) -> Column:
        block_end_values = F.collect_list(
            F.when(step == _EMA_BLOCK_SIZE - 1, block_ema)
        ).over(preceding_window)
        block_decay = (1 - alpha) ** _EMA_BLOCK_SIZE
        carryover = F.aggregate(
            block_end_values, F.lit(0.0), lambda acc, x: acc * block_decay + x
        )
        return block_ema + carryover * F.pow(1 - alpha, step + 1)

    return (
        compute_hourly_closes(facts)
        .withColumn("index", F.row_number().over(hourly_window()) - 1)
        .withColumn("block", F.col("index") - step)
        .withColumns(
            {name: compute_block_ema(alpha) for name, alpha in EMA_ALPHAS.items()}
        )
        .select(
            "symbol_key",
            hour_from_number("hour_no").alias("hour_start"),
            F.col("close").alias("close_price"),
            *[
                add_carryover(F.col(name), alpha).alias(name)
                for name, alpha in EMA_ALPHAS.items()
            ],
        )
    )


def _bucket_by_period(prices: DataFrame, tolerance: timedelta) -> DataFrame:
    """Assign each distinct price a `period` and replicate quotes to later periods that need them."""
    skewed_keys = _find_skewed_keys(prices)
    lookbacks = [hours * HOUR for hours in WINDOW_HOURS.values()]
    period_at = partial(_period_index, F.col("is_crowded"))
    boundary_prices = skewed_keys.attach(prices, "left").filter(
        period_at(max(lookbacks) + tolerance) > period_at()
    )
    target_periods = F.concat(
        *[
            F.sequence(period_at(lookback), period_at(lookback + tolerance))
            for lookback in lookbacks
        ]
    )
    replicas = (
        skewed_keys.attach(get_quotes(boundary_prices), "left")
        .withColumn("period", F.explode(F.array_distinct(target_periods)))
        .filter(F.col("period") > period_at())
    )
    originals = skewed_keys.attach(prices.distinct(), "left").withColumn(
        "period", period_at()
    )
    is_copy = (F.col("period") > period_at()).alias("is_copy")
    return originals.unionByName(replicas).select(*prices.columns, "period", is_copy)


def _period_index(is_crowded: Column, ahead: timedelta = timedelta(0)) -> Column:
    """Return the index of the period containing `tick_time` + `ahead`."""
    epoch_seconds = (F.col("tick_time") - timestamp_ntz_literal(EPOCH - ahead)).cast(
        "long"
    )
    period_seconds = F.when(is_crowded, HOUR.total_seconds()).otherwise(
        _PERIOD.total_seconds()
    )
    return F.floor(epoch_seconds / period_seconds)


def _find_skewed_keys(facts: DataFrame) -> Lookup:
    """Find keys whose fact count in any full-length period exceeds the skew threshold.

    The threshold is the lower of `_MAX_FACTS_PER_PERIOD` and the mean rows per shuffle partition.
    """
    period_counts = facts.groupBy(
        "symbol_key", _period_index(F.lit(False)).alias("period")
    ).count()
    period_counts, metrics = materialize_with_metrics(
        period_counts, total=F.sum("count")
    )
    rows_per_partition = (metrics["total"] or 0) / get_shuffle_partitions(
        facts.sparkSession
    )
    skewed_keys = (
        period_counts.filter(
            F.col("count") > min(_MAX_FACTS_PER_PERIOD, rows_per_partition)
        )
        .groupBy("symbol_key")
        .agg(F.sum("count").alias("size"), F.lit(True).alias("is_crowded"))
    )
    return Lookup(skewed_keys, ["symbol_key"], weight="size")


def _cumulative_window(window: WindowSpec, lag: int | None = None) -> WindowSpec:
    """Return an expanding frame ending at the current row, or at its sort value minus `lag`."""
    if lag is not None:
        return window.rangeBetween(Window.unboundedPreceding, -lag)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
