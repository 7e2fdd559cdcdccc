"""Market-wide reports: price boards, rankings, totals and a market index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.clock import day_of, hour_from_number, hour_number
from quotelake.functions.numbers import clamp, finite_or_null, is_positive, log_bucket
from quotelake.operators.sequences import with_bucket_offsets
from quotelake.operators.series import (
    lag_one_day,
    daily_window,
    closing_value,
    opening_value,
    filter_valid_prices,
)
from quotelake.operators.symbols import key_owners

INDEX_BASE = 100.0
# Clamp each constituent's daily price ratio to this range to limit the impact of bad quotes.
INDEX_RATIO_LIMITS = (0.5, 2.0)
# Sentinel for "all weekdays" or "all hours" in the heatmap.
ROLLUP_TOTAL = -1

# Each day's coins are ranked within market cap buckets that are 1% wide.
_MARKET_CAP_BUCKET_WIDTH = 0.01


def price_board(facts: DataFrame, symbols: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate daily metrics per key, joining dimensions last to avoid fan-out on shared keys."""
    daily_metrics = facts.groupBy("symbol_key", "date_key").agg(
        F.count("*").alias("fact_count"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("market_cap").alias("avg_market_cap"),
        F.avg("volume_24h").alias("avg_volume_24h"),
    )
    return (
        daily_metrics.join(
            key_owners(symbols).select("symbol_key", "owner.*"), "symbol_key", "left"
        )
        .join(dates, "date_key", "left")
        .select(schemas.PRICE_BOARD.names)
    )


def top_movers(facts: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Each task emits only its local top N."""
    ratio = F.col("price_ratio")
    rank_window = Window.partitionBy("day", "side").orderBy(
        F.when(ratio > 1, -ratio).otherwise(ratio), "symbol_key"
    )
    return (
        filter_valid_prices(facts)
        .groupBy("symbol_key", _day())
        .agg(
            opening_value("price").alias("open_price"),
            closing_value("price").alias("close_price"),
        )
        .withColumn("price_ratio", F.col("close_price") / F.col("open_price"))
        .filter(ratio != 1)
        .withColumn("side", F.when(ratio > 1, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "day",
            "side",
            "place",
            "symbol_key",
            "open_price",
            "close_price",
            "price_ratio",
        )
    )


def cap_ranking(facts: DataFrame) -> DataFrame:
    """Rank all keys by daily closing market cap, with market share and the previous day's rank."""
    closing_caps = (
        facts.filter(is_positive("market_cap"))
        .groupBy(_day(), "symbol_key")
        .agg(closing_value("market_cap").alias("closing_cap"))
    )
    descending_bucket = -log_bucket("closing_cap", _MARKET_CAP_BUCKET_WIDTH)
    bucket_window = Window.partitionBy("day", "bucket").orderBy(F.desc("closing_cap"))
    return (
        with_bucket_offsets(
            closing_caps, ["day"], descending_bucket, market=F.col("closing_cap")
        )
        .withColumn("cap_rank", F.col("earlier") + F.rank().over(bucket_window))
        .select(
            *closing_caps.columns,
            "cap_rank",
            (F.col("closing_cap") / F.col("market")).alias("cap_share"),
            lag_one_day("cap_rank").alias("previous_rank"),
        )
    )


def breadth(facts: DataFrame) -> DataFrame:
    """Count each day's advancing, declining and unchanged keys against the previous day's close.

    `concentration` is the Herfindahl index of closing market caps: 1 if a single coin makes up the
    whole market, and 1 / n for n coins of equal size.
    """
    close = F.col("close")
    prev_close = F.col("before")
    cap = F.col("cap")
    return (
        filter_valid_prices(facts)
        .groupBy("symbol_key", _day())
        .agg(
            closing_value("price").alias("close"),
            closing_value("market_cap").alias("cap"),
        )
        .withColumn("before", lag_one_day(close))
        .groupBy("day")
        .agg(
            F.count("*").alias("coin_count"),
            F.count_if(close > prev_close).alias("advancing"),
            F.count_if(close < prev_close).alias("declining"),
            F.count_if(close == prev_close).alias("unchanged"),
            F.try_divide(F.sum(cap * cap), F.pow(F.sum(cap), 2)).alias("concentration"),
        )
    )


def hourly_overview(facts: DataFrame) -> DataFrame:
    """Sum closing market cap and volume per hour, once per key, and find the largest key by cap."""
    hourly_closes = facts.groupBy(
        hour_number("tick_time").alias("hour_no"), "symbol_key"
    ).agg(
        closing_value("market_cap").alias("cap"),
        closing_value("volume_24h").alias("volume"),
    )
    leader_sort_key = F.when(
        F.col("cap").isNotNull(), F.struct(-F.col("cap"), "symbol_key")
    )
    return hourly_closes.groupBy(hour_from_number("hour_no").alias("hour_start")).agg(
        F.count("*").alias("coin_count"),
        F.sum("cap").alias("total_market_cap"),
        F.sum("volume").alias("total_volume_24h"),
        F.min(leader_sort_key)["symbol_key"].alias("leader_key"),
        (F.max("cap") / F.sum("cap")).alias("dominance"),
    )


def build_movement_heatmap(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Average absolute hourly changes by weekday and hour, with totals, by cubing per-key sums."""
    weekdays = dates.filter(F.col("thedayofweek").between(1, 7)).select(
        "date_key", "thedayofweek"
    )
    abs_change = F.abs(finite_or_null("pct_1h"))
    return (
        facts.join(weekdays, "date_key")
        .groupBy(
            F.col("thedayofweek").alias("weekday"),
            F.hour("tick_time").alias("hour"),
            "symbol_key",
        )
        .agg(
            F.count("*").alias("facts"),
            F.count(abs_change).alias("moves"),
            F.sum(abs_change).alias("moved"),
        )
        .cube("weekday", "hour")
        .agg(
            F.sum("facts").alias("fact_count"),
            F.count_distinct("symbol_key").alias("coin_count"),
            F.try_divide(F.sum("moved"), F.sum("moves")).alias("avg_move"),
        )
        .fillna(ROLLUP_TOTAL, ["weekday", "hour"])
    )


def compute_chained_index(facts: DataFrame) -> DataFrame:
    """Compute a chain-linked, cap-weighted daily index. Each link uses keys listed on both days."""
    price_ratios = (
        facts.filter(is_positive("price") & is_positive("market_cap"))
        .groupBy("symbol_key", _day())
        .agg(F.avg("price").alias("price"), F.avg("market_cap").alias("cap"))
        .select(
            "day",
            F.lag("day").over(daily_window()).alias("since"),
            F.lag("cap").over(daily_window()).alias("weight"),
            (F.col("price") / F.lag("price").over(daily_window())).alias("ratio"),
        )
    )
    growth = F.sum(
        F.col("weight") * clamp(F.col("ratio"), *INDEX_RATIO_LIMITS)
    ) / F.sum("weight")
    daily_factors = (
        price_ratios.groupBy("day", "since")
        .agg(F.count("*").alias("members"), growth.alias("factor"))
        .groupBy("day")
        .agg(F.max(F.struct("since", "members", "factor")).alias("step"))
    )
    # An unpartitioned window is safe here because there is only one row per day.
    history_window = Window.orderBy("day")
    has_members = F.col("step.since") == F.lag("day").over(history_window)
    return daily_factors.select(
        "day",
        F.when(has_members, F.col("step.members")).otherwise(0).alias("member_count"),
        F.when(has_members, F.col("step.factor")).otherwise(1.0).alias("day_factor"),
    ).withColumn(
        "index_level", INDEX_BASE * F.product("day_factor").over(history_window)
    )


def _day() -> Column:
    return day_of("tick_time").alias("day")
