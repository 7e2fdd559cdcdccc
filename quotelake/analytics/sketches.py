"""Reports built from compact, mergeable sketches to avoid shuffling raw rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.clock import day_of
from quotelake.operators.series import filter_valid_prices
from quotelake.operators.ticks import has_coin_identity
from quotelake.schemas import COIN_COLUMNS

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500
# 2^14 registers give a 0.8% standard error on distinct counts and take 16 kB per day.
_SKETCH_BITS = 14


def compute_price_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate each key's price quantiles per day and over its full history (period `all`)."""
    quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_valid_prices(facts)
        .withColumn("day", day_of("tick_time"))
        .groupingSets([["symbol_key", "day"], ["symbol_key"]], "symbol_key", "day")
        .agg(F.count("*").alias("price_count"), quantiles.alias("bands"))
        .select(
            "symbol_key",
            F.coalesce(F.col("day").cast("string"), F.lit("all")).alias("period"),
            "price_count",
            *[
                F.col("bands")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def build_daily_coin_sketches(facts: DataFrame) -> DataFrame:
    """Aggregate each day's facts into a row count and a HyperLogLog sketch of the listed keys."""
    return facts.groupBy(day_of("tick_time").alias("day")).agg(
        F.count("*").alias("fact_count"),
        F.hll_sketch_agg("symbol_key", _SKETCH_BITS).alias("sketch"),
    )


def estimate_listed_coin_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative counts of distinct listed keys."""
    # An unpartitioned window is safe here because there is only one sketch per day.
    history_window = Window.orderBy(F.unix_date("day"))

    def estimate_distinct_since(start_offset: int) -> Column:
        window = history_window.rangeBetween(start_offset, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return sketches.select(
        "day",
        "fact_count",
        F.hll_sketch_estimate("sketch").alias("coins_day"),
        estimate_distinct_since(-6).alias("coins_7d"),
        estimate_distinct_since(Window.unboundedPreceding).alias("coins_to_date"),
    )


def estimate_distinct_coins_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the distinct keys listed in an inclusive date range without scanning the facts."""
    sketches_in_range = sketches.filter(F.col("day").between(start_date, end_date))
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).first()[0]


def find_heavy_hitters(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find coins that account for at least `min_share` of the ticks with a coin identity.

    `min_share` must be at least 0.0002. A frequent-items pass yields at most 2 / `min_share`
    candidates with no false negatives. A second pass counts each candidate exactly and aggregates
    all other coins into one group.
    """
    identified_ticks = ticks.filter(has_coin_identity()).select(
        *COIN_COLUMNS, F.xxhash64(*COIN_COLUMNS).alias("coin")
    )
    is_candidate = F.col("coin").isin(
        identified_ticks.freqItems(["coin"], min_share / 2).first()[0]
    )
    return (
        identified_ticks.groupBy(
            *[F.when(is_candidate, F.col(name)).alias(name) for name in COIN_COLUMNS]
        )
        .agg(F.count("*").alias("tick_estimate"))
        .withColumn("total_ticks", F.sum("tick_estimate").over(Window.partitionBy()))
        .filter(
            has_coin_identity()
            & (F.col("tick_estimate") / F.col("total_ticks") >= min_share)
        )
    )
