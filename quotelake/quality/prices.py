"""Data quality checks for stored prices: outliers, decimal shifts and stale values."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import day_of
from quotelake.functions.numbers import is_positive, log_bucket
from quotelake.operators.lookup import Lookup
from quotelake.operators.quantiles import exact_percentiles
from quotelake.operators.sequences import find_runs
from quotelake.operators.series import filter_valid_prices, get_quotes
from quotelake.runtime import freeze

# Relative width (0.01%) of the price buckets used to locate the median.
_PRICE_BAND = 1e-4
# The measures that must be consistent, with the exponent of each in price * supply / market cap.
_SIGNS = {"price": 1, "market_cap": -1, "circulating_supply": 1}


def detect_price_outliers(
    facts: DataFrame, factor: float = 4.0, min_facts: int = 5
) -> DataFrame:
    """Find prices more than `factor` times above or below their key's exact daily lower median.

    The median lies between the daily min and max, so it is only computed where these are far enough
    apart to allow an outlier. This leaves few days to sort.
    """
    keys = ["symbol_key", "day"]
    price = F.col("price")
    median = F.col("median_price")
    prices = filter_valid_prices(facts).withColumn("day", day_of("tick_time"))
    low, high = F.min("price"), F.max("price")
    is_suspect = (F.count("*") >= min_facts) & (
        (high > low * factor) | (low < high / factor)
    )
    daily_stats = prices.groupBy(keys).agg(
        is_suspect.alias("suspect"), F.count("*").alias("facts")
    )
    candidates = freeze(
        Lookup(daily_stats.filter("suspect"), keys, weight="facts")
        .attach(prices, "left_semi")
        .groupBy(*keys, "tick_time", "price")
        .agg(F.count("*").alias("fact_count"))
    )
    histogram = candidates.groupBy(*keys, "price").agg(
        F.sum("fact_count").alias("weight")
    )
    bucket = log_bucket("price", _PRICE_BAND)
    group_size = F.sum("weight").alias("facts")
    medians = exact_percentiles(
        histogram, keys, "price", bucket, {"median_price": 50}, group_size
    )
    return (
        Lookup(medians, keys, weight="facts")
        .attach(candidates)
        .filter((price > median * factor) | (price < median / factor))
        .select("symbol_key", "tick_time", "price", "median_price", "fact_count")
    )


def detect_decimal_shifts(facts: DataFrame, tolerance: float = 1.4) -> DataFrame:
    """Find facts where price * supply differs from market cap by a power of ten.

    The ratio must be within a factor of `tolerance` of that power. Any of the three measures may be
    wrong. `wrong_measure` is the only one that is outside its expected range and inside it once
    corrected. The range comes from the key's consistent facts on that day, falling back to all
    days. `decimal_shift` is the number of places the decimal point moved to the right. If no single
    measure qualifies, both columns and `corrected_value` are null.
    """
    log_ratio = F.log10("price") + F.log10("circulating_supply") - F.log10("market_cap")
    compared = (
        facts.filter(F.least(*map(is_positive, _SIGNS)))
        .filter(F.abs(log_ratio - F.rint(log_ratio)) <= math.log10(tolerance))
        .withColumns(
            {"excess": F.rint(log_ratio).cast("int"), "day": day_of("tick_time")}
        )
    )
    daily_keys = ["symbol_key", "day"]
    shifted = compared.filter("excess != 0").groupBy(
        *daily_keys, "tick_time", *_SIGNS, "excess"
    )
    bounds = [
        F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in _SIGNS
    ]
    consistent = compared.filter("excess = 0")
    daily_bounds = consistent.groupBy(daily_keys).agg(F.struct(*bounds).alias("on_day"))
    all_time_bounds = consistent.groupBy("symbol_key").agg(
        F.struct(*bounds).alias("ever")
    )

    def build_correction(name: str) -> Column:
        expected = F.coalesce("on_day", "ever")[name]
        shift = F.col("excess") * _SIGNS[name]
        low = expected.low / tolerance
        high = expected.high * tolerance
        corrected = F.col(name) / F.pow(10.0, shift)
        correction = F.struct(
            F.lit(name).alias("wrong_measure"),
            shift.alias("decimal_shift"),
            corrected.alias("corrected_value"),
        )
        return F.when(
            corrected.between(low, high) & ~F.col(name).between(low, high), correction
        )

    corrections = F.array_compact(F.array(*map(build_correction, _SIGNS)))
    return (
        shifted.agg(F.count("*").alias("fact_count"))
        .join(daily_bounds, daily_keys, "left")
        .join(all_time_bounds, "symbol_key", "left")
        .withColumn("finding", F.when(F.size(corrections) == 1, corrections[0]))
        .select("symbol_key", "tick_time", *_SIGNS, "finding.*", "fact_count")
    )


def stale_prices(
    facts: DataFrame, min_quotes: int = 6, min_duration: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find runs of consecutive quotes in which a key's price did not change."""
    duration = F.col("last_time") - F.col("first_time")
    is_stale = (F.col("length") >= min_quotes) & (duration >= F.lit(min_duration))
    return find_runs(
        get_quotes(facts), ["symbol_key"], "tick_time", "price", keep=is_stale
    ).select(
        "symbol_key",
        "first_time",
        "last_time",
        F.col("head").alias("price"),
        F.col("length").alias("quote_count"),
    )
