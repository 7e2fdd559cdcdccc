"""Price series for each key: quotes per crawl, hourly closes and hourly returns.

Facts are aggregated before any sorting. An hourly series has at most 8,784 rows a year, however
often its coin is listed, so it is safe to window over it or collect it into an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.clock import hour_number
from quotelake.functions.numbers import clamp, is_positive
from quotelake.operators.lookup import Lookup
from quotelake.operators.sequences import with_sequence_position

# Clip hourly returns to this magnitude so a misplaced decimal point cannot dominate statistics.
RETURN_LIMIT = 0.1


def filter_valid_prices(facts: DataFrame) -> DataFrame:
    """Return the facts with a finite, positive price."""
    return facts.filter(is_positive("price"))


def get_quotes(facts: DataFrame) -> DataFrame:
    """Return the highest valid `price` for each key and `tick_time`."""
    return (
        filter_valid_prices(facts)
        .groupBy("symbol_key", "tick_time")
        .agg(F.max("price").alias("price"))
    )


def build_next_crawl_lookup(facts: DataFrame) -> Lookup:
    """Build a lookup from each crawl's `tick_time` to the time of the next crawl, `next_time`."""
    crawls_df = with_sequence_position(
        facts.select("tick_time").distinct(), [], "tick_time"
    )
    return Lookup(crawls_df.drop("position"), ["tick_time"])


def closing_value(col_name: str) -> Column:
    """Aggregate a measure to its latest finite, positive value, taking the highest on ties."""
    return F.max(F.when(is_positive(col_name), F.struct("tick_time", col_name)))[
        col_name
    ]


def opening_value(col_name: str) -> Column:
    """Aggregate a measure to its earliest finite, positive value, taking the highest on ties."""
    sort_key = F.struct("tick_time", (-F.col(col_name)).alias("negated"))
    return -F.min(F.when(is_positive(col_name), sort_key))["negated"]


def hourly_window() -> WindowSpec:
    """Return a window partitioned by key and ordered by hour."""
    return Window.partitionBy("symbol_key").orderBy("hour_no")


def daily_window() -> WindowSpec:
    """Return a window partitioned by key and ordered by day."""
    return Window.partitionBy("symbol_key").orderBy("day")


def lag_one_day(value: Column | str) -> Column:
    """Return the key's value on the previous calendar day, or null if that day has no row."""
    is_adjacent = F.lag("day").over(daily_window()) == F.date_sub("day", 1)
    return F.when(is_adjacent, F.lag(value).over(daily_window()))


def lag_one_hour(value: Column | str) -> Column:
    """Return the key's value in the previous hour, or null if that hour has no row."""
    is_adjacent = F.lag("hour_no").over(hourly_window()) == F.col("hour_no") - 1
    return F.when(is_adjacent, F.lag(value).over(hourly_window()))


def lead_one_hour(value: Column | str) -> Column:
    """Return the key's value in the next hour, or null if that hour has no row."""
    is_adjacent = F.lead("hour_no").over(hourly_window()) == F.col("hour_no") + 1
    return F.when(is_adjacent, F.lead(value).over(hourly_window()))


def compute_hourly_closes(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `close` and any `extra_aggs` per key and `hour_no` from facts with a valid price."""
    by_hour = filter_valid_prices(facts).groupBy(
        "symbol_key", hour_number("tick_time").alias("hour_no")
    )
    return by_hour.agg(closing_value("price").alias("close"), *extra_aggs)


def with_returns(closes: DataFrame) -> DataFrame:
    """Add `log_return`, which is null if the previous hour has no close."""
    return closes.withColumn(
        "log_return", F.log(F.col("close") / lag_one_hour("close"))
    )


def compute_hourly_returns(facts: DataFrame, limit: float | None = None) -> DataFrame:
    """Compute the non-null `log_return` per key and hour, clipped to +/- `limit` if given."""
    log_return = F.col("log_return")
    clipped = (
        log_return
        if limit is None
        else clamp(log_return, -limit, limit).alias("log_return")
    )
    returns_df = with_returns(compute_hourly_closes(facts)).filter(
        log_return.isNotNull()
    )
    return returns_df.select("symbol_key", "hour_no", clipped)


def pack_returns(returns: DataFrame, min_returns: int) -> DataFrame:
    """Collect time-ordered `hours` and `returns` arrays per key with at least `min_returns` rows."""
    series = F.sort_array(F.collect_list(F.struct("hour_no", "log_return")))
    return (
        returns.groupBy("symbol_key")
        .agg(series.alias("series"))
        .filter(F.size("series") >= min_returns)
        .select(
            "symbol_key",
            F.col("series.hour_no").alias("hours"),
            F.col("series.log_return").alias("returns"),
        )
    )
