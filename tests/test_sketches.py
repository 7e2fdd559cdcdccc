"""Tests that approximate reports stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from quotelake.analytics import sketches, stored
from quotelake.analytics.queries import approx_distinct_coins, approx_price_quantiles
from quotelake.functions.clock import DAY, timestamp_ntz_literal
from tests.compare import connect
from tests.support import NOON, row_multiset


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, folder):
    groups = connect(folder).sql(
        """SELECT symbol_key, coalesce(tick_time::DATE::VARCHAR, 'all'), list_sort(list(price))
           FROM gold_minute_prices WHERE isfinite(price) AND price > 0
           GROUP BY symbol_key, ROLLUP (tick_time::DATE)"""
    )
    groups = {(key, period): prices for key, period, prices in groups.fetchall()}
    quantile_rows = approx_price_quantiles(spark, folder).collect()
    assert len(quantile_rows) == len(groups)
    for row in quantile_rows:
        prices = groups[row.symbol_key, row.period]
        assert row.price_count == len(prices)
        tolerance = 0.01 * len(prices) + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(prices)
                <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, folder):
    listings = connect(folder).sql(
        "SELECT tick_time::DATE, symbol_key FROM gold_minute_prices"
    )
    listings = listings.fetchall()
    daily_counts = approx_distinct_coins(spark, folder).collect()
    assert sorted(row.day for row in daily_counts) == sorted(
        {day for day, _ in listings}
    )
    for row in daily_counts:
        assert row.fact_count == sum(day == row.day for day, _ in listings)
        for name, window_days in {
            "coins_day": 1,
            "coins_7d": 7,
            "coins_to_date": 10**6,
        }.items():
            exact_count = len(
                {
                    key
                    for day, key in listings
                    if 0 <= (row.day - day).days < window_days
                }
            )
            assert row[name] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_stored_sketches_support_date_range_queries_and_per_day_refresh(spark, lake):
    tick_time = timestamp_ntz_literal(NOON) + F.floor(F.col("id") / 50_000) * F.lit(DAY)
    facts_df = spark.range(150_000).withColumns(
        {"symbol_key": F.col("id") % 80_000, "tick_time": tick_time}
    )
    lake.minute_facts.append(facts_df)
    stored.write_coin_sketches(lake)
    stored.write_coin_sketches(lake, [date(2025, 1, 3)])
    sketches_df = lake.coin_sketches.read()
    assert row_multiset(sketches_df, "fact_count") == {(50_000,): 3}
    estimate = sketches.estimate_distinct_coins_between(
        sketches_df, date(2025, 1, 3), date(2025, 1, 4)
    )
    assert estimate == pytest.approx(80_000, rel=0.05)


def test_finds_heavy_hitter_at_threshold_in_high_cardinality_data(spark):
    bucket = F.col("id") % 1000
    unique_name = F.col("id").cast("string")
    coin_name = (
        F.when(bucket < 10, "heavy").when(bucket < 19, "light").otherwise(unique_name)
    )
    ticks_df = spark.range(200_000).withColumns(
        {"symbol": F.lit("s"), "coin_name": coin_name}
    )
    assert row_multiset(sketches.find_heavy_hitters(ticks_df)) == {
        ("s", "heavy", 2000, 200_000): 1
    }
