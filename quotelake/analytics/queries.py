"""Market report queries that run against the snapshot in `folder`.

Coins are identified by `symbol_key`. Price reports use only finite, positive prices. If a crawl has
several prices for a coin, the highest is its quote. The hourly close is the hour's last quote.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import comovement, listing, market, sketches, stored, trends
from quotelake.models.shared_keys import with_series_no
from quotelake.sources.snapshot import Sandbox, minute_facts, open_snapshot


def recompute_signed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute 1-hour, 24-hour and 7-day price changes to recover the sign lost in crawling.

    A change is null if the coin has no quote in the 30 minutes up to the start of its window.
    """
    return trends.signed_changes(minute_facts(spark, folder))


def resample_five_minute_grid(
    spark: SparkSession, folder: str, max_age: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Resample each coin's quotes onto a common, clock-aligned five-minute grid.

    The latest quote is forward-filled until it is `max_age` old; the rest of a gap is left unfilled.
    """
    return trends.on_grid(minute_facts(spark, folder), max_age)


def price_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Build hourly and daily OHLC candles for each coin, with the crawl count per candle."""
    return trends.candles(minute_facts(spark, folder))


def moving_average_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's trailing 1-hour, 24-hour and 7-day average price at each of its crawls."""
    return trends.moving_averages(minute_facts(spark, folder))


def time_weighted_daily_prices(
    spark: SparkSession, folder: str, max_hold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute each coin's daily time-weighted average price (TWAP)."""
    return trends.time_weighted_prices(minute_facts(spark, folder), max_hold)


def coin_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's overall change, volatility and maximum drawdown from hourly closes."""
    return trends.risk_summary(minute_facts(spark, folder))


def smooth_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 12- and 26-period exponential moving averages of each coin's hourly closes."""
    return trends.smoothed_closes(minute_facts(spark, folder))


def daily_price_board(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the dashboard table of daily coin metrics and dimension attributes."""
    tables = open_snapshot(spark, folder)
    lake = Sandbox(
        spark,
        minute_facts=tables.minute_facts,
        symbols=tables.symbols,
        dates=tables.dates,
    )
    stored.write_price_board(lake)
    return lake.price_board.read()


def daily_top_movers(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """Return each day's top gainers and losers by open-to-close price change."""
    return market.top_movers(minute_facts(spark, folder), places)


def daily_market_cap_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all coins by daily closing market cap, including the previous day's rank."""
    return market.cap_ranking(minute_facts(spark, folder))


def daily_market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily market breadth: advance/decline counts and market cap concentration."""
    return market.breadth(minute_facts(spark, folder))


def hourly_market_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly market cap, volume and largest-coin dominance, counting each coin once."""
    return market.hourly_overview(minute_facts(spark, folder))


def weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean absolute price change by weekday and hour. Totals use weekday or hour -1."""
    tables = open_snapshot(spark, folder)
    return market.build_movement_heatmap(
        tables.minute_facts.read(), tables.dates.read()
    )


def cap_weighted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a daily index (base 100), chain-linked to avoid jumps on listings and delistings."""
    return market.compute_chained_index(minute_facts(spark, folder))


def listing_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each coin's continuous listing periods. A crawler outage does not end a period."""
    return listing.find_listing_spells(minute_facts(spark, folder))


def coin_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each weekly cohort of new coins that is still listed in later weeks."""
    return listing.retention(minute_facts(spark, folder))


def find_supply_changes(
    spark: SparkSession, folder: str, min_change: float = 0.01
) -> DataFrame:
    """Find days when coins were minted or burned, which changes market cap independently of price.

    Coins that share a key are tracked separately by `series_no`.
    """
    tables = open_snapshot(spark, folder)
    facts = with_series_no(tables.minute_facts.read(), tables.symbols.read())
    return listing.detect_supply_changes(facts, min_change)


def correlated_coin_pairs(
    spark: SparkSession,
    folder: str,
    min_correlation: float = 0.8,
    min_hours: int = comovement.MIN_HOURS,
) -> DataFrame:
    """Find all coin pairs whose returns are strongly correlated over their overlapping hours."""
    return comovement.find_correlated_pairs(
        minute_facts(spark, folder), min_correlation, min_hours
    )


def group_comoving_coins(
    spark: SparkSession,
    folder: str,
    min_correlation: float = 0.7,
    min_hours: int = comovement.MIN_HOURS,
) -> DataFrame:
    """Cluster coins into market sectors using connected components of the correlation graph."""
    return comovement.cluster_sectors(
        minute_facts(spark, folder), min_correlation, min_hours
    )


def market_factor_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's market factor loading from the leading singular vector of hourly returns."""
    return comovement.compute_factor_loadings(minute_facts(spark, folder))


def fit_market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each coin's beta and alpha against the mean hourly return of all coins."""
    return comovement.compute_market_betas(minute_facts(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each coin's 5th, 50th and 95th price percentiles, by day and overall."""
    return sketches.compute_price_quantiles(minute_facts(spark, folder))


def approx_distinct_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, 7-day and cumulative distinct coin counts from stored daily sketches."""
    lake = Sandbox(spark, minute_facts=open_snapshot(spark, folder).minute_facts)
    stored.write_coin_sketches(lake)
    return sketches.estimate_listed_coin_counts(lake.coin_sketches.read())


def approx_heavy_coins(
    spark: SparkSession, folder: str, min_share: float = 0.01
) -> DataFrame:
    """Find coins with at least `min_share` of silver-layer ticks, such as pinned promotions."""
    return sketches.find_heavy_hitters(
        open_snapshot(spark, folder).silver.read(), min_share
    )
