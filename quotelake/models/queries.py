"""Queries that train and apply models on the snapshot in `folder` and save them in a sandbox."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.models import (
    anomalies,
    dropout,
    forecasts,
    segments,
    shared_keys,
    volume,
)
from quotelake.sources.snapshot import Sandbox, minute_facts, open_snapshot

TRAIN_UNTIL = datetime(2024, 12, 30)


def forecast_hourly_price(
    spark: SparkSession, folder: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Backtest a one-hour-ahead forecast of each coin's mean price.

    For each hour from `train_until` on, returns the forecast, the actual mean and the previous
    hour's mean, which serves as the naive baseline.
    """
    model_path = Sandbox(spark).path("models/price")
    return forecasts.forecast_prices(
        minute_facts(spark, folder), train_until, model_path
    )


def forecast_hourly_volatility(
    spark: SparkSession, folder: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Backtest a one-hour-ahead forecast of each coin's absolute return.

    For each hour from `train_until` on, returns the predicted, actual and previous values.
    """
    model_path = Sandbox(spark).path("models/volatility")
    return forecasts.forecast_moves(
        minute_facts(spark, folder), train_until, model_path
    )


def predict_coin_dropout(
    spark: SparkSession, folder: str, train_until: date = TRAIN_UNTIL.date()
) -> DataFrame:
    """Backtest a prediction of whether a coin will be missing from the next day's listing.

    For each day from `train_until` on, returns the predicted probability and the actual outcome.
    """
    model_path = Sandbox(spark).path("models/dropout")
    return dropout.predict_dropouts(
        minute_facts(spark, folder), train_until, model_path
    )


def cluster_coin_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster coins into five k-means segments by market cap, volume and daily volatility."""
    model_path = Sandbox(spark).path("models/segments")
    return segments.segment_coins(minute_facts(spark, folder), model_path)


def impute_missing_volume(
    spark: SparkSession, folder: str, hold_out_from: datetime = datetime(2025, 1, 3)
) -> DataFrame:
    """Impute each coin's volume for the hours in which it is missing.

    Hours from `hold_out_from` on form a holdout set, returned with estimated and actual volumes.
    """
    facts = minute_facts(spark, folder)
    sandbox = Sandbox(spark)
    model_path = sandbox.path("models/volume")
    return volume.impute_volumes(
        facts, hold_out_from, model_path, sandbox.volume_estimates
    )


def score_tick_anomalies(
    spark: SparkSession, folder: str, threshold: float = 10.0
) -> DataFrame:
    """Return every fact with its anomaly score and top contributing signal."""
    model_path = Sandbox(spark).path("models/anomalies")
    return anomalies.score_facts(minute_facts(spark, folder), model_path, threshold)


def split_shared_key_series(spark: SparkSession, folder: str) -> DataFrame:
    """Split the facts of keys shared by multiple coins into one series per coin."""
    tables = open_snapshot(spark, folder)
    return shared_keys.split_shared_keys(
        tables.minute_facts.read(), tables.symbols.read()
    )
