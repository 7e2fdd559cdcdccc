"""One-hour-ahead forecasts of each coin's price and absolute return.

Models are trained on the hours that end by `train_until` and forecast all later hours. The features
for each forecast are computed from earlier hours only.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import HOUR, hour_from_number, timestamp_ntz_literal
from quotelake.functions.numbers import clamp, finite_or_null
from quotelake.models.linear import LinearModel
from quotelake.operators.lookup import Lookup, row_weight
from quotelake.operators.series import (
    RETURN_LIMIT,
    lead_one_hour,
    hourly_window,
    compute_hourly_closes,
    with_returns,
)
from quotelake.runtime import freeze

# Log price ratios are clamped to this limit so that bad quotes do not distort the price model.
_RATIO_LIMIT = 0.03
# Window sizes, in hours, for the rolling means of a coin's absolute returns.
_LOOKBACK_HOURS = (6, 24, 168)


def forecast_prices(
    facts: DataFrame, train_until: datetime, model_path: str
) -> DataFrame:
    """Return the previous, actual and predicted mean price for each key and hour.

    The forecast is the last close, adjusted for coin and market drift and momentum in that hour.
    """
    hourly_df = with_returns(
        compute_hourly_closes(facts, F.avg("price").alias("mean"))
    ).withColumns(
        {
            "drift": _clamp_ratio(F.log(F.col("close") / F.col("mean"))),
            "momentum": F.coalesce(_clamp_ratio(F.col("log_return")), F.lit(0.0)),
        }
    )
    features = ["drift", "momentum", "market_drift", "market_momentum"]
    examples = _with_next_hour_target(hourly_df, "mean", market=["drift", "momentum"])
    model = LinearModel(facts.sparkSession, model_path, features)
    label = _clamp_ratio(F.log(F.col("actual") / F.col("close")))
    model.train(examples.filter(_ends_by(train_until)), label)
    correction = model.prediction(untrained=F.lit(0.0))
    return examples.filter(
        F.col("hour_start") >= timestamp_ntz_literal(train_until)
    ).select(
        "symbol_key",
        "hour_start",
        F.col("mean").alias("previous_price"),
        F.col("actual").alias("actual_price"),
        (F.col("close") * F.exp(correction)).alias("predicted_price"),
    )


def forecast_moves(
    facts: DataFrame, train_until: datetime, model_path: str
) -> DataFrame:
    """Return the previous, actual and predicted absolute return for each key and hour.

    To capture volatility clustering, the forecast combines the coin's mean absolute return over
    several lookback windows, as in Corsi's heterogeneous autoregressive model (2009), with the
    market's latest absolute return.
    """
    price_range = _clamped_abs_return(F.log(F.max("price") / F.min("price")))
    quoted_change = _clamped_abs_return(
        F.coalesce(F.avg(F.abs(finite_or_null("pct_1h"))) / 100, F.lit(0.0))
    )
    closes = compute_hourly_closes(
        facts, price_range.alias("range"), quoted_change.alias("quoted")
    )
    rolling_means = {
        f"mean_{lookback}": F.avg("move").over(
            hourly_window().rangeBetween(1 - lookback, 0)
        )
        for lookback in _LOOKBACK_HOURS
    }
    hourly_df = (
        with_returns(closes)
        .withColumn("move", _clamped_abs_return(F.col("log_return")))
        .filter(F.col("move").isNotNull())
        .withColumns(rolling_means)
    )
    features = [
        "move",
        "range",
        "quoted",
        *rolling_means,
        "market_move",
        "market_mean_24",
    ]
    examples = _with_next_hour_target(hourly_df, "move", market=["move", "mean_24"])
    model = LinearModel(facts.sparkSession, model_path, features)
    model.train(examples.filter(_ends_by(train_until)), F.col("actual"))
    predicted = clamp(model.prediction(untrained=F.col("mean_24")), 0.0, RETURN_LIMIT)
    return examples.filter(
        F.col("hour_start") >= timestamp_ntz_literal(train_until)
    ).select(
        "symbol_key",
        "hour_start",
        F.col("move").alias("previous_move"),
        F.col("actual").alias("actual_move"),
        predicted.alias("predicted_move"),
    )


def _with_next_hour_target(
    hourly_df: DataFrame, target: str, market: list[str]
) -> DataFrame:
    """Add the next hour's `hour_start` and `actual` target, dropping rows that have no target.

    For each column in `market`, also add its hourly mean across all keys.
    """
    hourly_df = freeze(hourly_df.withColumn("actual", lead_one_hour(target)))
    market_means = [F.avg(name).alias(f"market_{name}") for name in market]
    return (
        Lookup(
            hourly_df.groupBy("hour_no").agg(*market_means, row_weight()), ["hour_no"]
        )
        .attach(hourly_df.filter(F.isnotnull("actual")))
        .withColumn("hour_start", hour_from_number(F.col("hour_no") + 1))
    )


def _ends_by(cutoff: datetime) -> Column:
    return F.col("hour_start") <= timestamp_ntz_literal(cutoff - HOUR)


def _clamp_ratio(ratio: Column) -> Column:
    return clamp(ratio, -_RATIO_LIMIT, _RATIO_LIMIT)


def _clamped_abs_return(change: Column) -> Column:
    return clamp(F.abs(change), 0.0, RETURN_LIMIT)
