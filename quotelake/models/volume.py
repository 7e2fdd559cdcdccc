"""Imputation of missing hourly trading volumes."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.clock import (
    hour_from_number,
    hour_number,
    timestamp_ntz_literal,
)
from quotelake.functions.numbers import clamp, finite_or_null, positive_or_null
from quotelake.models.linear import LinearModel
from quotelake.runtime import freeze
from quotelake.sources.tables import Table

# Keeps estimates finite and positive for any input.
_LOG_VOLUME_LIMIT = 700.0


def impute_volumes(
    facts: DataFrame, hold_out_from: datetime, model_path: str, output_table: Table
) -> DataFrame:
    """Estimate each key's volume for hours that lack one or start at or after `hold_out_from`.

    A global regression on market cap, volatility and time of day covers every coin, even those with
    no observed volume. Each coin's mean residual is then added back. Neither step uses holdout
    volumes, so they can be used for evaluation. The estimates are written to `output_table`.
    """
    key_window = Window.partitionBy("symbol_key")
    log_price = F.log("price")
    log_cap = F.coalesce(
        F.log("cap"), log_price + F.avg(F.log("cap") - log_price).over(key_window)
    )
    angle = F.col("hour_no") * (2 * math.pi / 24)
    features = {
        "size": F.coalesce(log_cap, F.lit(0.0)),
        "size_unknown": log_cap.isNull().cast("double"),
        "restlessness": F.log1p(F.coalesce("move", F.lit(0.0))),
        "daytime_sin": F.sin(angle),
        "daytime_cos": F.cos(angle),
    }
    hourly_df = freeze(
        facts.groupBy("symbol_key", hour_number("tick_time").alias("hour_no"))
        .agg(
            F.avg(positive_or_null("volume_24h")).alias("actual_volume"),
            F.avg(positive_or_null("market_cap")).alias("cap"),
            F.avg(positive_or_null("price")).alias("price"),
            F.avg(F.abs(finite_or_null("pct_24h"))).alias("move"),
        )
        .withColumn("hour_start", hour_from_number("hour_no"))
        .withColumns(
            {
                "held_out": F.col("hour_start") >= timestamp_ntz_literal(hold_out_from),
                **features,
            }
        )
    )
    label = F.when(~F.col("held_out"), F.log("actual_volume"))
    model = LinearModel(facts.sparkSession, model_path, list(features))
    model.train(hourly_df.filter(label.isNotNull()), label)
    prediction = model.prediction(untrained=F.lit(0.0))
    estimate = prediction + F.coalesce(
        F.avg(label - prediction).over(key_window), F.lit(0.0)
    )
    clamped_estimate = clamp(F.col("estimate"), -_LOG_VOLUME_LIMIT, _LOG_VOLUME_LIMIT)
    estimates_df = freeze(
        hourly_df.withColumn("estimate", estimate)
        .filter(label.isNull())
        .withColumn("estimated_volume", F.exp(clamped_estimate))
        .select(
            "symbol_key", "hour_start", "held_out", "actual_volume", "estimated_volume"
        )
    )
    output_table.rewrite(estimates_df)
    return estimates_df
