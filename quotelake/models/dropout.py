"""Prediction of which coins will drop out of the listing the next day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import day_of, seconds_between
from quotelake.models.linear import LinearModel
from quotelake.operators.lookup import Lookup, row_weight
from quotelake.operators.series import daily_window
from quotelake.runtime import materialize_with_metrics


def predict_dropouts(facts: DataFrame, train_until: date, model_path: str) -> DataFrame:
    """Return the `dropped` label and its predicted probability per key and day from `train_until`.

    The model is trained on earlier days. A day's features use no facts after that day, and the
    table's last day is excluded because its label is not known yet.
    """
    daily_listings, metrics = materialize_with_metrics(
        facts.groupBy("symbol_key", day_of("tick_time").alias("day"))
        .agg(
            F.min("tick_time").alias("first_seen"),
            F.max("tick_time").alias("last_seen"),
        )
        .withColumns(
            {
                "dropped": ~F.lead("day")
                .over(daily_window())
                .eqNullSafe(F.date_add("day", 1)),
                "days_listed": F.row_number().over(daily_window()),
                "debut": F.min("first_seen").over(daily_window()),
            }
        ),
        last_day=F.max("day"),
    )
    last_crawl = F.max("last_seen").alias("last_crawl")
    crawl_lookup = Lookup(
        daily_listings.groupBy("day").agg(last_crawl, row_weight()), ["day"]
    )
    features = {
        "missed_last_crawl": (F.col("last_seen") < F.col("last_crawl")).cast("double"),
        "absence": _log_hours_between("last_seen", "last_crawl"),
        "presence": _log_hours_between("first_seen", "last_seen"),
        "age": _log_hours_between("debut", "last_seen"),
        "novelty": 1 / F.col("days_listed"),
    }
    labelled = daily_listings.filter(F.col("day") < F.lit(metrics["last_day"]))
    examples = crawl_lookup.attach(labelled).withColumns(features)
    model = LinearModel(facts.sparkSession, model_path, list(features), logistic=True)
    model.train(examples.filter(F.col("day") < train_until), F.col("dropped"))
    score = model.prediction(
        untrained=(F.col("missed_last_crawl") + F.col("novelty")) / 2
    )
    return examples.filter(F.col("day") >= train_until).select(
        "symbol_key", "day", "dropped", score.alias("dropout_score")
    )


def _log_hours_between(start: str, end: str) -> Column:
    return F.log1p(seconds_between(start, end).cast("double") / 3600)
