"""Anomaly scoring of facts against a per-coin, per-day baseline.

Each measure gets a robust z-score from the median and interquartile range (IQR) of its key and day.
Days with too few facts fall back to the coin's full history for both statistics, and to a
market-wide IQR if that history is also too short. Market cap is also checked against price times
supply within the same row. The model consists of the covariance of these z-scores across all facts
and each measure's missing rate. A fact's score is its Mahalanobis distance under that model, so a
price that moves without its market cap stands out even if neither value is unusual by itself.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.clock import day_of
from quotelake.functions.numbers import clamp, finite_or_null, positive_or_null
from quotelake.operators.lookup import Lookup
from quotelake.sources.tables import Table

SIGNALS = [*schemas.MEASURES, "cap_agreement"]
MODEL_SCHEMA = schemas.columns(
    signal=schemas.TEXT, other=schemas.TEXT, value=schemas.DOUBLE
)

_PCT_CHANGE_COLUMNS = ("pct_1h", "pct_24h", "pct_7d")
_MARKET_CAP_COLUMNS = ("price", "market_cap", "circulating_supply")
# Minimum log-scale spread per signal, for days with near-zero variance.
_MIN_SPREAD = {name: 0.25 if name in _PCT_CHANGE_COLUMNS else 0.02 for name in SIGNALS}
# With fewer facts than this, the quartiles include the outlier they are meant to detect.
_MIN_FACTS = 5
_QUARTILES = [0.25, 0.5, 0.75]
# Z-scores are clamped to this limit during training so that anomalies do not distort the baseline.
_TRAINING_Z_LIMIT = 4.0
# Z-score assigned to invalid values, such as a zero price or an infinite change.
_INVALID_Z_SCORE = 100.0
# Added to each variance to keep the covariance matrix invertible for nearly collinear signals.
_RIDGE = 0.1
# Sentinel in the model's `other` column for rows that hold a missing rate.
_MISSING = "missing"


def score_facts(
    facts: DataFrame, model_path: str, threshold: float = 10.0
) -> DataFrame:
    """Add `anomaly_score`, `main_signal` and `is_anomaly` to every fact.

    The model is fitted on `facts` and saved, unless one already exists at `model_path`.
    """
    z_scores_df = with_z_scores(facts)
    model_table = Table(facts.sparkSession, model_path, MODEL_SCHEMA)
    if not model_table.exists():
        model_table.rewrite(fit_baseline_model(z_scores_df))
    model = {(row.signal, row.other): row.value for row in model_table.read().collect()}

    z = {name: _z_score_or_zero(name) for name in SIGNALS}
    penalties = {
        name: _missing_value_penalty(name, model[name, _MISSING]) for name in SIGNALS
    }
    whitened = [
        sum(z[name] * weight for name, weight in zip(SIGNALS, weights) if weight)
        for weights in _whitening_matrix(model).tolist()
    ]
    squared_distance = sum(F.pow(component, 2) for component in whitened)
    score = F.sqrt(squared_distance + sum(penalties[name] for name in schemas.MEASURES))
    main_signal = _top_contributing_signal(
        {name: z[name] ** 2 + penalties[name] for name in SIGNALS}
    )
    return z_scores_df.select(
        *facts.columns, score.alias("anomaly_score"), main_signal.alias("main_signal")
    ).withColumn("is_anomaly", F.col("anomaly_score") > threshold)


def with_z_scores(facts: DataFrame) -> DataFrame:
    """Add a `z_<signal>` column per signal; null where a value is missing but has a baseline."""
    log_columns = {
        f"level_{name}": log_value for name, log_value in _log_signals().items()
    }
    facts_with_day = facts.withColumn("day", day_of("tick_time"))
    facts_with_logs = facts_with_day.withColumns(log_columns)

    def compute_quartiles(*group_keys: str) -> DataFrame:
        aggs = [
            F.percentile_approx(_signal_if_valid(n), _QUARTILES, 100).alias(n)
            for n in SIGNALS
        ]
        return facts_with_logs.groupBy(*group_keys).agg(
            F.struct(F.count("*").alias("facts"), *aggs)
        )

    def iqr(name: str) -> Column:
        return F.col("usual")[name][2] - F.col("usual")[name][0]

    use_daily = (F.col("daily.facts") >= _MIN_FACTS) | (
        F.col("overall.facts") < _MIN_FACTS
    )
    baselines = (
        compute_quartiles("symbol_key", "day")
        .toDF("symbol_key", "day", "daily")
        .join(
            compute_quartiles("symbol_key").toDF("symbol_key", "overall"), "symbol_key"
        )
        .withColumn(
            "usual", F.when(use_daily, F.col("daily")).otherwise(F.col("overall"))
        )
        .select(
            "symbol_key",
            "day",
            "daily.facts",
            (F.col("usual.facts") >= _MIN_FACTS).alias("is_settled"),
            *[F.col("usual")[name][1].alias(f"median_{name}") for name in SIGNALS],
            *[iqr(name).alias(f"spread_{name}") for name in SIGNALS],
        )
    )
    reliable_iqrs = {
        name: F.when(F.col("is_settled"), F.col(f"spread_{name}")) for name in SIGNALS
    }
    market_iqrs = {
        name: F.percentile_approx(reliable_iqrs[name], 0.9) for name in SIGNALS
    }
    baseline_lookup = Lookup(
        baselines, ["symbol_key", "day"], weight="facts", **market_iqrs
    )

    def z_score(name: str) -> Column:
        log_value = F.col(f"level_{name}")
        median = F.col(f"median_{name}")
        market_iqr = F.lit(baseline_lookup.measured[name] or 0.0)
        if name not in schemas.MEASURES:
            return F.coalesce(log_value, F.lit(0.0)) / (market_iqr + _MIN_SPREAD[name])
        scale = F.coalesce(reliable_iqrs[name], market_iqr) + _MIN_SPREAD[name]
        return (
            F.when(F.isnotnull(name) & log_value.isNull(), _INVALID_Z_SCORE)
            .when(median.isNull(), 0.0)
            .otherwise((log_value - median) / scale)
        )

    z_scores = [z_score(name).alias(f"z_{name}") for name in SIGNALS]
    # Recompute the log columns after the join, since they would double the shuffled row size.
    return (
        baseline_lookup.attach_partitioned(facts_with_day)
        .withColumns(log_columns)
        .select(*facts.columns, *z_scores)
    )


def fit_baseline_model(z_scores_df: DataFrame) -> DataFrame:
    """Compute the model rows: each signal pair's second moment and each signal's missing rate."""
    clamped = {
        name: clamp(_z_score_or_zero(name), -_TRAINING_Z_LIMIT, _TRAINING_Z_LIMIT)
        for name in SIGNALS
    }
    pairs = combinations_with_replacement(SIGNALS, 2)
    values = {(left, right): F.col(left) * F.col(right) for left, right in pairs}
    values |= {
        (name, _MISSING): F.isnull(f"z_{name}").cast("double") for name in SIGNALS
    }
    rows = [
        F.struct(*map(F.lit, names), F.avg(value)) for names, value in values.items()
    ]
    model_df = z_scores_df.withColumns(clamped).agg(F.array(*rows).alias("rows"))
    return model_df.select(F.inline("rows")).toDF(*MODEL_SCHEMA.names).fillna(0.0)


def _log_signals() -> dict[str, Column]:
    """Return every signal on a log scale; null where the value is missing or invalid."""
    log_values = {
        name: (
            F.log1p(F.abs(finite_or_null(name)))
            if name in _PCT_CHANGE_COLUMNS
            else F.log(positive_or_null(name))
        )
        for name in schemas.MEASURES
    }
    implied_log_cap = log_values["price"] + log_values["circulating_supply"]
    return log_values | {"cap_agreement": log_values["market_cap"] - implied_log_cap}


def _signal_if_valid(name: str) -> Column:
    """Return the log signal, nulling cap/price/supply mismatches to keep them out of baselines."""
    is_inconsistent = F.lit(name in _MARKET_CAP_COLUMNS) & (
        F.abs("level_cap_agreement") > math.log(2)
    )
    return F.when(is_inconsistent, None).otherwise(F.col(f"level_{name}"))


def _whitening_matrix(model: dict[tuple[str, str], float]) -> np.ndarray:
    """Return the matrix that decorrelates the z-scores and scales them to equal variance."""
    moments = np.array(
        [[model.get((a, b), model.get((b, a))) for b in SIGNALS] for a in SIGNALS]
    )
    return np.tril(
        np.linalg.inv(np.linalg.cholesky(moments + _RIDGE * np.eye(len(SIGNALS))))
    )


def _top_contributing_signal(contributions: dict[str, Column]) -> Column:
    """Return the name of the signal with the largest contribution.

    A bad measure also inflates `cap_agreement`, which is capped so that the measure ranks first.
    """
    capped = F.least(contributions["cap_agreement"], F.lit(_TRAINING_Z_LIMIT**2))
    contributions = contributions | {"cap_agreement": capped}
    candidates = [
        F.struct(value, F.lit(name).alias("name"))
        for name, value in contributions.items()
    ]
    return F.greatest(*candidates)["name"]


def _z_score_or_zero(name: str) -> Column:
    return F.coalesce(f"z_{name}", F.lit(0.0))


def _missing_value_penalty(name: str, missing_rate: float) -> Column:
    """Penalise a missing value by the squared z-score of an equally rare observation."""
    return F.when(
        F.isnull(f"z_{name}"), -2 * math.log(max(missing_rate, 1e-9))
    ).otherwise(0.0)
