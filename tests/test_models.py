"""Tests that the models outperform their baselines on held-out data without target leakage."""

from __future__ import annotations

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.clock import timestamp_ntz_literal
from quotelake.models import (
    anomalies,
    dropout,
    forecasts,
    queries,
    segments,
    shared_keys,
    volume,
)
from quotelake.sources.snapshot import minute_facts
from tests.support import (
    NOON,
    at,
    row_multiset,
    list_data_files,
    make_fact,
    make_facts_df,
    make_df,
)

LATER = datetime(2025, 1, 3)


def median_log_error(predicted, actual):
    return np.abs(np.log(predicted / actual)).median()


def perturb_measures_from(df, start_time, *measures):
    factor = F.when(
        F.col("tick_time") >= timestamp_ntz_literal(start_time),
        2 + F.col("batch_id") % 5,
    ).otherwise(1)
    return df.withColumns({name: F.col(name) * factor for name in measures})


def assert_same_predictions(before, after, time_col, prediction_col):
    merged = before.merge(after, on=["symbol_key", time_col])
    assert len(merged) == len(after) > 0
    np.testing.assert_allclose(
        merged[f"{prediction_col}_x"], merged[f"{prediction_col}_y"], rtol=1e-7
    )


def test_price_forecast_beats_baseline_without_leakage(spark, sample, lake):
    result = queries.forecast_hourly_price(spark, sample).toPandas()
    assert len(result) >= 1000 and result.hour_start.min() >= queries.TRAIN_UNTIL
    baseline_error = median_log_error(result.previous_price, result.actual_price)
    assert (
        median_log_error(result.predicted_price, result.actual_price)
        < 0.9 * baseline_error
    )

    perturbed_df = perturb_measures_from(
        minute_facts(spark, sample), LATER, *schemas.MEASURES
    )
    rerun = forecasts.forecast_prices(
        perturbed_df, queries.TRAIN_UNTIL, lake.path("model")
    ).toPandas()
    unaffected = rerun[rerun.hour_start <= LATER]
    assert_same_predictions(result, unaffected, "hour_start", "predicted_price")


def test_volatility_forecast_beats_baselines_without_leakage(spark, sample, lake):
    result = queries.forecast_hourly_volatility(spark, sample).toPandas()
    mse = ((result.predicted_move - result.actual_move) ** 2).mean()
    assert len(result) >= 500 and result.predicted_move.min() >= 0
    assert mse < result.actual_move.var(ddof=0)
    assert mse < ((result.previous_move - result.actual_move) ** 2).mean()

    perturbed_df = perturb_measures_from(
        minute_facts(spark, sample), LATER, *schemas.MEASURES
    )
    rerun = forecasts.forecast_moves(
        perturbed_df, queries.TRAIN_UNTIL, lake.path("model")
    ).toPandas()
    assert_same_predictions(
        result, rerun[rerun.hour_start <= LATER], "hour_start", "predicted_move"
    )


def test_dropout_scores_have_high_auc_without_leakage(spark, sample, lake):
    result = queries.predict_coin_dropout(spark, sample).toPandas()
    facts_df = minute_facts(spark, sample)
    listed_next_day = set(
        facts_df.select("symbol_key", F.date_sub("tick_time", 1)).distinct().collect()
    )
    assert result.dropped.tolist() == [
        key_day not in listed_next_day for key_day in zip(result.symbol_key, result.day)
    ]
    dropped_scores, retained_scores = (
        result.dropout_score[result.dropped == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(dropped_scores[:, None] - retained_scores) + 1).mean() / 2 >= 0.9
    assert result.dropout_score.between(0, 1).all()

    truncated_df = facts_df.where(F.col("tick_time") < timestamp_ntz_literal(LATER))
    rerun_df = dropout.predict_dropouts(
        truncated_df, queries.TRAIN_UNTIL.date(), lake.path("model")
    )
    assert_same_predictions(result, rerun_df.toPandas(), "day", "dropout_score")


def test_volume_imputation_beats_baseline_without_leakage(spark, sample, lake):
    result = queries.impute_missing_volume(spark, sample).toPandas()
    assert (result.held_out | result.actual_volume.isna()).all()
    assert (result.estimated_volume > 0).all()
    labeled = result.dropna()
    baseline_error = median_log_error(
        labeled.actual_volume.median(), labeled.actual_volume
    )
    assert (
        median_log_error(labeled.estimated_volume, labeled.actual_volume)
        < baseline_error / 4
    )

    perturbed_df = perturb_measures_from(
        minute_facts(spark, sample), LATER, "volume_24h"
    )
    volume.impute_volumes(
        perturbed_df, LATER, lake.path("model"), lake.volume_estimates
    )
    stored = lake.volume_estimates.read().toPandas()
    assert_same_predictions(result, stored, "hour_start", "estimated_volume")


def test_segments_are_compact_and_model_is_saved(spark, sample, tmp_path):
    result = segments.segment_coins(
        minute_facts(spark, sample), str(tmp_path / "model")
    ).toPandas()
    features = result[segments.PROFILE_FEATURES]
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(result.segment).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        distances[result.index, result.segment].sum() <= (features**2).sum().sum() / 2
    )
    saved_centroids = (
        PipelineModel.load(str(tmp_path / "model")).stages[-1].clusterCenters()
    )
    np.testing.assert_allclose(saved_centroids, centroids, atol=0.1)


def test_injected_errors_get_highest_anomaly_scores(spark, lake):
    rng = random.Random(8)

    def make_normal_fact(key, minute):
        price = 10.0**key * math.exp(rng.gauss(0, 0.01))
        changes = {
            name: abs(rng.gauss(0, 1)) for name in ("pct_1h", "pct_24h", "pct_7d")
        }
        measures = {"market_cap": price * 1e6, "volume_24h": rng.uniform(90, 110)}
        return make_fact(
            key, at(minute), price, circulating_supply=1e6, **measures, **changes
        )

    rows = [
        make_normal_fact(key, minute)
        for key in range(-9, 4)
        for minute in range(0, 500, 5)
    ]
    # Inject synthetic errors by scaling one measure in each of a few sampled facts.
    error_factors = dict(
        price=10, market_cap=2, volume_24h=0, pct_1h=1e5, circulating_supply=3
    )
    for (name, factor), row in zip(
        error_factors.items(), rng.sample(rows, len(error_factors))
    ):
        row.update({name: row[name] * factor, "batch_id": -factor})
    scored = anomalies.score_facts(
        make_facts_df(spark, rows), lake.path("model")
    ).toPandas()
    flagged = scored[scored.is_anomaly]
    assert len(scored) == len(rows)
    assert dict(zip(flagged.main_signal, -flagged.batch_id)) == error_factors


def test_detects_extreme_outliers_on_days_with_few_facts(spark, lake):
    def make_quote(key, minute, price=2.0, volume=100.0, **overrides):
        measures = {"market_cap": 2e6, "circulating_supply": 1e6, "volume_24h": volume}
        return make_fact(key, at(minute), price, **measures, **overrides)

    rows = [make_quote(0, minute) for minute in range(100)] + [
        make_quote(0, 1440, volume=1e5, batch_id=-1)
    ]
    for key in (1, 2, 3):
        rows += [
            make_quote(key, 0, 2000.0, batch_id=-1),
            *(make_quote(key, m) for m in range(1, key)),
        ]
    scored_df = anomalies.score_facts(make_facts_df(spark, rows), lake.path("model"))
    flagged = row_multiset(scored_df.where("is_anomaly"), "symbol_key", "batch_id")
    assert flagged == {(key, -1): 1 for key in range(4)}


def test_unconverged_segment_model_is_not_saved(spark, sample, lake):
    with pytest.raises(RuntimeError, match="not settled"):
        segments.segment_coins(
            minute_facts(spark, sample), lake.path("model"), max_steps=2
        )
    assert not list_data_files(lake.root)


def test_splits_coins_sharing_a_key_into_separate_series(spark):
    rng = random.Random(9)

    def generate_series(key, series_no, price, supply, hours):
        for minute in range(hours.start * 60, hours.stop * 60, 15):
            price *= math.exp(rng.gauss(0, 0.004))
            quoted_price = rng.choices([price, price * 1000, 0.0, None], [97, 1, 1, 1])[
                0
            ]
            current_supply = supply and supply * (1.15 if minute > 3000 else 1)
            yield make_fact(
                key,
                at(minute),
                quoted_price,
                circulating_supply=current_supply,
                batch_id=series_no,
            )

    rows = [
        *generate_series(1, 1, 46.0, 3e6, range(100)),
        *generate_series(1, 2, 0.5, 8e8, range(20, 90)),
        *generate_series(2, 1, 0.2, 6e8, range(100)),
        *generate_series(2, 2, 0.2, 5e9, range(60)),
        *generate_series(3, 1, 5.0, None, range(100)),
        *generate_series(3, 2, 0.01, None, range(120, 160)),
        *generate_series(4, 1, 1.0, 1e6, range(100)),
        *generate_series(5, 1, 1.0, 1e6, range(10)),
    ]
    symbols = [(key, symbol, "name") for key in (1, 2, 3, 4) for symbol in "aab"] + [
        (5, "a", "b")
    ]
    split_df = shared_keys.split_shared_keys(
        make_facts_df(spark, rows), make_df(spark, schemas.SYMBOL, symbols)
    )
    result = split_df.toPandas()
    assert len(result) == len(rows) - 40
    assert result.groupby("symbol_key").series_count.max().to_dict() == {
        1: 2,
        2: 2,
        3: 2,
        4: 1,
    }
    assert (result.series_no == result.batch_id).groupby(
        result.symbol_key
    ).mean().min() > 0.98


def test_creates_series_for_single_quote_coin_but_not_decimal_shift_or_null(spark):
    quotes = [
        (2.0, 1e6),
        (2.0, 1e6),
        (2000.0, 1e6),
        (2.0, None),
        (None, None),
        (0.004, 7e9),
    ]
    rows = [
        make_fact(1, NOON, price, circulating_supply=supply) for price, supply in quotes
    ]
    symbols_df = make_df(
        spark, schemas.SYMBOL, [(1, symbol, "name") for symbol in "abcd"]
    )
    split_df = shared_keys.split_shared_keys(make_facts_df(spark, rows), symbols_df)
    expected = {(2.0, 1): 3, (2000.0, 1): 1, (None, 1): 1, (0.004, 2): 1}
    assert row_multiset(split_df, "price", "series_no") == expected


def test_saved_model_scores_new_facts_without_retraining(spark, sample, lake):
    facts_df = minute_facts(spark, sample)
    model_path = lake.path("model")
    first_run = forecasts.forecast_prices(
        facts_df, queries.TRAIN_UNTIL, model_path
    ).toPandas()
    recent_df = facts_df.where(
        F.col("tick_time") >= timestamp_ntz_literal(queries.TRAIN_UNTIL)
    )
    rerun = forecasts.forecast_prices(recent_df, LATER, model_path).toPandas()
    assert_same_predictions(first_run, rerun, "hour_start", "predicted_price")


@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_hourly_price,
        queries.forecast_hourly_volatility,
        queries.predict_coin_dropout,
        queries.impute_missing_volume,
        queries.cluster_coin_profiles,
        queries.score_tick_anomalies,
        queries.split_shared_key_series,
    ],
)
def test_edge_case_inputs_produce_finite_outputs(spark, awkward, query):
    result = query(spark, awkward).toPandas()
    output_col = "anomaly_score" if "anomaly_score" in result else result.columns[-1]
    assert len(result) > 0 and np.isfinite(result[output_col]).all()


def test_forecast_falls_back_to_last_close_without_training_data(spark, lake):
    facts_df = make_facts_df(
        spark,
        [make_fact(1, NOON, 1.0), make_fact(1, at(30), 2.0), make_fact(1, at(60), 3.0)],
    )
    [forecast] = forecasts.forecast_prices(facts_df, NOON, lake.path("model")).collect()
    assert tuple(forecast) == (1, at(60), 1.5, 3.0, 2.0)
