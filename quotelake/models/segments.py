"""Segmentation of coins by market cap, trading volume and volatility."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numbers import is_finite, is_positive
from quotelake.runtime import materialize_with_metrics
from quotelake.sources.files import Location

PROFILE_FEATURES = ["log_cap", "log_volume", "log_move"]


def build_coin_profiles(facts: DataFrame) -> DataFrame:
    """Compute each key's mean market cap, volume and absolute daily change, on a log scale."""
    return (
        facts.filter(
            is_positive("market_cap") & is_positive("volume_24h") & is_finite("pct_24h")
        )
        .groupBy("symbol_key")
        .agg(
            F.log(F.avg("market_cap")).alias("log_cap"),
            F.log(F.avg("volume_24h")).alias("log_volume"),
            F.log1p(F.avg(F.abs("pct_24h"))).alias("log_move"),
        )
    )


def segment_coins(
    facts: DataFrame, model_path: str, num_segments: int = 5, max_steps: int = 1000
) -> DataFrame:
    """Return the coin profiles with their k-means `segment`.

    The scaler and centroids are fitted and saved unless they already exist at `model_path`, which
    keeps segment IDs stable across runs. Raises `RuntimeError` if k-means does not converge in
    fewer than `max_steps` iterations.
    """
    profiles, metrics = materialize_with_metrics(
        build_coin_profiles(facts), keys=F.count("*")
    )
    if not metrics["keys"]:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn(
        "profile", array_to_vector(F.array(*PROFILE_FEATURES))
    )
    if Location(facts.sparkSession, model_path).exists():
        model = PipelineModel.load(model_path)
    else:
        scaler = StandardScaler(withMean=True, inputCol="profile", outputCol="features")
        kmeans = KMeans(
            k=num_segments, predictionCol="segment", maxIter=max_steps, tol=1e-2, seed=1
        )
        model = Pipeline(stages=[scaler, kmeans]).fit(features_df)
        if model.stages[-1].summary.numIter >= max_steps:
            raise RuntimeError(
                f"The segments have not settled after {max_steps} steps."
            )
        model.save(model_path)
    return model.transform(features_df).select(*profiles.columns, "segment")
