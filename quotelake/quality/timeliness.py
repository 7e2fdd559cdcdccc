"""Timeliness checks: missed crawls and load latency from crawl to gold."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import (
    CRAWL_INTERVAL,
    day_of,
    floor_time,
    seconds_between,
)
from quotelake.operators.quantiles import exact_percentiles
from quotelake.operators.sequences import with_sequence_position

DELAY_PERCENTILES = {
    "median_seconds": 50,
    "p95_seconds": 95,
    "p99_seconds": 99,
    "max_seconds": 100,
}


def detect_crawl_gaps(
    facts: DataFrame, interval: timedelta = CRAWL_INTERVAL
) -> DataFrame:
    """Find runs of crawl slots with no facts between the first and last populated slots."""
    slots = facts.select(floor_time("tick_time", interval).alias("slot")).distinct()
    gaps = with_sequence_position(slots, [], "slot").select(
        (F.col("slot") + F.lit(interval)).alias("gap_start"),
        F.col("next_time").alias("gap_end"),
    )
    missed_crawls = seconds_between("gap_start", "gap_end") / interval.total_seconds()
    return gaps.withColumn("missed_crawls", missed_crawls.cast("long")).filter(
        "missed_crawls > 0"
    )


def load_delays(facts: DataFrame, deadline: timedelta = CRAWL_INTERVAL) -> DataFrame:
    """Return load delay percentiles (whole seconds) and facts within `deadline`, per crawl day."""
    delay, weight = F.col("delay"), F.col("weight")
    delay_seconds = F.floor(seconds_between("tick_time", "loaded_at")).cast("long")
    histogram = facts.groupBy(
        day_of("tick_time").alias("day"), delay_seconds.alias("delay")
    ).agg(F.count("*").alias("weight"))
    on_time_weight = F.when(delay <= deadline.total_seconds(), weight).otherwise(0)
    counts = F.sum(weight).alias("fact_count"), F.sum(on_time_weight).alias(
        "on_time_facts"
    )
    hour_bucket = F.floor(delay / 3600)
    return exact_percentiles(
        histogram, ["day"], "delay", hour_bucket, DELAY_PERCENTILES, *counts
    )
