"""Integrity checks for the gold star schema, and reconciliation with silver and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.clock import day_of
from quotelake.operators.facts import tally_copies
from quotelake.operators.ticks import (
    OFF_CALENDAR,
    TIMELESS,
    UNNAMED,
    has_coin_identity,
    validate_ticks,
)


def detect_key_collisions(symbols: DataFrame, facts: DataFrame) -> DataFrame:
    """Find keys shared by multiple coins, with the cause and the number of affected facts."""
    collisions = (
        symbols.filter(has_coin_identity())
        .groupBy("symbol_key", "coin_name")
        .agg(F.count_distinct("symbol").alias("coins"))
        .groupBy("symbol_key")
        .agg(
            F.sum("coins").alias("coin_count"),
            F.count("*").alias("name_count"),
            F.when(F.count("*") > 1, "hash_collision")
            .otherwise("shared_name")
            .alias("cause"),
            F.min("coin_name").alias("first_name"),
            F.max("coin_name").alias("last_name"),
        )
        .filter(F.col("coin_count") > 1)
    )
    fact_counts = facts.groupBy("symbol_key").agg(F.count("*").alias("fact_count"))
    return collisions.join(fact_counts, "symbol_key", "left").fillna(0, ["fact_count"])


def detect_orphan_keys(
    facts: DataFrame, symbols: DataFrame, dates: DataFrame
) -> DataFrame:
    """Find foreign keys with no dimension row, checking both dimensions in one fact table scan."""
    dimension = F.when(F.grouping("symbol_key") == 0, "symbol").otherwise("date")
    fact_keys = facts.groupingSets(
        [["symbol_key"], ["date_key"]], "symbol_key", "date_key"
    ).agg(
        dimension.alias("dimension"),
        F.coalesce("symbol_key", "date_key").alias("missing_key"),
        F.count("*").alias("fact_count"),
        F.min("tick_time").alias("first_time"),
        F.max("tick_time").alias("last_time"),
    )
    symbol_keys = symbols.select(F.lit("symbol"), "symbol_key")
    dim_keys = symbol_keys.union(dates.select(F.lit("date"), "date_key"))
    join_keys = ["dimension", "missing_key"]
    return fact_keys.drop("symbol_key", "date_key").join(
        dim_keys.toDF(*join_keys).distinct(), join_keys, "left_anti"
    )


def compare_silver_to_gold(
    ticks: DataFrame, dates: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count each silver batch's rows by gold load outcome, alongside its row count in gold.

    Rows are counted per append, so the first append can then be selected without a join.
    """
    reasons = {f"{reason}_rows": reason for reason in (UNNAMED, TIMELESS, OFF_CALENDAR)}
    reasons["loadable_rows"] = None
    counts = [
        F.count_if(F.col("reason").eqNullSafe(reasons[name])).alias(name)
        for name in reasons
    ]
    append_counts = (
        validate_ticks(ticks, dates)
        .groupBy("batch_id", "loaded_at")
        .agg(F.count("*").alias("rows"), *counts)
    )
    batch_counts = append_counts.groupBy("batch_id").agg(
        F.sum("rows").alias("silver_rows"),
        (F.sum("rows") - F.min_by("rows", "loaded_at")).alias("retry_rows"),
        *[F.min_by(name, "loaded_at").alias(name) for name in reasons],
    )
    gold_counts = facts.groupBy("batch_id").agg(F.count("*").alias("gold_rows"))
    return batch_counts.join(gold_counts, "batch_id", "left").fillna(0, ["gold_rows"])


def compare_gold_to_warehouse(
    gold_facts: DataFrame, warehouse_facts: DataFrame
) -> DataFrame:
    """Count the matched, missing, extra and duplicate facts in the warehouse per day."""
    in_gold = F.col("gold_rows") > 0
    in_warehouse = F.col("warehouse_rows") > 0
    mismatch_count = (
        F.col("missing_facts") + F.col("extra_facts") + F.col("repeated_rows")
    )
    return (
        tally_copies(gold_facts, warehouse_facts)
        .groupBy(day_of("tick_time").alias("day"))
        .agg(
            F.sum("gold_rows").alias("gold_rows"),
            F.sum("warehouse_rows").alias("warehouse_rows"),
            F.count_if(in_gold & in_warehouse).alias("matched_facts"),
            F.count_if(~in_warehouse).alias("missing_facts"),
            F.count_if(~in_gold).alias("extra_facts"),
            (F.sum("warehouse_rows") - F.count_if(in_warehouse)).alias("repeated_rows"),
        )
        .withColumn("in_sync", mismatch_count == 0)
    )


def compare_warehouse_crawls(
    gold_facts: DataFrame, warehouse_facts: DataFrame
) -> DataFrame:
    """Reconcile the warehouse with gold per crawl, reporting the most severe mismatch as `status`.

    A fact counts as rounded if an otherwise unmatched warehouse row equals it in single precision.
    `most_copies` is the highest number of times any of the crawl's rows occurs in the warehouse.
    """
    in_gold = F.col("gold_rows") > 0
    in_warehouse = F.col("warehouse_rows") > 0
    float_measures = [F.col(name).cast("float") for name in schemas.MEASURES]
    rounded_count = F.least("only_in_gold", "only_in_warehouse")
    status = (
        F.when(F.col("most_copies") == 0, "missing")
        .when(F.col("missing_facts") > 0, "partial")
        .when(F.col("unknown_facts") > 0, "unknown")
        .when(F.col("rounded_facts") > 0, "rounded")
        .when(F.col("most_copies") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        tally_copies(gold_facts, warehouse_facts)
        .groupBy("tick_time", "date_key", "symbol_key", *float_measures)
        .agg(
            F.count_if(in_gold & in_warehouse).alias("in_both"),
            F.count_if(~in_warehouse).alias("only_in_gold"),
            F.count_if(~in_gold).alias("only_in_warehouse"),
            F.max("warehouse_rows").alias("copies"),
        )
        .groupBy("tick_time")
        .agg(
            F.sum("in_both").alias("exact_facts"),
            F.sum(rounded_count).alias("rounded_facts"),
            F.sum(F.col("only_in_gold") - rounded_count).alias("missing_facts"),
            F.sum(F.col("only_in_warehouse") - rounded_count).alias("unknown_facts"),
            F.max("copies").alias("most_copies"),
        )
        .withColumn("status", status)
    )
