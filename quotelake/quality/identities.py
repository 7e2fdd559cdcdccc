"""Entity resolution for coins that have multiple names or symbols, or that imitate another coin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.components import find_connected_components
from quotelake.operators.lookup import Lookup, row_weight
from quotelake.operators.series import (
    closing_value,
    build_next_crawl_lookup,
    opening_value,
)
from quotelake.operators.symbols import key_owners
from quotelake.runtime import freeze


def find_coin_families(coins: DataFrame) -> DataFrame:
    """Group distinct coins into families linked transitively by a shared symbol or name.

    The graph's nodes are names. Each name is linked only to the smallest name with the same symbol,
    so a widely shared symbol adds one edge per coin instead of one per pair of coins.
    """
    coins = freeze(coins)
    min_name = F.min("coin_name").alias("first")
    min_names = Lookup(coins.groupBy("symbol").agg(min_name, row_weight()), ["symbol"])
    components = find_connected_components(
        min_names.attach(coins).select("coin_name", "first")
    )
    members = components.attach(
        coins.withColumn("node", F.col("coin_name")), "left"
    ).select(
        "symbol", "coin_name", F.coalesce("root", "coin_name").alias("family_name")
    )
    root_symbol = F.when(F.col("coin_name") == F.col("family_name"), F.col("symbol"))
    families = members.groupBy("family_name").agg(
        F.min(root_symbol).alias("family_symbol"), F.count("*").alias("family_size")
    )
    return (
        Lookup(families, ["family_name"], weight="family_size")
        .attach(members)
        .select("symbol", "coin_name", "family_symbol", "family_name", "family_size")
    )


def detect_renames(
    facts: DataFrame, symbols: DataFrame, max_price_change: float = 0.25
) -> DataFrame:
    """Find keys that were permanently delisted in the crawl where a matching key first appeared.

    The new key must have exactly the same supply and a price within `max_price_change` of the old
    key's last price. Ambiguous cases, where several keys with the same supply appear or disappear
    in one crawl, are left unmatched.
    """
    lifespans = facts.groupBy("symbol_key").agg(
        F.min("tick_time").alias("first_time"),
        F.max("tick_time").alias("tick_time"),
        opening_value("price").alias("first_price"),
        closing_value("price").alias("last_price"),
        opening_value("circulating_supply").alias("first_supply"),
        closing_value("circulating_supply").alias("last_supply"),
    )

    def build_event(boundary: str, time_col: str) -> Column:
        return F.struct(
            F.col(time_col).alias("renamed_at"),
            F.col(f"{boundary}_supply").alias("circulating_supply"),
            F.lit(boundary == "first").alias("is_new"),
            F.col(f"{boundary}_price").alias("price"),
        )

    listing_events = F.array(
        build_event("first", "first_time"), build_event("last", "next_time")
    )
    renames = (
        build_next_crawl_lookup(facts)
        .attach(lifespans)
        .select("symbol_key", F.inline(listing_events))
        .dropna(subset=["renamed_at", "circulating_supply"])
        .groupBy("renamed_at", "circulating_supply")
        .agg(
            ((F.count("*") == 2) & (F.count_if("is_new") == 1)).alias("is_clear"),
            F.min_by("symbol_key", "is_new").alias("old_key"),
            F.max_by("symbol_key", "is_new").alias("new_key"),
            (F.max_by("price", "is_new") / F.min_by("price", "is_new")).alias(
                "price_ratio"
            ),
        )
        .filter(
            F.col("is_clear") & (F.abs(F.col("price_ratio") - 1) <= max_price_change)
        )
    )
    names = key_owners(symbols).select("symbol_key", "owner.coin_name")
    for side in ("old", "new"):
        renames = renames.join(
            names.toDF(f"{side}_key", f"{side}_name"), f"{side}_key", "left"
        )
    evidence_cols = ["renamed_at", "circulating_supply", "price_ratio"]
    return renames.select("old_key", "new_key", "old_name", "new_name", *evidence_cols)
