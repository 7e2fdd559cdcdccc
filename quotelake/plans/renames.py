"""Merge coin histories split by a rename, which happens because a new name hashes to a new key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.components import find_connected_components
from quotelake.operators.lookup import Lookup
from quotelake.plans.grains import Grain, for_each_grain
from quotelake.runtime import freeze
from quotelake.sources.lake import Lake


def record_renames(lake: Lake, renames: DataFrame) -> None:
    """Merge `old_key` to `new_key` renames into the mapping from former to current keys.

    Rename chains of any length are resolved to their final key. If a coin reverts to a former name,
    the new rename takes precedence over the existing one.
    """
    existing = lake.renamed_keys.revise().select("former_key", "current_key", F.lit(1))
    edges = freeze(
        renames.select("old_key", "new_key", F.lit(2).alias("recency")).union(existing)
    )
    endpoints = edges.unpivot("recency", ["old_key", "new_key"], "end", "node")
    last_out, last_in = (
        F.max(F.when(F.col("end") == key_col, F.col("recency")).otherwise(0))
        for key_col in ("old_key", "new_key")
    )
    ranks = endpoints.groupBy("node").agg(
        F.struct(last_in > last_out, last_in, "node").alias("claim")
    )
    members = find_connected_components(edges.select("old_key", "new_key")).rows
    chains = (
        members.join(ranks, "node")
        .groupBy("root")
        .agg(F.max("claim").node.alias("current_key"), F.count("*").alias("key_count"))
    )
    mapping = Lookup(chains, ["root"], weight="key_count").attach(members)
    former_keys = mapping.filter(F.col("node") != F.col("current_key"))
    lake.renamed_keys.rewrite(former_keys.withColumnRenamed("node", "former_key"))


def apply_renames(lake: Lake) -> None:
    """Remap facts from former keys to current keys and recompute the affected coins' averages.

    Only days containing such facts are rewritten. The minute facts are written last, so a rerun
    after an interruption finds the same days, and a rerun after a complete run is a no-op.
    """
    mapping = lake.renamed_keys.read().withColumnRenamed("former_key", "symbol_key")
    former_keys = Lookup(mapping, ["symbol_key"])
    days = lake.minute_facts.days_in(
        former_keys.attach(lake.minute_facts.revise(), "left_semi")
    )
    if not days:
        return
    both_keys = F.explode(F.array("symbol_key", "current_key")).alias("symbol_key")
    affected_keys = Lookup(
        mapping.select(both_keys, "current_key").distinct(), ["symbol_key"]
    )
    facts = lake.minute_facts.read(days=days)

    def remap_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("symbol_key", F.coalesce("current_key", "symbol_key"))

    def recompute_averages(grain: Grain) -> None:
        table = grain.stored(lake)
        unaffected = affected_keys.attach(table.revise(days=days), "left_anti")
        table.rewrite(
            unaffected.unionByName(
                grain.average(remap_keys(affected_keys.attach(facts)))
            ),
            days,
        )

    for_each_grain(lake.spark, recompute_averages)
    lake.minute_facts.rewrite(remap_keys(former_keys.attach(facts, "left")), days)
