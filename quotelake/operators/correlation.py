"""Exact pairwise correlations between concurrently listed keys, without self-joining the returns.

Joining returns on the hour would shuffle one row per key pair and hour. Instead, keys are
partitioned into blocks of bounded size, and each pair of blocks with overlapping time ranges forms
a tile that one task computes with matrix products. Only qualifying pairs are emitted as rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quotelake.operators import kernels
from quotelake.runtime import freeze, materialize_with_metrics

# Approximate number of keys per block, and the limit on its returns, excluding its last series.
BLOCK_KEYS = 1024
BLOCK_RETURNS = 4_000_000

_HOURS_PER_WEEK = 168


class ReturnTiles:
    """Packed return series, tiled for correlating keys that share at least `min_hours` hours."""

    def __init__(
        self,
        packed_returns: DataFrame,
        min_hours: int,
        block_keys: int = BLOCK_KEYS,
        block_returns: int = BLOCK_RETURNS,
    ):
        self.min_hours = min_hours
        self._block_returns = block_returns
        self.series, metrics = materialize_with_metrics(
            packed_returns, keys=F.count("*"), returns=F.sum(F.size("hours"))
        )
        cores = packed_returns.sparkSession.sparkContext.defaultParallelism
        blocks_for_parallelism = math.sqrt(2 * cores)
        blocks_for_memory = max(
            metrics["keys"] / block_keys, (metrics["returns"] or 0) / block_returns
        )
        self._block_count = math.ceil(max(blocks_for_parallelism, blocks_for_memory))

    def pairs(self, threshold: float) -> DataFrame:
        """Return all pairs that meet `threshold`: key_a, key_b, shared_hours, correlation."""
        min_hours = self.min_hours
        return self._tiles().applyInArrow(
            lambda tile: kernels.find_correlated_pairs_in_tile(
                tile, min_hours, threshold
            ),
            "key_a long, key_b long, shared_hours long, correlation double",
        )

    def links(self, threshold: float) -> DataFrame:
        """Aggregate the correlated pairs per key and tile: symbol_key, reaches, link_count."""
        min_hours = self.min_hours
        return self._tiles().applyInArrow(
            lambda tile: kernels.summarise_links(
                kernels.find_correlated_pairs_in_tile(tile, min_hours, threshold)
            ),
            "symbol_key long, reaches long, link_count long",
        )

    def blocks(self) -> DataFrame:
        """Return each key's `block`, with the `first` and `last` hour and the `size` of its series.

        Keys are grouped by similar duration and start time, so short-lived blocks overlap few
        others. Range partitions with equal key counts are split further whenever their cumulative
        number of returns reaches the block limit.
        """
        first, last = F.col("first"), F.col("last")
        sort_keys = [F.floor(F.log2(last - first + 1)), first, F.col("symbol_key")]
        key_spans = self.series.select(
            "symbol_key",
            F.element_at("hours", 1).alias("first"),
            F.element_at("hours", -1).alias("last"),
            F.size("hours").alias("size"),
        )
        partitioned = key_spans.repartitionByRange(self._block_count, *sort_keys)
        partitioned = freeze(
            partitioned.withColumn("range", F.spark_partition_id().cast("long"))
        )
        offset = F.sum("size").over(
            Window.partitionBy("range").orderBy(*sort_keys)
        ) - F.col("size")
        block_id = F.floor(offset / self._block_returns) * self._block_count + F.col(
            "range"
        )
        return partitioned.withColumn("block", block_id).drop("range")

    def _tiles(self) -> GroupedData:
        assignments = self.blocks()
        blocks = self.series.join(
            assignments.select("symbol_key", "block"), "symbol_key"
        )
        spans = assignments.groupBy("block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        tile_blocks = self._overlapping(spans).withColumn(
            "block", F.explode(F.array_distinct(F.array("left", "right")))
        )
        return (
            blocks.join(tile_blocks, "block")
            .withColumn("in_left", F.col("block") == F.col("left"))
            .groupBy("left", "right")
        )

    def _overlapping(self, spans: DataFrame) -> DataFrame:
        """Return each overlapping block pair once, by joining on the later block's first week."""
        span = F.struct("first", "block", "last")
        first_week, last_week = (
            F.floor(F.col(bound) / _HOURS_PER_WEEK) for bound in ("first", "last")
        )
        active_weeks = F.explode(F.sequence(first_week, last_week))
        earlier = spans.select(span.alias("a"), active_weeks.alias("week"))
        later = spans.select(span.alias("b"), first_week.alias("week"))
        overlap = F.least("a.last", "b.last") - F.col("b.first") + 1
        return (
            earlier.join(later, "week")
            .filter((F.col("a") <= F.col("b")) & (overlap >= self.min_hours))
            .select(F.col("a.block").alias("left"), F.col("b.block").alias("right"))
        )
