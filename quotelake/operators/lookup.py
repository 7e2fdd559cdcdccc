"""Skew-tolerant many-to-one joins."""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from quotelake.runtime import (
    materialize_with_metrics,
    get_shuffle_partitions,
    get_conf_bytes,
)

# Keys with at least this fraction of the rows are salted across all partitions of a shuffle join.
HOT_KEY_FRACTION = 0.002

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_WEIGHT_COLUMN = "_weight"
# A task's hash table cannot spill, so larger lookup partitions use a sort-merge join instead.
_HASH_TABLE_BYTES = 32 << 20


def row_weight() -> Column:
    """Return a row count aggregate that a lookup uses as `weight` and drops from join results."""
    return F.count("*").alias(_WEIGHT_COLUMN)


def _row_bytes(schema: StructType) -> Column:
    size = F.lit(8 * (len(schema) + 1)).cast("long")
    for field in schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size


class Lookup:
    """The side of a join with few rows per key, materialized once with size metrics.

    A lookup within the session's broadcast threshold is broadcast, so the probe side is not
    shuffled. Otherwise both sides are shuffled and the probe side's hot keys are salted. If the
    `weight` column holds the probe side's row count per key, hot keys are derived from it;
    otherwise detecting them takes an extra pass over the probe side. Additional aggregates can be
    passed as `metrics`, and their results are available in `measured`.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        weight: str | None = None,
        **metrics: Column,
    ):
        weight = _WEIGHT_COLUMN if _WEIGHT_COLUMN in df.columns else weight
        self.keys, self.weight = list(keys), weight
        if weight:
            metrics["total_weight"] = F.sum(weight)
        self.rows, self.measured = materialize_with_metrics(
            df, count=F.count("*"), size=F.sum(_row_bytes(df.schema)), **metrics
        )
        self.count: int = self.measured["count"]
        self.size: int = self.measured["size"] or 0

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast, avoiding a shuffle of the probe side."""
        threshold = get_conf_bytes(
            self.rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )
        return self.size <= threshold

    def on(self, *keys: str) -> Lookup:
        """Return a copy of this lookup with different join keys."""
        lookup = copy.copy(self)
        lookup.keys = list(keys)
        return lookup

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` with the lookup; `how` is inner, left, left_semi or left_anti."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), self.keys, how).drop(_WEIGHT_COLUMN)
        return self._attach_salted(df, how).drop(_WEIGHT_COLUMN)

    def attach_partitioned(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join like `attach` but without broadcasting, for a lookup that grows with `df`.

        Uses a shuffle hash join when the lookup partitions fit in memory, to avoid sorting `df`.
        """
        lookup = copy.copy(self)
        if self.size <= _HASH_TABLE_BYTES * get_shuffle_partitions(df.sparkSession):
            lookup.rows = self.rows.hint("shuffle_hash")
        return lookup._attach_salted(df, how).drop(_WEIGHT_COLUMN)

    def _attach_salted(self, df: DataFrame, how: str) -> DataFrame:
        """Join with hot keys salted by input partition and their lookup rows replicated per salt."""
        is_hot = F.xxhash64(*self.keys).isin(self._hot_hashes(df))
        num_salts = get_shuffle_partitions(df.sparkSession)
        probe_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
        lookup_salts = F.explode(
            F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
        )
        return (
            df.withColumn("_salt", probe_salt)
            .join(
                self.rows.withColumn("_salt", lookup_salts), [*self.keys, "_salt"], how
            )
            .drop("_salt")
        )

    def _hot_hashes(self, df: DataFrame) -> list[int]:
        """Return the hashes of the hot keys in `df`, at most 1 / `HOT_KEY_FRACTION` of them."""
        key_hash = F.xxhash64(*self.keys).alias("key")
        if not self.weight:
            return df.select(key_hash).freqItems(["key"], HOT_KEY_FRACTION).first()[0]
        threshold = max(HOT_KEY_FRACTION * (self.measured["total_weight"] or 0), 1)
        hot_keys_df = self.rows.filter(F.col(self.weight) > threshold).select(key_hash)
        return [row.key for row in hot_keys_df.collect()]
