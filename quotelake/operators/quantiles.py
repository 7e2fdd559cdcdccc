"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.sequences import with_bucket_offsets


def exact_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    bucket: Column,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact nearest-rank `percentiles` of `value_col` for each group.

    `histogram` has one row per group and value, with the row count in `weight`. `bucket` must be
    non-decreasing in the value. Values are sorted only within a bucket, whereas Spark's built-in
    `percentile` holds a whole group in memory. `extra_aggs` are also computed over the histogram.
    """
    weight = F.col("weight")
    bucket_window = Window.partitionBy(*group_cols, "bucket").orderBy(value_col)

    def percentile(pct: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * pct, F.col(value_col))
        )

    return (
        with_bucket_offsets(histogram, group_cols, bucket, weight, total=weight)
        .withColumn("reached", F.col("earlier") + F.sum(weight).over(bucket_window))
        .groupBy(*group_cols)
        .agg(
            *extra_aggs,
            *[percentile(pct).alias(name) for name, pct in percentiles.items()],
        )
    )
