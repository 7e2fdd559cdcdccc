"""Skew-tolerant window operations that never sort all rows of a key in one task.

A window partitioned only by key creates a straggler when one coin holds a third of the table.
These operators split each key's rows into ordered buckets, process the buckets in parallel, and
combine the results using one or two summary rows per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.clock import day_of


def with_bucket_offsets(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    weight: Column | None = None,
    **totals: Column,
) -> DataFrame:
    """Add `bucket`, its offset `earlier`, and the per-key sums of `totals`.

    `earlier` is the total weight of the key's preceding buckets. Adding it to a rank or running sum
    within the bucket gives the rank or sum over the whole key. `weight` defaults to 1 per row.
    """
    df = df.withColumn("bucket", bucket)
    key_window = Window.partitionBy(*keys)
    cols_to_sum = {"own": F.lit(1) if weight is None else weight, **totals}
    offsets_df = (
        df.groupBy(*keys, "bucket")
        .agg(*[F.sum(value).alias(name) for name, value in cols_to_sum.items()])
        .select(
            *keys,
            "bucket",
            (F.sum("own").over(key_window.orderBy("bucket")) - F.col("own")).alias(
                "earlier"
            ),
            *[F.sum(name).over(key_window).alias(name) for name in totals],
        )
    )
    return df.join(offsets_df, [*keys, "bucket"])


def with_sequence_position(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add the 1-based `position` and `next_time` within each key. Times must be unique per key."""
    df = df.withColumn("_day", day_of(time_col))
    key_window = Window.partitionBy(*keys).orderBy("_day")
    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    offsets_df = (
        df.groupBy(*keys, "_day")
        .agg(F.count("*").alias("own"), F.min(time_col).alias("first"))
        .select(
            *keys,
            "_day",
            (F.sum("own").over(key_window) - F.col("own")).alias("_earlier"),
            F.lead("first").over(key_window).alias("_next_day_starts"),
        )
    )
    return (
        df.join(offsets_df, [*keys, "_day"])
        .withColumn("position", F.col("_earlier") + F.row_number().over(day_window))
        .withColumn(
            "next_time",
            F.coalesce(F.lead(time_col).over(day_window), "_next_day_starts"),
        )
        .drop("_day", "_earlier", "_next_day_starts")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    head: str,
    tail: str | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Find the maximal runs for each key (gaps and islands). Times must be unique per key.

    A row continues a run if its `head` equals the previous row's `tail`; without a `tail` column
    these are runs of equal values. The result has the keys, first_time, last_time, length, the
    first row's `head` and the last row's `tail`. `keep` is a filter predicate on these columns.
    """
    keep = F.lit(True) if keep is None else keep
    single_row_runs_df = df.select(
        *keys,
        day_of(time_col).alias("scope"),
        F.col(time_col).alias("first_time"),
        F.col(time_col).alias("last_time"),
        F.lit(1).alias("length"),
        F.col(head).alias("head"),
        F.col(tail or head).alias("tail"),
        F.lit(True).alias("may_continue"),
    )
    is_first_run = F.col("run") == 1
    is_last_run = F.col("run") == F.max("run").over(Window.partitionBy(*keys, "scope"))
    # Only a day's first and last runs can span days, so only they move to a shared null scope.
    daily_runs_df = (
        _merge_adjacent_runs(single_row_runs_df, keys)
        .withColumns(
            {"may_continue": is_first_run, "at_edge": is_first_run | is_last_run}
        )
        .filter(F.col("at_edge") | keep)
        .withColumn("scope", F.when(~F.col("at_edge"), F.col("scope")))
    )
    return _merge_adjacent_runs(daily_runs_df, keys).filter(keep).drop("scope", "run")


def _merge_adjacent_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys, "scope").orderBy("first_time")
    continues_run = F.col("may_continue") & (
        F.lag("tail").over(window) == F.col("head")
    )
    return (
        runs.withColumn("starts", F.when(continues_run, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(window))
        .groupBy(*keys, "scope", "run")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("length").alias("length"),
            F.min_by("head", "first_time").alias("head"),
            F.max_by("tail", "first_time").alias("tail"),
        )
    )


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per date from `start` to `end` inclusive, as days since the Unix epoch.

    Replicating a row to each day that needs it lets windows be partitioned by key and day.
    """
    return F.explode(F.sequence(F.unix_date(day_of(start)), F.unix_date(day_of(end))))
