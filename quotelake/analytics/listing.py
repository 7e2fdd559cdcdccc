"""Coin lifecycle reports: listings and delistings, cohort retention and supply changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.clock import EPOCH, day_of, timestamp_ntz_literal
from quotelake.functions.numbers import is_positive
from quotelake.operators.sequences import find_runs, with_sequence_position
from quotelake.operators.series import closing_value, build_next_crawl_lookup
from quotelake.runtime import freeze


def find_listing_spells(facts: DataFrame) -> DataFrame:
    """Find each key's runs of consecutive crawls. Crawler downtime does not end a run."""
    listings = build_next_crawl_lookup(facts).attach(
        facts.select("symbol_key", "tick_time").distinct()
    )
    runs = find_runs(
        listings, ["symbol_key"], "tick_time", head="tick_time", tail="next_time"
    )
    return with_sequence_position(freeze(runs), ["symbol_key"], "first_time").select(
        "symbol_key",
        F.col("position").cast("int").alias("spell_no"),
        "first_time",
        "last_time",
        F.col("length").alias("crawl_count"),
        F.col("tail").alias("left_at"),
    )


def retention(facts: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of keys first listed in the same Monday-based week.

    Keys in the first crawl are excluded because their initial listing date is unknown. Each cohort
    has a row for every week through the table's last week, even if none of its keys remain listed.
    """
    first_crawl, last_crawl = facts.agg(F.min("tick_time"), F.max("tick_time")).first()
    weekly_counts = (
        facts.groupBy("symbol_key", _week_of("tick_time").alias("week"))
        .agg(F.min("tick_time").alias("first_time"))
        .withColumn("debut", F.min("first_time").over(Window.partitionBy("symbol_key")))
        .filter(F.col("debut") > timestamp_ntz_literal(first_crawl or EPOCH))
        .groupBy(_week_of("debut").alias("cohort_week"), "week")
        .count()
    )
    counts_map = F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
        "counts"
    )
    max_week_offset = (
        F.date_diff(_week_of(timestamp_ntz_literal(last_crawl or EPOCH)), "cohort_week")
        / 7
    ).cast("int")
    week = F.date_add("cohort_week", 7 * F.col("weeks_later"))
    return (
        weekly_counts.groupBy("cohort_week")
        .agg(counts_map)
        .withColumn("weeks_later", F.explode(F.sequence(F.lit(0), max_week_offset)))
        .withColumn(
            "listed_coins", F.coalesce(F.try_element_at("counts", week), F.lit(0))
        )
        .withColumn("cohort_size", F.try_element_at("counts", "cohort_week"))
        .withColumn("retention", F.col("listed_coins") / F.col("cohort_size"))
        .drop("counts")
    )


def detect_supply_changes(facts: DataFrame, min_change: float = 0.01) -> DataFrame:
    """Find days where the relative change from a coin's prior closing supply exceeds `min_change`.

    `facts` must have a `series_no` column (see `with_series_no`) to distinguish coins sharing a key.
    If a key reappears after a gap with more than double or less than half its previous supply, the
    change is ignored: it is assumed to be a different coin that is missing from the dimension.
    """
    series_window = Window.partitionBy("symbol_key", "series_no").orderBy("day")
    return (
        facts.filter(is_positive("circulating_supply"))
        .groupBy("symbol_key", "series_no", day_of("tick_time").alias("day"))
        .agg(closing_value("circulating_supply").alias("supply"))
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(series_window)
                for name in ("day", "supply")
            }
        )
        .withColumn("supply_ratio", F.col("supply") / F.col("previous_supply"))
        .filter(F.abs(F.col("supply_ratio") - 1) > min_change)
        .filter(
            (F.date_diff("day", "previous_day") == 1)
            | F.col("supply_ratio").between(0.5, 2)
        )
    )


def _week_of(timestamp: Column | str) -> Column:
    return F.trunc(day_of(timestamp), "week")
