"""Entry points that run the batch jobs against a snapshot.

Each function sets up a sandbox from the snapshot in `folder`, runs one job in it and returns the
result. Tables that the job rewrites are copied; the others are read in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.config import Settings
from quotelake.functions.clock import (
    BUSINESS_ZONE,
    business_time,
    day_of,
    timestamp_ntz_literal,
    now,
)
from quotelake.functions.csv_text import CSV_DIALECT
from quotelake.operators.ticks import get_latest_append
from quotelake.plans import dimensions, maintenance
from quotelake.plans.renames import apply_renames, record_renames
from quotelake.quality.identities import detect_renames
from quotelake.runtime import freeze, run_concurrently
from quotelake.sources.snapshot import Sandbox, Snapshot, open_snapshot
from quotelake.sources.warehouse import (
    DIM_SYMBOL,
    FACT_DAY,
    FACT_HOUR,
    FACT_MINUTE,
    TABLES,
    Warehouse,
)

PUBLICATION_TIMES = (
    datetime(2025, 1, 3, 11, 0, tzinfo=BUSINESS_ZONE),
    datetime(2025, 1, 3, 11, 5, tzinfo=BUSINESS_ZONE),
    datetime(2025, 1, 5, 10, 7, tzinfo=BUSINESS_ZONE),
)
PROPAGATION_TIMES = (
    datetime(2025, 1, 6, 11, 0, tzinfo=BUSINESS_ZONE),
    datetime(2025, 1, 11, 0, 5, tzinfo=BUSINESS_ZONE),
    datetime(2025, 1, 16, 11, 0, tzinfo=BUSINESS_ZONE),
)


def read_newest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows of the latest append to silver, even if it spans multiple files."""
    return get_latest_append(open_snapshot(spark, folder).silver.latest_folder())


def load_calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the calendar from the next version of its manually maintained CSV and return it.

    Lines with a missing or duplicate key or date are quarantined. No values are recomputed.
    """
    snapshot = open_snapshot(spark, folder)
    lake = Sandbox(spark)
    lines = snapshot.calendar_lines.read().withColumn(
        "object_key", F.lit("calendar.csv")
    )
    run_concurrently(
        spark,
        lambda: lake.calendar_file.restore(lines),
        lambda: lake.dates.append(snapshot.dates.read()),
    )
    dimensions.load_calendar(lake)
    return lake.dates.read()


def fill_calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing calendar dates for all years from the first silver tick to the last.

    The gold load drops ticks whose date is not in the calendar. Returns the added rows.
    """
    snapshot = open_snapshot(spark, folder)
    lake = Sandbox(spark, silver=snapshot.silver).extend(dates=snapshot.dates)
    return dimensions.fill_calendar(lake)


def merge_symbol_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every coin in silver into the symbol dimension and deduplicate its rows.

    Existing keys never change. Returns the dimension.
    """
    snapshot = open_snapshot(spark, folder)
    lake = Sandbox(spark)
    lake.symbols.append(snapshot.symbols.read())
    dimensions.merge_symbols(lake, snapshot.silver.read())
    return lake.symbols.read()


def assign_unique_symbol_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a unique key to every coin and return the mapping from old keys to new keys.

    When coins share a key, the first one ordered by name and symbol keeps it.
    """
    lake = Sandbox(spark, symbols=open_snapshot(spark, folder).symbols)
    dimensions.rekey_symbols(lake)
    return lake.key_mapping.read()


def track_symbol_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SCD Type 2 history of ticker symbols for each coin name."""
    lake = Sandbox(spark, silver=open_snapshot(spark, folder).silver)
    dimensions.write_symbol_history(lake)
    return lake.symbol_history.read()


def upsert_latest_quotes(
    spark: SparkSession, folder: str, split: datetime = datetime(2025, 1, 11)
) -> DataFrame:
    """Upsert the latest quote for each coin. A late-arriving older tick never overwrites it.

    Seeds the table with the ticks loaded before `split`, merges in the rest and returns it.
    """
    ticks = open_snapshot(spark, folder).silver.read()
    lake = Sandbox(spark)
    is_before_split = F.col("loaded_at") < timestamp_ntz_literal(split)
    dimensions.merge_latest_quotes(lake, ticks.filter(is_before_split))
    dimensions.merge_latest_quotes(lake, ticks.filter(~is_before_split))
    return lake.latest_quotes.read()


def deduplicate_minute_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate minute facts caused by retries and pinned listing rows.

    Among duplicates within a crawl, the last loaded row is kept. Returns the table, including the
    number of source rows that each row represents.
    """
    lake = Sandbox(spark)
    lake.minute_facts.append(open_snapshot(spark, folder).minute_facts.read())
    maintenance.deduplicate_facts(lake.minute_facts)
    return lake.minute_facts.read()


def compact_minute_facts(
    spark: SparkSession, folder: str, target_bytes: int = maintenance.TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files left by frequent appends in every day partition except the latest.

    Returns all rows after compaction, with their day and whether that day is closed.
    """
    table = Sandbox(spark).minute_facts
    num_partitions = max(spark.sparkContext.defaultParallelism, 2)
    table.rewrite(
        open_snapshot(spark, folder).minute_facts.read(),
        layout=lambda df: df.repartition(
            num_partitions, "batch_id", "tick_time", "symbol_key"
        ),
    )
    open_day = maintenance.compact(table, target_bytes)
    day = day_of("tick_time")
    closed = day < F.lit(open_day)
    return table.read().select(
        *schemas.MINUTE_FACT.names, day.alias("day"), closed.alias("closed")
    )


def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the five warehouse tables, load the minute facts, then rerun table creation.

    Returns each table's columns and row count to show that creation is idempotent.
    """
    warehouse = Sandbox(spark).warehouse
    warehouse.create_tables()
    warehouse.append(FACT_MINUTE, open_snapshot(spark, folder).warehouse_facts.read())
    warehouse.create_tables()
    return warehouse.describe(TABLES)


def _facts_loaded_at(lake: Sandbox, as_of: datetime) -> DataFrame:
    return lake.minute_facts.read(
        F.col("loaded_at") == timestamp_ntz_literal(business_time(as_of))
    )
