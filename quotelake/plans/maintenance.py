"""Jobs that rewrite stored facts. Each stages its output first, so interruptions lose no data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.clock import day_of, days_between, timestamp_ntz_literal
from quotelake.operators.facts import one_fact_per_crawl
from quotelake.operators.lookup import Lookup
from quotelake.plans.rollups import recompute_days
from quotelake.runtime import materialize_with_metrics
from quotelake.sources.lake import Lake
from quotelake.sources.tables import Days, Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def deduplicate_facts(minute_facts: Table, days: Days = None) -> None:
    """Deduplicate facts by key and crawl time, for `days` or the whole table."""
    minute_facts.rewrite(one_fact_per_crawl(minute_facts.revise(days=days)), days)


def retract_period(lake: Lake, start: datetime, end: datetime) -> None:
    """Delete the facts from `start` (inclusive) to `end` (exclusive), in business time.

    Hourly and daily averages for the affected days are recomputed from the remaining facts.
    The batches stay in the gold ledger, so they are not reloaded from silver.
    """
    if end <= start:
        raise ValueError("The period must end after it starts.")
    days = days_between(start, end)
    is_outside = (F.col("tick_time") < timestamp_ntz_literal(start)) | (
        F.col("tick_time") >= timestamp_ntz_literal(end)
    )
    lake.minute_facts.rewrite(lake.minute_facts.revise(is_outside, days), days)
    recompute_days(lake, days)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> date | None:
    """Compact each closed day partition into as few files of `target_bytes` as possible.

    Skips the latest day, which is still open, and partitions that are already compact. Returns
    the open day, or None if the table is empty.
    """
    table.prepare_to_write()
    if not table.exists():
        return None
    stats_df, metrics = materialize_with_metrics(
        _get_partition_stats(table, target_bytes), open_day=F.max("day")
    )
    is_closed = F.col("day") < F.lit(metrics["open_day"])
    first_file_id = F.sum("needed").over(Window.orderBy("day")) - F.col("needed")
    fragmented_df = stats_df.filter(is_closed & (F.col("files") > F.col("needed")))
    fragmented_df = fragmented_df.withColumn("first_file", first_file_id)
    compaction_plan = Lookup(fragmented_df, ["day"], "rows", files=F.sum("needed"))
    expected_counts = dict(compaction_plan.rows.select("day", "rows").collect())

    def validate_row_counts(staged_df: DataFrame) -> None:
        if (
            dict(staged_df.groupBy(day_of(table.dated_by)).count().collect())
            != expected_counts
        ):
            raise RuntimeError(
                f"The row counts of {table.path} changed during compaction."
            )

    def repartition_into_files(df: DataFrame) -> DataFrame:
        """Assign rows to output files by hashing their source file name and row index.

        This distributes duplicate rows evenly and is deterministic across task retries.
        """
        hashed_df = df.withColumn(
            "lot", F.xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        file_id = (F.col("first_file") + F.pmod("lot", "needed")).cast("int")
        return (
            compaction_plan.attach(hashed_df)
            .select(*df.columns, file_id.alias("file"))
            .repartitionById(compaction_plan.measured["files"], "file")
            .sortWithinPartitions("day", table.dated_by)
            .drop("file")
        )

    if expected_counts:
        days = list(expected_counts)
        table.rewrite(
            table.read(days=days), days, validate_row_counts, repartition_into_files
        )
    return metrics["open_day"]


def _get_partition_stats(table: Table, target_bytes: int) -> DataFrame:
    """Return each day's row count, file count and target file count. Reads no data columns."""
    files_df = (
        table.scan()
        .groupBy("day", "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return files_df.groupBy("day").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("files"),
        F.ceil(F.sum("file_size") / target_bytes).alias("needed"),
    )
