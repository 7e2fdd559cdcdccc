"""Data quality audits for raw files: fields rejected during cleaning, and duplicate lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions import cleaning
from quotelake.functions.clock import crawl_file_name


def summarise_reject_patterns(rejects: DataFrame) -> DataFrame:
    """Group rejected fields by text pattern, with one example of each.

    Patterns replace numbers with `9` and words with `a`, so `$1.2K` and `$35K` both become `$9K`.
    """
    masked_text = F.regexp_replace("raw_text", r"\d[\d.,]*+", "9")
    pattern = F.regexp_replace(masked_text, r"\p{L}{2,}+", "a")
    return rejects.groupBy("field", "reason", pattern.alias("pattern")).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("file_path").alias("file_count"),
        F.min("raw_text").alias("example"),
    )


def profile_files(lines: DataFrame) -> DataFrame:
    """Count the duplicate lines in each raw file and infer its crawl time from its contents.

    `repeated_lines` counts duplicates within the file. `copied_lines` counts lines also found in a
    file with higher precedence: dated names before undated ones, then by path. The crawl time is
    the most frequent parseable timestamp, or the earliest of them on a tie.
    """
    fields = schemas.RAW_FIELDS.names
    line_counts = lines.groupBy("file_path", *fields).agg(F.count("*").alias("copies"))
    precedence = F.struct(
        cleaning.landing_path(F.col("file_path")).isNull(), "file_path"
    )
    original_counts = (
        line_counts.groupBy(*fields)
        .agg(F.min(precedence)["file_path"].alias("file_path"))
        .groupBy("file_path")
        .agg(F.count("*").alias("original"))
    )
    parsed_time = cleaning.clean_time(F.col("tick_time")).value
    by_frequency = F.when(F.isnotnull("time"), F.struct(-F.col("lines"), "time"))
    file_stats = (
        line_counts.groupBy("file_path", parsed_time.alias("time"))
        .agg(F.sum("copies").alias("lines"), F.count("*").alias("different"))
        .groupBy("file_path")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("different").alias("different"),
            F.min(by_frequency)["time"].alias("crawl_time"),
        )
    )
    file_name = F.substring_index("file_path", "/", -1)
    return file_stats.join(original_counts, "file_path", "left").select(
        "file_path",
        "line_count",
        (F.col("line_count") - F.col("different")).alias("repeated_lines"),
        (F.col("different") - F.coalesce("original", F.lit(0))).alias("copied_lines"),
        "crawl_time",
        (crawl_file_name(F.col("crawl_time")) != file_name).alias("is_misnamed"),
    )
