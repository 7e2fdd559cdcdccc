"""Data quality audits for the layers upstream of gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.clock import day_of
from quotelake.functions.numbers import finite_or_null
from quotelake.operators import bronze, pages
from quotelake.operators.lookup import Lookup
from quotelake.runtime import spread


def check_page_health(
    raw_pages: DataFrame, layout: pages.ListingLayout = pages.DEFAULT_LAYOUT
) -> DataFrame:
    """Return each page's status and row counts, and whether it is a duplicate within its crawl."""
    is_row = F.col("row_no").isNotNull()
    is_valid = F.col("reason").isNull()
    page_stats = (
        pages.extract_table_rows(spread(raw_pages), layout)
        .groupBy(schemas.PAGE_IDENTITY.names)
        .agg(
            F.max(F.when(~is_row, F.col("reason"))).alias("page_fault"),
            F.count_if(is_row).alias("row_count"),
            F.count_if(is_row & ~is_valid).alias("rejected_count"),
            F.count_if(is_valid & ~F.col("is_complete")).alias("defaulted_count"),
        )
    )
    duplicates = (
        pages.deduplicate_pages(raw_pages)
        .filter("copies > 1")
        .withColumnRenamed("page_id", "first")
    )
    load_status = F.when(F.col("rejected_count") > 0, "partial").otherwise("ok")
    return (
        Lookup(duplicates, ["crawled_utc", "url"], weight="copies")
        .attach(page_stats, "left")
        .select(
            "page_id",
            F.coalesce("page_fault", load_status).alias("status"),
            "row_count",
            "rejected_count",
            "defaulted_count",
            (F.coalesce("first", "page_id") < F.col("page_id")).alias("is_repeat"),
        )
    )


def damaged_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct bronze lines that the silver load would pad, truncate or parse as null."""
    malformed = bronze.parse_ticks(lines).filter(F.col("reason").isNotNull())
    return malformed.select(schemas.MALFORMED_LINE.names).distinct()


def get_latest_objects(lines: DataFrame) -> DataFrame:
    """Return the last modified object under each prefix, breaking ties by the greatest key."""
    objects = lines.groupBy("object_key").agg(
        F.max("modified_at").alias("modified_at"),
        F.count_distinct("line_no").alias("line_count"),
    )
    depths = F.posexplode(F.regexp_extract_all("object_key", F.lit("/"), 0))
    prefix_parts = F.slice(F.split("object_key", "/"), 1, F.col("pos") + 1)
    return (
        objects.select("*", depths)
        .groupBy(F.concat(F.array_join(prefix_parts, "/"), F.lit("/")).alias("prefix"))
        .agg(
            F.max(F.struct("modified_at", "object_key", "line_count")).alias("newest"),
            F.count("*").alias("object_count"),
        )
        .select(
            "prefix",
            F.col("newest.object_key").alias("newest_key"),
            "newest.modified_at",
            "newest.line_count",
            "object_count",
        )
    )


def profile_measures(ticks: DataFrame) -> DataFrame:
    """Compute the null, zero and distinct counts and the range of each measure per load day."""
    measures = F.posexplode(F.array(*schemas.MEASURES)).alias("measure", "value")
    value, frequency = F.col("value"), F.col("count")
    return (
        ticks.select(day_of("loaded_at").alias("load_day"), measures)
        .groupBy("load_day", "measure", "value")
        .count()
        .groupBy("load_day", "measure")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(F.when(value == 0, frequency).otherwise(0)).alias("zero_count"),
            F.count(finite_or_null("value")).alias("distinct_count"),
            F.min(finite_or_null("value")).alias("min_value"),
            F.max(finite_or_null("value")).alias("max_value"),
        )
        .withColumn("measure", F.lit(schemas.MEASURES)[F.col("measure")])
    )
