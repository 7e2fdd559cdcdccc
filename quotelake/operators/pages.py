"""Parse stored listing pages into one row of text fields per coin."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions import markup
from quotelake.functions.clock import BUSINESS_OFFSET, listing_time_text
from quotelake.runtime import with_columns_once

REQUIRED_FIELDS = ["symbol", "coin_name", "price", "pct_1h", "pct_24h", "pct_7d"]
OPTIONAL_FIELDS = ["market_cap", "volume_24h", "circulating_supply"]
FIELDS = REQUIRED_FIELDS + OPTIONAL_FIELDS
# Written to raw files for a missing optional field. Cleaning converts it to null.
MISSING_FIELD_PLACEHOLDER = "$"
# Rejection reason for a page that does not match the layout.
NO_TABLE = "no_table"


@dataclass(frozen=True)
class ListingLayout:
    """CSS classes that locate the listing. If `link_class` is None, any price link matches."""

    table_class: str = "coin-table"
    symbol_class: str = "coin-symbol"
    name_class: str = "coin-name"
    link_class: str | None = None

    def elements(self, cells: Column) -> dict[str, Column]:
        """Map each field to its HTML element in a row's cells, or to null if it is missing."""
        find = markup.find_element
        return {
            "symbol": find(F.get(cells, 2), "p", self.symbol_class),
            "coin_name": find(F.get(cells, 2), "p", self.name_class),
            "price": find(F.get(cells, 3), "a", self.link_class),
            "pct_1h": find(F.get(cells, 4), "span"),
            "pct_24h": find(F.get(cells, 5), "span"),
            "pct_7d": find(F.get(cells, 6), "span"),
            "market_cap": find(F.get(cells, 7), "span", skip=1),
            "volume_24h": find(F.get(cells, 8), "p"),
            "circulating_supply": find(F.get(cells, 9), "p"),
        }


DEFAULT_LAYOUT = ListingLayout()


def extract_table_rows(
    pages: DataFrame, layout: ListingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract one row of text fields per `tr` in each page's listing table.

    A page with no table rows yields one row with a null `row_no`. `reason` holds the rejection
    reason for an invalid page or row and is null otherwise; only invalid rows keep `row_html`.
    `is_complete` is false if an optional field is missing.
    """
    id_cols = schemas.PAGE_IDENTITY.names
    table = markup.table_content(markup.clean_html(F.col("html")), layout.table_class)
    page_error = F.when(F.isnull("html"), "no_html").when(F.isnull("table"), NO_TABLE)
    df = with_columns_once(pages, {"table": table}).withColumn("page_fault", page_error)
    df = df.select(
        *id_cols,
        "page_fault",
        F.posexplode_outer(markup.body_rows(F.col("table"))).alias("index", "row_html"),
    )
    df = df.withColumn("cells", markup.row_cells(F.col("row_html")))
    df = with_columns_once(df, layout.elements(F.col("cells")))

    field_errors = [F.when(F.isnull(name), f"no_{name}") for name in REQUIRED_FIELDS]
    encoded_texts = F.array(*[markup.strip_tags(F.col(name)) for name in FIELDS])
    validated_df = df.withColumns(
        {
            "reason": F.coalesce(
                "page_fault", F.when(F.isnull("index"), "empty"), *field_errors
            ),
            "is_complete": F.least(*map(F.isnotnull, OPTIONAL_FIELDS)),
            "texts": F.transform(encoded_texts, markup.decode_entities),
        }
    )
    return validated_df.select(
        *id_cols,
        (F.col("index") + 1).alias("row_no"),
        *[F.col("texts")[index].alias(name) for index, name in enumerate(FIELDS)],
        "is_complete",
        "reason",
        F.when(F.isnotnull("reason"), F.col("row_html")).alias("row_html"),
    )


def select_valid_listing_rows(table_rows: DataFrame) -> DataFrame:
    """Select `page_id`, `row_no`, `crawl_time` and the ten raw fields of each valid row."""
    return (
        table_rows.filter(F.isnull("reason"))
        .withColumn("crawl_time", F.col("crawled_utc") + F.lit(BUSINESS_OFFSET))
        .withColumn("tick_time", listing_time_text(F.col("crawl_time")))
        .withColumns({name: F.lower(name) for name in schemas.COIN_COLUMNS})
        .fillna(MISSING_FIELD_PLACEHOLDER, OPTIONAL_FIELDS)
        .select("page_id", "row_no", "crawl_time", *schemas.RAW_FIELDS.names)
    )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return the smallest `page_id` and the number of stored `copies` per crawl and URL."""
    return pages.groupBy("crawled_utc", "url").agg(
        F.min("page_id").alias("page_id"), F.count("*").alias("copies")
    )
