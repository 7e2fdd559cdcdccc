"""Data lake layout: all directories and tables under a single root."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.sources.bookmark import Bookmark
from quotelake.sources.csv_folders import CsvFolder, Parser
from quotelake.sources.files import Files
from quotelake.sources.ledger import Ledger
from quotelake.sources.tables import Table


class Lake:
    """The tables under `root`. Pass tables stored elsewhere by name as `table_overrides`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        legacy_silver_layout: bool = False,
        **table_overrides: Table,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        table = self.table

        # Ingestion layers, from crawled pages to silver.
        self.pages = table("pages", schemas.PAGE)
        self.raw = CsvFolder(spark, self.path("raw"), header=False)
        self.bronze = CsvFolder(spark, self.path("bronze"), header=True)
        self.calendar_file = CsvFolder(spark, self.path("calendar"), header=True)
        silver = table("silver/ticks", schemas.TRACED_SILVER_TICK, "loaded_at")
        self.silver = replace(silver, legacy_layout=legacy_silver_layout)

        # Star schema.
        self.symbols = table("gold/dim_symbol", schemas.SYMBOL)
        self.dates = table("gold/dim_date", schemas.CALENDAR)
        self.minute_facts = table(
            "gold/fact_minute_price", schemas.STORED_MINUTE_FACT, "tick_time"
        )
        self.hourly_facts = table("gold/fact_hour_price", schemas.HOURLY_FACT, "day")
        self.daily_facts = table("gold/fact_day_price", schemas.DAILY_FACT, "day")

        # Tables derived from silver and the star schema.
        self.latest_quotes = table("gold/latest_quotes", schemas.LATEST_QUOTE)
        self.symbol_history = table("gold/symbol_history", schemas.SYMBOL_VERSION)
        self.unique_symbols = table("gold/dim_symbol_unique", schemas.SYMBOL)
        self.key_mapping = table("gold/symbol_key_mapping", schemas.KEY_MAPPING)
        self.renamed_keys = table("gold/renamed_keys", schemas.RENAMED_KEY)
        self.unpublished_periods = table("gold/unpublished_periods", schemas.PERIOD)
        self.price_board = table("gold/daily_price_board", schemas.PRICE_BOARD)
        self.coin_sketches = table("gold/daily_coin_sketches", schemas.COIN_SKETCH)
        self.volume_estimates = table("gold/volume_estimates", schemas.VOLUME_ESTIMATE)

        # Streaming sinks.
        self.distinct_ticks = table("silver/distinct_ticks", schemas.TICK, "tick_time")
        self.price_ranges = table(
            "gold/sliding_price_ranges", schemas.PRICE_RANGE, "span_start"
        )
        self.jump_alerts = table("alerts/price_jumps", schemas.JUMP_ALERT, "tick_time")
        self.silence_alerts = table(
            "alerts/silent_coins", schemas.SILENCE_ALERT, "alert_time"
        )

        # Quarantine tables.
        self.rejected_page_parts = table(
            "quarantine/page_parts", schemas.REJECTED_PAGE_PART
        )
        self.rejected_fields = table("quarantine/raw_fields", schemas.REJECTED_FIELD)
        self.file_verdicts = table(
            "quarantine/raw_file_verdicts", schemas.FILE_VALIDATION_RESULT
        )
        self.damaged_lines = table(
            "quarantine/bronze_lines", schemas.LOADED_MALFORMED_LINE, "loaded_at"
        )
        self.rejected_dates = table(
            "quarantine/calendar_lines", schemas.REJECTED_CALENDAR_LINE
        )
        self.dropped_ticks = table(
            "quarantine/dropped_ticks", schemas.DROPPED_TICK, "loaded_at"
        )
        self.unnamed_ticks = table("quarantine/unnamed_ticks", schemas.SILVER_TICK)
        self.expired_ticks = table(
            "quarantine/expired_ticks", schemas.SILVER_TICK, "loaded_at"
        )
        self.late_facts = table(
            "quarantine/late_facts", schemas.MINUTE_FACT, "loaded_at"
        )
        self.overlong_symbols = table("quarantine/overlong_symbols", schemas.SYMBOL)

        for name, override in table_overrides.items():
            if not hasattr(self, name):
                raise ValueError(f"A lake has no table called {name}.")
            setattr(self, name, override)

    @property
    def counted_hourly_facts(self) -> Table:
        """The hourly fact table including `fact_count`, which only the streaming job populates."""
        return replace(self.hourly_facts, schema=schemas.COUNTED_HOURLY_FACT)

    def raw_lines(self, files: Files = None, parse: Parser | None = None) -> DataFrame:
        """Read raw records with file path and line number, from all files or a bookmark's subset."""
        records_df = self.raw.records(schemas.RAW_FIELDS, files, parse)
        return records_df.withColumnRenamed("object_key", "file_path").drop(
            "modified_at"
        )

    def path(self, name: str) -> str:
        """Return a path under the lake root."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: StructType, date_col: str | None = None
    ) -> Table:
        """Return a table under the lake root."""
        return Table(self.spark, self.path(name), schema, date_col)

    def ledger(self, job: str, unit_schema: StructType, keys: list[str]) -> Ledger:
        """Return a job's ledger, whose work units follow `unit_schema` and are keyed by `keys`."""
        return Ledger(self.spark, self.path(f"ledgers/{job}"), unit_schema, keys)

    def bookmark(self, job: str, source: Table | CsvFolder) -> Bookmark:
        """Return the bookmark tracking which files in `source` a job has processed."""
        return Bookmark(self.spark, self.path(f"bookmarks/{job}"), source.path)
