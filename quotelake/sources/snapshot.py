"""Read-only snapshots of all layers, and sandboxes for running jobs against them."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.config import Settings
from quotelake.runtime import is_local_mode, new_scratch_path
from quotelake.sources.files import Location
from quotelake.sources.lake import Lake
from quotelake.sources.tables import Table
from quotelake.sources.warehouse import (
    DIM_SYMBOL,
    FACT_MINUTE,
    Warehouse,
    WarehouseTable,
)


@dataclass(frozen=True)
class View:
    """A layer that supports only full reads."""

    read: Callable[[], DataFrame]


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to all layers. CSV layers are exposed as tables of lines."""

    pages: Table
    raw_lines: Table | View
    bronze_lines: Table | View
    calendar_lines: Table | View
    silver: Table
    symbols: Table
    dates: Table
    minute_facts: Table
    warehouse_symbols: Table | View
    warehouse_facts: Table | View


def open_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Open a snapshot of the live lake or export rooted at `path`.

    A live lake uses the configured warehouse. An export contains one `<name>.parquet`
    per layer.
    """
    location = Location(spark, path)
    if (location / "ledgers").exists() or (location / "gold").exists():
        return _open_lake(Lake(spark, path))
    if location.exists():
        return _open_export(spark, location.path)
    raise FileNotFoundError(f"There is no export or lake at {path}.")


def minute_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read the minute fact table from the snapshot at `path`."""
    return open_snapshot(spark, path).minute_facts.read()


class Sandbox(Lake):
    """A lake in the shared scratch directory, where jobs can run without modifying their source.

    It starts empty except for the snapshot tables in `table_overrides`, which are read in place.
    """

    def __init__(self, spark: SparkSession, **table_overrides: Table):
        super().__init__(spark, new_scratch_path(spark, "sandbox"), **table_overrides)

    def extend(self, **base_tables: Table) -> Sandbox:
        """Overlay sandbox tables on snapshot tables, whose rows are read in place."""
        for name, base_table in base_tables.items():
            setattr(self, name, replace(getattr(self, name), base=base_table))
        return self

    @cached_property
    def warehouse(self) -> Warehouse:
        """An initially empty warehouse for this sandbox.

        Uses a unique table prefix in the configured database, if any. Otherwise falls back to an
        embedded Derby database, which only this process can access.
        """
        settings = Settings.from_environment()
        if settings.warehouse_url:
            shared_warehouse = settings.warehouse(self.spark)
            return replace(
                shared_warehouse,
                prefix=f"{shared_warehouse.prefix}sandbox_{uuid.uuid4().hex[:12]}_",
            )
        if not is_local_mode(self.spark):
            raise ValueError(
                "Set QUOTELAKE_WAREHOUSE_URL to a database that executors can reach."
            )
        root_path = unquote(Location(self.spark, self.root).uri_path())
        java_system = self.spark._jvm.java.lang.System
        java_system.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{root_path}-derby.log"
        )
        url = f"jdbc:derby:{root_path}/warehouse;create=true"
        return Warehouse(self.spark, url, connections=settings.warehouse_connections)


def _open_export(spark: SparkSession, path: str) -> Snapshot:
    def open_table(name: str, schema: StructType, date_col: str | None = None) -> Table:
        return Table(
            spark, f"{path}/{name}.parquet", schema, date_col, flat=True, read_only=True
        )

    return Snapshot(
        pages=open_table("listing_pages", schemas.PAGE),
        raw_lines=open_table("raw_listings", schemas.RAW_LINE),
        bronze_lines=open_table("bronze_lines", schemas.BRONZE_LINE),
        calendar_lines=open_table("calendar_lines", schemas.TEXT_LINE),
        silver=open_table("silver_ticks", schemas.SILVER_TICK, "loaded_at"),
        symbols=open_table("gold_symbols", schemas.SYMBOL),
        dates=open_table("gold_dates", schemas.CALENDAR),
        minute_facts=open_table("gold_minute_prices", schemas.MINUTE_FACT, "tick_time"),
        warehouse_symbols=open_table("warehouse_symbols", schemas.SYMBOL),
        warehouse_facts=open_table("warehouse_minute_prices", schemas.WAREHOUSE_FACT),
    )


def _open_lake(lake: Lake) -> Snapshot:
    def as_read_only(table: Table, schema: StructType | None = None) -> Table:
        return replace(table, schema=schema or table.schema, read_only=True)

    def make_warehouse_view(table: WarehouseTable) -> View:
        return View(
            lambda: Settings.from_environment().warehouse(lake.spark).read(table)
        )

    return Snapshot(
        pages=as_read_only(lake.pages),
        raw_lines=View(lake.raw_lines),
        bronze_lines=View(lake.bronze.lines),
        calendar_lines=View(lake.calendar_file.lines),
        silver=as_read_only(lake.silver, schemas.SILVER_TICK),
        symbols=as_read_only(lake.symbols),
        dates=as_read_only(lake.dates),
        minute_facts=as_read_only(lake.minute_facts, schemas.MINUTE_FACT),
        warehouse_symbols=make_warehouse_view(DIM_SYMBOL),
        warehouse_facts=make_warehouse_view(FACT_MINUTE),
    )
