"""Import historical data from another pipeline's plain Parquet directories."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NullType, NumericType, StringType

from quotelake import schemas
from quotelake.functions import keys
from quotelake.functions.clock import EPOCH, from_instant, timestamp_ntz_literal
from quotelake.runtime import run_concurrently
from quotelake.sources.files import Location
from quotelake.sources.lake import Lake
from quotelake.sources.tables import Table

# These columns only record lineage, so they are optional in imported tables.
_LINEAGE_COLUMNS = {"batch_id", "loaded_at", "object_key", "line_no", "source_rows"}


def import_star(
    lake: Lake, symbols_path: str, dates_path: str, facts_path: str
) -> None:
    """Import both dimensions, then the minute fact table, each from its own Parquet directory."""
    run_concurrently(
        lake.spark,
        lambda: import_table(lake.symbols, symbols_path),
        lambda: import_table(lake.dates, dates_path),
    )
    import_table(lake.minute_facts, facts_path)


def import_table(target: Table, path: str) -> None:
    """Create a new table from the Parquet files at `path`, leaving the source files in place.

    The schema is inferred from the files. Column names are case-insensitive and may be warehouse
    names (`time`, `name`, `1h%`). A missing column or incompatible type fails the import before
    anything is written. Re-importing the same path is a no-op. Import before the first gold load
    so that it recognises the crawls already in the minute fact table.
    """
    origin_marker = Location(target.spark, target.path).beside("origin")
    source_json = json.dumps(Location(target.spark, path).qualified_path())
    if target.exists():
        if origin_marker.note() != source_json:
            raise FileExistsError(f"There is a table at {target.path} already.")
        target.prepare_to_write()
        return
    source_df = _normalise_for_lake(
        target.spark.read.option("mergeSchema", True).parquet(path)
    )
    if (
        missing_cols := set(target.schema.names)
        - set(source_df.columns)
        - _LINEAGE_COLUMNS
    ):
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing_cols))}.")
    for expected in (
        field for field in target.schema if field.name in source_df.columns
    ):
        if not _is_safe_cast(
            source_df.schema[expected.name].dataType, expected.dataType
        ):
            raise ValueError(
                f"{expected.name} in {path} is no {expected.dataType.simpleString()}."
            )

    def validate_row_count(staged_df: DataFrame) -> None:
        if staged_df.count() != source_df.count():
            raise RuntimeError(f"{path} changed while it was imported.")

    origin_marker.mark(source_json)
    target.rewrite(source_df, check=validate_row_count)


def _is_safe_cast(source_type: DataType, target_type: DataType) -> bool:
    """Check whether values can be cast without being reinterpreted or truncating decimals."""
    if isinstance(source_type, IntegralType):
        return isinstance(target_type, (NumericType, StringType))
    if isinstance(source_type, NumericType):
        return target_type == schemas.DOUBLE
    return source_type in (target_type, NullType())


def _normalise_for_lake(df: DataFrame) -> DataFrame:
    """Normalise column names, convert zoned timestamps to UTC and derive missing batch columns.

    By default each crawl becomes one batch, with its crawl time as `loaded_at`.
    """
    rename_map = {external: name for name, external in schemas.EXTERNAL_NAMES.items()}
    df = df.toDF(*[rename_map.get(name.lower(), name.lower()) for name in df.columns])
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    df = df.withColumns({name: from_instant(name) for name in timestamp_cols})
    if "tick_time" not in df.columns:
        return df
    defaults = {
        "batch_id": keys.batch_id(F.col("tick_time")),
        "loaded_at": F.coalesce("tick_time", timestamp_ntz_literal(EPOCH)),
    }
    return df.withColumns(
        {name: defaults[name] for name in defaults if name not in df.columns}
    )
