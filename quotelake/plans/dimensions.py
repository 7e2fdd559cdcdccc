"""Jobs that maintain the calendar, the symbol dimension and the derived coin tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.keys import NAME_KEY_COLUMNS
from quotelake.operators import calendar, symbols
from quotelake.operators.ticks import has_coin_identity, latest_quotes
from quotelake.runtime import freeze, run_concurrently
from quotelake.sources.lake import Lake


def load_calendar(lake: Lake) -> None:
    """Overwrite the calendar from the 16-column CSV file in the lake's calendar directory.

    The quarantine table is overwritten with the lines rejected by this load.
    """
    source = lake.calendar_file
    if not source.exists():
        raise FileNotFoundError(f"There is no calendar file at {source.path}.")
    validated_df = freeze(
        calendar.check_calendar(freeze(calendar.parse_calendar(source.lines())))
    )
    is_rejected = F.col("reason").isNotNull()
    run_concurrently(
        lake.spark,
        lambda: lake.dates.rewrite(validated_df.filter(~is_rejected)),
        lambda: lake.rejected_dates.overwrite(validated_df.filter(is_rejected)),
    )


def fill_calendar(lake: Lake) -> DataFrame:
    """Backfill missing calendar dates for the years covered by silver and return the new rows."""
    missing_df = freeze(
        calendar.missing_calendar_rows(lake.silver.read(), lake.dates.read())
    )
    lake.dates.append(missing_df)
    return missing_df


def merge_symbols(
    lake: Lake, ticks: DataFrame, key_columns: Sequence[str] = NAME_KEY_COLUMNS
) -> None:
    """Merge new coins from `ticks` into the symbol dimension and deduplicate its rows.

    Ticks without a symbol or a name are quarantined.
    """
    existing_df = lake.symbols.revise()
    new_df = (
        symbols.key_coins(ticks, existing_df, key_columns)
        .filter("is_new")
        .select(existing_df.columns)
    )
    run_concurrently(
        lake.spark,
        lambda: lake.symbols.rewrite(existing_df.distinct().unionByName(new_df)),
        lambda: lake.unnamed_ticks.append(
            ticks.filter(~has_coin_identity()), resumed=True
        ),
    )


def rekey_symbols(lake: Lake) -> None:
    """Write a dimension with a unique key per coin, and the mapping from old to new keys.

    The original dimension is left unchanged because the facts still reference the old keys.
    """

    def validate_unique_keys(mapping_df: DataFrame) -> None:
        if (
            duplicate := mapping_df.groupBy("new_key")
            .count()
            .filter(F.col("count") > 1)
            .first()
        ):
            raise RuntimeError(
                f"The key {duplicate.new_key} was given to several coins."
            )

    lake.key_mapping.rewrite(
        symbols.unique_key_mapping(lake.symbols.read()), check=validate_unique_keys
    )
    lake.unique_symbols.rewrite(
        lake.key_mapping.read().withColumnRenamed("new_key", "symbol_key")
    )


def write_symbol_history(lake: Lake) -> None:
    """Rebuild the ticker symbol history for each coin name from silver."""
    lake.symbol_history.rewrite(symbols.symbol_versions(lake.silver.read()))


def merge_latest_quotes(lake: Lake, ticks: DataFrame) -> None:
    """Upsert each coin's latest quote. Late-arriving ticks never overwrite newer ones."""
    combined_df = lake.latest_quotes.revise().unionByName(
        ticks.select(schemas.LATEST_QUOTE.names)
    )
    lake.latest_quotes.rewrite(latest_quotes(combined_df))
