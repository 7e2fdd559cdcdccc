"""Command-line interface with one command per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import SparkSession

from quotelake.analytics import stored
from quotelake.catalog import QUERIES, summary
from quotelake.config import Settings, build_session
from quotelake.functions.clock import now
from quotelake.functions.keys import NAME_KEY_COLUMNS
from quotelake.operators.pages import ListingLayout
from quotelake.plans import (
    chains,
    dimensions,
    gold,
    imports,
    landing,
    maintenance,
    rollups,
)
from quotelake.plans.corrections import faulty_days, republish_days
from quotelake.plans.publish import publish_gold
from quotelake.plans.renames import apply_renames, record_renames
from quotelake.quality.identities import detect_renames
from quotelake.sources.lake import Lake
from quotelake.sources.warehouse import Warehouse
from quotelake.streaming import alerts
from quotelake.streaming.ingest import bronze_to_silver, distinct_ticks, silver_to_gold
from quotelake.streaming.rollups import closed_hours, current_days, sliding_price_ranges
from quotelake.streaming.runner import Runner, await_streams


class Call:
    """Context for one command invocation. Spark, the lake and the warehouse are created lazily."""

    def __init__(self, args: argparse.Namespace, spark: SparkSession | None):
        self.args = args
        self._given_session = spark
        self._settings = Settings.from_environment()

    @cached_property
    def spark(self) -> SparkSession:
        """The caller's Spark session, or one built from the settings."""
        return self._given_session or build_session(self._settings)

    @cached_property
    def lake(self) -> Lake:
        """The configured lake."""
        return self._settings.lake(self.spark, **dict(self.args.locate))

    @cached_property
    def warehouse(self) -> Warehouse:
        """The configured warehouse."""
        return self._settings.warehouse(self.spark)

    @property
    def layout(self) -> ListingLayout:
        """The configured page layout."""
        return self._settings.layout()


Handler = Callable[[Call], None]

STREAMS = (
    "bronze-to-silver",
    "silver-to-gold",
    "distinct-ticks",
    "closed-hours",
    "daily-averages",
    "price-ranges",
    "price-jumps",
    "silent-coins",
)

# Approximate micro-batch size when a stream without a watermark processes a backlog.
BACKLOG_BYTES = 256 * 1024**3

_ARGUMENTS = {
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "run time, UTC unless it has a zone",
    },
    "--batches": {"type": int, "nargs": "+", "help": "compare only these batches"},
    "--days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "work on these days only",
    },
    "--every": {
        "type": float,
        "help": "seconds between looks; without it, catch up and stop",
    },
    "--key-columns": {
        "nargs": "+",
        "default": NAME_KEY_COLUMNS,
        "help": "what new keys hash",
    },
    "--loaded-since": {
        "type": datetime.fromisoformat,
        "help": "time of the last repair",
    },
    "--locate": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("TABLE", "PATH"),
        "help": "use a table, such as minute_facts, at this path instead of below the lake's root",
    },
    "--output": {
        "help": "a new Parquet folder for the result; without it, a sample is shown"
    },
    "--publish": {"action": "store_true", "help": "go on to publish the new facts"},
    "--strict": {
        "action": "store_true",
        "help": "land no line of a file that has a bad one",
    },
    "--target-bytes": {
        "type": int,
        "default": maintenance.TARGET_FILE_BYTES,
        "help": "file size",
    },
    "day": {
        "type": date.fromisoformat,
        "nargs": "*",
        "help": "by default, the faulty days",
    },
    "end": {"type": datetime.fromisoformat, "help": "business time, excluded"},
    "folder": {"help": "the root of a lake, or an export"},
    "path": {"help": "the Parquet folder to read"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name from list-queries",
    },
    "start": {"type": datetime.fromisoformat, "help": "business time, included"},
    "stream": {"choices": STREAMS},
    "table": {
        "choices": [
            "silver",
            "symbols",
            "dates",
            "minute_facts",
            "hourly_facts",
            "daily_facts",
        ]
    },
}

COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(*arguments: str) -> Callable[[Handler], Handler]:
    """Register a function as a command of the same name that accepts the given arguments."""

    def register(handler: Handler) -> Handler:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, arguments
        return handler

    return register


@command("--as-of", "--publish")
def ingest(call: Call) -> None:
    """Run the five-minute ingestion pipeline, from new pages to gold."""
    chains.ingest(call.lake, call.args.as_of, call.layout)
    if call.args.publish:
        chains.publish_new_facts(call.lake, call.warehouse, call.args.as_of)


@command("--as-of")
def retry_pages(call: Call) -> None:
    """Reprocess quarantined pages through to gold if they now match the layout."""
    chains.recover_pages(call.lake, call.args.as_of, call.layout)


@command("--as-of")
def propagate(call: Call) -> None:
    """Load new batches and refresh the averages in gold and the warehouse."""
    chains.propagate(call.lake, call.warehouse, call.args.as_of)


@command()
def extract_pages(call: Call) -> None:
    """Extract new pages to raw CSV."""
    chains.extract_new_pages(call.lake, call.layout)


@command("--strict")
def land_listings(call: Call) -> None:
    """Clean new raw files and write them as bronze CSV."""
    chains.land_new_listings(call.lake, call.args.strict)


@command("--as-of")
def load_silver(call: Call) -> None:
    """Append new bronze objects to silver."""
    chains.load_new_objects(call.lake, call.args.as_of)


@command("--as-of", "--key-columns")
def load_gold(call: Call) -> None:
    """Load new silver batches into gold."""
    chains.load_new_batches(call.lake, call.args.as_of, call.args.key_columns)


@command("--as-of")
def roll_up_hour(call: Call) -> None:
    """Compute averages for the last completed hour."""
    rollups.roll_up_hour(
        call.lake.minute_facts, call.lake.hourly_facts, call.args.as_of
    )


@command("--as-of")
def roll_up_day(call: Call) -> None:
    """Compute averages for the last completed day."""
    rollups.roll_up_day(call.lake.minute_facts, call.lake.daily_facts, call.args.as_of)


@command()
def backfill_hours(call: Call) -> None:
    """Backfill all hourly averages."""
    rollups.backfill_hours(call.lake.minute_facts, call.lake.hourly_facts)


@command()
def backfill_days(call: Call) -> None:
    """Backfill all daily averages."""
    rollups.backfill_days(call.lake.minute_facts, call.lake.daily_facts)


@command()
def create_warehouse(call: Call) -> None:
    """Create any missing warehouse tables."""
    call.warehouse.create_tables()


@command("--as-of", "--batches")
def publish(call: Call) -> None:
    """Publish all gold data that is missing from the warehouse."""
    publish_gold(call.lake, call.warehouse, call.args.as_of, call.args.batches)


@command("day")
def republish(call: Call) -> None:
    """Overwrite whole days in the warehouse with data from gold."""
    if days := call.args.day or faulty_days(call.lake, call.warehouse):
        rollups.recompute_days(call.lake, days)
        republish_days(call.lake, call.warehouse, days)


@command()
def load_calendar(call: Call) -> None:
    """Overwrite the calendar from its CSV file."""
    dimensions.load_calendar(call.lake)


@command()
def fill_calendar(call: Call) -> None:
    """Add missing calendar dates referenced by silver ticks."""
    dimensions.fill_calendar(call.lake)


@command("--days", "--key-columns")
def merge_symbols(call: Call) -> None:
    """Merge coins from silver into the symbol dimension."""
    ticks = call.lake.silver.read(days=call.args.days)
    dimensions.merge_symbols(call.lake, ticks, call.args.key_columns)


@command()
def rekey_symbols(call: Call) -> None:
    """Write a symbol dimension with a unique key for every coin."""
    dimensions.rekey_symbols(call.lake)


@command()
def merge_renames(call: Call) -> None:
    """Remap the facts of renamed coins to their current keys."""
    record_renames(
        call.lake,
        detect_renames(call.lake.minute_facts.read(), call.lake.symbols.read()),
    )
    apply_renames(call.lake)


@command()
def symbol_history(call: Call) -> None:
    """Rebuild the history of ticker symbols."""
    dimensions.write_symbol_history(call.lake)


@command("--days")
def latest_quotes(call: Call) -> None:
    """Upsert the latest quote for each coin."""
    dimensions.merge_latest_quotes(
        call.lake, call.lake.silver.read(days=call.args.days)
    )


@command()
def price_board(call: Call) -> None:
    """Rebuild the daily table for dashboards."""
    stored.write_price_board(call.lake)


@command("--days")
def coin_sketches(call: Call) -> None:
    """Store daily sketches of the listed coins."""
    stored.write_coin_sketches(call.lake, call.args.days)


@command("--loaded-since")
def repair_hours(call: Call) -> None:
    """Recompute hourly rollups affected by late-arriving facts."""
    rollups.repair_hours(
        call.lake.minute_facts, call.lake.hourly_facts, call.args.loaded_since
    )


@command()
def salvage_listings(call: Call) -> None:
    """Repair and land rejected raw lines where possible."""
    landing.salvage_listings(call.lake)


@command("--as-of", "--key-columns")
def reload_dropped(call: Call) -> None:
    """Reload dropped ticks whose dates now exist in the calendar."""
    gold.reload_dropped(call.lake, call.args.as_of, call.args.key_columns)


@command("--days")
def deduplicate(call: Call) -> None:
    """Deduplicate facts by key and crawl."""
    maintenance.deduplicate_facts(call.lake.minute_facts, call.args.days)


@command("--target-bytes")
def compact(call: Call) -> None:
    """Compact small files for closed days in the silver and minute fact tables."""
    for table in (call.lake.silver, call.lake.minute_facts):
        maintenance.compact(table, call.args.target_bytes)


@command("start", "end")
def retract(call: Call) -> None:
    """Retract a time range of bad crawls."""
    maintenance.retract_period(call.lake, call.args.start, call.args.end)


@command("--as-of")
def replay(call: Call) -> None:
    """Build every layer from the raw files."""
    chains.replay(call.lake, call.warehouse, call.lake.raw_lines(), call.args.as_of)


@command("table", "path")
def import_table(call: Call) -> None:
    """Initialize a table from another pipeline's Parquet files."""
    imports.import_table(getattr(call.lake, call.args.table), call.args.path)


@command("stream", "--every")
def stream(call: Call) -> None:
    """Run a streaming job."""
    lake, interval = call.lake, call.args.every
    runner = Runner(
        lake.path("checkpoints"),
        None if interval is None else timedelta(seconds=interval),
    )
    read_ticks = lake.silver.stream
    read_facts = lake.minute_facts.stream
    launchers = {
        "bronze-to-silver": lambda: bronze_to_silver(lake, runner),
        "silver-to-gold": lambda: silver_to_gold(read_ticks(), lake, runner),
        "distinct-ticks": lambda: distinct_ticks(read_ticks(), lake, runner),
        "closed-hours": lambda: closed_hours(read_facts(), lake, runner),
        "daily-averages": lambda: current_days(
            read_facts(BACKLOG_BYTES), call.warehouse, runner
        ),
        "price-ranges": lambda: sliding_price_ranges(read_facts(), lake, runner),
        "price-jumps": lambda: alerts.PriceJumpDetector(lake, runner).start(
            read_facts()
        ),
        "silent-coins": lambda: alerts.silent_coins(read_facts(), lake, runner),
    }
    await_streams(launchers[call.args.stream]())


@command()
def list_queries(_: Call) -> None:
    """List the available queries and their descriptions."""
    for name, query_fn in QUERIES.items():
        print(f"{name}: {summary(query_fn)}")


@command("query", "folder", "--output")
def query(call: Call) -> None:
    """Run a report, an audit, a model, or a dry run of a job."""
    result = QUERIES[call.args.query](call.spark, call.args.folder)
    if call.args.output:
        result.write.parquet(call.args.output)
    else:
        result.show()


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command line into the selected command's `handler` and arguments."""
    parser = argparse.ArgumentParser(
        prog="quotelake",
        description="Settings are read from QUOTELAKE_* environment variables.",
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=summary(handler), description=summary(handler)
        )
        for argument in (*arguments, "--locate"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(handler=handler, as_of=now())
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command using `spark`, or a session built from the settings."""
    args = parse_arguments(argv)
    args.handler(Call(args, spark))
