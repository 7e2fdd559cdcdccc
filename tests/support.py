"""Test helpers for building small inputs, collecting results and injecting job failures."""

from __future__ import annotations

import os
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.sources.files import Location
from quotelake.sources.tables import Table

NOON = datetime(2025, 1, 2, 12)


class Stop(Exception):
    """Raised to simulate a failure that interrupts a job."""


def at(minutes: float) -> datetime:
    """Return `NOON` offset by the given number of minutes."""
    return NOON + timedelta(minutes=minutes)


def make_df(spark, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_fact(key: int, time: datetime, price: float | None = 1.0, **overrides) -> dict:
    """Build a minute fact row, loaded two minutes after its crawl time unless overridden."""
    loaded_at = time + timedelta(minutes=2)
    defaults = {
        "date_key": int(f"{time:%Y%m%d}"),
        "batch_id": 1,
        "loaded_at": loaded_at,
    }
    return {
        "symbol_key": key,
        "tick_time": time,
        "price": price,
        **defaults,
        **overrides,
    }


def make_facts_df(spark, rows) -> DataFrame:
    """Create a DataFrame with the minute fact schema."""
    return make_df(spark, schemas.MINUTE_FACT, rows)


def row_multiset(df: DataFrame, *columns) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def list_data_files(directory: str) -> set[Path]:
    """Recursively list the data files that Spark would read from a directory."""
    return set(Path(directory).rglob("part-*"))


@contextmanager
def stopped_while_writing(table: Table):
    """Inject a failure after a partial write to `table` and assert that the block raises it."""
    original_write = Table._write

    def write_with_failure(self, df, *args):
        if self.path != table.path and not self.path.startswith(
            f"{table.path}.staging/"
        ):
            return original_write(self, df, *args)
        original_write(
            self, df.coalesce(1).where(F.monotonically_increasing_id() % 2 == 0), *args
        )
        raise Stop

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as exc_info:
        patch.setattr(Table, "_write", write_with_failure)
        yield
    assert exc_info.type is Stop or "Stop" in str(exc_info.value)


@contextmanager
def stopped_while_swapping(table: Table, after: int = 1):
    """Allow `after` file or directory moves for `table`, then fail the next and expect `Stop`."""
    original_move = Location.move_to
    move_counter = count()

    def move_with_failure(self, target):
        if self.path.startswith(table.path) and next(move_counter) >= after:
            raise Stop
        original_move(self, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Location, "move_to", move_with_failure)
        yield


def corrupt_files(files: set[Path]) -> None:
    """Corrupt files so that reads fail, preserving their modification times."""
    for file in files:
        mtime_ns = file.stat().st_mtime_ns
        file.write_text("made up: not a Parquet file")
        os.utime(file, ns=(mtime_ns, mtime_ns))


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, as if the only executor had been replaced."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
