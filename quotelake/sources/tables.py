"""Parquet tables with a declared schema and fault-tolerant write operations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.functions.clock import day_of, days_between, timestamp_ntz_literal
from quotelake.runtime import (
    freeze,
    materialize_with_metrics,
    empty_dataframe,
    session_settings,
)
from quotelake.sources.files import Files, Location, StagingFolder, escape_glob_paths
from quotelake.sources.swap import FileSwap

# The days to select from a table, or None for the whole table.
Days = Sequence[date] | None
# Repartitions rows before a write, which determines the output file layout.
Layout = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files that supports one writer at a time.

    `dated_by` names the column from which `day` is derived. If set, the table is partitioned by
    day, unless it is a `flat` export. `legacy_layout` writes the legacy Parquet format that Hive
    and Impala expect. A `read_only` table rejects all writes. An `append_only` table rejects
    changes to existing rows, as does a table that extends a `base` table stored elsewhere.
    """

    spark: SparkSession
    path: str
    schema: StructType
    dated_by: str | None = None
    flat: bool = False
    legacy_layout: bool = False
    read_only: bool = False
    append_only: bool = False
    base: Table | None = None

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return bool(
            self.base or self._folder.exists() or FileSwap.pending_for(self._folder)
        )

    def read(
        self, where: Column | None = None, days: Days = None, files: Files = None
    ) -> DataFrame:
        """Read the table. A missing table reads as empty; an unreadable one raises an error.

        `days` limits file listing to those partitions, and `files` limits it to the files given
        by a bookmark. The `where` filter may reference `day`.
        """
        swap = FileSwap.pending_for(self._folder) if files is None else None
        rows = self.scan(days, files, without=swap.retired if swap else ())
        if swap:
            rows = rows.unionByName(self._at(swap.rows).scan(days))
        if self.base and files is None:
            rows = rows.unionByName(
                self._with_day(self._conform(self.base.read(days=days)))
            )
        return (rows if where is None else rows.filter(where)).select(self.schema.names)

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the rows dated from `start` (inclusive) to `end` (exclusive)."""
        time = F.col(self.dated_by)
        return self.read(
            (time >= timestamp_ntz_literal(start))
            & (time < timestamp_ntz_literal(end)),
            days_between(start, end),
        )

    def latest_folder(self) -> DataFrame:
        """Read the latest non-empty day partition, or the whole table if there is none."""
        for day in reversed(self.stored_days() or []):
            if not (rows := self.read(days=[day])).isEmpty():
                return rows
        return self.read()

    def stored_days(self) -> Days:
        """Return the sorted partition dates; None if the table is unpartitioned or has a `base`."""
        if not self._partitioned or self.base:
            return None
        names = (name.removeprefix("day=") for name in self._folder.names())
        return sorted(date.fromisoformat(name) for name in names if name[0].isdigit())

    def scan(
        self, days: Days = None, files: Files = None, without: Sequence[str] = ()
    ) -> DataFrame:
        """Scan the data files directly, exposing `day` and Spark's `_metadata` column.

        `without` lists files and partition directories to exclude, relative to the table path.
        """
        if files is None:
            can_prune = self._partitioned and days is not None
            folders = map(self._day_folder, set(days)) if can_prune else [self._folder]
            files = [folder.path for folder in folders if folder.exists()]
        if not files:
            return self._with_day(empty_dataframe(self.spark, self.schema))
        reader = self.spark.read.schema(self._stored_schema)
        if self._partitioned:
            reader = reader.option("basePath", self.path)
        elif not self.flat:
            reader = reader.option("recursiveFileLookup", True)
        rows = self._with_day(reader.parquet(*escape_glob_paths(files))).filter(
            on_days(days)
        )
        if without:
            path = self._relative_path()
            folder = F.substring_index(path, "/", 1)
            rows = rows.filter(~path.isin(*without) & ~folder.isin(*without))
        return rows

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        """Stream each appended row once, ignoring later rewrites.

        A file source would treat rewritten files as new data. Unless the table is `append_only`,
        the stream therefore reads a sibling feed table, which is seeded with the existing rows on
        the first call and then receives every append. That first call counts as a write.

        `max_bytes` limits the micro-batch size. It may split a backlog at any point, so it only
        suits jobs that do not depend on row order.
        """
        if not self.append_only:
            self._feed.prepare_to_write()
            if not self._feed.exists():
                self._feed._swap_in(self.read(), retired=[])
            return self._feed.stream(max_bytes)
        rate_limit = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        reader = self.spark.readStream.schema(self._stored_schema).options(**rate_limit)
        return reader.parquet(self.path).select(self.schema.names)

    def days_in(self, rows: DataFrame) -> list[date]:
        """Return the distinct days that `rows` would be written to."""
        return [
            day for (day,) in rows.select(day_of(self.dated_by)).distinct().collect()
        ]

    def append(
        self, rows: DataFrame, resumed: bool = False, layout: Layout | None = None
    ) -> None:
        """Append `rows`, creating the table if it does not exist.

        Set `resumed` if an earlier attempt may have written some of them. Only the missing
        occurrences are then appended, so intentional duplicates are preserved.
        """
        self.prepare_to_write()
        rows, days = self._conform(rows), None
        has_feed = self._feed.exists()
        is_retry = resumed and self.exists()
        if has_feed or is_retry:
            rows, days = self._freeze_with_days(rows)
        self._write(
            rows.exceptAll(self.read(days=days)) if is_retry else rows, "append", layout
        )
        if has_feed:
            self._feed.append(rows, resumed)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose keys are not already in the table."""
        self.prepare_to_write()
        if self.exists():
            rows, days = self._freeze_with_days(rows)
            if days == []:
                return
            rows = rows.join(self.read(days=days), list(keys), "left_anti")
        self.append(rows)

    def overwrite(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Overwrite the partitions present in `rows`, or the whole table if it is unpartitioned.

        Use this for data that can be recomputed from other tables. Otherwise use `rewrite`.
        """
        self._prepare_to_change()
        self._write(self._conform(rows), "overwrite", layout)

    def rewrite(
        self,
        rows: DataFrame,
        days: Days = None,
        check: Callable[[DataFrame], None] | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Replace the `days` partitions, or the whole table, with `rows`.

        The rows are written once, to a sibling staging directory, where `check` may reject them
        by raising. A failure before the commit leaves the table unchanged. After the commit,
        readers see the new rows and the next writer completes an interrupted swap. To rewrite
        this table's own rows, read them with `revise`.
        """
        self._prepare_to_change()
        is_full_rewrite = days is None or not self._partitioned
        retired = (
            self._folder.names() if is_full_rewrite else [f"day={day}" for day in days]
        )
        self._swap_in(rows, retired, check, layout)

    def revise(self, where: Column | None = None, days: Days = None) -> DataFrame:
        """Read for an update, first completing any pending swap so that file paths stay valid."""
        self._prepare_to_change()
        return self.read(where, days)

    def replace_where(
        self, condition: Column, rows: DataFrame, days: Days = None
    ) -> None:
        """Replace the existing rows on `days` that match `condition` with `rows`.

        As in `upsert`, only files that contain a matching row are rewritten.
        """
        self._prepare_to_change()
        files, existing_df = self._files_holding(lambda df: df.filter(condition), days)
        retained_df = existing_df.filter(~condition.eqNullSafe(True))
        self._swap_in(retained_df.unionByName(self._conform(rows)), files)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], layout: Layout | None = None
    ) -> None:
        """Upsert `rows` by `keys`, rewriting only the files that contain a matching key."""
        self._prepare_to_change()
        rows, days = self._freeze_with_days(self._conform(rows))
        if days != []:
            join_keys = list(keys)
            files, existing_df = self._files_holding(
                lambda df: df.join(rows, join_keys, "left_semi"), days
            )
            retained_df = existing_df.join(rows, join_keys, "left_anti")
            self._swap_in(retained_df.unionByName(rows), files, layout=layout)

    def prepare_to_write(self) -> None:
        """Check that the table is writable and complete any interrupted rewrite."""
        if self.read_only:
            raise PermissionError(f"The table at {self.path} is open for reading only.")
        if swap := FileSwap.pending_for(self._folder):
            swap.complete()

    def _prepare_to_change(self) -> None:
        if self.append_only or self.base:
            raise PermissionError(f"The table at {self.path} can only be added to.")
        self.prepare_to_write()

    @property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    @property
    def _feed(self) -> Table:
        date_column = "loaded_at" if "loaded_at" in self.schema.names else None
        return replace(
            self._at(self._folder.beside("feed")),
            dated_by=date_column,
            append_only=True,
        )

    def _at(self, folder: Location) -> Table:
        return replace(self, path=folder.path, base=None)

    @property
    def _partitioned(self) -> bool:
        return self.dated_by is not None and not self.flat

    @property
    def _stored_schema(self) -> StructType:
        if self._partitioned and "day" not in self.schema.names:
            return schemas.columns(self.schema, day=schemas.DATE)
        return self.schema

    def _with_day(self, rows: DataFrame) -> DataFrame:
        if self.dated_by is None or "day" in rows.columns:
            return rows
        return rows.withColumn("day", day_of(self.dated_by))

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Cast `rows` to the table schema by column name, filling missing columns with null."""
        return rows.to(self.schema)

    def _freeze_with_days(self, rows: DataFrame) -> tuple[DataFrame, Days]:
        if self.dated_by is None:
            return freeze(rows), None
        rows, metrics = materialize_with_metrics(
            rows, days=F.collect_set(day_of(self.dated_by))
        )
        return rows, metrics["days"]

    def _write(self, rows: DataFrame, mode: str, layout: Layout | None = None) -> None:
        """Write `rows`, by default rebalancing to merge small partitions and split large ones."""
        partition_columns = ["day"] if self._partitioned else []
        rows = self._with_day(rows) if partition_columns else rows
        rows = layout(rows) if layout else rows.hint("rebalance", *partition_columns)
        writer = rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        settings = (
            {"spark.sql.parquet.writeLegacyFormat": "true"}
            if self.legacy_layout
            else {}
        )
        with session_settings(rows.sparkSession, settings):
            writer.partitionBy(partition_columns).parquet(self.path)

    def _swap_in(
        self,
        rows: DataFrame,
        retired: Sequence[str],
        check: Callable[[DataFrame], None] | None = None,
        layout: Layout | None = None,
    ) -> None:
        staging = StagingFolder(self._folder.beside("staging"))
        swap = FileSwap(self._folder, staging, retired)
        staging_table = self._at(swap.rows)
        try:
            staging_table._write(self._conform(rows), "append", layout)
            if check:
                check(staging_table.scan().select(self.schema.names))
        except Exception:
            staging.remove()
            raise
        swap.decide()
        swap.complete()
        staging.remove()

    def _files_holding(
        self, row_filter: Callable[[DataFrame], DataFrame], days: Days
    ) -> tuple[list[str], DataFrame]:
        """Return the relative paths and all rows of the files with a `row_filter` match."""
        scan_df, paths = self.scan(days), []
        if scan_df.inputFiles():
            files_df = (
                row_filter(scan_df.withColumn("file", self._relative_path()))
                .select("file")
                .distinct()
            )
            paths = [row.file for row in files_df.collect()]
        return paths, self.read(files=[f"{self._folder.path}/{path}" for path in paths])

    def _relative_path(self) -> Column:
        name = F.col("_metadata.file_name")
        day = F.coalesce(
            F.col("day").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")
        )
        return (
            F.concat(F.lit("day="), day, F.lit("/"), name)
            if self._partitioned
            else name
        )

    def _day_folder(self, day: date) -> Location:
        return self._folder / f"day={day}"


def on_days(days: Days) -> Column:
    """Return a predicate that `day` is in `days`; None matches all rows."""
    return F.lit(True) if days is None else F.col("day").isin(list(days))


def as_they_are(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged. This layout avoids a shuffle for already well-partitioned data."""
    return rows
