"""File bookmarks that track processed files so that jobs can read their sources incrementally."""

from __future__ import annotations

import json
import re
import time
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.clock import DAY, EPOCH, HOUR
from quotelake.runtime import freeze, empty_dataframe
from quotelake.sources.files import Files, Location
from quotelake.sources.tables import Table

_FILE_SCHEMA = schemas.columns(
    file=schemas.TEXT, modified=schemas.LONG, day=schemas.DATE
)
# Matches day partitions such as 2025-01-02 or 2025/01/02, with or without Hive's `name=` prefix.
_DAY_PARTITION_PATTERN = (
    r"/(?!feed=)(?:\w+=)?(\d{4})[-/](?:\w+=)?(\d\d)[-/](?:\w+=)?(\d\d)/"
)
# Sentinel date for files outside any day partition.
_UNPARTITIONED_DAY = EPOCH.date()
# Each run appends a part file to the sentinel partition, which is compacted at this file count.
_COMPACTION_INTERVAL_PARTS = 288


class Bookmark:
    """Tracks which files in `source` a job has processed, storing its state at `path`.

    Each run lists only changed day partitions and unpartitioned paths, and records only new
    files, so its cost scales with the new data rather than the full history. The job's ledger
    is responsible for preventing duplicate loads.
    """

    def __init__(self, spark: SparkSession, path: str, source: str):
        self._seen = Table(spark, f"{path}/files", _FILE_SCHEMA, "day")
        self._settled = Location(spark, f"{path}/folders")
        self._source = Location(spark, source)

    @contextmanager
    def new_files(self) -> Iterator[Files]:
        """Yield the unprocessed files and mark them as processed if the block succeeds.

        Yields None on first use, meaning all files. Late-arriving files are detected regardless
        of their modification time or the age of their partition.
        """
        state_json, (fingerprints, unpartitioned_paths) = (
            self._settled.note(),
            _discover_partitions(self._source, ""),
        )
        saved_state = json.loads(state_json or "{}")
        changed_paths = [
            path for path, fp in fingerprints.items() if saved_state.get(path, "") != fp
        ]
        processed_df = self._seen.read(
            days=[_UNPARTITIONED_DAY, *map(_parse_partition_date, changed_paths)]
        )
        new_df = freeze(
            self._list([*changed_paths, *unpartitioned_paths]).join(
                processed_df, _FILE_SCHEMA.names, "left_anti"
            )
        )
        files = (
            new_df.select("file").toArrow()["file"].to_pylist() if state_json else None
        )
        yield files
        if files != []:
            self._record(new_df)
        new_state = {path: fp for path, fp in fingerprints.items() if fp is not None}
        if not state_json or new_state != saved_state:
            self._settled.mark(json.dumps(new_state))

    def _list(self, paths: Sequence[str]) -> DataFrame:
        """Return a point-in-time listing of the files under `paths` without opening them."""
        spark = self._source.spark
        if not paths or not self._source.exists():
            return empty_dataframe(spark, _FILE_SCHEMA)
        full_paths = [self._source.path + path for path in paths]
        files_df = self._source.load_all(spark.read.format("binaryFile"), full_paths)
        relative_path = F.substr("path", F.lit(len(self._source.qualified_path()) + 1))
        date_parts = [
            F.regexp_extract(relative_path, _DAY_PARTITION_PATTERN, group)
            for group in (1, 2, 3)
        ]
        day = F.coalesce(
            F.concat_ws("-", *date_parts).try_cast("date"), F.lit(_UNPARTITIONED_DAY)
        )
        listing_df = files_df.select(
            "path", F.unix_micros("modificationTime"), day
        ).toDF(*_FILE_SCHEMA.names)
        # Spark sizes scan tasks by file size, even though no file contents are read here.
        return listing_df.coalesce(spark.sparkContext.defaultParallelism)

    def _record(self, files_df: DataFrame) -> None:
        self._seen.append(files_df)
        part_files = Location(
            self._seen.spark, f"{self._seen.path}/day={_UNPARTITIONED_DAY}"
        ).names()
        if len(part_files) >= _COMPACTION_INTERVAL_PARTS:
            self._seen.rewrite(
                self._seen.revise(days=[_UNPARTITIONED_DAY]), [_UNPARTITIONED_DAY]
            )


def _discover_partitions(
    folder: Location, path: str
) -> tuple[dict[str, str | None], list[str]]:
    """Return day partition fingerprints under `path` and the fewest paths covering other files."""
    fingerprints, unpartitioned_paths = {}, []
    for name, mtime in folder.children().items():
        child_path = f"{path}/{name}"
        if mtime is None:
            unpartitioned_paths.append(child_path)
        elif day := _parse_partition_date(child_path):
            fingerprints[child_path] = _partition_fingerprint(
                child_path, day, mtime if folder.dates_its_folders else None
            )
        else:
            child_fingerprints, child_unpartitioned_paths = _discover_partitions(
                folder / name, child_path
            )
            fingerprints |= child_fingerprints
            unpartitioned_paths += child_unpartitioned_paths
    return fingerprints, unpartitioned_paths if fingerprints else [path]


def _partition_fingerprint(folder: str, day: date, mtime: float | None) -> str | None:
    """Return a fingerprint that changes when a partition needs relisting, or None if it is active.

    A directory's mtime does not reflect changes in subdirectories, and object stores have none.
    Old partitions are therefore also relisted on a staggered schedule: weekly, or daily if no
    mtime is available.
    """
    now = time.time()
    if (
        day >= date.fromtimestamp(now) - 2 * DAY
        or now - (mtime or 0) < HOUR.total_seconds()
    ):
        return None
    rescan_interval = DAY if mtime is None else 7 * DAY
    return f"{mtime} {(now + zlib.crc32(folder.encode())) // rescan_interval.total_seconds()}"


def _parse_partition_date(folder: str) -> date | None:
    with suppress(ValueError):
        if match := re.search(_DAY_PARTITION_PATTERN, f"{folder}/", re.ASCII):
            return date(*map(int, match.groups()))
    return None
