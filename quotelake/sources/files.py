"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quotelake.runtime import session_settings, get_conf_bytes

# Paths of selected files in a directory, or None for all files.
Files = Sequence[str] | None

# File systems that update a directory's modification time whenever an entry is added.
_DIR_MTIME_SCHEMES = {"file", "hdfs"}
_DATA_FILE_PATTERN = re.compile(r"\.(csv|parquet)(\.\w+)?\Z")
# At a few MB/s, parsing this much text takes about as long as opening a remote file.
_TEXT_OPEN_COST_BYTES = 128 << 10


class Location:
    """A path on any file system supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @cached_property
    def dates_its_folders(self) -> bool:
        """Whether this file system updates a directory's mtime when an entry is added."""
        return self._system.getUri().getScheme() in _DIR_MTIME_SCHEMES

    def beside(self, suffix: str) -> Location:
        """Return the sibling location `<path>.<suffix>`."""
        return Location(self.spark, f"{self.path}.{suffix}")

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """List entry names that Spark does not treat as hidden. A missing directory has none."""
        return [name for name in self._list()[0] if name[0] not in "._"]

    def children(self) -> dict[str, float | None]:
        """Map each non-hidden entry name to its mtime if it is a directory, otherwise to None."""
        names, statuses = self._list()

        def get_dir_mtime(index: int) -> float | None:
            if (
                _DATA_FILE_PATTERN.search(names[index])
                or not (status := statuses[index]).isDirectory()
            ):
                return None
            return status.getModificationTime() / 1000

        return {
            name: get_dir_mtime(i)
            for i, name in enumerate(names)
            if name[0] not in "._"
        }

    def move_to(self, target: Location) -> None:
        """Move this file or directory to `target`, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"{self.path} could not be moved to {target.path}.")

    def load_all(
        self, reader: DataFrameReader | DataStreamReader, files: Files = None
    ) -> DataFrame:
        """Use `reader` to recursively load this path, or the paths in `files` if given."""
        paths = self.path if files is None else escape_glob_paths(files)
        with session_settings(self.spark, fast_listing_conf(self.spark)):
            return reader.option("recursiveFileLookup", True).load(paths)

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, as it appears in Spark's file listings."""
        return self._system.makeQualified(self._path).toString()

    def uri_path(self) -> str:
        """Return the absolute path, URL-encoded as in Spark's `_metadata.file_path`."""
        return self._system.makeQualified(self._path).toUri().getRawPath()

    def mark(self, content: str = "") -> None:
        """Write a marker file with optional single-line content."""
        stream = self._system.create(self._path)
        try:
            stream.write(content.encode("ascii"))
        finally:
            stream.close()

    def note(self) -> str | None:
        """Return the content of a marker file, or None if it is missing or empty."""
        if not self.exists():
            return None
        stream = self._system.open(self._path)
        try:
            return stream.readLine()
        finally:
            stream.close()

    def _list(self) -> tuple[list[str], Sequence]:
        """Return entry names and Hadoop file statuses, fetching all names in a single JVM call."""
        if not self.exists():
            return [], []
        statuses = self._system.listStatus(self._path)
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        array_seq = getattr(self.spark._jvm, "scala.collection.immutable.ArraySeq")
        joined_paths = array_seq.unsafeWrapArray(paths).mkString("\0")
        return [
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        ], statuses


class StagingFolder(Location):
    """A staging directory with a unique random name. No other location type supports deletion."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory and everything this run wrote to it."""
        self._system.delete(self._path, True)


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark's readers treat the paths literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]


def fast_listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return config that lists files with one task per core; one per directory is much slower."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}


def small_text_files_conf(spark: SparkSession) -> dict[str, str]:
    """Return config that packs small text files into tasks by size rather than file count.

    Spark's default open cost of 4 MB per file leaves each task with very little data to parse.
    """
    key = "spark.sql.files.openCostInBytes"
    return {key: str(min(get_conf_bytes(spark, key), _TEXT_OPEN_COST_BYTES))}


def file_modification_time() -> Column:
    """Return the modification time of each row's source file."""
    return F.col("_metadata.file_modification_time")
