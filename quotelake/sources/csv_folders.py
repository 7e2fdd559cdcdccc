"""Read and write directories of CSV objects, tracking row lineage by object key and line number.

An object is either a plain file, keyed by its relative path, or a directory of Spark part files.
In the latter case, `year=2025/file=a.csv/part-0.csv` has the key `2025/a.csv`, and lines are
numbered across part files in file name order. A directory whose name ends in `@n` holds a
verbatim chunk of an object, starting after line n.

Line numbering materializes the rows once. Readers accept an optional `parse` transform that runs
before materialization, so callers need not materialize the result again. The transform must
preserve all rows and pass through any columns it does not recognize.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from quotelake import schemas
from quotelake.functions.clock import BUSINESS_OFFSET, from_instant
from quotelake.functions.csv_text import (
    CSV_DIALECT,
    escape_line_breaks,
    parse_text_fields,
    unescape_line_breaks,
)
from quotelake.operators.lookup import Lookup
from quotelake.runtime import (
    freeze,
    empty_dataframe,
    get_shuffle_partitions,
    get_conf_bytes,
    with_columns_once,
)
from quotelake.sources.files import Files, Location, file_modification_time

# Maximum number of lines of one object written by a single task.
LINES_PER_CHUNK = 50_000

_PART_FILE_PATTERN = r"/part-\d+-[^/]*\z"
_CHUNK_SUFFIX_PATTERN = r"@(-?\d+)\z"
# Match a line in which every quoted field is closed.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++\r?|[^",][^,]*+)?'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_LINE_SCHEMA = schemas.columns(value=schemas.TEXT)
_FILE_METADATA_SCHEMA = schemas.columns(
    file=schemas.TEXT, bytes=schemas.LONG, block=schemas.LONG, modified=TimestampType()
)

Parser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CsvFolder:
    """A landing zone or a single CSV file. A missing path is read as empty.

    Objects with a `header` have one record per line, with embedded line breaks escaped.
    Headerless objects are plain CSV, in which a quoted field may span multiple lines.
    """

    spark: SparkSession
    path: str
    header: bool

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._location.exists()

    def lines(self, files: Files = None) -> DataFrame:
        """Read lines from `files` (default: all) as object_key, line_no, modified_at, line_text."""
        return self.number_lines(self.scan(files))

    def records(
        self, schema: StructType, files: Files = None, parse: Parser | None = None
    ) -> DataFrame:
        """Read headerless records into the string columns of `schema`, with lineage as in `lines`.

        Large files are split across tasks unless they contain multiline records.
        """
        # Without lineSep, Spark infers the separator from a file's first line break, even if quoted.
        options = {**CSV_DIALECT, "multiLine": True, "lineSep": "\n"}
        scanned_df = self._scan(
            self.spark.read.format("csv").options(**options), schema, files
        )
        is_large = F.col("bytes") > get_conf_bytes(
            self.spark, "spark.sql.files.maxPartitionBytes"
        )
        if not scanned_df.filter(is_large).isEmpty():
            scanned_df = _split_large_files(
                scanned_df, self._scan_lf(files), is_large, schema
            )
        first_col, *middle_cols, last_col = schema.names
        is_blank = (
            F.col(first_col).eqNullSafe("\r")
            & F.coalesce(*middle_cols, last_col).isNull()
        )
        trimmed_last_col = F.nullif(F.rtrim(last_col, F.lit("\r")), F.lit(""))
        records_df = scanned_df.filter(~is_blank).withColumn(last_col, trimmed_last_col)
        return self._number(records_df, parse).drop("opens_later_part")

    def scan(self, files: Files = None) -> DataFrame:
        """Read raw lines from `files` (default: all) as input for `number_lines`."""
        return self._scan(self.spark.read.format("text"), _LINE_SCHEMA, files)

    def stream(self) -> DataFrame:
        """Stream raw lines from incoming files. Pass each micro-batch through `number_lines`."""
        return _with_file_metadata(
            self._location.load_all(self.spark.readStream.format("text"))
        )

    def number_lines(
        self, scanned_df: DataFrame, parse: Parser | None = None
    ) -> DataFrame:
        """Add lineage columns to scanned lines, keeping one header per multipart object."""
        text_df = scanned_df.withColumn(
            "line_text", unescape_line_breaks(F.col("value"))
        ).drop("value")
        lines_df = self._number(text_df, parse)
        if self.header:
            lines_df = lines_df.filter(~F.col("opens_later_part"))
        return lines_df.drop("opens_later_part")

    def write(
        self,
        df: DataFrame,
        columns: Sequence[str],
        partition_cols: dict[str, Column],
        split_key: Column,
        sort_cols: Sequence[str],
    ) -> None:
        """Write `columns` as one object per partition, overwriting objects with the same key.

        `split_key` splits a large object into part files that are written in parallel.
        """

        def to_csv_column(name: str) -> Column:
            is_string = df.schema[name].dataType == schemas.TEXT
            text = (
                self._as_stored(F.col(name))
                if is_string
                else F.col(name).cast("string")
            )
            return text.alias(schemas.EXTERNAL_NAMES.get(name, name))

        (
            df.withColumns(partition_cols)
            .repartition(get_shuffle_partitions(self.spark), *partition_cols, split_key)
            .sortWithinPartitions(*partition_cols, *sort_cols)
            .select(*map(to_csv_column, columns), *partition_cols)
            .write.mode("overwrite" if self.exists() else "append")
            .options(
                **CSV_DIALECT, header=self.header, partitionOverwriteMode="dynamic"
            )
            .partitionBy(*partition_cols)
            .csv(self.path)
        )

    def restore(self, lines_df: DataFrame) -> None:
        """Deduplicate exported lines and write them back as objects; the inverse of `lines`."""
        chunk = F.floor(F.col("line_no") / LINES_PER_CHUNK)
        chunk_window = Window.partitionBy("object_key", "chunk").orderBy("line_no")
        is_consecutive = (
            F.lag("line_no").over(chunk_window).eqNullSafe(F.col("line_no") - 1)
        )
        line_offset = F.max(F.when(~F.col("follows_on"), F.col("line_no") - 1)).over(
            chunk_window
        )
        (
            lines_df.select("object_key", "line_no", "line_text", chunk.alias("chunk"))
            .distinct()
            .repartition(get_shuffle_partitions(self.spark), "object_key", "chunk")
            .withColumn("follows_on", is_consecutive)
            .withColumn("file", F.concat_ws("@", "object_key", line_offset))
            .sortWithinPartitions("file", "line_no")
            .select(self._as_stored(F.col("line_text")).alias("value"), "file")
            .write.mode("append")
            .partitionBy("file")
            .text(self.path)
        )

    @property
    def _location(self) -> Location:
        return Location(self.spark, self.path)

    def _as_stored(self, text: Column) -> Column:
        return escape_line_breaks(text) if self.header else text

    def _scan(
        self, reader: DataFrameReader, schema: StructType, files: Files
    ) -> DataFrame:
        if files == [] or not self.exists():
            return empty_dataframe(
                self.spark, schemas.columns(schema, _FILE_METADATA_SCHEMA)
            )
        return _with_file_metadata(
            self._location.load_all(reader.schema(schema), files)
        )

    def _scan_lf(self, files: Files) -> DataFrame:
        return self._scan(
            self.spark.read.format("text").option("lineSep", "\n"), _LINE_SCHEMA, files
        )

    def _identify(self, files_df: DataFrame) -> DataFrame:
        """Add `object_key` and, for verbatim chunks, the `lines_before` offset."""
        root_pattern = rf"\A[^:]+:(?://[^/]*)?{re.escape(self._location.uri_path())}/"
        encoded_path = F.when(
            F.col("file").rlike(root_pattern),
            F.regexp_replace("file", root_pattern, ""),
        )
        relative_path = _url_decode_path(
            F.coalesce(encoded_path, F.substring_index("file", "/", -1))
        )
        partition_values = F.regexp_replace(
            "relative", rf"{_PART_FILE_PATTERN}|(?<![^/])\w+=", ""
        )
        folder = F.when(
            F.col("relative").rlike(_PART_FILE_PATTERN),
            _url_decode_path(partition_values),
        )
        object_key = F.coalesce(
            F.regexp_replace("folder", _CHUNK_SUFFIX_PATTERN, ""), "relative"
        )
        line_offset = F.regexp_extract("folder", _CHUNK_SUFFIX_PATTERN, 1).try_cast(
            "long"
        )
        return (
            files_df.withColumn("relative", relative_path)
            .withColumn("folder", folder)
            .withColumns({"object_key": object_key, "lines_before": line_offset})
            .drop("relative", "folder")
        )

    def _number(self, scanned_df: DataFrame, parse: Parser | None) -> DataFrame:
        """Assign line numbers without shuffling the rows.

        A task reads each file block in order, so a row's line number is its position in the
        block plus the row count of the object's preceding blocks.
        """
        parsed_df = parse(scanned_df) if parse else scanned_df
        indexed_df = freeze(
            parsed_df.withColumn("place", F.monotonically_increasing_id())
        )
        blocks_df = indexed_df.groupBy("file", "block").agg(
            F.count("*").alias("size"), F.min("place").alias("first_place")
        )
        chunk_window = Window.partitionBy("object_key", "lines_before").orderBy(
            "file", "block"
        )
        preceding_rows = F.sum("size").over(chunk_window) - F.col("size")
        starts_later_part = (
            F.col("lines_before").isNull()
            & (F.col("block") == 0)
            & (preceding_rows > 0)
        )
        blocks_df = self._identify(blocks_df).select(
            "file",
            "block",
            "object_key",
            "size",
            "first_place",
            (F.coalesce("lines_before", F.lit(0)) + preceding_rows + 1).alias(
                "first_line"
            ),
            starts_later_part.alias("later_part"),
        )
        offset_in_block = F.col("place") - F.col("first_place")
        block_lookup = Lookup(blocks_df, ["file", "block"], weight="size")
        # Paths share long prefixes, which makes a sort-merge join expensive.
        joined_df = (
            block_lookup.attach(indexed_df)
            if block_lookup.is_small
            else block_lookup.attach_partitioned(indexed_df)
        )
        return joined_df.select(
            "object_key",
            (F.col("first_line") + offset_in_block).alias("line_no"),
            _to_business_time("modified").alias("modified_at"),
            *parsed_df.drop(*_FILE_METADATA_SCHEMA.names).columns,
            (F.col("later_part") & (offset_in_block == 0)).alias("opens_later_part"),
        )


def _split_large_files(
    records_df: DataFrame, lines_df: DataFrame, is_large: Column, schema: StructType
) -> DataFrame:
    """Parse large files from the splittable line scan unless they contain multiline records."""
    line = F.col("value")
    # Spark's single-line parser treats U+FFFF as the end of the line.
    is_complete_record = line.rlike(_COMPLETE_RECORD_PATTERN) & ~line.contains("\uffff")
    unsplittable_files = (
        lines_df.filter(is_large & ~is_complete_record)
        .select("file")
        .distinct()
        .collect()
    )
    should_split = is_large & ~F.col("file").isin(
        [row.file for row in unsplittable_files]
    )
    non_empty_df = lines_df.filter(should_split & (line != ""))
    parsed_df = with_columns_once(
        non_empty_df, {"fields": parse_text_fields(line, schema)}
    )
    return records_df.filter(~should_split).unionByName(
        parsed_df.select("fields.*", *_FILE_METADATA_SCHEMA.names)
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("bytes"),
        F.col("_metadata.file_block_start").alias("block"),
        file_modification_time().alias("modified"),
    )


def _url_decode_path(path: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)


def _to_business_time(timestamp_col: str) -> Column:
    return from_instant(timestamp_col) + F.lit(BUSINESS_OFFSET)
