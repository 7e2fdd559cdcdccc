"""JDBC access to the relational warehouse.

Spark's JDBC writer commits once per task, so a retried task would insert duplicates. Rows are
therefore written to a staging table first and then inserted into the target, either in a single
transaction or, for large fact loads, in one transaction per day.
"""

from __future__ import annotations

import hashlib
import math
import sys
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce
from itertools import pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.functions.clock import DAY, day_of, midnight
from quotelake.functions.keys import SYMBOL_KEY_SPACE
from quotelake.runtime import materialize_with_metrics, empty_dataframe

# Maximum length of a warehouse text column, in characters.
MAX_TEXT_LENGTH = 50
# Fact loads that exceed either limit are committed one day at a time.
TRANSACTION_ROWS, TRANSACTION_DAYS = 1_000_000, 64

# Tables are loaded in parallel, but concurrent DDL can deadlock on the database catalog.
_CATALOG_LOCK = threading.Lock()

# Derby supports neither infinities nor NaN, so the most extreme finite doubles act as sentinels.
_MAX_DOUBLE = sys.float_info.max
_DERBY_SENTINELS = [
    (math.inf, _MAX_DOUBLE),
    (-math.inf, -_MAX_DOUBLE),
    (math.nan, math.nextafter(_MAX_DOUBLE, 0)),
]


@dataclass(frozen=True)
class WarehouseTable:
    """The name and schema of a warehouse table.

    Fact table reads are partitioned on `day_column`. A fact's day is the date of `dated_by`.
    """

    name: str
    schema: StructType
    day_column: str | None = None
    dated_by: str | None = None


DIM_DATE = WarehouseTable("dim_date", schemas.CALENDAR)
DIM_SYMBOL = WarehouseTable("dim_symbol", schemas.SYMBOL)
FACT_MINUTE = WarehouseTable(
    "fact_minute_price", schemas.WAREHOUSE_FACT, "date_key", "tick_time"
)
FACT_HOUR = WarehouseTable("fact_hour_price", schemas.HOURLY_FACT, "day", "day")
FACT_DAY = WarehouseTable("fact_day_price", schemas.DAILY_FACT, "day", "day")
TABLES = (DIM_DATE, DIM_SYMBOL, FACT_MINUTE, FACT_HOUR, FACT_DAY)


class _StagedUpload(NamedTuple):
    """A populated `staging` table and the `insert` statement that copies it to the target."""

    staging: str
    insert: str
    count: int
    days: list[date | None]


@dataclass(frozen=True)
class Warehouse:
    """A client for the five warehouse tables. Input and output DataFrames use lake column names.

    `properties` are passed to the JDBC connection, `connections` limits how many tasks use the
    database concurrently, and `prefix` is prepended to every table name, e.g. to select a schema.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    prefix: str = ""

    @property
    def identity(self) -> str:
        """A short hash that identifies this warehouse without exposing its URL."""
        return hashlib.sha256(f"{self.url} {self.prefix}".encode()).hexdigest()[:12]

    def create_tables(self, tables: Sequence[WarehouseTable] = TABLES) -> None:
        """Create any missing tables. Existing tables keep their rows and column types."""
        # Derby measures text in UTF-16 code units, and one character can take two.
        width = MAX_TEXT_LENGTH * (2 if self._is_derby else 1)
        for table in tables:
            empty_df = _with_external_names(empty_dataframe(self.spark, table.schema))
            text_columns = [
                f"{name} VARCHAR({width})"
                for name, dtype in empty_df.dtypes
                if dtype == "string"
            ]
            options = (
                {"createTableColumnTypes": ", ".join(text_columns)}
                if text_columns
                else {}
            )
            with _CATALOG_LOCK:
                empty_df.write.jdbc(
                    self.url, self._name(table), "ignore", self._options(**options)
                )

    def describe(self, tables: Sequence[WarehouseTable] = TABLES) -> DataFrame:
        """Return each table's name, column names and row count, as reported by the database."""

        def describe_table(table: WarehouseTable) -> DataFrame:
            return self._count(self._name(table)).select(
                F.lit(table.name).alias("table_name"),
                F.lit(",".join(self._stored_names(table)).lower()).alias(
                    "column_names"
                ),
                "row_count",
            )

        return reduce(DataFrame.unionByName, map(describe_table, tables))

    def distinct(
        self, table: WarehouseTable, *columns: str, days: Sequence | None = None
    ) -> DataFrame:
        """Run SELECT DISTINCT on `columns` in the database; `days` works as in `read`."""
        sql = (
            f"SELECT DISTINCT {self._columns(table, columns)} FROM {self._name(table)}"
        )
        if days:
            sql += f" WHERE {_ranges(self._columns(table, [table.day_column]), days, 1)[0]}"
        return self._query(sql).toDF(*columns)

    def read(
        self,
        table: WarehouseTable,
        days: Sequence | None = None,
        time_range: tuple[datetime, datetime] | None = None,
    ) -> DataFrame:
        """Read a table in parallel. Facts are split by day and key, so one day is parallelized too.

        `days` contains `day_column` values and limits a fact table to the ranges that cover them.
        `time_range` limits the minute fact table to an inclusive range of tick times.
        """
        partitioning = {}
        if table.day_column:
            if days is None:
                days = [
                    day for (day,) in self.distinct(table, table.day_column).collect()
                ]
            if not days:
                return empty_dataframe(self.spark, table.schema)
            partitioning = {"predicates": self._shares(table, days, time_range)}
        elif "symbol_key" in table.schema.names:
            bounds = {"lowerBound": 0, "upperBound": SYMBOL_KEY_SPACE}
            partitioning = {
                "column": "symbol_key",
                "numPartitions": self.connections,
                **bounds,
            }
        options = self._options()
        df = self.spark.read.jdbc(
            self.url, self._name(table), properties=options, **partitioning
        )
        columns = [
            F.col(_external_name(name)).alias(name) for name in table.schema.names
        ]
        replacements = [(sentinel, value) for value, sentinel in self._stand_ins]
        return _replace_doubles(df.select(columns).to(table.schema), replacements)

    def append(self, table: WarehouseTable, df: DataFrame) -> None:
        """Append each row of `df` once. After a failure, each day has all its new rows or none."""
        with self._uploaded(table, df) as upload:
            for days in self._portions(table, upload, upload.days) if upload else []:
                self._execute(self._insert(table, upload, days))

    def replace(
        self, table: WarehouseTable, df: DataFrame, days: Sequence[date] | None = None
    ) -> None:
        """Overwrite the table, or only the given `days`, with `df`, preserving column types."""
        with self._uploaded(table, df) as upload:
            for batch_days in (
                [None] if days is None else self._portions(table, upload, days)
            ):
                inserts = [self._insert(table, upload, batch_days)] if upload else []
                self._execute(self._delete(table, batch_days), *inserts)

    def upsert(self, table: WarehouseTable, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` by `keys`, searching for matches only on the days present in `df`."""
        target = self._name(table)
        join_conditions = [
            f"s.{_quote_columns([key])} = {target}.{self._columns(table, [key])}"
            for key in keys
        ]
        with self._uploaded(table, df) as upload:
            if upload:
                self._index(upload, "keys", keys)
                subquery = f"SELECT 1 FROM {upload.staging} s WHERE {' AND '.join(join_conditions)}"
                for days in self._portions(table, upload, upload.days):
                    delete = f"{self._delete(table, days)} AND EXISTS ({subquery})"
                    self._execute(delete, self._insert(table, upload, days))

    def _shares(
        self,
        table: WarehouseTable,
        days: Sequence,
        time_range: tuple[datetime, datetime] | None,
    ) -> list[str]:
        """Build disjoint JDBC partition predicates for the requested facts, one per connection."""
        day_ranges = _ranges(
            self._columns(table, [table.day_column]), days, self.connections // 2 or 1
        )
        key_ranges = _key_range_predicates(
            self._columns(table, ["symbol_key"]), self.connections // len(day_ranges)
        )
        conditions = [day_ranges, key_ranges]
        if time_range:
            start, end = map(self._time_literal, time_range)
            conditions.append(
                [f"{self._columns(table, ['tick_time'])} BETWEEN {start} AND {end}"]
            )
        return [" AND ".join(parts) for parts in product(*conditions)]

    def _portions(
        self, table: WarehouseTable, upload: _StagedUpload | None, days: Sequence
    ) -> list:
        """Split `days` into one batch per transaction; None means all rows of an undated table."""
        if not table.dated_by:
            return [None]
        if len(days) <= TRANSACTION_DAYS and not (
            upload and upload.count > TRANSACTION_ROWS
        ):
            return [days] if days else []
        if upload:
            self._index(upload, "days", [table.dated_by])
        return [[day] for day in days]

    def _index(self, upload: _StagedUpload, name: str, columns: Sequence[str]) -> None:
        index = f"{upload.staging.split('.')[-1]}_{name}"
        with _CATALOG_LOCK:
            self._execute(
                f"CREATE INDEX {index} ON {upload.staging} ({_quote_columns(columns)})"
            )

    def _insert(
        self, table: WarehouseTable, upload: _StagedUpload, days: Sequence | None
    ) -> str:
        if days is None or set(upload.days) <= set(days):
            return upload.insert
        return f"{upload.insert} WHERE {self._on_days(table, _quote_columns([table.dated_by]), days)}"

    def _delete(self, table: WarehouseTable, days: Sequence | None) -> str:
        predicate = "1 = 1"
        if days is not None:
            predicate = self._on_days(
                table, self._columns(table, [table.dated_by]), days
            )
        return f"DELETE FROM {self._name(table)} WHERE ({predicate})"

    def _on_days(
        self, table: WarehouseTable, column: str, days: Sequence[date | None]
    ) -> str:
        def build_day_predicate(day: date | None) -> str:
            if day is None:
                return f"{column} IS NULL"
            if table.schema[table.dated_by].dataType == schemas.DATE:
                return f"{column} = {_sql_literal(day)}"
            start, end = (
                self._time_literal(midnight(day) + offset * DAY) for offset in (0, 1)
            )
            return f"({column} >= {start} AND {column} < {end})"

        return " OR ".join(map(build_day_predicate, days))

    def _time_literal(self, time: datetime) -> str:
        """Format a naive timestamp as Spark stores it (in the JVM time zone for some databases)."""
        jvm = self.spark._jvm
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(self.url)
        local_datetime = getattr(jvm, "java.time.LocalDateTime").parse(time.isoformat())
        return (
            f"'{dialect.convertTimestampNTZToJavaTimestamp(local_datetime).toString()}'"
        )

    @contextmanager
    def _uploaded(
        self, table: WarehouseTable, df: DataFrame
    ) -> Iterator[_StagedUpload | None]:
        """Write `df` to a staging table that is dropped on exit. Yield None if `df` is empty.

        Each row gets a unique ID before the upload, so duplicates from task retries can be
        distinguished from intentional duplicates.
        """
        df = _with_external_names(
            _replace_doubles(df.to(table.schema), self._stand_ins)
        )
        day = day_of(_external_name(table.dated_by) if table.dated_by else F.lit(None))
        df, metrics = materialize_with_metrics(
            df.withColumn("row_id", F.monotonically_increasing_id()),
            count=F.count("*"),
            dated=F.count(day),
            days=F.collect_set(day),
        )
        if not metrics["count"]:
            yield None
            return
        staging = f"{self.prefix}stage_{uuid.uuid4().hex[:16]}"
        options = self._options(numPartitions=str(self.connections))
        with _CATALOG_LOCK:
            df.limit(0).write.jdbc(self.url, staging, "error", options)
        try:
            df.write.jdbc(self.url, staging, "append", options)
            source = staging
            if self._count(staging).first()[0] != metrics["count"]:
                source = f'(SELECT DISTINCT "row_id", {_staging_select_list(table)} FROM {staging}) s'
            target = f"{self._name(table)} ({self._columns(table, table.schema.names)})"
            insert = f"INSERT INTO {target} SELECT {_staging_select_list(table)} FROM {source}"
            null_day = [None] if metrics["dated"] < metrics["count"] else []
            yield _StagedUpload(
                staging, insert, metrics["count"], sorted(metrics["days"]) + null_day
            )
        finally:
            with _CATALOG_LOCK:
                self._execute(f"DROP TABLE {staging}")

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def _stand_ins(self) -> list[tuple[float, float]]:
        return _DERBY_SENTINELS if self._is_derby else []

    def _name(self, table: WarehouseTable) -> str:
        return self.prefix + table.name

    def _stored_names(self, table: WarehouseTable) -> list[str]:
        return self._query(f"SELECT * FROM {self._name(table)}").columns

    def _columns(self, table: WarehouseTable, names: Sequence[str]) -> str:
        """Build a quoted SQL column list that matches the casing used in the database."""
        stored_names = {name.lower(): name for name in self._stored_names(table)}
        return _quote_columns([stored_names[_external_name(name)] for name in names])

    def _options(self, **overrides: str) -> dict[str, str]:
        defaults = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
        }
        return {**defaults, **self.properties, **overrides}

    def _query(self, sql: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, f"({sql}) q", properties=self._options())

    def _count(self, name: str) -> DataFrame:
        count_df = self._query(f"SELECT COUNT(*) AS row_count FROM {name}")
        return count_df.select(F.col("row_count").cast("long").alias("row_count"))

    def _execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


def _external_name(name: str) -> str:
    return schemas.EXTERNAL_NAMES.get(name, name)


def _with_external_names(df: DataFrame) -> DataFrame:
    return df.toDF(*map(_external_name, df.columns))


def _replace_doubles(
    df: DataFrame, replacements: Sequence[tuple[float, float]]
) -> DataFrame:
    def replace_values(name: str) -> Column:
        return F.coalesce(
            *[F.when(F.col(name) == old, new) for old, new in replacements], name
        )

    return df.withColumns(
        {name: replace_values(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def _quote_columns(names: Sequence[str]) -> str:
    return ", ".join(f'"{_external_name(name)}"' for name in names)


def _staging_select_list(table: WarehouseTable) -> str:
    """Build the select list for a staging table, whose text type may not support equality.

    Text is cast to a VARCHAR much wider than the target column, so oversized values fail on
    insert instead of being truncated by the cast.
    """
    return ", ".join(
        (
            f"CAST({name} AS VARCHAR({MAX_TEXT_LENGTH * 100})) AS {name}"
            if dtype == schemas.TEXT
            else name
        )
        for name, dtype in (
            (_quote_columns([field.name]), field.dataType) for field in table.schema
        )
    )


def _sql_literal(day: date | int) -> str:
    return str(day) if isinstance(day, int) else f"'{day}'"


def _ranges(column: str, days: Sequence, max_partitions: int) -> list[str]:
    """Split `days` (dates or date keys) into at most `max_partitions` range predicates."""
    literals = [_sql_literal(day) for day in sorted(days)]
    chunk_size = -(-len(literals) // max_partitions)
    chunks = (
        literals[start : start + chunk_size]
        for start in range(0, len(literals), chunk_size)
    )
    return [f"{column} BETWEEN {chunk[0]} AND {chunk[-1]}" for chunk in chunks]


def _key_range_predicates(column: str, num_partitions: int) -> list[str]:
    """Split the hashed key space into `num_partitions` range predicates.

    Null and out-of-range keys also match exactly one predicate.
    """
    if num_partitions < 2:
        return ["1 = 1"]
    bounds = [SYMBOL_KEY_SPACE * i // num_partitions for i in range(1, num_partitions)]
    inner = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"({column} < {bounds[0]} OR {column} IS NULL)",
        *inner,
        f"{column} >= {bounds[-1]}",
    ]
