"""Tests for reading from and publishing to the JDBC warehouse."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from quotelake import schemas
from quotelake.sources.warehouse import (
    DIM_SYMBOL,
    FACT_DAY,
    FACT_MINUTE,
)
from tests.support import (
    NOON,
    at,
    row_multiset,
    make_fact,
    make_facts_df,
    make_df,
)


def test_append_inserts_rows_once_when_task_commits_twice(
    spark, warehouse, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(self, url, table, mode, properties):
        for _ in range(2 if mode == "append" else 1):
            original_jdbc(self, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    rows = [(1, "a", "same"), (1, "a", "same"), (1, "a", "same "), (2**40, None, None)]
    warehouse.append(DIM_SYMBOL, make_df(spark, schemas.SYMBOL, rows))
    assert row_multiset(warehouse.read(DIM_SYMBOL)) == Counter(rows)


def test_replace_preserves_column_types_and_is_atomic(spark, warehouse):
    warehouse.replace(DIM_SYMBOL, make_df(spark, schemas.SYMBOL, [(1, "a", "🚀" * 50)]))
    with pytest.raises(Exception, match="truncation"):
        warehouse.replace(
            DIM_SYMBOL, make_df(spark, schemas.SYMBOL, [(2, "b", "x" * 200)])
        )
    warehouse.create_tables()
    assert row_multiset(warehouse.read(DIM_SYMBOL)) == Counter([(1, "a", "🚀" * 50)])


def test_upsert_matches_existing_table_columns_by_case_insensitive_name(
    spark, warehouse
):
    warehouse._execute(
        "DROP TABLE fact_day_price",
        """CREATE TABLE fact_day_price (
               "Day" DATE, avg_volume_24h_by_day FLOAT, avg_price_by_day FLOAT, symbol_key INT)""",
    )
    for price in (1.0, 2.0):
        df = make_df(spark, schemas.DAILY_FACT, [(7, NOON.date(), price, 9.0)])
        warehouse.upsert(FACT_DAY, df, ["symbol_key", "day"])
    assert row_multiset(warehouse.read(FACT_DAY)) == Counter(
        [(7, NOON.date(), 2.0, 9.0)]
    )


def test_single_day_read_is_partitioned_and_filtered_by_time_range(spark, warehouse):
    keys = [None, -5, 0, 30_000_000, 50_000_000, 99_999_999, 2**40]
    rows = [make_fact(key, at(minute)) for key in keys for minute in (0, 5, 9)]
    warehouse.append(FACT_MINUTE, make_facts_df(spark, rows))
    result_df = replace(warehouse, connections=4).read(
        FACT_MINUTE, [20250102], (at(1e-6), at(5))
    )
    assert result_df.rdd.getNumPartitions() == 4
    assert row_multiset(result_df, "symbol_key", "tick_time") == Counter(
        (key, at(5)) for key in keys
    )
