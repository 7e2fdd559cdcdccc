"""Tests for batch job output and for retries without data loss or duplicates."""

from __future__ import annotations

import csv
from collections import Counter
from datetime import date

import pytest

from quotelake import schemas
from quotelake.plans import dimensions, maintenance
from quotelake.plans.queries import assign_unique_symbol_keys
from quotelake.sources.snapshot import open_snapshot
from tests.compare import connect
from tests.support import (
    NOON,
    at,
    row_multiset,
    list_data_files,
    make_fact,
    make_facts_df,
    make_df,
    stopped_while_swapping,
    stopped_while_writing,
)

HEADER = "time,symbol,name,price,1h%,24h%,7d%,market_cap,volume_24h,circulating_supply"


def append_pages(lake, *pages):
    lake.pages.append(make_df(lake.spark, schemas.PAGE, pages))


def read_output_lines(directory):
    files = list_data_files(directory)
    return {
        str(file.parent.relative_to(directory)): file.read_text().splitlines()
        for file in files
    }


def test_dimension_jobs_are_idempotent(spark, lake):
    ticks = [
        (1, NOON, NOON, "a", "b", 2.0),
        (2, at(5), at(-5), "a", "b", 1.0),
        *[(2, NOON)] * 2,
    ]
    lake.silver.append(make_df(spark, schemas.SILVER_TICK, ticks))
    for added_days in (365, 0):
        assert dimensions.fill_calendar(lake).count() == added_days
        dimensions.merge_symbols(lake, lake.silver.read())
        dimensions.merge_latest_quotes(lake, lake.silver.read())
        assert (lake.symbols.read().count(), lake.unnamed_ticks.read().count()) == (
            1,
            2,
        )
        assert row_multiset(lake.latest_quotes.read(), "price") == Counter([(2.0,)])


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_resolves_key_collisions_with_minimal_rekeying(spark, request, lake, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    symbol_rows = (
        connect(snapshot_dir)
        .sql("FROM gold_symbols ORDER BY symbol_key DESC")
        .fetchall()
    )
    old_keys = {
        (name, symbol): key
        for key, symbol, name in symbol_rows
        if None not in (symbol, name)
    }
    coin_by_key = {old_keys[coin]: coin for coin in sorted(old_keys, reverse=True)}
    mapping = assign_unique_symbol_keys(spark, snapshot_dir).collect()
    assert (
        len(mapping)
        == len({coin.new_key for coin in mapping})
        == len(old_keys)
        > len(coin_by_key)
    )
    for symbol, name, old_key, new_key, rekeyed in mapping:
        assert (old_key, rekeyed) == (
            old_keys[name, symbol],
            coin_by_key[old_key] != (name, symbol),
        )
        assert new_key > symbol_rows[0][0] if rekeyed else new_key == old_key

    lake.symbols.append(
        open_snapshot(spark, snapshot_dir).symbols.read().orderBy("symbol")
    )
    dimensions.rekey_symbols(lake)
    assert set(lake.key_mapping.read().collect()) == set(mapping)
    assert row_multiset(lake.unique_symbols.read(), "symbol_key") == Counter(
        (c.new_key,) for c in mapping
    )


def test_deduplication_recovers_from_interrupted_runs(spark, lake):
    table = lake.minute_facts
    table.append(
        make_facts_df(
            spark,
            [
                make_fact(1, NOON, 1.0),
                make_fact(1, NOON, 2.0),
                make_fact(2, NOON, None),
            ],
        )
    )
    with stopped_while_writing(table):
        maintenance.deduplicate_facts(table)
    with stopped_while_swapping(table):
        maintenance.deduplicate_facts(table)
    maintenance.deduplicate_facts(table)
    assert row_multiset(table.read(), "price", "source_rows") == Counter(
        [(2.0, 2), (None, 1)]
    )


def test_compacts_only_closed_day_partitions(spark, lake):
    table = lake.minute_facts
    for _ in range(4):
        table.append(
            make_facts_df(
                spark, [make_fact(key, at(m)) for key in range(20) for m in (0, 1440)]
            )
        )
    closed_partition, open_partition = (
        f"{table.path}/day=2025-01-0{day}" for day in (2, 3)
    )
    expected_rows = row_multiset(table.read())
    open_partition_files = list_data_files(open_partition)

    half_size = (
        sum(file.stat().st_size for file in list_data_files(closed_partition)) // 2 + 1
    )
    assert maintenance.compact(table, target_bytes=half_size) == date(2025, 1, 3)
    assert len(list_data_files(closed_partition)) == 2
    with stopped_while_writing(table):
        maintenance.compact(table)
    with stopped_while_swapping(table):
        maintenance.compact(table)
    maintenance.compact(table)
    compacted_files = list_data_files(closed_partition)
    maintenance.compact(table)
    assert (
        len(compacted_files) == 1
        and list_data_files(table.path) == compacted_files | open_partition_files
    )
    assert row_multiset(table.read()) == expected_rows
