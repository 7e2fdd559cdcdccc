"""Tests for Parquet tables, load ledgers and CSV folders."""

from __future__ import annotations

import os
import time
from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.runtime import session_settings
from quotelake.sources.csv_folders import CsvFolder
from quotelake.sources.files import Location
from quotelake.sources.snapshot import Sandbox, open_snapshot
from quotelake.sources.tables import Table
from tests.support import (
    NOON,
    Stop,
    at,
    row_multiset,
    list_data_files,
    make_fact,
    make_facts_df,
    make_df,
    stopped_while_swapping,
    stopped_while_writing,
)

TWO_DAY_FACTS = [
    make_fact(1, NOON),
    make_fact(1, NOON),
    make_fact(2, NOON),
    make_fact(3, at(1440)),
]


def keys(table):
    return sorted(key for (key,) in table.read().select("symbol_key").collect())


def test_missing_table_reads_as_empty_but_corrupt_table_raises(lake):
    assert lake.symbols.read().collect() == []
    Path(lake.symbols.path).mkdir(parents=True)
    Path(lake.symbols.path, "part-0.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        lake.symbols.read().collect()


def test_resumed_append_writes_only_missing_rows(spark, lake):
    with stopped_while_writing(lake.minute_facts):
        lake.minute_facts.append(make_facts_df(spark, TWO_DAY_FACTS))
    assert len(keys(lake.minute_facts)) == 2
    lake.minute_facts.append(make_facts_df(spark, TWO_DAY_FACTS), resumed=True)
    assert keys(lake.minute_facts) == [1, 1, 2, 3]


def test_rewrite_clears_target_partition_and_preserves_others(spark, lake):
    table = lake.minute_facts
    table.append(make_facts_df(spark, TWO_DAY_FACTS))
    other_partition_files = list_data_files(f"{table.path}/day=2025-01-03")
    table.rewrite(table.read().filter("symbol_key > 5"), [NOON.date()])
    assert keys(table) == [3]
    assert other_partition_files <= list_data_files(table.path)
    assert not list_data_files(f"{table.path}.staging")


def test_rewrite_writes_once_and_backs_up_replaced_files(spark, lake, monkeypatch):
    def spy_write(*args, original_write=Table._write):
        writes.append(original_write(*args))

    table, writes = lake.minute_facts, []
    table.append(make_facts_df(spark, TWO_DAY_FACTS))
    monkeypatch.setattr(Table, "_write", spy_write)
    with stopped_while_swapping(table, after=3):
        table.rewrite(table.revise().distinct())
    assert keys(table) == [1, 2, 3]
    table.prepare_to_write()
    assert (len(writes), spark.read.parquet(table.path).count()) == (1, 3)
    assert (
        spark.read.parquet(*map(str, list_data_files(f"{table.path}.replaced"))).count()
        == 4
    )


def test_latest_folder_returns_last_non_empty_partition(spark, lake):
    table = lake.minute_facts
    assert table.latest_folder().isEmpty()
    table.append(make_facts_df(spark, [*TWO_DAY_FACTS, make_fact(4, at(2880))]))
    table.rewrite(make_facts_df(spark, []), [at(2880).date()])
    assert row_multiset(table.latest_folder(), "symbol_key") == Counter([(3,)])


def test_failed_or_rejected_rewrite_leaves_table_unchanged(spark, lake):
    def failing_check(staged_df):
        raise Stop

    lake.symbols.append(make_df(spark, schemas.SYMBOL, [(1,), (2,)]))
    files_before = list_data_files(lake.symbols.path)
    with pytest.raises(Exception, match="made up"):
        lake.symbols.rewrite(
            lake.symbols.read().filter(F.raise_error("made up").isNull())
        )
    with pytest.raises(Stop):
        lake.symbols.rewrite(lake.symbols.read().limit(1), check=failing_check)
    assert list_data_files(lake.symbols.path) == files_before
    assert keys(lake.symbols) == [1, 2]


@pytest.mark.parametrize("moves", [0, 1])
@pytest.mark.parametrize("name", ["minute_facts", "symbols"])
def test_interrupted_rewrite_is_readable_and_completed_by_next_writer(
    spark, lake, name, moves
):
    table = getattr(lake, name)
    table.append(make_facts_df(spark, TWO_DAY_FACTS))
    with stopped_while_writing(table):
        table.upsert(
            make_facts_df(spark, [make_fact(1, NOON), make_fact(4, NOON)]),
            ["symbol_key"],
        )
    assert keys(table) == [1, 1, 2, 3]
    with stopped_while_swapping(table, moves):
        table.upsert(
            make_facts_df(spark, [make_fact(1, NOON), make_fact(4, NOON)]),
            ["symbol_key"],
        )
    assert keys(table) == [1, 2, 3, 4]
    table.append(make_facts_df(spark, [make_fact(5, NOON)]))
    assert keys(table) == [1, 2, 3, 4, 5]
    assert spark.read.parquet(table.path).count() == 5


def test_legacy_parquet_layout_applies_per_table(spark, lake):
    def write_and_get_physical_type(name, legacy):
        table = lake.table(name, StructType.fromDDL("amount decimal(9,2)"))
        replace(table, legacy_layout=legacy).append(
            make_df(spark, table.schema, [(Decimal(1),)])
        )
        return (
            pq.read_metadata(list_data_files(table.path).pop())
            .schema.column(0)
            .physical_type
        )

    assert write_and_get_physical_type("old", legacy=True) == "FIXED_LEN_BYTE_ARRAY"
    assert write_and_get_physical_type("new", legacy=False) == "INT32"


def test_unfinished_load_resumes_with_original_claims(spark, lake):
    unit_schema = StructType.fromDDL("name string, attempt int")
    ledger = lake.ledger("job", unit_schema, ["name"])
    ledger.finish(ledger.claim(make_df(spark, unit_schema, [("a", 1)])))
    assert not ledger.claim(make_df(spark, unit_schema, [("a", 2), ("b", 2)])).resumed
    retry = ledger.claim(make_df(spark, unit_schema, [("a", 3), ("b", 3), ("c", 3)]))
    assert retry.resumed and row_multiset(retry.units.rows) == Counter(
        [("b", 2), ("c", 3)]
    )
    assert row_multiset(
        ledger.claims.read(F.col("load_no") < retry.number), "name"
    ) == Counter([("a",)])
    ledger.finish(retry)
    assert ledger.claim(make_df(spark, unit_schema, [("c", 4)])).is_empty


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    file = tmp_path / "2025" / "a b+c=é.csv"
    file.parent.mkdir()
    lines = [f"line {i}" if i % 7 else "" for i in range(1, 2000)]
    file.write_bytes("\r\n".join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = row_multiset(
            CsvFolder(spark, str(tmp_path), header=True).lines().drop("modified_at")
        )
    assert actual == Counter(
        ("2025/a b+c=é.csv", *line) for line in enumerate(lines, 1)
    )


def test_external_csv_supports_multiline_records(spark, tmp_path):
    (tmp_path / "raw.csv").write_bytes(b'"a\nb","say ""c\\"""\r\n nan ,\r\n')
    folder = CsvFolder(spark, str(tmp_path / "raw.csv"), header=False)
    records_df = folder.records(StructType.fromDDL("x string, y string")).drop(
        "modified_at"
    )
    expected = [("raw.csv", 1, "a\nb", 'say "c\\"'), ("raw.csv", 2, " nan ", None)]
    assert row_multiset(records_df) == Counter(expected)


def test_large_external_csv_is_split_unless_it_has_multiline_records(spark, tmp_path):
    def read_records():
        def add_partition_id(df):
            return df.withColumn("task", F.spark_partition_id())

        folder = CsvFolder(spark, str(tmp_path), header=False)
        return folder.records(
            StructType.fromDDL("x string, y string"), parse=add_partition_id
        )

    templates = [
        '{},"a, ""b"""\r\n',
        '{},5" disk\n',
        "{}\n\n",
        '"{}\r",b,c\n',
        ' {} ,""\r\n\r\n',
    ]
    plain_csv = "".join(templates[i % 5].format(i) for i in range(500))
    (tmp_path / "plain é.csv").write_bytes(plain_csv.encode())
    (tmp_path / "spanning é.csv").write_bytes(
        f'{plain_csv}"a\nb",c\n{plain_csv}'.encode()
    )
    unsplit_rows = row_multiset(read_records().drop("task"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        split_df = read_records()
    assert (
        row_multiset(split_df.drop("task")) == unsplit_rows
        and unsplit_rows.total() == 1501
    )
    tasks_per_file = Counter(
        key for key, _ in row_multiset(split_df, "object_key", "task")
    )
    assert tasks_per_file["plain é.csv"] > 3 and tasks_per_file["spanning é.csv"] == 1


def test_part_files_read_as_one_object_with_single_header(spark, lake):
    df = spark.range(40).withColumn("coin_name", F.concat(F.lit("n"), "id"))
    lake.bronze.write(
        df, ["coin_name"], {"file": F.lit("a:b.csv")}, F.col("id") % 8, ["id"]
    )
    assert len(list_data_files(lake.bronze.path)) > 1
    lines = lake.bronze.lines().orderBy("line_no").collect()
    assert {line.object_key for line in lines} == {"a:b.csv"}
    assert len({line.line_no for line in lines}) == 41
    assert (lines[0].line_no, lines[0].line_text) == (1, "name")
    assert {line.line_text for line in lines[1:]} == {f"n{i}" for i in range(40)}


def test_bookmark_skips_processed_files_but_includes_late_arrivals(lake):
    def upload(name, age_seconds):
        file = Path(lake.raw.path, name)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(name)
        os.utime(file, (0, 1_700_000_000 - age_seconds))

    def read_new_object_keys():
        with lake.bookmark("job", lake.raw).new_files() as files:
            return "".join(
                sorted(line.object_key for line in lake.raw.lines(files).collect())
            )

    upload("a", age_seconds=2)
    upload("c", age_seconds=0)
    assert read_new_object_keys() == "ac"
    assert read_new_object_keys() == ""
    upload("b", age_seconds=1)
    with pytest.raises(Stop), lake.bookmark("job", lake.raw).new_files():
        raise Stop
    assert read_new_object_keys() == "b"
    assert read_new_object_keys() == ""


@pytest.mark.parametrize("dated_folders", [True, False])
def test_incremental_run_with_large_history_lists_and_records_only_new_files(
    lake, monkeypatch, dated_folders
):
    def upload(name):
        Path(lake.bronze.path, name).parent.mkdir(parents=True, exist_ok=True)
        Path(lake.bronze.path, name).write_text("header")

    def read_new_object_keys():
        listed_files.clear()
        with lake.bookmark("job", lake.bronze).new_files() as files:
            return files and sorted(
                line.object_key for line in lake.bronze.lines(files).collect()
            )

    def spy_load_all(location, reader, files=None, original_load_all=Location.load_all):
        listed_files.extend(original_load_all(location, reader, files).inputFiles())
        return original_load_all(location, reader, files)

    listed_files = []
    today_key = f"feed/{date.today():%Y/%m/%d}/a[1].csv"
    late_key = "feed/2024/01/07/late.csv"
    clock = SimpleNamespace(time=lambda now=time.time(): now)
    monkeypatch.setattr("quotelake.sources.bookmark.time", clock)
    monkeypatch.setattr(Location, "dates_its_folders", dated_folders)
    for day in range(1, 26):
        for i in range(400):
            upload(f"feed/2024/01/{day:02}/{i % 2}/{i}.csv")
        os.utime(Path(lake.bronze.path, f"feed/2024/01/{day:02}"), (0, 1_700_000_000))
    assert read_new_object_keys() is None
    bookmark_files = list_data_files(lake.path("bookmarks"))
    monkeypatch.setattr(Location, "load_all", spy_load_all)

    upload(today_key)
    upload("feed/loose.csv")
    assert read_new_object_keys() == [today_key, "feed/loose.csv"]
    assert len(set(listed_files)) == 2 and bookmark_files < list_data_files(
        lake.path("bookmarks")
    )

    upload(late_key)
    os.utime(Path(lake.bronze.path, late_key), (0, 1_600_000_000))
    if not dated_folders:
        clock.time = lambda now=clock.time(): now + 86_400
    assert read_new_object_keys() == [late_key]
    assert read_new_object_keys() == []

    upload("feed/2024/01/09/1/deep.csv")
    clock.time = lambda now=clock.time(): now + 7 * 86_400
    assert read_new_object_keys() == ["feed/2024/01/09/1/deep.csv"]


def test_bookmarked_file_is_not_opened(spark, lake):
    table = lake.minute_facts
    table.append(make_facts_df(spark, [make_fact(1, NOON)]))
    [old_file] = list_data_files(table.path)
    old_file.write_text("made up: not a Parquet file")
    with lake.bookmark("job", table).new_files():
        table.append(make_facts_df(spark, [make_fact(2, NOON)]))
    with lake.bookmark("job", table).new_files() as files:
        assert row_multiset(table.read(files=files), "symbol_key") == Counter([(2,)])


def test_ledger_compaction_preserves_all_claimed_units(spark, lake, monkeypatch):
    monkeypatch.setattr("quotelake.sources.ledger.LOADS_BETWEEN_MERGES", 2)
    unit_schema = StructType.fromDDL("crawl timestamp_ntz")
    ledger = lake.ledger("job", unit_schema, ["crawl"])
    for minute in (0, 5):
        ledger.finish(ledger.claim(make_df(spark, unit_schema, [(at(minute),)])))
    assert len(list_data_files(ledger.claims.path)) == 1
    load = ledger.claim(
        make_df(spark, unit_schema, [(at(minute),) for minute in (0, 1e-6, 5)])
    )
    assert row_multiset(load.units.rows) == Counter([(at(1e-6),)])


def test_sandbox_cannot_write_to_snapshot_tables(spark, lake):
    lake.symbols.append(make_df(spark, schemas.SYMBOL, [(1,)]))
    sandbox = Sandbox(spark, symbols=open_snapshot(spark, lake.root).symbols)
    with pytest.raises(PermissionError):
        sandbox.symbols.rewrite(sandbox.symbols.read().limit(0))
    assert keys(sandbox.symbols) == [1]
