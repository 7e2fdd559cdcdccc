"""Tests for data cleaning, key generation and timestamp expressions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from quotelake.functions import clock, repairs
from quotelake.functions.keys import symbol_key
from tests.support import make_df

# Synthetic test data: rejected input strings mapped to their expected output after repair.
REPAIR_CASES = {
    repairs.repair_dollars: {
        "$1.2K": "$1.2e3",
        "3B": "$3e9",
        "$1.25B$1,250,000,017": "$1,250,000,017",
        "--": "",
        "$7.5\xa0": "$7.5",
        "N/A": "",
        "€3,10": "€3,10",
        "$4.5d": "$4.5d",
        "$": "$",
        None: None,
        "1,234.5": "$1,234.5",
        "3,10": "3,10",
        "1.234,56": "1.234,56",
        "$1,5K": "$1,5K",
    },
    repairs.repair_percent: {
        "<0.01%": "0.01%",
        "1,204.50%": "1204.50%",
        "1,5%": "1,5%",
        "0,125%": "0,125%",
        "-%": "",
    },
    repairs.repair_time: {"2025-01-21T10:05:00": "2025:01:21-10:05:00", "noon": "noon"},
}


@pytest.mark.parametrize("repair", REPAIR_CASES)
def test_repairs(spark, repair):
    input_df = make_df(spark, "text string", zip(REPAIR_CASES[repair]))
    assert (
        dict(input_df.select("text", repair(F.col("text"))).collect())
        == REPAIR_CASES[repair]
    )


def test_minimum_hash_value_produces_valid_key(spark):
    number = F.lit(-1206686999).alias("number")
    keyed_df = (
        spark.range(1).select(number).select(F.hash("number"), symbol_key(["number"]))
    )
    assert tuple(keyed_df.first()) == (-(2**31), 2**31 % 100_000_000)


def test_business_time_is_seven_hours_ahead_of_utc():
    aware_time = datetime(2024, 12, 31, 12, tzinfo=timezone(timedelta(hours=-5)))
    assert clock.business_time(aware_time) == datetime(2025, 1, 1)
    assert clock.business_time(datetime(2024, 12, 31, 17)) == datetime(2025, 1, 1)


@pytest.mark.parametrize(
    "time",
    [
        datetime(2024, 3, 10, 2, 34, 5, 6),
        datetime(2024, 11, 3, 1, 34),
        datetime(1969, 1, 1, 9, 30),
    ],
)
def test_time_arithmetic_ignores_session_time_zone(spark, time):
    time_col = clock.timestamp_ntz_literal(time)
    result_df = spark.range(1).select(
        clock.floor_time(time_col, timedelta(minutes=15)),
        clock.hour_from_number(clock.hour_number(time_col)),
        clock.from_instant(clock.as_instant(time_col)),
        clock.listing_time_text(time_col),
        clock.crawl_file_name(time_col),
    )
    hour = clock.start_of_hour(time)
    expected_strings = f"{time:%Y:%m:%d-%H:%M:%S}", f"{time:%Y%m%d-%H%M%S}.csv"
    assert tuple(result_df.first()) == (
        hour.replace(minute=30),
        hour,
        time,
        *expected_strings,
    )
