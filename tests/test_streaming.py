"""Tests for streaming output timing, late data handling and recovery from a failed micro-batch."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from quotelake import schemas
from quotelake.streaming import alerts, ingest
from quotelake.streaming.runner import Runner, await_streams
from tests.support import (
    NOON,
    at,
    row_multiset,
    make_fact,
    make_facts_df,
    make_df,
    stopped_while_writing,
)


@pytest.fixture
def runner(lake):
    return Runner(lake.path("checkpoints"))


@pytest.fixture
def feeding(spark, lake, runner):
    """Return a factory for functions that append input rows and run a job until it catches up."""

    def make_batch_runner(job, schema=schemas.MINUTE_FACT):
        source_table = replace(lake.table("feed", schema), append_only=True)

        def run_batch(*rows):
            if rows:
                source_table.append(make_df(spark, schema, rows))
            queries = job(source_table.stream(), lake, runner)
            await_streams(queries)
            return queries

        return run_batch

    return make_batch_runner


def test_deduplication_state_persists_across_restarts_until_expiry(lake, feeding):
    run_batch = feeding(ingest.distinct_ticks, schemas.SILVER_TICK)
    with stopped_while_writing(lake.distinct_ticks):
        run_batch((1, at(2), NOON, "a"), (1, at(2), NOON, "a"), (1, at(2), NOON, "b"))
    run_batch((2, at(1440), NOON, "a"))
    queries = run_batch((3, at(1441), NOON, "c"), (3, at(1441), None, "d"))
    assert row_multiset(lake.distinct_ticks.read(), "symbol") == Counter(zip("ab"))
    assert row_multiset(lake.expired_ticks.read(), "symbol") == Counter(zip("cd"))
    assert queries[0].lastProgress.stateOperators[0].numRowsTotal == 0


def test_silence_alert_waits_for_late_facts_and_is_not_retracted(lake, feeding):
    run_batch = feeding(alerts.silent_coins)
    run_batch(make_fact(1, NOON), make_fact(2, NOON))
    run_batch(make_fact(3, at(1468)))
    run_batch(make_fact(2, at(1440), loaded_at=at(1470)))
    assert lake.silence_alerts.read().isEmpty()
    run_batch(make_fact(1, at(1469)))
    assert row_multiset(lake.silence_alerts.read()) == Counter([(1, NOON, at(1440))])


def test_silence_alert_has_microsecond_precision(lake, feeding):
    def add_micros(time, microseconds):
        return time + timedelta(microseconds=microseconds)

    run_batch = feeding(alerts.silent_coins)
    future_fact = make_fact(
        3, NOON.replace(year=9999), loaded_at=add_micros(at(1470), 500)
    )
    run_batch(
        make_fact(1, add_micros(NOON, 499)),
        make_fact(2, add_micros(NOON, 500)),
        future_fact,
    )
    assert row_multiset(lake.silence_alerts.read()) == {
        (1, add_micros(NOON, 499), add_micros(at(1440), 499)): 1
    }


def test_price_jump_uses_previous_quote_by_event_time(lake, runner, feeding):
    detector = alerts.PriceJumpDetector(lake, runner)
    run_batch = feeding(lambda facts_df, *_: detector.start(facts_df))
    run_batch(
        make_fact(1, NOON, 1.0),
        make_fact(1, at(10), 2.0),
        make_fact(2, NOON, 1.0),
        make_fact(2, at(5), 0.5),
    )
    run_batch(make_fact(1, at(5), 2.0, loaded_at=at(35)))
    assert lake.jump_alerts.read().isEmpty()
    with stopped_while_writing(lake.jump_alerts):
        run_batch(make_fact(1, at(70), 8.0))
    run_batch()
    finalized_alerts = Counter([(at(5), 2.0), (at(5), 0.5)])
    assert (
        row_multiset(lake.jump_alerts.read(), "tick_time", "price_ratio")
        == finalized_alerts
    )
    detector.flush()
    run_batch(make_fact(1, at(131), 1.0))
    detector.flush()
    assert row_multiset(
        lake.jump_alerts.read(), "tick_time", "price_ratio"
    ) - finalized_alerts == {(at(70), 4.0): 1}


def test_bronze_objects_are_ingested_into_silver_exactly_once(lake, runner):
    def upload_and_ingest(name):
        Path(lake.bronze.path, name).write_text("header\n,a\n,a\n")
        await_streams(ingest.bronze_to_silver(lake, runner))

    Path(lake.bronze.path).mkdir(parents=True)
    with stopped_while_writing(lake.silver):
        upload_and_ingest("1.csv")
    upload_and_ingest("2.csv")
    upload_and_ingest("1.csv")
    assert row_multiset(lake.silver.read(), "object_key") == {
        ("1.csv",): 2,
        ("2.csv",): 2,
    }
