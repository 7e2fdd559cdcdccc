"""Tests for open-ended reports, using small inputs with hand-computed expected results."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest

from quotelake import schemas
from quotelake.analytics import listing, market, trends
from quotelake.analytics.queries import find_supply_changes
from quotelake.models.shared_keys import with_series_no
from quotelake.quality import identities, prices, raw, star, timeliness
from quotelake.runtime import empty_dataframe, session_settings
from tests.support import NOON, at, row_multiset, make_fact, make_facts_df, make_df

DAY, WEEK = 1440, 7 * 1440
CRAWL_TIME = "2025:01:02-12:00:00"


def test_cohorts_contain_only_new_coins_and_include_zero_retention_weeks(spark):
    weeks_listed = {1: [0, 1, 2], 2: [0, 2], 3: [0], 4: [1]}
    rows = [
        make_fact(key, at(5 + week * WEEK))
        for key, weeks in weeks_listed.items()
        for week in weeks
    ]
    first_cohort = date(2024, 12, 30)
    second_cohort = date(2025, 1, 6)
    assert sorted(
        row_multiset(
            listing.retention(make_facts_df(spark, [make_fact(1, NOON), *rows]))
        )
    ) == [
        (first_cohort, 0, 2, 2, 1.0),
        (first_cohort, 1, 0, 2, 0.0),
        (first_cohort, 2, 1, 2, 0.5),
        (second_cohort, 0, 1, 1, 1.0),
        (second_cohort, 1, 0, 1, 0.0),
    ]
    assert listing.retention(make_facts_df(spark, [])).isEmpty()


@pytest.mark.parametrize("tasks", ["1", "2"], ids=["long periods", "one crowded key"])
def test_price_change_baseline_is_max_price_of_latest_crawl_within_tolerance(
    spark, tasks
):
    def compute_pct_change(key, time, price, hours):
        as_of = time - timedelta(hours=hours)
        candidates = [
            (t, p)
            for k, t, p in rows
            if k == key and as_of - timedelta(minutes=30) <= t <= as_of
        ]
        return 100 * (price / max(candidates)[1] - 1) if candidates else None

    # Ten weeks of crawls around midnight, on both sides of the 30-minute lookback tolerance.
    rng = random.Random(1)
    minutes = [659, 660, 689, 690, 719, 720, 750, 751, 780]
    times = [at(day * DAY + minute) for day in range(70) for minute in minutes]
    rows = [
        (key, rng.choice(times), rng.randint(1, 4) / 2) for key in [1] * 900 + [2] * 300
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        changes_df = trends.signed_changes(
            make_facts_df(spark, [make_fact(*row) for row in rows])
        )
    expected = [
        (*row, *(compute_pct_change(*row, hours) for hours in (1, 24, 168)))
        for row in set(rows)
    ]
    assert row_multiset(changes_df) == Counter(expected)


def test_price_changes_exclude_null_keys_null_timestamps_and_invalid_prices(spark):
    invalid_price_rows = [
        make_fact(1, at(5), price) for price in (None, 0.0, -1.0, math.inf, math.nan)
    ]
    incomplete_rows = [
        make_fact(None, NOON),
        make_fact(None, at(60)),
        make_fact(1, NOON, tick_time=None),
    ]
    rows = [
        make_fact(1, NOON),
        make_fact(1, NOON),
        make_fact(1, at(65), 1.5),
        *invalid_price_rows,
        *incomplete_rows,
    ]
    assert row_multiset(trends.signed_changes(make_facts_df(spark, rows))) == {
        (1, NOON, 1.0, None, None, None): 1,
        (1, at(65), 1.5, 50.0, None, None): 1,
    }
    assert trends.signed_changes(make_facts_df(spark, [])).isEmpty()
    assert trends.signed_changes(empty_dataframe(spark, schemas.MINUTE_FACT)).isEmpty()


def test_coins_sharing_a_key_do_not_cause_false_supply_changes(spark):
    rows = []
    for day, supply in enumerate([8e8, 8e8, 8.8e8, 8.8e8]):
        rows.append(make_fact(1, at(day * DAY + day % 2), 46.0, circulating_supply=3e6))
        rows.append(
            make_fact(1, at(day * DAY + 1 - day % 2), 0.5, circulating_supply=supply)
        )
        rows.append(
            make_fact(2, at(day * DAY), circulating_supply=100.0 if day < 3 else 25.0)
        )
    rows += [
        make_fact(3, NOON, circulating_supply=9.0),
        make_fact(3, at(3 * DAY), circulating_supply=1.0),
    ]
    symbols_df = make_df(
        spark, schemas.SYMBOL, [(1, "a", "x"), (1, "b", "x"), (2, "c", "y")]
    )
    changes_df = listing.detect_supply_changes(
        with_series_no(make_facts_df(spark, rows), symbols_df)
    )
    actual = row_multiset(changes_df, "symbol_key", "day", "supply_ratio")
    assert actual == Counter([(1, date(2025, 1, 4), 1.1), (2, date(2025, 1, 5), 0.25)])


def test_sample_has_no_false_supply_changes_from_shared_keys(spark, sample):
    ratios = [
        ratio
        for (ratio,) in row_multiset(find_supply_changes(spark, sample), "supply_ratio")
    ]
    assert ratios and 0.5 < min(ratios) <= max(ratios) < 2


def test_decimal_shift_is_attributed_to_changed_measure(spark):
    def make_quote(key, minute, price=2.0, cap=200.0, supply=100.0):
        return make_fact(
            key, at(minute), price, market_cap=cap, circulating_supply=supply
        )

    rows = [
        make_quote(1, 0),
        make_quote(1, 5, cap=2000.0),
        *[make_quote(1, 10, price=0.02)] * 2,
    ]
    rows += [
        make_quote(1, DAY, supply=1000.0),
        make_quote(1, 15, cap=600.0),
        make_quote(2, 0, price=20.0),
    ]
    shifts_df = prices.detect_decimal_shifts(make_facts_df(spark, rows))
    assert set(row_multiset(shifts_df, "tick_time", *shifts_df.columns[-4:])) == {
        (at(5), "market_cap", 1, 200.0, 1),
        (at(10), "price", -2, 2.0, 2),
        (at(DAY), "circulating_supply", 1, 100.0, 1),
        (NOON, None, None, None, 1),
    }


def test_raw_file_profile_reports_duplicates_and_filename_mismatches(spark):
    symbols_by_file = {
        "20250102-120000.csv": "aab",
        "20250102-120500.csv": "c",
        "0 copy.csv": "abd",
    }
    lines = [
        (file, n, CRAWL_TIME, symbol)
        for file, symbols in symbols_by_file.items()
        for n, symbol in enumerate(symbols)
    ]
    assert sorted(
        row_multiset(raw.profile_files(make_df(spark, schemas.RAW_LINE, lines)))
    ) == [
        ("0 copy.csv", 3, 0, 2, NOON, True),
        ("20250102-120000.csv", 3, 1, 0, NOON, False),
        ("20250102-120500.csv", 1, 0, 0, NOON, True),
    ]


def test_warehouse_reconciliation_classifies_each_mismatch_type(spark):
    quotes_by_status = {
        "ok": [(1, 0.1), (2, 0.1)],
        "missing": [],
        "partial": [(1, 0.1)],
        "unknown": [(1, 0.1), (2, 0.1), (3, 0.1)],
        "rounded": [(1, 0.10000000149011612), (2, 0.1)],
        "repeated": [(1, 0.1), (1, 0.1), (2, 0.1)],
    }
    times = {status: at(5 * i) for i, status in enumerate(quotes_by_status)}
    gold_df = make_facts_df(
        spark, [make_fact(key, time, 0.1) for time in times.values() for key in (1, 2)]
    )
    rows = [
        make_fact(key, times[status], price)
        for status in times
        for key, price in quotes_by_status[status]
    ]
    crawls_df = star.compare_warehouse_crawls(
        gold_df, make_df(spark, schemas.WAREHOUSE_FACT, rows)
    )
    assert row_multiset(crawls_df, "status", "tick_time") == Counter(times.items())


def test_load_delay_percentiles_are_exact(spark):
    delay_minutes = [1] * 10 + [5] * 8 + [6, 60]
    facts_df = make_facts_df(
        spark, [make_fact(1, NOON, loaded_at=at(delay)) for delay in delay_minutes]
    )
    [daily_stats] = timeliness.load_delays(facts_df).collect()
    assert (daily_stats.fact_count, daily_stats.on_time_facts) == (20, 18)
    assert [daily_stats[name] for name in timeliness.DELAY_PERCENTILES] == [
        60,
        360,
        3600,
        3600,
    ]


def test_rename_requires_equal_supply_similar_price_and_unique_match(spark):
    before = {1: (10.0, 7.0), 3: (10.0, 8.0), 5: (10.0, 9.0), 8: (10.0, 6.0)}
    after = {
        2: (11.0, 7.0),
        4: (30.0, 8.0),
        6: (10.0, 9.0),
        7: (10.0, 9.0),
        9: (10.0, 6.5),
    }
    rows = [
        make_fact(key, time, price, circulating_supply=supply)
        for time, quotes in ((NOON, before), (at(5), after))
        for key, (price, supply) in quotes.items()
    ]
    symbols_df = make_df(spark, schemas.SYMBOL, [(1, "a", "old"), (2, "b", "new")])
    assert row_multiset(
        identities.detect_renames(make_facts_df(spark, rows), symbols_df)
    ) == {(1, 2, "old", "new", at(5), 7.0, 1.1): 1}


def test_breadth_compares_each_close_with_previous_day(spark):
    rows = [make_fact(key, NOON, 2.0, market_cap=5.0) for key in (1, 2, 3)]
    closes = {1: (3.0, 60.0), 2: (1.0, 20.0), 3: (2.0, 10.0), 4: (9.0, 10.0)}
    rows += [
        make_fact(key, at(DAY), price, market_cap=cap)
        for key, (price, cap) in closes.items()
    ]
    first_day, second_day = sorted(
        row_multiset(
            market.breadth(
                make_facts_df(spark, [*rows, make_fact(1, at(DAY - 5), 0.5)])
            )
        )
    )
    assert first_day[1:] == (3, 0, 0, 0, pytest.approx(1 / 3))
    assert second_day[1:] == (4, 1, 1, 1, pytest.approx(0.42))
