"""Generate a small snapshot of edge cases. All names and corrupted values are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quotelake import schemas

COINS = [
    ("aaa", "alpha"),
    ("aab", "alpha"),
    ("aaa", "Alpha"),
    ("aaa", "alpha "),
    ("nan", "null"),
    ("n/a", 'say "hi", twice'),
    ("bs", "back\\slash\\"),
    ("é", "café coin"),
    ("é", "café coin"),
    ("rkt", "🚀" * 50),
    ("rkt2", "🚀" * 51),
    ("￮", "星币星币"),
    ("", ""),
    ("alpha", "aaa"),
    ("two", "two\nlines\r\n"),
    ("ab", "ab"),
    ("up", "ΟΔΥΣΣΕΙΑ coin"),
    ("low", "οδυσσεια coins"),
    ("long", " ".join(map(str, range(300)))),
    ("long2", " ".join(map(str, range(20, 310)))),
    (None, "nameless"),
    ("lone", None),
    (None, None),
]
EDGE_CASE_NUMBERS = [None, 0.0, -1.0, math.nan, math.inf, -math.inf, 1e-11, 4e17]
DELAYS = [
    timedelta(minutes=m)
    for m in (2, 2, 2, 2, 2, 2, 10, 30, 30.001, 70, 1440, 1441, -3000)
]

RAW_TIMES = [
    None,
    "",
    "2024:03:10-02:30:00",
    "2025:02:30-10:05:00",
    "2025:01:02-24:00:00",
    "2025:01:02-10:00:60",
    "2025-01-02 10:05:00",
    "2025:1:2-10:05:00",
    " 2025:01:02-10:05:00",
    "2025:01:02-10:05:00\n",
    "2031:01:02-10:05:00",
    "1969:12:31-23:59:59",
]
RAW_NUMBERS = [
    None,
    "",
    " ",
    "$",
    "$ ",
    "%",
    "--",
    "$--",
    "$4.5d",
    "$NaN",
    "$Infinity",
    "US$9",
    "$1,234$5",
    "$0.0…1234",
    "$0.0...12",
    "$1.,..5",
    "$ 7.5 ",
    "$7.5\n",
    "$-1e3",
    "$.5",
    "$5.",
    "17.25",
    "1,204.50%",
    "-0.5%",
    " +2 %",
    "1%2",
    "$１２",
    '"$3"',
    "$0x10",
    "1.5 X",
    "* 12 A",
    "\\",
]
BRONZE_LINES = [
    "",
    " ",
    ",",
    ",,,,,,,,,",
    ",,,,,,,,,,",
    "2025-01-02 10:00:00",
    "#2025-01-02 10:00:00,a,b",
    "2024-03-10 02:30:00,nan,null,1,2,3,4,5,6,7",
    "2025-02-30 10:00:00,a,b,1,2,3,4,5,6,7",
    "2025-01-02T10:00:00,a,b,1,2,3,4,5,6,7",
    "2025-01-02,a,b,1,2,3,4,5,6,7",
    '2025-01-02 10:00:00, a ,"b, ""c""",1e-11,+2,-3,.5,5.,6E3,"7"',
    '2025-01-02 10:00:00,"","x\\",NaN,Infinity,4.5d, 1,0x10,"1,5",',
    "2025-01-02 10:00:00,a\\,🚀,1,2,3,4,5,6,7,8,9",
    "2025-01-02 10:00:00,a,b,1,2,3,4,5,6,",
    "time,symbol,name,price,1h%,24h%,7d%,market_cap,volume_24h,circulating_supply",
]
CALENDAR_LINES = [
    "header",
    "",
    "1,2026-01-01",
    "1,2026-01-02",
    "2,2026-01-02",
    "3,2026-01-01",
    "x,2026-01-04",
    "4,2026-02-30",
    '+4,2026-01-04,1.0,"a, ""b""",99999999999,-0,01',
    "5,2026-1-5",
    " ",
    "99999999999,2026-01-06,6,Tuesday,2,3,1,January,1,2026,012026,202601,Q1,Q,2026-01-01,,extra",
]


def write_snapshot(output_dir: Path) -> None:
    """Write the snapshot tables as Parquet files. The generated rows are deterministic."""
    rng = random.Random(7)
    facts = _generate_facts(rng)
    symbols = [(rng.randrange(1, 9), *coin) for coin in rng.choices(COINS, k=24)]
    published = [
        (fact[1], fact[0], *fact[2:10]) for fact in rng.choices(facts[:900], k=500)
    ]
    tables = {
        "listing_pages": (schemas.PAGE, []),
        "raw_listings": (schemas.RAW_LINE, _generate_raw_lines(rng)),
        "bronze_lines": (schemas.BRONZE_LINE, _generate_bronze_lines(rng)),
        "calendar_lines": (schemas.TEXT_LINE, list(enumerate(CALENDAR_LINES, 1))),
        "silver_ticks": (schemas.SILVER_TICK, _generate_ticks(rng)),
        "gold_minute_prices": (schemas.MINUTE_FACT, rng.sample(facts, len(facts))),
        "gold_symbols": (schemas.SYMBOL, [*symbols, (2**40, "rkt", "🚀" * 50)]),
        "gold_dates": (schemas.CALENDAR, _generate_dates()),
        "warehouse_symbols": (
            schemas.SYMBOL,
            [*symbols[:9], *symbols[:2], (77, "aaa", "alpha ")],
        ),
        "warehouse_minute_prices": (
            schemas.WAREHOUSE_FACT,
            [*published, (1, 1, *facts[0][2:10])],
        ),
    }
    for name, (schema, rows) in tables.items():
        records = [dict(zip(schema.names, row)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")


def _generate_crawl_times(rng: random.Random) -> list[datetime]:
    """Generate times on or near half-hour boundaries, spanning the Unix epoch and a DST change."""
    periods = [
        (datetime(1969, 12, 31, 22), 4),
        (datetime(2024, 3, 9, 20), 32),
        (datetime(2024, 12, 20, 21), 30),
        (datetime(2024, 12, 27, 21), 8),
        (datetime(2024, 12, 31, 20), 6),
        (datetime(2025, 1, 3, 22), 3),
        (datetime(2025, 1, 5, 8), 4),
    ]
    offsets = [timedelta(seconds=s) for s in (0, 0, 0, 0, 1e-6, -1e-6, 0.5, 299, 61)]
    return [
        start + timedelta(minutes=30 * step) + rng.choice(offsets)
        for start, hours in periods
        for step in range(2 * hours)
    ]


def _generate_measures(rng: random.Random, price: float) -> list[float | None]:
    measures = [
        price,
        rng.random(),
        -rng.random(),
        3.0,
        price * 1e6,
        rng.choice([5.0, 7.0]),
        1e6,
    ]
    return [
        rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.02 else value
        for value in measures
    ]


def _generate_load_time(rng: random.Random, time: datetime) -> datetime:
    return max(time + rng.choice(DELAYS), datetime(2024, 1, 1))


def _generate_facts(rng: random.Random) -> list[tuple]:
    """Generate minute price facts with a different scenario for each group of symbol keys.

    Key 1 is pegged, 2 to 4 are correlated, 5 has stale prices, 6 is shared by two coins,
    and 10 is renamed.
    """
    facts, market_index = [], 1.0
    for batch, time in enumerate(_generate_crawl_times(rng)):
        market_index *= math.exp(rng.gauss(0, 0.05))
        prices = [(1, rng.choice([10.0, 11.0, 9.0, 40.0, 2.5])) for _ in range(4)]
        prices += [
            (key, key * market_index * math.exp(rng.gauss(0, 0.01)))
            for key in (2, 3, 4)
        ]
        prices += [
            (5, 1.0 + batch // 45),
            (6, 3e4 if batch % 60 < 30 else rng.random() * 1e-11),
        ]
        prices += [(key, 2.0) for key in (7, -8, 2**40) if rng.random() < 0.3]
        prices += [(9, 2.0)] * (batch % 48 == 10)
        loaded_at, date_key = _generate_load_time(rng, time), int(f"{time:%Y%m%d}")
        crawl_rows = [
            (key, date_key, time, *_generate_measures(rng, p), batch, loaded_at)
            for key, p in prices
        ]
        retry_rows = [
            (*fact[:-1], loaded_at + timedelta(minutes=5)) for fact in crawl_rows
        ]
        facts += crawl_rows + rng.choice([[], [], crawl_rows[:2], retry_rows])
        constant_measures = [7.0, 0.5, 0.5, 0.5, 14e6, 5.0, 2e6]
        facts.append(
            (10 + batch // 20, date_key, time, *constant_measures, batch, loaded_at)
        )
    return facts


def _generate_ticks(rng: random.Random) -> list[tuple]:
    ticks = []
    for batch, time in enumerate(_generate_crawl_times(rng)[6::2], 150):
        loaded_at = _generate_load_time(rng, time)
        crawl_rows = [
            (
                rng.choice([time] * 9 + [None]),
                *coin,
                *_generate_measures(rng, rng.choice([1.0, 2.0])),
            )
            for coin in rng.choices(COINS, k=rng.randrange(1, 9))
        ]
        ticks += [(batch, loaded_at, *tick) for tick in crawl_rows + crawl_rows[:1]]
        retry_rows = [
            (batch, loaded_at + timedelta(hours=rng.choice([1, 3000])), *t)
            for t in crawl_rows
        ]
        ticks += rng.choice([[], retry_rows])
    return ticks


def _generate_dates() -> list[tuple]:
    days = [date(2024, 3, 9), date(2024, 3, 10)]
    days += [
        date(2024, 12, 20) + timedelta(days=offset)
        for offset in range(17)
        if offset != 2
    ]
    rows = [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.day,
            f"{day:%A}",
            1,
            day.day % 9,
            None,
            None,
            1,
            day.year if day.day != 27 else None,
            None,
            f"{day:%Y%m}",
            None,
            f"{day.year}-Q",
        )
        for day in days
    ]
    return [*rows, (30000000, date(2024, 12, 31))]


def _generate_line_numbers(rng: random.Random, count: int) -> list[int]:
    with_gaps = [*range(1, 4), *range(7, count + 2), 10**12, 10**12 + 1]
    return rng.choice([list(range(1, count + 1)), with_gaps, list(range(5, count + 5))])


def _generate_raw_lines(rng: random.Random) -> list[tuple]:
    paths = [
        "raw/a/20250102-100500.csv",
        "raw/b/20250102-100500.csv",
        "99999999-999999.csv",
        "raw/a/copy of 1+1%20.csv",
        "raw/a/x20250102-100500.csv",
        "raw/_k=v/é@3",
        "raw/A/../x.csv",
    ]
    valid_fields = [
        "2025:01:02-10:05:00",
        "$1,234.5",
        "1%",
        "2%",
        "3%",
        "$4",
        "$5",
        "6,000 X",
    ]
    lines = [
        (
            "raw/clean/20250102-101000.csv",
            1,
            valid_fields[0],
            *COINS[0],
            *valid_fields[1:],
        )
    ]
    lines += [("raw/clean/20250102-101000.csv", 2, *[None] * 10)]
    for path in paths:
        for line_no in _generate_line_numbers(rng, 120):
            fields = list(valid_fields)
            field_index = rng.randrange(8)
            fields[field_index] = rng.choice(RAW_NUMBERS if field_index else RAW_TIMES)
            lines.append((path, line_no, fields[0], *rng.choice(COINS), *fields[1:]))
    return lines


def _generate_bronze_lines(rng: random.Random) -> list[tuple]:
    object_keys = [
        "bronze/a/1.csv",
        "bronze/A/1.csv",
        "bronze/a/b/é.csv",
        "top.csv",
        "/x//y/",
        "a b+c%.csv",
    ]
    lines = [
        (key, line_no, datetime(2025, 1, 2, index // 2), text)
        for index, key in enumerate(object_keys)
        for line_no, text in zip(
            _generate_line_numbers(rng, 16), rng.sample(BRONZE_LINES, 16)
        )
    ]
    return lines + lines[10:40]
