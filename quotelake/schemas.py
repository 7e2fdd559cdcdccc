"""Schema definitions for every layer.

Timestamps are timezone-naive and in the business time zone unless the column name specifies UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BYTES = BinaryType()
FLAG = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named nullable columns."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in types.items()]
    )


COIN_COLUMNS = ["symbol", "coin_name"]
MEASURES = [
    "price",
    "pct_1h",
    "pct_24h",
    "pct_7d",
    "market_cap",
    "volume_24h",
    "circulating_supply",
]

# Maps lake column names to the names used in CSV headers and the warehouse.
EXTERNAL_NAMES = {
    "tick_time": "time",
    "coin_name": "name",
    "pct_1h": "1h%",
    "pct_24h": "24h%",
    "pct_7d": "7d%",
}

_MEASURES = columns(**dict.fromkeys(MEASURES, DOUBLE))

# Crawl, raw and bronze.
PAGE_IDENTITY = columns(page_id=LONG, crawled_utc=TIME, url=TEXT)
PAGE = columns(PAGE_IDENTITY, html=TEXT)
TICK = columns(columns(tick_time=TIME, symbol=TEXT, coin_name=TEXT), _MEASURES)
RAW_FIELDS = columns(**dict.fromkeys(TICK.names, TEXT))
RAW_LINE = columns(columns(file_path=TEXT, line_no=LONG), RAW_FIELDS)
TEXT_LINE = columns(line_no=LONG, line_text=TEXT)
BRONZE_LINE = columns(object_key=TEXT, line_no=LONG, modified_at=TIME, line_text=TEXT)

# Silver.
SILVER_TICK = columns(columns(batch_id=LONG, loaded_at=TIME), TICK)
TRACED_SILVER_TICK = columns(SILVER_TICK, object_key=TEXT, line_no=LONG)

# Gold.
SYMBOL = columns(symbol_key=LONG, symbol=TEXT, coin_name=TEXT)
CALENDAR = columns(
    date_key=LONG,
    thedate=DATE,
    theday=INT,
    thedayname=TEXT,
    theweek=INT,
    thedayofweek=INT,
    themonth=TEXT,
    themonthname=TEXT,
    thequarter=INT,
    theyear=INT,
    themonthyear=TEXT,
    theyearmonth=TEXT,
    thequarteryear=TEXT,
    theyearquater=TEXT,
    thefirstofmonth=DATE,
    thelastofyear=DATE,
)
FACT = columns(columns(symbol_key=LONG, date_key=LONG, tick_time=TIME), _MEASURES)
MINUTE_FACT = columns(FACT, batch_id=LONG, loaded_at=TIME)
# `source_rows` is null until deduplication records how many source facts a row represents.
STORED_MINUTE_FACT = columns(MINUTE_FACT, source_rows=LONG)
HOURLY_FACT = columns(
    symbol_key=LONG,
    hour=INT,
    day=DATE,
    avg_price_by_hour=DOUBLE,
    avg_volume_24h_by_hour=DOUBLE,
)
DAILY_FACT = columns(
    symbol_key=LONG, day=DATE, avg_price_by_day=DOUBLE, avg_volume_24h_by_day=DOUBLE
)
LATEST_QUOTE = columns(
    columns(symbol=TEXT, coin_name=TEXT, tick_time=TIME, loaded_at=TIME), _MEASURES
)
SYMBOL_VERSION = columns(
    coin_name=TEXT,
    version=INT,
    symbol=TEXT,
    valid_from=TIME,
    valid_to=TIME,
    is_current=FLAG,
)
KEY_MAPPING = columns(
    symbol=TEXT, coin_name=TEXT, old_key=LONG, new_key=LONG, rekeyed=FLAG
)
RENAMED_KEY = columns(former_key=LONG, current_key=LONG, key_count=LONG)
PERIOD = columns(grain=TEXT, symbol_key=LONG, period_start=TIME)
PRICE_BOARD = columns(
    symbol_key=LONG,
    date_key=LONG,
    symbol=TEXT,
    coin_name=TEXT,
    thedate=DATE,
    thedayname=TEXT,
    fact_count=LONG,
    avg_price=DOUBLE,
    min_price=DOUBLE,
    max_price=DOUBLE,
    avg_market_cap=DOUBLE,
    avg_volume_24h=DOUBLE,
)
COIN_SKETCH = columns(day=DATE, fact_count=LONG, sketch=BYTES)
VOLUME_ESTIMATE = columns(symbol_key=LONG, hour_start=TIME, estimated_volume=DOUBLE)

# Streaming output.
COUNTED_HOURLY_FACT = columns(HOURLY_FACT, fact_count=LONG)
PRICE_RANGE = columns(
    symbol_key=LONG,
    span_start=TIME,
    low_price=DOUBLE,
    high_price=DOUBLE,
    avg_price=DOUBLE,
    fact_count=LONG,
)
JUMP_ALERT = columns(
    symbol_key=LONG,
    tick_time=TIME,
    price=DOUBLE,
    previous_time=TIME,
    previous_price=DOUBLE,
    price_ratio=DOUBLE,
)
SILENCE_ALERT = columns(symbol_key=LONG, last_seen=TIME, alert_time=TIME)

# Warehouse.
WAREHOUSE_FACT = columns(
    columns(date_key=LONG, symbol_key=LONG, tick_time=TIME), _MEASURES
)

# Quarantine.
REJECTED_PAGE_PART = columns(PAGE_IDENTITY, row_no=INT, reason=TEXT, row_html=TEXT)
REJECTED_FIELD = columns(
    file_path=TEXT, line_no=LONG, field=TEXT, raw_text=TEXT, reason=TEXT, raw_line=TEXT
)
FILE_VALIDATION_RESULT = columns(
    file_path=TEXT,
    line_count=LONG,
    rejected_count=LONG,
    first_rejected_line=LONG,
    landing_path=TEXT,
    passed=FLAG,
)
MALFORMED_LINE = columns(object_key=TEXT, line_no=LONG, reason=TEXT, line_text=TEXT)
LOADED_MALFORMED_LINE = columns(MALFORMED_LINE, loaded_at=TIME)
REJECTED_CALENDAR_LINE = columns(TEXT_LINE, reason=TEXT)
DROPPED_TICK = columns(SILVER_TICK, reason=TEXT)
