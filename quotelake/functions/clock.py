"""Business time and timestamp arithmetic, independent of the system and session time zones.

`date_trunc`, `date_format` and `unix_timestamp` convert TIMESTAMP_NTZ values through the session
time zone, which shifts them around daylight-saving transitions. These expressions avoid that.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_OFFSET = timedelta(hours=7)
BUSINESS_ZONE = timezone(BUSINESS_OFFSET)
EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
CRAWL_INTERVAL = timedelta(minutes=5)


def now() -> datetime:
    """Return the current UTC time. Jobs never call this; their caller passes in the run time."""
    return datetime.now(timezone.utc)


def business_time(as_of: datetime) -> datetime:
    """Convert `as_of` to a naive datetime in the business time zone. Naive input is read as UTC."""
    aware = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    return aware.astimezone(BUSINESS_ZONE).replace(tzinfo=None)


def start_of_hour(value: datetime) -> datetime:
    """Truncate `value` to the start of its hour."""
    return value.replace(minute=0, second=0, microsecond=0)


def midnight(day: date) -> datetime:
    """Return the start of `day`."""
    return datetime.combine(day, time())


def days_between(start: datetime, end: datetime) -> list[date]:
    """Return the dates covered by the range from `start` (inclusive) to `end` (exclusive)."""
    first_day = start.date()
    last_day = (end - MICROSECOND).date()
    return [
        first_day + DAY * offset for offset in range((last_day - first_day).days + 1)
    ]


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def day_of(value: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return _to_column(value).cast("date")


def hour_number(value: Column | str) -> Column:
    """Return whole hours since the Unix epoch, so consecutive clock hours differ by one."""
    return F.unix_date(day_of(value)) * 24 + F.hour(value)


def hour_from_number(epoch_hour: Column | str) -> Column:
    """Return the start of the hour with the given `hour_number`."""
    return timestamp_ntz_literal(EPOCH) + _to_column(epoch_hour) * F.lit(HOUR)


def floor_time(value: Column | str, interval: timedelta) -> Column:
    """Floor a timestamp to `interval`, which must be whole minutes and divide a day evenly."""
    bucket = F.floor((F.hour(value) * 60 + F.minute(value)) / (interval // MINUTE))
    return day_of(value).cast("timestamp_ntz") + bucket * F.lit(interval)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def epoch_micros(value: Column | str) -> Column:
    """Return microseconds since the Unix epoch, for cheaper arithmetic than with intervals."""
    return (seconds_between(timestamp_ntz_literal(EPOCH), value) * 1_000_000).cast(
        "long"
    )


def as_instant(value: Column | str) -> Column:
    """Interpret a TIMESTAMP_NTZ as a UTC instant, as needed for watermarks and windows."""
    return F.timestamp_micros(epoch_micros(value))


def from_instant(value: Column | str) -> Column:
    """Convert an instant back to TIMESTAMP_NTZ, reversing `as_instant`."""
    return timestamp_ntz_literal(EPOCH) + F.unix_micros(value) * F.lit(MICROSECOND)


def _format_timestamp(value: Column, template: str) -> Column:
    return F.regexp_replace(
        value.cast("string"), r"^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+).*", template
    )


def listing_time_text(value: Column) -> Column:
    """Format a timestamp in the raw listing format: yyyy:MM:dd-HH:mm:ss."""
    return _format_timestamp(value, "$1:$2:$3-$4:$5:$6")


def crawl_file_name(value: Column) -> Column:
    """Return the raw file name for a crawl timestamp: yyyyMMdd-HHmmss.csv."""
    return _format_timestamp(value, "$1$2$3-$4$5$6.csv")
