"""UTC date and time arithmetic, independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions import ColumnLike, as_column

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60_000_000

_ISO_8601 = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r"(?:\.\d+)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def parse_iso_timestamp(column_name: str) -> Column:
    """Parse an ISO 8601 date-time string into a timestamp, returning null for any other input.

    Values without an offset are treated as UTC, and precision is truncated to microseconds. Spark's cast is
    more lenient (it accepts bare dates and zone names), defaults to the session time zone and is slower, so
    this validates the format with a regex and computes the timestamp from fixed-position fields.
    """
    quoted_col = f"`{column_name}`"
    length = f"octet_length({quoted_col})"

    def parse_two_digits(position: int | str) -> str:
        return f"try_cast(substring({quoted_col}, {position}, 2) AS int)"

    seconds_of_day = f"{parse_two_digits(12)} * 3600 + {parse_two_digits(15)} * 60 + {parse_two_digits(18)}"
    abs_offset = f"({parse_two_digits(f'{length} - 4')} * 3600 + {parse_two_digits(f'{length} - 1')} * 60)"
    utc_offset = (
        f"CASE WHEN endswith({quoted_col}, 'Z') OR endswith({quoted_col}, '+00:00') THEN 0"
        f" WHEN substring({quoted_col}, {length} - 5, 1) = '-' THEN -{abs_offset}"
        f" WHEN contains({quoted_col}, '+') THEN {abs_offset} ELSE 0 END"
    )
    fraction = (
        f"CASE WHEN NOT contains({quoted_col}, '.') THEN '0'"
        f" WHEN {length} >= 32 THEN substring({quoted_col}, 21, 6)"
        rf" ELSE rpad(regexp_extract({quoted_col}, r'\.(\d+)'), 6, '0') END"
    )
    epoch_seconds = f"unix_date(try_cast({quoted_col} AS date)) * {DAY_SECONDS}L + {seconds_of_day} - {utc_offset}"
    timestamp = f"timestamp_micros(({epoch_seconds}) * {SECOND_MICROS} + try_cast({fraction} AS int))"
    return F.expr(f"CASE WHEN {quoted_col} RLIKE r'{_ISO_8601}' THEN {timestamp} END")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a timestamp literal without a time zone, for comparison with ``timestamp_ntz`` columns."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def ntz_to_utc(timestamp_ntz: ColumnLike) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC."""
    since_epoch = as_column(timestamp_ntz) - timestamp_ntz_literal(datetime(1970, 1, 1))
    return F.timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def utc_to_ntz(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    since_epoch = F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + since_epoch


def time_bucket(timestamp: ColumnLike, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: ColumnLike) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: ColumnLike) -> Column:
    """Return the UTC hour of the day (0 to 23) as a bigint."""
    return F.pmod(time_bucket(timestamp, HOUR_SECONDS), F.lit(24))


def hour_start(timestamp: ColumnLike) -> Column:
    return F.timestamp_seconds(time_bucket(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def utc_midnight(day: ColumnLike) -> Column:
    """Return the timestamp of the start of a date in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY_SECONDS)


def weekday(day: ColumnLike) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def is_weekend(day: ColumnLike) -> Column:
    return weekday(day).isin(0, 6)


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def minutes_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed time in fractional minutes."""
    return micros_between(start, end) / MINUTE_MICROS
