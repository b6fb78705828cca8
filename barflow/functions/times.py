"""Date and time arithmetic on TIMESTAMP_NTZ columns.

Spark's `date_trunc`, `date_format` and `timestamp_diff` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions avoid that by using only casts and intervals.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3600, 86400

_EPOCH = datetime(1970, 1, 1)


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Create a TIMESTAMP_NTZ literal. Plain `lit` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    return timestamp_ntz_literal(datetime.now(UTC).replace(tzinfo=None))


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_literal(_EPOCH) + F.unix_micros(instant) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def day_of(ts: Column | str) -> Column:
    return as_column(ts).cast("date")


def month_of(ts: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(day_of(ts), "month")


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    return as_column(ts) + F.lit(seconds).cast("bigint").cast("interval second")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def epoch_seconds(ts: Column | str) -> Column:
    return seconds_between(timestamp_ntz_literal(_EPOCH), ts)


def start_of_day(ts: Column | str) -> Column:
    return day_of(ts).cast("timestamp_ntz")


def minute_of_day(ts: Column | str) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def floor_timestamp(ts: Column | str, seconds: Column | int) -> Column:
    """Round `ts` down to a multiple of `seconds` since midnight."""
    midnight = start_of_day(ts)
    return add_seconds(
        midnight, F.floor(seconds_between(midnight, ts) / seconds) * seconds
    )


def format_timestamp(ts: Column | str) -> Column:
    """Format `ts` as yyyy-MM-dd HH:mm:ss."""
    return F.substring(as_column(ts).cast("string"), 1, 19)


def report_periods(day: Column | str) -> Column:
    """Return the labels of the reporting periods that a date rolls up to: its day, its month and 'all'."""
    date_str = as_column(day).cast("string")
    return F.array(date_str, F.substring(date_str, 1, 7), F.lit("all"))
