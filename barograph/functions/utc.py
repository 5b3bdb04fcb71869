"""Date and time arithmetic in UTC.

Spark's built-in date functions use the session time zone. These helpers use epoch offsets instead,
so partitions and reports are identical in every session. Durations are in microseconds.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from barograph.functions.columns import ColumnOrName, as_column
from barograph.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MINUTE_STAMP_PATTERN = r"^(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)\z"
_VALID_TIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d"
    r"(?::[0-5]\d(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the system and session time zones."""
    return F.lit(as_utc(dt).isoformat()).cast("timestamp")


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_units(unit: int, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from `start` to `end` in multiples of `unit`, rounded down."""
    return floor_div(elapsed_micros(start, end), unit)


def add_duration(timestamp: ColumnOrName, duration: Column | int) -> Column:
    """Add a duration in microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration)


def truncate_time(unit: int, timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to a multiple of `unit`."""
    return F.timestamp_micros(floor_div(F.unix_micros(timestamp), unit) * unit)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(timestamp), DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp."""
    return F.pmod(floor_div(F.unix_micros(timestamp), HOUR), F.lit(24)).cast("int")


def build_calendar_columns(valid_time: ColumnOrName) -> dict[str, Column]:
    """Build the curated table's year, month, day and hour columns."""
    date = utc_date(valid_time)
    return {
        "valid_year": F.year(date),
        "valid_month": F.month(date),
        "valid_day": F.dayofmonth(date),
        "valid_hour": utc_hour(valid_time),
    }


def format_minute_stamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyyMMddHHmm."""
    minute = F.pmod(floor_div(F.unix_micros(timestamp), MINUTE), F.lit(60))
    stamp = F.format_string(
        "%04d%02d%02d%02d%02d", *build_calendar_columns(timestamp).values(), minute
    )
    return F.when(as_column(timestamp).isNotNull(), stamp)


def parse_minute_stamp(stamp: ColumnOrName) -> Column:
    """Parse a yyyyMMddHHmm string into a timestamp, or return null if it is invalid."""
    iso = F.regexp_replace(stamp, MINUTE_STAMP_PATTERN, "$1-$2-$3T$4:$5:00Z")
    return F.when(
        as_column(stamp).rlike(MINUTE_STAMP_PATTERN), iso.try_cast("timestamp")
    )


def parse_valid_time(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp, as UTC unless an offset follows the seconds; null if invalid."""
    text = as_column(text)
    length = F.octet_length(text)
    # Fast path: nearly all values have minute precision, and arithmetic is far cheaper than a cast.
    days = F.unix_date(text.substr(1, 10).try_cast("date"))
    hours, minutes = (
        text.substr(position, 2).try_cast("bigint") for position in (12, 15)
    )
    from_parts = F.timestamp_micros(days * DAY + hours * HOUR + minutes * MINUTE)
    with_zone = F.when(length == 19, F.concat(text, F.lit("Z"))).otherwise(text)
    timestamp = F.when(length == 16, from_parts).otherwise(
        with_zone.try_cast("timestamp")
    )
    return F.when(text.rlike(_VALID_TIME_PATTERN), timestamp)
