"""Date, timestamp_ntz and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldlake.functions.text import cast_if_matches, full_match

MICROS_PER_HOUR = 3_600_000_000

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_MINUTE_PRECISION_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d"
_SECOND_PRECISION_PATTERN = _MINUTE_PRECISION_PATTERN + r":\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_OFFSET_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d+)?[+-]\d\d:\d\d"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def trailing_days(end_date: date, num_days: int) -> list[date]:
    """Return ``num_days`` consecutive dates, up to and including ``end_date``."""
    return [end_date - timedelta(days=offset) for offset in reversed(range(num_days))]


def read_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, or return null if it is invalid."""
    return cast_if_matches(text, _DATE_PATTERN, "date")


def read_clock(text: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss with up to six fractional digits as a timestamp_ntz."""
    return cast_if_matches(
        text, _DATE_PATTERN + r" \d\d:\d\d:\d\d(?:\.\d{1,6})?", "timestamp_ntz"
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a T or space separator, assuming UTC if it has no offset."""
    text = F.trim(text)
    with_zone = (
        F.when(full_match(text, _SECOND_PRECISION_PATTERN), F.concat(text, F.lit("Z")))
        .when(full_match(text, _SECOND_PRECISION_PATTERN + _ZONE_PATTERN), text)
        .when(
            full_match(text, _MINUTE_PRECISION_PATTERN), F.concat(text, F.lit(":00Z"))
        )
        .when(
            full_match(text, _MINUTE_PRECISION_PATTERN + _ZONE_PATTERN),
            F.overlay(text, F.lit(":00"), 17, 0),
        )
        .when(full_match(text, _DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_zone.try_cast("timestamp")


def parse_local_timestamp(text: Column) -> Column:
    """Parse a timestamp as local time, dropping its offset: 10:11:12+05:30 becomes 10:11:12."""
    return cast_if_matches(text, _OFFSET_TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_offset_timestamp(text: Column) -> Column:
    """Parse a timestamp, applying its UTC offset."""
    return cast_if_matches(text, _OFFSET_TIMESTAMP_PATTERN, "timestamp")


def utc_clock(timestamp: Column) -> Column:
    """Convert a timestamp to a timestamp_ntz in UTC."""
    since_epoch = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(timestamp)
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a timestamp_ntz to a timestamp, interpreting it as UTC."""
    return F.concat(timestamp_ntz.cast("string"), F.lit("Z")).try_cast("timestamp")


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return utc_clock(timestamp).cast("date")


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(day, F.weekday(day))
