"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``date_format`` and ``unix_micros`` convert through the session time zone, which
shifts times around daylight-saving transitions. These functions use intervals instead.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    format_string,
    lit,
    pmod,
    regexp_replace,
    replace,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from tillwatch.functions import as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def as_utc(value: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def utc_now() -> datetime:
    return as_utc(datetime.now(UTC))


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC."""
    return lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", as_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def from_epoch_micros(micros: Column | str) -> Column:
    return expr(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def to_instant(timestamp: Column | str) -> Column:
    """Convert to Spark's time-zone-aware ``timestamp`` type, which watermarks require."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column | str) -> Column:
    return from_epoch_micros(unix_micros(instant))


def floor_to_multiple(micros: Column | str, step: int) -> Column:
    """Round ``micros`` down to a multiple of ``step``."""
    return as_column(micros) - pmod(as_column(micros), lit(step))


def bucket_start(timestamp: Column | str, bucket_micros: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned bucket of ``bucket_micros`` microseconds."""
    return from_epoch_micros(floor_to_multiple(epoch_micros(timestamp), bucket_micros))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count the complete 24-hour periods between two timestamps, rather than calendar days."""
    return call_function(
        "div", as_column(end) - as_column(start), expr("INTERVAL '1' DAY")
    )


def period_start(day: Column | str, grain: str) -> Column:
    """Truncate a date to its 'day', 'week' (starting Monday) or 'month'. Return null for 'all_time'."""
    if grain == "day":
        return as_column(day)
    if grain in ("week", "month"):
        return trunc(day, grain)
    if grain == "all_time":
        return lit(None).cast("date")
    raise ValueError(f"unknown grain: {grain!r}")


def format_timestamp_micros(timestamp: Column | str) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM:SS.ffffff."""
    whole_seconds = bucket_start(timestamp, SECOND).cast("string")
    return format_string(
        "%s.%06d", whole_seconds, pmod(epoch_micros(timestamp), lit(SECOND))
    )


_ISO_8601_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(?:Z|([+-]\d\d(?::?\d\d)?))?\z"
)


def parse_iso_time(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp to UTC. Assume UTC if it has no offset, and return null if it is invalid."""
    normalized = regexp_replace(text, _ISO_8601_PATTERN, "$1-$2-$3 $4:$5:$6.$7UTC$8")
    with_seconds = replace(normalized, lit(":."), lit(":00."))
    return when(
        as_column(text).rlike(_ISO_8601_PATTERN),
        from_instant(with_seconds.try_cast("timestamp")),
    )
