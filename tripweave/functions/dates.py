"""Column expressions for trip dates and record timestamps. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    to_utc_timestamp,
    transform,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

MICROS = 1_000_000
HOUR_SEC = 3_600
DAY_SEC = 86_400

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_timestamp_ntz(column: str) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss string as TIMESTAMP_NTZ. Return null for other formats and invalid dates."""
    text = col(column)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def to_epoch_seconds(column: str, time_zone: Column | None = None) -> Column:
    """Convert a valid timestamp string in `time_zone` (UTC by default) to epoch seconds.

    A time in a DST overlap resolves to the earlier instant; one in a DST gap uses the offset before the transition.
    """
    local_seconds = (
        parse_timestamp_ntz(column) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    ).cast("long")
    if time_zone is None:
        return local_seconds
    return unix_seconds(to_utc_timestamp(timestamp_seconds(local_seconds), time_zone))


def to_local_seconds(epoch_seconds: Column, time_zone: Column) -> Column:
    """Shift epoch seconds to wall-clock time in `time_zone`, as if `to_epoch_seconds` had parsed that time as UTC."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(epoch_seconds), time_zone))


def floor_to(epoch_seconds: Column, interval: int) -> Column:
    """Round epoch seconds down to a multiple of `interval`."""
    return epoch_seconds - pmod(epoch_seconds, lit(interval))


def floor_timestamp(timestamp: Column | str, interval_sec: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    return timestamp_seconds(floor_to(unix_seconds(timestamp), interval_sec))


def epoch_to_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / DAY_SEC).cast("int"))


def dates_within(epoch_seconds: Column, tolerance_sec: int) -> Column:
    """Return an array of the UTC dates that overlap the range `epoch_seconds` +/- `tolerance_sec`."""
    first, last = (
        unix_date(epoch_to_date(epoch_seconds + offset))
        for offset in (-tolerance_sec, tolerance_sec)
    )
    return transform(
        sequence(first, last), lambda epoch_day: date_from_unix_date(epoch_day)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_to_date(unix_seconds(timestamp))


def epoch_to_hour(epoch_seconds: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return (pmod(epoch_seconds, lit(DAY_SEC)) / HOUR_SEC).cast("int")


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return weekday(day) >= 5
