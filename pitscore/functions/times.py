"""Column expressions for ``timestamp_ntz`` values, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    extract,
    left,
    length,
    lit,
    make_dt_interval,
    regexp_replace,
    timestamp_add,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

# Matches a date from year 1 onward, with an optional time and up to six fractional-second digits.
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"

# Any suffix after the time component is treated as a time zone.
_ZONED_PATTERN = r":\d+(\.\d*)?\s*[^\d\s.:]"


def age_days(event_time: Column, cutoff: Column) -> Column:
    """Count full 24-hour periods from an event to a later cutoff; 23 hours across midnight is 0."""
    return extract(lit("DAY"), cutoff - event_time).cast("bigint")


def elapsed_days(start: Column, end: Column) -> Column:
    """Like ``age_days``, but floor negative intervals: one hour before ``start`` gives -1."""
    days = age_days(start, end)
    return days - (end - start < make_dt_interval(days.cast("int"))).cast("bigint")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp string, returning null for other formats and invalid dates."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_from_micros(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", microseconds, epoch)


def parse_utc_timestamp(text: Column, time_format: str | None = None) -> Column:
    """Parse a string in ISO format, or in a given Spark datetime format, to UTC; null if invalid.

    An explicit offset or time zone is respected. Strings without one are assumed to be UTC.
    """
    if time_format is None:
        # Spark only accepts a time zone if the seconds field is present.
        with_seconds = regexp_replace(text, r"([T ]\d\d?:\d\d)(?=[^\d:])", "$1:00")
        zoned_ts = timestamp_from_micros(
            unix_micros(with_seconds.try_cast("timestamp_ltz"))
        )
        return when(text.rlike(_ZONED_PATTERN), zoned_ts).otherwise(
            text.try_cast("timestamp_ntz")
        )
    # Append a UTC offset to bypass the session time zone. This yields null if the string already
    # specifies a different zone, so fall back to parsing it as is.
    utc_ts = try_to_timestamp(concat(text, lit(" +00:00")), lit(f"{time_format} XXX"))
    fallback_ts = try_to_timestamp(text, lit(time_format))
    return timestamp_from_micros(unix_micros(coalesce(utc_ts, fallback_ts)))


def period_start(timestamp: Column, period: str) -> Column:
    """Truncate ``timestamp`` to the first day of its ``'month'`` or ``'quarter'``."""
    return trunc(timestamp.cast("date"), period)


def format_year_month(timestamp: Column, default: str = "unknown") -> Column:
    """Format ``timestamp`` as ``yyyy-MM``, or return ``default`` if it is null."""
    date_str = timestamp.cast("date").cast("string")
    return coalesce(left(date_str, length(date_str) - len("-dd")), lit(default))
