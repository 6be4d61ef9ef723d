"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MINUTES_PER_DAY = MICROS_PER_DAY // MICROS_PER_MINUTE


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket_index(ts: Column | str, bucket_micros: int) -> Column:
    """Return the index of the time bucket containing a timestamp, counted from the epoch."""
    return floor_div(unix_micros(ts), bucket_micros)


def time_bucket_start(bucket_index: Column, bucket_micros: int) -> Column:
    """Return the start timestamp of a time bucket."""
    return timestamp_micros(bucket_index.cast("long") * bucket_micros)


def truncate_timestamp(ts: Column | str, bucket_micros: int) -> Column:
    """Truncate a timestamp to the start of its bucket, such as a UTC minute, hour or day."""
    return time_bucket_start(time_bucket_index(ts, bucket_micros), bucket_micros)


def utc_date(ts: Column | str = "ts") -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(ts, MICROS_PER_DAY).cast("int"))


def add_minutes(ts: Column | str, minutes: int) -> Column:
    """Add elapsed minutes to a timestamp, regardless of DST transitions in the session time zone."""
    return timestamp_micros(unix_micros(ts) + minutes * MICROS_PER_MINUTE)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional minutes."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_MINUTE


def to_epoch_day(day: date) -> int:
    """Convert a date to days since the epoch."""
    return (day - date(1970, 1, 1)).days


def calendar_features(ts: Column | str = "ts") -> dict[str, Column]:
    """Return the hour of day, day of week (Monday is 0) and weekend flag in UTC."""
    weekday = F.weekday(utc_date(ts))
    return {
        "hour_of_day": pmod(time_bucket_index(ts, MICROS_PER_HOUR), lit(24)).cast(
            "int"
        ),
        "dow": weekday,
        "is_weekend": weekday >= 5,
    }


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string, assuming UTC if it has no offset. Malformed or invalid timestamps become null."""
    pattern = (
        r"\A(\d{4})-?(\d\d)-?(\d\d)"
        r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
    )
    # Prefix each optional time field with a zero as its default, then strip that zero where the field is present.
    padded = regexp_replace(text, pattern, "$1-$2-$3T0$4:0$5:0$6.$7\\0 UTC$8")
    canonical = regexp_replace(padded, r"(?<=[T:])0(?=\d\d)|Z\z", "")
    return when(text.rlike(pattern), canonical.try_cast("timestamp"))
