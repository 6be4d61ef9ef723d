"""Safe casts from the types written by exporters to the types in the target schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_micros, unix_date, when

from forewarn.functions.clock import (
    MICROS_PER_DAY,
    floor_div,
    parse_iso_timestamp,
    time_bucket_start,
)

# Source type marker for nanosecond timestamps, which Spark reads as plain integers.
NANOSECONDS = "nanoseconds"

_INTEGER_TYPES = ("int", "bigint")
_FLOAT_TYPES = ("float", "double")


def converted(value: Column, source_type: str, target_type: str) -> Column | None:
    """Cast a column from `source_type` to `target_type`, or return None if the types are incompatible.

    Values that cannot be cast become null: out-of-range or fractional integers, floating-point overflows, flags other
    than 0 or 1, and unparseable strings. NaN is preserved. Timestamps without a time zone are treated as UTC.
    """
    if source_type == target_type:
        return value
    if target_type == "timestamp":
        return _cast_to_timestamp(value, source_type)
    if source_type.partition("(")[0] not in (
        *_INTEGER_TYPES,
        *_FLOAT_TYPES,
        "decimal",
        "string",
    ):
        return None
    if target_type in _INTEGER_TYPES:
        number = value.try_cast("decimal(38, 18)") if source_type == "string" else value
        return when(
            number.try_cast(target_type) == number, number.try_cast(target_type)
        )
    if target_type in _FLOAT_TYPES:
        return when(
            F.abs(value.try_cast(target_type)) != float("inf"),
            value.try_cast(target_type),
        )
    if target_type == "boolean" and source_type != "string":
        return when(value == 1, True).when(value == 0, False)
    return value.try_cast(target_type)


def _cast_to_timestamp(value: Column, source_type: str) -> Column | None:
    """Cast to timestamp, or return None if unsupported. Plain numbers are rejected because their unit is unknown."""
    if source_type == "string":
        return parse_iso_timestamp(value)
    if source_type == NANOSECONDS:
        return timestamp_micros(floor_div(value, 1000))
    return (
        time_bucket_start(unix_date(value), MICROS_PER_DAY)
        if source_type == "date"
        else None
    )
