"""Minute-level operators that aggregate readings to one row per service and minute.

Rows are partially aggregated before the shuffle. The aggregation removes skew from high-volume services, and
fixed-length time blocks bound the size of every window partition.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    get,
    lag,
    lead,
    posexplode,
    sequence,
    sort_array,
    when,
)

from forewarn.functions.clock import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    floor_div,
    time_bucket_index,
    time_bucket_start,
)
from forewarn.functions.numeric import present
from forewarn.operators.segments import IS_OWNED_COL

MINUTE_NO = "minute_no"
BLOCK_KEYS = ("service_id", "_block")


def group_by_service_minute(df: DataFrame) -> GroupedData:
    """Group rows by service and `MINUTE_NO`, the number of minutes since the Unix epoch."""
    return df.groupBy(
        "service_id", time_bucket_index("ts", MICROS_PER_MINUTE).alias(MINUTE_NO)
    )


def minute_ts() -> Column:
    """Return the start timestamp of the minute in `MINUTE_NO`."""
    return time_bucket_start(col(MINUTE_NO), MICROS_PER_MINUTE).alias("minute_ts")


def assign_day_blocks(minutes: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """Assign minutes to one-day blocks that overlap by `before` and `after` minutes.

    Overlap rows are copies from neighbouring blocks and have `IS_OWNED_COL` set to false.
    """
    minute = col(MINUTE_NO)
    block_ids = sequence(
        _minute_to_epoch_day(minute - after), _minute_to_epoch_day(minute + before)
    )
    return minutes.withColumn("_block", explode(block_ids)).withColumn(
        IS_OWNED_COL, col("_block") == _minute_to_epoch_day(minute)
    )


def _minute_to_epoch_day(minute: Column) -> Column:
    return floor_div(minute, MINUTES_PER_DAY)


def dense_minute_grid(readings: DataFrame) -> DataFrame:
    """Return every minute from a service's first to last reading of each day, with the max latency and error rate.

    Each reported minute is exploded to fill the gap that follows it, so no join is needed.
    """
    metrics = ("latency_p95_ms", "error_rate")
    reported_minutes = group_by_service_minute(readings).agg(
        count("*").alias("row_count"),
        *[F.max(present(name)).alias(name) for name in metrics],
    )
    minute = col(MINUTE_NO)
    next_minute = lead(minute).over(
        Window.partitionBy("service_id", _minute_to_epoch_day(minute)).orderBy(minute)
    )
    fill_ranges = reported_minutes.withColumn(
        "until", coalesce(next_minute - 1, minute)
    )
    grid = fill_ranges.select(
        "service_id",
        "row_count",
        *metrics,
        posexplode(sequence(minute, "until")).alias("step", MINUTE_NO),
    )
    is_missing = col("step") > 0
    return grid.select(
        "service_id",
        minute_ts(),
        when(is_missing, 0).otherwise(col("row_count")).alias("row_count"),
        is_missing.alias("is_missing"),
        *[when(~is_missing, col(name)).alias(name) for name in metrics],
    )


def missing_minute_ranges(readings: DataFrame) -> DataFrame:
    """Return every gap between consecutive reported minutes of a service, including gaps that span dates.

    Each service-day is aggregated to a set of at most 1440 minutes, so the only window runs over one row per day.
    """
    minute = time_bucket_index("ts", MICROS_PER_MINUTE)
    service_days = readings.groupBy(
        "service_id", _minute_to_epoch_day(minute).alias("day")
    ).agg(sort_array(collect_set(minute)).alias("minutes"))
    prev_day_last_minute = lag(element_at("minutes", -1)).over(
        Window.partitionBy("service_id").orderBy("day")
    )
    reported_minutes = service_days.withColumn(
        "evening_before", prev_day_last_minute
    ).select("*", posexplode("minutes").alias("i", "next"))
    prev_minute = coalesce(get("minutes", col("i") - 1), "evening_before")
    return reported_minutes.select(
        "service_id",
        time_bucket_start(prev_minute + 1, MICROS_PER_MINUTE).alias("first_missing"),
        time_bucket_start(col("next") - 1, MICROS_PER_MINUTE).alias("last_missing"),
        (col("next") - prev_minute - 1).alias("missing_minutes"),
    ).filter("missing_minutes > 0")
