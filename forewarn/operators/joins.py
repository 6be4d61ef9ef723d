"""Join helpers that broadcast small lookup tables to avoid a shuffle, and mitigate key skew otherwise."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from forewarn.functions.clock import (
    MICROS_PER_DAY,
    time_bucket_index,
    time_bucket_start,
)
from forewarn.session import estimate_size_bytes

# Maximum row count for broadcasting a narrow table. The session option overrides the default.
MAX_BROADCAST_OPTION = "spark.forewarn.maxBroadcastRows"
MAX_BROADCAST_ROWS = 200_000
_NARROW_ROW_BYTES = 21

MAX_HOT_KEYS = 4096
_MIN_HOT_ROWS = 256
_SAMPLE_ROWS = 100 * MAX_HOT_KEYS


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(MAX_BROADCAST_OPTION, str(MAX_BROADCAST_ROWS)))


def can_broadcast(lookup: DataFrame) -> bool:
    """Check whether a narrow table is within the broadcast limit by counting its rows."""
    return lookup.count() <= get_broadcast_limit(lookup.sparkSession)


def _is_small_by_estimate(lookup: DataFrame) -> bool:
    return estimate_size_bytes(lookup) <= _NARROW_ROW_BYTES * get_broadcast_limit(
        lookup.sparkSession
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, cheap-to-compute table if its row count is within the broadcast limit.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions. If the optimizer's
    size estimate is already small, the count is skipped and Spark chooses the join strategy.
    """
    return (
        broadcast(lookup)
        if not _is_small_by_estimate(lookup) and can_broadcast(lookup)
        else lookup
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a narrow, cheap-to-compute table, using a broadcast join if it is small, else `salted_join`."""
    if _is_small_by_estimate(lookup) or can_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_by, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a lookup table on potentially skewed keys. `how` must be inner or one of the left join types.

    Hot keys are detected by sampling, and there can be at most about `MAX_HOT_KEYS` of them. Their rows are salted
    with a hash of `salt_by`, and the matching lookup rows are replicated for each salt value. Sampling affects only
    the query plan, never the result. `df` is evaluated more than once.
    """
    # Equal numbers of different widths hash differently, so cast both sides to their common type before hashing.
    common_schema = df.select(*keys).union(lookup.select(*keys)).schema
    key_hash = xxhash64(
        *(
            col(name).cast(field.dataType)
            for name, field in zip(keys, common_schema, strict=True)
        )
    )
    salt_counts = _estimate_salt_counts(df.select(key_hash.alias("key")))
    if not salt_counts:
        return df.join(lookup, list(keys), how)

    values_sql = ", ".join(
        f"({value}L, {count})" for value, count in salt_counts.items()
    )
    hot_keys = broadcast(
        df.sparkSession.sql(
            f"select * from values {values_sql} as hot(_hot_key, _salts)"
        )
    )

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, key_hash == col("_hot_key"), "left")
            .withColumn("_salt", salt)
            .drop(*hot_keys.columns)
        )

    num_salts = coalesce("_salts", lit(1)).cast("long")
    salted = with_salt(df, pmod(xxhash64(salt_by), num_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _estimate_salt_counts(keys: DataFrame) -> dict[int, int]:
    """Estimate the number of salt values needed for each hot `key` from a sample."""
    total_rows = keys.count()
    if total_rows <= _MIN_HOT_ROWS:
        return {}
    sample_fraction = min(1.0, _SAMPLE_ROWS / total_rows)
    sampled_rows_per_task = sample_fraction * max(
        _MIN_HOT_ROWS, total_rows / MAX_HOT_KEYS
    )
    hot_keys = (
        keys.sample(sample_fraction, seed=0)
        .groupBy("key")
        .count()
        .filter(col("count") > sampled_rows_per_task)
    )
    return {
        value: math.ceil(count / sampled_rows_per_task)
        for value, count in hot_keys.collect()
    }


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` with a matching key in `other`. `keys` are SQL expressions, and matching is null-safe."""
    return _filter_by_keys(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` with no matching key in `other`, the complement of `semi_join`."""
    return _filter_by_keys(df, other, keys, "left_anti")


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_key = struct(*map(expr, keys)).alias("_listed")
    joined = lookup_join(
        df.select("*", join_key),
        other.select(join_key),
        ["_listed"],
        struct(*df.columns),
        how,
    )
    return joined.drop("_listed")


def filter_to_matching_dates(df: DataFrame, other: DataFrame) -> DataFrame:
    """Filter `df` to the UTC dates present in `other`.

    There are few distinct dates, so they are collected to the driver and applied as a filter. The timestamp range
    predicate lets the scan skip data outside that range.
    """
    epoch_day = time_bucket_index("ts", MICROS_PER_DAY)
    days = [
        day
        for (day,) in other.filter("ts is not null")
        .select(epoch_day)
        .distinct()
        .collect()
    ]
    start, end = (
        time_bucket_start(lit(day), MICROS_PER_DAY)
        for day in (min(days, default=0), max(days, default=0) + 1)
    )
    return df.filter((col("ts") >= start) & (col("ts") < end) & epoch_day.isin(days))
