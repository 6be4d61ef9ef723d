"""As-of joins that match each row to the nearest earlier or later event for the same service.

Rows and events are unioned into one timeline, and the nearest event is found with a running min or max. This avoids
a pairwise join, so duplicate events never multiply rows, and a skewed service can be split into segments.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from forewarn.functions.clock import MICROS_PER_HOUR, time_bucket_index
from forewarn.operators.joins import lookup_join
from forewarn.operators.segments import Segments
from forewarn.scratch import checkpoint_df


def asof_join_backward(
    df: DataFrame, asof_ts: Column, events: DataFrame, value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add the maximum of each of `value_exprs` over the service's events with `ts` at or before `asof_ts`.

    Each expression must be the event's `ts` or a struct with `ts` as its first field, and null for events to skip.
    Each input DataFrame is evaluated once.
    """
    return _asof_join(df, asof_ts, events, value_exprs, forward=False)


def asof_join_forward(
    df: DataFrame, asof_ts: Column, events: DataFrame, value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Like `asof_join_backward`, but add the minimum over the events at or after `asof_ts`."""
    return _asof_join(df, asof_ts, events, value_exprs, forward=True)


def _asof_join(
    df: DataFrame,
    asof_ts: Column,
    events: DataFrame,
    value_exprs: Mapping[str, Column],
    forward: bool,
) -> DataFrame:
    # On timestamp ties, events must be scanned before probe rows in either direction so that exact matches count.
    event_side = lit(forward)
    probe_rows = checkpoint_df(
        df.withColumns(
            {"_at": asof_ts, "_side": ~event_side, "_tie": xxhash64(*df.columns)}
        )
    )
    candidates = _preaggregate_events(
        events, probe_rows, value_exprs, F.min if forward else F.max
    ).withColumn("_side", event_side)
    timeline = probe_rows.unionByName(
        checkpoint_df(candidates), allowMissingColumns=True
    )

    segments = Segments.plan(timeline, ["service_id"], ["_at", "_side", "_tie"])
    value_cols = {name: col(f"_pick_{name}") for name in value_exprs}
    agg_kwargs = {"minima": value_cols} if forward else {"maxima": value_cols}
    filled = segments.running(segments.assign(timeline), backward=forward, **agg_kwargs)
    return filled.filter(col("_side") != event_side).select(*df.columns, *value_exprs)


def _preaggregate_events(
    events: DataFrame,
    probe_rows: DataFrame,
    value_exprs: Mapping[str, Column],
    agg_func: Callable,
) -> DataFrame:
    """Reduce each service's events before the shuffle: per timestamp in hours with a probe row, otherwise per hour."""
    probe_hours = probe_rows.select(
        "service_id",
        time_bucket_index("_at", MICROS_PER_HOUR).alias("_hour"),
        lit(True).alias("_sought"),
    )
    bucketed = events.withColumn("_hour", time_bucket_index("ts", MICROS_PER_HOUR))
    bucketed = lookup_join(
        bucketed,
        probe_hours.distinct(),
        ["service_id", "_hour"],
        struct("ts", *value_exprs.values()),
        "left",
    )
    aggregated = bucketed.groupBy(
        "service_id", "_hour", when(col("_sought"), col("ts")).alias("_instant")
    ).agg(
        agg_func("ts").alias("_at"),
        *[agg_func(expr).alias(f"_pick_{name}") for name, expr in value_exprs.items()],
    )
    return aggregated.drop("_hour", "_instant")
