"""Aggregate individual requests into per-minute telemetry and latency percentiles."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    when,
    window,
)

from forewarn.functions.checks import has_key
from forewarn.functions.clock import MICROS_PER_MINUTE, truncate_timestamp, utc_date
from forewarn.operators.quantiles import quantile, with_ranks
from forewarn.operators.segments import Segments

BYTES_PER_MINUTE_AT_ONE_MB_S = 60_000_000

_SERVICE_MINUTE = ("service_id", "minute_ts")
_ROLLUP_INPUT_COLUMNS = ("status_code", "bytes_in", "bytes_out")


def _valid_latency() -> Column:
    return expr(
        "if(latency_ms >= 0 and not isnan(latency_ms), latency_ms, null)"
    ).alias("latency_ms")


def rollup_by_minute(requests: DataFrame) -> DataFrame:
    """Compute status counts, error rate, exact latency percentiles and throughput per service and minute.

    Requests are deduplicated. Any status outside 400-599 counts as a success. Percentiles are computed from ranks,
    so even a minute with millions of requests is never held in memory.
    """
    projected_df = requests.filter(has_key()).select(
        "request_id",
        "service_id",
        _truncate_to_minute("ts"),
        _valid_latency(),
        *_ROLLUP_INPUT_COLUMNS,
    )
    segments = Segments.plan(
        projected_df, _SERVICE_MINUTE, ["latency_ms", "request_id"]
    )
    return _aggregate_minute_metrics(
        projected_df.distinct().withColumns(_request_measures()), segments
    )


def aggregate_by_latency(requests: DataFrame) -> DataFrame:
    """Aggregate already deduplicated requests per service, minute and latency. Also works on a watermarked stream.

    Latency is part of the grouping key, which spreads a high-volume service across all tasks and avoids skew.
    """
    keys = window("ts", "1 minute"), "service_id", _valid_latency()
    aggregates_df = requests.groupBy(*keys).agg(
        *(F.sum(measure).alias(name) for name, measure in _request_measures().items())
    )
    return aggregates_df.select(
        "service_id",
        _truncate_to_minute("window.start"),
        "latency_ms",
        *_request_measures(),
    )


def rollup_latency_aggregates(aggregates_df: DataFrame) -> DataFrame:
    """Compute the same rows as `rollup_by_minute` from `aggregate_by_latency` output covering complete minutes."""
    return _aggregate_minute_metrics(
        aggregates_df, Segments.plan(aggregates_df, _SERVICE_MINUTE, ["latency_ms"])
    )


def _truncate_to_minute(ts_col: str) -> Column:
    return truncate_timestamp(ts_col, MICROS_PER_MINUTE).alias("minute_ts")


def _request_measures() -> dict[str, Column]:
    """Return the per-request measures that are summed for each minute."""
    status = col("status_code")
    return {
        "requests": lit(1),
        "client_errors": when(status.between(400, 499), 1).otherwise(0),
        "server_errors": when(status.between(500, 599), 1).otherwise(0),
        **{
            name: coalesce(col(name).cast("double"), lit(0.0))
            for name in ("bytes_in", "bytes_out")
        },
    }


def _aggregate_minute_metrics(measures_df: DataFrame, segments: Segments) -> DataFrame:
    latency_weight = when(col("latency_ms").isNotNull(), col("requests")).otherwise(0)
    request_count, client_errors, server_errors = map(
        F.sum, ("requests", "client_errors", "server_errors")
    )
    error_count = client_errors + server_errors
    by_minute = with_ranks(measures_df, segments, latency_weight).groupBy(
        *_SERVICE_MINUTE
    )
    return by_minute.agg(
        request_count.alias("request_count"),
        (request_count - error_count).alias("status_2xx"),
        client_errors.alias("status_4xx"),
        server_errors.alias("status_5xx"),
        error_count.alias("error_count"),
        (error_count / request_count).alias("error_rate"),
        quantile("latency_ms", Fraction(50, 100)).alias("latency_p50_ms"),
        quantile("latency_ms", Fraction(95, 100)).alias("latency_p95_ms"),
        (F.sum("bytes_in") / BYTES_PER_MINUTE_AT_ONE_MB_S).alias("net_in_mb_s"),
        (F.sum("bytes_out") / BYTES_PER_MINUTE_AT_ONE_MB_S).alias("net_out_mb_s"),
    )


def estimate_latency_quantiles(
    requests: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each service's p50 and p95 latency per date and over `all` dates, using mergeable sketches."""
    latencies_df = requests.filter(has_key()).select(
        "request_id", "service_id", utc_date().alias("date"), _valid_latency()
    )
    deduplicated_df = latencies_df.filter("latency_ms is not null").distinct()
    spans_df = deduplicated_df.withColumn(
        "span", explode(array(col("date").cast("string"), lit("all")))
    )
    percentiles = percentile_approx("latency_ms", [0.5, 0.95], int(1 / rank_error))
    return spans_df.groupBy("service_id", "span").agg(
        count("*").alias("request_count"),
        percentiles[0].alias("latency_p50_ms"),
        percentiles[1].alias("latency_p95_ms"),
    )
