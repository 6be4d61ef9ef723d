"""Data contract checks and the health rule for telemetry readings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    nullif,
    try_add,
    try_subtract,
    when,
)

from forewarn.functions.numeric import present
from forewarn.settings import IncidentRule

NON_NEGATIVE_COLUMNS = (
    "request_count",
    "error_count",
    "disk_io_mb_s",
    "net_in_mb_s",
    "net_out_mb_s",
    "status_2xx",
    "status_4xx",
    "status_5xx",
    "latency_p50_ms",
    "latency_p95_ms",
)

# Maps each quarantine reason, in reporting order, to the predicate a valid row must satisfy.
# A null result counts as a failure. Counts are summed as bigint to avoid overflow.
# NaN passes the non-negative checks, so they are written to prevent predicate pushdown: Parquet statistics omit NaN.
EXPECTATIONS = {
    "counts_mismatch": "request_count = bigint(status_2xx) + status_4xx + status_5xx",
    "error_count_mismatch": "abs(bigint(error_count) - status_4xx - status_5xx) <= 1",
    "error_rate_mismatch": (
        "request_count is not null and abs(double(error_rate) - error_count / greatest(request_count, 1)) <= 1e-6"
    ),
    "latency_p95_lt_p50": "latency_p95_ms >= latency_p50_ms and not isnan(latency_p95_ms)",
    "cpu_out_of_range": "cpu_pct >= 0 and cpu_pct <= 100",
    "mem_out_of_range": "mem_pct >= 0 and mem_pct <= 100",
    **{
        f"{name}_negative": f"coalesce({name}, 0) >= 0" for name in NON_NEGATIVE_COLUMNS
    },
    "missing_key": "ts is not null and service_id is not null",
}


def has_key() -> Column:
    """Return whether both `ts` and `service_id` are non-null."""
    return expr(EXPECTATIONS["missing_key"])


def is_valid_reading() -> Column:
    """Return true if a reading meets all expectations, otherwise false or null."""
    return expr(" and ".join(f"({condition})" for condition in EXPECTATIONS.values()))


def concat_failure_reasons(*reasons: Column) -> Column:
    """Join the non-null reasons with ';', or return null if there are none."""
    return nullif(concat_ws(";", *reasons), lit(""))


def failure_reason() -> Column:
    """Return the failed expectations, or null for a valid reading. The string is only built for invalid rows."""
    reason_exprs = ", ".join(
        f"if({condition}, null, '{reason}')"
        for reason, condition in EXPECTATIONS.items()
    )
    return when(is_valid_reading(), None).otherwise(
        expr(f"concat_ws(';', {reason_exprs})")
    )


def is_unhealthy(rule: IncidentRule) -> Column:
    """Return whether a reading breaches the latency or error rate threshold.

    Never null: missing values are not breaches. Thresholds are cast to float, so readings at a threshold equal it.
    """
    high_latency = present("latency_p95_ms") > lit(rule.latency_p95_ms).cast("float")
    high_error_rate = present("error_rate") >= lit(rule.error_rate).cast("float")
    return coalesce(high_latency | high_error_rate, lit(False))


def derived_error_metrics() -> dict[str, Column]:
    """Derive `error_count`, `status_2xx` and `error_rate` from the request, 4xx and 5xx counts.

    A count is null if an operand is null or the result overflows an int. The rate is 0 for minutes with no requests.
    """
    request_count = col("request_count")
    error_count = try_add("status_4xx", "status_5xx")
    return {
        "error_count": error_count,
        "status_2xx": try_subtract(request_count, error_count),
        "error_rate": when(request_count > 0, error_count / request_count)
        .otherwise(0.0)
        .cast("float"),
    }


def is_scored() -> Column:
    """Return whether a prediction has a score that is neither null nor NaN."""
    return expr("score is not null and not isnan(score)")
