"""Data quality checks: contract violations, time series continuity and coverage gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    map_from_entries,
    split,
    struct,
    try_divide,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)

from forewarn.functions.checks import (
    failure_reason,
    has_key,
    is_valid_reading,
    is_scored,
    concat_failure_reasons,
)
from forewarn.functions.clock import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    time_bucket_index,
    utc_date,
)
from forewarn.functions.numeric import share
from forewarn.operators.joins import filter_to_matching_dates
from forewarn.operators.minutes import MINUTE_NO, group_by_service_minute, minute_ts
from forewarn.operators.reports import top
from forewarn.operators.segments import IS_OWNED_COL, SEGMENT_COL, Segments
from forewarn.schemas import LABEL

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def with_failure_reason(readings: DataFrame) -> DataFrame:
    """Add `reason`, listing columns missing from the source file and violated data contracts, or null if none."""
    if "missing_columns" not in readings.columns:
        return readings.withColumn("reason", failure_reason())
    missing_columns_reason = concat(lit("missing_columns:"), "missing_columns")
    validated_df = readings.withColumn("reason", failure_reason())
    return validated_df.withColumn(
        "reason", concat_failure_reasons(missing_columns_reason, col("reason"))
    )


def quality_profile(readings: DataFrame) -> DataFrame:
    """Count readings per service and combination of failure reasons. One scan yields all quality report metrics."""
    return (
        with_failure_reason(readings)
        .groupBy("service_id", "reason")
        .agg(*_reading_count_aggs())
    )


def quality_totals(profile_df: DataFrame) -> DataFrame:
    """Return one row with valid and invalid counts, plus the services, incidents and label rate of valid readings."""
    is_valid = col("reason").isNull()

    def sum_where(name, condition=lit(True)):
        return coalesce(F.sum(when(condition, col(name))), lit(0))

    return profile_df.agg(
        sum_where("row_count").alias("rows_total"),
        sum_where("row_count", is_valid).alias("rows_good"),
        sum_where("row_count", ~is_valid).alias("rows_bad"),
        count_if(is_valid).alias("service_count"),
        sum_where("incident_starts", is_valid).alias("incident_starts"),
        share(sum_where("positives", is_valid), sum_where("row_count", is_valid)).alias(
            "label_prevalence"
        ),
    )


def reason_counts(profile_df: DataFrame) -> DataFrame:
    """Count the rows and services that violate each contract. A row is counted once for each of its reasons."""
    exploded_df = profile_df.select(
        "service_id", "row_count", explode(split("reason", ";")).alias("reason")
    )
    return exploded_df.groupBy("reason").agg(
        F.sum("row_count").alias("row_count"),
        count_distinct("service_id").alias("service_count"),
    )


def top_incident_services(profile_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the services with the most declared incident starts among their valid readings."""
    valid_df = profile_df.filter("reason is null")
    ranked_df = top(
        valid_df, limit, [-col("incident_starts"), "service_id"], "service_rank"
    )
    return ranked_df.select("service_id", "service_rank", "incident_starts")


def continuity(readings: DataFrame) -> DataFrame:
    """Return the service-days in which consecutive readings are not exactly one minute apart.

    A repeated timestamp counts as both a duplicate and a gap. Readings are not compared across midnight.
    """
    deltas_df = _with_time_deltas(
        readings.filter(has_key()).select("service_id", "ts", "record_id")
    )
    return (
        deltas_df.filter(col("step") != MICROS_PER_MINUTE)
        .groupBy("utc_date", "service_id")
        .agg(*_continuity_aggs())
    )


def slice_quality(validated_df: DataFrame) -> DataFrame:
    """Aggregate readings that have a `reason` column into quality report inputs, per slice and combination of reasons.

    Each aggregate depends only on its own slice (service and UTC date), so slices can be overwritten independently.
    No metric columns are read.
    """
    projected_df = validated_df.select(
        "service_id", "ts", "record_id", "reason", "incident_start", LABEL
    )
    missing_key_df = projected_df.filter(~has_key()).withColumn("utc_date", utc_date())
    deltas_df = _with_time_deltas(projected_df.filter(has_key())).unionByName(
        missing_key_df, allowMissingColumns=True
    )
    return deltas_df.groupBy("utc_date", "service_id", "reason").agg(
        F.min("ts").alias("first_ts"), *_reading_count_aggs(), *_continuity_aggs()
    )


def build_quality_report(slices_df: DataFrame) -> dict[str, DataFrame]:
    """Build the quality report tables by aggregating the output of `slice_quality`."""

    def sum_by(keys: list[str], *count_cols: str) -> DataFrame:
        return slices_df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )

    profile_df = sum_by(
        ["service_id", "reason"], "row_count", "incident_starts", "positives"
    )
    return {
        "totals": quality_totals(profile_df),
        "reasons": reason_counts(profile_df),
        "continuity": sum_by(["utc_date", "service_id"], "gaps", "duplicates").filter(
            "gaps > 0"
        ),
        "top_services": top_incident_services(profile_df),
    }


def _reading_count_aggs() -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_if("incident_start").alias("incident_starts"),
        count_if(LABEL).alias("positives"),
    ]


def _with_time_deltas(keyed_df: DataFrame) -> DataFrame:
    """Add `utc_date` and `step`, the microseconds since the previous reading in the same slice."""
    dated_df = keyed_df.withColumn("utc_date", utc_date())
    segments = Segments.plan(
        dated_df, ["service_id", "utc_date"], ["ts", "record_id"], before=1
    )
    delta_micros = unix_micros("ts") - unix_micros(lag("ts").over(segments.window))
    return (
        segments.assign(dated_df).withColumn("step", delta_micros).filter(IS_OWNED_COL)
    )


def _continuity_aggs() -> list[Column]:
    return [
        count_if(col("step") != MICROS_PER_MINUTE).alias("gaps"),
        count_if(col("step") == 0).alias("duplicates"),
    ]


def find_strict_violations(readings: DataFrame) -> DataFrame:
    """Return readings that violate rules not enforced by standard validation, with all violations in `reason`.

    Two rules depend on a service's arrival order: timestamps must not be out of order or duplicated.
    """
    flagged_df = readings.select(
        "record_id",
        "service_id",
        "ts",
        "received_at",
        expr("error_count > request_count").alias("errors_exceed_requests"),
        expr("latency_p50_ms <= 0 or latency_p95_ms <= 0").alias(
            "latency_not_positive"
        ),
    )
    keyed_df = flagged_df.filter(has_key())
    event_time_segments = Segments.plan(
        keyed_df, ["service_id"], ["ts", "received_at", "record_id"], before=1
    )
    arrival_segments = Segments.plan(
        keyed_df, ["service_id"], ["received_at", "record_id"]
    )
    windowed_df = event_time_segments.assign(keyed_df).withColumn(
        "previous_ts", lag("ts").over(event_time_segments.window)
    )
    windowed_df = windowed_df.filter(IS_OWNED_COL).drop(SEGMENT_COL, IS_OWNED_COL)
    windowed_df = arrival_segments.running(
        arrival_segments.assign(windowed_df), maxima={"latest_ts": col("ts")}
    )

    ts = col("ts")
    rules = {
        "missing_ts": ts.isNull(),
        "missing_service_id": col("service_id").isNull(),
        "not_minute_aligned": unix_micros(ts) % MICROS_PER_MINUTE != 0,
        "back_in_time": col("latest_ts") > ts,
        "repeated_ts": col("previous_ts") == ts,
        "errors_exceed_requests": col("errors_exceed_requests"),
        "latency_not_positive": col("latency_not_positive"),
    }
    reason = concat_failure_reasons(
        *[when(is_violated, rule_name) for rule_name, is_violated in rules.items()]
    )
    combined_df = windowed_df.unionByName(
        flagged_df.filter(~has_key()), allowMissingColumns=True
    )
    return combined_df.select(
        "record_id", "service_id", "ts", reason.alias("reason")
    ).filter("reason is not null")


def daily_quality_metrics(readings: DataFrame) -> DataFrame:
    """Compute coverage, duplicates and contract failures per service and date, including a service's empty days."""
    per_minute_df = group_by_service_minute(readings).agg(
        count("*").alias("rows"), count_if(is_valid_reading()).alias("good")
    )
    daily_df = per_minute_df.groupBy(
        "service_id", utc_date(minute_ts()).alias("utc_date")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum(col("rows") - col("good")).alias("bad_rows"),
        count("*").alias("minutes_reported"),
    )
    # Both collections are bounded: at most one entry per calendar date.
    dates = readings.agg(collect_set(utc_date())).scalar()
    count_cols = ("row_count", "bad_rows", "minutes_reported")
    per_service_df = daily_df.groupBy("service_id").agg(
        map_from_entries(collect_list(struct("utc_date", struct(*count_cols)))).alias(
            "reported"
        )
    )
    date_spine_df = per_service_df.withColumn("dates", dates).select(
        explode("dates").alias("utc_date"), "service_id", "reported"
    )
    day_counts = try_element_at("reported", "utc_date")
    filled_df = date_spine_df.select(
        "utc_date",
        "service_id",
        *[coalesce(day_counts[name], lit(0)).alias(name) for name in count_cols],
    )
    return filled_df.withColumns(
        {
            "surplus_rows": col("row_count") - col("minutes_reported"),
            "coverage": col("minutes_reported") / MINUTES_PER_DAY,
            "bad_share": try_divide("bad_rows", "row_count"),
        }
    )


def find_unscored_minutes(
    valid_readings: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return service-minutes with valid readings but no usable score, limited to dates that have predictions."""
    expected_df = filter_to_matching_dates(valid_readings, predictions)
    reported_df = group_by_service_minute(expected_df).agg(
        count("*").alias("telemetry_rows")
    )
    attempts_df = group_by_service_minute(predictions).agg(
        bool_or(is_scored()).alias("succeeded")
    )
    unscored_df = reported_df.join(
        attempts_df, ["service_id", MINUTE_NO], "left"
    ).filter("succeeded is not true")
    cause = when(col("succeeded").isNull(), "no_row").otherwise("no_score")
    return unscored_df.select(
        "service_id", minute_ts(), cause.alias("cause"), "telemetry_rows"
    )


def estimate_cardinality(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct services and service-minutes, per date and over `all` dates.

    Only HyperLogLog sketches are shuffled, and the overall estimates come from merging the daily sketches.
    """
    key_hashes = {
        "service_count": xxhash64("service_id"),
        "service_minutes": xxhash64(
            "service_id", time_bucket_index("ts", MICROS_PER_MINUTE)
        ),
    }
    daily_df = readings.groupBy(utc_date().alias("utc_date")).agg(
        count("*").alias("row_count"),
        *[
            hll_sketch_agg(key_hash, _HLL_LG_CONFIG_K).alias(name)
            for name, key_hash in key_hashes.items()
        ],
    )
    spans_df = daily_df.withColumn(
        "span", explode(array(col("utc_date").cast("string"), lit("all")))
    )
    default_total_df = readings.sparkSession.range(1).select(
        lit("all").alias("span"), lit(0).alias("row_count")
    )
    by_span = spans_df.unionByName(default_total_df, allowMissingColumns=True).groupBy(
        "span"
    )
    sketches_df = by_span.agg(
        F.sum("row_count").alias("row_count"),
        *[hll_union_agg(n).alias(n) for n in key_hashes],
    )
    # An unmerged sketch's estimate depends on insertion order; a union with itself removes that dependence.
    return sketches_df.withColumns(
        {name: hll_sketch_estimate(hll_union(name, name)) for name in key_hashes}
    )
