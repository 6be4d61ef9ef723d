"""Detect incidents in the readings and label the readings that precede them.

A series is one service's readings ordered by `ts` and `record_id`; both must be non-null. An incident is a maximal
run of at least `min_run` unhealthy readings. Except in `clock_based_labels`, runs and horizons are measured in
readings, not minutes.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    get,
    lag,
    lead,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from forewarn.functions.checks import is_unhealthy
from forewarn.functions.clock import minutes_between, utc_date
from forewarn.functions.numeric import present
from forewarn.operators.joins import broadcast_if_small
from forewarn.operators.minutes import (
    BLOCK_KEYS,
    MINUTE_NO,
    group_by_service_minute,
    assign_day_blocks,
    minute_ts,
)
from forewarn.operators.segments import IS_OWNED_COL, SEGMENT_COL, Segments
from forewarn.schemas import LABEL
from forewarn.scratch import checkpoint_df
from forewarn.settings import IncidentRule


def _plan_segments(readings: DataFrame, before: int = 0, after: int = 0) -> Segments:
    return Segments.plan(readings, ["service_id"], ["ts", "record_id"], before, after)


def _is_incident_start(series: WindowSpec, min_run: int) -> Column:
    """Check that a reading begins `min_run` consecutive unhealthy readings and does not follow an unhealthy one."""
    meets_min_run = (
        count_if("_unhealthy").over(series.rowsBetween(0, min_run - 1)) == min_run
    )
    return meets_min_run & ~lag("_unhealthy", 1, False).over(series)


def with_incident_labels(readings: DataFrame, rule: IncidentRule) -> DataFrame:
    """Add `is_start` (an incident starts at this reading) and `horizon_label` (one starts within the horizon)."""
    segments = _plan_segments(readings, before=1, after=rule.horizon + rule.min_run - 1)
    return (
        segments.assign(readings.withColumn("_unhealthy", is_unhealthy(rule)))
        .withColumn("is_start", _is_incident_start(segments.window, rule.min_run))
        .withColumn(
            "horizon_label",
            F.max("is_start").over(segments.window.rowsBetween(0, rule.horizon)),
        )
        .filter(IS_OWNED_COL)
        .drop("_unhealthy", SEGMENT_COL, IS_OWNED_COL)
    )


def with_distance_to_incident(readings: DataFrame, rule: IncidentRule) -> DataFrame:
    """Return the `with_incident_labels` labels plus `rows_to_start`, the unbounded row distance to the next start."""
    segments = _plan_segments(readings, before=1, after=rule.min_run - 1)
    flagged = segments.assign(
        readings.select(
            "record_id", "service_id", "ts", is_unhealthy(rule).alias("_unhealthy")
        )
    )
    flagged = flagged.withColumn(
        "is_start", _is_incident_start(segments.window, rule.min_run)
    ).filter(IS_OWNED_COL)
    # Also counting starts makes both segment summaries depend on the window, so they reuse its shuffle with no rescan.
    remaining_counts = {
        "rows_left": lit(1),
        "starts_left": col("is_start").cast("long"),
    }
    numbered = segments.running(
        flagged, sums=remaining_counts, backward=True, shuffled=True
    )
    counts_at_start = {"next_start": when(col("is_start"), struct(*remaining_counts))}
    with_next_start = segments.running(
        numbered, maxima=counts_at_start, backward=True, shuffled=True
    )
    distance = col("rows_left") - col("next_start.rows_left")
    return with_next_start.select(
        "record_id",
        "service_id",
        "ts",
        "is_start",
        distance.alias("rows_to_start"),
        coalesce(distance <= rule.horizon, lit(False)).alias("horizon_label"),
    )


def clock_based_labels(readings: DataFrame, rule: IncidentRule) -> DataFrame:
    """Compute labels per service and reported minute, measuring runs and horizons in minutes.

    A minute is unhealthy if any of its readings is, and a minute with no readings ends a run.
    """
    minutes = group_by_service_minute(readings).agg(
        bool_or(is_unhealthy(rule)).alias("is_unhealthy")
    )
    blocks = assign_day_blocks(minutes, before=1, after=rule.horizon + rule.min_run - 1)
    minute_window = Window.partitionBy(*BLOCK_KEYS).orderBy(MINUTE_NO)

    def count_unhealthy_minutes(start, end):
        return count_if("is_unhealthy").over(minute_window.rangeBetween(start, end))

    is_start = (count_unhealthy_minutes(0, rule.min_run - 1) == rule.min_run) & (
        count_unhealthy_minutes(-1, -1) == 0
    )
    return (
        blocks.withColumn("is_start", is_start)
        .withColumn(
            "horizon_label",
            F.max("is_start").over(minute_window.rangeBetween(0, rule.horizon)),
        )
        .filter(IS_OWNED_COL)
        .select("service_id", minute_ts(), "is_unhealthy", "is_start", "horizon_label")
    )


def audit_labels(readings: DataFrame, rule: IncidentRule) -> DataFrame:
    """Compare the declared incident starts and labels with those derived from the rule, per service."""
    declared = col(LABEL)
    derived = col("horizon_label")
    return (
        with_incident_labels(readings, rule)
        .groupBy("service_id")
        .agg(
            count_if("incident_start").alias("declared_starts"),
            count_if("is_start").alias("rule_starts"),
            count_if(col("incident_start") & col("is_start")).alias("shared_starts"),
            count_if(declared & derived).alias("both_positive"),
            count_if(declared & ~derived).alias("declared_only"),
            count_if(~declared & derived).alias("rule_only"),
            count_if(~declared & ~derived).alias("both_negative"),
        )
    )


def find_unhealthy_runs(
    readings: DataFrame, rule: IncidentRule, open_runs: DataFrame | None = None
) -> DataFrame:
    """Return every maximal run of unhealthy readings, regardless of length, with its time range and peak metrics.

    `confirmed_ts` is when the run became long enough to be an incident, and `recovered_ts` is the time of the
    healthy reading that ended it. `healthy_before` counts the earlier healthy readings in the series and serves as
    the run ID. For incremental processing, pass the unrecovered runs from earlier batches as `open_runs`.
    """
    partial_runs = readings.select(
        "service_id",
        "ts",
        "record_id",
        is_unhealthy(rule).alias("unhealthy"),
        col("ts").alias("end_ts"),
        lit(1).cast("long").alias("row_count"),
        present("latency_p95_ms").alias("peak_latency_p95_ms"),
        present("error_rate").alias("peak_error_rate"),
        lit(None).cast("timestamp").alias("confirmed_ts"),
    )
    if open_runs is not None:
        resumed_runs = open_runs.withColumnsRenamed(
            {"start_ts": "ts", "start_record_id": "record_id"}
        )
        partial_runs = partial_runs.unionByName(
            resumed_runs.withColumn("unhealthy", lit(True)).select(
                *partial_runs.columns
            )
        )

    segments = _plan_segments(partial_runs, after=max(rule.min_run - 1, 1))
    lead_timestamps = array(
        *[lead("ts", offset).over(segments.window) for offset in range(rule.min_run)]
    )
    recovered_ts = lead(when(~col("unhealthy"), col("ts"))).over(segments.window)
    with_lookahead = (
        segments.assign(partial_runs)
        .withColumns({"upcoming": lead_timestamps, "recovered_ts": recovered_ts})
        .filter(IS_OWNED_COL)
    )
    numbered = segments.running(
        with_lookahead, sums={"healthy_before": (~col("unhealthy")).cast("long")}
    )

    rows_to_confirm = (rule.min_run - least("row_count", lit(rule.min_run))).cast("int")
    confirmed_ts = F.min(coalesce("confirmed_ts", get("upcoming", rows_to_confirm)))
    return (
        numbered.filter("unhealthy")
        .groupBy("service_id", "healthy_before")
        .agg(
            min_by("record_id", struct("ts", "record_id")).alias("start_record_id"),
            F.min("ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("row_count").alias("row_count"),
            F.max("peak_latency_p95_ms").alias("peak_latency_p95_ms"),
            F.max("peak_error_rate").alias("peak_error_rate"),
            when(F.sum("row_count") >= rule.min_run, confirmed_ts).alias(
                "confirmed_ts"
            ),
            F.max("recovered_ts").alias("recovered_ts"),
        )
    )


def detect_incidents(readings: DataFrame, rule: IncidentRule) -> DataFrame:
    """Return the unhealthy runs with at least `min_run` readings."""
    return find_unhealthy_runs(readings, rule).filter(col("row_count") >= rule.min_run)


def detect_non_overlapping_incidents(
    readings: DataFrame, rule: IncidentRule
) -> DataFrame:
    """Detect incidents under the non-overlap rule, counting a flapping service once until it fully recovers.

    Runs separated by fewer than `recovery_run` healthy readings are merged into one episode. The incident spans from
    the episode's first run of at least `min_run` readings to the episode's end; later qualifying runs are suppressed.
    """
    columns = (
        "service_id",
        "healthy_before",
        "start_record_id",
        "start_ts",
        "end_ts",
        "row_count",
    )
    runs = checkpoint_df(find_unhealthy_runs(readings, rule).select(*columns))
    segments = Segments.plan(runs, ["service_id"], ["healthy_before"], before=1)
    healthy_gap = col("healthy_before") - lag("healthy_before", 1, 0).over(
        segments.window
    )
    flagged = (
        segments.assign(runs)
        .withColumn("rearmed", (healthy_gap >= rule.recovery_run).cast("long"))
        .filter(IS_OWNED_COL)
    )
    episode_runs = segments.running(
        flagged, sums={"spell": col("rearmed"), "unhealthy_through": col("row_count")}
    )

    meets_min_run = col("row_count") >= rule.min_run
    unhealthy_before = (col("unhealthy_through") - col("row_count")).alias(
        "unhealthy_before"
    )
    first_qualifying_run = F.min(
        when(meets_min_run, struct(unhealthy_before, "start_record_id", "start_ts"))
    )
    incidents = episode_runs.groupBy("service_id", "spell").agg(
        first_qualifying_run["start_record_id"].alias("start_record_id"),
        first_qualifying_run["start_ts"].alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        (F.max("unhealthy_through") - first_qualifying_run["unhealthy_before"]).alias(
            "unhealthy_rows"
        ),
        (count_if(meets_min_run) - 1).alias("suppressed_runs"),
    )
    return incidents.filter("suppressed_runs >= 0").select(
        "start_record_id",
        "service_id",
        "start_ts",
        "end_ts",
        "unhealthy_rows",
        "suppressed_runs",
    )


def with_non_overlap_labels(readings: DataFrame, rule: IncidentRule) -> DataFrame:
    """Add the same columns as `with_incident_labels`, using only starts from `detect_non_overlapping_incidents`."""
    join_keys = ["service_id", "ts", "record_id"]
    starts = detect_non_overlapping_incidents(readings, rule).select(
        "service_id", "start_ts", "start_record_id", lit(True)
    )
    starts = broadcast_if_small(checkpoint_df(starts.toDF(*join_keys, "is_start")))
    segments = _plan_segments(readings, after=rule.horizon)
    return (
        segments.assign(
            readings.join(starts, join_keys, "left").fillna({"is_start": False})
        )
        .withColumn(
            "horizon_label",
            F.max("is_start").over(segments.window.rowsBetween(0, rule.horizon)),
        )
        .filter(IS_OWNED_COL)
        .drop(SEGMENT_COL, IS_OWNED_COL)
    )


def incident_frequency_stats(readings: DataFrame, rule: IncidentRule) -> DataFrame:
    """Compute incident frequency, mean duration and mean time between incident starts, per service."""
    reported_days = readings.groupBy("service_id").agg(
        count_distinct(utc_date()).alias("reported_days")
    )
    count = F.count("*")
    service_stats = (
        detect_incidents(readings, rule)
        .groupBy("service_id")
        .agg(
            count.alias("incidents"),
            (avg(minutes_between("start_ts", "end_ts")) + 1).alias("mean_duration_min"),
            try_divide(
                minutes_between(F.min("start_ts"), F.max("start_ts")), count - 1
            ).alias("mean_spacing_min"),
        )
    )
    incident_count = coalesce("incidents", lit(0))
    return reported_days.join(service_stats, "service_id", "left").select(
        "service_id",
        "reported_days",
        incident_count.alias("incidents"),
        (incident_count / col("reported_days")).alias("incidents_per_day"),
        "mean_duration_min",
        "mean_spacing_min",
    )


def declared_incidents(readings: DataFrame) -> DataFrame:
    """Return the distinct (`service_id`, `ts`) pairs at which responders declared an incident."""
    return readings.filter("incident_start").select("service_id", "ts").distinct()
