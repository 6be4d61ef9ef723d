"""Streaming jobs that track each service's status, reporting sessions and incidents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_micros

from forewarn.functions.checks import has_key, is_unhealthy
from forewarn.functions.clock import (
    MICROS_PER_MINUTE,
    truncate_timestamp,
    minutes_between,
)
from forewarn.operators.incidents import find_unhealthy_runs
from forewarn.schemas import conform_to_schema
from forewarn.session import persisted, run_concurrently
from forewarn.sources.tables import ServiceTable, Table
from forewarn.streaming.feed import buffer_complete_minutes
from forewarn.streaming.job import BatchStateTable, StreamingJob, union_with_state

STATUS_SCHEMA = {
    "service_id": "string",
    "record_id": "bigint",
    "last_ts": "timestamp",
    "latency_p95_ms": "float",
    "error_rate": "float",
    "is_unhealthy": "boolean",
    "rows_seen": "bigint",
}

SESSION_SCHEMA = {
    "service_id": "string",
    "first_minute": "timestamp",
    "last_minute": "timestamp",
    "minute_count": "bigint",
    "row_count": "bigint",
}

INCIDENT_SCHEMA = {
    "start_record_id": "bigint",
    "service_id": "string",
    "start_ts": "timestamp",
    "confirmed_ts": "timestamp",
    "recovered_ts": "timestamp",
    "row_count": "bigint",
}


class ServiceStatusTracker(StreamingJob):
    """Tracks each service's latest reading and health. Late readings are counted but never overwrite newer ones."""

    name = "service_status"
    output_mode = "update"

    @property
    def status(self) -> Table:
        return ServiceTable(self.lake.spark, self.path("status"), STATUS_SCHEMA)

    def stream(self) -> DataFrame:
        reading = struct(
            col("ts").alias("last_ts"), "record_id", "latency_p95_ms", "error_rate"
        )
        by_service = self.feed.rows().filter(has_key()).groupBy("service_id")
        latest_df = by_service.agg(
            F.max(reading).alias("newest"), count("*").alias("rows_seen")
        )
        flattened_df = latest_df.select("service_id", "newest.*", "rows_seen")
        return flattened_df.withColumn(
            "is_unhealthy", is_unhealthy(self.lake.settings.incidents)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.status.replace(batch_df, ["service_id"])


class ReportingSessionTracker(StreamingJob):
    """Tracks each service's sessions of consecutive reported minutes, including open ones, as of the latest arrival.

    Sessions can be merged in any order, so no buffering is needed. Sessions that an on-time reading could still extend
    are carried over as state, and replaced in the table when they grow or merge.
    """

    name = "reporting_sessions"

    @property
    def stretches(self) -> Table:
        return Table(
            self.lake.spark, self.path("stretches"), SESSION_SCHEMA, "first_minute"
        )

    def stream(self) -> DataFrame:
        return self.feed.punctual_rows(self.lake.settings.stream).select(
            "service_id", "ts", "received_at"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        open_sessions = BatchStateTable(self.lake.spark, self.path("open_stretches"))
        minute = truncate_timestamp("ts", MICROS_PER_MINUTE)
        by_minute = batch_df.groupBy(
            "service_id", minute.alias("first_minute"), minute.alias("last_minute")
        )
        intervals_df = conform_to_schema(
            by_minute.agg(count("*").alias("row_count")), SESSION_SCHEMA
        )
        intervals_df = union_with_state(
            intervals_df, open_sessions.received_by(batch_id)
        )
        (last_arrival_micros,) = batch_df.agg(unix_micros(F.max("received_at"))).first()
        is_open = (
            unix_micros("last_minute")
            > last_arrival_micros
            - (self.lake.settings.stream.lateness_min + 2) * MICROS_PER_MINUTE
        )
        with persisted(_merge_adjacent_sessions(intervals_df)) as sessions_df:
            run_concurrently(
                self.lake.spark,
                lambda: self.stretches.replace(
                    sessions_df, ["service_id", "first_minute"], scope=intervals_df
                ),
                lambda: open_sessions.leave(sessions_df.filter(is_open), batch_id),
            )


def _merge_adjacent_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping intervals. Even a hot service adds at most one new interval per minute."""
    service_window = Window.partitionBy("service_id").orderBy("first_minute")
    prev_max_end = F.max("last_minute").over(
        service_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "opens", minutes_between(prev_max_end, "first_minute") > 1
    )
    session_start = F.min("first_minute")
    session_end = F.max("last_minute")
    return (
        flagged_df.withColumn("stretch", count_if("opens").over(service_window))
        .groupBy("service_id", "stretch")
        .agg(
            session_start,
            session_end,
            (minutes_between(session_start, session_end) + 1).cast("long"),
            F.sum("row_count"),
        )
        .drop("stretch")
        .toDF(*SESSION_SCHEMA)
    )


class IncidentDetector(StreamingJob):
    """Records an incident once an unhealthy run is long enough, and updates it until a healthy reading closes it."""

    name = "incident_detection"

    @property
    def incidents(self) -> Table:
        return Table(
            self.lake.spark, self.path("incidents"), INCIDENT_SCHEMA, "start_ts"
        )

    def stream(self) -> DataFrame:
        readings_df = self.feed.on_time(self.lake.settings.stream)
        return buffer_complete_minutes(
            readings_df.select(
                "record_id", "service_id", "ts", "latency_p95_ms", "error_rate"
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        open_runs = BatchStateTable(self.lake.spark, self.path("open_runs"))
        with persisted(
            find_unhealthy_runs(
                batch_df, self.lake.settings.incidents, open_runs.received_by(batch_id)
            )
        ) as runs_df:
            run_concurrently(
                self.lake.spark,
                lambda: self.incidents.replace(
                    runs_df.filter("confirmed_ts is not null"), ["start_record_id"]
                ),
                lambda: open_runs.leave(
                    runs_df.filter("recovered_ts is null"), batch_id
                ),
            )
