"""Queries for incidents and training labels, derived from latency and error rate by the incident rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from forewarn.operators import incidents
from forewarn.queries.shared import SETTINGS
from forewarn.sources import inputs

INCIDENT_RULE = SETTINGS.incidents


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incidents and return each one's time range, peak latency and peak error rate."""
    return incidents.detect_incidents(
        inputs.read_keyed_telemetry(spark, data_dir), INCIDENT_RULE
    ).select(
        "start_record_id",
        "service_id",
        "start_ts",
        "end_ts",
        "row_count",
        "peak_latency_p95_ms",
        "peak_error_rate",
        isnull("recovered_ts").alias("is_open"),
    )


def rearmed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect non-overlapping incidents, counting a flapping service as one incident until it recovers."""
    return incidents.detect_non_overlapping_incidents(
        inputs.read_keyed_telemetry(spark, data_dir), INCIDENT_RULE
    )


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading by whether an incident starts within the next 15 readings."""
    return incidents.with_distance_to_incident(
        inputs.read_keyed_telemetry(spark, data_dir), INCIDENT_RULE
    )


def clock_horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each service-minute by whether an incident starts within the next 15 minutes of event time."""
    return incidents.clock_based_labels(
        inputs.read_keyed_telemetry(spark, data_dir), INCIDENT_RULE
    )


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service's source labels with the rule-derived labels as a pre-training check."""
    return incidents.audit_labels(
        inputs.read_keyed_telemetry(spark, data_dir), INCIDENT_RULE
    )


def incident_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's incident rate, mean duration and mean time between incident starts."""
    return incidents.incident_frequency_stats(
        inputs.read_keyed_telemetry(spark, data_dir), INCIDENT_RULE
    )
