"""Queries for ingesting, validating and correcting source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from forewarn.functions.checks import has_key
from forewarn.operators import requests, uploads
from forewarn.operators.incidents import with_incident_labels
from forewarn.operators.resends import source
from forewarn.plans import exporting, ingest, validation
from forewarn.queries.shared import union_with_destination
from forewarn.schemas import LABEL, SOURCE_SCHEMA, UPLOADED_READING, create_small_df
from forewarn.settings import IncidentRule, Settings
from forewarn.sources import inputs
from forewarn.sources.lake import Lake


def label_and_land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive error metrics and labels, write the raw layer, and return counts per service and day."""
    lake = Lake.scratch(spark)
    ingest.label_and_land(lake, inputs.telemetry(spark, data_dir))
    by_service_day = lake.raw.read().filter(has_key()).groupBy("utc_date", "service_id")
    return by_service_day.agg(
        count("*").alias("row_count"),
        coalesce(F.sum("error_count"), lit(0)).alias("error_total"),
        count_if("incident_start").alias("incident_starts"),
        count_if(LABEL).alias("positive_rows"),
    )


def land_non_overlap_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw layer with labels that ignore repeat incidents before recovery, and flag the dropped positives."""
    lake = Lake.scratch(spark, Settings(incidents=IncidentRule(non_overlap=True)))
    ingest.label_and_land(lake, inputs.telemetry(spark, data_dir))
    raw_df = lake.raw.read()
    output_columns = (
        "record_id",
        "service_id",
        "ts",
        "error_rate",
        "incident_start",
        LABEL,
    )
    baseline_df = with_incident_labels(
        raw_df.filter(has_key()), lake.settings.incidents
    )
    is_label_dropped = coalesce(col("horizon_label") & ~col(LABEL), lit(False))
    combined_df = baseline_df.unionByName(
        raw_df.filter(~has_key()), allowMissingColumns=True
    )
    return combined_df.select(*output_columns, is_label_dropped.alias("label_dropped"))


def validate_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the data contracts and return each reading's destination table and failure reason."""
    lake = Lake.scratch(spark)
    validation.validate(lake, inputs.telemetry(spark, data_dir))
    routed_df = union_with_destination(lake.bronze.read(), lake.quarantine.read())
    return routed_df.select(
        "record_id", "utc_date", "service_id", "destination", "reason"
    )


def observed_routing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the telemetry, then each resent batch, and return the counts observed in each single-pass write."""
    lake = Lake.scratch(spark)
    batches = [
        inputs.telemetry(spark, data_dir),
        *ingest.resent_batches(inputs.telemetry_resends(spark, data_dir)),
    ]
    runs = [
        {"run_no": run_no, **validation.route(lake, batch_df)}
        for run_no, batch_df in enumerate(batches)
    ]
    return create_small_df(
        spark, [list(run.values()) for run in runs], dict.fromkeys(runs[0], "bigint")
    )


def repair_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute error metrics for quarantined readings and report which are recovered to bronze."""
    lake = Lake.scratch(spark)
    validation.route(lake, inputs.telemetry(spark, data_dir))
    return validation.repair_quarantine(lake).select(
        "record_id",
        "status_2xx",
        "error_count",
        "error_rate",
        "old_reason",
        "new_reason",
        "recovered",
    )


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded JSON lines into the telemetry schema and return each with its destination and failure reason."""
    lake = Lake.scratch(spark)
    ingest.ingest_uploads(lake, inputs.upload_lines(spark, data_dir))
    routed_df = union_with_destination(
        lake.upload_bronze.read(), lake.upload_quarantine.read()
    )
    return routed_df.select(*UPLOADED_READING, "destination", "reason")


def upload_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's partition values, missing columns, and malformed or mispartitioned line counts."""
    return uploads.audit_files(
        uploads.parse_lines(inputs.upload_lines(spark, data_dir))
    )


def request_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the request log into a per-minute telemetry table with exact latency percentiles."""
    lake = Lake.scratch(spark)
    ingest.roll_up_requests(lake, inputs.request_log(spark, data_dir))
    return lake.request_minutes.read().drop("utc_date")


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's median and 95th percentile request latency, by day and overall."""
    return requests.estimate_latency_quantiles(inputs.request_log(spark, data_dir))


def replace_resent_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply resent batches to the raw layer, overwriting whole service-days, and return the resulting rows."""
    lake = Lake.scratch(spark)
    ingest.land(lake, inputs.telemetry(spark, data_dir))
    ingest.apply_resends(lake, inputs.telemetry_resends(spark, data_dir))
    raw_df = lake.raw.read().filter(has_key())
    return raw_df.select(
        source(),
        "record_id",
        "batch_no",
        "utc_date",
        "service_id",
        "ts",
        "request_count",
        "latency_p95_ms",
    )


def upsert_service_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert duplicate, late and resent readings, keeping the latest one per service and minute."""
    lake = Lake.scratch(spark)
    ingest.upsert_minutes(lake, inputs.telemetry(spark, data_dir))
    ingest.upsert_resends(lake, inputs.telemetry_resends(spark, data_dir))
    return lake.current_minutes.read().select(
        "service_id",
        "minute_ts",
        source(),
        "record_id",
        "received_at",
        "request_count",
        "error_rate",
        "latency_p95_ms",
    )


def export_bronze_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze to directories partitioned by date and service, then read the exported files back."""
    lake = Lake.scratch(spark)
    lake.bronze.replace(inputs.read_valid_telemetry(spark, data_dir))
    if exporting.export_layer(lake, "bronze", lake.path("exported")).isEmpty():
        return lake.bronze.read_so_far().select("record_id", *SOURCE_SCHEMA)
    return inputs.service_folders(spark, lake.path("exported")).select(
        "record_id", *SOURCE_SCHEMA
    )
