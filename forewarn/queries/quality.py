"""Data quality queries that check the completeness and validity of the telemetry."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forewarn.operators import minutes, quality
from forewarn.plans import ingest, workflow
from forewarn.schemas import conform_to_schema
from forewarn.scratch import checkpoint_df
from forewarn.sources import inputs
from forewarn.sources.lake import Lake

_REPORT_METRIC_SCHEMA = {
    "measure": "string",
    "subject": "string",
    "utc_date": "date",
    "figure": "double",
}


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid and invalid row counts, plus the service count, incident count and label rate of the valid rows."""
    return quality.quality_totals(
        quality.quality_profile(inputs.telemetry(spark, data_dir))
    )


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and services that violate each data contract."""
    return quality.reason_counts(
        quality.quality_profile(inputs.telemetry(spark, data_dir))
    )


def top_incident_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten services with the most declared incident starts."""
    return quality.top_incident_services(
        quality.quality_profile(inputs.telemetry(spark, data_dir))
    )


def continuity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the service-days whose minute sequence has gaps or duplicate timestamps."""
    return quality.continuity(inputs.telemetry(spark, data_dir))


def strict_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-minute-aligned, out-of-order, duplicate or implausible readings, which standard validation allows."""
    return quality.find_strict_violations(inputs.telemetry(spark, data_dir))


def dense_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each service's readings to a dense one-minute grid and flag the missing minutes."""
    return minutes.dense_minute_grid(inputs.read_keyed_telemetry(spark, data_dir))


def missing_minute_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each service's ranges of missing minutes, including gaps that span midnight."""
    return minutes.missing_minute_ranges(inputs.read_keyed_telemetry(spark, data_dir))


def daily_quality_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, duplicates and contract violations per service and day, including service-days with no data."""
    return quality.daily_quality_metrics(inputs.read_keyed_telemetry(spark, data_dir))


def unscored_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes that have valid telemetry but no usable score."""
    return quality.find_unscored_minutes(
        inputs.read_valid_telemetry(spark, data_dir),
        inputs.predictions(spark, data_dir),
    )


def approx_daily_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct services and service-minutes per day and overall, as a cheap volume check."""
    return quality.estimate_cardinality(inputs.read_keyed_telemetry(spark, data_dir))


def refresh_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and validate the telemetry, then each resent batch, and return a snapshot of the report after each run."""
    lake, snapshots = Lake.scratch(spark), []
    batches = [
        inputs.telemetry(spark, data_dir),
        *ingest.resent_batches(inputs.telemetry_resends(spark, data_dir)),
    ]
    for run_no, batch_df in enumerate(batches):
        ingest.land(lake, batch_df)
        workflow.run(lake, f"run-{run_no}", ["validate"])
        snapshots.append(
            checkpoint_df(
                _collect_report_metrics(lake).selectExpr(f"{run_no} as run_no", "*")
            )
        )
    return reduce(DataFrame.union, snapshots)


def _collect_report_metrics(lake: Lake) -> DataFrame:
    report_names = "totals", "reasons", "continuity", "top_services"
    totals_df, reasons_df, continuity_df, services_df = (
        lake.read_report("quality", name) for name in report_names
    )
    continuity_df = continuity_df.withColumnRenamed("service_id", "subject")
    metric_dfs = (
        totals_df.unpivot([], totals_df.columns, "measure", "figure"),
        reasons_df.selectExpr(
            "'reason_rows' as measure", "reason as subject", "row_count as figure"
        ),
        continuity_df.unpivot(
            ["subject", "utc_date"], ["gaps", "duplicates"], "measure", "figure"
        ),
        services_df.selectExpr(
            "'top_service_incidents' as measure",
            "service_id as subject",
            "incident_starts as figure",
        ),
    )
    return reduce(
        DataFrame.union,
        (conform_to_schema(df, _REPORT_METRIC_SCHEMA) for df in metric_dfs),
    )
