"""Queries that monitor drift in features, scores and model quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forewarn.functions.stability import BINS
from forewarn.operators import concept_drift, drift
from forewarn.operators.splits import SplitCalendar
from forewarn.plans import monitoring
from forewarn.queries.shared import (
    SETTINGS,
    create_lake_with_silver,
    load_telemetry_with_splits,
)
from forewarn.schemas import MONITORED_METRICS
from forewarn.scratch import checkpoint_df
from forewarn.sources import inputs

DRIFT_SETTINGS = SETTINGS.drift


def _load_held_out_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = inputs.read_valid_telemetry(spark, data_dir)
    return SplitCalendar.of(valid_df).held_out(valid_df)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation-to-test drift and its severity level for all 94 silver features and the score."""
    return monitoring.report_drift(
        create_lake_with_silver(spark, data_dir), inputs.predictions(spark, data_dir)
    )


def drift_from_stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile silver by date, then use only the profiles to compare each date's features with the prior five days."""
    lake = create_lake_with_silver(spark, data_dir)
    monitoring.profile_silver(lake)
    monitoring.report_profile_drift(lake)
    return lake.read_report("profile_drift", "deciles")


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation-to-test score drift for each model run."""
    earlier_df, challenger_df = (
        drift.metric_values(
            inputs.predictions(spark, data_dir, table_name), ["score"], "split"
        )
        for table_name in ("predictions", "challenger_predictions")
    )
    values_df = earlier_df.unionByName(challenger_df.withColumn("metric_no", lit(1)))
    drift_df = drift.val_to_test(values_df, ["earlier", "challenger"], DRIFT_SETTINGS)
    return drift_df.select(
        col("metric").alias("model_run"), "ref_count", "cur_count", "psi", "level"
    )


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bin edges and the validation and test histograms used to compute each metric's PSI."""
    values_df = drift.metric_values(
        _load_held_out_readings(spark, data_dir), MONITORED_METRICS, "split"
    )
    edges_df = checkpoint_df(drift.exact_edges(values_df))
    return drift.histograms(
        drift.val_to_test(values_df, MONITORED_METRICS, DRIFT_SETTINGS, edges_df),
        edges_df,
    )


def approx_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's drift using approximate deciles, which need one scan instead of two for exact deciles."""
    values_df = drift.metric_values(
        _load_held_out_readings(spark, data_dir), MONITORED_METRICS, "split"
    )
    # Quantile sketches depend on merge order, so checkpoint to ensure the reported deciles are those used for binning.
    edges_df = checkpoint_df(drift.estimated_edges(values_df))
    drift_df = drift.val_to_test(
        values_df, MONITORED_METRICS, DRIFT_SETTINGS, edges_df
    ).join(edges_df, "metric_no", "left")
    decile_cols = [col("quantiles")[i].alias(f"decile_{i}") for i in range(BINS + 1)]
    return drift_df.select(
        "metric", "ref_count", "cur_count", *decile_cols, "psi", "level"
    )


def service_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift per service, using each service's own validation data as the reference."""
    return drift.per_service(
        _load_held_out_readings(spark, data_dir), MONITORED_METRICS, DRIFT_SETTINGS
    )


def daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's daily drift against the validation split."""
    return drift.per_day(
        load_telemetry_with_splits(spark, data_dir), MONITORED_METRICS, DRIFT_SETTINGS
    )


def drift_onset_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in the test split at which a metric's drift alert level changes."""
    valid_df = inputs.read_valid_telemetry(spark, data_dir)
    return drift.level_changes(
        valid_df, SplitCalendar.of(valid_df), MONITORED_METRICS, DRIFT_SETTINGS
    )


def model_health_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect concept drift as a drop in average precision over a 24-hour window that slides hourly."""
    return concept_drift.model_health(inputs.scores(spark, data_dir), DRIFT_SETTINGS)


def feature_label_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each metric's correlation with the incident label shifts relative to the training split."""
    return concept_drift.label_shift(
        load_telemetry_with_splits(spark, data_dir), MONITORED_METRICS
    )
