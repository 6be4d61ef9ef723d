"""Queries for model evaluation and threshold calibration on gold-layer scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from forewarn.functions.clock import utc_date
from forewarn.functions.numeric import f_beta
from forewarn.operators import ranking, thresholds
from forewarn.queries.shared import SETTINGS
from forewarn.sources import inputs

THRESHOLD_SWEEP_STEPS = 10_000


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's precision and recall at every distinct score."""
    return ranking.score_curve(inputs.scores(spark, data_dir), ["split"]).select(
        "split",
        col("score").alias("threshold"),
        "true_positives",
        "false_positives",
        ranking.precision().alias("precision_score"),
        ranking.recall().alias("recall_score"),
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's exact average precision and ROC-AUC."""
    return ranking.summary(inputs.scores(spark, data_dir), ["split"])


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each split's average precision and ROC-AUC to within 0.005, by day and overall."""
    span = explode(array(utc_date().cast("string"), lit("all")))
    return ranking.approx_ranking_summary(
        inputs.scores(spark, data_dir).withColumn("span", span), ["split", "span"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and averaged precision, recall, F1 and support at the calibrated threshold."""
    scores_df = inputs.scores(spark, data_dir)
    calibration = thresholds.calibrate_threshold(
        scores_df, SETTINGS.alerts.precision_target
    )
    return thresholds.classification_report(scores_df, calibration.threshold)


def calibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate a threshold for every precision target from 50% to 95% and evaluate each on the test split."""
    return thresholds.calibration_table(inputs.scores(spark, data_dir), range(50, 96))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute confusion counts, precision, recall and F-beta for every step of the threshold slider."""
    return thresholds.sweep_thresholds(
        inputs.scores(spark, data_dir), THRESHOLD_SWEEP_STEPS
    ).select(
        "split",
        "step_no",
        "threshold",
        "true_positives",
        "false_positives",
        (col("all_positives") - col("true_positives")).alias("false_negatives"),
        ranking.precision().alias("precision_score"),
        ranking.recall().alias("recall_score"),
        f_beta(ranking.precision(), ranking.recall(), SETTINGS.grid.beta).alias(
            "fbeta"
        ),
    )


def service_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model and calibrate a threshold separately for each service."""
    return thresholds.calibrate_per_service(
        inputs.scores(spark, data_dir), SETTINGS.alerts.precision_target
    )


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline and challenger model runs on the same service-minutes before promoting the challenger."""
    challenger_df = inputs.scores(spark, data_dir, "challenger_predictions")
    return ranking.compare_runs(
        inputs.scores(spark, data_dir), challenger_df, SETTINGS.alerts.threshold
    )
