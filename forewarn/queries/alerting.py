"""Queries for alert generation and alert policy evaluation."""

from pyspark.sql import DataFrame, SparkSession

from forewarn.operators import alerts, policies
from forewarn.operators.budget import tune_thresholds_to_budget
from forewarn.operators.cooldown import AlertPolicy, apply_cooldown
from forewarn.operators.incidents import declared_incidents
from forewarn.operators.joins import filter_to_matching_dates
from forewarn.operators.splits import filter_splits
from forewarn.plans import alerting
from forewarn.queries.shared import SETTINGS
from forewarn.schemas import LABEL
from forewarn.sources import inputs
from forewarn.sources.lake import Lake

MANUAL_POLICY = AlertPolicy(SETTINGS.alerts.threshold, SETTINGS.alerts.cooldown_min)
HORIZON_MIN = SETTINGS.incidents.horizon


def _load_scores(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return inputs.scores(spark, data_dir).select(
        "prediction_id", "split", "service_id", "ts", "score", *extra_columns
    )


def _load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return declared_incidents(inputs.read_keyed_telemetry(spark, data_dir))


def alert_policy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert precision, recall and volume for the manual and calibrated thresholds."""
    return alerting.report_alert_policy(
        Lake.scratch(spark), inputs.predictions(spark, data_dir)
    )


def policy_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 155 threshold/cooldown pairs and shortlist the best that meet the precision and volume constraints."""
    return alerting.search_policies(
        Lake.scratch(spark), inputs.predictions(spark, data_dir)
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the alert dashboard tables and return the summary metrics."""
    return alerting.refresh_dashboard(
        Lake.scratch(spark), inputs.predictions(spark, data_dir)
    )


def cooldown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire alerts with a per-service cooldown and count the threshold hits suppressed by each alert."""
    return alerts.with_suppressed_counts(
        _load_scores(spark, data_dir, LABEL), MANUAL_POLICY
    )


def alerts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily alert volume before and after the cooldown, including days with no alerts."""
    scores_df = _load_scores(spark, data_dir, LABEL)
    return alerts.compute_daily_volume(
        scores_df,
        apply_cooldown(
            scores_df, alerts.SERIES_KEYS, [MANUAL_POLICY], keep_suppressed=True
        ),
    )


def top_fired_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-scoring fired alerts in the test split."""
    return alerts.top_n_by_score(
        alerts.get_fired_alerts(
            filter_splits(_load_scores(spark, data_dir, LABEL), "test"), MANUAL_POLICY
        )
    )


def consecutive_hit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert only after two consecutive threshold hits, then apply the cooldown."""
    sustained_hits_df = alerts.find_sustained_hits(
        _load_scores(spark, data_dir),
        MANUAL_POLICY.threshold,
        SETTINGS.alerts.consecutive_hits,
    )
    return alerts.get_fired_alerts(sustained_hits_df, MANUAL_POLICY)


def budgeted_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all noise reduction rules: two consecutive hits, a long cooldown, five alerts per environment per day."""
    settings = SETTINGS.alerts
    sustained_hits_df = alerts.find_sustained_hits(
        _load_scores(spark, data_dir, "env"),
        settings.threshold,
        settings.consecutive_hits,
    )
    alerts_df = alerts.get_fired_alerts(
        sustained_hits_df.drop("streak_rows"),
        AlertPolicy(settings.threshold, settings.budget_cooldown_min),
    )
    return alerts.with_daily_budget(alerts_df, settings.daily_budget)


def alert_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each alert to the next incident within the horizon and compute the lead time."""
    alerts_df = alerts.get_fired_alerts(_load_scores(spark, data_dir), MANUAL_POLICY)
    return alerts.with_lead_times(
        alerts_df, _load_incidents(spark, data_dir), HORIZON_MIN
    )


def incident_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether an alert preceded each incident on a date with predictions, and the reason if none did."""
    incidents_df = filter_to_matching_dates(
        _load_incidents(spark, data_dir), inputs.predictions(spark, data_dir)
    )
    return alerts.compute_incident_coverage(
        incidents_df, _load_scores(spark, data_dir), MANUAL_POLICY, HORIZON_MIN
    )


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the on-call feed by joining each alert to the service's latest valid reading as of the alert time."""
    alerts_df = alerts.get_fired_alerts(_load_scores(spark, data_dir), MANUAL_POLICY)
    return alerts.with_latest_reading(
        alerts_df, inputs.read_valid_telemetry(spark, data_dir)
    )


def ship_bar_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model and the manual policy against the four release criteria."""
    scores_df = inputs.scores(spark, data_dir)
    incidents_df = _load_incidents(spark, data_dir)
    return policies.release_scorecard(
        scores_df, incidents_df, MANUAL_POLICY, SETTINGS.release, HORIZON_MIN
    )


def saved_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every saved alert policy on the test split and compare the results."""
    policies_df = inputs.alert_policies(spark, data_dir)
    return policies.compare_saved(
        inputs.scores(spark, data_dir), policies_df, SETTINGS.alerts
    )


def tune_threshold_to_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each environment's lowest threshold at which validation alerts average at most five per day."""
    val_df = filter_splits(inputs.scores(spark, data_dir), "val")
    return tune_thresholds_to_budget(
        val_df, MANUAL_POLICY.cooldown_min, SETTINGS.alerts.daily_budget
    )
