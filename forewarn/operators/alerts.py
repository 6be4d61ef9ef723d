"""Generate alerts from prediction scores and join them to related incidents and readings.

All functions expect predictions with a valid score. Unless noted otherwise, the cooldown is tracked separately per
split and service, so that alerts in the validation split never suppress alerts in the test split.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from forewarn.functions.clock import add_minutes, minutes_between, utc_date
from forewarn.operators.asof import asof_join_backward, asof_join_forward
from forewarn.operators.cooldown import AlertPolicy, apply_cooldown
from forewarn.operators.reports import top
from forewarn.operators.segments import IS_OWNED_COL, SEGMENT_COL, Segments
from forewarn.schemas import LABEL
from forewarn.scratch import checkpoint_df

SERIES_KEYS = ("split", "service_id")
FEED_METRICS = ("latency_p95_ms", "error_rate", "cpu_pct", "mem_pct")


def get_fired_alerts(
    predictions: DataFrame, policy: AlertPolicy, series: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the predictions that fire an alert under `policy`, with their original columns."""
    return apply_cooldown(predictions, series, [policy]).select(*predictions.columns)


def with_suppressed_counts(predictions: DataFrame, policy: AlertPolicy) -> DataFrame:
    """Return fired alerts with `suppressed_hits`, the number of later hits suppressed by each alert's cooldown."""
    if policy.cooldown_min <= 0:
        return get_fired_alerts(predictions, policy).withColumn(
            "suppressed_hits", lit(0).cast("long")
        )
    hits = apply_cooldown(predictions, SERIES_KEYS, [policy], keep_suppressed=True)
    alerts = hits.groupBy(*SERIES_KEYS, "alert_ts").agg(
        any_value(when(col("fired"), struct(*predictions.columns)), True).alias(
            "alert"
        ),
        count_if(~col("fired")).alias("suppressed_hits"),
    )
    return alerts.select("alert.*", "suppressed_hits")


def compute_daily_volume(predictions: DataFrame, hits: DataFrame) -> DataFrame:
    """Count hits and alerts per split and date, including dates with no hits.

    `hits` must come from a single policy and include the `fired` column.
    """
    fired = col("fired")
    split_dates = predictions.select("split", utc_date().alias("utc_date")).distinct()
    daily_counts = hits.groupBy("split", utc_date().alias("utc_date")).agg(
        count("*").alias("hits"),
        count_if(fired).alias("alerts"),
        count_if(fired & col(LABEL)).alias("true_alerts"),
        count_distinct(when(fired, col("service_id"))).alias("services_alerted"),
    )
    return split_dates.join(daily_counts, split_dates.columns, "left").fillna(0)


def top_n_by_score(df: DataFrame, n: int = 50) -> DataFrame:
    """Return the `n` highest-scoring rows, ranked in `alert_rank`. Ties are broken by earliest timestamp."""
    ranked = top(df, n, [-col("score"), "ts", "prediction_id"], "alert_rank")
    return ranked.select(
        "prediction_id", "alert_rank", "ts", "service_id", "score", LABEL
    )


def find_sustained_hits(
    predictions: DataFrame,
    threshold: float,
    min_streak: int,
    series: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return the hits at which a streak has at least `min_streak` consecutive hits, with its length in `streak_rows`.

    The result is checkpointed because it is small and the downstream cooldown reads it more than once.
    """
    segments = Segments.plan(predictions, series, ["ts", "prediction_id"])
    numbered = segments.running(segments.assign(predictions), sums={"position": lit(1)})
    miss_position = when(col("score") < threshold, col("position")).otherwise(0)
    streaks = segments.running(numbered, maxima={"last_miss": miss_position})
    streaks = streaks.select(
        *predictions.columns, (col("position") - col("last_miss")).alias("streak_rows")
    )
    return checkpoint_df(streaks.filter(col("streak_rows") >= max(min_streak, 1)))


def with_daily_budget(alerts: DataFrame, budget: int) -> DataFrame:
    """Number alerts per environment and date in `daily_no`, and flag the first `budget` as `delivered`."""
    dated_alerts = checkpoint_df(alerts).withColumn("_date", utc_date())
    segments = Segments.plan(dated_alerts, ["env", "_date"], ["ts", "prediction_id"])
    numbered = segments.running(
        segments.assign(dated_alerts), sums={"daily_no": lit(1)}
    )
    return numbered.withColumn("delivered", col("daily_no") <= budget).drop(
        "_date", SEGMENT_COL, IS_OWNED_COL
    )


def with_lead_times(
    alerts: DataFrame, incidents: DataFrame, horizon_min: int
) -> DataFrame:
    """Add `incident_ts` and `lead_min` for the service's first incident within the horizon after each alert."""
    matched = asof_join_forward(
        alerts, col("ts"), incidents, {"incident_ts": col("ts")}
    )
    incident_ts = when(
        col("incident_ts") <= add_minutes("ts", horizon_min), col("incident_ts")
    )
    return matched.withColumns(
        {"incident_ts": incident_ts, "lead_min": minutes_between("ts", incident_ts)}
    )


def compute_incident_coverage(
    incidents: DataFrame, predictions: DataFrame, policy: AlertPolicy, horizon_min: int
) -> DataFrame:
    """Classify each incident by the predictions made within the horizon before it.

    The `outcome` is 'warned' if an alert fired, 'suppressed' if the cooldown suppressed every hit, 'low_score' if
    no score reached the threshold and 'unscored' if there was no score.
    """
    scores = predictions.select("prediction_id", *SERIES_KEYS, "ts", "score")
    alerts = get_fired_alerts(scores, policy).withColumn("fired", lit(True))
    value_exprs = {
        "first_alert": when(col("fired"), col("ts")),
        "first_hit": when(col("score") >= policy.threshold, col("ts")),
        "first_score": col("ts"),
    }
    matched = asof_join_forward(
        incidents.withColumnRenamed("ts", "incident_ts"),
        add_minutes("incident_ts", -horizon_min),
        scores.unionByName(alerts, allowMissingColumns=True),
        value_exprs,
    )
    has_alert, has_hit, has_score = (
        col(name) <= col("incident_ts") for name in value_exprs
    )
    outcome = (
        when(has_alert, "warned")
        .when(has_hit, "suppressed")
        .when(has_score, "low_score")
        .otherwise("unscored")
    )
    first_alert_ts = when(has_alert, col("first_alert"))
    return matched.select(
        "service_id",
        "incident_ts",
        outcome.alias("outcome"),
        first_alert_ts.alias("first_alert_ts"),
        minutes_between(first_alert_ts, "incident_ts").alias("lead_min"),
    )


def with_latest_reading(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the service's latest reading at or before each alert, with no limit on its age."""
    reading = struct(col("ts").alias("reading_ts"), "record_id", *FEED_METRICS)
    matched = asof_join_backward(alerts, col("ts"), readings, {"reading": reading})
    return matched.select(
        *alerts.columns,
        *[f"reading.{name}" for name in ("record_id", "reading_ts", *FEED_METRICS)],
    )
