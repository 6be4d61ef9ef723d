"""Tune each environment's threshold to an alert budget, using an iterative search with its state in a DataFrame."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    nullifzero,
    row_number,
    struct,
    when,
)

from forewarn.functions.clock import MICROS_PER_MINUTE, time_bucket_index, utc_date
from forewarn.functions.numeric import share
from forewarn.operators.cooldown import AlertPolicy, apply_cooldown
from forewarn.operators.joins import lookup_join
from forewarn.scratch import checkpoint_df

# Number of candidate thresholds evaluated per environment in each search iteration.
_SEARCH_STEPS = 256


def tune_thresholds_to_budget(
    predictions: DataFrame, cooldown_min: int, daily_budget: int
) -> DataFrame:
    """Find each environment's lowest observed score that, as a threshold, keeps average daily alerts within budget.

    Raising a threshold never adds alerts, so the search finds the highest over-budget score and returns the next
    higher score. `threshold`, `alerts` and `hits` are null if even the highest score is over budget.
    """
    scores = predictions.select(
        struct("env").alias("place"), "service_id", "ts", "prediction_id", "score"
    )
    budget = daily_budget * scores.select(utc_date()).distinct().count()
    candidates, search_state = _bracket_thresholds(scores, cooldown_min, budget)
    while not search_state.filter("low is not null").isEmpty():
        search_state = checkpoint_df(
            _narrow_search_range(candidates, search_state, cooldown_min, budget)
        )

    is_within_budget = col("score") > col("too_low")
    thresholds = (
        _join_search_state(scores, search_state)
        .groupBy(col("place.env").alias("env"))
        .agg(
            F.min(when(is_within_budget, col("score"))).alias("threshold"),
            F.max(when(is_within_budget, col("alerts"))).alias("alerts"),
            nullifzero(count_if(is_within_budget)).alias("hits"),
        )
    )
    return thresholds.select(
        "env", lit(budget).cast("long").alias("budget"), "threshold", "alerts", "hits"
    )


def _join_search_state(scores: DataFrame, search_state: DataFrame) -> DataFrame:
    return lookup_join(scores, search_state, ["place"], "prediction_id")


def _bracket_thresholds(
    scores: DataFrame, cooldown_min: int, budget: int
) -> tuple[DataFrame, DataFrame]:
    """Compute a lower bound on the threshold, pruning most scores without simulating the cooldown.

    Each service's timeline is split into buckets one cooldown long. An alert and the hits it suppresses span at most
    two buckets, so a threshold with hits in more than `2 * budget` buckets is over budget.

    Returns the rows above the lower bound and the initial search state per environment: `too_low` is known to be over
    budget, `low` to `high` is the remaining search range, and `alerts` is the alert count at the lowest score known
    to be within budget.
    """
    time_bucket = (
        time_bucket_index("ts", cooldown_min * MICROS_PER_MINUTE)
        if cooldown_min > 0
        else col("prediction_id")
    )
    peak_scores = scores.groupBy("place", "service_id", time_bucket).agg(
        F.max("score").alias("peak")
    )
    cutoff_rank = 2 * budget + 1
    ranked = peak_scores.withColumn(
        "rank", row_number().over(Window.partitionBy("place").orderBy(desc("peak")))
    )
    lower_bound = coalesce(
        F.max(when(col("rank") == cutoff_rank, col("peak"))), lit(float("-inf"))
    )
    lower_bounds = checkpoint_df(
        ranked.filter(col("rank") <= cutoff_rank)
        .groupBy("place")
        .agg(lower_bound.alias("too_low"))
    )
    above_bound = _join_search_state(scores, lower_bounds).filter("score > too_low")
    candidates = checkpoint_df(above_bound.select(*scores.columns))
    search_ranges = candidates.groupBy("place").agg(
        F.min("score").alias("low"), F.max("score").alias("high")
    )
    return candidates, lower_bounds.join(search_ranges, "place", "left").withColumn(
        "alerts", lit(None).cast("long")
    )


def _narrow_search_range(
    candidates: DataFrame, search_state: DataFrame, cooldown_min: int, budget: int
) -> DataFrame:
    """Bin each environment's search range, simulate the cooldown per bin, and keep the highest over-budget bin.

    Only that bin's lowest score is known to be over budget. Its other scores remain in the search range.
    """
    score = col("score")
    low = col("low")
    high = col("high")
    bin_index = when(score > high, _SEARCH_STEPS).otherwise(
        floor(share(score - low, high - low) * (_SEARCH_STEPS - 1))
    )
    remaining = _join_search_state(candidates, search_state).filter(score >= low)
    binned = checkpoint_df(remaining.withColumn("step", bin_index))
    simulated_alerts = apply_cooldown(
        binned.select(
            "place.env",
            "service_id",
            "ts",
            "prediction_id",
            col("step").cast("double").alias("score"),
        ),
        ["env", "service_id"],
        [AlertPolicy(threshold, cooldown_min) for threshold in range(_SEARCH_STEPS)],
    )
    alert_counts = simulated_alerts.groupBy(
        struct("env").alias("place"), "policy_no"
    ).count()
    is_over_budget = col("count") > budget
    cutoff_bins = alert_counts.groupBy("place").agg(
        F.max(when(is_over_budget, col("policy_no"))).alias("step"),
        F.max(when(~is_over_budget, col("count"))).alias("affordable_alerts"),
    )
    bin_ranges = binned.groupBy("place", "step").agg(
        F.min(score).alias("step_low"), F.max(score).alias("step_high")
    )
    is_unresolved = col("step_low") < col("step_high")
    return search_state.join(
        cutoff_bins.join(bin_ranges, ["place", "step"], "left"), "place", "left"
    ).select(
        "place",
        greatest("too_low", "step_low").alias("too_low"),
        when(is_unresolved, col("step_low")).alias("low"),
        when(is_unresolved, col("step_high")).alias("high"),
        greatest("alerts", "affordable_alerts").alias("alerts"),
    )
