"""Score threshold calibration on the validation split, and threshold metrics before any cooldown is applied.

Input DataFrames must have a valid `score`, the label and the split.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from forewarn.functions.numeric import count_at_most, double_array, share
from forewarn.operators.ranking import (
    class_count_aggs,
    hits,
    precision,
    recall,
    score_curve,
    summary,
)
from forewarn.operators.segments import Segments
from forewarn.operators.splits import filter_splits
from forewarn.schemas import LABEL, create_small_df

# The threshold that applies when no score reaches the precision target.
FALLBACK_THRESHOLD = 1.0


class Calibration(NamedTuple):
    """A model's calibrated threshold and average precision on the validation split."""

    threshold: float
    average_precision: float | None


def calibrate_threshold(scored_df: DataFrame, precision_target: float) -> Calibration:
    """Find the lowest validation score that meets the precision target. Test rows are ignored."""
    summary_rows = summary(
        filter_splits(scored_df, "val"), ["split"], precision_target
    ).collect()
    if not summary_rows:
        return Calibration(FALLBACK_THRESHOLD, None)
    (val_row,) = summary_rows
    return Calibration(
        FALLBACK_THRESHOLD if val_row.threshold is None else val_row.threshold,
        val_row.average_precision,
    )


def thresholds_for_targets(
    scored_df: DataFrame, precision_targets: Sequence[float]
) -> dict[float, float | None]:
    """Map each precision target to its threshold, or None if it cannot be met, using a single validation curve."""
    targets = sorted(set(precision_targets))
    if not targets:
        return {}
    num_targets_met = count_at_most(double_array(targets), len(targets), precision())
    curve_df = score_curve(filter_splits(scored_df, "val"), ["split"]).withColumn(
        "reached", num_targets_met
    )
    min_scores = curve_df.groupBy("reached").agg(F.min("score")).collect()
    return {
        target: min(
            (score for count, score in min_scores if count > index), default=None
        )
        for index, target in enumerate(targets)
    }


def counts_at_thresholds(
    scored_df: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute a curve per split with one row for each given `threshold`, in a single pass over the data."""
    sorted_thresholds = sorted(set(thresholds))
    threshold_array = double_array(sorted_thresholds)
    curve_df = _step_curve(
        scored_df,
        count_at_most(threshold_array, len(sorted_thresholds), col("score")),
        len(sorted_thresholds),
    )
    return curve_df.withColumn("threshold", get(threshold_array, "step_no")).drop(
        "step_no"
    )


def sweep_thresholds(scored_df: DataFrame, num_steps: int) -> DataFrame:
    """Compute a curve per split with one row for each `threshold` = `step_no / num_steps` from 0 to 1."""
    nearest_step = rint(col("score") * num_steps)
    steps_reached = nearest_step + (nearest_step / num_steps <= col("score")).cast(
        "int"
    )
    clamped_steps = greatest(least(steps_reached, lit(num_steps + 1)), lit(0)).cast(
        "int"
    )
    return _step_curve(scored_df, clamped_steps, num_steps + 1).withColumn(
        "threshold", col("step_no") / num_steps
    )


def _step_curve(
    scored_df: DataFrame, steps_reached: Column, step_count: int
) -> DataFrame:
    """Bin rows by the number of steps reached, and fill each bin's cumulative counts into the empty steps below it."""
    histogram_df = (
        scored_df.withColumn("reached", steps_reached)
        .groupBy("split", "reached")
        .agg(*class_count_aggs())
    )
    desc_window = Window.partitionBy("split").orderBy(desc("reached"))
    cumulative_df = histogram_df.withColumns(
        {
            "true_positives": F.sum("tied_positives").over(desc_window),
            "false_positives": F.sum("tied_negatives").over(desc_window),
            "all_positives": F.sum("tied_positives").over(Window.partitionBy("split")),
            "from_step": lead("reached", 1, 0).over(desc_window),
            "until_step": when(
                row_number().over(desc_window) == 1, step_count
            ).otherwise(col("reached")),
        }
    )
    steps_df = cumulative_df.withColumn(
        "step_no", explode(sequence("from_step", "until_step"))
    )
    is_reached = col("step_no") < col("reached")
    return steps_df.filter("step_no < until_step").select(
        "split",
        "step_no",
        *[
            when(is_reached, col(name)).otherwise(0).alias(name)
            for name in ("true_positives", "false_positives")
        ],
        "all_positives",
    )


def precision_recall_aggs(split: str) -> list[Column]:
    """Build `<split>_hits`, `_precision` and `_recall` aggregates over one threshold's curve rows, defaulting to 0."""
    metrics = {"hits": hits(), "precision": precision(), "recall": recall()}
    return [
        coalesce(F.max(when(col("split") == split, value)), lit(0)).alias(
            f"{split}_{name}"
        )
        for name, value in metrics.items()
    ]


def calibration_table(
    scored_df: DataFrame, target_percents: Sequence[int]
) -> DataFrame:
    """Return each precision target's threshold with its validation and test metrics."""
    threshold_by_target = thresholds_for_targets(
        scored_df, [percent / 100 for percent in target_percents]
    )
    rows = [
        (
            percent,
            FALLBACK_THRESHOLD if threshold is None else threshold,
            threshold is not None,
        )
        for percent in target_percents
        for threshold in [threshold_by_target[percent / 100]]
    ]
    targets_df = create_small_df(
        scored_df.sparkSession,
        rows,
        {"target_pct": "int", "threshold": "double", "reached": "boolean"},
    )
    counts_df = targets_df.join(
        counts_at_thresholds(scored_df, [threshold for _, threshold, _ in rows]),
        "threshold",
        "left",
    )
    return counts_df.groupBy(*targets_df.columns).agg(
        *precision_recall_aggs("val"), *precision_recall_aggs("test")
    )


def classification_report(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Report per-class precision, recall, F1 and support by split, with macro and weighted averages and accuracy."""
    actual = col(LABEL)
    predicted = col("score") >= threshold
    metrics = ("precision_score", "recall_score", "f1_score")

    def build_entry(name, values, support):
        metric_cols = [
            value.alias(metric) for metric, value in zip(metrics, values, strict=True)
        ]
        return struct(lit(name).alias("entry"), *metric_cols, support.alias("support"))

    def build_class_entry(name, is_actual, is_predicted):
        true_positives = count_if(is_actual & is_predicted)
        support = count_if(is_actual)
        num_predicted = count_if(is_predicted)
        values = [
            share(true_positives, num_predicted),
            share(true_positives, support),
            share(2 * true_positives, num_predicted + support),
        ]
        return build_entry(name, values, support).alias(name)

    class_metrics_df = scored_df.groupBy("split").agg(
        build_class_entry("positive", actual, predicted),
        build_class_entry("negative", ~actual, ~predicted),
        avg((actual == predicted).cast("double")).alias("accuracy"),
    )
    positive = col("positive")
    negative = col("negative")
    total_support = positive["support"] + negative["support"]
    weighted_avgs = [
        (positive[m] * positive["support"] + negative[m] * negative["support"])
        / total_support
        for m in metrics
    ]
    entries = array(
        positive,
        negative,
        build_entry(
            "macro_avg",
            [(positive[m] + negative[m]) / 2 for m in metrics],
            total_support,
        ),
        build_entry("weighted_avg", weighted_avgs, total_support),
        build_entry("accuracy", [col("accuracy")] * len(metrics), total_support),
    )
    report_df = class_metrics_df.select("split", inline(entries))
    return report_df.select(
        "split", "entry", lit(threshold).alias("threshold"), *metrics, "support"
    )


def calibrate_per_service(scored_df: DataFrame, precision_target: float) -> DataFrame:
    """Calibrate a threshold on each service's validation rows and evaluate it on that service's test rows.

    Both splits share one curve per service, so the test counts come from the same curve point as the threshold.
    This avoids joining the thresholds back to the scored rows.
    """
    label = col(LABEL)
    count_aggs = {
        f"{split}_{kind}": count_if((col("split") == split) & condition)
        for split in ("val", "test")
        for kind, condition in (("rows", lit(True)), ("positives", label))
    }
    segments = Segments.plan(scored_df, ["service_id"], ["score"])
    score_counts_df = scored_df.groupBy("service_id", "score").agg(
        *[count.alias(name) for name, count in count_aggs.items()]
    )
    sums = {f"{name}_above": col(name) for name in count_aggs}
    curve_df = segments.running(
        segments.assign(score_counts_df), sums=sums, backward=True, shuffled=True
    )

    val_precision = share("val_positives_above", "val_rows_above")
    meets_target = (col("val_rows") > 0) & (val_precision >= precision_target)
    curve_point = struct("score", "test_rows_above", "test_positives_above")
    calibrated_point = F.min(when(meets_target, curve_point))
    operating_point = coalesce(
        calibrated_point, F.min(when(col("score") >= FALLBACK_THRESHOLD, curve_point))
    )
    return curve_df.groupBy("service_id").agg(
        F.sum("val_rows").alias("val_rows"),
        try_divide(
            F.sum(col("val_positives") * val_precision), F.sum("val_positives")
        ).alias("val_average_precision"),
        coalesce(calibrated_point["score"], lit(FALLBACK_THRESHOLD)).alias("threshold"),
        calibrated_point.isNotNull().alias("reached"),
        coalesce(operating_point["test_rows_above"], lit(0)).alias("test_hits"),
        share(
            operating_point["test_positives_above"], operating_point["test_rows_above"]
        ).alias("test_precision"),
        share(operating_point["test_positives_above"], F.sum("test_positives")).alias(
            "test_recall"
        ),
    )
