"""Ranking metrics for incident prediction scores: threshold curves, average precision and ROC-AUC.

Input rows must have a usable `score` and the label. Scores are not binned and tied rows share one curve point. The
exception is `approx_ranking_summary`, which bins scores and bounds the resulting error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
)

from forewarn.functions.numeric import share
from forewarn.operators.segments import IS_OWNED_COL, SEGMENT_COL, Segments
from forewarn.schemas import LABEL
from forewarn.scratch import checkpoint_df


def class_count_aggs() -> list[Column]:
    """Return aggregates that count the positive and negative rows tied at a curve point."""
    return [
        count_if(LABEL).alias("tied_positives"),
        count_if(~col(LABEL)).alias("tied_negatives"),
    ]


def score_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct `score`, with the true and false positives at that threshold."""
    segments = Segments.plan(scored_df, group_cols, ["score"])
    score_counts_df = segments.assign(
        scored_df.groupBy(*group_cols, "score").agg(*class_count_aggs())
    )
    positives = col("tied_positives")
    negatives = col("tied_negatives")
    curve_df = segments.running(
        score_counts_df,
        sums={"true_positives": positives, "false_positives": negatives},
        totals={"all_positives": positives, "all_negatives": negatives},
        backward=True,
        shuffled=True,
    )
    return curve_df.drop(SEGMENT_COL, IS_OWNED_COL)


def hits() -> Column:
    """Return the number of predicted positives: rows scored at or above a curve point's threshold."""
    return col("true_positives") + col("false_positives")


def precision() -> Column:
    """Return the precision at a curve point."""
    return share("true_positives", hits())


def recall() -> Column:
    """Return the recall at a curve point."""
    return share("true_positives", "all_positives")


def summary(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    precision_target: float | None = None,
) -> DataFrame:
    """Compute each group's size, stepwise average precision and ROC-AUC (null if a required class is absent).

    With `precision_target`, `threshold` is the lowest score whose precision meets it, or null. Precision is not
    monotonic in the score, so this is the minimum over the whole curve rather than the first crossing from the top.
    """
    positives = F.max("all_positives")
    negatives = F.max("all_negatives")
    positives_ranked_above = col("true_positives") - col("tied_positives") / 2
    metric_aggs = [
        (positives + negatives).alias("row_count"),
        positives.alias("positives"),
        try_divide(F.sum(col("tied_positives") * precision()), positives).alias(
            "average_precision"
        ),
        try_divide(
            F.sum(col("tied_negatives") * positives_ranked_above),
            1.0 * positives * negatives,
        ).alias("roc_auc"),
    ]
    if precision_target is not None:
        metric_aggs.append(
            F.min(when(precision() >= precision_target, col("score"))).alias(
                "threshold"
            )
        )
    return score_curve(scored_df, group_cols).groupBy(*group_cols).agg(*metric_aggs)


def compare_runs(
    baseline_df: DataFrame, challenger_df: DataFrame, threshold: float
) -> DataFrame:
    """Compare two runs per split on the service-minutes that both scored, using each run's latest received score."""
    runs = ("earlier", "challenger")
    combined_df = baseline_df.withColumn("run", lit(runs[0])).unionByName(
        challenger_df.withColumn("run", lit(runs[1]))
    )
    prediction = struct("received_at", "prediction_id", "score", LABEL)
    latest_by_run = {run: F.max(when(col("run") == run, prediction)) for run in runs}
    per_minute_df = combined_df.groupBy("split", "service_id", "ts").agg(
        latest_by_run["earlier"][LABEL].alias(LABEL),
        *[latest_by_run[run]["score"].alias(run) for run in runs],
    )
    per_minute_df = checkpoint_df(per_minute_df.drop("service_id", "ts"))

    baseline_score = col("earlier")
    challenger_score = col("challenger")
    is_paired = baseline_score.isNotNull() & challenger_score.isNotNull()
    overlap_df = per_minute_df.groupBy("split").agg(
        count_if(is_paired).alias("paired_rows"),
        count_if(challenger_score.isNull()).alias("earlier_only"),
        count_if(baseline_score.isNull()).alias("challenger_only"),
        count_if((baseline_score >= threshold) & (challenger_score >= threshold)).alias(
            "both_hit"
        ),
        count_if((baseline_score >= threshold) & (challenger_score < threshold)).alias(
            "earlier_hit_only"
        ),
        count_if((baseline_score < threshold) & (challenger_score >= threshold)).alias(
            "challenger_hit_only"
        ),
    )
    metrics_df = summary(
        per_minute_df.filter(is_paired).unpivot(
            ["split", LABEL], list(runs), "run", "score"
        ),
        ["split", "run"],
    )
    avg_precision_df = metrics_df.groupBy("split").agg(
        *[
            F.max(when(col("run") == run, col("average_precision"))).alias(
                f"{run}_average_precision"
            )
            for run in runs
        ]
    )
    size_cols = overlap_df.columns[:4]
    agreement_cols = overlap_df.columns[4:]
    return overlap_df.join(avg_precision_df, "split", "left").select(
        *size_cols, *avg_precision_df.columns[1:], *agreement_cols
    )


def approx_ranking_summary(
    scored_df: DataFrame, group_cols: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Approximate `summary` to within `tolerance`, shuffling only a histogram of at most 10,241 bins per group.

    Bins have equal width in log odds, so they are finest near 0 and 1, where scores concentrate. The order within a
    bin is unknown, so each metric has a lower and an upper bound, and their midpoint is reported. Groups whose error
    bound is too large fall back to the exact computation.
    """
    clipped_score = greatest(least("score", lit(1 - 1e-16)), lit(1e-17))
    log_odds = log(clipped_score) - log1p(-clipped_score)
    histogram_df = scored_df.groupBy(
        *group_cols, floor(log_odds * 128).alias("bin")
    ).agg(*class_count_aggs(), (F.min("score") == F.max("score")).alias("is_tie"))
    group_window = Window.partitionBy(*group_cols)
    descending_window = group_window.orderBy(desc("bin"))
    positives = col("tied_positives")
    negatives = col("tied_negatives")
    curve_df = histogram_df.withColumns(
        {
            "true_positives": F.sum(positives).over(descending_window),
            "false_positives": F.sum(negatives).over(descending_window),
        }
    )

    true_positives = col("true_positives")
    is_tie = col("is_tie")
    max_precision = when(is_tie, precision()).otherwise(
        share(true_positives, hits() - negatives)
    )
    min_precision = when(is_tie, precision()).otherwise(
        share(true_positives - positives + 1, hits() - positives + 1)
    )
    pair_count = 1.0 * F.sum(positives) * F.sum(negatives)
    estimates_df = curve_df.groupBy(*group_cols).agg(
        F.sum(positives + negatives).alias("row_count"),
        F.sum(positives).alias("positives"),
        try_divide(
            F.sum(positives * (max_precision + min_precision) / 2), F.sum(positives)
        ).alias("average_precision"),
        try_divide(
            F.sum(negatives * (true_positives - positives / 2)), pair_count
        ).alias("roc_auc"),
        greatest(
            share(
                F.sum(positives * (max_precision - min_precision) / 2), F.sum(positives)
            ),
            share(F.sum(when(~is_tie, positives / 2 * negatives)), pair_count),
        ).alias("error_bound"),
    )
    estimates_df = checkpoint_df(estimates_df)
    within_tolerance_df = estimates_df.filter(col("error_bound") < tolerance).drop(
        "error_bound"
    )
    fallback_groups_df = estimates_df.filter(col("error_bound") >= tolerance).select(
        *group_cols
    )
    if fallback_groups_df.isEmpty():
        return within_tolerance_df
    return within_tolerance_df.unionByName(
        summary(
            scored_df.join(fallback_groups_df, list(group_cols), "left_semi"),
            group_cols,
        )
    )
