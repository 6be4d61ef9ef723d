"""Exact, linearly interpolated quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in the memory of one task. This module instead ranks
values with a distributed cumulative count and computes each quantile with a regular aggregate.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, expr

from forewarn.operators.segments import Segments
from forewarn.scratch import checkpoint_df

# Order-preserving log-scale buckets, about 0.4% wide. The full double range maps to fewer than 400,000 buckets.
_BUCKET_EXPR = "floor(signum(value) * log1p(abs(value) * 1e9) * 256)"


def with_ranks(df: DataFrame, segments: Segments, weight: Column) -> DataFrame:
    """Add the rank columns that `quantile` needs to distinct rows, counting each row `weight` times.

    `segments` must be ordered by the value column.
    """
    cumulative_sums = {"rank_through": weight}
    group_totals = {"value_count": weight}
    return segments.running(
        segments.assign(df), sums=cumulative_sums, totals=group_totals, shuffled=True
    )


def quantile(value_col: str, fraction: Fraction) -> Column:
    """Aggregate ranked rows to the value at position `fraction * (n - 1)`, located with integer arithmetic."""
    position = f"(value_count - 1) * {fraction.numerator}"
    scale = fraction.denominator
    lower = f"min(if(rank_through * {scale} > {position}, `{value_col}`, null))"
    upper = f"min(if((rank_through - 1) * {scale} >= {position}, `{value_col}`, null))"
    return expr(
        f"{lower} + ({upper} - {lower}) * (max({position}) % {scale} / {scale})"
    )


def quantiles_by_sorting(
    df: DataFrame, group_cols: Sequence[str], fractions: Sequence[Fraction]
) -> DataFrame:
    """Compute the `quantiles` of each group's non-null `value`s. Scales to any number of groups."""
    df = df.filter("value is not null")
    segments = Segments.plan(df, group_cols, ["value"])
    ranked_df = with_ranks(
        df.groupBy(*group_cols, "value").count(), segments, col("count")
    )
    return _aggregate_quantiles(ranked_df, group_cols, fractions)


def quantiles_by_histogram(
    df: DataFrame, group_cols: Sequence[str], fractions: Sequence[Fraction]
) -> DataFrame:
    """Like `quantiles_by_sorting`, but for a fixed set of very large groups, such as one per table column.

    A coarse histogram identifies the few buckets that contain the target ranks, and only their values are sorted.
    This costs a second scan but avoids shuffling nearly all of the data.
    """
    df = df.filter("value is not null").withColumn("bucket", expr(_BUCKET_EXPR))
    group_window = Window.partitionBy(*group_cols)
    histogram_df = (
        df.groupBy(*group_cols, "bucket")
        .agg(count("*").alias("size"))
        .withColumns(
            {
                "ranks_before": F.sum("size").over(group_window.orderBy("bucket"))
                - col("size"),
                "value_count": F.sum("size").over(group_window),
            }
        )
    )
    contains_target_rank = " or ".join(
        f"(value_count - 1) * {fraction.numerator} between "
        f"(ranks_before - 1) * {fraction.denominator} + 1 and (ranks_before + size) * {fraction.denominator} - 1"
        for fraction in fractions
    )
    # Small enough to broadcast: at most two buckets per group and fraction.
    target_buckets_df = broadcast(histogram_df.filter(contains_target_rank))
    candidates = df.join(target_buckets_df, [*group_cols, "bucket"]).groupBy(
        *group_cols, "bucket", "ranks_before", "value_count", "value"
    )
    candidates = checkpoint_df(candidates.count())
    segments = Segments.plan(candidates, [*group_cols, "bucket"], ["value"])
    cumulative_df = segments.running(
        segments.assign(candidates), sums={"in_bucket": col("count")}
    )
    return _aggregate_quantiles(
        cumulative_df.withColumn(
            "rank_through", col("ranks_before") + col("in_bucket")
        ),
        group_cols,
        fractions,
    )


def _aggregate_quantiles(
    ranked_df: DataFrame, group_cols: Sequence[str], fractions: Sequence[Fraction]
) -> DataFrame:
    return ranked_df.groupBy(*group_cols).agg(
        array(*[quantile("value", fraction) for fraction in fractions]).alias(
            "quantiles"
        )
    )
