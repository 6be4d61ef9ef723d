"""Standard (z-score) scaling fitted on the training split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, stddev_pop

from forewarn.functions.numeric import present
from forewarn.operators.splits import filter_splits


def standardize(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add `<metric>_z`, the z-score based on the training mean and population standard deviation.

    Validation and test rows never affect the scaling. A constant metric is only centred. The result is null for a
    missing value or a metric with no training values.
    """
    metric_exprs = {name: present(name).cast("double") for name in metrics}
    train_stats_df = filter_splits(df, "train").agg(
        *[
            array(avg(value), stddev_pop(value), F.min(value), F.max(value))
            for value in metric_exprs.values()
        ]
    )
    z_scores = {}
    for (name, value), (mean, stddev, min_value, max_value) in zip(
        metric_exprs.items(), train_stats_df.first(), strict=True
    ):
        center, scale = (min_value, 1.0) if min_value == max_value else (mean, stddev)
        z_scores[f"{name}_z"] = (value - lit(center)) / scale
    return df.withColumns(z_scores)
