"""Prepare Spark ML training data from the silver table."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

from forewarn.schemas import LABEL, require_columns

# Training makes hundreds of passes over the data, so each partition must be small enough to cache.
_MAX_PARTITION_ROWS = 500_000
_BASE_PARTITIONS = 8


class SingleClassError(ValueError):
    """Raised when the training data has no positive rows or no negative rows."""


class ClassCounts(NamedTuple):
    """Number of training rows per class."""

    positives: int
    negatives: int

    @property
    def rows(self) -> int:
        return self.positives + self.negatives


def input_sql(name: str) -> str:
    """Build a SQL expression that casts a feature column to double and replaces null and NaN with 0."""
    return f"coalesce(nanvl(double(`{name}`), 0D), 0D)"


def input_values(inputs: Sequence[str]) -> Column:
    """Assemble the feature columns into a single array column."""
    return expr(f"array({', '.join(map(input_sql, inputs))})")


def count_classes(train: DataFrame) -> ClassCounts:
    """Count the rows in each class, raising `SingleClassError` if either is empty."""
    counts = ClassCounts(*train.agg(count_if(LABEL), count_if(~col(LABEL))).first())
    if not all(counts):
        raise SingleClassError(
            f"training needs both classes, but has {counts.positives} positive rows of {counts.rows}"
        )
    return counts


def choose_num_partitions(counts: ClassCounts, rows_worth_a_task: int) -> int:
    """Choose the number of partitions for training.

    Each pass has per-task overhead as well as per-row cost, so beyond a few partitions both their number and their
    size grow with the square root of the row count, until the size reaches `_MAX_PARTITION_ROWS`.
    """
    num_tasks = counts.rows // rows_worth_a_task + 1
    return max(
        min(num_tasks, _BASE_PARTITIONS),
        math.isqrt(num_tasks),
        math.ceil(counts.rows / _MAX_PARTITION_ROWS),
    )


def prepare_training_data(
    train: DataFrame,
    inputs: Sequence[str],
    counts: ClassCounts,
    weight: Column,
    rows_worth_a_task: int,
) -> DataFrame:
    """Return `values`, `label` and `weight` with deterministic partitioning and row order.

    The layout depends only on the data, so seeded sampling is reproducible across runs and clusters.
    """
    require_columns(train, inputs, "the training data")
    num_partitions = choose_num_partitions(counts, rows_worth_a_task)
    features_df = train.select(
        "record_id", "ts", input_values(inputs).alias("values"), LABEL
    )
    sorted_df = features_df.repartition(
        num_partitions, "record_id"
    ).sortWithinPartitions("record_id", "ts")
    return sorted_df.select(
        "values", col(LABEL).cast("double").alias("label"), weight.alias("weight")
    )
