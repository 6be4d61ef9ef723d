"""Baseline model: logistic regression on standardized features with balanced class weights."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, transform, when

from forewarn.functions.numeric import double_array
from forewarn.models.deployment import DeploymentMetadata
from forewarn.models.matrices import gram_matrix, map_to_arrays
from forewarn.models.training_data import (
    count_classes,
    input_sql,
    input_values,
    choose_num_partitions,
)
from forewarn.schemas import LABEL, require_columns, create_small_df
from forewarn.settings import LogisticSettings

# Principal components below this fraction of the total variance are rounding noise from duplicate features.
_MIN_VARIANCE = 1e-12


@dataclass(frozen=True, eq=False)
class LogisticModel(DeploymentMetadata):
    """Logistic regression model with log odds `intercept + sum(coefficient * (input - center) / spread)`."""

    inputs: Sequence[str]
    center: np.ndarray
    spread: np.ndarray
    coefficient: np.ndarray
    intercept: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column with the predicted incident probability, using a native column expression."""
        require_columns(df, self.inputs, "the table to score")
        return df.withColumn(
            "score",
            1 / (1 + exp(-F.expr(self._sum_of_terms(map(input_sql, self.inputs))))),
        )

    def log_odds_sql(self, features: str) -> str:
        """Build a SQL expression that computes the log odds from a feature array."""
        return self._sum_of_terms(f"{features}[{i}]" for i in range(len(self.inputs)))

    def contributions(self, features: Column) -> Column:
        """Return each feature's contribution to the log odds, for an `input_values` column."""
        mean, std, coefficient = map(
            double_array, (self.center, self.spread, self.coefficient)
        )
        return transform(
            features, lambda value, i: coefficient[i] * (value - mean[i]) / std[i]
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters, with one row per feature and one for the intercept."""
        columns = (
            self.inputs,
            self.center.tolist(),
            self.spread.tolist(),
            self.coefficient.tolist(),
        )
        rows = [*zip(*columns, strict=True), ("intercept", None, None, self.intercept)]
        schema = {
            "feature": "string",
            "center": "double",
            "spread": "double",
            "coefficient": "double",
        }
        return create_small_df(spark, rows, schema)

    def _sum_of_terms(self, feature_exprs: Iterable[str]) -> str:
        operands = zip(
            feature_exprs, self.center, self.coefficient / self.spread, strict=True
        )
        terms = (
            f"({expr} - {mean:.17e}D) * {slope:.17e}D" for expr, mean, slope in operands
        )
        return " + ".join([*terms, f"{self.intercept:.17e}D"])


def fit_logistic(
    train: DataFrame, inputs: Sequence[str], settings: LogisticSettings
) -> LogisticModel:
    """Fit a logistic regression, minimizing class-weighted log loss plus `|coefficients|^2 / (2 * inverse_penalty)`.

    Rolling features are nearly collinear, which slows convergence. The model is therefore fitted on the principal
    components of the standardized, class-weighted features. Both the loss and the penalty are rotation-invariant, so
    this reaches the same optimum in far fewer passes over the data.

    `train` should be materialized, because it is scanned several times before Spark ML caches its own input.
    Intermediate double-precision copies are not cached, as each would be larger than the table itself.
    """
    counts = count_classes(train)
    require_columns(train, inputs, "the training data")
    weight = counts.rows / (
        2.0 * when(col(LABEL), counts.positives).otherwise(counts.negatives)
    )
    columns = (
        input_values(inputs).alias("values"),
        col(LABEL).cast("double").alias("label"),
        weight.alias("weight"),
    )
    features_df = train.select(*columns).coalesce(
        choose_num_partitions(counts, rows_worth_a_task=15_000)
    )
    mean, std, has_variance = _compute_scaling_stats(features_df, counts.rows)
    if not has_variance.any():
        return LogisticModel(list(inputs), mean, std, np.zeros(len(inputs)), 0.0)

    eigenvalues, eigenvectors = np.linalg.eigh(
        gram_matrix(features_df, lambda matrix: (matrix - mean) / std)
    )
    components = eigenvectors[:, eigenvalues > _MIN_VARIANCE * eigenvalues.sum()]
    projected = array_to_vector(
        map_to_arrays(col("values"), lambda matrix: (matrix - mean) / std @ components)
    )
    spark_model = LogisticRegression(
        weightCol="weight",
        regParam=1 / (settings.inverse_penalty * counts.rows),
        standardization=False,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
    ).fit(features_df.select(projected.alias("features"), "label", "weight"))
    coefficient = np.where(
        has_variance, components @ spark_model.coefficients.toArray(), 0.0
    )
    return LogisticModel(list(inputs), mean, std, coefficient, spark_model.intercept)


def _compute_scaling_stats(
    df: DataFrame, num_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's mean, population standard deviation (1 if constant), and whether it varies."""
    summarizer = Summarizer.metrics("mean", "variance", "min", "max")
    (summary,) = df.select(summarizer.summary(array_to_vector("values"))).first()
    mean, sample_var, mins, maxs = (vector.toArray() for vector in summary)
    varies = mins < maxs
    return (
        np.where(varies, mean, mins),
        np.where(varies, np.sqrt(sample_var * (num_rows - 1) / num_rows), 1.0),
        varies,
    )
