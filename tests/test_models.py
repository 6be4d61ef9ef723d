import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from forewarn.models.boosted import BoostedModel
from forewarn.models.logistic import fit_logistic
from forewarn.models.training_data import input_values
from forewarn.schemas import LABEL, MissingColumnsError
from forewarn.settings import BoostingSettings, LogisticSettings
from tests.compare import assert_same_rows
from tests.rows import ts_at, average_precision, make_df, values

INPUT_COLUMNS = ["signal", "copy", "noise", "gappy", "constant"]
SCHEMA = {
    "record_id": "bigint",
    "service_id": "string",
    "ts": "timestamp",
    LABEL: "boolean",
}
BOOSTING_SETTINGS = BoostingSettings(
    max_depth=3, learning_rate=0.3, patience=2, max_trees=9
)


def _generate_examples(spark, seed, count=400):
    rng = np.random.default_rng(seed)
    signal, noise, nullable_signal = rng.normal(size=(3, count))
    labels = 2 * signal + nullable_signal + rng.normal(size=count) > 2
    nullable_signal[::7] = np.nan
    feature_matrix = np.column_stack(
        [
            1000 + 50 * signal,
            1000 + 50 * signal,
            noise,
            nullable_signal,
            np.full(count, 0.1),
        ]
    )
    rows = [
        {
            "record_id": i,
            "service_id": "a",
            "ts": ts_at(i),
            LABEL: bool(label),
            **dict(zip(INPUT_COLUMNS, row, strict=True)),
        }
        for i, (row, label) in enumerate(zip(feature_matrix, labels, strict=True))
    ]
    rows[0]["gappy"] = None
    return (
        make_df(spark, rows, SCHEMA | dict.fromkeys(INPUT_COLUMNS, "double")),
        np.nan_to_num(feature_matrix),
        labels,
    )


@pytest.fixture(scope="module")
def train(spark):
    return _generate_examples(spark, 1)


@pytest.fixture(scope="module")
def val(spark):
    return _generate_examples(spark, 2)


@pytest.fixture(scope="module")
def logistic(train):
    return fit_logistic(train[0], INPUT_COLUMNS, LogisticSettings())


def _collect_scores(model, df):
    return model.score(df).orderBy("record_id").toArrow()["score"].to_numpy()


def test_logistic_fit_matches_newton_method_optimum(train, logistic):
    df, feature_matrix, labels = train
    np.testing.assert_allclose(logistic.center, feature_matrix.mean(axis=0))
    np.testing.assert_allclose(logistic.spread, [*feature_matrix.std(axis=0)[:-1], 1.0])
    design = np.column_stack(
        [
            (feature_matrix - logistic.center) / logistic.spread,
            np.ones(len(feature_matrix)),
        ]
    )
    weights = 0.5 / np.where(labels, labels.mean(), 1 - labels.mean())
    l2_penalty = np.diag([1.0] * len(INPUT_COLUMNS) + [0])

    def objective(beta):
        return (
            weights @ np.logaddexp(0, np.where(labels, -1, 1) * (design @ beta))
            + beta @ l2_penalty @ beta / 2
        )

    newton_beta = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ newton_beta))
        hessian = design.T * (weights * p * (1 - p)) @ design + l2_penalty
        newton_beta -= np.linalg.solve(
            hessian, design.T @ (weights * (p - labels)) + l2_penalty @ newton_beta
        )
    fitted_beta = np.append(logistic.coefficient, logistic.intercept)
    assert objective(fitted_beta) == pytest.approx(objective(newton_beta), rel=1e-4)
    np.testing.assert_allclose(
        _collect_scores(logistic, df), 1 / (1 + np.exp(-design @ fitted_beta))
    )


def test_extracted_trees_match_spark_gbt_scores(train):
    df = (
        train[0]
        .selectExpr("*", f"int({LABEL}) label")
        .withColumn("features", array_to_vector(input_values(INPUT_COLUMNS)))
    )
    gbt_model = GBTClassifier(maxIter=3, maxDepth=4).fit(df)
    expected_df = gbt_model.transform(df).select(
        "record_id", vector_to_array("probability")[1].alias("score")
    )
    # Spark's margin is half the log odds, so include every tree twice.
    model = BoostedModel.joined([BoostedModel.from_spark(gbt_model, INPUT_COLUMNS)] * 2)
    assert_same_rows(model.score(df).select("record_id", "score"), expected_df)
