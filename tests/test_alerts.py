import random
from dataclasses import replace

import pytest
from forewarn.operators import alerts, thresholds
from forewarn.operators.budget import tune_thresholds_to_budget
from forewarn.operators.cooldown import AlertPolicy, apply_cooldown
from forewarn.queries.alerting import tune_threshold_to_budget
from forewarn.session import session_options
from forewarn.sources import inputs
from tests.rows import (
    MINUTES_PER_DAY,
    NAN,
    ts_at,
    reference_fired_alerts,
    make_prediction,
    predictions,
    values,
)


def test_only_fired_alerts_reset_cooldown(spark):
    rows = [make_prediction(minute, 0.9) for minute in (0, 10, 15, 29, 29.5)] + [
        make_prediction(40, NAN),
        make_prediction(41, 0.1),
    ]
    fired = (
        alerts.with_suppressed_counts(predictions(spark, rows), AlertPolicy(0.9, 15))
        .toArrow()
        .to_pylist()
    )
    assert sorted((row["ts"], row["suppressed_hits"]) for row in fired) == [
        (ts_at(0), 1),
        (ts_at(15), 2),
    ]


@pytest.mark.usefixtures("tiny_segments")
@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_multiple_policies_on_segmented_series_match_reference(spark, batch_rows):
    rng = random.Random(5)
    rows = [
        make_prediction(
            rng.randrange(2400) / 4,
            rng.random(),
            rng.choice(["hot", "hot", f"s{i % 40}"]),
        )
        for i in range(700)
    ]
    rows += [make_prediction(300, 1.0, "hot") for _ in range(90)]
    policies = [
        AlertPolicy(threshold, minutes)
        for threshold in (0.0, 0.6, 0.97)
        for minutes in (0, 1, 15, 200, 2**31 - 1)
    ]
    with session_options(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = apply_cooldown(
            predictions(spark, rows), ["service_id"], policies
        ).collect()
    for policy_no, policy in enumerate(policies):
        fired_ids = sorted(
            row.prediction_id for row in actual if row.policy_no == policy_no
        )
        assert fired_ids == values(
            reference_fired_alerts(rows, *policy), "prediction_id"
        ), policy


def test_calibration_picks_lowest_threshold_with_non_monotonic_precision(spark):
    labels = [False, True, True, True, True, False, False]
    val_df = predictions(
        spark,
        [
            make_prediction(0, 0.9 - i / 10, label=y, split="val")
            for i, y in enumerate(labels)
        ],
    )
    assert thresholds.calibrate_threshold(val_df, 0.8).threshold == 0.5
    assert thresholds.calibrate_threshold(val_df, 0.81).threshold == 1.0
    assert thresholds.calibrate_threshold(val_df.limit(0), 0.8) == (1.0, None)


def _reference_tuned_thresholds(rows, cooldown_min, daily_budget):
    budget = daily_budget * len({row["ts"].date() for row in rows})
    for env in {row["env"] for row in rows}:
        env_rows, tuned = [row for row in rows if row["env"] == env], (None, None, None)
        for score in sorted({row["score"] for row in env_rows}, reverse=True):
            hits = [row for row in env_rows if row["score"] >= score]
            if (
                n_fired := len(reference_fired_alerts(hits, score, cooldown_min))
            ) <= budget:
                tuned = (score, n_fired, len(hits))
        yield env, budget, *tuned


def test_budget_tuning_finds_exact_lowest_threshold(spark):
    rng = random.Random(9)
    score_samplers = {
        "spread": lambda: rng.random(),
        "crowded": lambda: rng.choice([0.5 + rng.random() * 1e-12] * 60 + [0.9]),
        "stuck": lambda: 1.0,
        None: lambda: rng.randrange(30) / 30,
    }
    rows = [
        make_prediction(rng.randrange(300), sample_score(), rng.choice("abc"), env=env)
        for env, sample_score in score_samplers.items()
        for _ in range(150)
    ]
    rows += [make_prediction(i / 9, rng.random(), env="dense") for i in range(800)]
    rows += [make_prediction(0, 0.0, env="quiet")]
    tuned_df = tune_thresholds_to_budget(predictions(spark, rows), 15, 5)
    assert set(tuned_df.collect()) == set(_reference_tuned_thresholds(rows, 15, 5))


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_budget_tuning_matches_reference_on_full_tables(spark, request, data):
    data_dir = request.getfixturevalue(data)
    val_rows = (
        inputs.scores(spark, data_dir).filter("split = 'val'").toArrow().to_pylist()
    )
    assert set(tune_threshold_to_budget(spark, data_dir).collect()) == set(
        _reference_tuned_thresholds(val_rows, 15, 5)
    )


@pytest.fixture
def gold(spark):
    val_rows = [
        make_prediction(0, 0.99, label=True, split="val"),
        make_prediction(1, 0.2, split="val"),
    ]
    test_rows = [
        make_prediction(MINUTES_PER_DAY, 0.98),
        make_prediction(MINUTES_PER_DAY + 5, 0.995),
        make_prediction(2 * MINUTES_PER_DAY, 0.1, label=True),
    ]
    return predictions(spark, val_rows + test_rows)
