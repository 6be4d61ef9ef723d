import random

import numpy as np
import pandas as pd
import pytest

from forewarn.features import (
    build_feature_specs,
    get_model_input_columns,
    get_silver_features,
)
from forewarn.operators import incidents
from forewarn.operators.rolling import with_rolling_features
from forewarn.operators.splits import SplitCalendar
from forewarn.settings import FeatureSettings, IncidentRule
from tests.rows import MINUTES_PER_DAY, NAN, reading, make_readings_df, values

FEATURES = get_silver_features(FeatureSettings())


def test_model_has_96_input_columns_and_no_label_leakage():
    input_cols = get_model_input_columns(FeatureSettings())
    assert (len(FEATURES), len(set(input_cols))) == (84, 96)
    assert not {"day_idx", "incident_start", "record_id", "y_label_15min"} & set(
        input_cols
    )


def test_unknown_statistic_is_rejected():
    with pytest.raises(ValueError, match="median"):
        build_feature_specs(["mean", "median"], [5])


def _reference_slope(window):
    return (
        np.polyfit(np.arange(len(window)), window, 1)[0]
        if len(window) >= 3 and not np.isnan(window).any()
        else 0
    )


@pytest.mark.usefixtures("tiny_segments")
def test_rolling_features_match_pandas(spark):
    rng = random.Random(3)
    latencies = [
        rng.choice([rng.randrange(2000) / 4] * 40 + [NAN, None]) for _ in range(400)
    ]
    rows = [
        reading(3 * step, latency_p95_ms=latency)
        for step, latency in enumerate(latencies)
    ]
    stats = FeatureSettings().stats
    features = [
        feature
        for feature in build_feature_specs(stats, (1, 2, 4, 15, 60))
        if feature.metric == "latency_p95_ms"
    ]
    actual_pdf = (
        with_rolling_features(make_readings_df(spark, rows[::-1]), features)
        .orderBy("ts")
        .toPandas()
    )

    series = pd.Series(latencies, dtype=float)
    for feature in features:
        window = series.rolling(
            feature.window,
            min(feature.window, 3 if feature.stat in ("mean", "std") else 5),
        )
        expected = {
            "mean": window.mean(),
            "std": window.std(),
            "p95": window.quantile(0.95),
            "slope": (
                window.apply(_reference_slope, raw=True)
                if feature.stat == "slope"
                else None
            ),
            "delta": series.diff(),
        }[feature.stat]
        np.testing.assert_allclose(
            actual_pdf[feature.name],
            expected.fillna(0),
            atol=1e-7,
            err_msg=feature.name,
        )


def test_constant_series_has_exactly_zero_std_slope_and_delta(spark):
    rows = [
        reading(step, latency_p95_ms=1e7 if step == 0 else 333.3)
        for step in range(2200)
    ]
    steady_state_pdf = (
        with_rolling_features(make_readings_df(spark, rows), FEATURES)
        .orderBy("ts")
        .toPandas()[60:]
    )
    assert (
        not steady_state_pdf[
            [f.name for f in FEATURES if f.stat in ("std", "slope", "delta")]
        ]
        .to_numpy()
        .any()
    )


def _series_from_pattern(spark, pattern):
    """Build one reading per character, where '#' is unhealthy and record_id is the character's index."""
    rows = [
        reading(i, record_id=i, latency_p95_ms=2000.0 if char == "#" else 300.0)
        for i, char in enumerate(pattern)
    ]
    return make_readings_df(spark, rows)


def test_incident_start_and_preceding_horizon_are_labelled_positive(spark):
    labelled_df = incidents.with_incident_labels(
        _series_from_pattern(spark, "####" + "." * 16 + "#####"), IncidentRule()
    )
    assert values(labelled_df.where("is_start"), "record_id") == [20]
    assert values(labelled_df.where("horizon_label"), "record_id") == list(range(5, 21))


def test_new_incident_starts_only_after_full_recovery(spark):
    pattern = "##." + "#####" + "....#...." + "######" + "....." + "#####"
    incidents_df = incidents.detect_non_overlapping_incidents(
        _series_from_pattern(spark, pattern), IncidentRule()
    )
    assert sorted(
        incidents_df.select(
            "start_record_id", "unhealthy_rows", "suppressed_runs"
        ).collect()
    ) == [
        (3, 12, 1),
        (28, 5, 0),
    ]


def test_days_outside_held_out_periods_are_assigned_to_train_split(spark):
    split_by_day = {
        31: "train",
        30: "test",
        27: "test",
        26: "val",
        22: "val",
        21: "train",
        1: "train",
    }
    df = make_readings_df(
        spark,
        [
            reading((day - 1) * MINUTES_PER_DAY + minute)
            for day in split_by_day
            for minute in (0, MINUTES_PER_DAY - 0.001)
        ],
    )
    assert set(
        SplitCalendar.of(df).stamp(df).select("day_idx", "split").collect()
    ) == set(split_by_day.items())
