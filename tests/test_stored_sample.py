"""Fitting a baseline without a materialized silver layer writes features for the sampled rows only."""

import numpy as np

from forewarn.operators.splits import SplitCalendar
from forewarn.plans import silver, training
from forewarn.settings import FeatureSettings, Settings, SplitDays
from tests.rows import MINUTES_PER_DAY, reading, make_readings_df, values


def test_sampling_readings_matches_sampling_silver_and_writes_only_sampled_rows(
    spark, monkeypatch
):
    settings = Settings(
        splits=SplitDays((2, 2), (3, 3)),
        features=FeatureSettings(windows=(5,), stats=("mean",)),
    )
    day_minutes = [(day, minute) for day in range(4) for minute in range(30)]
    df = make_readings_df(
        spark,
        [
            reading(
                day * MINUTES_PER_DAY + i, cpu_pct=i * 37 % 100, y_label_15min=i >= 25
            )
            for day, i in day_minutes
        ],
    )
    sampled_ids = []
    file_row_counts = []
    original_fit = training.fit_logistic

    def spy_fit(sample_df, *args):
        sampled_ids.append(values(sample_df, "record_id"))
        file_row_counts.extend(
            spark.read.parquet(path).count() for path in sample_df.inputFiles()
        )
        return original_fit(sample_df, *args)

    monkeypatch.setattr(training, "fit_logistic", spy_fit)
    silver_df = silver.silver_rows(df, settings)
    expected_model = training.fit_baseline(silver_df.localCheckpoint(), settings)
    actual_model = training.fit_baseline(
        silver_df, settings, SplitCalendar.of(df, settings.splits).stamp(df)
    )
    assert (
        sampled_ids[0] == sampled_ids[1]
        and len(sampled_ids[1]) == sum(file_row_counts) == 10 + 50 // 5
    )
    np.testing.assert_allclose(actual_model.center, expected_model.center)
    np.testing.assert_allclose(
        actual_model.coefficient, expected_model.coefficient, atol=1e-6
    )
