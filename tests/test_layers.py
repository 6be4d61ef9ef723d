"""The lake layers stay consistent across pipeline reruns and data corrections."""

import json
import random
from dataclasses import replace
from pathlib import Path

import pytest

from forewarn import schemas
from forewarn.plans import silver, training
from forewarn.settings import FeatureSettings, Settings, SplitDays
from forewarn.sources import inputs
from tests.compare import assert_same_rows
from tests.rows import (
    MINUTES_PER_DAY,
    ts_at,
    make_prediction,
    predictions,
    reading,
    make_readings_df,
    values,
)

MINIMAL_FEATURE_SETTINGS = FeatureSettings(windows=(3,), stats=("mean",))


@pytest.fixture
def lake(lake):
    return replace(
        lake,
        settings=Settings(
            splits=SplitDays((3, 3), (4, 5)), features=MINIMAL_FEATURE_SETTINGS
        ),
    )


def _make_daily_readings(day, service, count=12, signal_metric="cpu_pct", **overrides):
    """Build one day's readings, where every third has a positive label and an elevated `signal_metric`."""
    rng = random.Random(f"{day}{service}")
    signals = [
        {
            "y_label_15min": i % 3 == 0,
            signal_metric: rng.uniform(0, 20) + 70 * (i % 3 == 0),
        }
        for i in range(count)
    ]
    return [
        reading((day - 1) * MINUTES_PER_DAY + i, service, **{**signal, **overrides})
        for i, signal in enumerate(signals)
    ]


def _assert_layers_consistent(lake):
    bronze_df = lake.bronze.read()
    silver_df = lake.silver.read().drop("run_no", "utc_date")
    assert_same_rows(
        silver_df,
        silver.silver_rows(bronze_df, lake.settings).select(*silver_df.columns),
    )
    _, model = training.load_gold_model(lake)
    expected_df = training.gold_rows(model, silver_df.filter("split != 'train'"))
    assert_same_rows(lake.gold.read().select(*expected_df.columns), expected_df)
    routed_ids_df = bronze_df.select("record_id").union(
        lake.quarantine.read().select("record_id")
    )
    assert values(routed_ids_df, "record_id") == values(lake.raw.read(), "record_id")


def _files(lake, day="*"):
    layers = lake.bronze, lake.silver, lake.gold
    return {
        path for layer in layers for path in Path(layer.path).glob(f"utc_date={day}/*")
    }


def test_training_preserves_gold_slices_it_does_not_write(spark, lake):
    external_predictions = [
        make_prediction(3 * MINUTES_PER_DAY + step, 0.5, service)
        for service in ("other", "a")
        for step in range(5)
    ]
    training.import_gold(lake, predictions(spark, external_predictions))
    silver.build_silver(
        lake,
        make_readings_df(
            spark,
            [row for day in range(1, 6) for row in _make_daily_readings(day, "a")],
        ),
    )
    training.train_baseline(lake)
    counts_df = lake.gold.read().groupBy("service_id", "model_run").count()
    assert sorted(counts_df.collect()) == [
        ("a", "baseline", 36),
        ("other", "outside", 5),
    ]


def test_external_gold_requires_files_and_columns_but_env_is_optional(
    spark, lake, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no Parquet files"):
        inputs.outside_gold(spark, str(tmp_path))
    scores_df = predictions(
        spark, [make_prediction(0.5, 0.9, "007")] * 2
    ).withColumnRenamed("ts", "timestamp")
    scores_df.select("timestamp", "service_id", "split").write.parquet(
        str(tmp_path / "lacking")
    )
    with pytest.raises(schemas.MissingColumnsError, match="y_label_15min, score"):
        inputs.outside_gold(spark, str(tmp_path / "lacking"))

    scores_df.drop("prediction_id", "env", "received_at").write.partitionBy(
        "service_id"
    ).parquet(str(tmp_path / "whole"))
    for _ in range(2):
        training.import_gold(lake, inputs.outside_gold(spark, str(tmp_path / "whole")))
    assert (
        lake.gold.read().select("service_id", "env", "score").collect()
        == [("007", None, 0.9)] * 2
    )
    assert len(set(values(lake.gold.read(), "prediction_id"))) == 2
