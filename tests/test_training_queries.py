"""Tests for the output of the model training queries on the sample tables."""

from dataclasses import replace
from functools import partial

import pyarrow as pa
import pytest

from forewarn.plans.training import train_boosted
from forewarn.queries import live
from forewarn.queries.shared import create_lake_with_silver
from forewarn.queries.training_sql import CORRECTED_LAKE_COUNTS
from forewarn.settings import AlertSettings, BoostingSettings, Settings
from forewarn.sources.lake import Lake
from tests.rows import (
    average_precision,
    reference_threshold,
    reference_fired_alerts,
    roc_auc,
    values,
)

# A small ensemble exercises the same code path as a large one and must still perform well.
SMALL_MODEL_SETTINGS = Settings(boosting=BoostingSettings(max_trees=6, patience=3))


def test_default_boosted_model_stops_early_and_reaches_alert_threshold(
    spark, medium_dir
):
    lake = create_lake_with_silver(spark, medium_dir)
    model = train_boosted(lake)
    assert (
        lake.read_report("boosted", "validation_curve").count()
        == len(model.roots) + 50
        < 1000
    )
    assert lake.gold.read().where(f"score >= {model.threshold}D").count() > 0


def test_deployed_model_fires_live_alerts_at_calibrated_threshold(
    spark, medium_dir, monkeypatch
):
    # Lower the precision target: on these tables the model misses the default, so it would correctly never alert.
    relaxed_settings = replace(
        SMALL_MODEL_SETTINGS, alerts=AlertSettings(precision_target=0.4)
    )
    monkeypatch.setattr(
        Lake, "scratch", partial(Lake.scratch, settings=relaxed_settings)
    )
    result_pdf = live.stream_deployed_model(spark, medium_dir).toArrow().to_pandas()
    val_pdf, live_pdf, (threshold,) = (
        result_pdf.query("phase == 'val'"),
        result_pdf.query("phase == 'live'"),
        set(result_pdf.threshold),
    )
    assert threshold == reference_threshold(val_pdf.score, val_pdf.y_label_15min, 0.4)
    expected_alerts = reference_fired_alerts(
        live_pdf.to_dict("records"), threshold, 15, "record_id"
    )
    assert expected_alerts and sorted(result_pdf.query("fired").record_id) == values(
        expected_alerts, "record_id"
    )
    assert (
        live_pdf.ts.min() > val_pdf.ts.max()
        and roc_auc(live_pdf.score, live_pdf.y_label_15min) >= 0.75
    )
