"""Data that is read a few date partitions at a time is written without a shuffle."""

from pathlib import Path

import numpy as np
import pytest

from forewarn.models.logistic import LogisticModel
from forewarn.models.store import save_model
from forewarn.plans import silver, training
from forewarn.sources import tables
from tests.compare import assert_same_rows
from tests.rows import MINUTES_PER_DAY, reading, make_readings_df


@pytest.fixture
def shuffled(monkeypatch):
    """Return a function that lists whether each write with a given column shuffled. All tables are treated as large."""
    writes = []
    original_writer = tables.parquet_writer

    def spy_writer(df, *partition_cols):
        writes.append(
            (
                df.columns,
                "REBALANCE" in df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return original_writer(df, *partition_cols)

    monkeypatch.setattr(tables, "parquet_writer", spy_writer)
    monkeypatch.setattr(tables, "_MERGED_BYTES", 0)
    return lambda column: [
        was_shuffled for columns, was_shuffled in writes if column in columns
    ]


def _make_three_day_df(spark):
    rows = [
        reading(day * MINUTES_PER_DAY + minute, cpu_pct=3.0 * minute)
        for day in range(3)
        for minute in range(40)
    ]
    return make_readings_df(spark, [*rows, reading(None)])


def test_score_history_is_written_without_shuffle(spark, lake, shuffled):
    silver.build_silver(lake, _make_three_day_df(spark).filter("ts is not null"))
    save_model(
        spark,
        LogisticModel(["cpu_pct"], *np.ones((3, 1)), 0.0),
        lake.model_path("baseline"),
    )
    training.score_history(lake, "baseline")
    assert shuffled("score") == [False] and lake.score_history.read().count() == 120


def test_gold_is_written_without_shuffle(spark, lake, shuffled):
    rows = [
        reading(day * MINUTES_PER_DAY + minute, y_label_15min=minute > 2)
        for day in (0, 22, 27)
        for minute in range(5)
    ]
    silver.build_silver(lake, make_readings_df(spark, rows))
    scores_df = training.held_out_scores(
        lake, LogisticModel(["cpu_pct"], *np.ones((3, 1)), 0.0)
    )
    training.write_gold(lake, "baseline", scores_df)
    assert shuffled("score") == [False] and scores_df.count() == 10
    assert_same_rows(lake.gold.read().select(*scores_df.columns), scores_df)
