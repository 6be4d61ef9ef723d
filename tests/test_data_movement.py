"""Feature rows are many times wider than raw readings, so jobs must avoid shuffling or copying them."""

from pathlib import Path
from statistics import mean
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from forewarn.features import Feature, get_silver_features
from forewarn.models.logistic import fit_logistic
from forewarn.operators.rolling import with_rolling_features
from forewarn.operators.serving_skew import compute_serving_skew
from forewarn.plans import silver
from forewarn.schemas import METRICS
from forewarn.scratch import get_checkpoint_dir
from forewarn.settings import LogisticSettings
from forewarn.sources import tables
from forewarn.streaming.replay import estimate_state_partitions
from tests.compare import assert_same_rows
from tests.rows import MINUTES_PER_DAY, ts_at, reading, make_readings_df


def _make_series(service, minutes, **overrides):
    return [
        reading(i, service, cpu_pct=i * 37 % 100, y_label_15min=i % 3 == 0, **overrides)
        for i in minutes
    ]


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every write that includes feature columns."""
    plans, original_writer = [], tables.parquet_writer

    def spy_writer(df, *partition_cols):
        if "cpu_pct_mean_5m" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_writer(df, *partition_cols)

    monkeypatch.setattr(tables, "parquet_writer", spy_writer)
    return plans


def _plan_after_features(plan):
    return plan[: plan.index("MapInArrow")]


def _assert_sorted_files(table):
    arrow_tables = [
        pq.ParquetFile(file).read(["service_id", "ts"])
        for file in Path(table.path).glob("utc_date=*/*.parquet")
    ]
    assert arrow_tables and all(
        data == data.sort_by([("service_id", "ascending"), ("ts", "ascending")])
        for data in arrow_tables
    )


def test_logistic_fit_does_not_checkpoint_training_data(spark):
    get_checkpoint_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    model = fit_logistic(
        make_readings_df(spark, _make_series("a", range(40))),
        ["cpu_pct"],
        LogisticSettings(),
    )
    assert (
        set(checkpoint_dir.glob("rdd-*")) <= existing_checkpoints
        and model.coefficient.all()
    )


def test_serving_skew_handles_long_runs_of_late_readings_without_join(
    spark, tiny_segments
):
    on_time_rows = _make_series(
        "a", [minute for minute in range(400) if minute % 10 < 2]
    )
    late_rows = _make_series(
        "a",
        [minute for minute in range(400) if minute % 10 >= 2],
        received_at=ts_at(MINUTES_PER_DAY),
    )
    all_rows = sorted(on_time_rows + late_rows, key=lambda row: row["ts"])

    def rolling_mean(rows, current_row):
        return mean(
            [row["cpu_pct"] for row in rows if row["ts"] <= current_row["ts"]][-5:]
        )

    # The first two readings fall in the window's warm-up period, so the offline and online values are both 0.
    abs_diffs = [
        0,
        0,
        *(
            abs(rolling_mean(all_rows, row) - rolling_mean(on_time_rows, row))
            for row in on_time_rows[2:]
        ),
    ]
    feature = Feature("cpu_pct", "mean", 5)
    skew_df = compute_serving_skew(make_readings_df(spark, all_rows), [feature], 10)
    assert "Join" not in skew_df._jdf.queryExecution().executedPlan().toString()
    assert skew_df.collect() == [
        (
            feature.name,
            80,
            78,
            pytest.approx(mean(abs_diffs)),
            pytest.approx(max(abs_diffs)),
        )
    ]
    assert compute_serving_skew(
        make_readings_df(spark, late_rows), [feature], 10
    ).collect() == [(feature.name, 0, 0, None, None)]


def test_silver_write_does_not_shuffle_after_computing_features(
    spark, lake, written_plans, tiny_segments, monkeypatch
):
    monkeypatch.setattr("forewarn.operators.rolling._MAX_TASK_ROWS", 200)
    dense_rows = _make_series(
        "busy", range(MINUTES_PER_DAY - 500, MINUTES_PER_DAY + 500)
    )
    sparse_rows = _make_series("rare", range(0, 9 * MINUTES_PER_DAY, 150))
    df = make_readings_df(
        spark,
        dense_rows
        + sparse_rows
        + _make_series("busy", [5 * MINUTES_PER_DAY, 5 * MINUTES_PER_DAY])
        + _make_series("once", [MINUTES_PER_DAY]),
    )
    silver.build_silver(lake, df)
    features = get_silver_features(lake.settings.features)
    columns = ["record_id", *(feature.name for feature in features)]
    assert_same_rows(
        lake.silver.read().select(columns),
        with_rolling_features(df, features, True).select(columns),
    )
    assert "Exchange" not in _plan_after_features(written_plans[0])
    _assert_sorted_files(lake.silver)


def test_updating_large_partitions_shuffles_only_incoming_rows(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(tables, "_MERGED_BYTES", 0)
    unchanged_rows = _make_series("b", [2, 1, MINUTES_PER_DAY]) + _make_series(
        "a", [MINUTES_PER_DAY]
    )
    incoming_rows = _make_series("a", [7, 6])
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    lake.raw.replace(
        make_readings_df(spark, unchanged_rows + _make_series("a", [0, 1]))
    )
    lake.raw.replace(make_readings_df(spark, incoming_rows), last_step=capture_plan)
    assert "Exchange" not in plans[0][: plans[0].index("Union")]
    assert_same_rows(
        lake.raw.read_so_far(), make_readings_df(spark, unchanged_rows + incoming_rows)
    )
    _assert_sorted_files(lake.raw)


def test_state_partitions_exceed_core_count_only_when_partitions_are_full():
    row_counts = (0, 200_000, 1_000_000, 18_000_000, 60_000_000)
    assert [
        estimate_state_partitions(row_count, deliveries=3, cores=12)
        for row_count in row_counts
    ] == [2, 7, 12, 12, 40]


def test_layers_use_zstd_compression(spark, lake):
    lake.raw.replace(make_readings_df(spark, _make_series("a", range(3))))
    (file,) = Path(lake.raw.path).glob("utc_date=*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_bucketed_tables_use_zstd_compression(spark, lake):
    lake.bucketed_bronze.mirror(make_readings_df(spark, _make_series("a", range(3))))
    (file,) = Path(lake.bucketed_bronze.path).glob("utc_date=*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_metrics_are_packed_into_arrays_for_shuffle_and_unpacked_unchanged(
    spark, lake, written_plans
):
    edge_case_row = reading(
        5, cpu_pct=None, mem_pct=float("nan"), request_count=2**31 - 1, status_4xx=None
    )
    df = make_readings_df(spark, [*_make_series("a", range(5)), edge_case_row])
    silver.build_silver(lake, df)
    assert_same_rows(
        lake.silver.read().select("record_id", *METRICS),
        df.select("record_id", *METRICS),
    )
    post_shuffle_plan = written_plans[0].partition("Exchange rangepartitioning")[0]
    assert all(f"] AS {name}#" in post_shuffle_plan for name in METRICS)
