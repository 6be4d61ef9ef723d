"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from forewarn.operators.splits import SplitCalendar
from forewarn.plans import silver
from forewarn.queries import evaluation, labels, monitoring, quality
from forewarn.sources import inputs
from tests.rows import MINUTES_PER_DAY, reading, make_readings_df, values


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("query", [labels.horizon_labels, labels.incident_episodes])
def test_per_series_queries_shuffle_once(spark, small_dir, plan_of, query):
    assert _count_operators("Exchange", plan_of(query(spark, small_dir))) == 1


@pytest.mark.usefixtures("tiny_segments")
@pytest.mark.parametrize(
    "query",
    [
        evaluation.precision_recall_curve,
        quality.daily_quality_panel,
        monitoring.service_drift,
    ],
)
def test_plan_has_no_cross_joins_or_row_wise_python_udfs(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.usefixtures("tiny_segments")
def test_precision_recall_curve_ranks_by_segment_and_avoids_single_partition(
    spark, small_dir, plan_of
):
    plan = plan_of(evaluation.precision_recall_curve(spark, small_dir))
    assert re.search(r"hashpartitioning\(split#\d+, _segment#", plan)
    assert "SinglePartition" not in plan


def test_held_out_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    valid_df = inputs.read_valid_telemetry(spark, small_dir)
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan_of(SplitCalendar.of(valid_df).held_out(valid_df))
    )
    assert "GreaterThanOrEqual(ts," in pushed_filters


def test_held_out_silver_read_prunes_date_partitions(spark, lake, plan_of):
    silver.build_silver(
        lake,
        make_readings_df(
            spark, [reading(day * MINUTES_PER_DAY) for day in (0, 20, 21, 29, 30)]
        ),
    )
    held_out_df = silver.read_held_out_silver(lake, lake.settings.splits)
    assert values(held_out_df, "day_idx") == [22, 30]
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2026-03-23[^]]*<= 2026-03-31",
        plan_of(held_out_df),
    )


@pytest.mark.usefixtures("tiny_segments")
def test_segmented_labels_scan_input_once_after_sampling(spark, small_dir):
    labelled_df = labels.horizon_labels(spark, small_dir)
    labelled_df.collect()
    final_plan = (
        labelled_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert "ReusedExchange" in final_plan and final_plan.count("FileScan") == 1
