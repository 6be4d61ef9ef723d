"""Test queries against small synthetic edge-case datasets with hand-calculated expected results.

Timestamps are expressed as minutes since the start of day 1, and dates as 1-based day numbers.
"""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from forewarn import schemas
from forewarn.queries import alerting, evaluation, labels, monitoring, quality
from tests.rows import (
    MINUTES_PER_DAY,
    NAN,
    START,
    make_arrow_table,
    ts_at,
    make_prediction,
    reading,
)

VAL = 21 * MINUTES_PER_DAY
TEST = 26 * MINUTES_PER_DAY
DISK_METRIC_FILTER = "metric = 'disk_io_mb_s'"


def _round_if_float(value):
    if isinstance(value, datetime):
        return (value - START).total_seconds() / 60
    if isinstance(value, date):
        return (value - START.date()).days + 1
    return round(value, 4) if isinstance(value, float) else value


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, columns, where="true", **tables):
        for name, rows in tables.items():
            schema = (
                schemas.TELEMETRY_SCHEMA if name == "telemetry" else schemas.PREDICTION
            )
            pq.write_table(make_arrow_table(rows, schema), tmp_path / f"{name}.parquet")
        result_df = (
            query(spark, str(tmp_path))
            .filter(where)
            .select(columns.split())
            .orderBy(columns.split())
        )
        return [
            tuple(map(_round_if_float, row.values()))
            for row in result_df.toArrow().to_pylist()
        ]

    return run_query


def _make_high_latency_readings(*minutes, **overrides):
    return [reading(minute, latency_p95_ms=1201.0, **overrides) for minute in minutes]


def _make_predictions(split, *score_label_pairs, service="a"):
    return [
        make_prediction(minute, score, service, bool(label), split=split)
        for minute, (score, label) in enumerate(score_label_pairs)
    ]


MIDNIGHT_BOUNDARY_ROWS = [
    *(
        reading(1437),
        reading(1437, latency_p95_ms=500.0),
        reading(1439.5, latency_p95_ms=NAN),
        reading(1442),
    ),
    *(reading(0, "b"), reading(1, None)),
]


def test_strict_contract_violations_report_reasons(run):
    rows = [
        reading(5),
        reading(5),
        reading(4.5, received_at=ts_at(7)),
        reading(None, error_count=101, latency_p50_ms=0.0),
    ]
    assert run(
        quality.strict_contract_violations,
        "ts reason",
        telemetry=[*rows, reading(8, latency_p50_ms=NAN)],
    ) == [
        (None, "missing_ts;errors_exceed_requests;latency_not_positive"),
        (4.5, "not_minute_aligned;back_in_time"),
        (5, "repeated_ts"),
    ]


def test_dense_minute_grid_does_not_fill_gaps_across_midnight(run):
    columns = "minute_ts row_count is_missing latency_p95_ms"
    assert run(
        quality.dense_minute_grid, columns, telemetry=MIDNIGHT_BOUNDARY_ROWS
    ) == [
        (0, 1, False, 300),
        (1437, 2, False, 500),
        (1438, 0, True, None),
        (1439, 1, False, None),
        (1442, 1, False, 300),
    ]


def test_missing_ranges_cross_midnight(run):
    actual = run(
        quality.missing_minute_ranges,
        "first_missing last_missing missing_minutes",
        telemetry=MIDNIGHT_BOUNDARY_ROWS,
    )
    assert actual == [(1438, 1438, 1), (1440, 1441, 2)]


def test_daily_quality_panel_includes_days_without_data(run):
    columns = "service_id utc_date row_count bad_rows surplus_rows coverage bad_share"
    assert run(
        quality.daily_quality_panel, columns, telemetry=MIDNIGHT_BOUNDARY_ROWS
    ) == [
        ("a", 1, 3, 1, 1, 0.0014, 0.3333),
        ("a", 2, 1, 0, 0, 0.0007, 0),
        ("b", 1, 1, 0, 0, 0.0007, 0),
        ("b", 2, 0, 0, 0, 0, None),
    ]


def test_unscored_minutes_distinguish_missing_rows_from_invalid_scores(run):
    rows = [
        reading(0),
        reading(1),
        reading(1.5),
        reading(2),
        reading(3, cpu_pct=200.0),
        reading(MINUTES_PER_DAY),
    ]
    predictions = [
        make_prediction(*row)
        for row in ((0.9, 0.1), (0, None), (1, NAN), (1, None), (2, 0.5, "A"))
    ]
    actual = run(
        quality.unscored_minutes,
        "minute_ts cause telemetry_rows",
        telemetry=rows,
        predictions=predictions,
    )
    assert actual == [(1, "no_score", 2), (2, "no_row", 1)]


def test_clock_labels_use_fifteen_minute_horizon_and_reset_streak_on_gap(run):
    rows = [
        reading(1422),
        reading(1423),
        *_make_high_latency_readings(*range(1438, 1443)),
        reading(1439),
        *_make_high_latency_readings(50, 51, 52, 54, 55),
    ]
    actual = run(
        labels.clock_horizon_labels,
        "minute_ts is_start",
        "horizon_label",
        telemetry=rows,
    )
    assert actual == [(1423, False), (1438, True)]


def test_label_audit_counts_each_mismatch_type(run):
    declared_labels = {"incident_start": True, "y_label_15min": True}
    rows = [
        reading(0),
        *_make_high_latency_readings(1, **declared_labels),
        *_make_high_latency_readings(2, 3, 4, 5),
        reading(6, **declared_labels),
        reading(7, **declared_labels),
    ]
    columns = "declared_starts rule_starts shared_starts both_positive declared_only rule_only both_negative"
    assert run(labels.label_audit, columns, telemetry=rows) == [(3, 1, 1, 1, 2, 1, 4)]


def test_incident_frequency_keeps_fractional_minutes_and_services_without_incidents(
    run,
):
    rows = [
        *_make_high_latency_readings(0, 1, 2, 3, 4),
        reading(5),
        *_make_high_latency_readings(10.5, 11, 12, 13, 20),
        reading(3 * MINUTES_PER_DAY),
        reading(9 * MINUTES_PER_DAY),
    ]
    rows += [reading(minute, "b", latency_p95_ms=1200.0) for minute in range(5)]
    columns = "service_id reported_days incidents incidents_per_day mean_duration_min mean_spacing_min"
    actual = run(labels.incident_frequency, columns, telemetry=rows)
    assert actual == [("a", 3, 2, 0.6667, 7.75, 10.5), ("b", 1, 0, 0, None, None)]


SPLIT_ROWS = [
    *(
        reading(0, cpu_pct=10.0),
        reading(30 * MINUTES_PER_DAY, cpu_pct=30.0, y_label_15min=True),
    ),
    *(reading(VAL, cpu_pct=70.0, mem_pct=53.0), reading(VAL - 1, cpu_pct=200.0)),
]


# Validation precision is 1 at threshold 0.9, drops to 0.5, and recovers to exactly 0.8 at threshold 0.5.
CALIBRATION_ROWS = [
    *_make_predictions(
        "val", (0.9, 1), (0.8, 0), (0.7, 1), (0.6, 1), (0.5, 1), (0.4, 0), (NAN, 1)
    ),
    *_make_predictions("test", (0.5, 1), (0.5, 0), (0.49, 1), (0.3, 1), (0.1, 0)),
]


def test_classification_report_uses_lowest_threshold_meeting_target_precision(run):
    columns = "entry threshold precision_score recall_score f1_score support"
    assert run(
        evaluation.classification_report,
        columns,
        "split = 'test'",
        predictions=CALIBRATION_ROWS,
    ) == [
        ("accuracy", 0.5, 0.4, 0.4, 0.4, 5),
        ("macro_avg", 0.5, 0.4167, 0.4167, 0.4, 5),
        ("negative", 0.5, 0.3333, 0.5, 0.4, 2),
        ("positive", 0.5, 0.5, 0.3333, 0.4, 3),
        ("weighted_avg", 0.5, 0.4333, 0.4, 0.4, 5),
    ]


def test_threshold_sweep_treats_score_equal_to_threshold_as_positive(run):
    columns = (
        "step_no true_positives false_positives false_negatives precision_score fbeta"
    )
    step_filter = "split = 'test' and step_no in (5000, 5001)"
    actual = run(
        evaluation.threshold_sweep, columns, step_filter, predictions=CALIBRATION_ROWS
    )
    assert actual == [(5000, 1, 1, 2, 0.5, 0.4545), (5001, 0, 0, 3, 0, 0)]


def test_service_without_validation_rows_defaults_to_max_threshold(run):
    columns = "service_id val_rows val_average_precision threshold reached test_hits test_precision test_recall"
    actual = run(
        evaluation.service_thresholds,
        columns,
        predictions=CALIBRATION_ROWS + _make_predictions("test", (1.0, 0), service="b"),
    )
    assert actual == [
        ("a", 6, 0.8042, 0.5, True, 2, 0.5, 0.3333),
        ("b", 0, None, 1, False, 1, 0, 0),
    ]


def test_model_run_comparison_uses_latest_received_scores(run):
    baseline_rows = [
        *_make_predictions("test", (0.976, 1), (0.99, 0), (0.2, 1), (0.3, 0)),
        make_prediction(0, 0.1, received_at=ts_at(0)),
    ]
    challenger_rows = _make_predictions(
        "test", (0.98, 0), (0.5, 0), (0.976, 0), (None, 0), (0.1, 0), (0.1, 0)
    )
    columns = "paired_rows earlier_only challenger_only both_hit earlier_hit_only challenger_hit_only"
    columns += " earlier_average_precision challenger_average_precision"
    actual = run(
        evaluation.compare_model_runs,
        columns,
        predictions=baseline_rows,
        challenger_predictions=challenger_rows,
    )
    assert actual == [(3, 1, 2, 1, 1, 1, 0.5833, 1)]


ALERTS_AND_INCIDENTS = {
    "predictions": [
        *(
            make_prediction(minute, 0.976, label=minute < 200)
            for minute in (0, 100, 200)
        ),
        *(
            make_prediction(214, 1.0, label=True),
            make_prediction(300, 0.975, label=True),
        ),
    ],
    "telemetry": [
        reading(minute, incident_start=True) for minute in (0, 0, 115, 215.5, 300, 400)
    ],
}


def test_lead_times_include_zero_and_fifteen_minutes(run):
    actual = run(
        alerting.alert_lead_times, "ts incident_ts lead_min", **ALERTS_AND_INCIDENTS
    )
    assert actual == [(0, 0, 0), (100, 115, 15), (200, None, None)]


def test_incident_coverage_reports_reason_for_missed_incidents(run):
    actual = run(
        alerting.incident_coverage,
        "incident_ts outcome lead_min",
        **ALERTS_AND_INCIDENTS,
    )
    expected_missed = [
        (215.5, "suppressed", None),
        (300, "low_score", None),
        (400, "unscored", None),
    ]
    assert actual == [(0, "warned", 0), (115, "warned", 15), *expected_missed]


def test_scorecard_evaluates_fired_alerts(run):
    assert run(
        alerting.ship_bar_scorecard, "criterion measured passed", **ALERTS_AND_INCIDENTS
    ) == [
        ("average_precision", 0.825, True),
        ("median_lead_min", 7.5, False),
        ("precision", 0.6667, False),
        ("recall", 0.5, False),
    ]


def test_alert_feed_uses_latest_valid_reading_regardless_of_age(run):
    rows = [
        reading(20, cpu_pct=1.0),
        reading(20, cpu_pct=2.0),
        reading(30, cpu_pct=200.0),
        reading(3 * MINUTES_PER_DAY + 1),
    ]
    predictions = [
        make_prediction(minute, 1.0) for minute in (0, 20, 3 * MINUTES_PER_DAY)
    ]
    actual = run(
        alerting.alert_feed,
        "ts reading_ts cpu_pct",
        telemetry=rows,
        predictions=predictions,
    )
    assert actual == [(0, None, None), (20, 20, 2), (3 * MINUTES_PER_DAY, 20, 2)]


# Bin edges are 0, 10, ..., 100. Ten test values equal the last edge and one exceeds it.
DRIFT_ROWS = [
    reading(0, "only in training"),
    *(reading(VAL + step, disk_io_mb_s=10.0 * step) for step in range(11)),
    *(reading(TEST + step, disk_io_mb_s=100.0 + step // 10) for step in range(11)),
]
EXPECTED_PSI = round(
    9 * (1e-6 - 1 / 11) * math.log(11e-6) + (1 - 2 / 11) * math.log(11 / 2), 4
)


def test_last_drift_bin_includes_upper_edge(run):
    actual = run(
        monitoring.drift_histograms,
        "bin_no low_edge high_edge ref_count cur_count",
        DISK_METRIC_FILTER,
        telemetry=DRIFT_ROWS,
    )
    assert actual == [
        *((n + 1, 10 * n, 10 * n + 10, 1, 0) for n in range(9)),
        (10, 90, 100, 2, 10),
    ]


def test_service_drift_counts_out_of_range_values_without_binning_them(run):
    actual = run(
        monitoring.service_drift,
        "service_id ref_count cur_count psi level",
        DISK_METRIC_FILTER,
        telemetry=DRIFT_ROWS,
    )
    assert actual == [("a", 11, 11, EXPECTED_PSI, "ALERT")]


def test_daily_drift_requires_at_least_ten_values(run):
    actual = run(
        monitoring.daily_drift,
        "utc_date cur_count outside_count psi level",
        DISK_METRIC_FILTER,
        telemetry=DRIFT_ROWS,
    )
    assert actual == [
        (1, 1, 0, None, "ok"),
        (22, 11, 0, 0, "ok"),
        (27, 11, 1, EXPECTED_PSI, "ALERT"),
    ]


def test_drift_alert_starts_at_tenth_value_and_clears_one_day_after_second_value(run):
    actual = run(
        monitoring.drift_onset_detection,
        "minute_ts level psi cur_count",
        DISK_METRIC_FILTER,
        telemetry=DRIFT_ROWS,
    )
    assert actual == [
        (TEST + 9, "ALERT", EXPECTED_PSI, 10),
        (TEST + 1 + MINUTES_PER_DAY, "ok", None, 9),
    ]


def test_health_windows_include_start_and_exclude_end(run):
    predictions = [
        *_make_predictions("val", (0.9, 1), (0.1, 0)),
        make_prediction(59, 0.9),
        make_prediction(60, 0.5, label=True),
    ]
    actual = run(
        monitoring.model_health_drop,
        "window_end row_count health_drop level",
        predictions=predictions,
    )
    two_row_windows = [
        (window_end, 2, 0.5, "ALERT")
        for window_end in range(120, MINUTES_PER_DAY + 1, 60)
    ]
    assert actual == [
        (60, 1, None, "ok"),
        *two_row_windows,
        (MINUTES_PER_DAY + 60, 1, 0, "ok"),
    ]


def test_inverted_label_correlation_gives_shift_of_minus_two(run):
    cases = [(0, 1.0, False), (1, 3.0, True), (VAL, 5.0, False), (VAL, 2.0, True)]
    cases += [(TEST, 4.0, True), (TEST, NAN, False)]
    rows = [
        reading(minute, disk_io_mb_s=value, y_label_15min=label)
        for minute, value, label in cases
    ]
    columns = "split value_count mean_positive mean_negative label_corr corr_shift"
    actual = run(
        monitoring.feature_label_shift, columns, DISK_METRIC_FILTER, telemetry=rows
    )
    assert actual == [
        ("test", 1, 4, None, None, None),
        ("train", 2, 3, 1, 1, 0),
        ("val", 2, 2, 5, -1, -2),
    ]
