import json

import pyarrow.parquet as pq

from forewarn import schemas
from forewarn.functions.checks import (
    derived_error_metrics,
    is_valid_reading,
    is_unhealthy,
)
from forewarn.operators.quality import with_failure_reason
from forewarn.settings import IncidentRule
from forewarn.sources import inputs
from tests.rows import NAN, make_arrow_table, reading, make_readings_df

INT_MAX = 2**31 - 1


def test_contract_violations_report_failure_reasons_in_order(spark):
    cases = [
        ({}, None),
        ({"cpu_pct": 100.0, "mem_pct": 0.0, "latency_p50_ms": 300.0}, None),
        ({"error_count": 3, "error_rate": 0.03}, None),
        ({"disk_io_mb_s": NAN, "net_in_mb_s": None, "env": None}, None),
        ({"status_2xx": INT_MAX}, "counts_mismatch"),
        ({"error_count": 4, "error_rate": 0.04}, "error_count_mismatch"),
        ({"error_rate": NAN}, "error_rate_mismatch"),
        (
            {"request_count": None, "error_rate": 2.0},
            "counts_mismatch;error_rate_mismatch",
        ),
        ({"latency_p95_ms": NAN}, "latency_p95_lt_p50"),
        ({"latency_p50_ms": NAN}, "latency_p95_lt_p50"),
        ({"cpu_pct": NAN, "mem_pct": 100.5}, "cpu_out_of_range;mem_out_of_range"),
        (
            {"latency_p95_ms": -1.0, "ts": None},
            "latency_p95_lt_p50;latency_p95_ms_negative;missing_key",
        ),
    ]
    validated_df = with_failure_reason(
        make_readings_df(spark, [reading(0, **overrides) for overrides, _ in cases])
    ).withColumn("ok", is_valid_reading())
    actual = validated_df.orderBy("record_id").collect()
    assert [row.reason for row in actual] == [reason for _, reason in cases]
    assert [bool(row.ok) for row in actual] == [reason is None for _, reason in cases]


def test_parquet_predicate_pushdown_keeps_valid_rows_with_nan(spark, tmp_path):
    rows = [reading(0, disk_io_mb_s=NAN), reading(1, disk_io_mb_s=-1.0)]
    pq.write_table(
        make_arrow_table(rows, schemas.TELEMETRY_SCHEMA), tmp_path / "telemetry.parquet"
    )
    assert inputs.read_valid_telemetry(spark, str(tmp_path)).count() == 1


def test_latency_threshold_is_exclusive_and_error_rate_threshold_is_inclusive(spark):
    cases = [
        (1200.0, 0.0, False),
        (1200.5, NAN, True),
        (NAN, 0.7, True),
        (NAN, NAN, False),
        (None, None, False),
    ]
    readings_df = make_readings_df(
        spark,
        [
            reading(0, latency_p95_ms=latency, error_rate=rate)
            for latency, rate, _ in cases
        ],
    )
    actual = (
        readings_df.orderBy("record_id")
        .select(is_unhealthy(IncidentRule(error_rate=0.7)))
        .collect()
    )
    assert [flag for (flag,) in actual] == [expected for *_, expected in cases]


def test_derived_error_metrics_handle_overflow_and_zero_or_null_request_count(spark):
    rows = [
        reading(0, status_4xx=INT_MAX),
        reading(0, request_count=0),
        reading(0, request_count=None),
    ]
    derived_df = (
        make_readings_df(spark, rows)
        .withColumns(derived_error_metrics())
        .orderBy("record_id")
    )
    assert derived_df.select("error_count", "status_2xx", "error_rate").collect() == [
        (None, None, None),
        (2, -2, 0.0),
        (2, None, 0.0),
    ]
