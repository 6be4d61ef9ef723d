"""Approximate queries stay within their documented error bounds of the exact result."""

import numpy as np
import pandas as pd
import pytest

from forewarn.operators import quality, ranking
from forewarn.queries.evaluation import approx_ranking_metrics
from forewarn.queries.ingest import approx_latency_quantiles
from forewarn.queries.monitoring import approx_metric_drift
from forewarn.queries.quality import approx_daily_cardinality
from forewarn.queries.shared import load_telemetry_with_splits
from tests.rows import (
    average_precision,
    make_prediction,
    predictions,
    make_readings_df,
    roc_auc,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _load_by_span(data_dir, table, non_null_cols):
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet").dropna(subset=non_null_cols)
    return pd.concat(
        [pdf.assign(span=pdf.ts.dt.strftime("%Y-%m-%d")), pdf.assign(span="all")]
    )


def _is_approx_quantile(estimate, values, quantile, rank_error):
    return (values < estimate).mean() <= quantile + rank_error and (
        values <= estimate
    ).mean() >= quantile - rank_error


def test_latency_quantiles(spark, data_dir):
    requests = _load_by_span(data_dir, "request_log", ["ts", "service_id"]).query(
        "latency_ms >= 0"
    )
    groups = (
        requests.drop_duplicates(["request_id", "span"])
        .groupby(["service_id", "span"])
        .latency_ms
    )
    actual = approx_latency_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        latencies = groups.get_group((row.service_id, row.span))
        assert row.request_count == len(latencies)
        assert _is_approx_quantile(row.latency_p50_ms, latencies, 0.5, 0.01)
        assert _is_approx_quantile(row.latency_p95_ms, latencies, 0.95, 0.01)


def test_cardinality(spark, data_dir):
    groups = _load_by_span(data_dir, "telemetry", ["ts", "service_id"]).groupby("span")
    actual = approx_daily_cardinality(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        group = groups.get_group(row.span)
        service_minutes = set(
            zip(group.service_id, group.ts.dt.floor("min"), strict=True)
        )
        assert row.row_count == len(group)
        assert row.service_count == pytest.approx(group.service_id.nunique(), rel=0.05)
        assert row.service_minutes == pytest.approx(len(service_minutes), rel=0.05)


def test_cardinality_is_unaffected_by_duplicates_and_row_order(spark):
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "string(id) as service_id", "timestamp_seconds(id) as ts"
    )
    expected_df, actual_df = (
        quality.estimate_cardinality(input_df).drop("row_count")
        for input_df in (df, df.union(df).repartition(5))
    )
    assert set(expected_df.collect()) == set(actual_df.collect())


def test_cardinality_of_empty_input_is_zero(spark):
    assert quality.estimate_cardinality(make_readings_df(spark, [])).collect() == [
        ("all", 0, 0, 0)
    ]


def test_ranking_metrics(spark, data_dir):
    groups = _load_by_span(data_dir, "predictions", ["score"]).groupby(
        ["split", "span"]
    )
    actual = approx_ranking_metrics(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        group = groups.get_group((row.split, row.span))
        assert (row.row_count, row.positives) == (len(group), group.y_label_15min.sum())
        assert row.average_precision == pytest.approx(
            average_precision(group.score, group.y_label_15min), abs=0.005
        )
        assert row.roc_auc == pytest.approx(
            roc_auc(group.score, group.y_label_15min), abs=0.005
        )


def test_ranking_is_exact_when_all_scores_share_one_bin(spark):
    rows = [
        make_prediction(0, 0.6 + step * 1e-12, label=step >= 80) for step in range(100)
    ]
    assert ranking.approx_ranking_summary(
        predictions(spark, rows), ["split"]
    ).collect() == [("test", 100, 20, 1.0, 1.0)]


def test_metric_drift(spark, data_dir):
    splits = (
        load_telemetry_with_splits(spark, data_dir)
        .toArrow()
        .to_pandas()
        .groupby("split")
    )
    actual = approx_metric_drift(spark, data_dir).collect()
    assert len(actual) == 9
    for row in actual:
        val, test = (
            splits.get_group(split)[row.metric].dropna().astype(float)
            for split in ("val", "test")
        )
        deciles = [row[f"decile_{i}"] for i in range(11)]
        assert (row.ref_count, row.cur_count) == (len(val), len(test))
        if min(len(val), len(test)) < 10:
            assert row.psi is None
            continue
        assert (deciles[0], deciles[-1]) == (val.min(), val.max())
        assert all(
            _is_approx_quantile(decile, val, i / 10, 0.001)
            for i, decile in enumerate(deciles)
        )
        bin_edges = (
            np.unique(deciles)
            if len(set(deciles)) >= 3
            else np.linspace(deciles[0], deciles[-1] + 1e-9, 11)
        )
        histograms = (np.histogram(sample, bin_edges)[0] for sample in (val, test))
        ref_dist, cur_dist = (
            np.maximum(counts / max(counts.sum(), 1), 1e-6) for counts in histograms
        )
        assert row.psi == pytest.approx(
            (cur_dist - ref_dist) @ np.log(cur_dist / ref_dist), rel=1e-9
        )
