"""Test data builders and pure-Python reference implementations."""

from datetime import UTC, datetime, timedelta
from itertools import count

import numpy as np
import pyarrow as pa

from forewarn import schemas

NAN = float("nan")
MINUTES_PER_DAY = 1440
START = datetime(2026, 3, 2, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = count(1)


def ts_at(minute):
    return None if minute is None else START + timedelta(minutes=minute)


def reading(minute, service="a", **overrides):
    """Build a healthy, on-time reading that satisfies every data contract, then apply any overrides."""
    return {
        "record_id": next(_id_counter),
        "ts": ts_at(minute),
        "service_id": service,
        "env": "prod",
        "request_count": 100,
        "error_count": 2,
        "error_rate": 0.02,
        "latency_p50_ms": 100.0,
        "latency_p95_ms": 300.0,
        "cpu_pct": 40.0,
        "mem_pct": 50.0,
        "disk_io_mb_s": 1.0,
        "net_in_mb_s": 1.0,
        "net_out_mb_s": 1.0,
        "status_2xx": 98,
        "status_4xx": 1,
        "status_5xx": 1,
        "incident_start": False,
        "y_label_15min": False,
        "received_at": ts_at((minute or 0) + 1),
        **overrides,
    }


def make_prediction(minute, score, service="a", label=False, **overrides):
    return {
        "prediction_id": next(_id_counter),
        "ts": ts_at(minute),
        "service_id": service,
        "env": "prod",
        "split": "test",
        "y_label_15min": label,
        "score": score,
        "received_at": ts_at(minute + 1),
        **overrides,
    }


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]),
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_readings_df(spark, rows):
    return make_df(spark, rows, schemas.READING_SCHEMA)


def predictions(spark, rows):
    return make_df(spark, rows, schemas.PREDICTION)


def values(rows, column):
    """Return the sorted values of a column from a DataFrame or a list of rows."""
    return sorted(
        row[column]
        for row in (
            rows
            if isinstance(rows, list)
            else rows.select(column).toArrow().to_pylist()
        )
    )


def reference_fired_alerts(rows, threshold, cooldown_min, id_column="prediction_id"):
    last_alert_by_service, fired = {}, []
    for row in sorted(rows, key=lambda row: (row["ts"], row[id_column])):
        last_ts = last_alert_by_service.get(row["service_id"])
        if row["score"] >= threshold and (
            last_ts is None or row["ts"] - last_ts >= timedelta(minutes=cooldown_min)
        ):
            last_alert_by_service[row["service_id"]] = row["ts"]
            fired.append(row)
    return fired


def average_precision(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels)
    return (
        np.mean([labels[scores >= score].mean() for score in scores[labels]])
        if labels.any()
        else None
    )


def roc_auc(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels)
    if labels.all() or not labels.any():
        return None
    return np.mean(
        [(np.sign(score - scores[~labels]).mean() + 1) / 2 for score in scores[labels]]
    )


def reference_threshold(scores, labels, target_precision=0.8):
    scores, labels = np.asarray(scores), np.asarray(labels)
    return min(
        (
            score
            for score in set(scores)
            if labels[scores >= score].mean() >= target_precision
        ),
        default=1.0,
    )
