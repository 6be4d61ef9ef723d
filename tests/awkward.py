"""Small synthetic test tables with a high proportion of edge cases.

One hot service has over a third of the rows and a stuck clock. Values are missing, tied or exactly on thresholds;
rows are duplicated, late or future-dated; and every time range crosses midnight.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from forewarn import schemas
from tests.rows import (
    MINUTES_PER_DAY,
    NAN,
    make_arrow_table,
    ts_at,
    make_prediction,
    reading,
)

SERVICE_WEIGHTS = {"hot": 3, "a": 1, "A": 1, "a ": 1, "größe/=%": 1}
BOUNDARY_DAYS = (1, 22, 26, 30)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    resent_rows = [
        {**row, "batch_no": batch_no}
        for batch_no, days, service_weights in (
            (1, (0, 22), ("hot", "a")),
            (2, (22,), ("a", "new")),
        )
        for row in _generate_readings(
            rng, days, dict.fromkeys(service_weights, 1), reach=12
        )
    ]
    policies = [
        (0.976, None, 15),
        (None, 0.5, 0),
        (None, None, None),
        (0.0, 0.9, 1),
        (1.0, None, 7),
        (None, 1.0, 2000),
    ]
    tables = {
        "telemetry": (
            _generate_readings(rng, BOUNDARY_DAYS, SERVICE_WEIGHTS)
            + [reading(21 * MINUTES_PER_DAY, "")],
            schemas.TELEMETRY_SCHEMA,
        ),
        "telemetry_resends": (resent_rows, schemas.RESEND_SCHEMA),
        "upload_lines": (_generate_upload_lines(rng), schemas.UPLOAD_LINE),
        "request_log": (_generate_requests(rng), schemas.REQUEST),
        "predictions": (
            _generate_predictions(rng, SERVICE_WEIGHTS),
            schemas.PREDICTION,
        ),
        "challenger_predictions": (
            _generate_predictions(rng, {"hot": 2, "a": 1, "new": 1}),
            schemas.PREDICTION,
        ),
        "alert_policies": (
            [
                dict(
                    zip(
                        ("threshold", "precision_target", "cooldown_min"),
                        row,
                        strict=True,
                    )
                )
                for row in policies
            ],
            schemas.ALERT_POLICY,
        ),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        rows = [{**row, next(iter(schema)): row_id} for row_id, row in enumerate(rows)]
        duplicates = rows[:60] + rows[:1] * 200 if name == "request_log" else []
        pq.write_table(
            make_arrow_table(rows + duplicates, schema), output_dir / f"{name}.parquet"
        )


def _generate_event_times(rng, days, service_weights, reach=45):
    """Yield (service, minute) pairs with gaps, missing days, sub-minute offsets and a stuck clock."""
    for service, replicas in service_weights.items():
        for day in days:
            if service == "A" and day == 22:
                continue
            for offset in range(-reach, reach):
                num_events = (
                    40
                    if (service, offset) == ("hot", 5)
                    else replicas * rng.choice([0, 2] + [1] * 18)
                )
                for _ in range(num_events):
                    yield service, day * MINUTES_PER_DAY + offset + rng.choice(
                        [0] * 20 + [0.5, 1 / 60_000_000]
                    )


def _random_arrival_time(rng, minute):
    return ts_at(minute + rng.choice([1] * 12 + [3, 7, 10, 10.001, 3000, -25]))


def _generate_readings(rng, days, service_weights, reach=45):
    rows, is_unhealthy = [], False
    for service, minute in _generate_event_times(rng, days, service_weights, reach):
        is_unhealthy ^= rng.random() < 0.15
        requests = rng.choice([0, 100, 200, 200, 400, 640])
        errors = (
            requests // 20
            if is_unhealthy and rng.random() < 0.5
            else min(rng.randrange(4), requests)
        )
        row = reading(
            minute,
            service,
            env=rng.choice(["prod", "prod", "canary", "", None]),
            request_count=requests,
            error_count=errors,
            error_rate=errors / max(requests, 1),
            status_2xx=requests - errors,
            status_4xx=errors // 2,
            status_5xx=errors - errors // 2,
            latency_p95_ms=rng.choice(
                [1201.0, 1500.0, 2000.0]
                if is_unhealthy
                else [300.0, 320.0, 500.0, 1200.0]
            ),
            cpu_pct=rng.randrange(0, 101, 1 if minute < 26 * MINUTES_PER_DAY else 25),
            net_in_mb_s=rng.choice([NAN, None, rng.random(), rng.random()]),
            net_out_mb_s=None,
            incident_start=rng.random() < 0.04,
            y_label_15min=rng.random() < (0.5 if is_unhealthy else 0.05),
            received_at=_random_arrival_time(rng, minute),
        )
        if rng.random() < 0.12:
            column = rng.choice(
                [
                    name
                    for name, dtype in schemas.SOURCE_SCHEMA.items()
                    if dtype != "boolean"
                ]
            )
            edge_values = {
                "int": [None, -1, 2**31 - 1, -(2**31)],
                "float": [None, NAN, -1.0, 0.0],
            }
            row[column] = rng.choice(
                edge_values.get(schemas.SOURCE_SCHEMA[column], [None])
            )
        rows.append(row)
    return rows


def _generate_predictions(rng, service_weights):
    rows, is_alerting = [], False
    for service, minute in _generate_event_times(
        rng, BOUNDARY_DAYS[1:], service_weights
    ):
        is_alerting ^= rng.random() < 0.1
        high_scores = [0.976, 0.98, 1.0, rng.uniform(0.96, 1)]
        low_scores = [0.0, 0.5, rng.random(), NAN, None]
        score = rng.choice(high_scores if is_alerting else low_scores)
        rows.append(
            make_prediction(
                minute,
                score,
                service,
                label=rng.random() < (0.8 if is_alerting else 0.1) and service != "a ",
                env=rng.choice(["prod", "prod", "prod", "PROD", None]),
                split="val" if minute < 26 * MINUTES_PER_DAY else "test",
                received_at=_random_arrival_time(rng, minute),
            )
        )
    return rows


def _generate_requests(rng):
    return [
        {
            "ts": rng.choice([ts_at(minute + rng.random())] * 30 + [None]),
            "service_id": rng.choice([service] * 30 + [None]),
            "status_code": rng.choice(
                [200, 200, 0, None, 399, 400, 499, 500, 599, 600]
            ),
            "latency_ms": rng.choice(
                [rng.expovariate(0.01)] * 3 + [10.0, 0.0, -1.0, NAN, None]
            ),
            "bytes_in": rng.choice([None, 100, 2**62]),
            "bytes_out": rng.randrange(10_000),
            "received_at": _random_arrival_time(rng, minute),
        }
        for service, minute in _generate_event_times(
            rng, BOUNDARY_DAYS[:2], {"hot": 30, "a": 3, "A": 1}, reach=6
        )
    ]


def _generate_upload_lines(rng):
    paths = [
        "raw/date=2026-03-02/service_id=a/upload-1.jsonl",
        "raw/date=2026-02-30/service_id=a /upload-2.jsonl",
        "update=2026-03-09/date=2026-03-03/date=2026-03-04/service_id=/upload-3.jsonl",
        "raw/service_id=hot",
    ]
    lines = [{"file_path": "raw/empty.jsonl", "body": None}]
    for row in _generate_readings(rng, BOUNDARY_DAYS[:1], SERVICE_WEIGHTS, reach=10):
        path = rng.choice(paths)
        fields = {
            name: None if row[name] != row[name] else row[name]
            for name in schemas.SOURCE_SCHEMA
        }
        if fields["ts"]:
            fields["ts"] = fields["ts"].strftime("%Y-%m-%dT%H:%M:%S") + rng.choice(
                ["", "Z", "+05:30", "-08:00"]
            )
        if path == paths[1]:
            del fields["env"], fields["mem_pct"]
        if rng.random() < 0.2:
            fields[rng.choice(list(fields))] = rng.choice(
                ["n/a", "12", "", True, 1.5, [1], {"env": "x"}]
            )
        body = json.dumps({**fields, "agent": {"mem_pct": 1}, "ENV": "x"})
        lines.append(
            {
                "file_path": path,
                "body": rng.choice(
                    [body] * 20 + [body[:-9], body + " x", "", "[]", None]
                ),
            }
        )
    return lines
