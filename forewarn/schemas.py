"""Table schemas, declared as ordered mappings from column name to Spark SQL type."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

LABEL = "y_label_15min"

# The 18 source columns of a reading.
SOURCE_SCHEMA: Schema = {
    "ts": "timestamp",
    "service_id": "string",
    "env": "string",
    "request_count": "int",
    "error_count": "int",
    "error_rate": "float",
    "latency_p50_ms": "float",
    "latency_p95_ms": "float",
    "cpu_pct": "float",
    "mem_pct": "float",
    "disk_io_mb_s": "float",
    "net_in_mb_s": "float",
    "net_out_mb_s": "float",
    "status_2xx": "int",
    "status_4xx": "int",
    "status_5xx": "int",
    "incident_start": "boolean",
    LABEL: "boolean",
}

TELEMETRY_SCHEMA: Schema = {
    "record_id": "bigint",
    **SOURCE_SCHEMA,
    "received_at": "timestamp",
}
RESEND_SCHEMA: Schema = {**TELEMETRY_SCHEMA, "batch_no": "int"}

# A stored reading. `batch_no` identifies its resend batch and is null for an initial delivery. `source` identifies the
# alternate ingestion path into bronze, and is null for readings from the raw layer. `missing_columns` lists any source
# columns that were missing from the input file.
READING_SCHEMA: Schema = {
    **RESEND_SCHEMA,
    "source": "string",
    "missing_columns": "string",
}
QUARANTINED_READING_SCHEMA: Schema = {**READING_SCHEMA, "reason": "string"}
ROUTED_READING: Schema = {**QUARANTINED_READING_SCHEMA, "destination": "string"}

# Partial aggregates of raw readings for the quality report, per slice and `reason`. All counts are additive.
PARTITION_QUALITY: Schema = {
    "service_id": "string",
    "first_ts": "timestamp",
    "reason": "string",
    **dict.fromkeys(
        ("row_count", "incident_starts", "positives", "gaps", "duplicates"), "bigint"
    ),
}

# Profile of one feature on one date: exact count, minimum and maximum, plus a KLL quantile sketch.
FEATURE_PROFILE: Schema = {
    "first_ts": "timestamp",
    "feature": "string",
    "value_count": "bigint",
    "minimum": "double",
    "maximum": "double",
    "sketch": "binary",
}

UPLOAD_LINE: Schema = {"line_id": "bigint", "file_path": "string", "body": "string"}
UPLOADED_READING: Schema = {"line_id": "bigint", **SOURCE_SCHEMA}
QUARANTINED_UPLOAD: Schema = {
    **UPLOADED_READING,
    "reason": "string",
    "file_path": "string",
    "body": "string",
}

REQUEST: Schema = {
    "request_id": "bigint",
    "ts": "timestamp",
    "service_id": "string",
    "env": "string",
    "route": "string",
    "status_code": "int",
    "latency_ms": "double",
    "bytes_in": "bigint",
    "bytes_out": "bigint",
    "received_at": "timestamp",
}

REQUEST_MINUTE: Schema = {
    "service_id": "string",
    "minute_ts": "timestamp",
    **dict.fromkeys(
        ("request_count", "status_2xx", "status_4xx", "status_5xx", "error_count"),
        "bigint",
    ),
    **dict.fromkeys(
        (
            "error_rate",
            "latency_p50_ms",
            "latency_p95_ms",
            "net_in_mb_s",
            "net_out_mb_s",
        ),
        "double",
    ),
}

# A model's score for one reading. This library's models use the reading's `record_id` as `prediction_id`.
SCORE: Schema = {
    "prediction_id": "bigint",
    "ts": "timestamp",
    "service_id": "string",
    "env": "string",
    "split": "string",
    LABEL: "boolean",
    "score": "double",
}
PREDICTION: Schema = {**SCORE, "received_at": "timestamp"}
GOLD: Schema = {**SCORE, "model_run": "string"}
GOLD_REQUIRED = ("prediction_id", "ts", "service_id", "split", LABEL, "score")

FEED_REASON_COUNT = 3
FEED_ENTRY: Schema = {
    **{
        name: TELEMETRY_SCHEMA[name]
        for name in ("record_id", "ts", "service_id", "env")
    },
    "split": "string",
    "score": "double",
    "threshold": "double",
    "delivered": "boolean",
    **{
        name: SOURCE_SCHEMA[name]
        for name in ("latency_p95_ms", "error_rate", "cpu_pct", "mem_pct")
    },
    **{
        f"{name}_{rank}": dtype
        for rank in range(1, FEED_REASON_COUNT + 1)
        for name, dtype in (("reason", "string"), ("contribution", "double"))
    },
}

ALERT_POLICY: Schema = {
    "policy_id": "bigint",
    "policy_name": "string",
    "threshold": "double",
    "precision_target": "double",
    "cooldown_min": "int",
}

# The metric columns of a reading: core metrics (which get rolling features), status counts and throughput.
CORE_METRICS = (
    "latency_p95_ms",
    "latency_p50_ms",
    "error_rate",
    "cpu_pct",
    "mem_pct",
    "request_count",
)
STATUS_METRICS = ("status_5xx", "status_4xx", "status_2xx")
THROUGHPUT_METRICS = ("disk_io_mb_s", "net_in_mb_s", "net_out_mb_s")
METRICS = CORE_METRICS + STATUS_METRICS + THROUGHPUT_METRICS
MONITORED_METRICS = CORE_METRICS + THROUGHPUT_METRICS


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def silver_schema(feature_names: Iterable[str]) -> Schema:
    """Return the schema of a reading with its split and rolling features. `run_no` is the daily run that wrote it."""
    return {
        **{
            name: READING_SCHEMA[name]
            for name in ("record_id", "ts", "service_id", "env")
        },
        "split": "string",
        "day_idx": "int",
        **{name: READING_SCHEMA[name] for name in METRICS},
        **dict.fromkeys(feature_names, "float"),
        **{
            name: READING_SCHEMA[name]
            for name in (LABEL, "incident_start", "batch_no", "source")
        },
        "run_no": "int",
    }


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. Missing columns are filled with null."""
    actual_types = dict(df.dtypes)

    def build_column_expr(name: str, dtype: str) -> str:
        value = f"`{name}`" if name in actual_types else "null"
        return (
            value
            if actual_types.get(name) == dtype
            else f"cast({value} as {dtype}) as `{name}`"
        )

    return df.selectExpr(
        *[build_column_expr(name, dtype) for name, dtype in schema.items()]
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame, such as settings or fitted parameters, via Arrow to avoid starting Python workers."""
    if not rows:
        return conform_to_schema(spark.range(0), schema)
    columns = {
        name: pa.array(values) for name, values in zip(schema, zip(*rows), strict=True)
    }
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise `MissingColumnsError` listing any required columns that the DataFrame is missing."""
    actual_columns = set(df.columns)
    missing = [name for name in required if name not in actual_columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
