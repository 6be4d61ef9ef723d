"""Readers for the input tables, each stored in a data directory as a file or directory named `<name>.parquet`.

Each file's schema is validated individually, and values are cast to the target types.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from forewarn import schemas
from forewarn.functions.checks import has_key, is_valid_reading, is_scored
from forewarn.schemas import Schema
from forewarn.sources import files
from forewarn.sources.mixed_files import MixedSchemaFiles


def discover_input_files(
    spark: SparkSession,
    path: str,
    schema: Schema,
    skip_unreadable: bool = False,
    **source_names: str,
) -> MixedSchemaFiles:
    """Find Parquet files recursively under a path. Raise FileNotFoundError if there are none."""
    input_files = MixedSchemaFiles(spark, [path], schema, source_names, skip_unreadable)
    if not files.exists(spark, path) or not input_files.layouts:
        raise FileNotFoundError(f"no Parquet files under {path}")
    return input_files


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: Schema,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read with an explicit schema. Raise an error naming the file if it lacks a required column (default: all)."""
    input_files = discover_input_files(spark, path, schema)
    input_files.require(list(schema if required is None else required))
    return input_files.rows()


def telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw telemetry, expected to contain one reading per service and minute."""
    return read_parquet(
        spark,
        f"{data_dir}/telemetry.parquet",
        schemas.TELEMETRY_SCHEMA,
        ("record_id", *schemas.SOURCE_SCHEMA),
    )


def read_keyed_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that have a service ID and timestamp, including invalid ones."""
    return telemetry(spark, data_dir).where(has_key())


def read_valid_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that satisfy the data contracts."""
    return telemetry(spark, data_dir).where(is_valid_reading())


def read_exported_readings(input_files: MixedSchemaFiles) -> DataFrame:
    """Load readings from files that may lack columns, listing those columns in each row's `missing_columns`.

    If a file has no record ID column, IDs are derived from the file path and row index. If it has no arrival time
    column, the file's modification time is used.
    """
    return input_files.rows(
        list(schemas.SOURCE_SCHEMA), _defaults_from_file_metadata("record_id")
    )


def raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory shared by multiple exporters; see `read_exported_readings`."""
    return read_exported_readings(
        discover_input_files(spark, folder, schemas.TELEMETRY_SCHEMA)
    )


def service_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read pandas exports partitioned as `date=YYYY-MM-DD/service_id=NAME/*.parquet`; see `read_exported_readings`.

    These files name the time column `timestamp`. Paths cannot represent every service ID losslessly, so the partition
    value is used only when the file has no `service_id` column.
    """
    return read_exported_readings(
        discover_input_files(spark, folder, schemas.TELEMETRY_SCHEMA, ts="timestamp")
    )


def outside_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Read scores from an external training job, partitioned as in `service_folders`. `env` is optional."""
    input_files = discover_input_files(
        spark, folder, schemas.PREDICTION, ts="timestamp"
    )
    input_files.require(schemas.GOLD_REQUIRED[1:])
    return input_files.rows(stand_ins=_defaults_from_file_metadata("prediction_id"))


def _defaults_from_file_metadata(id_column: str) -> dict[str, Column]:
    return {
        id_column: expr(
            "shiftright(xxhash64(_metadata.file_path), 1) + _metadata.row_index"
        ),
        "received_at": col("_metadata.file_modification_time"),
    }


def telemetry_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read service-days of telemetry that were resent in numbered batches."""
    return read_parquet(
        spark, f"{data_dir}/telemetry_resends.parquet", schemas.RESEND_SCHEMA
    )


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the JSON files uploaded by agents."""
    return read_parquet(spark, f"{data_dir}/upload_lines.parquet", schemas.UPLOAD_LINE)


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read individual requests. Rows with the same `request_id` are duplicates."""
    return read_parquet(spark, f"{data_dir}/request_log.parquet", schemas.REQUEST)


def predictions(
    spark: SparkSession, data_dir: str, name: str = "predictions"
) -> DataFrame:
    """Read the gold scores of one model run, including rows for which scoring failed."""
    return read_parquet(
        spark, f"{data_dir}/{name}.parquet", schemas.PREDICTION, schemas.GOLD_REQUIRED
    )


def scores(spark: SparkSession, data_dir: str, name: str = "predictions") -> DataFrame:
    """Read the predictions of one model run that have a valid score."""
    return predictions(spark, data_dir, name).where(is_scored())


def alert_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the alert settings saved by on-call staff."""
    return read_parquet(
        spark, f"{data_dir}/alert_policies.parquet", schemas.ALERT_POLICY
    )
