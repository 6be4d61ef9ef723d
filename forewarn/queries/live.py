"""Streaming jobs replayed over stored tables in arrival order. Each query returns its job's final output."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, lit, row_number

from forewarn.models.store import load_model, save_model
from forewarn.operators.splits import SplitCalendar
from forewarn.plans import compaction, ingest, silver, workflow
from forewarn.plans.training import BASELINE, BOOSTED, fit_baseline, train_boosted
from forewarn.queries.features import SHOWN_FEATURES
from forewarn.queries.shared import (
    SETTINGS,
    load_telemetry_with_splits,
    union_with_destination,
)
from forewarn.schemas import LABEL, SOURCE_SCHEMA
from forewarn.session import estimate_size_bytes
from forewarn.settings import AlertSettings, Settings, StreamSettings
from forewarn.sources import inputs
from forewarn.sources.lake import Lake
from forewarn.streaming.alerting import (
    BudgetedAlerts,
    CooldownAlerts,
    PredictionOutcomes,
)
from forewarn.streaming.drift import DriftMonitor
from forewarn.streaming.health import (
    IncidentDetector,
    ReportingSessionTracker,
    ServiceStatusTracker,
)
from forewarn.streaming.ingest import ContractRouting, RequestRollup
from forewarn.streaming.job import StreamingJob
from forewarn.streaming.replay import Replay
from forewarn.streaming.scoring import ModelScoring, RollingFeatures

# Below this size, a micro-batch would consist mostly of file footers.
_MIN_BATCH_BYTES = 64 << 10


def _run_replay_job[Job: StreamingJob](
    job_cls: type[Job], *input_dfs: DataFrame
) -> Job:
    replay = Replay.of(Lake.scratch(input_dfs[0].sparkSession), *input_dfs)
    job = job_cls(replay.lake, *replay.feeds)
    replay.run(job)
    return job


def stream_contract_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streaming telemetry against the data contracts and route each reading exactly once."""
    job = _run_replay_job(ContractRouting, inputs.telemetry(spark, data_dir))
    routed_df = union_with_destination(job.bronze.read(), job.quarantine.read())
    return routed_df.select("record_id", "utc_date", "destination", "reason")


def stream_request_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the request stream into per-minute telemetry, dropping duplicate and late requests."""
    job = _run_replay_job(RequestRollup, inputs.request_log(spark, data_dir))
    return job.minutes.read().drop("net_in_mb_s", "net_out_mb_s", "utc_date")


def stream_request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an outage backlog of all requests and aggregate it in micro-batches of about a third of its size."""
    requests_df = inputs.request_log(spark, data_dir)
    total_bytes = estimate_size_bytes(requests_df)
    batch_bytes = min(
        SETTINGS.stream.batch_bytes, max(total_bytes // 3, _MIN_BATCH_BYTES)
    )
    replay = Replay.of(
        Lake.scratch(spark, Settings(stream=StreamSettings(batch_bytes=batch_bytes))),
        requests_df,
    )
    job = RequestRollup(replay.lake, *replay.feeds)
    replay.run(job, min_deliveries=1, min_batches=total_bytes // batch_bytes)
    return job.minutes.read().drop("utc_date")


def compact_streamed_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream telemetry to bronze and compact it; return each reading with its per-date file number and row index."""
    bronze_df = _build_compacted_lake(spark, data_dir).compacted_bronze.read()
    with_metadata_df = bronze_df.selectExpr(
        "*", "_metadata.file_name as file", "_metadata.row_index as file_row"
    )
    file_no = row_number().over(Window.partitionBy("utc_date").orderBy("file"))
    # Safe to broadcast: the settings cap the number of files per date.
    files_df = broadcast(
        with_metadata_df.select("utc_date", "file")
        .distinct()
        .withColumn("file_no", file_no)
    )
    return with_metadata_df.join(files_df, ["utc_date", "file"]).select(
        "record_id", *SOURCE_SCHEMA, "file_no", "file_row"
    )


def silver_from_compacted_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from compacted streamed bronze, whose bucketing avoids a shuffle for the rolling features."""
    lake = _build_compacted_lake(spark, data_dir)
    compaction.build_silver_from_compacted(lake)
    return lake.silver.read().drop("batch_no", "source", "run_no", "utc_date")


def stream_service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each service's latest reading and health status from the stream."""
    return _run_replay_job(
        ServiceStatusTracker, inputs.telemetry(spark, data_dir)
    ).status.read_so_far()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the telemetry stream into runs of consecutive reported minutes per service."""
    return (
        _run_replay_job(ReportingSessionTracker, inputs.telemetry(spark, data_dir))
        .stretches.read()
        .drop("utc_date")
    )


def stream_incident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incidents in the stream, confirming each on its fifth unhealthy reading and closing it on recovery."""
    return _run_replay_job(
        IncidentDetector, inputs.telemetry(spark, data_dir)
    ).incidents.read_so_far()


def stream_cooldown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire alerts from the score stream, preserving each service's cooldown state across batches and restarts."""
    return (
        _run_replay_job(CooldownAlerts, inputs.predictions(spark, data_dir))
        .alerts.read()
        .drop("utc_date")
    )


def stream_budgeted_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full alert policy: two consecutive high scores, a long cooldown, five alerts per environment a day."""
    return (
        _run_replay_job(BudgetedAlerts, inputs.predictions(spark, data_dir))
        .alerts.read()
        .drop("utc_date")
    )


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the score and telemetry streams to determine which high scores were followed by an incident."""
    job = _run_replay_job(
        PredictionOutcomes,
        inputs.predictions(spark, data_dir),
        inputs.telemetry(spark, data_dir),
    )
    return job.outcomes.read().drop("utc_date")


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the score stream for hourly drift against fixed bins from the validation split."""
    predictions_df = inputs.predictions(spark, data_dir)
    replay = Replay.of(Lake.scratch(spark), predictions_df)
    job = DriftMonitor(replay.lake, *replay.feeds)
    job.freeze(predictions_df)
    replay.run(job)
    return job.hours.read_so_far()


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 84 rolling features from the stream's valid, on-time readings."""
    return (
        _run_replay_job(RollingFeatures, inputs.telemetry(spark, data_dir))
        .features.read()
        .drop("utc_date")
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, featurize and score the stream with the saved baseline model, alerting at the manual threshold."""
    lake = Lake.scratch(
        spark,
        settings=Settings(
            alerts=AlertSettings(model_threshold=SETTINGS.alerts.threshold)
        ),
    )
    history_df = silver.silver_rows(
        inputs.read_valid_telemetry(spark, data_dir), lake.settings
    )
    save_model(
        spark,
        fit_baseline(
            history_df, lake.settings, load_telemetry_with_splits(spark, data_dir)
        ),
        lake.model_path(BASELINE),
    )
    replay = Replay.of(lake, inputs.telemetry(spark, data_dir))
    job = ModelScoring(
        lake, *replay.feeds, load_model(spark, lake.model_path(BASELINE))
    )
    replay.run(job)
    return _read_scores_and_alerts(job)


def stream_deployed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted trees on data through the last validation day, then score and alert on the stream after it."""
    lake = Lake.scratch(spark)
    valid_df = inputs.read_valid_telemetry(spark, data_dir)
    silver.build_silver(
        lake,
        valid_df.filter(
            SplitCalendar.of(valid_df).during(1, lake.settings.splits.val[1])
        ),
    )
    train_boosted(lake)
    replay = Replay.of(lake, inputs.telemetry(spark, data_dir))
    job = ModelScoring(lake, *replay.feeds, load_model(spark, lake.model_path(BOOSTED)))
    job.continue_from_silver()
    replay.run(job)
    live_scores_df = _read_scores_and_alerts(job).withColumn("phase", lit("live"))
    val_scores_df = lake.gold.read().selectExpr(
        "prediction_id as record_id", "split as phase", "false as fired", "*"
    )
    scores_df = live_scores_df.union(
        val_scores_df.select(*live_scores_df.columns)
    ).withColumn("threshold", lit(job.threshold))
    return scores_df.select(
        "record_id", "phase", "service_id", "ts", LABEL, "score", "threshold", "fired"
    )


def all_sources_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed, uploaded and resent readings into silver so that all are available for training."""
    lake = Lake.scratch(spark)
    telemetry_df = inputs.telemetry(spark, data_dir)
    replay = Replay.of(lake, telemetry_df)
    replay.run(ContractRouting(lake, *replay.feeds))
    ingest.ingest_uploads(lake, inputs.upload_lines(spark, data_dir))
    ingest.upsert_minutes(
        lake, telemetry_df.unionByName(inputs.telemetry_resends(spark, data_dir), True)
    )
    workflow.run(lake, "first", ("gather", "features"))
    key_cols = "source", col("record_id").alias("source_id")
    return lake.silver.read().select(
        *key_cols, "service_id", "ts", "day_idx", "split", LABEL, *SHOWN_FEATURES
    )


def _build_compacted_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = _run_replay_job(ContractRouting, inputs.telemetry(spark, data_dir)).lake
    compaction.compact_streamed_bronze(lake)
    return lake


def _read_scores_and_alerts(job: ModelScoring) -> DataFrame:
    alerts_df = job.alerts.read().select("prediction_id", lit(True).alias("fired"))
    scores_df = (
        job.scores.read()
        .join(alerts_df, "prediction_id", "left")
        .fillna({"fired": False})
    )
    return scores_df.select(
        col("prediction_id").alias("record_id"),
        "service_id",
        "ts",
        LABEL,
        "score",
        "fired",
    )
