"""CLI entry point. Run `python -m forewarn --lake ROOT COMMAND`, or pass the same arguments via spark-submit."""

import argparse
import logging
from collections.abc import Sequence

from forewarn import schemas
from forewarn.models.store import load_model
from forewarn.plans import exporting, ingest, training, validation, workflow
from forewarn.session import start_session
from forewarn.settings import Settings
from forewarn.sources import inputs
from forewarn.sources.lake import Lake
from forewarn.streaming.alerting import (
    BudgetedAlerts,
    CooldownAlerts,
    PredictionOutcomes,
)
from forewarn.streaming.drift import DriftMonitor
from forewarn.streaming.feed import Feed
from forewarn.streaming.health import (
    IncidentDetector,
    ReportingSessionTracker,
    ServiceStatusTracker,
)
from forewarn.streaming.ingest import ContractRouting, RequestRollup
from forewarn.streaming.job import StreamingJob
from forewarn.streaming.scoring import FeatureJob, ModelScoring, RollingFeatures

# Maps each source type to its reader and ingestion job.
INGEST_SOURCES = {
    "telemetry": (inputs.telemetry, ingest.land),
    "raw-files": (inputs.raw_files, ingest.land),
    "service-folders": (inputs.service_folders, ingest.land),
    "unlabelled": (inputs.telemetry, ingest.label_and_land),
    "uploads": (inputs.upload_lines, ingest.ingest_uploads),
    "requests": (inputs.request_log, ingest.roll_up_requests),
    "resends": (inputs.telemetry_resends, workflow.take_resends),
    "minutes": (inputs.telemetry, ingest.upsert_minutes),
    "resent-minutes": (inputs.telemetry_resends, ingest.upsert_resends),
    "outside-gold": (inputs.outside_gold, training.import_gold),
}

WORKFLOWS = {"run": workflow.FULL_RUN, "refresh": workflow.REFRESH}

STREAM_SCHEMAS = {
    "telemetry": schemas.TELEMETRY_SCHEMA,
    "request_log": schemas.REQUEST,
    "predictions": schemas.PREDICTION,
}

# Maps each streaming job name to its class and input feeds.
STREAMING_JOBS = {
    job_class.name: (job_class, feed_names)
    for job_class, *feed_names in (
        (ContractRouting, "telemetry"),
        (RequestRollup, "request_log"),
        (ServiceStatusTracker, "telemetry"),
        (ReportingSessionTracker, "telemetry"),
        (IncidentDetector, "telemetry"),
        (RollingFeatures, "telemetry"),
        (ModelScoring, "telemetry"),
        (CooldownAlerts, "predictions"),
        (BudgetedAlerts, "predictions"),
        (DriftMonitor, "predictions"),
        (PredictionOutcomes, "predictions", "telemetry"),
    )
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forewarn", description="Early warning of service incidents."
    )
    parser.add_argument(
        "--lake",
        required=True,
        help="root folder of the stored layers, models and reports",
    )
    parser.add_argument(
        "--settings", help="TOML file with the settings that differ from the defaults"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    ingest_cmd = subparsers.add_parser("ingest", help="take in a delivered table")
    ingest_cmd.add_argument("kind", choices=INGEST_SOURCES)
    ingest_cmd.add_argument("data_dir", help="folder that holds the delivered tables")

    validate_cmd = subparsers.add_parser(
        "validate", help="validate exporters' Parquet files without copying them to raw"
    )
    validate_cmd.add_argument(
        "folder", help="folder that holds the files, at any depth"
    )
    validate_cmd.add_argument(
        "--skip-unreadable",
        action="store_true",
        help="report files that are not Parquet and go on",
    )

    audit_cmd = subparsers.add_parser(
        "audit", help="judge exporters' files by their footers, and change no layer"
    )
    audit_cmd.add_argument("folder", help="folder that holds the files, at any depth")

    export_cmd = subparsers.add_parser(
        "export",
        help="copy a layer to folders by date and service, for tools outside Spark",
    )
    export_cmd.add_argument("layer", choices=exporting.LAYER_ID_COLUMNS)
    export_cmd.add_argument("folder", help="a new folder that all executors can reach")

    for name, stages in WORKFLOWS.items():
        workflow_cmd = subparsers.add_parser(name, help=f"run {', '.join(stages)}")
        workflow_cmd.add_argument(
            "run_id", help="name of the run; give it again to resume after a stop"
        )

    stage_cmd = subparsers.add_parser("stage", help="run single stages")
    stage_cmd.add_argument("stages", nargs="+", choices=workflow.STAGES)

    live_cmd = subparsers.add_parser("live", help="run a streaming job")
    live_cmd.add_argument("job", choices=STREAMING_JOBS)
    live_cmd.add_argument(
        "feeds_dir", help=f"folder that holds the feeds {', '.join(STREAM_SCHEMAS)}"
    )
    live_cmd.add_argument(
        "--every",
        help="trigger interval such as '1 minute'; without it, catch up and stop",
    )
    live_cmd.add_argument(
        "--model",
        help="saved model that model_scoring uses; by default the one that wrote gold",
    )
    live_cmd.add_argument(
        "--from-silver",
        action="store_true",
        help="let rolling features continue where silver ends",
    )
    return parser


def _build_streaming_job(
    lake: Lake, job_name: str, feeds_dir: str, model_name: str | None
) -> StreamingJob:
    job_class, feed_names = STREAMING_JOBS[job_name]
    batch_bytes = lake.settings.stream.batch_bytes
    feeds = [
        Feed(lake.spark, f"{feeds_dir}/{feed}", STREAM_SCHEMAS[feed], batch_bytes)
        for feed in feed_names
    ]
    if job_class is ModelScoring:
        model = (
            load_model(lake.spark, lake.model_path(model_name))
            if model_name
            else training.load_gold_model(lake)[1]
        )
        return ModelScoring(lake, *feeds, model)
    job = job_class(lake, *feeds)
    if job_class is DriftMonitor and not job.is_frozen():
        job.freeze(lake.gold.read())
    return job


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forewarn").setLevel(logging.INFO)
    lake = Lake(
        start_session(),
        args.lake,
        Settings.load(args.settings) if args.settings else Settings(),
    )
    match args.command:
        case "ingest":
            read_fn, ingest_fn = INGEST_SOURCES[args.kind]
            ingest_fn(lake, read_fn(lake.spark, args.data_dir))
        case "validate":
            validation.validate_files(lake, args.folder, args.skip_unreadable)
        case "audit":
            validation.audit_files(lake, args.folder).show(truncate=False)
        case "export":
            exporting.export_layer(lake, args.layer, args.folder)
        case "run" | "refresh":
            workflow.run(lake, args.run_id, WORKFLOWS[args.command])
        case "stage":
            for stage in args.stages:
                workflow.STAGES[stage](lake)
        case "live":
            trigger = (
                {"processingTime": args.every} if args.every else {"availableNow": True}
            )
            job = _build_streaming_job(lake, args.job, args.feeds_dir, args.model)
            if args.from_silver and isinstance(job, FeatureJob):
                job.continue_from_silver()
            job.start(**trigger).awaitTermination()


if __name__ == "__main__":
    main()
