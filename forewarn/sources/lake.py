"""Data lake layers (raw, bronze, silver, gold), models and reports under one root directory."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from forewarn import schemas
from forewarn.features import get_silver_features
from forewarn.scratch import new_scratch_path
from forewarn.session import run_concurrently
from forewarn.settings import Settings
from forewarn.sources.bucketed import BucketedTable
from forewarn.sources.changes import SliceChangeLog
from forewarn.sources.tables import AppendOnlyTable, RoutedTable, Table


@dataclass(frozen=True)
class Lake:
    """Context passed to every job: the Spark session, the lake root path and the shared settings."""

    spark: SparkSession
    root: str
    settings: Settings = Settings()

    @classmethod
    def scratch(cls, spark: SparkSession, settings: Settings = Settings()) -> Self:
        """Create an empty lake in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "lake"), settings)

    def path(self, folder: str) -> str:
        """Resolve a folder against the lake root. Absolute paths and URIs are returned unchanged."""
        return (
            folder
            if folder.startswith("/") or ":/" in folder
            else f"{self.root}/{folder}"
        )

    def _changed(self, table_name: str) -> SliceChangeLog:
        return SliceChangeLog(self.spark, self.path(f"changes/{table_name}"))

    def _by_slice[Kind: Table](
        self,
        folder: str,
        schema: schemas.Schema,
        table_cls: type[Kind] = Table,
        **options,
    ) -> Kind:
        """Return a table of readings or scores that is updated by overwriting slices."""
        num_buckets = self.settings.storage.service_buckets
        return table_cls(
            self.spark,
            self.path(folder),
            schema,
            service_buckets=num_buckets,
            **options,
        )

    @property
    def raw(self) -> Table:
        """Unvalidated readings, including those with a missing timestamp or service ID."""
        folder = self.settings.folders.raw
        return self._by_slice(
            folder,
            schemas.READING_SCHEMA,
            required=(*schemas.SOURCE_SCHEMA,),
            changed=self._changed("raw"),
        )

    @property
    def validated(self) -> RoutedTable:
        """All validated readings with their `destination`: bronze, quarantine, or `superseded` by a resent reading."""
        folder = self.settings.folders.validated
        return self._by_slice(
            folder, schemas.ROUTED_READING, RoutedTable, changed=self._changed("bronze")
        )

    @property
    def bronze(self) -> Table:
        """Readings that meet the data contracts."""
        return self.validated.part("bronze", schemas.READING_SCHEMA)

    @property
    def quarantine(self) -> Table:
        """Readings that violate a data contract, with rejection reasons. Never visible to readers of bronze."""
        return self.validated.part("quarantine", schemas.QUARANTINED_READING_SCHEMA)

    @property
    def slice_quality(self) -> Table:
        """Data quality counts per validated slice, which are aggregated into the quality report."""
        return Table(
            self.spark,
            self.path("slice_quality"),
            schemas.PARTITION_QUALITY,
            "first_ts",
        )

    @property
    def streamed_bronze(self) -> AppendOnlyTable:
        """Valid readings written by the streaming contract routing job."""
        path = self.path("live/contract_routing/bronze")
        return AppendOnlyTable(
            self.spark, path, schemas.READING_SCHEMA, changed=self._changed("streamed")
        )

    @property
    def compacted_bronze(self) -> BucketedTable:
        """A compacted, sorted copy of streamed bronze. Each files-per-date setting uses a separate directory."""
        num_files = self.settings.storage.compacted_files
        return BucketedTable(
            self.spark,
            self.path(f"compacted_bronze/{num_files}_files"),
            schemas.READING_SCHEMA,
            num_files,
        )

    @property
    def bucketed_bronze(self) -> BucketedTable:
        """A compacted, sorted copy of bronze, including readings from every ingestion path and all corrections."""
        num_files = self.settings.storage.compacted_files
        return BucketedTable(
            self.spark,
            self.path(f"bucketed_bronze/{num_files}_files"),
            schemas.READING_SCHEMA,
            num_files,
        )

    @property
    def silver(self) -> Table:
        """Valid readings with their dataset split and rolling features."""
        feature_names = [
            feature.name for feature in get_silver_features(self.settings.features)
        ]
        required_cols = (
            "record_id",
            "ts",
            "service_id",
            "split",
            schemas.LABEL,
            *schemas.METRICS,
            *feature_names,
        )
        folder = self.settings.folders.silver
        schema = schemas.silver_schema(feature_names)
        return self._by_slice(
            folder,
            schema,
            required=required_cols,
            changed=self._changed("silver"),
            wide=True,
        )

    @property
    def feature_profiles(self) -> Table:
        """Summary statistics per silver feature and date, used to measure drift."""
        return Table(
            self.spark,
            self.path("feature_profiles"),
            schemas.FEATURE_PROFILE,
            "first_ts",
        )

    @property
    def gold(self) -> Table:
        """The latest model's scores for the validation and test days."""
        return self._by_slice(
            self.settings.folders.gold, schemas.GOLD, required=schemas.GOLD_REQUIRED
        )

    @property
    def alert_feed(self) -> Table:
        """Alerts raised from gold scores, each with its reading and reasons."""
        return Table(self.spark, self.path("alert_feed"), schemas.FEED_ENTRY)

    @property
    def score_history(self) -> Table:
        """A saved model's scores for all days."""
        return Table(self.spark, self.path("score_history"), schemas.GOLD)

    @property
    def upload_bronze(self) -> Table:
        """Valid readings from uploaded files. These have line numbers instead of the collector's record numbers."""
        path = self.path("uploads/bronze")
        return Table(
            self.spark, path, schemas.UPLOADED_READING, changed=self._changed("uploads")
        )

    @property
    def upload_quarantine(self) -> Table:
        """Rejected upload lines with their rejection reasons, source file and original text."""
        return Table(
            self.spark, self.path("uploads/quarantine"), schemas.QUARANTINED_UPLOAD
        )

    @property
    def request_minutes(self) -> Table:
        """The request log aggregated to one row per service and minute."""
        return Table(
            self.spark,
            self.path("request_minutes"),
            schemas.REQUEST_MINUTE,
            "minute_ts",
        )

    @property
    def current_minutes(self) -> Table:
        """The most recently received reading for each service and minute."""
        schema = {**schemas.READING_SCHEMA, "minute_ts": "timestamp"}
        return self._by_slice(
            "current_minutes", schema, changed=self._changed("current_minutes")
        )

    def model_path(self, name: str) -> str:
        """Return the directory of a saved model."""
        return f"{self.path(self.settings.folders.models)}/{name}"

    def report_path(self, report_name: str, table_name: str) -> str:
        """Return the directory of a report table."""
        return f"{self.path(self.settings.folders.reports)}/{report_name}/{table_name}"

    def write_report(self, report_name: str, **tables: DataFrame) -> None:
        """Write a report's tables as Parquet, overwriting their previous versions."""
        write_tasks = [
            partial(
                df.write.parquet,
                self.report_path(report_name, table_name),
                mode="overwrite",
            )
            for table_name, df in tables.items()
        ]
        run_concurrently(self.spark, *write_tasks)

    def read_report(self, report_name: str, table_name: str) -> DataFrame:
        """Read one table of a stored report."""
        return self.spark.read.parquet(self.report_path(report_name, table_name))
