"""Change tracking for table slices, so that downstream stages can process them incrementally."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from forewarn.schemas import Schema, conform_to_schema, to_ddl
from forewarn.sources import files

# A slice is one service's rows for one UTC date. Reruns and resends overwrite whole slices.
SLICE_KEYS = ("utc_date", "service_id")

_CHANGED_SLICE_SCHEMA = {"utc_date": "date", "service_id": "string", "run_no": "int"}
_STAGE_RUN_SCHEMA = {
    "stage_run_no": "int",
    "run_no": "int",
    "version": "string",
    "stage": "string",
}


class ChangeSet(NamedTuple):
    """Slices changed since a stage's last successful run (None if none), and that run's version (None if never run)."""

    slices: DataFrame | None
    last_version: str | None


@dataclass(frozen=True)
class SliceChangeLog:
    """A change log in two Parquet tables: `slices` holds each run's changes, `stage_runs` each stage's progress."""

    spark: SparkSession
    path: str

    def is_followed(self) -> bool:
        """Return whether any stage has recorded a run against this change log."""
        return files.exists(self.spark, f"{self.path}/stage_runs")

    def record(self, df: DataFrame) -> None:
        """Append the distinct slices in `df` to the change log under the next run number."""
        changes_df = (
            df.select(*SLICE_KEYS)
            .distinct()
            .withColumn("run_no", lit(self._last_run() + 1))
        )
        changes_df.write.partitionBy("run_no").parquet(
            f"{self.path}/slices", mode="append"
        )

    def read(self) -> DataFrame:
        """Return the `utc_date`, `service_id` and `run_no` of every recorded change."""
        return self._table("slices", _CHANGED_SLICE_SCHEMA)

    @contextmanager
    def pending(
        self, stage: str, version: str = "1", skip_own_changes: bool = False
    ) -> Iterator[ChangeSet]:
        """Yield the changes since a stage's last run, and commit its progress only if the block succeeds.

        Set `skip_own_changes` for a stage that writes to this table, so that its next run doesn't reprocess its output.
        """
        stage_runs = (
            self._table("stage_runs", _STAGE_RUN_SCHEMA)
            .filter(col("stage") == stage)
            .drop("stage")
        )
        last_stage_run = (
            self.is_followed() and stage_runs.orderBy(desc("stage_run_no")).first()
        )
        (stage_run_no, processed_run_no, last_version), latest_run_no = (
            last_stage_run or (0, 0, None),
            self._last_run(),
        )
        changed_slices = (
            self.read()
            .filter(col("run_no").between(processed_run_no + 1, latest_run_no))
            .select(*SLICE_KEYS)
            .distinct()
        )
        yield ChangeSet(
            changed_slices if latest_run_no > processed_run_no else None, last_version
        )

        commit_run_no = self._last_run() if skip_own_changes else latest_run_no
        if (commit_run_no, version) != (processed_run_no, last_version):
            commit_df = self.spark.range(1, numPartitions=1).select(
                *map(lit, (stage_run_no + 1, commit_run_no, version, stage))
            )
            commit_df.toDF(*_STAGE_RUN_SCHEMA).drop("stage").write.parquet(
                f"{self.path}/stage_runs/stage={stage}", mode="append"
            )

    def _last_run(self) -> int:
        return max(
            map(
                int,
                files.list_partition_values(
                    self.spark, f"{self.path}/slices", "run_no"
                ),
            ),
            default=0,
        )

    def _table(self, name: str, schema: Schema) -> DataFrame:
        if not files.exists(self.spark, f"{self.path}/{name}"):
            return conform_to_schema(self.spark.range(0), schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(f"{self.path}/{name}")
