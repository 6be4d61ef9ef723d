"""Shared infrastructure for streaming jobs: job directories, checkpointing and idempotent writes."""

import threading
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from forewarn.operators.joins import semi_join, anti_join
from forewarn.session import persisted, session_options
from forewarn.sources import files
from forewarn.sources.lake import Lake
from forewarn.streaming.feed import Feed

# A query copies the session config when it starts, so jobs that share a session must not start concurrently.
QUERY_START_LOCK = threading.RLock()

_SERVICE_KEY = ["service_id"]

# Store state in RocksDB on executor disks with bounded memory usage. Each batch uploads only its changelog.
_ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingJob(ABC):
    """Base class for a streaming query and its micro-batch handler.

    After a restart, Spark reruns the unfinished micro-batch with the same rows and batch ID, so `process` must
    be idempotent.
    """

    lake: Lake
    feed: Feed

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the results of one non-empty micro-batch."""

    def path(self, subpath: str) -> str:
        """Return a path under this job's directory."""
        return self.lake.path(f"live/{self.name}/{subpath}")

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job, for example with `processingTime="1 minute"` or `availableNow=True`."""
        if (
            self.lake.spark.conf.get("spark.sql.streaming.multipleWatermarkPolicy")
            != "min"
        ):
            raise ValueError(
                "live jobs need spark.sql.streaming.multipleWatermarkPolicy=min, or they would drop rows"
            )
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        options = (
            _ROCKSDB_STATE_OPTIONS if self.lake.settings.stream.state_on_disk else {}
        )
        with QUERY_START_LOCK, session_options(self.lake.spark, options):
            return (
                writer.option("checkpointLocation", self.path("checkpoint"))
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A raw micro-batch can inherit a sort order from the stream that breaks caching; a projection removes it.
        with persisted(batch_df.withColumn("_batch_no", lit(batch_id))) as cached_df:
            if cached_df.count():
                # Spark disables adaptive query execution in stateful streams, but the remaining work is plain batch.
                with session_options(
                    batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    self.process(cached_df.drop("_batch_no"), batch_id)


@dataclass(frozen=True)
class BatchStateTable:
    """State carried from one micro-batch to the next, such as each service's latest readings.

    Storing state as a table lets streaming jobs reuse the batch operators, which split a hot service across many
    tasks; keyed state would send all of a service's rows through one task. Writes alternate between two directories,
    so a micro-batch's input state is still available if it is retried.
    """

    spark: SparkSession
    path: str

    def received_by(self, batch_id: int) -> DataFrame | None:
        """Read the latest state written before this micro-batch, or return None if there is none."""
        _, state_dir = self._latest_before(batch_id)
        return self.spark.read.parquet(state_dir) if state_dir else None

    def leave(self, state_df: DataFrame, batch_id: int) -> None:
        """Write the state for subsequent micro-batches."""
        _, active_dir = self._latest_before(batch_id)
        target_dir = next(
            state_dir for state_dir in self._folders() if state_dir != active_dir
        )
        state_df.write.parquet(target_dir, mode="overwrite")
        files.write_marker(self.spark, f"{target_dir}/_left_by_{batch_id}")

    def age(self, batch_id: int) -> int:
        """Return the number of micro-batches since this batch's input state was written, or since the job began."""
        state_batch_id, _ = self._latest_before(batch_id)
        return batch_id - state_batch_id

    def _folders(self) -> list[str]:
        return [f"{self.path}/{slot}" for slot in ("a", "b")]

    def _latest_before(self, batch_id: int) -> tuple[int, str | None]:
        commits = [
            (int(name.removeprefix("_left_by_")), state_dir)
            for state_dir in self._folders()
            for name in files.list_dir(self.spark, state_dir)
            if name.startswith("_left_by_")
        ]
        return max(
            (commit for commit in commits if commit[0] < batch_id), default=(-1, None)
        )


@dataclass(frozen=True)
class ServiceStateTable:
    """A few state rows per service, stored so that inactive services cost a micro-batch only a scan.

    A micro-batch reads the state of its own services and rewrites a delta of the recently active ones. Every
    `settle_every` micro-batches, the delta is compacted into a snapshot of all services. Each is a `BatchStateTable`,
    so a micro-batch that fails between the two writes can be retried.
    """

    spark: SparkSession
    path: str
    settle_every: int = 16

    @property
    def _fleet(self) -> BatchStateTable:
        return BatchStateTable(self.spark, self.path)

    @property
    def _recent(self) -> BatchStateTable:
        return BatchStateTable(self.spark, f"{self.path}/recent")

    def start_from(self, initial_df: DataFrame) -> None:
        """Write the initial state, before the first micro-batch."""
        self._fleet.leave(initial_df, -1)

    def received_by(self, batch_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Read the latest state of each service that appears in this micro-batch."""
        state_df = self._held_before(batch_id)
        return (
            None
            if state_df is None
            else semi_join(state_df, _distinct_services(batch_df), _SERVICE_KEY)
        )

    def leave(self, updates_df: DataFrame, batch_id: int) -> None:
        """Replace the state of the services in `updates_df`, leaving all other services unchanged."""
        delta_df = self._recent.received_by(batch_id)
        if delta_df is not None and self._fleet.age(batch_id) >= self.settle_every:
            self._fleet.leave(self._held_before(batch_id), batch_id)
            delta_df = None
        with persisted(updates_df):
            self._recent.leave(_upsert_by_service(delta_df, updates_df), batch_id)

    def _held_before(self, batch_id: int) -> DataFrame | None:
        snapshot_df = self._fleet.received_by(batch_id)
        delta_df = self._recent.received_by(batch_id)
        return (
            snapshot_df
            if delta_df is None
            else _upsert_by_service(snapshot_df, delta_df)
        )


def _distinct_services(df: DataFrame) -> DataFrame:
    return df.select(*_SERVICE_KEY).distinct()


def _upsert_by_service(
    existing_df: DataFrame | None, updates_df: DataFrame
) -> DataFrame:
    if existing_df is None:
        return updates_df
    return updates_df.union(
        anti_join(
            existing_df.select(*updates_df.columns),
            _distinct_services(updates_df),
            _SERVICE_KEY,
        )
    )


def union_with_state(batch_df: DataFrame, state_df: DataFrame | None) -> DataFrame:
    """Union a micro-batch with the previous state, flagging the micro-batch's rows with `is_new`."""
    new_df = batch_df.withColumn("is_new", lit(True))
    return (
        new_df
        if state_df is None
        else new_df.unionByName(state_df.withColumn("is_new", lit(False)))
    )
