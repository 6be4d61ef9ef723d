"""Streaming file source over a directory to which a collector writes Parquet files in arrival order."""

import re
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when, window

from forewarn.functions.clock import MICROS_PER_MINUTE
from forewarn.schemas import Schema, conform_to_schema, to_ddl
from forewarn.settings import StreamSettings
from forewarn.sources import files
from forewarn.sources.tables import parquet_writer

# Keeps the watermark strictly behind every on-time row.
_WATERMARK_MARGIN_MIN = 1

# Assumed upper bound on the size of a row in Parquet, used to size output files.
_MAX_ROW_BYTES = 128


def _parse_part_file_name(file_name: str) -> list[int]:
    return list(map(int, re.match(r"part-(\d+)-.*c(\d+)\.", file_name).groups()))


def _watermark_delay(settings: StreamSettings) -> str:
    return f"{settings.lateness_min + _WATERMARK_MARGIN_MIN} minutes"


def _is_on_time(settings: StreamSettings) -> Column:
    delay = unix_micros("received_at") - unix_micros("ts")
    return (delay <= settings.lateness_min * MICROS_PER_MINUTE) & col(
        "service_id"
    ).isNotNull()


@dataclass(frozen=True)
class Feed:
    """A Parquet streaming source with an explicit schema whose first column is the row ID.

    A row with a null ID is a heartbeat. It contains only `received_at` and signals that no more rows will arrive before
    that time. Without heartbeats, results for the last minutes before an idle period would wait for more data.

    Each micro-batch reads the oldest unprocessed files, up to `batch_bytes` but always at least one file.
    """

    spark: SparkSession
    path: str
    schema: Schema
    batch_bytes: int = StreamSettings.batch_bytes

    def deliver(self, df: DataFrame, heartbeat_ts: Column | None = None) -> None:
        """Append rows to the feed as a collector would, followed by a heartbeat at `heartbeat_ts` if given."""
        with files.staging_folder(self.spark, f"{self.path}/_incoming") as staging_dir:
            self.writer(conform_to_schema(df, self.schema)).parquet(staging_dir)
            self.admit(staging_dir)
        if heartbeat_ts is not None:
            self.deliver(
                self.spark.range(1, numPartitions=1).select(
                    heartbeat_ts.alias("received_at")
                )
            )

    def writer(self, df: DataFrame, *partition_cols: str) -> DataFrameWriter:
        """Return a writer whose files are well below the micro-batch size limit and numbered in arrival order."""
        sorted_df = df.repartitionByRange("received_at").sortWithinPartitions(
            *partition_cols, "received_at"
        )
        max_file_rows = max(1, self.batch_bytes // _MAX_ROW_BYTES)
        return (
            parquet_writer(sorted_df, *partition_cols)
            .mode("append")
            .option("maxRecordsPerFile", max_file_rows)
        )

    def admit(self, staging_dir: str) -> None:
        """Move `writer` output into the feed. Spark orders files by modification time, so each gets a later one."""
        files.make_dir(self.spark, self.path)
        part_files = (
            name
            for name in files.list_dir(self.spark, staging_dir)
            if name.startswith("part-")
        )
        mtime_ms = 0
        for name in sorted(part_files, key=_parse_part_file_name):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            files.set_modification_time(self.spark, f"{staging_dir}/{name}", mtime_ms)
            files.move(
                self.spark, f"{staging_dir}/{name}", f"{self.path}/{mtime_ms}-{name}"
            )

    def rows(self) -> DataFrame:
        """Return a stream of all non-heartbeat rows, including late ones."""
        return self._read().filter(~self._is_heartbeat())

    def punctual_rows(self, settings: StreamSettings) -> DataFrame:
        """Return a stream of on-time rows with a non-null `service_id`, without a watermark."""
        return self.rows().filter(_is_on_time(settings))

    def on_time(
        self, settings: StreamSettings, condition: Column | bool = True
    ) -> DataFrame:
        """Return the on-time rows matching `condition`, with a watermark on `ts` that is driven by arrival time.

        Lateness is determined by each row's own `received_at`, and the watermark lags enough never to drop an on-time
        row. A future-dated row waits until the watermark reaches it and does not block other rows.
        """
        source_df = self._read()
        id_column = next(iter(self.schema))
        is_included = ~self._is_heartbeat() & _is_on_time(settings) & condition
        # Spark pushes filters that don't reference `ts` below the watermark, including null checks inferred for join
        # keys. Excluded rows therefore become heartbeats with a non-null service and are dropped by a filter on `ts`.
        heartbeat_cols = {
            id_column: lit(None).cast("long"),
            "ts": col("received_at"),
            "service_id": lit(""),
        }
        events_df = source_df.withColumns(
            {
                name: when(is_included, col(name)).otherwise(heartbeat_cols[name])
                for name in heartbeat_cols
            }
        )
        # Spark uses the minimum of the two watermarks, which is always that of the heartbeat stream.
        heartbeats_df = source_df.withColumns(heartbeat_cols).withWatermark(
            "ts", _watermark_delay(settings)
        )
        watermarked_df = heartbeats_df.union(events_df.withWatermark("ts", "0 minutes"))
        return watermarked_df.filter(when(~self._is_heartbeat(), col("ts")).isNotNull())

    def with_arrival_watermark(
        self, on_time_df: DataFrame, settings: StreamSettings
    ) -> DataFrame:
        """Add a `received_at` watermark to a subset of on-time rows. Every row in the feed advances it.

        No on-time row that arrives later can have a `ts` before this watermark.
        """
        with_heartbeats_df = on_time_df.unionByName(
            self._read().select("received_at"), allowMissingColumns=True
        )
        watermarked_df = with_heartbeats_df.withWatermark(
            "received_at", _watermark_delay(settings)
        )
        return watermarked_df.filter(
            when(col("service_id").isNotNull(), col("received_at")).isNotNull()
        )

    def _read(self) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(self.schema)).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        return reader.parquet(self.path)

    def _is_heartbeat(self) -> Column:
        return col(next(iter(self.schema))).isNull()


def buffer_complete_minutes(on_time_df: DataFrame) -> DataFrame:
    """Buffer rows until their one-minute window closes, and drop exact duplicates.

    Each micro-batch then contains only complete minutes, all later than those of the previous batch, regardless of
    arrival order. State is keyed by the full row, which avoids skew even if one service sends most of the data.
    """
    # An aggregation allows only one event-time column (the window), so group by a copy of `ts` with no watermark.
    plain_ts = timestamp_micros(unix_micros("ts")).alias("ts")
    other_cols = [name for name in on_time_df.columns if name != "ts"]
    return (
        on_time_df.groupBy(window("ts", "1 minute"), plain_ts, *other_cols)
        .count()
        .select(*on_time_df.columns)
    )
