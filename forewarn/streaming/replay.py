"""Replay historical data through a streaming job, to backfill its tables or to backtest it."""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, lit, timestamp_micros, unix_micros

from forewarn.functions.clock import floor_div
from forewarn.scratch import new_scratch_path
from forewarn.session import session_options
from forewarn.sources.lake import Lake
from forewarn.streaming.feed import Feed
from forewarn.streaming.job import QUERY_START_LOCK, StreamingJob

# Every state partition is committed in every micro-batch and holds its share of that batch until then.
# These are the minimum total rows that justify a partition, and the maximum rows per partition per micro-batch.
_MIN_PARTITION_ROWS = 40_000
_MAX_PARTITION_ROWS = 500_000

# Each task reports one metric per state partition to the driver, so the overhead is quadratic in the partition count.
# Above this limit, a replay that already uses multiple deliveries adds deliveries instead of partitions.
_MAX_PARTITIONS_PER_CORE = 4

# Timestamp of the end-of-stream heartbeat, in microseconds (about 70,000 years from now).
_END_OF_TIME = 1 << 61


def estimate_state_partitions(row_count: int, deliveries: int, cores: int) -> int:
    """Estimate the state partition count, exceeding one per core only when those partitions would be too large.

    Each partition adds a task to every stage of every micro-batch, and each task reports the whole plan's metrics to
    the driver.
    """
    min_partitions = math.ceil(row_count / (deliveries * _MAX_PARTITION_ROWS))
    return max(min(row_count // _MIN_PARTITION_ROWS + 2, cores), min_partitions)


@dataclass(frozen=True, eq=False)
class Replay:
    """Historical tables with one feed each. Build the job from `lake` and `feeds`, then pass it to `run`."""

    lake: Lake
    tables: tuple[DataFrame, ...]
    feeds: tuple[Feed, ...]

    @classmethod
    def of(cls, lake: Lake, *tables: DataFrame) -> Self:
        """Create a replay with an empty feed for each table."""
        spark = lake.spark
        batch_bytes = lake.settings.stream.batch_bytes
        feeds = tuple(
            Feed(
                spark, new_scratch_path(spark, "feed"), dict(table.dtypes), batch_bytes
            )
            for table in tables
        )
        return cls(lake, tables, feeds)

    def run(
        self, job: StreamingJob, min_deliveries: int = 3, min_batches: int = 1
    ) -> None:
        """Deliver the rows unchanged in arrival order, in equal time ranges whose number depends on the row count.

        The job uses its production settings and resumes from its checkpoint for each delivery, as a scheduled run
        would. The last delivery includes an end-of-stream heartbeat, which flushes any buffered results.

        Set `min_batches` if the feeds' byte limit splits the data into at least that many micro-batches, since the
        state holds only one at a time.
        """
        spark = self.lake.spark
        arrival_micros = unix_micros("received_at")
        arrivals_df = reduce(
            DataFrame.union, [table.select("received_at") for table in self.tables]
        )
        row_count, min_arrival, max_arrival = (
            value or 0
            for value in arrivals_df.agg(
                count("*"), F.min(arrival_micros), F.max(arrival_micros)
            ).first()
        )
        with QUERY_START_LOCK:
            max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_batches = max(min_deliveries, min_batches)
        cores = spark.sparkContext.defaultParallelism
        if min_deliveries > 1:
            max_partitions = min(max_partitions, _MAX_PARTITIONS_PER_CORE * cores)
        num_partitions = min(
            max_partitions, estimate_state_partitions(row_count, num_batches, cores)
        )
        required_batches = math.ceil(row_count / (num_partitions * _MAX_PARTITION_ROWS))
        deliveries = (
            required_batches if required_batches > num_batches else min_deliveries
        )

        delivery_col = least(
            floor_div(
                arrival_micros - min_arrival,
                (max_arrival - min_arrival) // deliveries + 1,
            ),
            lit(deliveries - 1),
        )
        heartbeat_df = spark.range(1, numPartitions=1).select(
            timestamp_micros(lit(_END_OF_TIME)).alias("received_at")
        )
        staging_dirs = [new_scratch_path(spark, "deliveries") for _ in self.tables]
        for table, feed, staging_dir in zip(
            self.tables, self.feeds, staging_dirs, strict=True
        ):
            with_heartbeat_df = table.unionByName(
                heartbeat_df, allowMissingColumns=True
            )
            feed.writer(
                with_heartbeat_df.withColumn("delivery", delivery_col), "delivery"
            ).parquet(staging_dir)

        for delivery in range(deliveries):
            for feed, staging_dir in zip(self.feeds, staging_dirs, strict=True):
                feed.admit(f"{staging_dir}/delivery={delivery}")
            options = {
                "spark.sql.shuffle.partitions": str(num_partitions),
                "spark.sql.streaming.noDataMicroBatches.enabled": str(
                    delivery == deliveries - 1
                ),
            }
            with QUERY_START_LOCK, session_options(spark, options):
                query = job.start(availableNow=True)
            query.awaitTermination()
