"""Streaming drift monitoring for prediction scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from forewarn.functions.checks import is_scored
from forewarn.functions.clock import MICROS_PER_HOUR, truncate_timestamp
from forewarn.functions.numeric import double_array, classify_severity
from forewarn.functions.stability import (
    bin_counts,
    bin_index,
    bin_shares,
    stability_index,
)
from forewarn.operators import drift
from forewarn.operators.splits import filter_splits
from forewarn.scratch import checkpoint_df
from forewarn.sources import files
from forewarn.sources.tables import Table
from forewarn.streaming.job import StreamingJob

HOURLY_DRIFT_SCHEMA = {
    "hour_ts": "timestamp",
    "cur_count": "bigint",
    "psi": "double",
    "level": "string",
}


class DriftMonitor(StreamingJob):
    """Computes the hourly PSI of test scores against a fixed validation baseline. Late scores update their hour."""

    name = "drift_monitor"
    output_mode = "update"

    @property
    def hours(self) -> Table:
        return Table(
            self.lake.spark, self.path("hours"), HOURLY_DRIFT_SCHEMA, "hour_ts"
        )

    def is_frozen(self) -> bool:
        """Return whether the validation baseline has been written."""
        return files.exists(self.lake.spark, self.path("frozen_bins/_complete"))

    def freeze(self, gold_df: DataFrame) -> None:
        """Write the bin edges and proportions of the validation scores. Call once, before the job first starts."""
        values_df = drift.metric_values(
            filter_splits(gold_df, "val"), ["score"], "split"
        )
        edges_df = checkpoint_df(drift.exact_edges(values_df))
        baseline_df = drift.binned(values_df, edges_df).agg(
            count("value").alias("ref_count"), bin_shares(bin_counts()).alias("shares")
        )
        baseline_df = baseline_df.withColumn("edges", edges_df.select("edges").scalar())
        baseline_df.write.parquet(self.path("frozen_bins"), mode="overwrite")
        files.write_marker(self.lake.spark, self.path("frozen_bins/_complete"))

    def stream(self) -> DataFrame:
        baseline = self.lake.spark.read.parquet(self.path("frozen_bins")).first()
        thresholds = self.lake.settings.drift
        hourly_df = (
            filter_splits(self.feed.rows(), "test")
            .filter(is_scored())
            .withColumn("edges", double_array(baseline.edges or []))
            .withColumn("bin", bin_index("score"))
            .groupBy(truncate_timestamp("ts", MICROS_PER_HOUR).alias("hour_ts"))
            .agg(count("*").alias("cur_count"), bin_counts().alias("bins"))
        )
        shares = double_array(baseline.shares), bin_shares(col("bins"))
        psi_df = hourly_df.withColumn(
            "psi", stability_index(*shares, lit(baseline.ref_count), col("cur_count"))
        )
        return psi_df.withColumn(
            "level",
            classify_severity(col("psi"), thresholds.psi_warn, thresholds.psi_alert),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.replace(batch_df, ["hour_ts"])
