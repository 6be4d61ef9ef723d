"""Settings and data preparation helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forewarn.operators.splits import SplitCalendar
from forewarn.plans import silver
from forewarn.scratch import new_scratch_path
from forewarn.settings import Settings
from forewarn.sources import inputs
from forewarn.sources.lake import Lake
from forewarn.sources.tables import written

SETTINGS = Settings()


def load_telemetry_with_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid readings and add their day index and split."""
    valid_df = inputs.read_valid_telemetry(spark, data_dir)
    return SplitCalendar.of(valid_df).stamp(valid_df)


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and build its silver layer from the valid readings."""
    lake = Lake.scratch(spark)
    silver.build_silver(lake, inputs.read_valid_telemetry(spark, data_dir))
    return lake


def build_temp_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize silver rows from the valid readings to a scratch path, for queries that need no silver table."""
    return written(
        silver.silver_rows(inputs.read_valid_telemetry(spark, data_dir), SETTINGS),
        new_scratch_path(spark, "silver"),
    )


def union_with_destination(bronze_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Union the bronze and quarantine rows, tagging each with its `destination`."""
    return bronze_df.withColumn("destination", lit("bronze")).unionByName(
        quarantine_df.withColumn("destination", lit("quarantine")),
        allowMissingColumns=True,
    )
