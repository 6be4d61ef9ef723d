"""A table bucketed by service, so that per-service operations avoid a shuffle."""

from collections.abc import Collection
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod

from forewarn.functions.clock import utc_date
from forewarn.schemas import Schema, conform_to_schema, to_ddl
from forewarn.sources import files


@dataclass(frozen=True)
class BucketedTable:
    """Parquet partitioned by UTC date, with at most one file per date and bucket, sorted by service, time and record.

    A service maps to the same bucket on every date. Spark only reads bucketing metadata from a catalog, so the
    directory is registered as an external table in the session catalog. The files are the only persistent state: any
    session can register them again, and other readers see plain Parquet.
    """

    spark: SparkSession
    path: str
    schema: Schema
    buckets: int

    def read(self) -> DataFrame:
        """Read the table, including the `utc_date` partition column."""
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(
                f"no table at {self.path}; run the stage that writes it first"
            )
        return self.spark.table(self._entered())

    def overwrite_dates(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in `df`, repartitioning to write one file per date and bucket."""
        dated_df = conform_to_schema(df, self.schema).withColumn("utc_date", utc_date())
        repartitioned_df = dated_df.repartition(
            "utc_date", pmod(F.hash("service_id"), lit(self.buckets))
        )
        repartitioned_df.write.insertInto(self._entered(), overwrite=True)

    def mirror(self, df: DataFrame, dates: Collection[str] | None = None) -> None:
        """Overwrite the whole table, or the given dates, with `df`. Dates with no new rows are truncated."""
        existing_dates = set(
            files.list_partition_values(self.spark, self.path, "utc_date")
        )
        stale_dates = existing_dates if dates is None else existing_dates & set(dates)
        self.overwrite_dates(df)
        if not stale_dates:
            return
        (written_dates,) = df.agg(collect_set(utc_date().cast("string"))).first()
        for day in stale_dates - set(written_dates):
            truncate_sql = f"insert overwrite {self._entered()} partition (utc_date = '{day}') select * from {{nothing}}"
            self.spark.sql(
                truncate_sql,
                nothing=conform_to_schema(self.spark.range(0), self.schema),
            )

    def _entered(self) -> str:
        """Register the table in the catalog if needed, recover its partitions, and return the table name."""
        location = files.qualify_path(self.spark, self.path)
        table_name = (
            f"forewarn_{sha256(location.encode()).hexdigest()[:24]}_{self.buckets}"
        )
        files.make_dir(self.spark, self.path)
        self.spark.sql(
            f"""create table if not exists {table_name} ({to_ddl(self.schema)}, utc_date date) using parquet
            options (partitionOverwriteMode 'dynamic', compression 'zstd') partitioned by (utc_date)
            clustered by (service_id) sorted by (service_id, ts, record_id) into {self.buckets} buckets
            location {location!r}"""
        )
        self.spark.catalog.recoverPartitions(table_name)
        return table_name
