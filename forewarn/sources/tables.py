"""Date-partitioned Parquet tables, updated with Spark's dynamic partition overwrite."""

from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from forewarn.functions.clock import utc_date
from forewarn.operators.joins import semi_join, anti_join
from forewarn.schemas import METRICS, Schema, conform_to_schema, to_ddl
from forewarn.scratch import checkpoint_df
from forewarn.session import estimate_size_bytes, session_options, limit_split_size
from forewarn.sources import files
from forewarn.sources.changes import SLICE_KEYS, SliceChangeLog, ChangeSet
from forewarn.sources.mixed_files import MixedSchemaFiles

# Temporary flag column that distinguishes incoming rows from retained existing rows during an update.
IS_NEW = "_is_new"

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

# A task buffers one row group per open partition writer. Above this limit, Spark sorts the remaining rows instead.
_OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "48"}
_OPEN_ROW_GROUP_BYTES = 4 << 20

# Up to this total size, rewritten partitions are shuffled with the incoming rows, producing one file per partition.
_MERGED_BYTES = 4 << 20

# Skip the shuffle if the write would average at most _FEW_FILES per partition or at least _MIN_FILE_ROWS per file.
_FEW_FILES = 3
_MIN_FILE_ROWS = 50_000

Transform = Callable[[DataFrame], DataFrame]


def parquet_writer(rows: DataFrame, *partitions: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in `rows`.

    Derived floating-point values rarely repeat, so attempting dictionary encoding would only double the write time.
    Snappy relies on repeats and can't compress them either, whereas Zstandard also applies entropy coding. Raw metrics
    tend to have few digits, so dictionary encoding is enabled when all floating-point columns are raw metrics. Parquet
    falls back to plain encoding where a dictionary is ineffective.
    """
    float_columns = {
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    }
    encodings = {
        f"parquet.enable.dictionary#{name}": float_columns.issubset(METRICS)
        for name in float_columns
    }
    options = {"partitionOverwriteMode": "dynamic", "compression": "zstd", **encodings}
    return rows.write.mode("overwrite").options(**options).partitionBy(*partitions)


def service_bucket(count: int) -> Column:
    """Hash `service_id` into one of `count` buckets."""
    return pmod(xxhash64("service_id"), lit(count))


def written(rows: DataFrame, new_folder: str) -> DataFrame:
    """Materialize a wide DataFrame as Parquet in a new directory. Unlike a checkpoint, this allows column pruning."""
    with limit_split_size(rows.sparkSession):
        parquet_writer(rows).mode("append").parquet(new_folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(new_folder)


def _can_skip_shuffle(source_df: DataFrame, folder: Column) -> bool:
    if estimate_size_bytes(source_df) <= _MERGED_BYTES:
        return False
    assignments_df = source_df.select(
        folder.alias("folder"), spark_partition_id().alias("task")
    )
    counts_df = assignments_df.groupBy("folder", "task").count()
    with limit_split_size(source_df.sparkSession):
        num_files, num_partitions, num_rows = counts_df.agg(
            F.count("*"), count_distinct("folder"), F.sum("count")
        ).first()
    return (
        num_files <= _FEW_FILES * num_partitions
        or num_files * _MIN_FILE_ROWS <= num_rows
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table partitioned by UTC date, with rows sorted by service and time within each file.

    Partitioning by service would create millions of small files, and row group statistics prune by service just as
    well. An update rewrites every affected partition, so for a large fleet, `service_buckets` subpartitions each date
    by a hash of the service ID. If `part_of` is set, the table is written through that parent table.

    A `wide` table is written without a shuffle, so each input task should cover only a few dates. With `presorted`,
    the input must already be sorted by service and time in a small number of tasks, and the sort is skipped too.
    """

    spark: SparkSession
    path: str
    schema: Schema
    time_column: str = "ts"
    required: Sequence[str] = ()
    changed: SliceChangeLog | None = None
    service_buckets: int = 1
    part_of: "Table | None" = None
    wide: bool = False
    presorted: bool = False

    partition = "utc_date"
    partition_type = "date"

    def partition_value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return utc_date(self.time_column)

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return files.exists(self.spark, self.path)

    def folders(self) -> list[str]:
        """List the existing partition dates as strings."""
        roots = (f"{self.path}/{root}" for root in self._roots())
        return sorted(
            {
                value
                for root in roots
                for value in files.list_partition_values(
                    self.spark, root, self.partition
                )
            }
        )

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given dates. Raise if it does not exist or a file lacks a required column."""
        if not self.exists():
            raise FileNotFoundError(
                f"no table at {self.path}; run the stage that writes it first"
            )
        partitions = [""] if dates is None else self._stored_partitions(dates)
        if self.required and partitions:
            MixedSchemaFiles(
                self.spark, [f"{self.path}/{name}" for name in partitions], self.schema
            ).require(self.required)
        return self._scan(partitions)

    def read_so_far(self) -> DataFrame:
        """Read the table's schema columns, or return an empty DataFrame if the table does not exist yet."""
        return conform_to_schema(
            self.read() if self.exists() else self.spark.range(0), self.schema
        )

    def read_slices(self, slices_df: DataFrame) -> DataFrame:
        """Read the rows whose slice keys appear in `slices_df`, scanning only the matching partitions."""
        return semi_join(self._scan(self._touched_by(slices_df)), slices_df, SLICE_KEYS)

    def recovered(self) -> Self:
        """Republish any staged update whose publication was interrupted, then return the table."""
        if self.part_of:
            self.part_of.recovered()
        for name in files.list_dir(self.spark, f"{self.path}/_staged"):
            staging_path = f"{self.path}/_staged/{name}"
            markers = files.list_dir(self.spark, staging_path)
            if "_complete" in markers and "_published" not in markers:
                self._publish(replace(self, path=staging_path))
        return self

    def changes(
        self, stage: str, version: str = "1", writes_here: bool = False
    ) -> AbstractContextManager[ChangeSet]:
        """Return the changes that a stage has not yet processed; see `SliceChangeLog.pending`."""
        return self.recovered().changed.pending(stage, version, writes_here)

    def fed_by(self, source_df: DataFrame) -> Self:
        """Return the table configured to skip the write shuffle if each task of `source_df` covers few partitions.

        This is typical of rows read from another table and of input in arrival order, and is checked by scanning the
        timestamp and service columns. Small inputs, and inputs that would produce many small files, are still shuffled.
        """
        partition_key = struct(self.partition_value(), *self._buckets.values())
        return (
            replace(self, wide=True)
            if _can_skip_shuffle(source_df, partition_key)
            else self
        )

    def replace(
        self,
        rows: DataFrame,
        keys: Sequence[str] = SLICE_KEYS,
        scope: DataFrame | None = None,
        last_step: Transform | None = None,
    ) -> None:
        """Upsert `rows`, replacing existing rows that have the same keys in the same partition.

        Keys are SQL expressions. If given, `scope` must contain every key in `rows`; rows matching any additional keys
        are deleted, which allows a slice to be emptied. It also avoids evaluating an expensive `rows` plan just to get
        its keys. `last_step` runs in the write tasks after the shuffle and has access to the `IS_NEW` column.
        """
        rows = self._shaped(rows)
        scope = (
            rows
            if scope is None
            else conform_to_schema(self._partitioned(scope), self._columns)
        )
        if not self.recovered().folders():
            self._note(scope)
            self._store(rows, [], last_step=last_step)
            return
        join_key = struct(*map(expr, sorted({self.partition, *keys})))
        partitioning_columns = [
            name for name in (self.partition, "service_id") if name in self._columns
        ]
        keys_df = checkpoint_df(
            scope.select(*partitioning_columns, join_key.alias("_key")).distinct()
        )
        self._note(keys_df)
        stale_partitions = self._touched_by(keys_df)
        retained_df = anti_join(
            self._scan(stale_partitions).withColumn("_key", join_key), keys_df, ["_key"]
        ).drop("_key")
        self._store(rows, stale_partitions, retained_df, last_step)

    def discard(self, deletes_df: DataFrame, keys: Sequence[str]) -> None:
        """Delete the rows that match `deletes_df` on `keys` by rewriting their partitions."""
        self.replace(deletes_df.limit(0), keys, scope=deletes_df)

    def merge(self, rows: DataFrame, merge_fn: Transform) -> None:
        """Union `rows` with the existing rows of the same slices, apply `merge_fn`, and replace those slices."""
        rows = self._shaped(rows)
        self.recovered()
        slices_df = rows.select(*SLICE_KEYS).distinct()
        self.replace(
            merge_fn(
                self.read_slices(slices_df).unionByName(rows)
                if self.folders()
                else rows
            ),
            scope=slices_df,
        )

    def overwrite(
        self,
        rows: DataFrame,
        dates: Collection[str] | None = None,
        scope: DataFrame | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given dates, with `rows`. See `replace` for `scope`."""
        stale_partitions = self.recovered()._stored_partitions(dates)
        if self.changed:
            incoming_df = self._partitioned(rows if scope is None else scope)
            self._note(
                incoming_df.select(*SLICE_KEYS).union(
                    self._scan(stale_partitions).select(*SLICE_KEYS)
                )
            )
        self._store(self._shaped(rows), stale_partitions)

    @property
    def _columns(self) -> Schema:
        return {**self.schema, self.partition: self.partition_type}

    @property
    def _buckets(self) -> dict[str, Column]:
        """The bucket subpartition column, if any. Its name encodes the number of buckets."""
        if self.service_buckets == 1:
            return {}
        return {
            f"bucket_of_{self.service_buckets}": service_bucket(self.service_buckets)
        }

    @property
    def _levels(self) -> list[str]:
        return [self.partition, *self._buckets]

    @property
    def _file_order(self) -> list[str]:
        return [
            name for name in ("service_id", self.time_column) if name in self.schema
        ]

    def _roots(self) -> list[str]:
        """Return the parent directories of the date partitions, relative to the table path."""
        return [""]

    def _note(self, changed: DataFrame) -> None:
        """Log a change before applying it. The initial write needs no entry, as a stage's first run is a full scan."""
        if self.changed and (self.folders() or self.changed.is_followed()):
            self.changed.record(changed)

    def _store(
        self,
        rows: DataFrame,
        stale_partitions: Sequence[str],
        kept: DataFrame | None = None,
        last_step: Transform | None = None,
    ) -> None:
        """Write the incoming and retained rows, replacing `stale_partitions`.

        Spark deletes a partition before moving its replacement into place, so a failure in between would permanently
        lose the retained rows. Unless all partitions are new, the output is therefore first written to a staging
        table, from which the overwrite can be retried.
        """
        distributed_df = self._dealt(rows, stale_partitions, kept)
        output_df = (last_step(distributed_df) if last_step else distributed_df).drop(
            IS_NEW
        )
        if not stale_partitions:
            self._overwrite_partitions(output_df)
            return
        with files.staging_folder(self.spark, f"{self.path}/_staged") as staging_path:
            staging_table = replace(self, path=staging_path)
            staging_table._overwrite_partitions(output_df)
            for empty_partition in set(stale_partitions) - set(
                staging_table._stored_partitions()
            ):
                files.write_marker(
                    self.spark, f"{staging_path}/{empty_partition}/_empty"
                )
            files.write_marker(self.spark, f"{staging_path}/_complete")
            self._publish(staging_table)

    def _dealt(
        self, rows: DataFrame, stale_partitions: Sequence[str], kept: DataFrame | None
    ) -> DataFrame:
        """Union the incoming and retained rows and distribute them across write tasks.

        Rebalancing produces one file for a low-volume date and splits a high-volume date across as many tasks as
        needed. Retained rows are already grouped by partition, so they skip the shuffle unless they are small.
        """

        def rebalance(df: DataFrame) -> DataFrame:
            return df if self.wide else df.hint("rebalance", *self._levels)

        incoming_df = rows.withColumns({IS_NEW: lit(True), **self._buckets})
        if kept is None:
            return rebalance(incoming_df)
        kept = kept.withColumns({IS_NEW: lit(False), **self._buckets})
        if self.presorted:
            kept = kept.sortWithinPartitions(*self._file_order)
        if (
            not stale_partitions
            or estimate_size_bytes(self._scan(stale_partitions)) <= _MERGED_BYTES
        ):
            return rebalance(incoming_df.unionByName(kept))
        return rebalance(incoming_df).unionByName(kept)

    def _publish(self, staging_table: Self) -> None:
        replace(self, presorted=False)._overwrite_partitions(
            staging_table._scan([""]).withColumns(self._buckets)
        )
        # Dynamic overwrite skips partitions with no incoming rows, so truncate those explicitly.
        for name in staging_table._stored_partitions():
            if files.exists(self.spark, f"{staging_table.path}/{name}/_empty"):
                self._scan([]).drop(*self._levels).write.parquet(
                    f"{self.path}/{name}", mode="overwrite"
                )
        files.write_marker(self.spark, f"{staging_table.path}/_published")

    def _overwrite_partitions(self, rows: DataFrame) -> None:
        if not self.presorted:
            sorted_df = rows.sortWithinPartitions(*self._levels, *self._file_order)
            with limit_split_size(self.spark):
                parquet_writer(sorted_df, *self._levels).parquet(self.path)
            return
        with limit_split_size(self.spark), session_options(
            rows.sparkSession, _OPEN_FILES
        ):
            parquet_writer(rows, *self._levels).option(
                "parquet.block.size", _OPEN_ROW_GROUP_BYTES
            ).parquet(self.path)

    def _scan(self, names: Sequence[str]) -> DataFrame:
        """Read the given partition directories, specified relative to the table path."""
        if not names:
            return conform_to_schema(self.spark.range(0), self._columns)
        reader = self.spark.read.schema(to_ddl(self._columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/{name}" for name in names)).drop(
            *self._buckets
        )

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self.partition in rows.columns
            else rows.withColumn(self.partition, self.partition_value())
        )

    def _shaped(self, rows: DataFrame) -> DataFrame:
        return self._partitioned(conform_to_schema(rows, self.schema))

    def _stored_partitions(self, dates: Collection[str] | None = None) -> list[str]:
        """List existing partition paths relative to the table path, optionally only for the given dates."""
        date_dirs = [
            f"{root}{self.partition}={value}"
            for root in self._roots()
            for value in files.list_partition_values(
                self.spark, f"{self.path}/{root}", self.partition
            )
            if dates is None or value in dates
        ]
        entries = (
            files.list_dir(self.spark, f"{self.path}/{date_dirs[0]}")
            if date_dirs
            else []
        )
        if entries and {
            name.partition("=")[0] for name in entries if "=" in name
        } != set(self._buckets):
            raise ValueError(
                f"{self.path} was not written with service_buckets = {self.service_buckets}"
            )
        if not self._buckets:
            return date_dirs
        return [
            f"{date}/{bucket}"
            for date in date_dirs
            for bucket in files.list_dir(self.spark, f"{self.path}/{date}")
        ]

    def _touched_by(self, rows: DataFrame) -> list[str]:
        """List the existing partitions that `rows` map to. The collect is bounded by the date and bucket counts."""
        if not self.folders():
            return []
        partition_columns = [self.partition, *self._buckets]
        partitions_df = (
            rows.withColumns(self._buckets).select(*partition_columns).distinct()
        )
        affected = partitions_df.selectExpr(
            *(
                f"coalesce(string({column}), '{NULL_FOLDER}')"
                for column in partition_columns
            )
        ).collect()
        suffixes = [
            "/".join(map("=".join, zip(partition_columns, values, strict=True)))
            for values in affected
        ]
        candidates = {root + suffix for root in self._roots() for suffix in suffixes}
        return [
            name
            for name in self._stored_partitions({values[0] for values in affected})
            if name in candidates
        ]


class RoutedTable(Table):
    """A set of tables stored as `destination=NAME` partitions, so that a single write can populate them all."""

    @property
    def _levels(self) -> list[str]:
        return ["destination", *super()._levels]

    def _roots(self) -> list[str]:
        return [
            f"destination={name}/"
            for name in files.list_partition_values(
                self.spark, self.path, "destination"
            )
        ]

    def part(self, destination: str, schema: Schema) -> Table:
        """Return one destination as a separate table that exposes only that destination's rows."""
        path = f"{self.path}/destination={destination}"
        return Table(
            self.spark,
            path,
            schema,
            changed=self.changed,
            service_buckets=self.service_buckets,
            part_of=self,
        )


class ServiceTable(Table):
    """A table with one row per service, sharded by service ID so that a timestamp change never moves a row."""

    partition = "shard"
    partition_type = "int"
    shards = 8

    def partition_value(self) -> Column:
        return pmod(xxhash64("service_id"), lit(self.shards)).cast("int")


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table partitioned by UTC date and micro-batch. A replayed batch overwrites its own partitions.

    See `Table` for `wide`.
    """

    spark: SparkSession
    path: str
    schema: Schema
    time_column: str = "ts"
    changed: SliceChangeLog | None = None
    wide: bool = False

    def exists(self) -> bool:
        """Return whether anything has been appended."""
        return files.exists(self.spark, self.path)

    def fed_by(self, source_df: DataFrame) -> Self:
        """Return the table configured to skip the write shuffle where possible; see `Table.fed_by`."""
        return (
            replace(self, wide=True)
            if _can_skip_shuffle(source_df, utc_date(self.time_column))
            else self
        )

    def append(self, rows: DataFrame, batch_no: int) -> None:
        """Append the rows of one micro-batch."""
        partition_columns = {
            "utc_date": utc_date(self.time_column),
            "micro_batch": lit(batch_no),
        }
        batch_df = conform_to_schema(rows, self.schema).withColumns(partition_columns)
        parquet_writer(
            batch_df if self.wide else batch_df.hint("rebalance", "utc_date"),
            *partition_columns,
        ).parquet(self.path)
        if self.changed:
            self.changed.record(batch_df)

    def read(self) -> DataFrame:
        """Read all rows appended so far, including the `utc_date` column."""
        columns = {**self.schema, "utc_date": "date"}
        if not self.exists():
            return conform_to_schema(self.spark.range(0), columns)
        return (
            self.spark.read.schema(to_ddl({**columns, "micro_batch": "bigint"}))
            .parquet(self.path)
            .select(*columns)
        )

    def read_slices(self, slices_df: DataFrame) -> DataFrame:
        """Read the rows whose slice keys appear in `slices_df`, scanning only the matching dates."""
        (dates,) = slices_df.agg(collect_set("utc_date")).first()
        return semi_join(
            self.read().filter(col("utc_date").isin(dates)), slices_df, SLICE_KEYS
        )

    def changes(
        self, stage: str, version: str = "1"
    ) -> AbstractContextManager[ChangeSet]:
        """Return the changes that a stage has not yet processed; see `SliceChangeLog.pending`."""
        return self.changed.pending(stage, version)
