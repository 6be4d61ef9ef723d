"""Read Parquet files that may differ in columns, types or column order.

Spark applies one file's schema to all files, so a column missing from another file is silently null and a wider type
fails the read. To avoid this, the executors first read every file's footer. Files are then grouped by schema variant
(or *layout*), and each group is scanned with its own schema and cast to the target schema.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    replace,
    try_url_decode,
    xxhash64,
)

from forewarn.functions.conversions import NANOSECONDS, converted
from forewarn.schemas import (
    MissingColumnsError,
    Schema,
    conform_to_schema,
    to_ddl,
    create_small_df,
)
from forewarn.session import persisted, session_options, list_input_files
from forewarn.sources.footers import (
    PATH_DERIVED,
    UNTYPED,
    read_footer,
    get_stored_types,
)

# Up to this many files are validated on the driver without a Spark job, provided their schemas match.
FEW_FILES = 64

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_FILE = "_metadata.file_path"
_FILE_AGE = "unix_micros(_metadata.file_modification_time)"
_SUMMARY = {
    "example_file": "string",
    "file_count": "bigint",
    "missing_columns": "string",
    "converted": "string",
}
_VERDICT = dict.fromkeys(("types", "status", "missing_columns", "converted"), "string")


class SchemaVariant(NamedTuple):
    """A group of files with the same stored column `types`. `condition` filters to them, or is None for all files."""

    types: Mapping[str, str]
    file_count: int
    example_file: str
    condition: str | None = None


@dataclass(frozen=True)
class MixedSchemaFiles:
    """Recursive reader that conforms all files under `paths` to a target `schema`.

    `stored_as` maps target column names to source column names. A column may also come from a partition directory,
    such as `env=prod`. With `skip_unreadable`, files without a valid Parquet footer are skipped and listed by `audit`.
    """

    spark: SparkSession
    paths: Sequence[str]
    schema: Schema
    stored_as: Mapping[str, str] = field(default_factory=dict)
    skip_unreadable: bool = False

    @cached_property
    def layouts(self) -> list[SchemaVariant]:
        """Schema variants, most common first. Unless skipped, a non-Parquet file raises an error naming the file."""
        schemas = list(self._first_files.values())
        if len(schemas) <= FEW_FILES and all(
            types is not None and types == schemas[0] for types in schemas
        ):
            return [
                SchemaVariant(types, len(schemas), min(self._first_files))
                for types in schemas[:1]
            ]
        return _group_by_schema(self._each_file(), self.skip_unreadable)

    def missing(self, variant: SchemaVariant, required: Iterable[str]) -> list[str]:
        """Return the required columns that are missing from a variant or have an incompatible type."""
        matching = {
            column
            for column, dtype in self.schema.items()
            if variant.types.get(self._name(column)) == dtype
        }
        return [
            column
            for column in required
            if column not in matching and self._value(variant, column) is None
        ]

    def require(self, required: Sequence[str]) -> None:
        """Raise MissingColumnsError, naming an example file and its missing columns, if a required column is absent."""
        for variant in self.layouts:
            if missing := self.missing(variant, required):
                suffix = (
                    f" (as do {variant.file_count - 1} more files)"
                    if variant.file_count > 1
                    else ""
                )
                names = ", ".join(map(self._name, missing))
                raise MissingColumnsError(
                    f"{variant.example_file} lacks required columns: {names}{suffix}"
                )

    def rows(
        self, noted: Sequence[str] = (), stand_ins: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Read all files, filling missing columns with their default from `stand_ins`, or null if there is none.

        If `noted` is non-empty, add `missing_columns`, listing which of them the row's file lacks (null if none).
        """
        schema = {**self.schema, **({"missing_columns": "string"} if noted else {})}
        dfs = [
            conform_to_schema(self._scan(variant, noted, stand_ins or {}), schema)
            for variant in self.layouts
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else conform_to_schema(self.spark.range(0), schema)
        )

    def summary(self, required: Sequence[str]) -> DataFrame:
        """Return one row per variant with an example file, the file count, and the missing and converted columns."""
        rows = [
            (
                variant.example_file,
                variant.file_count,
                *self._departures(variant, required),
            )
            for variant in self.layouts
        ]
        return create_small_df(self.spark, rows, _SUMMARY)

    def audit(self, required: Sequence[str]) -> DataFrame:
        """Return one row per non-empty `file` with its `bytes`, `row_count` and `status`, decoding only footers.

        The status is `conforming`, `converted` (column types differ), `incomplete` (see `missing_columns`) or
        `unreadable` (no row count is available).
        """

        def classify_variant(variant: SchemaVariant) -> tuple:
            missing, mismatched = self._departures(variant, required)
            status = (
                "incomplete" if missing else "converted" if mismatched else "conforming"
            )
            return json.dumps(variant.types), status, missing, mismatched

        # Safe to broadcast: there is one row per variant, and the read plan already holds a scan for each.
        status_df = broadcast(
            create_small_df(
                self.spark, list(map(classify_variant, self.layouts)), _VERDICT
            )
        )
        audit_df = (
            self._each_file()
            .join(status_df, "types", "left")
            .fillna({"status": "unreadable"})
        )
        return audit_df.select(
            "file", "bytes", "row_count", "status", "missing_columns", "converted"
        )

    @cached_property
    def _listing(self) -> DataFrame:
        """The file listing, cached so that `layouts` and `audit` see the same snapshot while new files arrive."""
        with _limit_listing_parallelism(self.spark):
            return self.spark.read.load(
                list(self.paths), "binaryFile", recursiveFileLookup=True
            )

    @cached_property
    def _first_files(self) -> dict[str, Mapping[str, str] | None]:
        """Stored types for a sample of files, read on the driver. The value is None if the footer can't be read."""
        footers = {
            file: read_footer(file)
            for file in list_input_files(self._listing, FEW_FILES + 1)
        }
        return {
            file: footer and get_stored_types(file, footer, self._names)
            for file, footer in footers.items()
        }

    def _each_file(self) -> DataFrame:
        arrow_can_read = any(types is not None for types in self._first_files.values())
        return _read_file_schemas(self._listing, self._names, arrow_can_read)

    def _departures(
        self, variant: SchemaVariant, required: Sequence[str]
    ) -> tuple[str | None, str | None]:
        """Return a variant's missing required columns and its type mismatches as comma-separated strings."""
        stored_types = {
            column: variant.types.get(self._name(column), dtype)
            for column, dtype in self.schema.items()
        }
        mismatched = ",".join(
            f"{name} from {dtype}"
            for name, dtype in stored_types.items()
            if dtype != self.schema[name]
        )
        return ",".join(self.missing(variant, required)) or None, mismatched or None

    @property
    def _names(self) -> list[str]:
        return list(map(self._name, self.schema))

    def _name(self, column: str) -> str:
        return self.stored_as.get(column, column)

    def _value(self, variant: SchemaVariant, column: str) -> Column | None:
        source_name = self._name(column)
        target_type = self.schema[column]
        stored_type = variant.types.get(source_name)
        if stored_type == UNTYPED:
            return lit(None).cast(target_type)
        if stored_type == PATH_DERIVED:
            return converted(
                _partition_value_from_path(source_name), "string", target_type
            )
        return (
            converted(col(source_name), stored_type, target_type)
            if stored_type
            else None
        )

    def _scan(
        self,
        variant: SchemaVariant,
        noted: Sequence[str],
        stand_ins: Mapping[str, Column],
    ) -> DataFrame:
        if NANOSECONDS in variant.types.values():
            # This setting has no per-read equivalent, but it only affects files that would otherwise fail to load.
            self.spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        file_types = {
            name: dtype
            for name, dtype in variant.types.items()
            if dtype not in (UNTYPED, PATH_DERIVED)
        }
        read_schema = {
            name: "bigint" if dtype == NANOSECONDS else dtype
            for name, dtype in file_types.items()
        }
        reader = self.spark.read.schema(to_ddl(read_schema or {"_none": "int"}))
        with _limit_listing_parallelism(self.spark):
            df = reader.parquet(*self.paths, recursiveFileLookup=True)

        column_exprs = (
            {"missing_columns": lit(",".join(self.missing(variant, noted)) or None)}
            if noted
            else {}
        )
        for column in (
            column
            for column, dtype in self.schema.items()
            if file_types.get(column) != dtype
        ):
            expr = self._value(variant, column)
            column_exprs[column] = (
                stand_ins.get(column, lit(None)) if expr is None else expr
            )
        return (df.filter(variant.condition) if variant.condition else df).withColumns(
            column_exprs
        )


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing tasks. Spark runs one per directory, and with few files the task result is mostly overhead."""
    num_tasks = min(
        int(spark.conf.get(_LISTING_TASKS)), spark.sparkContext.defaultParallelism
    )
    return session_options(spark, {_LISTING_TASKS: str(num_tasks)})


def _read_file_schemas(
    listing_df: DataFrame, names: Sequence[str], arrow_can_read: bool
) -> DataFrame:
    """Return each `file` with its modification time (`age`), `bytes`, and the footer's `row_count` and JSON `types`.

    The last two are null for files without a footer. If PyArrow cannot access the file system, Spark reads the files
    and passes it their trailing bytes.
    """

    def parse_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_counts, types = [], []
            for file, tail in zip(
                batch["file"].to_pylist(), batch["tail"].to_pylist(), strict=True
            ):
                footer = read_footer(file, tail)
                row_counts.append(footer and footer.num_rows)
                types.append(
                    footer and json.dumps(get_stored_types(file, footer, names))
                )
            output_batch = batch.drop_columns("tail").append_column(
                "row_count", pa.array(row_counts, pa.int64())
            )
            yield output_batch.append_column("types", pa.array(types, pa.string()))

    # A Parquet file ends with the footer, a 4-byte little-endian footer length, and a 4-byte magic number.
    footer_length = f"bigint(conv(hex(concat({', '.join(f'substring(content, {-n}, 1)' for n in range(5, 9))})), 16, 10))"
    tail = (
        "binary(null)"
        if arrow_can_read
        else f"substring(content, -int(least({footer_length} + 8, length)))"
    )
    files_df = listing_df.selectExpr(
        f"{_FILE} as file", f"{_FILE_AGE} as age", "length as bytes", f"{tail} as tail"
    )
    return files_df.mapInArrow(
        parse_footers,
        "file string, age bigint, bytes bigint, row_count bigint, types string",
    )


def _group_by_schema(files_df: DataFrame, skip_unreadable: bool) -> list[SchemaVariant]:
    """Group files into schema variants, each with a `_metadata` filter that prunes other files before they are opened.

    The most common variant is selected by exclusion, so only the path hashes of the remaining files are collected.
    """
    with persisted(files_df):
        groups = files_df.groupBy("types").agg(
            F.count("*").alias("files"), F.min("file").alias("example"), F.max("age")
        )
        groups = sorted(
            groups.collect(), key=lambda group: (-group.files, group.example)
        )
        for types, count, example, _ in groups:
            if types is None and not skip_unreadable:
                raise ValueError(
                    f"{count} files have no readable Parquet footer, such as {example}"
                )
        groups = [group for group in groups if group.types is not None]
        if not groups:
            return []
        other_groups = files_df.filter(
            ~col("types").eqNullSafe(groups[0].types)
        ).groupBy("types")
        path_hashes = dict(
            other_groups.agg(
                concat_ws(",", collect_list(xxhash64("file").cast("string")))
            ).collect()
        )

    # Files that arrived after the listing have not been validated, so exclude them until the next read.
    default_filter = f"{_FILE_AGE} <= {max(mtime for *_, mtime in groups)}"
    default_filter += (
        f" and xxhash64({_FILE}) not in ({','.join(path_hashes.values())})"
        if path_hashes
        else ""
    )
    filters = {
        types: f"xxhash64({_FILE}) in ({hashes})"
        for types, hashes in path_hashes.items()
    }
    return [
        SchemaVariant(json.loads(types), n, example, filters.get(types, default_filter))
        for types, n, example, _ in groups
    ]


def _partition_value_from_path(name: str) -> Column:
    """Extract the value of a `name=value` path segment, which is escaped twice: as a directory name and as a URI."""
    value = regexp_extract(_FILE, f".*/{name}=([^/]*)/", 1)
    for _ in range(2):
        value = coalesce(try_url_decode(replace(value, lit("+"), lit("%2B"))), value)
    return nullif(value, lit("__HIVE_DEFAULT_PARTITION__"))
