"""Export a layer for single-machine tools, which expect `date=YYYY-MM-DD/service_id=NAME/*.parquet`.

These tools read one file at a time, so each file must also contain the service as a column, but Spark's writer omits
partition columns. Instead, Spark groups the rows by output file and each task writes its files directly.
"""

from collections.abc import Sequence
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    format_string,
    left,
    length,
    lit,
    pmod,
    replace,
    url_encode,
    when,
    xxhash64,
)

from forewarn.functions.clock import utc_date
from forewarn.operators.joins import lookup_join
from forewarn.scratch import checkpoint_df, new_scratch_path
from forewarn.sources import files
from forewarn.sources.changes import SLICE_KEYS
from forewarn.sources.footers import resolve_arrow_path
from forewarn.sources.tables import NULL_FOLDER, written

FILE_ROWS = 250_000

# File systems limit names to 255 bytes, and percent-encoding expands one character to as many as 12 bytes.
_NAME_BYTES = 240
_SHORTENED_CHARACTERS = _NAME_BYTES // 12


def export_by_service(
    df: DataFrame,
    folder: str,
    columns: Sequence[str],
    id_column: str,
    file_rows: int = FILE_ROWS,
) -> DataFrame:
    """Export `columns` to a new directory, sorted by time and with `ts` renamed to `timestamp`, then write `_SUCCESS`.

    Returns one row per file: `utc_date`, `service_id`, `file` (relative to `folder`) and `row_count`. A slice with more
    than `file_rows` rows is hash-partitioned by `id_column` into several files, so no task holds much more than that.
    File names and contents are deterministic, so task retries are idempotent.

    Service names are percent-encoded in paths and truncated if too long; the files contain the full names. Rows with a
    null timestamp or service go to Spark's default null partition. The file system must be accessible to PyArrow.
    """
    spark = df.sparkSession
    if files.list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty; export to a new folder")
    with_stem = df.withColumn("utc_date", utc_date()).withColumn("_stem", _file_stem())
    part_counts = with_stem.groupBy("_stem").agg(
        ceil(count("*") / file_rows).alias("_parts")
    )
    with_part_count = lookup_join(
        with_stem,
        checkpoint_df(part_counts.filter("_parts > 1")),
        ["_stem"],
        id_column,
        "left",
    )
    part_index = pmod(xxhash64(id_column), coalesce("_parts", lit(1)))
    required_columns = dict.fromkeys([*columns, *SLICE_KEYS, "ts", id_column])
    with_file_path = with_part_count.select(
        *required_columns,
        format_string("%s-%d.parquet", "_stem", part_index).alias("file"),
    )

    root = files.qualify_path(spark, folder).replace("%", "%25")

    def write_group(group: pa.Table) -> pa.Table:
        return _write_file(group, root, list(columns), ["ts", id_column])

    manifest_schema = "utc_date date, service_id string, file string, row_count bigint"
    manifest_df = written(
        with_file_path.groupBy("file").applyInArrow(write_group, manifest_schema),
        new_scratch_path(spark, "export"),
    )
    files.make_dir(spark, folder)
    files.write_marker(spark, f"{folder}/_SUCCESS")
    return manifest_df


def _file_stem() -> Column:
    """Build the file path prefix. The hash avoids collisions from truncated names or case-insensitive file systems."""
    full_name = _escape_path_segment(col("service_id"))
    truncated_name = _escape_path_segment(
        left("service_id", lit(_SHORTENED_CHARACTERS))
    )
    service = when(length(full_name) <= _NAME_BYTES, full_name).otherwise(
        truncated_name
    )
    partition_values = (
        coalesce(value, lit(NULL_FOLDER))
        for value in (col("utc_date").cast("string"), service)
    )
    return format_string(
        "date=%s/service_id=%s/part-%016x", *partition_values, xxhash64("service_id")
    )


def _escape_path_segment(name: Column) -> Column:
    """Percent-encode a path segment. `url_encode` alone turns spaces into `+` and leaves the glob wildcard `*` as is."""
    return replace(
        replace(url_encode(name), lit("+"), lit("%20")), lit("*"), lit("%2A")
    )


def _write_file(
    table: pa.Table, root: str, columns: list[str], sort_columns: list[str]
) -> pa.Table:
    """Write to a hidden temporary file and rename it, so that executor loss never exposes a partial file to readers."""
    output = table.sort_by([(name, "ascending") for name in sort_columns]).select(
        columns
    )
    utc_fields = [
        f.with_type(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(f.type) else f
        for f in output.schema
    ]
    output = output.cast(pa.schema(utc_fields)).rename_columns(
        ["timestamp" if n == "ts" else n for n in columns]
    )

    fs, base_path = resolve_arrow_path(root)
    path = f"{base_path}/{table['file'][0]}"
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid4().hex}"
    fs.create_dir(parent)
    pq.write_table(output, temp_path, filesystem=fs)
    fs.move(temp_path, path)
    return (
        table.select([*SLICE_KEYS, "file"])
        .slice(0, 1)
        .append_column("row_count", pa.array([len(table)], pa.int64()))
    )
