"""Read column types from Parquet footers without decoding any row data."""

import json
import re
from collections import Counter
from collections.abc import Collection
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

from forewarn.functions.conversions import NANOSECONDS

# Placeholder types for an all-null column written without a type, and for a partition column derived from the path.
UNTYPED = "untyped"
PATH_DERIVED = "path"

# Spark type for each Parquet physical type, used when there is no more specific logical type.
_PRIMITIVE_TYPES = {
    "BOOLEAN": "boolean",
    "INT32": "int",
    "INT64": "bigint",
    "INT96": "timestamp",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BYTE_ARRAY": "string",
}


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@"))


def read_footer(uri: str, tail: bytes | None = None) -> pq.FileMetaData | None:
    """Read a Parquet footer, from the trailing bytes in `tail` if given. Return None if inaccessible or invalid."""
    try:
        if tail is not None:
            return pq.read_metadata(pa.BufferReader(tail))
        file_system, path = resolve_arrow_path(uri)
        return pq.read_metadata(path, filesystem=file_system)
    except (OSError, pa.ArrowException):
        return None


def get_stored_types(
    uri: str, footer: pq.FileMetaData, column_names: Collection[str]
) -> dict[str, str]:
    """Return the stored type of each requested column in a file.

    Columns that Spark cannot read as scalar values are omitted: nested columns, columns of unsupported types, and
    columns whose names differ only in case.
    """
    columns = {
        column.path: column
        for column in footer.schema
        if not column.max_repetition_level
    }
    name_counts = Counter(path.lower() for path in columns)
    stored_types = {
        name: _to_spark_type(columns[name]) if name in columns else PATH_DERIVED
        for name in column_names
        if (name_counts[name.lower()] == 1 if name in columns else f"/{name}=" in uri)
    }
    return {name: dtype for name, dtype in stored_types.items() if dtype}


def _to_spark_type(column: pq.ColumnSchema) -> str | None:
    match json.loads(column.logical_type.to_json()):
        case {"Type": "Null"}:
            return UNTYPED
        case {"Type": "Timestamp", "timeUnit": unit}:
            return NANOSECONDS if unit == "nanoseconds" else "timestamp"
        case {"Type": "Date"}:
            return "date"
        case {"Type": "Decimal", "precision": precision, "scale": scale} if (
            precision <= 38
        ):
            return f"decimal({precision},{scale})"
        case {"Type": "Int", "isSigned": False, "bitWidth": 32 | 64 as bits}:
            return "bigint" if bits == 32 else "decimal(20,0)"
        case {"Type": "None" | "Int" | "String" | "Enum"}:
            return _PRIMITIVE_TYPES.get(column.physical_type)
    return None
