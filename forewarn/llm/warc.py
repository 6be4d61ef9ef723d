"""Write, index and read WARC archives. The index is written with the archives or built from existing ones.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and payload digest. To
read, select index rows with ordinary filters and joins. The rows are sorted by position and nearby records are
coalesced into single byte-range reads, so the rest of the archive is never fetched.

Tasks access the archives through PyArrow file systems: shared POSIX directories, HDFS, S3, GCS and Azure.
"""

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, make_valid_utf8, sha1, struct
from pyspark.sql.pandas.types import from_arrow_schema

from forewarn.llm.frames import stored, text_or_empty
from forewarn.llm.warc_records import (
    GZIP_WBITS,
    RESPONSE,
    REVISIT,
    format_record,
    iter_gzip_members,
    parse_record,
)
from forewarn.operators.joins import broadcast_if_small, salted_join

_MAX_RECORDS_PER_FILE = 50_000
_BYTES_PER_TASK = 16 << 20
_MAX_TASKS = 100_000
_MAX_READ_BYTES = 4 << 20

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
]
INDEX_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC 1.1 record per row (`page_id`, `url`, `html`) under `path` and return the index.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the largest `page_id` is stored as the response and the others as revisits of it. Duplicate rows
    each get a record. A row with a null ID is always a response, and a null URL is read back as null.

    Files are renamed to their final name only when complete, and only indexed files are read, so failed tasks are
    safe to retry. Fails if `path` already contains an index.
    """
    html = text_or_empty("html").cast("binary")
    payloads = pages.select(
        col("page_id").cast("long"),
        "url",
        html.alias("payload"),
        sha1(html).alias("digest"),
    )
    dedup_candidates = payloads.where(F.length("payload") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    revisits = broadcast_if_small(
        _find_revisits(stored(dedup_candidates, "payload-digests"))
    )
    records = payloads.join(revisits, ["page_id", "digest"], "left")
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    base_uri = _qualify_path(pages.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        for first_row in rows:
            yield _write_archive_file(
                chain([first_row], rows), base_uri, warc_date, file_bytes
            )

    return _write_and_reload_index(
        records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)),
        f"{path}/index",
    )


def index_archives(
    spark: SparkSession, path: str, index_path: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Index every record in the `.warc.gz` and `.wet.gz` files under `path`, such as raw crawler output.

    Tasks stream the files one record at a time and never modify them. `page_id` and `refers_to` are null unless the
    record was written by `write_archives`. A corrupt file, a record over `max_record_bytes`, or a file gzipped as a
    whole instead of per record raises an error that names the file. The index is empty if there are no files.
    """
    base_uri = _qualify_path(spark, path)

    def iter_entries(name: str) -> Iterator[dict]:
        file_system, root = _resolve_filesystem(base_uri)
        with file_system.open_input_stream(
            f"{root}/{name}", compression=None, buffer_size=_MAX_READ_BYTES
        ) as archive:
            try:
                for offset, length, record in iter_gzip_members(
                    archive, max_record_bytes
                ):
                    yield parse_record(record) | {
                        "payload": None,
                        "file": name,
                        "offset": offset,
                        "length": length,
                    }
            except (KeyError, ValueError, zlib.error) as error:
                raise ValueError(f"can't index {name}: {error}") from error

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for entries in batched(
                iter_entries(row["path"].removeprefix(base_uri).lstrip("/")),
                _MAX_RECORDS_PER_FILE,
            ):
                yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,wet}.gz", recursiveFileLookup=True
    )
    return _write_and_reload_index(
        files.select("path").mapInArrow(scan_files, from_arrow_schema(INDEX_SCHEMA)),
        index_path,
    )


def read_records(
    selected: DataFrame, path: str, max_gap_bytes: int = 64 << 10
) -> DataFrame:
    """Read one record per selected index row. All values come from the archive rather than the index.

    Records at most `max_gap_bytes` apart are fetched in one read. A revisit has the size and digest of the full
    payload but a null `payload`; use `read_pages` to resolve it. Fails if a payload does not match its digest.
    """
    base_uri = _qualify_path(selected.sparkSession, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(base_uri)
        for entries in coalesce_ranges(_rows(batches), max_gap_bytes):
            start, end = (
                entries[0]["offset"],
                entries[-1]["offset"] + entries[-1]["length"],
            )
            with file_system.open_input_file(f"{root}/{entries[0]['file']}") as archive:
                data = memoryview(archive.read_at(end - start, start))
            members = (
                data[entry["offset"] - start :][: entry["length"]] for entry in entries
            )
            yield pa.RecordBatch.from_pylist(
                [parse_record(zlib.decompress(m, GZIP_WBITS)) for m in members],
                RECORD_SCHEMA,
            )

    ranges = selected.select("file", "offset", "length", "payload_bytes")
    # Index rows are much smaller than the records they point to, so Spark would create too few partitions by default.
    num_partitions = min(
        (ranges.agg(F.sum("length")).first()[0] or 0) // _BYTES_PER_TASK + 1, _MAX_TASKS
    )
    partitioned = ranges.repartition(
        num_partitions, "file", expr(f"offset div {_MAX_READ_BYTES}")
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def read_pages(selected: DataFrame, index: DataFrame, path: str) -> DataFrame:
    """Return `page_id`, `url` and `html` for the selected index rows.

    Each distinct payload is read once, from a response record. Invalid UTF-8 is replaced with U+FFFD. `html` is null
    if the index has no response with the row's digest.
    """
    first_range = F.min(struct("file", "offset", "length", "payload_bytes")).alias(
        "first"
    )
    responses = (
        index.where(col("record_type") == RESPONSE)
        .groupBy("payload_digest")
        .agg(first_range)
    )
    ranges = responses.join(
        selected.select("payload_digest").distinct(), "payload_digest"
    ).select("first.*")
    html = make_valid_utf8(col("payload").cast("string")).alias("html")
    payloads = read_records(ranges, path).select("payload_digest", html)
    pages = selected.select("page_id", "url", "payload_digest")
    return salted_join(
        pages, payloads, ["payload_digest"], struct("page_id", "url"), "left"
    ).drop("payload_digest")


def coalesce_ranges(
    entries: Iterable[dict], max_gap_bytes: int
) -> Iterator[list[dict]]:
    """Coalesce index entries, sorted by file and offset, into size-bounded groups that each take one range read."""
    group, size = [], 0
    for entry in entries:
        gap = (
            entry["offset"] - group[-1]["offset"] - group[-1]["length"] if group else 0
        )
        if group and (
            entry["file"] != group[-1]["file"]
            or gap > max_gap_bytes
            or size > _MAX_READ_BYTES
        ):
            yield group
            group, size, gap = [], 0, 0
        group.append(entry)
        size += max(gap, 0) + max(entry["length"], entry["payload_bytes"] or 0)
    if group:
        yield group


def _write_and_reload_index(index: DataFrame, path: str) -> DataFrame:
    index.write.parquet(path)
    return index.sparkSession.read.schema(index.schema).parquet(path)


def _find_revisits(digests: DataFrame) -> DataFrame:
    id_bounds = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")
    )
    originals = id_bounds.where("least < refers_to").drop("least")
    duplicates = salted_join(digests, originals, ["digest"], "page_id").where(
        "page_id < refers_to"
    )
    return stored(duplicates.distinct(), "revisits")


def _write_archive_file(
    pages: Iterator[dict], base_uri: str, warc_date: str, file_bytes: int
) -> pa.RecordBatch:
    """Write one archive and return its index entries. The file is named by content hash, so retries are idempotent."""
    file_system, root = _resolve_filesystem(base_uri)
    file_system.create_dir(root)
    temp_path = f"{root}/{uuid4().hex}.open"
    content_hash = hashlib.sha1()
    entries = []
    offset = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for page in pages:
            member = zlib.compress(
                format_record(page, warc_date), level=1, wbits=GZIP_WBITS
            )
            archive.write(member)
            content_hash.update(member)
            record_type = RESPONSE if page["refers_to"] is None else REVISIT
            metadata = (
                page["page_id"],
                page["url"],
                record_type,
                page["refers_to"],
                len(page["payload"]),
                page["digest"],
            )
            entries.append((metadata, offset, len(member)))
            offset += len(member)
            if offset >= file_bytes or len(entries) == _MAX_RECORDS_PER_FILE:
                break
    name = f"{content_hash.hexdigest()}.warc.gz"
    file_system.move(temp_path, f"{root}/{name}")
    rows = [
        dict(zip(INDEX_SCHEMA.names, (*metadata, name, *span), strict=True))
        for metadata, *span in entries
    ]
    return pa.RecordBatch.from_pylist(rows, INDEX_SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, using the cluster's default file system as Spark does."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
