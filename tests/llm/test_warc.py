import gzip
import hashlib
from collections import Counter

import pytest

from forewarn.llm import warc
from forewarn.llm.queries import archived_pages
from forewarn.llm.queries_sql import ARCHIVED_PAGES
from forewarn.schemas import create_small_df
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import prose, with_conflicting_columns

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
LARGE, SMALL = "é" * 500, "é" * 499 + "x"
PAGES = [
    (1, "https://a.example/1", LARGE),
    (7, "https://a.example/7", LARGE),
    (4, None, LARGE),
    (4, None, LARGE),
    (None, "https://a.example/no-id", LARGE),
    (2, "https://b.example/ü x\r\nWARC-Type: revisit", SMALL),
    (3, "", SMALL),
    (5, "https://b.example/5", None),
    (6, "https://b.example/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (8, "https://b.example/8", prose(0, 200_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc files")
    pages = with_conflicting_columns(
        create_small_df(spark, PAGES, PAGE_SCHEMA)
    ).coalesce(2)
    return archive_dir, warc.write_archives(pages, str(archive_dir), file_bytes=1000)


def test_round_trip_preserves_rows_and_stores_large_duplicates_as_revisits(archive):
    archive_dir, index = archive
    expected = Counter()
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        is_revisit = page_id in (1, 4)
        type_and_ref = ("revisit", 7) if is_revisit else ("response", None)
        digest = hashlib.sha1(payload).hexdigest()
        expected[
            page_id,
            url,
            *type_and_ref,
            len(payload),
            digest,
            None if is_revisit else payload,
        ] += 1
    assert Counter(warc.read_records(index, str(archive_dir)).collect()) == expected


def test_files_are_gzipped_warc_and_fully_indexed(archive):
    archive_dir, index = archive
    file_sizes = dict(index.groupBy("file").sum("length").collect())
    assert len(file_sizes) > 2
    assert file_sizes == {
        path.name: path.stat().st_size
        for path in archive_dir.iterdir()
        if path.is_file()
    }
    assert all(
        gzip.decompress((archive_dir / name).read_bytes()).startswith(b"WARC/1.1\r\n")
        for name in file_sizes
    )


def test_rebuilt_index_matches_written_index(spark, archive, tmp_path):
    archive_dir, index = archive
    rebuilt_index = warc.index_archives(
        spark, str(archive_dir), str(tmp_path / "index")
    )
    assert Counter(rebuilt_index.collect()) == Counter(index.collect())


def test_read_pages_resolves_revisit_payloads(archive):
    archive_dir, index = archive
    pages = warc.read_pages(index.filter("page_id in (1, 3)"), index, str(archive_dir))
    assert sorted(pages.collect()) == [
        (1, "https://a.example/1", LARGE),
        (3, "", SMALL),
    ]


def test_coalesces_nearby_ranges_in_same_file():
    byte_ranges = [
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 25, 10),
        ("a", 41, 5),
        ("b", 46, 5 << 20),
        ("b", (5 << 20) + 46, 5),
    ]
    entries = [
        {"file": name, "offset": offset, "length": size, "payload_bytes": 0}
        for name, offset, size in byte_ranges
    ]
    assert list(map(len, warc.coalesce_ranges(entries, max_gap_bytes=5))) == [
        3,
        1,
        1,
        1,
    ]


def test_corrupted_payload_raises_digest_error():
    page = {
        "page_id": 1,
        "url": "u",
        "payload": b"hello",
        "digest": hashlib.sha1(b"hello").hexdigest(),
    }
    record = warc.format_record({**page, "refers_to": None}, "2026-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        # Deliberately corrupt the payload so it no longer matches the digest.
        warc.parse_record(record.replace(b"hello", b"jello"))


def test_deduplicates_payload_shared_by_one_third_of_pages(spark, tmp_path):
    pages = spark.range(3000).selectExpr(
        "id as page_id", "'u' as url", "rpad(if(id % 3 = 0, 0, id), 1000) as html"
    )
    reference_counts = (
        warc.read_records(warc.write_archives(pages, str(tmp_path)), str(tmp_path))
        .groupBy("refers_to")
        .count()
    )
    assert dict(reference_counts.collect()) == {None: 2001, 2997: 999}


def test_empty_input_returns_empty_index(spark, tmp_path):
    index = warc.write_archives(create_small_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert warc.read_records(index, str(tmp_path)).isEmpty()


def test_sample_pages_match_reference_sql(spark, medium_dir):
    assert_same_rows(
        archived_pages(spark, medium_dir), run_sql(ARCHIVED_PAGES, medium_dir)
    )
