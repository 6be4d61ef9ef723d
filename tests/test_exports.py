"""Tests for layer exports partitioned by date and service, using synthetic service IDs that are unsafe in paths."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forewarn import schemas
from forewarn.__main__ import main
from forewarn.sources import exports, inputs
from tests.compare import assert_same_rows
from tests.rows import MINUTES_PER_DAY, reading, make_readings_df

EDGE_CASE_SERVICE_IDS = [
    "a",
    "A",
    "a ",
    "a+b*",
    "../up",
    "größe/=%",
    "",
    None,
    "😀" * 300 + "x",
    "😀" * 300 + "y",
]


def _export(df, output_dir, **options):
    return exports.export_by_service(
        df, str(output_dir), list(schemas.TELEMETRY_SCHEMA), "record_id", **options
    ).collect()


def _files(output_dir):
    return {
        str(file.relative_to(output_dir))
        for file in Path(output_dir).glob("date=*/service_id=*/*")
    }


def test_export_round_trips_and_each_file_contains_its_service_id(
    spark, lake, tmp_path
):
    df = make_readings_df(
        spark,
        [
            reading(m, name)
            for m in (1, 0, MINUTES_PER_DAY, None)
            for name in EDGE_CASE_SERVICE_IDS
        ],
    )
    output_dir = tmp_path / "a 5%41"
    lake.raw.replace(df)
    main(["--lake", lake.root, "export", "raw", str(output_dir)])
    actual_df = inputs.service_folders(spark, str(output_dir))
    assert_same_rows(actual_df, df.select(*actual_df.columns))

    manifest = lake.read_report("export", "raw").collect()
    assert {row.file for row in manifest} == _files(output_dir) and len(
        manifest
    ) == 3 * len(EDGE_CASE_SERVICE_IDS)
    assert (output_dir / "date=2026-03-03" / "service_id=a%20").is_dir() and (
        output_dir / "_SUCCESS"
    ).exists()
    for row in manifest:
        table = pq.ParquetFile(output_dir / row.file).read()
        assert table["service_id"].to_pylist() == [row.service_id] * row.row_count
        assert (
            table.equals(table.sort_by("timestamp"))
            and table["timestamp"].type.tz == "UTC"
        )


def test_skewed_service_is_split_across_files_and_retry_is_idempotent(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    df = make_readings_df(spark, [reading(0, "hot") for _ in range(200)] + [reading(0)])
    original_written = exports.written

    def simulate_retry(manifest_df, output_dir):
        manifest_df.collect()
        return original_written(manifest_df, output_dir)

    monkeypatch.setattr(exports, "written", simulate_retry)
    manifest = _export(df, tmp_path, file_rows=40)
    row_counts = [row.row_count for row in manifest if row.service_id == "hot"]
    assert len(row_counts) == 5 and max(row_counts) < 80 and len(_files(tmp_path)) == 6
    actual_df = inputs.service_folders(spark, str(tmp_path))
    assert_same_rows(actual_df, df.select(*actual_df.columns))


def test_empty_input_exports_no_files_and_non_empty_output_dir_is_rejected(
    spark, tmp_path
):
    assert _export(make_readings_df(spark, []), tmp_path) == []
    with pytest.raises(FileExistsError, match="not empty"):
        _export(make_readings_df(spark, [reading(0)]), tmp_path)
