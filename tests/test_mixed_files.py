"""Each input file's schema is validated separately. The test files are synthetic, and some are deliberately invalid."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forewarn import schemas
from forewarn.__main__ import main
from forewarn.sources import inputs, mixed_files
from forewarn.sources.mixed_files import MixedSchemaFiles
from tests.compare import assert_same_rows
from tests.rows import (
    NAN,
    START,
    make_arrow_table,
    ts_at,
    reading,
    make_readings_df,
    values,
)


def _write_export_file(directory, name, rows, without=(), **type_overrides):
    table = make_arrow_table(
        rows, {**schemas.TELEMETRY_SCHEMA, **type_overrides}
    ).drop_columns(list(without))
    (directory / name).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, directory / name)


def test_values_are_cast_to_target_type_or_set_to_null(spark, tmp_path):
    naive_ts = datetime(2026, 3, 2)
    microsecond_ts = ts_at(1 / 60_000_000)
    cases = [
        ("count", pa.array([7, 2**31, -(2**31)]), [7, None, -(2**31)]),
        (
            "count",
            pa.array([7.0, 7.5, NAN, 2.0**31, 2.0**31 - 1]),
            [7, None, None, None, 2**31 - 1],
        ),
        ("count", pa.array([7, 2**64 - 1], pa.uint64()), [7, None]),
        ("count", pa.array([7, 2**32 - 1], pa.uint32()), [7, None]),
        ("count", pa.array([7], pa.int8()), [7]),
        (
            "count",
            pa.array(["7", "7.0", "7.5", "many"]).dictionary_encode(),
            [7, 7, None, None],
        ),
        ("gauge", pa.array([0.5, NAN, 1e300, None]), [0.5, NAN, None, None]),
        ("gauge", pa.array([Decimal("1.25")]), [1.25]),
        ("gauge", pa.nulls(1), [None]),
        ("flag", pa.array([0, 1, 2]), [False, True, None]),
        (
            "ts",
            pa.array(["2026-03-02T05:30:00.000001+05:30", "2026-03-02 00:00", "noon"]),
            [microsecond_ts, START, None],
        ),
        ("ts", pa.array([microsecond_ts], pa.timestamp("ns", "UTC")), [microsecond_ts]),
        ("ts", pa.array([naive_ts], pa.timestamp("ms")), [START]),
        ("ts", pa.array([date(2026, 3, 2)]), [START]),
    ]
    schema = {
        "id": "bigint",
        "count": "int",
        "gauge": "float",
        "flag": "boolean",
        "ts": "timestamp",
    }
    expected_rows = []
    for name, source_values, expected_values in cases:
        ids = range(len(expected_rows), len(expected_rows) + len(source_values))
        unsupported_values = pa.array([1] * len(source_values), pa.time64("ns"))
        pq.write_table(
            pa.table({"extra": unsupported_values, name: source_values, "id": ids}),
            tmp_path / f"{ids[0]}.parquet",
        )
        missing_cols = ",".join(
            column for column in schema if column not in ("id", name)
        )
        expected_rows += [
            {"id": n, name: value, "missing_columns": missing_cols}
            for n, value in zip(ids, expected_values, strict=True)
        ]
    actual_df = MixedSchemaFiles(spark, [str(tmp_path)], schema).rows(
        noted=list(schema)
    )
    assert_same_rows(
        actual_df,
        make_arrow_table(expected_rows, {**schema, "missing_columns": "string"}),
    )


def test_columns_with_incompatible_type_or_case_mismatch_are_treated_as_missing(
    spark, tmp_path
):
    columns = {
        "count": [[1]],
        "ts": [1_700_000_000],
        "env": ["a"],
        "ENV": ["b"],
        "Flag": [True],
    }
    pq.write_table(pa.table(columns), tmp_path / "odd.parquet")
    schema = {"count": "int", "ts": "timestamp", "env": "string", "flag": "boolean"}
    actual_df = MixedSchemaFiles(spark, [str(tmp_path)], schema).rows(
        noted=list(schema)
    )
    assert actual_df.collect() == [(None, None, None, None, "count,ts,env,flag")]


@pytest.mark.parametrize(
    "reachable", [True, False], ids=["footers by PyArrow", "footers through Spark"]
)
def test_strict_reader_reports_file_with_missing_column(
    spark, tmp_path, monkeypatch, reachable
):
    if not reachable:
        read_footer = mixed_files.read_footer
        monkeypatch.setattr(
            mixed_files,
            "read_footer",
            lambda file, tail=None: tail and read_footer(file, tail),
        )
    input_dir = tmp_path / "telemetry.parquet"
    rows = [reading(minute) for minute in range(3)]
    _write_export_file(input_dir, "a.parquet", rows[:1])
    _write_export_file(input_dir, "b 100%.parquet", rows[1:], request_count="bigint")
    assert_same_rows(
        inputs.telemetry(spark, str(tmp_path)),
        make_arrow_table(rows, schemas.TELEMETRY_SCHEMA),
    )
    _write_export_file(input_dir, "c.parquet", rows, without=[schemas.LABEL])
    with pytest.raises(
        schemas.MissingColumnsError,
        match="c.parquet lacks required columns: y_label_15min",
    ):
        inputs.telemetry(spark, str(tmp_path))


def test_corrupt_parquet_file_is_named_in_error(spark, tmp_path):
    _write_export_file(tmp_path, "a.parquet", [reading(0)])
    (tmp_path / "cut.parquet").write_bytes((tmp_path / "a.parquet").read_bytes()[:200])
    with pytest.raises(ValueError, match="cut.parquet"):
        inputs.raw_files(spark, str(tmp_path))


def _collect_statuses(files_df):
    return {
        row.file.rpartition("/")[2]: (row.status, row.row_count)
        for row in files_df.collect()
    }


def test_all_rows_from_file_with_missing_columns_are_quarantined(spark, lake, tmp_path):
    input_dir = tmp_path / "exports"
    valid_row = reading(0, env=None)
    widened_row = reading(1)
    unlabelled_row = reading(2)
    _write_export_file(input_dir, "a.parquet", [valid_row])
    _write_export_file(
        input_dir,
        "deep/b.parquet",
        [widened_row, reading(3, request_count=2**31)],
        request_count="bigint",
        cpu_pct="double",
    )
    _write_export_file(
        input_dir,
        "c.parquet",
        [unlabelled_row, reading(4, cpu_pct=200.0)],
        without=[schemas.LABEL, "env"],
    )
    for _ in range(2):
        main(["--lake", lake.root, "validate", str(input_dir)])
    assert_same_rows(
        lake.bronze.read_so_far(), make_readings_df(spark, [valid_row, widened_row])
    )
    missing_cols_reason = "missing_columns:env,y_label_15min"
    expected_reasons = [
        "counts_mismatch;error_rate_mismatch",
        missing_cols_reason,
        f"{missing_cols_reason};cpu_out_of_range",
    ]
    assert values(lake.quarantine.read(), "reason") == expected_reasons
    assert (missing_cols_reason, 2, 1) in lake.read_report(
        "quality", "reasons"
    ).collect()
    assert lake.read_report("quality", "last_run").collect() == [(5, 2, 3, 2)]
    layouts = {
        row.example_file[-9:]: row[2:]
        for row in lake.read_report("quality", "layouts").collect()
    }
    assert layouts["b.parquet"] == (
        None,
        "request_count from bigint,cpu_pct from double",
    )
    assert layouts["c.parquet"] == ("env,y_label_15min", None)


def test_partition_column_is_read_from_directory_name(spark, tmp_path):
    df = make_readings_df(
        spark, [reading(0, name) for name in ("007", "a b+c", "größe/=%", None)]
    )
    df.write.partitionBy("service_id").parquet(str(tmp_path / "exports"))
    actual_df = inputs.raw_files(spark, str(tmp_path / "exports"))
    assert_same_rows(actual_df, df.select(*actual_df.columns))


def test_stored_layer_schema_is_validated_per_file(spark, lake, tmp_path):
    lake.raw.replace(make_readings_df(spark, [reading(0), reading(2000)]))
    _write_export_file(
        tmp_path / "lake" / "raw",
        "utc_date=2026-03-02/z.parquet",
        [reading(1)],
        without=["mem_pct"],
    )
    with pytest.raises(
        schemas.MissingColumnsError, match="z.parquet lacks required columns: mem_pct"
    ):
        lake.raw.read()
