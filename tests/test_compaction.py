"""Compaction rewrites streamed bronze rows into a few sorted files so that rolling features need no shuffle."""

from dataclasses import replace
from pathlib import Path

import pytest
from forewarn.plans import silver
from forewarn.queries.live import compact_streamed_bronze
from forewarn.settings import FeatureSettings, Settings, StorageSettings
from forewarn.sources import inputs
from tests.compare import assert_same_rows
from tests.rows import reading


@pytest.fixture
def lake(lake):
    settings = Settings(
        storage=StorageSettings(compacted_files=3),
        features=FeatureSettings(windows=(4,)),
    )
    return replace(lake, settings=settings)


def _files(table):
    return set(Path(table.path).rglob("*.parquet"))


def _fleet(minutes, services="abcdefg"):
    return [
        reading(minute, service, cpu_pct=minute * 7 % 100)
        for minute in minutes
        for service in services
    ]


def _count_shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_compaction_sorts_files_and_buckets_services_consistently_across_dates(
    spark, awkward_dir
):
    actual_df = compact_streamed_bronze(spark, awkward_dir)
    assert_same_rows(
        actual_df.drop("file_no", "file_row"),
        inputs.read_valid_telemetry(spark, awkward_dir).drop("received_at"),
    )
    compacted_pdf = (
        actual_df.toPandas()
        .sort_values("file_row")
        .assign(day=lambda pdf: pdf.ts.dt.date)
    )
    for _, file_pdf in compacted_pdf.groupby(["day", "file_no"]):
        assert list(file_pdf.file_row) == list(range(len(file_pdf)))
        assert file_pdf.equals(file_pdf.sort_values(["service_id", "ts", "record_id"]))
    for _, file_numbers in compacted_pdf.groupby("day").file_no:
        assert (
            set(file_numbers) == set(range(1, file_numbers.max() + 1))
            and file_numbers.max() <= 8
        )
    bucket_assignments = compacted_pdf[
        ["day", "service_id", "file_no"]
    ].drop_duplicates()
    assert not bucket_assignments.duplicated(["day", "service_id"]).any()
    service_pairs = bucket_assignments.merge(bucket_assignments, on="day").eval(
        "together = file_no_x == file_no_y"
    )
    assert (
        service_pairs.groupby(["service_id_x", "service_id_y"]).together.nunique().max()
        == 1
    )
