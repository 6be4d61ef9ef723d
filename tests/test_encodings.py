"""Readings use Parquet dictionary encoding wherever it reduces file size."""

from pathlib import Path

import pyarrow.parquet as pq

from forewarn.plans import silver
from tests.rows import reading, make_readings_df


def _dictionary_encoded_columns(table):
    (file,) = Path(table.path).glob("utc_date=*/*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    return {
        chunk.path_in_schema
        for chunk in map(row_group.column, range(row_group.num_columns))
        if chunk.has_dictionary_page
    }


def test_silver_metrics_and_features_are_not_dictionary_encoded(spark, lake):
    silver.build_silver(
        lake,
        make_readings_df(
            spark, [reading(minute, cpu_pct=minute % 7) for minute in range(200)]
        ),
    )
    assert not _dictionary_encoded_columns(lake.silver) & {
        "cpu_pct",
        "cpu_pct_mean_1m",
        "cpu_pct_std_60m",
    }
