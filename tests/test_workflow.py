from dataclasses import replace

import numpy as np
import pytest

from forewarn import schemas
from forewarn.__main__ import main
from forewarn.plans import silver
from forewarn.streaming.feed import Feed
from forewarn.streaming.health import ServiceStatusTracker
from tests.rows import predictions, reading, make_readings_df, values


def test_cli_runs_jobs_with_shared_settings(spark, lake, tmp_path):
    readings_df = make_readings_df(spark, [reading(0), reading(1, cpu_pct=200.0)])
    readings_df.write.parquet(str(tmp_path / "telemetry.parquet"))
    (tmp_path / "settings.toml").write_text(
        f'[folders]\nvalidated = "{tmp_path}/elsewhere"\n'
    )
    common_args = ["--lake", lake.root, "--settings", str(tmp_path / "settings.toml")]
    main([*common_args, "ingest", "telemetry", str(tmp_path)])
    main([*common_args, "stage", "validate"])
    assert values(spark.read.parquet(str(tmp_path / "elsewhere")), "destination") == [
        "bronze",
        "quarantine",
    ]

    feed = Feed(spark, str(tmp_path / "telemetry"), schemas.TELEMETRY_SCHEMA)
    feed.deliver(readings_df)
    main([*common_args, "live", "service_status", str(tmp_path)])
    assert values(ServiceStatusTracker(lake, feed).status.read(), "rows_seen") == [2]
