"""Each state partition adds a task to every stage of every micro-batch, so a replay uses only as many as it needs."""

from pathlib import Path

import pytest

from forewarn.streaming import replay
from forewarn.streaming.feed import buffer_complete_minutes
from forewarn.streaming.job import StreamingJob
from tests.rows import reading, make_readings_df


@pytest.fixture
def replayed(spark, lake, monkeypatch):
    """Provide a replay runner (one core, ten rows per partition) that returns (state partitions, deliveries)."""
    monkeypatch.setattr(replay, "_MAX_PARTITION_ROWS", 10)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    stream_starts, batch_sizes = [], []

    class CountingJob(StreamingJob):
        name = "counting"

        def stream(self):
            stream_starts.append(1)
            return buffer_complete_minutes(
                self.feed.on_time(lake.settings.stream).select("record_id", "ts")
            )

        def process(self, batch_df, batch_id):
            batch_sizes.append(batch_df.count())

    def run_replay(num_rows, **options):
        history_replay = replay.Replay.of(
            lake,
            make_readings_df(spark, [reading(minute) for minute in range(num_rows)]),
        )
        job = CountingJob(lake, *history_replay.feeds)
        history_replay.run(job, **options)
        assert sum(batch_sizes) == num_rows
        return len(list(Path(job.path("checkpoint")).glob("state/0/[0-9]*"))), len(
            stream_starts
        )

    return run_replay


def test_backlog_state_partitions_are_sized_for_one_micro_batch(replayed):
    assert replayed(60, min_deliveries=1, min_batches=3) == (2, 1)


def test_long_history_adds_deliveries_to_cap_state_partitions(replayed):
    assert replayed(160) == (4, 4)


def test_long_backlog_is_replayed_in_single_delivery(replayed):
    assert replayed(160, min_deliveries=1, min_batches=3) == (6, 1)
