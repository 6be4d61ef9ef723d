"""Alert cooldown implemented with keyed streaming state.

State exists only for services with a recent hit (a score at or above the threshold). It holds the cooldown end time
and the pending hits that an out-of-order hit could still precede. A micro-batch processes only the services with a
new hit or an expired timeout, and state is evicted in event time as soon as the cooldown ends.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from forewarn.functions.checks import is_scored
from forewarn.operators.cooldown import AlertPolicy
from forewarn.operators.segments import with_group_starts
from forewarn.schemas import to_ddl
from forewarn.settings import StreamSettings
from forewarn.streaming.feed import Feed

# Column order matters: hits are sorted by the leading columns.
_HIT_SCHEMA = {
    "micros": "bigint",
    "prediction_id": "bigint",
    "score": "double",
    "env": "string",
}
_STATE_DDL = f"silent_until bigint, waiting array<struct<{to_ddl(_HIT_SCHEMA)}>>"
_MIN_TIMESTAMP_MICROS = -(2**62)


def apply_streaming_cooldown(
    score_feed: Feed, policy: AlertPolicy, settings: StreamSettings
) -> DataFrame:
    """Return a stream of on-time scores that fire an alert, as `service_id`, `prediction_id`, `score`, `env` and `ts`.

    With a positive cooldown, only the first hit per service and timestamp can fire. Each task deduplicates hits before
    the shuffle, so a service with thousands of replicas sends only a few rows per minute to the stateful operator.
    """
    hits_df = score_feed.punctual_rows(settings).where(
        is_scored() & (col("score") >= policy.threshold)
    )
    hits_df = hits_df.withColumn("micros", unix_micros("ts")).select(
        "service_id", *_HIT_SCHEMA, "received_at"
    )
    if policy.cooldown > 0:
        hits_df = hits_df.mapInArrow(_deduplicate_by_timestamp, hits_df.schema)
    by_service = score_feed.with_arrival_watermark(hits_df, settings).groupBy(
        "service_id"
    )
    update_fn = partial(_update_cooldown_state, cooldown=policy.cooldown)
    output_ddl = to_ddl({"service_id": "string", **_HIT_SCHEMA})
    alerts_df = by_service.applyInPandasWithState(
        update_fn, output_ddl, _STATE_DDL, "append", GroupStateTimeout.EventTimeTimeout
    )
    return alerts_df.withColumn("ts", timestamp_micros("micros")).drop("micros")


def _deduplicate_by_timestamp(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    dedup_keys = ["service_id", "micros"]
    for batch in batches:
        sorted_batch = batch.sort_by(
            [(name, "ascending") for name in (*dedup_keys, "prediction_id")]
        )
        yield from (
            hits.take(np.flatnonzero(starts))
            for hits, starts in with_group_starts([sorted_batch], dedup_keys)
        )


def _update_cooldown_state(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState, cooldown: int
) -> Iterator[pd.DataFrame]:
    """Buffer a service's new hits, then emit or suppress those that are older than the watermark."""
    cooldown_end, pending_hits = (
        state.get if state.exists else (_MIN_TIMESTAMP_MICROS, [])
    )
    for pdf in arrivals:
        new_hits = zip(*(pdf[name].tolist() for name in _HIT_SCHEMA), strict=True)
        pending_hits = sorted(
            {
                *map(tuple, pending_hits),
                *(hit for hit in new_hits if hit[0] >= cooldown_end),
            },
            key=lambda hit: hit[:2],
        )
        if cooldown > 0:
            pending_hits = [
                next(group)
                for _, group in groupby(pending_hits, key=lambda hit: hit[0])
            ]

    watermark_ms = state.getCurrentWatermarkMs()
    alerts = []
    for hit in pending_hits:
        if cooldown_end <= hit[0] < 1000 * watermark_ms:
            alerts.append((*key, *hit))
            cooldown_end = hit[0] + cooldown
    pending_hits = [
        hit for hit in pending_hits if hit[0] >= max(1000 * watermark_ms, cooldown_end)
    ]

    timeout_micros = pending_hits[0][0] if pending_hits else cooldown_end
    if timeout_micros >= 1000 * watermark_ms:
        state.update((cooldown_end, pending_hits))
        state.setTimeoutTimestamp(timeout_micros // 1000 + 1)
    else:
        state.remove()
    if alerts:
        yield pd.DataFrame(alerts, columns=["service_id", *_HIT_SCHEMA])
