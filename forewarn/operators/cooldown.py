"""Alert cooldown: a hit fires unless it falls within the cooldown of the last *fired* hit in its series.

Whether a hit fires depends on whether earlier hits fired, which a window function cannot express. Spark shuffles and
sorts the hits once, regardless of the number of policies, and each task scans its sorted batches sequentially.

Long series are split into segments, each of which needs the time of the last alert before it. The segments first
compute, in parallel, their final alert for every possible initial state. Chaining these few outcomes gives each
segment's actual initial state, which is injected as a seed row that fires first and is dropped from the output.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from forewarn.functions.clock import MICROS_PER_MINUTE
from forewarn.operators.segments import SEGMENT_COL, Segments, with_group_starts

_NO_PRIOR_ALERT = -(2**62)
_NOT_A_SEED = -1


class AlertPolicy(NamedTuple):
    """Scores at or above `threshold` are hits. An alert suppresses hits in its series for `cooldown_min` minutes."""

    threshold: float
    cooldown_min: int

    @property
    def cooldown(self) -> int:
        return self.cooldown_min * MICROS_PER_MINUTE


def apply_cooldown(
    predictions: DataFrame,
    series: Sequence[str],
    policies: Sequence[AlertPolicy],
    keep_suppressed: bool = False,
) -> DataFrame:
    """Return the rows that fire under each policy, with the policy's index in `policy_no`.

    Each series is ordered by `ts` and `prediction_id`; a hit exactly one cooldown after an alert fires. With
    `keep_suppressed`, suppressed hits are also returned, with `fired` false and the suppressing alert's time in
    `alert_ts`.
    """
    hits = predictions.filter(
        (col("score") >= min(policy.threshold for policy in policies)) & ~isnan("score")
    )
    hits = hits.withColumn("_micros", unix_micros("ts"))
    segments = Segments.plan(hits, series, ["_micros", "prediction_id"])
    segmented = segments.assign(hits).withColumn("_seed_of", lit(_NOT_A_SEED))
    if segments.cut_count:
        segmented = segmented.unionByName(
            _compute_segment_seeds(segmented, segments, policies),
            allowMissingColumns=True,
        )

    passthrough_cols = predictions.columns
    schema = _build_output_schema(
        segmented, passthrough_cols, "policy_no int, fired boolean, alert_ts bigint"
    )
    process_partition = partial(
        _apply_cooldown_to_partition,
        keys=segments.keys,
        kept=passthrough_cols,
        policies=policies,
        keep_suppressed=keep_suppressed,
    )
    return (
        segments.in_order(segmented)
        .mapInArrow(process_partition, schema)
        .withColumn("alert_ts", timestamp_micros("alert_ts"))
    )


def _build_output_schema(
    df: DataFrame, kept: Sequence[str], extra_fields_ddl: str
) -> StructType:
    return StructType(
        [*(df.schema[name] for name in kept), *StructType.fromDDL(extra_fields_ddl)]
    )


def _apply_cooldown_to_partition(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    kept: list[str],
    policies: Sequence[AlertPolicy],
    keep_suppressed: bool,
) -> Iterator[pa.RecordBatch]:
    """Apply each policy to a sorted partition. The only state kept across batches is each policy's last alert time."""
    last_alerts = [_NO_PRIOR_ALERT] * len(policies)
    for batch, is_group_start in with_group_starts(batches, keys):
        micros, scores, seed_policy_nos = (
            batch[c].to_numpy(zero_copy_only=False)
            for c in ("_micros", "score", "_seed_of")
        )
        group_ids = np.cumsum(is_group_start)
        for policy_no, policy in enumerate(policies):
            hit_indices = np.flatnonzero(
                (scores >= policy.threshold) | (seed_policy_nos == policy_no)
            )
            hit_times = np.append(last_alerts[policy_no], micros[hit_indices])
            hit_group_ids = np.append(0, group_ids[hit_indices])
            fired = _select_fired_hits(hit_times, hit_group_ids, policy.cooldown)
            alert_times = hit_times[fired][np.cumsum(fired) - 1]
            last_alerts[policy_no] = (
                alert_times[-1]
                if hit_group_ids[-1] == group_ids[-1]
                else _NO_PRIOR_ALERT
            )

            output_mask = (seed_policy_nos[hit_indices] == _NOT_A_SEED) & (
                fired[1:] | keep_suppressed
            )
            if output_mask.any():
                extra_columns = [
                    np.full(output_mask.sum(), policy_no, np.int32),
                    fired[1:][output_mask],
                    alert_times[1:][output_mask],
                ]
                columns = [
                    *batch.select(kept).take(hit_indices[output_mask]).columns,
                    *extra_columns,
                ]
                yield pa.record_batch(
                    columns, names=[*kept, "policy_no", "fired", "alert_ts"]
                )


def _select_fired_hits(
    hit_times: np.ndarray, group_ids: np.ndarray, cooldown: int
) -> np.ndarray:
    """Return a boolean mask of the hits that fire.

    Gaps are capped at one cooldown and groups are placed one cooldown apart, so that all groups can be searched on
    a single monotonic time axis.
    """
    if cooldown <= 0:
        return np.ones(len(hit_times), dtype=bool)
    gaps = np.where(
        np.diff(group_ids) != 0, cooldown, np.minimum(np.diff(hit_times), cooldown)
    )
    offsets = np.append(
        0,
        np.cumsum(
            gaps, dtype=object if cooldown * len(hit_times) >= 2**62 else np.int64
        ),
    )
    next_alert_idx = np.searchsorted(offsets, offsets + cooldown).tolist()
    fired = np.zeros(len(hit_times), dtype=bool)
    idx = 0
    while idx < len(next_alert_idx):
        fired[idx] = True
        idx = next_alert_idx[idx]
    return fired


def _compute_segment_seeds(
    segmented: DataFrame, segments: Segments, policies: Sequence[AlertPolicy]
) -> DataFrame:
    """For each policy and each segment of a split series, compute the time of the last alert before the segment."""
    keys, series = segments.keys, segments.series
    hits = segmented.filter(segments.is_cut).select(*keys, "_micros", "score")

    def compute_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _compute_segment_outcomes(batches, keys, policies).to_batches()

    schema = _build_output_schema(
        hits, keys, "_seed_of int, prior_by bigint, last_alert bigint"
    )
    outcomes = hits.groupBy(*keys).applyInArrow(compute_outcomes, schema)
    sorted_outcomes = outcomes.repartition(*series, "_seed_of").sortWithinPartitions(
        *series, "_seed_of", SEGMENT_COL, "prior_by"
    )
    return sorted_outcomes.mapInArrow(
        partial(_chain_segment_outcomes, series=series),
        _build_output_schema(hits, keys, "_seed_of int, _micros bigint"),
    )


def _compute_segment_outcomes(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    policies: Sequence[AlertPolicy],
) -> pa.Table:
    """Build a lookup table from the last alert before a segment to the last alert within it, per policy.

    The segment ends with `last_alert` if the prior alert was at or before `prior_by`; the first matching row applies.
    The first alert can be no later than the first hit at least one cooldown into the segment, so only hits up to that
    one are considered, and adjacent hits with the same outcome share a row. For each batch, only the maximum score
    per timestamp is kept in memory.
    """
    max_score_tables = []
    for batch in batches:
        key_row = batch.select(keys).take([0])
        max_score_tables.append(
            pa.table(batch)
            .group_by("_micros", use_threads=False)
            .aggregate([("score", "max")])
        )
    micros, scores = (
        pa.concat_tables(max_score_tables)[name].to_numpy()
        for name in ("_micros", "score_max")
    )
    policy_nos = []
    prior_cutoffs = []
    last_alerts = []
    for policy_no, policy in enumerate(policies):
        hit_times = np.unique(micros[scores >= policy.threshold])
        next_alert_idx = np.searchsorted(hit_times, hit_times + max(policy.cooldown, 1))
        last_alert_idx = np.where(
            next_alert_idx < len(hit_times), next_alert_idx, np.arange(len(hit_times))
        )
        while not np.array_equal(last_alert_idx, last_alert_idx[last_alert_idx]):
            last_alert_idx = last_alert_idx[last_alert_idx]
        last_alert_times = hit_times[
            last_alert_idx[: next_alert_idx[0] + 1 if len(hit_times) else 0]
        ]
        distinct_mask = np.diff(last_alert_times, append=_NO_PRIOR_ALERT) != 0
        policy_nos.append(np.full(distinct_mask.sum(), policy_no, np.int32))
        prior_cutoffs.append(
            hit_times[: len(last_alert_times)][distinct_mask] - policy.cooldown
        )
        last_alerts.append(last_alert_times[distinct_mask])
    extra_columns = [
        np.concatenate(arrays) for arrays in (policy_nos, prior_cutoffs, last_alerts)
    ]
    key_batch = key_row.take(np.zeros(len(extra_columns[0]), dtype=int))
    return pa.table(
        [*key_batch.columns, *extra_columns],
        names=[*keys, "_seed_of", "prior_by", "last_alert"],
    )


def _chain_segment_outcomes(
    batches: Iterable[pa.RecordBatch], series: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Chain the sorted outcomes of each series and policy into seed rows, using one binary search per segment."""
    last_alert = _NO_PRIOR_ALERT
    current_segment = None
    for batch, is_group_start in with_group_starts(batches, [*series, "_seed_of"]):
        segment_ids, prior_cutoffs, last_alerts = (
            batch[name].to_numpy() for name in (SEGMENT_COL, "prior_by", "last_alert")
        )
        segment_starts = np.flatnonzero(
            is_group_start | (np.diff(segment_ids, prepend=-1) != 0)
        )
        seed_indices, seed_times = [], []
        for start, end in pairwise([*segment_starts, batch.num_rows]):
            if is_group_start[start]:
                last_alert = _NO_PRIOR_ALERT
            elif segment_ids[start] != current_segment:
                seed_indices.append(start)
                seed_times.append(last_alert)
            current_segment = segment_ids[start]
            match_idx = start + np.searchsorted(prior_cutoffs[start:end], last_alert)
            if match_idx < end:
                last_alert = last_alerts[match_idx]
        if seed_indices:
            key_batch = batch.select([*series, SEGMENT_COL, "_seed_of"]).take(
                seed_indices
            )
            yield key_batch.append_column("_micros", pa.array(seed_times, pa.int64()))
