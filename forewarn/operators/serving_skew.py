"""Training-serving skew caused by late-arriving readings, which are missing from the online features."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from forewarn.features import Feature
from forewarn.functions.clock import minutes_between
from forewarn.operators.rolling import max_lookback, compute_rolling_batches
from forewarn.operators.segments import IS_OWNED_COL, Segments
from forewarn.schemas import to_ddl, create_small_df

_SKEW_STATS_SCHEMA = {
    "feature": "string",
    "compared": "bigint",
    "changed": "bigint",
    "total": "double",
    "greatest": "double",
}


def compute_serving_skew(
    readings_df: DataFrame, features: Sequence[Feature], lateness_min: int
) -> DataFrame:
    """Compare each feature's offline and online values over the on-time readings.

    Reports how many windows contain a late reading, and the mean and maximum absolute difference from excluding them.
    The readings are shuffled once, and each task computes both versions of its segments' features. Boundaries are
    planned on the on-time readings, so the rows replicated across a boundary fill the windows of both versions.
    """
    late_flag = when(minutes_between("ts", "received_at") > lateness_min, 1.0).alias(
        "late"
    )
    flagged_df = readings_df.select(
        "record_id",
        "service_id",
        "ts",
        *sorted({feature.metric for feature in features}),
        late_flag,
    )
    segments = Segments.plan(
        flagged_df.filter("late is null"),
        ["service_id"],
        ["ts", "record_id"],
        before=max_lookback(features),
    )
    compute_stats = partial(
        _gaps,
        keys=segments.keys,
        columns=[*flagged_df.drop(*segments.keys).columns, IS_OWNED_COL],
        features=features,
    )
    batch_stats_df = segments.in_order(segments.assign(flagged_df)).mapInArrow(
        compute_stats, to_ddl(_SKEW_STATS_SCHEMA)
    )
    defaults_df = create_small_df(
        flagged_df.sparkSession,
        [(feature.name, 0, 0, None, None) for feature in features],
        _SKEW_STATS_SCHEMA,
    )
    return (
        batch_stats_df.union(defaults_df)
        .groupBy("feature")
        .agg(
            F.sum("compared").alias("compared_rows"),
            F.sum("changed").alias("changed_windows"),
            try_divide(F.sum("total"), F.sum("compared")).alias("mean_abs_diff"),
            F.max("greatest").alias("max_abs_diff"),
        )
    )


def _gaps(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    columns: Sequence[str],
    features: Sequence[Feature],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch and feature, summarizing the differences between offline and online values."""
    late_counts = {
        feature.width: Feature("late", "count", feature.width) for feature in features
    }
    offline_features = [*features, *late_counts.values()]
    passthrough_cols = [
        *keys,
        *columns,
        *(f"offline_{feature.name}" for feature in offline_features),
    ]
    on_time_batches = (
        batch.rename_columns(passthrough_cols).filter(batch["late"].is_null())
        for batch in compute_rolling_batches(
            batches, keys, [*keys, *columns], offline_features
        )
    )
    for batch in compute_rolling_batches(
        on_time_batches, keys, passthrough_cols, features
    ):
        if len(owned_rows := batch.filter(batch[IS_OWNED_COL])):
            yield pa.RecordBatch.from_pylist(
                [
                    _feature_skew_stats(owned_rows, feature, late_counts[feature.width])
                    for feature in features
                ]
            )


def _feature_skew_stats(
    batch: pa.RecordBatch, feature: Feature, late_count: Feature
) -> dict:
    abs_diff = np.abs(
        batch[f"offline_{feature.name}"].to_numpy() - batch[feature.name].to_numpy()
    )
    changed_windows = np.count_nonzero(batch[f"offline_{late_count.name}"].to_numpy())
    return dict(
        zip(
            _SKEW_STATS_SCHEMA,
            (
                feature.name,
                len(abs_diff),
                changed_windows,
                abs_diff.sum(),
                abs_diff.max(),
            ),
            strict=True,
        )
    )
