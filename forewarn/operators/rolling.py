"""Rolling features per service: mean, standard deviation, 95th percentile, slope and delta.

Spark's sliding window frames re-aggregate the whole frame for every row, and an exact percentile builds a hash map
each time. Spark is therefore used only to shuffle and sort, once for all features, and the sorted rows stream through
NumPy in Arrow batches. A task holds one batch and its lookback rows in memory, never a whole series.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    col,
    collect_set,
    desc,
    explode,
    lit,
)
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from forewarn.features import INCIDENT_METRICS, Feature
from forewarn.functions.clock import MICROS_PER_DAY, time_bucket_index
from forewarn.operators.minutes import (
    BLOCK_KEYS,
    MINUTE_NO,
    group_by_service_minute,
    assign_day_blocks,
    minute_ts,
)
from forewarn.operators.segments import (
    IS_OWNED_COL,
    SEGMENT_COL,
    Segments,
    with_group_starts,
)
from forewarn.schemas import METRICS

# Minimum number of non-missing values a window needs for each statistic. With fewer, the feature is 0.
# A window narrower than the minimum only needs to be full.
MIN_PERIODS = {"mean": 3, "std": 3, "p95": 5, "slope": 5, "delta": 2, "count": 0}

# Rows per chunk, sized so that their windows fit in the CPU cache.
_CHUNK_ROWS = 2048

# Target range of rows per write task. The maximum lets a task sort its rows and their features in memory.
_MIN_TASK_ROWS = 30_000
_MAX_TASK_ROWS = 150_000

_DAY_NO = "_day_no"
_SERVICE_DAY = (_DAY_NO, "service_id")


def with_rolling_features(
    readings: DataFrame, features: Sequence[Feature], as_float: bool = False
) -> DataFrame:
    """Add features over row-based trailing windows, regardless of the time range they cover.

    A series is one service's readings ordered by `ts`, `source` (if present) and `record_id`. Null and NaN values
    are treated as missing but still occupy a window position. All arithmetic uses doubles; `as_float` only
    downcasts the results.
    """
    segments = Segments.plan(
        readings,
        ["service_id"],
        _order_columns(readings, "record_id"),
        before=max_lookback(features),
    )
    sorted_df = segments.in_order(segments.assign(readings))
    return _apply_rolling_features(
        sorted_df, segments.keys, readings.columns, features, None, as_float
    )


def with_rolling_features_by_date(
    readings: DataFrame,
    features: Sequence[Feature],
    as_float: bool = False,
    subfolders: Sequence[Column] = (),
) -> DataFrame:
    """Like `with_rolling_features`, but partitioned so that tasks can write directly to UTC date partitions.

    Features make each row many times wider, so rows are repartitioned by date first, and each service-day gets a copy
    of its lookback rows. `subfolders` define subpartitions within a date and may depend only on the service.
    `readings` is scanned several times, so it should be cheap to compute.
    """
    order_cols = _order_columns(readings, "record_id")
    row_count = readings.count()
    dated_df = readings.withColumn(_DAY_NO, time_bucket_index("ts", MICROS_PER_DAY))
    segments = Segments.plan(
        dated_df,
        _SERVICE_DAY,
        order_cols,
        max_lookback(features),
        preferred_max_rows=_MAX_TASK_ROWS // 2,
    )
    metrics_df = dated_df.select(
        *_SERVICE_DAY, *order_cols, *sorted({feature.metric for feature in features})
    )
    lookback_df = segments.assign(
        _daily_lookback_rows(metrics_df, max_lookback(features))
    ).withColumn(IS_OWNED_COL, lit(False))
    combined_df = segments.assign(dated_df).unionByName(
        lookback_df, allowMissingColumns=True
    )

    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        row_count // _MAX_TASK_ROWS + 1, min(row_count // _MIN_TASK_ROWS, parallelism)
    )
    packed_df, unpack_exprs = _pack_metrics(combined_df)
    partitioned_df = packed_df.repartitionByRange(
        num_partitions, _DAY_NO, *subfolders, "service_id", SEGMENT_COL
    )
    sorted_df = (
        partitioned_df.sortWithinPartitions(*segments.keys, *order_cols)
        .withColumns(unpack_exprs)
        .select(*combined_df.columns)
    )
    return _apply_rolling_features(
        sorted_df, segments.keys, readings.columns, features, None, as_float
    )


def _pack_metrics(df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Pack float and int metrics into one array per type, returning the DataFrame and the expressions to unpack them.

    In a shuffle or sort, a four-byte value takes eight bytes as a top-level column but only four in an array.
    """
    unpack_exprs = {}
    for type_name in ("float", "int"):
        if metric_cols := [
            name
            for name, col_type in df.dtypes
            if col_type == type_name and name in METRICS
        ]:
            df = df.withColumn(f"_{type_name}s", array(*metric_cols)).drop(*metric_cols)
            unpack_exprs |= {
                name: col(f"_{type_name}s")[index]
                for index, name in enumerate(metric_cols)
            }
    return df, unpack_exprs


def _daily_lookback_rows(dated_df: DataFrame, lookback: int) -> DataFrame:
    """Return the last `lookback` readings before each service-day, however many days they span.

    Only the last `lookback` readings of any day can qualify, so the number of days bounds a service's window partition.
    """
    forward_window = (
        Window.partitionBy("service_id")
        .orderBy(*_order_columns(dated_df, "record_id"))
        .rowsBetween(0, lookback)
    )
    daily_tail_df = latest_rows_per_group(dated_df, _SERVICE_DAY, lookback).withColumn(
        "_days", collect_set(_DAY_NO).over(forward_window)
    )
    return daily_tail_df.withColumn(
        _DAY_NO, explode(array_except("_days", array(_DAY_NO)))
    ).drop("_days")


def with_rolling_features_in_place(
    readings: DataFrame, features: Sequence[Feature], as_float: bool = False
) -> DataFrame:
    """Like `with_rolling_features`, for readings bucketed by service. Only series split into segments are shuffled.

    The rest are numbered with a window function, so Spark reuses the bucketing, or shuffles if there is none.
    """
    order_cols = _order_columns(readings, "record_id")
    segments = Segments.plan(
        readings, ["service_id"], order_cols, before=max_lookback(features)
    )
    row_number = F.row_number().over(
        Window.partitionBy("service_id").orderBy(*order_cols)
    )
    unsplit_df = readings.filter(~segments.is_cut) if segments.cut_count else readings
    numbered_df = unsplit_df.withColumns(
        {"_place": row_number, IS_OWNED_COL: lit(True)}
    )
    features_df = _apply_rolling_features(
        numbered_df, ["service_id"], readings.columns, features, "_place", as_float
    )
    if not segments.cut_count:
        return features_df
    sorted_df = segments.in_order(segments.assign(readings.filter(segments.is_cut)))
    return features_df.union(
        _apply_rolling_features(
            sorted_df, segments.keys, readings.columns, features, None, as_float
        )
    )


def compute_rolling_batches(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    kept: Sequence[str],
    features: Sequence[Feature],
) -> Iterator[pa.RecordBatch]:
    """Yield the `kept` columns and the features as doubles, for tasks that process their sorted segments further.

    Overlap rows copied from other segments are retained, although their own windows may be incomplete.
    """
    return _compute_partition_features(
        batches, keys, list(kept), features, None, np.float64
    )


def max_lookback(features: Sequence[Feature]) -> int:
    """Return the number of preceding readings needed to compute a reading's features."""
    return max(feature.width for feature in features) - 1


def latest_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], limit: int, id_column: str = "record_id"
) -> DataFrame:
    """Return the latest `limit` rows per group. Spark also applies the limit before the shuffle, which reduces skew."""
    recency_rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(
            *map(desc, _order_columns(df, id_column))
        )
    )
    return df.withColumn("_age", recency_rank).filter(col("_age") <= limit).drop("_age")


def clock_window_features(readings: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Compute latency and error rate features over time-based windows, one row per service and reported minute.

    A minute's value is the mean of its readings, and missing minutes are not imputed, so gaps and duplicates do not
    change a window's duration. `minutes_<W>m` counts the minutes with data in the window.
    """
    stats = ("mean", "std", "p95", "slope")
    features = [
        Feature(metric, stat, window)
        for window in windows
        for stat in stats
        for metric in INCIDENT_METRICS
    ]
    count_features = [
        Feature(INCIDENT_METRICS[0], "count", window) for window in windows
    ]
    per_minute_df = group_by_service_minute(readings).agg(
        *[avg(name).alias(name) for name in INCIDENT_METRICS]
    )
    blocks_df = assign_day_blocks(per_minute_df, before=max(windows) - 1)
    sorted_df = blocks_df.repartition(*BLOCK_KEYS).sortWithinPartitions(
        *BLOCK_KEYS, MINUTE_NO
    )
    return _apply_rolling_features(
        sorted_df,
        BLOCK_KEYS,
        ["service_id", MINUTE_NO],
        count_features + features,
        MINUTE_NO,
        False,
    ).select(
        "service_id",
        minute_ts(),
        *[
            col(feature.name).cast("int").alias(f"minutes_{feature.window}m")
            for feature in count_features
        ],
        *[feature.name for feature in features],
    )


def _order_columns(df: DataFrame, id_column: str) -> list[str]:
    return [name for name in ("ts", "source", id_column) if name in df.columns]


def _apply_rolling_features(
    sorted_df: DataFrame,
    keys: Sequence[str],
    kept: Sequence[str],
    features: Sequence[Feature],
    clock: str | None,
    as_float: bool,
) -> DataFrame:
    spark_type, numpy_type = (
        (FloatType(), np.float32) if as_float else (DoubleType(), np.float64)
    )
    fields = [sorted_df.schema[name] for name in kept] + [
        StructField(f.name, spark_type) for f in features
    ]
    compute_features = partial(
        _compute_partition_features,
        keys=keys,
        kept=[*kept, IS_OWNED_COL],
        features=features,
        clock=clock,
        dtype=numpy_type,
    )
    return sorted_df.mapInArrow(
        lambda batches: (
            _drop_overlap_rows(batch) for batch in compute_features(batches)
        ),
        StructType(fields),
    )


def _drop_overlap_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.drop_columns(IS_OWNED_COL).filter(batch[IS_OWNED_COL])


def _compute_partition_features(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    kept: list[str],
    features: Sequence[Feature],
    clock: str | None,
    dtype: type,
) -> Iterator[pa.RecordBatch]:
    """Compute sliding-window features for a sorted partition, positioning rows by the `clock` column or by row number.

    Each new series is offset by the maximum window width, so no window spans two series.
    """
    max_width = max(feature.width for feature in features)
    positions, last_index = np.zeros(max_width), 0
    buffers = {feature.metric: np.full(max_width, np.nan) for feature in features}
    for batch, is_group_start in with_group_starts(batches, keys):
        indices = (
            batch[clock].to_numpy()
            if clock
            else last_index + np.arange(1, batch.num_rows + 1)
        )
        steps = np.where(
            is_group_start, max_width, np.diff(indices, prepend=last_index)
        )
        positions = np.append(positions[-max_width:], positions[-1] + np.cumsum(steps))
        last_index = indices[-1]
        for metric, previous_values in buffers.items():
            buffers[metric] = np.append(
                previous_values[-max_width:],
                batch[metric].to_numpy(zero_copy_only=False),
            )

        results = np.empty((len(features), batch.num_rows), dtype)
        for start in range(0, batch.num_rows, _CHUNK_ROWS):
            chunk_slice = slice(start + 1, start + max_width + _CHUNK_ROWS)
            chunk = {metric: series[chunk_slice] for metric, series in buffers.items()}
            results[:, start : start + _CHUNK_ROWS] = _compute_window_stats(
                features, positions[chunk_slice], chunk, max_width
            )
        names = kept + [feature.name for feature in features]
        yield pa.record_batch([*batch.select(kept).columns, *results], names=names)


def _compute_window_stats(
    features: Sequence[Feature],
    positions: np.ndarray,
    values: dict[str, np.ndarray],
    max_width: int,
) -> list[np.ndarray]:
    """Compute each feature for all rows except the first `max_width - 1`, which serve only as lookback."""
    results = {}
    for width in {feature.width for feature in features}:
        window_positions = _sliding_window_view(positions[max_width - width :], width)
        offsets = window_positions - window_positions[-1]
        in_window = offsets > -width
        for metric, series in values.items():
            windows = _SlidingWindows(series[max_width - width :], offsets, in_window)
            for feature in features:
                if (feature.metric, feature.width) == (metric, width):
                    results[feature] = windows.statistic(feature.stat)
    return [results[feature] for feature in features]


def _sliding_window_view(series: np.ndarray, width: int) -> np.ndarray:
    """Return a view with one column per window, oldest value first."""
    return sliding_window_view(series, width).T


class _SlidingWindows:
    """Vectorized statistics over fixed-width sliding windows of one metric."""

    def __init__(self, series: np.ndarray, offsets: np.ndarray, inside: np.ndarray):
        self.series = series
        self.offsets = offsets
        self.inside = inside
        self.width = len(inside)

    def statistic(self, name: str) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(
                self.count >= min(MIN_PERIODS[name], self.width),
                getattr(self, name),
                0.0,
            )

    @cached_property
    def present(self) -> np.ndarray:
        return self.inside & _sliding_window_view(~np.isnan(self.series), self.width)

    @cached_property
    def values(self) -> np.ndarray:
        return np.where(
            self.present, _sliding_window_view(self.series, self.width), 0.0
        )

    @cached_property
    def count(self) -> np.ndarray:
        return self.present.sum(axis=0)

    @cached_property
    def mean(self) -> np.ndarray:
        return self.values.sum(axis=0) / self.count

    @property
    def std(self) -> np.ndarray:
        deviations = (self.values - self.mean) * self.present
        return np.sqrt(
            np.einsum("wn,wn->n", deviations, deviations)
            / np.maximum(self.count - 1, 1)
        )

    @property
    def p95(self) -> np.ndarray:
        sorted_values = np.sort(np.where(self.present, self.values, np.inf), axis=0)
        rank, remainder = np.divmod(95 * np.maximum(self.count - 1, 0), 100)
        lower, upper = np.take_along_axis(
            sorted_values, np.stack([rank, rank + (remainder > 0)]), axis=0
        )
        return lower + (upper - lower) * (remainder / 100)

    @property
    def slope(self) -> np.ndarray:
        """Least-squares slope against position. The weights are integers, so a constant window gives exactly 0."""
        offsets = self.offsets * self.present
        weights = (offsets * self.count - offsets.sum(axis=0)) * self.present
        slope = (
            self.count
            * np.einsum("wn,wn->n", weights, self.values)
            / np.einsum("wn,wn->n", weights, weights)
        )
        return np.where(
            (self.count >= 3) & (self.count == self.inside.sum(axis=0)), slope, 0.0
        )

    @property
    def delta(self) -> np.ndarray:
        return self.values[-1] - self.values[0]
