"""Skew-tolerant ordered operations on series, where one series may hold a large share of all rows.

A window partitioned by service sends the busiest service through one task. `Segments` instead splits long series
at boundaries taken from a sample, and leaves short ones intact. Windows then run per segment, and calculations that
cross a boundary are handled in one of two ways:

* bounded frames (lags, rolling windows) use replicated rows from across the boundary, see `Segments.assign`;
* unbounded frames (cumulative sums, minima and maxima) use one summary row per segment, see `Segments.running`.

The sample only determines the boundaries. Results are exact and identical for any choice of boundaries.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from forewarn.functions.numeric import count_at_most
from forewarn.session import estimate_size_bytes, persisted

SEGMENT_COL = "_segment"
IS_OWNED_COL = "_own"

# Smaller segments do not justify the overhead of a separate task. The session option overrides this default.
MIN_SEGMENT_ROWS_OPTION = "spark.forewarn.minSegmentRows"
MIN_SEGMENT_ROWS = 65_536
PREFERRED_MAX_SEGMENT_ROWS = 4_000_000

# Limits everything this module collects or broadcasts, regardless of input size.
MAX_BOUNDARIES = 32_768
SAMPLES_PER_SEGMENT = 512

# Approximate number of segments whose sampled keys are sorted by one task.
_SEGMENTS_PER_SORT = 256

# Assumed key size per row. Sampling is skipped if a table's keys are smaller than those of a minimum-size segment.
_KEY_BYTES = 40

ColumnMap = Mapping[str, Column]


def _estimate_row_counts(
    sample_df: DataFrame, fraction: float, series: Sequence[str]
) -> list[int]:
    """Estimate the total row count and the row count of the longest series."""
    lengths_df = sample_df.groupBy(*series).agg(
        (count("*") / fraction).alias("_length")
    )
    return [
        int(value or 0)
        for value in lengths_df.agg(F.sum("_length"), F.max("_length")).first()
    ]


def _target_segment_size(
    spark: SparkSession, total_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return a segment size that gives each shuffle partition several segments."""
    balanced_size = total_rows // (
        4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(min_rows, min(balanced_size, max_rows), total_rows // MAX_BOUNDARIES + 1)


def _with_range_partition(sample_df: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition the sampled keys and add the ID as `_range`, so no task sorts all keys of a very long series."""
    if num_partitions <= 1:
        return sample_df.withColumn("_range", lit(0))
    return sample_df.repartitionByRange(num_partitions, "_key").withColumn(
        "_range", spark_partition_id()
    )


@dataclass(frozen=True, eq=False)
class Segments:
    """Segment boundaries for a table's long series, reusable on any DataFrame with the same series and order columns.

    `cuts` is a sorted array literal of boundaries. Each has the key of the `first` row after it, and the keys
    `shared_from` and `shared_until` that delimit the rows replicated across it.
    """

    series: tuple[str, ...]
    order: tuple[str, ...]
    overlaps: bool = False
    cuts: Column | None = None
    cut_count: int = 0
    cut_series_hashes: tuple[int, ...] = ()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        series: Sequence[str],
        order: Sequence[str],
        before: int = 0,
        after: int = 0,
        preferred_max_rows: int = PREFERRED_MAX_SEGMENT_ROWS,
    ) -> Self:
        """Choose boundaries for window frames of up to `before` preceding rows and `after` following rows.

        This scans the key columns once, so pass a DataFrame that is cheap to compute. If `before` or `after` is
        nonzero, the sort key must be unique within a series.
        """
        unsplit = cls(tuple(series), tuple(order))
        overlap = 2 * (before + after + 1)
        min_rows = max(
            int(
                df.sparkSession.conf.get(MIN_SEGMENT_ROWS_OPTION, str(MIN_SEGMENT_ROWS))
            ),
            overlap,
        )
        if estimate_size_bytes(df.select(*series, *order)) < min_rows * _KEY_BYTES:
            return unsplit
        fraction = min(max(SAMPLES_PER_SEGMENT, overlap) / min_rows, 1.0)
        keys_df = (
            df.select(*series, *order)
            .sample(fraction, seed=0)
            .select(*series, unsplit._key(df).alias("_key"))
        )
        with persisted(keys_df) as sample_df:
            total_rows, max_series_rows = _estimate_row_counts(
                sample_df, fraction, series
            )
            segment_size = _target_segment_size(
                df.sparkSession, total_rows, min_rows, preferred_max_rows
            )
            if max_series_rows < 1.5 * segment_size:
                return unsplit
            stride = max(min(SAMPLES_PER_SEGMENT, segment_size), overlap)
            subsample_df = sample_df.sample(
                min(stride / segment_size / fraction, 1.0), seed=1 << 32
            )
            return unsplit._cut(
                _with_range_partition(
                    subsample_df, total_rows // (segment_size * _SEGMENTS_PER_SORT)
                ),
                stride,
                before,
                after,
            )

    def _cut(self, sample_df: DataFrame, stride: int, before: int, after: int) -> Self:
        """Place a boundary at every `stride`-th sampled key of a series, restarting the count in each `_range`."""
        # The sample is a subset of the data, so at least n rows lie between a boundary and the n-th sample from it.
        key_window = Window.partitionBy(*self.series, "_range").orderBy("_key")
        boundary = struct(
            col("_key").alias("first"),
            lag("_key", before).over(key_window).alias("shared_from"),
            lead("_key", after).over(key_window).alias("shared_until"),
        )
        is_boundary = (row_number().over(key_window) % stride == 0) & lead(
            "_key", stride // 2
        ).over(key_window).isNotNull()
        boundaries_df = sample_df.withColumns(
            {"_cut": boundary, "_chosen": is_boundary}
        ).filter("_chosen")
        hash_by_boundary = dict(
            boundaries_df.select(to_json("_cut"), xxhash64(*self.series)).collect()
        )
        if not hash_by_boundary:
            return self
        return replace(
            self,
            overlaps=bool(before or after),
            cuts=sort_array(
                from_json(
                    lit(f"[{','.join(hash_by_boundary)}]"),
                    ArrayType(boundaries_df.schema["_cut"].dataType),
                )
            ),
            cut_count=len(hash_by_boundary),
            cut_series_hashes=tuple(set(hash_by_boundary.values())),
        )

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that identify a segment."""
        return (*self.series, SEGMENT_COL)

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by segment and sorted by the order columns."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def is_cut(self) -> Column:
        """Whether a row's series was split into multiple segments."""
        quoted_cols = ", ".join(f"`{name}`" for name in self.series)
        return expr(
            f"xxhash64({quoted_cols}) in ({', '.join(map(str, self.cut_series_hashes))})"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `SEGMENT_COL`. Rows near a boundary are replicated to the adjacent segment with `IS_OWNED_COL` false."""
        if not self.cut_count:
            return df.withColumns({SEGMENT_COL: lit(0), IS_OWNED_COL: lit(True)})
        key, owner = col("_key"), col("_home")
        segment_index = when(key.isNull(), 0).otherwise(
            count_at_most(self.cuts["first"], self.cut_count, key)
        )
        indexed_df = df.withColumn("_key", when(self.is_cut, self._key(df))).withColumn(
            "_home", segment_index
        )
        segment = owner
        if self.overlaps:
            segment = explode(
                when(
                    key >= get(self.cuts["shared_from"], owner), array(owner, owner + 1)
                )
                .when(
                    key < get(self.cuts["shared_until"], owner - 1),
                    array(owner, owner - 1),
                )
                .otherwise(array(owner))
            )
        return (
            indexed_df.withColumn(SEGMENT_COL, segment)
            .withColumn(IS_OWNED_COL, col(SEGMENT_COL) == owner)
            .drop("_key", "_home")
        )

    def in_order(self, segmented_df: DataFrame) -> DataFrame:
        """Repartition by segment and sort within partitions, for functions that iterate over a partition."""
        return segmented_df.repartition(*self.keys).sortWithinPartitions(
            *self.keys, *self.order
        )

    def running(
        self,
        segmented_df: DataFrame,
        sums: ColumnMap | None = None,
        maxima: ColumnMap | None = None,
        minima: ColumnMap | None = None,
        totals: ColumnMap | None = None,
        backward: bool = False,
        shuffled: bool = False,
    ) -> DataFrame:
        """Add cumulative sums, maxima and minima per series, and totals over the whole series.

        With `backward`, accumulate from the end of the series. Rows with equal sort keys are aggregated together.
        Summed values must not be null, and rows with `IS_OWNED_COL` false must already be dropped. Set `shuffled` if
        an aggregation or window has already shuffled the input, so the summaries reuse that shuffle instead of
        rescanning the source.
        """
        agg_specs: list[tuple[str, Column, Callable, Callable]] = [
            (name, value, agg_fn, merge_fn)
            for columns, agg_fn, merge_fn in (
                (sums, F.sum, _add_offset),
                (totals, F.sum, _add_offset),
                (maxima, F.max, greatest),
                (minima, F.min, least),
            )
            for name, value in (columns or {}).items()
        ]
        total_cols = set(totals or ())
        direction = desc if backward else asc

        segment_window = Window.partitionBy(*self.keys).orderBy(
            *map(direction, self.order)
        )
        running_frame = segment_window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_frame = segment_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        partial_df = segmented_df.withColumns(
            {
                name: agg_fn(value).over(
                    full_frame if name in total_cols else running_frame
                )
                for name, value, agg_fn, _ in agg_specs
            }
        )
        if not self.cut_count:
            return partial_df

        summary_aggs = [
            agg_fn(value).alias(name) for name, value, agg_fn, _ in agg_specs
        ]
        if shuffled:
            # Spark cannot push down a filter on an aggregate, so both branches share the same upstream plan.
            summaries_df = (
                segmented_df.groupBy(*self.keys)
                .agg(*summary_aggs, F.max(self.is_cut).alias("_cut"))
                .filter("_cut")
            )
        else:
            summaries_df = (
                segmented_df.filter(self.is_cut).groupBy(*self.keys).agg(*summary_aggs)
            )
        series_window = Window.partitionBy(*self.series)
        preceding_frame = series_window.orderBy(direction(SEGMENT_COL)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset_cols = {
            f"_outside_{name}": (
                agg_fn(name).over(series_window) - col(name)
                if name in total_cols
                else agg_fn(name).over(preceding_frame)
            )
            for name, _, agg_fn, _ in agg_specs
        }
        offsets_df = summaries_df.withColumns(offset_cols).select(
            struct(*self.keys).alias("_of"), *offset_cols
        )
        # Safe to broadcast: at most two rows per boundary.
        joined_df = partial_df.join(
            broadcast(offsets_df), struct(*self.keys) == col("_of"), "left"
        )
        merged_cols = {
            name: merge_fn(col(name), col(f"_outside_{name}"))
            for name, _, _, merge_fn in agg_specs
        }
        return joined_df.withColumns(merged_cols).drop("_of", *offset_cols)

    def join(
        self, df: DataFrame, per_series_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join to a table with one row per series, using the segment as the salt so only long series are salted."""
        if not self.cut_count:
            return df.join(per_series_df, list(self.series), how)
        boundaries_df = df.sparkSession.range(1).select(
            posexplode(self.cuts["first"]).alias("number", "cut")
        )
        adjacent_segments = explode(array("number", col("number") + 1)).alias(
            SEGMENT_COL
        )
        salts_df = boundaries_df.select(
            *[col("cut")[name].alias(name) for name in self.series], adjacent_segments
        ).distinct()
        salted_df = per_series_df.join(
            broadcast(salts_df), list(self.series), "left"
        ).fillna({SEGMENT_COL: 0})
        return (
            self.assign(df)
            .filter(IS_OWNED_COL)
            .join(salted_df, list(self.keys), how)
            .drop(SEGMENT_COL, IS_OWNED_COL)
        )

    def _key(self, df: DataFrame) -> Column:
        """Build a sortable struct of the series and order columns. Timestamps become micros for lossless JSON."""
        dtypes = dict(df.dtypes)
        fields = [
            (unix_micros(name) if dtypes[name] == "timestamp" else col(name)).alias(
                name
            )
            for name in self.series + self.order
        ]
        return struct(*fields)


def _add_offset(inside: Column, outside: Column) -> Column:
    return inside + coalesce(outside, lit(0))


def with_group_starts(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch of a sorted partition with a mask of the rows whose keys differ from the previous row's."""
    last_keys = None
    for batch in batches:
        if not batch.num_rows:
            continue
        is_group_start = np.zeros(batch.num_rows, dtype=bool)
        for name in keys:
            codes = (
                batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            is_group_start[1:] |= codes[1:] != codes[:-1]
        is_group_start[0] = [batch[name][0].as_py() for name in keys] != last_keys
        last_keys = [batch[name][-1].as_py() for name in keys]
        yield batch, is_group_start
