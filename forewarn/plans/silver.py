"""Bronze-to-silver jobs: full feature builds, daily incremental loads, and backfills after resends."""

import zlib
from contextlib import AbstractContextManager
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_from_unix_date,
    desc,
    lit,
    when,
)

from forewarn.features import get_silver_features
from forewarn.functions.checks import has_key
from forewarn.functions.clock import to_epoch_day, utc_date
from forewarn.operators.joins import lookup_join
from forewarn.operators.resends import newest_slices
from forewarn.operators.rolling import (
    latest_rows_per_group,
    max_lookback,
    with_rolling_features_by_date,
    with_rolling_features_in_place,
)
from forewarn.operators.splits import SplitCalendar, filter_splits
from forewarn.plans.validation import route, with_destination
from forewarn.scratch import checkpoint_df
from forewarn.settings import Settings, SplitDays
from forewarn.sources.changes import SLICE_KEYS, ChangeSet
from forewarn.sources.lake import Lake
from forewarn.sources.tables import Table, service_bucket

# The `run_no` of rows written by a full build or a backfill.
BULK_RUN_NO = 0


def silver_rows(
    bronze_df: DataFrame, settings: Settings, bucketed: bool = False
) -> DataFrame:
    """Add the split and rolling features to valid readings, without writing. Set `bucketed` if bucketed by service."""
    return _build_silver_rows(
        bronze_df,
        settings,
        SplitCalendar.of(bronze_df, settings.splits),
        BULK_RUN_NO,
        bucketed,
    )


def build_silver(lake: Lake, bronze_df: DataFrame) -> None:
    """Build silver rows from valid readings and overwrite the corresponding slices."""
    lake.silver.replace(silver_rows(bronze_df, lake.settings), scope=bronze_df)


def pending_changes(lake: Lake) -> AbstractContextManager[ChangeSet]:
    """Open the bronze changes not yet applied to silver. They are marked as processed when the block succeeds."""
    return lake.bronze.changes("silver", _settings_fingerprint(lake.settings))


def refresh_silver(lake: Lake) -> None:
    """Update silver to match a full build, recomputing only the slices affected by bronze changes.

    The first run, or a change in the feature or split settings, triggers a full rebuild.
    """
    with pending_changes(lake) as changes:
        if changes.last_version != _settings_fingerprint(lake.settings):
            _rebuild_silver(lake)
        elif changes.slices is not None:
            _refresh_stale_slices(lake, changes.slices, _slice_row_counts(lake))


def write_silver_partition(lake: Lake, day: date) -> None:
    """Write one date partition of silver, exactly as a full build would. This is idempotent, including `run_no`."""
    previous_row = _first_available_row(
        lake.silver,
        [
            partition
            for partition in reversed(lake.silver.folders())
            if partition <= str(day)
        ],
    )
    if previous_row:
        calendar = _calendar_from_silver_row(lake, previous_row)
        run_no = previous_row.run_no + (previous_row.utc_date < day)
    else:
        calendar = _calendar_from_bronze(lake)
        run_no = BULK_RUN_NO + 1
    counts_df = _slice_row_counts(lake).filter(col("utc_date") <= day)
    new_slices_df = counts_df.filter(col("utc_date") == day)
    lake.silver.overwrite(
        _recompute_stale_slices(
            lake, _slices_to_read(lake, counts_df, new_slices_df), calendar, run_no
        ),
        [str(day)],
        scope=new_slices_df,
    )


def catch_up_silver(lake: Lake) -> None:
    """Refresh existing partitions affected by bronze changes, then write the missing partitions, one run each.

    An interrupted job resumes where it left off.
    """
    with pending_changes(lake) as changes:
        if changes.last_version not in (None, _settings_fingerprint(lake.settings)):
            _rebuild_silver(lake)
        elif changes.slices is not None and (
            existing_partitions := lake.silver.folders()
        ):
            in_loaded_range = col("utc_date") <= date.fromisoformat(
                existing_partitions[-1]
            )
            _refresh_stale_slices(
                lake,
                changes.slices.filter(in_loaded_range),
                _slice_row_counts(lake).filter(in_loaded_range),
            )
        completed_partitions = set(lake.silver.folders())
        for partition in lake.bronze.folders():
            if partition not in completed_partitions:
                write_silver_partition(lake, date.fromisoformat(partition))


def backfill_resends(lake: Lake, resends_df: DataFrame) -> None:
    """Validate and load resent slices into bronze, and recompute only the silver slices whose windows overlap them."""
    latest_slices_df = checkpoint_df(
        newest_slices(resends_df.filter(has_key())).withColumn("utc_date", utc_date())
    )
    route(lake, latest_slices_df)
    if lake.settings.keep_quarantine:
        lake.validated.replace(
            with_destination(resends_df.filter(~has_key())), ["batch_no", "record_id"]
        )
    _refresh_stale_slices(lake, latest_slices_df, _slice_row_counts(lake))


def newest_day(lake: Lake) -> int:
    """Return the `day_idx` of the latest date in silver, or 0 if silver is empty."""
    latest_row = _first_available_row(lake.silver, lake.silver.folders()[::-1])
    return latest_row.day_idx if latest_row else 0


def read_silver_days(
    lake: Lake, days: SplitDays, first_idx: int, last_idx: int
) -> DataFrame:
    """Read an inclusive range of days from silver and assign splits from `days`. Other date partitions are pruned."""
    silver_row = _first_available_row(lake.silver, lake.silver.folders())
    calendar = SplitCalendar(
        _calendar_from_silver_row(lake, silver_row).first_day if silver_row else 0, days
    )
    date_bounds = (
        date_from_unix_date(lit(calendar.first_day + day - 1))
        for day in (first_idx, last_idx)
    )
    return (
        lake.silver.read()
        .filter(col("utc_date").between(*date_bounds))
        .withColumn("split", calendar.split())
    )


def read_held_out_silver(lake: Lake, days: SplitDays) -> DataFrame:
    """Read the silver rows for the validation and test days."""
    return filter_splits(
        read_silver_days(
            lake, days, min(*days.val, *days.test), max(*days.val, *days.test)
        ),
        "val",
        "test",
    )


def _settings_fingerprint(settings: Settings) -> str:
    return str(
        zlib.crc32(
            repr((get_silver_features(settings.features), settings.splits)).encode()
        )
    )


def _rebuild_silver(lake: Lake) -> None:
    bronze_df = lake.bronze.read()
    lake.silver.overwrite(silver_rows(bronze_df, lake.settings), scope=bronze_df)


def _refresh_stale_slices(
    lake: Lake, changed_df: DataFrame, counts_df: DataFrame
) -> None:
    # A change can add an earlier first date or empty the current one, which shifts every `day_idx`.
    calendar = _calendar_from_bronze(lake)
    silver_row = _first_available_row(lake.silver.recovered(), lake.silver.folders())
    if silver_row and _calendar_from_silver_row(lake, silver_row) != calendar:
        lake.silver.overwrite(calendar.stamp(lake.silver.read()))
    slices_df = _slices_to_read(lake, counts_df, changed_df)
    lake.silver.replace(
        _recompute_stale_slices(lake, slices_df, calendar, BULK_RUN_NO),
        scope=slices_df.filter("stale"),
    )


def _slice_row_counts(lake: Lake) -> DataFrame:
    """Update and return the stored row `count` of each bronze slice. Only changed slices are recounted."""
    counts_table = Table(
        lake.spark,
        lake.path("bronze_sizes"),
        {"service_id": "string", "ts": "timestamp", "count": "bigint"},
    )

    def count_by_slice(readings_df: DataFrame) -> DataFrame:
        return readings_df.groupBy(*SLICE_KEYS).agg(
            F.min("ts").alias("ts"), count("*").alias("count")
        )

    with lake.bronze.changes("sizes") as changes:
        if not changes.last_version:
            counts_table.overwrite(count_by_slice(lake.bronze.read()))
        elif changes.slices is not None:
            counts_table.replace(
                count_by_slice(lake.bronze.read_slices(changes.slices)),
                scope=changes.slices,
            )
    return counts_table.read().drop("ts")


def _build_silver_rows(
    readings_df: DataFrame,
    settings: Settings,
    calendar: SplitCalendar,
    run_no: int,
    bucketed: bool = False,
) -> DataFrame:
    add_features_by_date = partial(
        with_rolling_features_by_date,
        subfolders=[service_bucket(settings.storage.service_buckets)],
    )
    add_features = with_rolling_features_in_place if bucketed else add_features_by_date
    input_df = readings_df.drop("received_at", "error_count", "missing_columns")
    features_df = add_features(
        input_df, get_silver_features(settings.features), as_float=True
    )
    return calendar.stamp(features_df).withColumn("run_no", lit(run_no))


def _slices_to_read(
    lake: Lake, counts_df: DataFrame, changed_df: DataFrame
) -> DataFrame:
    """Return the slices invalidated by `changed_df`, flagged as `stale`, plus the slices needed for their lookback.

    Windows are row-based, so they can span any number of sparse dates. The slice row counts determine how many.
    """
    lookback_rows = max_lookback(get_silver_features(lake.settings.features))
    changed_df = changed_df.select(*SLICE_KEYS).distinct()
    affected_counts_df = counts_df.join(
        changed_df.select("service_id"), "service_id", "left_semi"
    )
    counts_df = affected_counts_df.join(
        changed_df.withColumn("changed", lit(True)), list(SLICE_KEYS), "full"
    ).fillna({"count": 0})

    date_window = Window.partitionBy("service_id").orderBy("utc_date")
    offsets_df = counts_df.withColumn(
        "end", F.sum("count").over(date_window)
    ).withColumn("start", col("end") - col("count"))
    rows_since_change = col("start") - F.max(when(col("changed"), col("end"))).over(
        date_window
    )
    staleness_df = offsets_df.withColumn(
        "stale", coalesce("changed", rows_since_change < lookback_rows, lit(False))
    )
    next_stale_start = F.min(when(col("stale"), col("start"))).over(
        date_window.orderBy(desc("utc_date"))
    )
    flagged_df = staleness_df.withColumn(
        "needed", col("stale") | (next_stale_start - col("end") < lookback_rows)
    )
    return checkpoint_df(flagged_df.filter("needed").select(*SLICE_KEYS, "stale"))


def _recompute_stale_slices(
    lake: Lake, slices_df: DataFrame, calendar: SplitCalendar, run_no: int
) -> DataFrame:
    """Compute silver rows for the stale slices. The other slices only supply their latest readings as lookback."""
    (dates,) = slices_df.agg(collect_set("utc_date")).first()
    readings_df = lookup_join(
        lake.bronze.read(list(map(str, dates))), slices_df, SLICE_KEYS, "record_id"
    )
    lookback_df = latest_rows_per_group(
        readings_df.filter("not stale"),
        SLICE_KEYS,
        max_lookback(get_silver_features(lake.settings.features)),
    )
    input_df = readings_df.filter("stale").unionByName(checkpoint_df(lookback_df))
    return _build_silver_rows(input_df, lake.settings, calendar, run_no).filter("stale")


def _first_available_row(table: Table, partitions: list[str]) -> Row | None:
    """Return the date, day index and run number of a row from the first non-empty partition, or None."""
    read_schema = {
        name: dtype
        for name, dtype in table.schema.items()
        if name in ("ts", "day_idx", "run_no")
    }
    rows = (
        replace(table, schema=read_schema, required=()).read([partition]).first()
        for partition in partitions
    )
    return next(filter(None, rows), None)


def _calendar_from_silver_row(lake: Lake, silver_row: Row) -> SplitCalendar:
    return SplitCalendar(
        to_epoch_day(silver_row.utc_date) - silver_row.day_idx + 1, lake.settings.splits
    )


def _calendar_from_bronze(lake: Lake) -> SplitCalendar:
    first_row = _first_available_row(lake.bronze, lake.bronze.folders())
    return SplitCalendar(
        to_epoch_day(first_row.utc_date) if first_row else 0, lake.settings.splits
    )
