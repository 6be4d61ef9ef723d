"""DuckDB reference SQL for the feature queries."""

from forewarn.queries.features import SHOWN_FEATURES
from forewarn.queries.shared_sql import (
    CORE_METRICS,
    VALID_READINGS_CTE,
    KEYED_CTE,
    MINUTE_US,
    IS_ON_TIME,
    FAILURE_REASON,
    RESENT_CTE,
    SERIES_WINDOW,
    SILVER_FEATURES,
    SPLIT_EXPR,
    WITH_SPLIT_CTE,
    STATUS_METRICS,
    THROUGHPUT_METRICS,
    feature_exprs,
    known,
    utc_date,
    features_cte,
)

_METRICS = [*CORE_METRICS, *STATUS_METRICS, *THROUGHPUT_METRICS]
_OUTPUT_FEATURES = {name: SILVER_FEATURES[name] for name in SHOWN_FEATURES}
_LONGER_WINDOWS = (5, 15, 30, 60)

BUILD_SILVER_FEATURES = f"""
with {VALID_READINGS_CTE}, {WITH_SPLIT_CTE}, {features_cte("stamped", SILVER_FEATURES)}
select record_id, ts, service_id, env, split, day_idx, {", ".join([*_METRICS, *SILVER_FEATURES])}, y_label_15min,
       incident_start
from featured
"""

SILVER_DAILY_INCREMENT = f"""
with {VALID_READINGS_CTE}, {WITH_SPLIT_CTE}, {features_cte("stamped", _OUTPUT_FEATURES)},
daily_runs as (
    select day_idx, row_number() over (order by day_idx) as run_no
    from (select distinct day_idx from stamped order by 1 desc limit 3))
select record_id, {utc_date()} as utc_date, coalesce(run_no, 0)::int as run_no, day_idx, split, {", ".join(_OUTPUT_FEATURES)}
from featured left join daily_runs using (day_idx)
"""

SILVER_BACKFILL_RESENDS = f"""
with {RESENT_CTE}, good as (select * from resent where {FAILURE_REASON} is null), {features_cte("good", _OUTPUT_FEATURES)}
select source, record_id, service_id, ts, {", ".join(_OUTPUT_FEATURES)} from featured
"""

SILVER_FROM_BUCKETED_BRONZE = SILVER_BACKFILL_RESENDS


def _rolling_features_query(features: dict[str, str]) -> str:
    return f"""
with {KEYED_CTE}, {features_cte("keyed", features, "double")}
select record_id, service_id, ts, {", ".join(features)} from featured
"""


ROLLING_MEAN_STD = _rolling_features_query(feature_exprs(["mean", "std"]))
ROLLING_P95 = _rolling_features_query(feature_exprs(["p95"]))
ROLLING_SLOPE_DELTA = _rolling_features_query(
    feature_exprs(["slope", "delta"], _LONGER_WINDOWS)
)


def _clock_window_columns(window: int) -> str:
    frame = f"over (partition by service_id order by m range between {window - 1} preceding and current row)"
    stats = {"mean": (3, "avg({})"), "std": (3, "stddev_samp({})")}
    stats |= {"p95": (5, "quantile_cont({}, 0.95)"), "slope": (5, "regr_slope({}, m)")}
    columns = [
        f"if(count(*) {frame} >= {min_periods}, {agg_template.format(metric)} {frame}, 0) as {metric}_{stat}_{window}m"
        for stat, (min_periods, agg_template) in stats.items()
        for metric in ("latency_p95_ms", "error_rate")
    ]
    return ", ".join([f"(count(*) {frame})::int as minutes_{window}m", *columns])


CLOCK_WINDOW_FEATURES = f"""
with {VALID_READINGS_CTE},
minutes as (
    select service_id, date_trunc('minute', ts) as minute_ts, avg(latency_p95_ms::double) as latency_p95_ms,
           avg(error_rate::double) as error_rate
    from good group by all)
select service_id, minute_ts, {", ".join(map(_clock_window_columns, _LONGER_WINDOWS))}
from (select *, (epoch_us(minute_ts) - min(epoch_us(minute_ts)) over ()) // {MINUTE_US} as m from minutes)
"""

CALENDAR_SPLIT_FEATURES = f"""
select record_id, hour(utc)::int as hour_of_day, (isodow(utc) - 1)::int as dow, isodow(utc) >= 6 as is_weekend, day_idx,
       {SPLIT_EXPR} as split
from (
    select record_id, make_timestamp(epoch_us(ts)) as utc, (utc::date - min(utc::date) over () + 1)::int as day_idx
    from telemetry)
"""

SPLIT_CLASS_BALANCE = f"""
with {VALID_READINGS_CTE}, {WITH_SPLIT_CTE}
select split, count(*) as row_count, count(*) filter (y_label_15min) as positives, row_count - positives as negatives,
       positives / row_count as prevalence, negatives / greatest(positives, 1) as scale_pos_weight,
       row_count / nullif(2 * positives, 0) as positive_weight, row_count / nullif(2 * negatives, 0) as negative_weight
from stamped group by split
"""


def _z_score_expr(metric: str) -> str:
    value = f"{known(metric)}::double"
    train_window = "filter (split = 'train') over ()"
    stddev = f"if(min({value}) {train_window} = max({value}) {train_window}, 1, stddev_pop({value}) {train_window})"
    return f"({value} - avg({value}) {train_window}) / {stddev} as {metric}_z"


STANDARDIZE_METRICS = f"""
with {VALID_READINGS_CTE}, {WITH_SPLIT_CTE} select record_id, split, {", ".join(map(_z_score_expr, _METRICS))} from stamped
"""


def _skew_struct_expr(name: str) -> str:
    window_size = (
        2 if "_delta_" in name else int(name.rpartition("_")[2].removesuffix("m"))
    )
    return f"{{feature: '{name}', changed: since_late < {window_size}, gap: abs(offline.{name} - live.{name})}}"


TRAINING_SERVING_SKEW = f"""
with {VALID_READINGS_CTE}, punctual as (select * from good where {IS_ON_TIME}),
offline as (
    with {features_cte("good", SILVER_FEATURES, "double")}
    select *, n - max(n) filter (not {IS_ON_TIME}) over ({SERIES_WINDOW}) as since_late from featured),
live as (with {features_cte("punctual", SILVER_FEATURES, "double")} select * from featured),
compared as (
    select unnest([{", ".join(map(_skew_struct_expr, SILVER_FEATURES))}], recursive := true)
    from offline join live using (record_id))
select feature, count(gap) as compared_rows, count(*) filter (changed) as changed_windows, avg(gap) as mean_abs_diff,
       max(gap) as max_abs_diff
from (select unnest({list(SILVER_FEATURES)}) as feature) left join compared using (feature) group by feature
"""
