"""DuckDB reference SQL for the drift monitoring queries."""

from forewarn.queries.evaluation_sql import SPLIT_METRICS_CTE
from forewarn.queries.shared_sql import (
    BINS_CTE,
    CORE_METRICS,
    DRIFT_CTE,
    VALID_READINGS_CTE,
    DRIFT_LEVELS_CTE,
    IN_BIN,
    MINUTE_US,
    SILVER_FEATURES,
    WITH_SPLIT_CTE,
    THROUGHPUT_METRICS,
    known,
    unpivot_cte,
    ranking_metrics_cte,
    utc_date,
    features_cte,
)

_MONITORED_METRICS = [*CORE_METRICS, *THROUGHPUT_METRICS]
_FEATURES = ["day_idx", *_MONITORED_METRICS, *SILVER_FEATURES]
_METRIC_VALUES_CTE = f"{VALID_READINGS_CTE}, {WITH_SPLIT_CTE}, {unpivot_cte('stamped', _MONITORED_METRICS)}"
_REFERENCE_CTE = "ref as (select metric as g, v from long where split = 'val')"

DRIFT_REPORT = f"""
with {VALID_READINGS_CTE}, {WITH_SPLIT_CTE}, {features_cte("stamped", SILVER_FEATURES)},
{unpivot_cte("(select * from featured where split != 'train')", _FEATURES)},
watched as (select metric as g, split, v from long union all select 'score', split, {known("score")} from predictions),
ref as (select g, v from watched where split = 'val'),
cur as (
    select g, 0 as p, v from watched where split = 'test'
    union all select unnest({[*_FEATURES, "score"]}), 0, null),
{DRIFT_CTE}
select g as feature, if(g = 'score', 'score', 'feature') as kind, ref_count, cur_count, psi, level from graded
"""

SCORE_DRIFT = f"""
with runs as (
    select 'earlier' as g, split, {known("score")} as v from predictions
    union all select 'challenger', split, {known("score")} from challenger_predictions
    union all select unnest(['earlier', 'challenger']), 'test', null),
ref as (select g, v from runs where split = 'val'),
cur as (select g, 0 as p, v from runs where split = 'test'),
{DRIFT_CTE}
select g as model_run, ref_count, cur_count, psi, level from graded
"""

DRIFT_HISTOGRAMS = f"""
with {_METRIC_VALUES_CTE}, {_REFERENCE_CTE}, {BINS_CTE}
select g as metric, bin_no::int as bin_no, low_edge, high_edge, ref_n as ref_count, count(v) as cur_count
from bins left join long on metric = g and split = 'test' and {IN_BIN}
where g in (select g from ref group by g having count(v) >= 10) group by all
"""

SERVICE_DRIFT = f"""
with {_METRIC_VALUES_CTE},
ref as (select [service_id, metric] as g, v from long where split = 'val'),
cur as (select [service_id, metric] as g, 0 as p, if(split = 'test', v, null) as v from long where split != 'train'),
{DRIFT_CTE}
select g[1] as service_id, g[2] as metric, ref_count, cur_count, psi, level from graded
"""

DAILY_DRIFT = f"""
with {_METRIC_VALUES_CTE}, {_REFERENCE_CTE},
cur as (select metric as g, {utc_date()} as p, v from long),
{DRIFT_CTE},
outside as (
    select g, p, count(*) filter (v < lowest or v > highest) as outside_count
    from cur left join (select g, min(v) as lowest, max(v) as highest from ref group by g) using (g) group by g, p)
select p as utc_date, g as metric, cur_count, outside_count, psi, level from graded join outside using (g, p)
"""

DRIFT_ONSET_DETECTION = f"""
with {_METRIC_VALUES_CTE}, {_REFERENCE_CTE}, {BINS_CTE},
clock as (
    select day_one + unnest(range(25 * 1440, 30 * 1440)) as p, day_one + 26 * 1440 as first_shown
    from (select epoch_us(min(ts)) // {MINUTE_US} // 1440 * 1440 as day_one from good) where day_one is not null),
slots as (select *, unnest({_MONITORED_METRICS}) as g from clock),
cur as (select metric as g, epoch_us(ts) // {MINUTE_US} as p, v from long),
sizes as (
    select g, p, (sum(count(v)) over (partition by g order by p rows 1439 preceding))::bigint as cur_count
    from slots left join cur using (g, p) group by g, p, first_shown qualify p >= first_shown),
counted as (
    select g, p, ref_n,
           sum(count(*) filter ({IN_BIN})) over (partition by g, bin_no order by p rows 1439 preceding) as cur_n
    from slots join bins using (g) left join cur using (g, p) group by g, p, bin_no, ref_n),
{DRIFT_LEVELS_CTE}
select g as metric, to_timestamp(p * 60) as minute_ts,
       lag(level, 1, 'ok') over (partition by g order by p) as previous_level, level, psi, cur_count
from graded qualify level != previous_level
"""

MODEL_HEALTH_DROP = f"""
with {SPLIT_METRICS_CTE},
windowed as (
    select *, epoch_us(ts) // {60 * MINUTE_US} + unnest(range(1, 25)) as end_hour from scored where split = 'test'),
{ranking_metrics_cte("windows", "windowed", "end_hour")}
select to_timestamp(end_hour * 3600) as window_end, row_count, positives, average_precision, baseline,
       baseline - average_precision as health_drop,
       case when health_drop >= 0.10 then 'ALERT' when health_drop >= 0.05 then 'WARN' else 'ok' end as level
from (select *, (select average_precision from measures where split = 'val') as baseline from windows)
"""

FEATURE_LABEL_SHIFT = f"""
with {_METRIC_VALUES_CTE},
links as (
    select metric, split, count(v) as value_count, avg(v) filter (y_label_15min) as mean_positive,
           avg(v) filter (not y_label_15min) as mean_negative, {known("corr(v, y_label_15min::int)")} as label_corr
    from long group by metric, split)
select *, label_corr - max(label_corr) filter (split = 'train') over (partition by metric) as corr_shift from links
"""
