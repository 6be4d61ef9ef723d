"""DuckDB reference SQL for the incident and label queries."""

from forewarn.queries.shared_sql import (
    KEYED_CTE,
    LABELLED_CTE,
    MINUTE_US,
    SERIES_WINDOW,
    IS_UNHEALTHY,
    known,
    utc_date,
)

# Produces one row per incident. Requires the `keyed` CTE.
EPISODES_CTE = f"""{LABELLED_CTE},
    episodes as (
        select arg_min(record_id, n) as start_record_id, service_id, min(ts) as start_ts, max(ts) as end_ts,
               count(*) as row_count, max({known("latency_p95_ms")}) as peak_latency_p95_ms,
               max({known("error_rate")}) as peak_error_rate, max(ts) filter (place = 5) as confirmed_ts,
               max(next_ts) filter (place = run_length) as recovered_ts
        from (select *, lead(ts) over ({SERIES_WINDOW}) as next_ts from labelled)
        where unhealthy and run_length >= 5 group by service_id, run)"""

INCIDENT_EPISODES = f"""
with {KEYED_CTE}, {EPISODES_CTE}
select * exclude (confirmed_ts, recovered_ts), recovered_ts is null as is_open from episodes
"""

REARMED_INCIDENTS = f"""
with {KEYED_CTE}, {LABELLED_CTE},
armed as (select *, count(*) filter (not unhealthy and place = 5) over ({SERIES_WINDOW}) as recoveries from labelled),
opened as (select *, min(n) filter (is_start) over (partition by service_id, recoveries) as first_n from armed)
select arg_min(record_id, n) as start_record_id, service_id, min(ts) as start_ts, max(ts) as end_ts,
       count(*) as unhealthy_rows, count(*) filter (is_start) - 1 as suppressed_runs
from opened where unhealthy and n >= first_n group by service_id, recoveries
"""

HORIZON_LABELS = f"""
with {KEYED_CTE}, {LABELLED_CTE}
select record_id, service_id, ts, is_start,
       min(n) filter (is_start) over ({SERIES_WINDOW} rows between current row and unbounded following) - n as rows_to_start,
       horizon_label
from labelled
"""

CLOCK_HORIZON_LABELS = f"""
with {KEYED_CTE},
minutes as (
    select service_id, date_trunc('minute', ts) as minute_ts, bool_or({IS_UNHEALTHY}) as is_unhealthy
    from keyed group by all),
runs as (
    select *, epoch_us(minute_ts) // {MINUTE_US} - row_number() over (partition by service_id order by minute_ts) as run
    from minutes where is_unhealthy),
starts as (select service_id, min(minute_ts) as start_ts from runs group by service_id, run having count(*) >= 5)
select m.service_id, minute_ts, is_unhealthy, count(*) filter (start_ts = minute_ts) > 0 as is_start,
       count(start_ts) > 0 as horizon_label
from minutes m left join starts s
    on s.service_id = m.service_id and start_ts between minute_ts and minute_ts + interval 15 minute
group by all
"""

LABEL_AUDIT = f"""
with {KEYED_CTE}, {LABELLED_CTE}
select service_id, count(*) filter (incident_start) as declared_starts, count(*) filter (is_start) as rule_starts,
       count(*) filter (incident_start and is_start) as shared_starts,
       count(*) filter (y_label_15min and horizon_label) as both_positive,
       count(*) filter (y_label_15min and not horizon_label) as declared_only,
       count(*) filter (not y_label_15min and horizon_label) as rule_only,
       count(*) filter (not y_label_15min and not horizon_label) as both_negative
from labelled group by service_id
"""

INCIDENT_FREQUENCY = f"""
with {KEYED_CTE}, {EPISODES_CTE},
days as (select service_id, count(distinct {utc_date()}) as reported_days from keyed group by 1),
spaced as (
    select *, epoch_us(start_ts) - lag(epoch_us(start_ts)) over (partition by service_id order by start_ts) as spacing
    from episodes)
select service_id, reported_days, count(start_ts) as incidents, incidents / reported_days as incidents_per_day,
       avg((epoch_us(end_ts) - epoch_us(start_ts)) / {MINUTE_US} + 1) as mean_duration_min,
       avg(spacing / {MINUTE_US}) as mean_spacing_min
from days left join spaced using (service_id) group by service_id, reported_days
"""
