"""DuckDB reference SQL for the data quality queries."""

from forewarn.queries.shared_sql import (
    VALID_READINGS_CTE,
    HAS_KEY,
    KEYED_CTE,
    MINUTE_US,
    FAILURE_REASON,
    known,
    utc_date,
)

QUALITY_SUMMARY = f"""
with {VALID_READINGS_CTE}
select (select count(*) from telemetry) as rows_total, count(*) as rows_good,
       (select count(*) from telemetry) - count(*) as rows_bad, count(distinct service_id) as service_count,
       count(*) filter (incident_start) as incident_starts, coalesce(avg(y_label_15min::int), 0) as label_prevalence
from good
"""

QUARANTINE_REASON_COUNTS = f"""
select reason, count(*) as row_count, count(distinct service_id) as service_count
from (select service_id, unnest(string_split({FAILURE_REASON}, ';')) as reason from telemetry) group by reason
"""

TOP_INCIDENT_SERVICES = f"""
with {VALID_READINGS_CTE}
select service_id, (row_number() over (order by incident_starts desc, service_id))::int as service_rank, incident_starts
from (select service_id, count(*) filter (incident_start) as incident_starts from good group by 1)
qualify service_rank <= 10
"""

CONTINUITY_REPORT = f"""
with {KEYED_CTE},
steps as (
    select {utc_date()} as utc_date, service_id,
           epoch_us(ts) - lag(epoch_us(ts)) over (partition by service_id, {utc_date()} order by ts) as step
    from keyed)
select utc_date, service_id, count(*) filter (step != {MINUTE_US}) as gaps, count(*) filter (step = 0) as duplicates
from steps group by all having gaps > 0
"""

STRICT_CONTRACT_VIOLATIONS = f"""
select record_id, service_id, ts, nullif(concat_ws(';',
    case when ts is null then 'missing_ts' end,
    case when service_id is null then 'missing_service_id' end,
    case when ts != date_trunc('minute', ts) then 'not_minute_aligned' end,
    case when {HAS_KEY} and max(ts) over earlier_arrivals > ts then 'back_in_time' end,
    case when {HAS_KEY} and row_number() over same_time > 1 then 'repeated_ts' end,
    case when error_count > request_count then 'errors_exceed_requests' end,
    case when {known("latency_p50_ms")} <= 0 or {known("latency_p95_ms")} <= 0 then 'latency_not_positive' end
    ), '') as reason
from telemetry
window earlier_arrivals as (
        partition by service_id order by received_at, record_id rows between unbounded preceding and 1 preceding),
    same_time as (partition by service_id, ts order by received_at, record_id)
qualify reason is not null
"""

DENSE_MINUTE_GRID = f"""
with {KEYED_CTE},
timed as (select *, date_trunc('minute', ts) as minute_ts from keyed),
grid as (
    select service_id, unnest(generate_series(min(minute_ts), max(minute_ts), interval 1 minute)) as minute_ts
    from timed group by service_id, {utc_date()})
select service_id, minute_ts, count(record_id) as row_count, count(record_id) = 0 as is_missing,
       max({known("latency_p95_ms")}) as latency_p95_ms, max({known("error_rate")}) as error_rate
from grid left join timed using (service_id, minute_ts) group by all
"""

MISSING_MINUTE_RANGES = f"""
with {KEYED_CTE},
reported as (select distinct service_id, date_trunc('minute', ts) as m from keyed)
select service_id, lag(m) over minutes + interval 1 minute as first_missing, m - interval 1 minute as last_missing,
       (epoch_us(m) - epoch_us(lag(m) over minutes)) // {MINUTE_US} - 1 as missing_minutes
from reported window minutes as (partition by service_id order by m) qualify missing_minutes > 0
"""

DAILY_QUALITY_PANEL = f"""
with {KEYED_CTE},
dated as (select *, {utc_date()} as utc_date, {FAILURE_REASON} as reason from keyed),
panel as (
    select service_id, unnest((select list(distinct utc_date) from dated)) as utc_date
    from (select distinct service_id from dated))
select utc_date, service_id, count(record_id) as row_count, count(reason) as bad_rows,
       count(distinct date_trunc('minute', ts)) as minutes_reported, row_count - minutes_reported as surplus_rows,
       minutes_reported / 1440 as coverage, bad_rows / nullif(row_count, 0) as bad_share
from panel left join dated using (service_id, utc_date) group by utc_date, service_id
"""

UNSCORED_MINUTES = f"""
with {VALID_READINGS_CTE},
reported as (
    select service_id, date_trunc('minute', ts) as minute_ts, count(*) as telemetry_rows
    from good where {utc_date()} in (select {utc_date()} from predictions) group by all),
attempts as (select service_id, date_trunc('minute', ts) as minute_ts, prediction_id, score from predictions)
select service_id, minute_ts, if(count(prediction_id) = 0, 'no_row', 'no_score') as cause, telemetry_rows
from reported left join attempts using (service_id, minute_ts) group by all having count({known("score")}) = 0
"""

REFRESH_QUALITY_REPORT = f"""
with delivered as (
    select 0 as run, * from telemetry
    union all by name select dense_rank() over (order by batch_no) as run, * from telemetry_resends),
runs as (select 0 as run_no union select run::int from delivered),
raw as (
    select *, {FAILURE_REASON} as reason, {utc_date()} as utc_date from runs join delivered on run <= run_no
    qualify not ({HAS_KEY}) or run = max(run) over (partition by run_no, service_id, utc_date)),
good as (select * from raw where reason is null),
totals as (
    select run_no, (select count(*) from raw where raw.run_no = runs.run_no)::double as rows_total,
           count(record_id)::double as rows_good, count(distinct service_id)::double as service_count,
           (count(*) filter (incident_start))::double as incident_starts,
           coalesce(avg(y_label_15min::int), 0) as label_prevalence
    from runs left join good using (run_no) group by run_no),
steps as (
    select *, epoch_us(ts) - lag(epoch_us(ts)) over (partition by run_no, service_id, utc_date order by ts) as step
    from raw where {HAS_KEY}),
continuity as (
    select run_no, service_id as subject, utc_date, count(*) filter (step != {MINUTE_US}) as gaps,
           count(*) filter (step = 0) as duplicates
    from steps group by all having gaps > 0)
from (unpivot (select *, rows_total - rows_good as rows_bad from totals)
      on columns(* exclude run_no) into name measure value figure)
union all by name
from (unpivot continuity on gaps, duplicates into name measure value figure)
union all by name
select run_no, 'reason_rows' as measure, subject, count(*) as figure
from (select run_no, unnest(string_split(reason, ';')) as subject from raw) group by all
union all by name
select *, 'top_service_incidents' as measure
from (select run_no, service_id as subject, count(*) filter (incident_start) as figure from good group by all)
qualify row_number() over (partition by run_no order by figure desc, subject) <= 10
"""
