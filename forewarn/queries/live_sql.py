"""DuckDB reference SQL for the final output of the streaming jobs after their input streams are closed."""

from forewarn.queries.features import SHOWN_FEATURES
from forewarn.queries.features_sql import BUILD_SILVER_FEATURES
from forewarn.queries.ingest_sql import (
    INGEST_UPLOADS,
    UPSERT_SERVICE_MINUTES,
    VALIDATE_TO_BRONZE,
    request_minutes,
)
from forewarn.queries.labels_sql import EPISODES_CTE
from forewarn.queries.shared_sql import (
    CORE_METRICS,
    DRIFT_CTE,
    VALID_READINGS_CTE,
    HAS_KEY,
    KEYED_CTE,
    MINUTE_US,
    IS_ON_TIME,
    FAILURE_REASON,
    SCORED_CTE,
    SILVER_FEATURES,
    WITH_SPLIT_CTE,
    STATUS_METRICS,
    THROUGHPUT_METRICS,
    IS_UNHEALTHY,
    cooldown_cte,
    utc_date,
    features_cte,
)

_ON_TIME_CTE = f"keyed as (select * from telemetry where {HAS_KEY} and {IS_ON_TIME})"
_HITS = f"select * from scored where score >= 0.976 and {IS_ON_TIME}"

STREAM_CONTRACT_ROUTING = f"select * exclude (service_id) from ({VALIDATE_TO_BRONZE})"

SILVER_FROM_COMPACTED_BRONZE = BUILD_SILVER_FEATURES

STREAM_REQUEST_BACKLOG = request_minutes(f"{HAS_KEY} and {IS_ON_TIME}")

STREAM_REQUEST_ROLLUP = (
    f"select * exclude (net_in_mb_s, net_out_mb_s) from ({STREAM_REQUEST_BACKLOG})"
)

STREAM_SERVICE_STATUS = f"""
with {KEYED_CTE}
select service_id, record_id, ts as last_ts, latency_p95_ms, error_rate, {IS_UNHEALTHY} as is_unhealthy,
       count(*) over (partition by service_id) as rows_seen
from keyed qualify row_number() over (partition by service_id order by ts desc, record_id desc) = 1
"""

STREAM_REPORTING_SESSIONS = f"""
with {_ON_TIME_CTE},
minutes as (select service_id, date_trunc('minute', ts) as m, count(*) as readings from keyed group by all),
stretches as (
    select *, epoch_us(m) // {MINUTE_US} - row_number() over (partition by service_id order by m) as stretch
    from minutes)
select service_id, min(m) as first_minute, max(m) as last_minute, count(*) as minute_count,
       sum(readings)::bigint as row_count
from stretches group by service_id, stretch
"""

STREAM_INCIDENT_DETECTION = f"""
with {_ON_TIME_CTE}, {EPISODES_CTE}
select start_record_id, service_id, start_ts, confirmed_ts, recovered_ts, row_count from episodes
"""

STREAM_COOLDOWN_ALERTS = f"""
with recursive {SCORED_CTE}, {cooldown_cte(_HITS, "service_id")}
select prediction_id, service_id, env, ts, score from cooled where fired
"""

_CONSECUTIVE_HITS = f"""
    select * from scored where {IS_ON_TIME}
    qualify score >= 0.976 and lag(score) over (partition by service_id order by ts, prediction_id) >= 0.976"""

STREAM_BUDGETED_ALERTS = f"""
with recursive {SCORED_CTE}, {cooldown_cte(_CONSECUTIVE_HITS, "service_id", "30")}
select prediction_id, service_id, env, ts, score,
       row_number() over (partition by env, {utc_date()} order by ts, prediction_id) <= 5 as delivered
from cooled where fired
"""

STREAM_PREDICTION_OUTCOMES = f"""
with {SCORED_CTE}, {_ON_TIME_CTE}
select prediction_id, h.service_id, h.ts, score, min(i.ts) as incident_ts, count(i.ts) > 0 as confirmed
from ({_HITS}) h left join keyed i
    on i.incident_start and i.service_id = h.service_id and i.ts between h.ts and h.ts + interval 15 minute
group by all
"""

STREAM_DRIFT_MONITOR = f"""
with {SCORED_CTE},
ref as (select 0 as g, score as v from scored where split = 'val'),
cur as (select 0 as g, epoch_us(ts) // {60 * MINUTE_US} as p, score as v from scored where split = 'test'),
{DRIFT_CTE}
select to_timestamp(p * 3600) as hour_ts, cur_count, psi, level from graded
"""

STREAM_ROLLING_FEATURES = f"""
with {VALID_READINGS_CTE}, {features_cte(f"(select * from good where {IS_ON_TIME})", SILVER_FEATURES)}
select record_id, service_id, env, ts, y_label_15min, {", ".join([*CORE_METRICS, *STATUS_METRICS, *THROUGHPUT_METRICS, *SILVER_FEATURES])}
from featured
"""

ALL_SOURCES_TO_SILVER = f"""
with winners as (
    select * from telemetry_resends
    where {FAILURE_REASON} is null and record_id in (select record_id from ({UPSERT_SERVICE_MINUTES}) where source = 'resend')),
readings as (
    select 'resend' as source, record_id as source_id, * exclude (record_id) from winners
    union all by name
    select 'telemetry' as source, record_id as source_id, * exclude (record_id) from telemetry t
    where {FAILURE_REASON} is null and not exists (
        from winners w where w.service_id = t.service_id and date_trunc('minute', w.ts) = date_trunc('minute', t.ts))
    union all by name
    select 'upload' as source, line_id as source_id, * from ({INGEST_UPLOADS}) where reason is null),
good as (select *, row_number() over (order by source, source_id) as record_id from readings), {WITH_SPLIT_CTE},
{features_cte("stamped", {name: SILVER_FEATURES[name] for name in SHOWN_FEATURES})}
select source, source_id, service_id, ts, day_idx, split, y_label_15min, {", ".join(SHOWN_FEATURES)} from featured
"""
