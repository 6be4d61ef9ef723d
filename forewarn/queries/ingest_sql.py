"""DuckDB reference SQL for the ingestion queries."""

from forewarn.queries.shared_sql import (
    HAS_KEY,
    LABELLED_CTE,
    FAILURE_REASON,
    RESENT_CTE,
    SERIES_WINDOW,
    SOURCE_COLUMNS,
    derived_errors_subquery,
    known,
    utc_date,
)
from forewarn.schemas import SOURCE_SCHEMA

_DESTINATION_EXPR = "if(reason is null, 'bronze', 'quarantine') as destination"

LABEL_AND_LAND_RAW = f"""
with keyed as (select * from {derived_errors_subquery("telemetry")} where {HAS_KEY}), {LABELLED_CTE}
select {utc_date()} as utc_date, service_id, count(*) as row_count,
       coalesce(sum(error_count), 0)::bigint as error_total,
       count(*) filter (is_start) as incident_starts, count(*) filter (horizon_label) as positive_rows
from labelled group by all
"""

LAND_NON_OVERLAP_LABELS = f"""
with derived as {derived_errors_subquery("telemetry")}, keyed as (select * from derived where {HAS_KEY}), {LABELLED_CTE},
armed as (select *, count(*) filter (not unhealthy and place = 5) over ({SERIES_WINDOW}) as recoveries from labelled),
opened as (select *, n = min(n) filter (is_start) over (partition by service_id, recoveries) as opens from armed),
relabelled as (
    select record_id, opens, horizon_label,
           bool_or(opens) over ({SERIES_WINDOW} rows between current row and 15 following) as positive
    from opened)
select record_id, service_id, ts, error_rate, opens is true as incident_start, positive is true as y_label_15min,
       horizon_label is true and positive is not true as label_dropped
from derived left join relabelled using (record_id)
"""

VALIDATE_TO_BRONZE = f"""
select record_id, {utc_date()} as utc_date, service_id, {_DESTINATION_EXPR}, reason
from (select *, {FAILURE_REASON} as reason from telemetry)
"""

OBSERVED_ROUTING_COUNTS = f"""
with runs as (
    select 0 as run_no, count(*) as rows_total, count({FAILURE_REASON}) as rows_bad from telemetry
    union all
    select row_number() over (order by batch_no), count(*), count({FAILURE_REASON}) from telemetry_resends group by batch_no)
select *, rows_total - rows_bad as rows_good, 0 as rows_incomplete from runs
"""

REPAIR_QUARANTINED_ROWS = f"""
with rejected as (select * from (select *, {FAILURE_REASON} as old_reason from telemetry) where old_reason is not null)
select record_id, status_2xx, error_count, error_rate, old_reason, {FAILURE_REASON} as new_reason,
       new_reason is null as recovered
from {derived_errors_subquery("rejected")}
"""


def _json_field_expr(name: str) -> str:
    text = f"json_extract_string(object, '$.{name}')"
    json_type = f"json_type(object, '$.{name}')"
    if name == "ts":
        ts_with_tz = (
            rf"if(regexp_matches({text}, '(Z|[+-]\d\d:\d\d)$'), {text}, {text} || 'Z')"
        )
        return rf"case when regexp_matches({text}, '^\d+-\d\d-\d\dT') then try_cast({ts_with_tz} as timestamptz) end"
    allowed_types = {
        "int": "'BIGINT', 'UBIGINT'",
        "float": "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "string": "'VARCHAR'",
        "boolean": "'BOOLEAN'",
    }[SOURCE_SCHEMA[name]]
    return f"case when {json_type} in ({allowed_types}) then try_cast({text} as {SOURCE_SCHEMA[name]}) end"


_MISSING_COLUMN_CHECKS = ", ".join(
    f"case when not bool_or(list_contains(json_keys(object), '{name}')) then '{name}' end"
    for name in SOURCE_COLUMNS
)

_UPLOADS_CTE = f"""objects as (
        select *, case when json_valid(body) and starts_with(ltrim(body), '{{') then body end as object
        from upload_lines),
    parsed as (select *, {", ".join(f"{_json_field_expr(name)} as {name}" for name in SOURCE_COLUMNS)} from objects),
    lacking as (select file_path, nullif(concat_ws(',', {_MISSING_COLUMN_CHECKS}), '') as missing_columns from objects group by 1)"""

INGEST_UPLOADS = f"""
with {_UPLOADS_CTE}
select line_id, {", ".join(SOURCE_COLUMNS)}, {_DESTINATION_EXPR}, reason
from (
    select *, if(object is null, 'malformed',
                 nullif(concat_ws(';', 'missing_columns:' || missing_columns, {FAILURE_REASON}), '')) as reason
    from parsed join lacking using (file_path))
"""

UPLOAD_FILE_AUDIT = rf"""
with {_UPLOADS_CTE},
claims as (
    select *, string_split(file_path, '/')[:-2] as folders,
           try_cast([f[6:] for f in folders if regexp_full_match(f, 'date=\d{{4}}-\d\d-\d\d')][1] as date) as path_date,
           [f[12:] for f in folders if starts_with(f, 'service_id=')][1] as path_service_id
    from parsed)
select file_path, path_date, path_service_id, count(*) as line_count,
       count(*) filter (object is null) as malformed_lines,
       count(*) filter (service_id != path_service_id or {utc_date()} != path_date) as misfiled_lines,
       missing_columns
from claims join lacking using (file_path) group by all
"""


def request_minutes(condition: str) -> str:
    """Return SQL that aggregates deduplicated requests matching `condition` into per-minute telemetry."""
    return f"""
select service_id, date_trunc('minute', ts) as minute_ts, count(*) as request_count,
       count(*) filter ((status_code between 400 and 599) is not true) as status_2xx,
       count(*) filter (status_code between 400 and 499) as status_4xx,
       count(*) filter (status_code between 500 and 599) as status_5xx,
       status_4xx + status_5xx as error_count, error_count / request_count as error_rate,
       quantile_cont(latency_ms, 0.5) filter ({known("latency_ms")} >= 0) as latency_p50_ms,
       quantile_cont(latency_ms, 0.95) filter ({known("latency_ms")} >= 0) as latency_p95_ms,
       coalesce(sum(bytes_in), 0) / 6e7 as net_in_mb_s, coalesce(sum(bytes_out), 0) / 6e7 as net_out_mb_s
from (select distinct on (request_id) * from request_log) where {condition} group by 1, 2
"""


REQUEST_MINUTE_ROLLUP = request_minutes(HAS_KEY)

REPLACE_RESENT_SLICES = f"""
with {RESENT_CTE}
select source, record_id, batch_no, {utc_date()} as utc_date, service_id, ts, request_count, latency_p95_ms from resent
"""

UPSERT_SERVICE_MINUTES = f"""
select service_id, date_trunc('minute', ts) as minute_ts, source, record_id, received_at, request_count, error_rate,
       latency_p95_ms
from (
    select 'telemetry' as source, * from telemetry
    union all by name
    select 'resend' as source, * from telemetry_resends)
where {HAS_KEY}
qualify row_number() over (
    partition by service_id, minute_ts order by received_at desc, source = 'resend' desc, record_id desc) = 1
"""

EXPORT_BRONZE_FOLDERS = f"select record_id, {', '.join(SOURCE_SCHEMA)} from telemetry where {FAILURE_REASON} is null"
