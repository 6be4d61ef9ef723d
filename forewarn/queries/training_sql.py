"""DuckDB SQL for the lake's contents after publishing and refreshing. Model fitting has no SQL equivalent."""

from forewarn.queries.shared_sql import (
    HAS_KEY,
    FAILURE_REASON,
    RESENT_CTE,
    SILVER_FEATURES,
    WITH_SPLIT_CTE,
    derived_errors_subquery,
    known,
    utc_date,
    features_cte,
)

OVERWRITE_GOLD_SCORES = f"""
select {utc_date()} as utc_date, service_id, model_run, count(*) as row_count, count({known("score")}) as scored_rows,
       avg({known("score")}) as mean_score
from (
    select 'earlier' as model_run, * from predictions
    union all by name
    select 'challenger' as model_run, * from challenger_predictions)
group by 1, 2, 3
qualify row_number() over (partition by utc_date, service_id order by model_run = 'challenger' desc) = 1
"""

_CHECKSUM_FEATURE = "latency_p95_ms_mean_60m"

CORRECTED_LAKE_COUNTS = f"""
with {RESENT_CTE},
landed as (
    select * from resent
    union all by name select * from telemetry where not ({HAS_KEY})
    union all by name select * from telemetry_resends where not ({HAS_KEY})),
rejected as (select * from landed where batch_no is null and {FAILURE_REASON} is not null),
good as (
    select *, false as recovered from landed where {FAILURE_REASON} is null
    union all select *, true from {derived_errors_subquery("rejected")} where {FAILURE_REASON} is null),
{WITH_SPLIT_CTE}, {features_cte("stamped", {_CHECKSUM_FEATURE: SILVER_FEATURES[_CHECKSUM_FEATURE]})}
select {utc_date()} as utc_date, service_id, count(*) - count(split) as raw_rows, count(split) as bronze_rows,
       raw_rows - bronze_rows as quarantine_rows, bronze_rows as silver_rows,
       count(*) filter (split != 'train') as gold_rows, count(*) filter (recovered) as recovered,
       coalesce(sum({_CHECKSUM_FEATURE}), 0) as latency_feature_sum
from (select * from landed union all by name select * from featured) group by 1, 2
"""
