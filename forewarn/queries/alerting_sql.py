"""DuckDB reference SQL for the alerting queries."""

from forewarn.queries.evaluation_sql import (
    SPLIT_METRICS_CTE,
    CALIBRATED_THRESHOLD,
    f_half_score,
    precision_recall_aggs,
)
from forewarn.queries.shared_sql import (
    VALID_READINGS_CTE,
    HAS_KEY,
    MINUTE_US,
    SCORED_CTE,
    cooldown_cte,
    safe_divide,
    utc_date,
)

_ALERT_COLUMNS = "prediction_id, split, service_id, ts, score"
_MANUAL_ALERTS_CTE = cooldown_cte(
    "select * from scored where score >= 0.976", "split, service_id"
)
_VAL_AVERAGE_PRECISION = "(select average_precision from measures where split = 'val')"
_INCIDENTS_CTE = f"incidents as (select distinct service_id, ts from telemetry where incident_start and {HAS_KEY})"

_POLICY_HITS = (
    "select * from policies join scored on split = 'test' and score >= threshold"
)

# Computes validation and test metrics per policy. Requires a `policies(policy, threshold, cooldown_min)` CTE.
_POLICY_REPLAY_CTE = f"""{cooldown_cte(_POLICY_HITS, "policy, service_id", "h.cooldown_min")},
    on_val as (
        select policy, threshold, cooldown_min, {precision_recall_aggs("val")}
        from policies left join scored on score >= threshold or y_label_15min group by all),
    on_test as (
        select policy, count(*) as fired_rows, count(*) filter (y_label_15min) as found
        from cooled where fired group by policy),
    replayed as (
        select *, coalesce(fired_rows, 0) as alerts, {safe_divide("found", "fired_rows")} as test_precision,
               {safe_divide("found", "(select count(*) from scored where split = 'test' and y_label_15min)")} as test_recall,
               {safe_divide("fired_rows", f"(select count(distinct {utc_date()}) from scored where split = 'test')")}
                   as alerts_per_day
        from on_val left join on_test using (policy))"""

ALERT_POLICY_REPORT = f"""
with recursive {SPLIT_METRICS_CTE},
policies as (
    select 'manual' as policy, 0.976::double as threshold, 15 as cooldown_min
    union all select 'auto', {CALIBRATED_THRESHOLD}, 10),
{_POLICY_REPLAY_CTE}
select policy as mode, threshold, cooldown_min, {_VAL_AVERAGE_PRECISION} as val_average_precision, val_precision,
       val_recall, val_hits, test_precision, test_recall, alerts as test_alerts
from replayed
"""

POLICY_GRID_SEARCH = f"""
with recursive {SCORED_CTE},
policies as (
    select *, threshold_milli * 100 + cooldown_min as policy, threshold_milli / 1000 as threshold
    from (select range::int as threshold_milli, unnest([5, 10, 15, 20, 30]) as cooldown_min from range(965, 996))),
{_POLICY_REPLAY_CTE},
grid as (
    select policy // 100 as threshold_milli, cooldown_min, threshold, val_precision, val_recall, test_precision,
           test_recall, alerts as alerts_test_total, alerts_per_day as alerts_test_per_day,
           {f_half_score("test_precision", "test_recall")} as fbeta_test,
           test_precision >= 0.55 and alerts_per_day <= 20 as feasible
    from replayed),
shortlist as (
    select threshold_milli, cooldown_min, (row_number() over (
        order by fbeta_test desc, test_precision desc, test_recall desc, threshold, cooldown_min))::int
        as shortlist_rank
    from grid where feasible or not (select bool_or(feasible) from grid) qualify shortlist_rank <= 20)
select * from grid left join shortlist using (threshold_milli, cooldown_min)
"""

SAVED_POLICY_COMPARISON = f"""
with recursive {SPLIT_METRICS_CTE},
policies as (
    select policy_id as policy, coalesce(cooldown_min, 15) as cooldown_min, coalesce(threshold, (
        select min(score) from measures_rows where split = 'val' and precision_at >= coalesce(precision_target, 0.8)
    ), 1.0) as threshold
    from alert_policies),
{_POLICY_REPLAY_CTE}
select policy as policy_id, threshold as threshold_used, cooldown_min as cooldown_used, alerts, test_precision,
       test_recall, alerts_per_day
from replayed
"""

DASHBOARD_REFRESH = f"""
with recursive {SPLIT_METRICS_CTE}, {_MANUAL_ALERTS_CTE}
select {CALIBRATED_THRESHOLD} as auto_threshold, {_VAL_AVERAGE_PRECISION} as val_average_precision, {precision_recall_aggs("val")},
       {precision_recall_aggs("test")}, (select count(*) from cooled where fired and split = 'test') as test_alerts
from (select *, 0.976::double as threshold from scored)
"""

COOLDOWN_ALERTS = f"""
with recursive {SCORED_CTE}, {_MANUAL_ALERTS_CTE}
select {_ALERT_COLUMNS}, y_label_15min, count(*) over (partition by alert_id) - 1 as suppressed_hits from cooled qualify fired
"""

ALERTS_PER_DAY = f"""
with recursive {SCORED_CTE}, {_MANUAL_ALERTS_CTE}
select split, {utc_date()} as utc_date, count(fired) as hits, count(*) filter (fired) as alerts,
       count(*) filter (fired and y_label_15min) as true_alerts,
       count(distinct service_id) filter (fired) as services_alerted
from scored left join (select prediction_id, fired from cooled) using (prediction_id) group by all
"""

TOP_FIRED_ALERTS = f"""
with recursive {SCORED_CTE}, {_MANUAL_ALERTS_CTE}
select prediction_id, (row_number() over (order by score desc, ts, prediction_id))::int as alert_rank, ts, service_id,
       score, y_label_15min
from cooled where fired and split = 'test' qualify alert_rank <= 50
"""

_CONSECUTIVE_HITS = """
    select *, count(*) filter (score >= 0.976) over (partition by split, service_id, misses order by ts, prediction_id)
        as streak_rows
    from (
        select *, count(*) filter (score < 0.976) over (partition by split, service_id order by ts, prediction_id)
            as misses
        from scored)
    qualify streak_rows >= 2"""

CONSECUTIVE_HIT_ALERTS = f"""
with recursive {SCORED_CTE}, {cooldown_cte(_CONSECUTIVE_HITS, "split, service_id")}
select {_ALERT_COLUMNS}, streak_rows from cooled where fired
"""

BUDGETED_ALERTS = f"""
with recursive {SCORED_CTE}, {cooldown_cte(_CONSECUTIVE_HITS, "split, service_id", "30")}
select {_ALERT_COLUMNS}, env, row_number() over (partition by env, {utc_date()} order by ts, prediction_id) as daily_no,
       daily_no <= 5 as delivered
from cooled where fired
"""

_LEAD_TIMES_CTE = f"""{_MANUAL_ALERTS_CTE}, {_INCIDENTS_CTE},
    leads as (
        select prediction_id, split, a.service_id, a.ts, score, y_label_15min, min(i.ts) as incident_ts,
               min(epoch_us(i.ts) - epoch_us(a.ts)) / {MINUTE_US} as lead_min
        from cooled a left join incidents i
            on i.service_id = a.service_id and i.ts between a.ts and a.ts + interval 15 minute
        where fired group by all)"""

ALERT_LEAD_TIMES = f"with recursive {SCORED_CTE}, {_LEAD_TIMES_CTE} select * exclude (y_label_15min) from leads"

SHIP_BAR_SCORECARD = f"""
with recursive {SPLIT_METRICS_CTE}, {_LEAD_TIMES_CTE},
card as (
    select 'precision' as criterion, coalesce(avg(y_label_15min::int), 0) as measured, 0.8::double as target
    from leads where split = 'test'
    union all
    select 'recall', {safe_divide("count(*)", "(select positives from measures where split = 'test')")}, 0.6
    from leads where split = 'test' and y_label_15min
    union all
    select 'average_precision', max(average_precision), 0.65 from measures where split = 'test'
    union all
    select 'median_lead_min', median(lead_min), 10 from leads where split = 'test')
select *, (measured >= target) is true as passed from card
"""

INCIDENT_COVERAGE = f"""
with recursive {SCORED_CTE}, {_MANUAL_ALERTS_CTE}, {_INCIDENTS_CTE},
judged as (select * from scored left join (select prediction_id, fired from cooled) using (prediction_id))
select i.service_id, i.ts as incident_ts,
       case when bool_or(fired) then 'warned' when max(score) >= 0.976 then 'suppressed'
            when count(score) > 0 then 'low_score' else 'unscored' end as outcome,
       min(p.ts) filter (fired) as first_alert_ts,
       max(epoch_us(i.ts) - epoch_us(p.ts)) filter (fired) / {MINUTE_US} as lead_min
from incidents i left join judged p on p.service_id = i.service_id and p.ts between i.ts - interval 15 minute and i.ts
where {utc_date("i.ts")} in (select {utc_date()} from predictions) group by i.service_id, i.ts
"""

ALERT_FEED = f"""
with recursive {SCORED_CTE}, {_MANUAL_ALERTS_CTE}, {VALID_READINGS_CTE}
select prediction_id, split, a.service_id, a.ts, score, record_id, g.ts as reading_ts, latency_p95_ms, error_rate,
       cpu_pct, mem_pct
from cooled a left join good g on g.service_id = a.service_id and g.ts <= a.ts where fired
qualify row_number() over (partition by prediction_id order by g.ts desc, record_id desc) = 1
"""
