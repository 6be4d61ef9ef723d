"""DuckDB reference SQL for the model evaluation queries."""

from forewarn.queries.shared_sql import SCORED_CTE, ranking_metrics_cte, safe_divide

SPLIT_METRICS_CTE = (
    f"{SCORED_CTE}, {ranking_metrics_cte('measures', 'scored', 'split')}"
)
CALIBRATED_THRESHOLD = (
    "coalesce((select calibrated from measures where split = 'val'), 1.0)"
)


def precision_recall_aggs(split: str) -> str:
    """Return SQL aggregates for a split's hit count, precision and recall. Scored rows need a `threshold` column."""
    hits = f"count(*) filter (split = '{split}' and score >= threshold)"
    true_positives = (
        f"count(*) filter (split = '{split}' and score >= threshold and y_label_15min)"
    )
    positives = f"count(*) filter (split = '{split}' and y_label_15min)"
    return f"""{hits} as {split}_hits, {safe_divide(true_positives, hits)} as {split}_precision,
        {safe_divide(true_positives, positives)} as {split}_recall"""


def f_half_score(precision: str, recall: str) -> str:
    """Return the SQL expression for the F-beta score with beta = 0.5."""
    return f"1.25 * {precision} * {recall} / (0.25 * {precision} + {recall} + 1e-12)"


PRECISION_RECALL_CURVE = f"""
with {SCORED_CTE}
select distinct split, score as threshold, count(*) filter (y_label_15min) over downward as true_positives,
       count(*) filter (not y_label_15min) over downward as false_positives,
       true_positives / count(*) over downward as precision_score,
       {safe_divide("true_positives", "count(*) filter (y_label_15min) over (partition by split)")} as recall_score
from scored window downward as (partition by split order by score desc)
"""

RANKING_METRICS = (
    f"with {SPLIT_METRICS_CTE} select * exclude (calibrated) from measures"
)

CLASSIFICATION_REPORT = f"""
with {SPLIT_METRICS_CTE},
judged as (
    select split, y_label_15min as actual, score >= {CALIBRATED_THRESHOLD} as predicted, unnest([true, false]) as class
    from scored),
classes as (
    select split, if(class, 'positive', 'negative') as entry, count(*) filter (actual = class) as support,
           count(*) filter (actual = class and predicted = class) as correct,
           {safe_divide("correct", "count(*) filter (predicted = class)")} as p, {safe_divide("correct", "support")} as r,
           {safe_divide("2 * p * r", "p + r")} as f
    from judged group by split, class),
entries as (
    select split, entry, p, r, f, support from classes
    union all
    select split, 'macro_avg', avg(p), avg(r), avg(f), sum(support) from classes group by split
    union all
    select split, 'weighted_avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
           sum(f * support) / sum(support), sum(support)
    from classes group by split
    union all
    select split, 'accuracy', sum(correct) / sum(support) as share, share, share, sum(support)
    from classes group by split)
select split, entry, {CALIBRATED_THRESHOLD} as threshold, p as precision_score, r as recall_score, f as f1_score,
       support::bigint as support
from entries
"""

CALIBRATE_THRESHOLDS = f"""
with {SPLIT_METRICS_CTE},
targets as (
    select target_pct::int as target_pct, coalesce(min(score), 1.0) as threshold, count(score) > 0 as reached
    from range(50, 96) t(target_pct) left join measures_rows on split = 'val' and precision_at >= target_pct / 100
    group by 1)
select target_pct, threshold, reached, {precision_recall_aggs("val")}, {precision_recall_aggs("test")}
from targets left join scored on score >= threshold or y_label_15min group by all
"""

THRESHOLD_SWEEP = f"""
with {SCORED_CTE},
curve as ({PRECISION_RECALL_CURVE}),
steps as (
    select split, count(*) filter (y_label_15min) as positives, unnest(range(10001))::int as step_no
    from scored group by split)
select s.split, step_no, step_no / 10000 as threshold, coalesce(c.true_positives, 0) as true_positives,
       coalesce(c.false_positives, 0) as false_positives, positives - coalesce(c.true_positives, 0) as false_negatives,
       coalesce(c.precision_score, 0) as precision_score, coalesce(c.recall_score, 0) as recall_score,
       coalesce({f_half_score("c.precision_score", "c.recall_score")}, 0) as fbeta
from steps s asof left join curve c on c.split = s.split and step_no / 10000 <= c.threshold
"""

SERVICE_THRESHOLDS = f"""
with {SCORED_CTE}, {ranking_metrics_cte("measures", "(select * from scored where split = 'val')", "service_id")},
judged as (select *, coalesce(calibrated, 1.0) as threshold from scored left join measures using (service_id))
select service_id, coalesce(row_count, 0) as val_rows, average_precision as val_average_precision, threshold,
       calibrated is not null as reached, {precision_recall_aggs("test")}
from judged group by all
"""

_LATEST_SCORES_TEMPLATE = """select * from {} where not isnan(score)
    qualify row_number() over (partition by split, service_id, ts order by received_at desc, prediction_id desc) = 1"""

COMPARE_MODEL_RUNS = f"""
with minutes as (
    select split, e.y_label_15min, e.score as earlier, c.score as challenger
    from ({_LATEST_SCORES_TEMPLATE.format("predictions")}) e
    full join ({_LATEST_SCORES_TEMPLATE.format("challenger_predictions")}) c using (split, service_id, ts)),
pairs as (select * from minutes where earlier is not null and challenger is not null),
{ranking_metrics_cte("e", "(select *, earlier as score from pairs)", "split")},
{ranking_metrics_cte("c", "(select *, challenger as score from pairs)", "split")}
select split, count(earlier + challenger) as paired_rows, count(*) - count(challenger) as earlier_only,
       count(*) - count(earlier) as challenger_only, e.average_precision as earlier_average_precision,
       c.average_precision as challenger_average_precision,
       count(*) filter (earlier >= 0.976 and challenger >= 0.976) as both_hit,
       count(*) filter (earlier >= 0.976 and challenger < 0.976) as earlier_hit_only,
       count(*) filter (earlier < 0.976 and challenger >= 0.976) as challenger_hit_only
from minutes left join e using (split) left join c using (split) group by all
"""
