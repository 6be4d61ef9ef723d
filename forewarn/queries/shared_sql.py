"""Shared fragments of the DuckDB reference SQL that the queries are tested against.

They compute each result as directly as possible, with a single window or recursive CTE over a whole series, and share
no code with the Spark jobs. Each CTE fragment defines one or more common table expressions.
"""

MINUTE_US = 60_000_000

SOURCE_COLUMNS = (
    "ts service_id env request_count error_count error_rate latency_p50_ms latency_p95_ms cpu_pct mem_pct "
    "disk_io_mb_s net_in_mb_s net_out_mb_s status_2xx status_4xx status_5xx incident_start y_label_15min"
).split()
CORE_METRICS = [
    "latency_p95_ms",
    "latency_p50_ms",
    "error_rate",
    "cpu_pct",
    "mem_pct",
    "request_count",
]
STATUS_METRICS = ["status_5xx", "status_4xx", "status_2xx"]
THROUGHPUT_METRICS = ["disk_io_mb_s", "net_in_mb_s", "net_out_mb_s"]


def utc_date(ts: str = "ts") -> str:
    """Return SQL for the UTC date of a timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({ts}))::date"


def known(expr: str) -> str:
    """Return SQL that converts NaN to null."""
    return f"(case when not isnan({expr}) then {expr} end)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 if the denominator is zero or either operand is null."""
    return f"coalesce(({numerator})::double / nullif({denominator}, 0), 0)"


# Columns that must be non-negative, in the order their failure reasons are reported.
_NON_NEGATIVE_COLUMNS = (
    "request_count error_count disk_io_mb_s net_in_mb_s net_out_mb_s status_2xx status_4xx status_5xx "
    "latency_p50_ms latency_p95_ms"
).split()
_NEGATIVE_VALUE_CHECKS = ", ".join(
    f"case when {name} < 0 then '{name}_negative' end" for name in _NON_NEGATIVE_COLUMNS
)

FAILURE_REASON = f"""nullif(concat_ws(';',
    case when (request_count = status_2xx::bigint + status_4xx + status_5xx) is not true then 'counts_mismatch' end,
    case when (abs(status_4xx::bigint + status_5xx - error_count) <= 1) is not true then 'error_count_mismatch' end,
    case when (abs({known("error_rate")}::double - error_count::double / if(request_count < 1, 1, request_count))
               <= 1e-6) is not true then 'error_rate_mismatch' end,
    case when ({known("latency_p95_ms")} >= {known("latency_p50_ms")}) is not true then 'latency_p95_lt_p50' end,
    case when ({known("cpu_pct")} between 0 and 100) is not true then 'cpu_out_of_range' end,
    case when ({known("mem_pct")} between 0 and 100) is not true then 'mem_out_of_range' end,
    {_NEGATIVE_VALUE_CHECKS},
    case when ts is null or service_id is null then 'missing_key' end), '')"""

IS_UNHEALTHY = f"(({known('latency_p95_ms')} > 1200 or {known('error_rate')}::double >= 0.05) is true)"
HAS_KEY = "ts is not null and service_id is not null"
IS_ON_TIME = f"epoch_us(received_at) - epoch_us(ts) <= {10 * MINUTE_US}"
SERIES_WINDOW = "partition by service_id order by ts, record_id"

KEYED_CTE = f"keyed as (select * from telemetry where {HAS_KEY})"
VALID_READINGS_CTE = f"good as (select * from telemetry where {FAILURE_REASON} is null)"
SCORED_CTE = "scored as (select * from predictions where not isnan(score))"

SPLIT_EXPR = """case when day_idx between 22 and 26 then 'val' when day_idx between 27 and 30 then 'test'
    when day_idx is not null then 'train' end"""

# Adds the day index and split to the valid readings in `good`.
WITH_SPLIT_CTE = f"""stamped as (
    select *, {SPLIT_EXPR} as split
    from (select *, ({utc_date()} - min({utc_date()}) over () + 1)::int as day_idx from good))"""

# Readings with non-null keys, with each resent service-day overwritten by its latest batch.
RESENT_CTE = f"""resent as (
    select * from (
        select 'telemetry' as source, * from telemetry
        union all by name
        select 'resend' as source, * from telemetry_resends)
    where {HAS_KEY}
    qualify rank() over (partition by service_id, {utc_date()} order by batch_no desc nulls last) = 1)"""

# Gaps and islands over `keyed`: adds each row's position in its healthy or unhealthy run, and the derived labels.
LABELLED_CTE = f"""numbered as (select *, {IS_UNHEALTHY} as unhealthy, row_number() over ({SERIES_WINDOW}) as n from keyed),
    grouped as (select *, n - row_number() over (partition by service_id, unhealthy order by n) as run from numbered),
    marked as (
        select *, n - min(n) over whole_run + 1 as place, count(*) over whole_run as run_length,
               unhealthy and n = min(n) over whole_run and count(*) over whole_run >= 5 as is_start
        from grouped window whole_run as (partition by service_id, unhealthy, run)),
    labelled as (
        select *, bool_or(is_start) over ({SERIES_WINDOW} rows between current row and 15 following) as horizon_label
        from marked)"""


def derived_errors_subquery(source: str) -> str:
    """Build a subquery over `source` that recomputes the error count, success count and error rate."""
    return f"""(
        select * replace (
            try_cast(request_count::bigint - error_count as int) as status_2xx,
            (case when request_count > 0 then error_count::double / request_count else 0 end)::float as error_rate)
        from (select * replace (try_cast(status_4xx::bigint + status_5xx as int) as error_count) from {source}))"""


def feature(metric: str, stat: str, window_size: int) -> str:
    """Return SQL for one rolling feature. Input rows must have their row number within the series in column `n`."""
    value = f"{known(metric)}::double"
    frame = f"over ({SERIES_WINDOW} rows between {window_size - 1} preceding and current row)"
    count = f"count({value}) {frame}"
    slope_numerator = (
        f"{count} * sum(n * {value}) {frame} - sum(n) {frame} * sum({value}) {frame}"
    )
    slope_denominator = (
        f"{count} * sum(n * n) {frame} - sum(n) {frame} * sum(n) {frame}"
    )
    expr = {
        "mean": f"case when {count} >= {min(3, window_size)} then avg({value}) {frame} end",
        "std": f"case when {count} >= 3 then stddev_samp({value}) {frame} end",
        "p95": f"case when {count} >= {min(5, window_size)} then quantile_cont({value}, 0.95) {frame} end",
        "slope": f"case when {count} >= 5 and {count} = count(*) {frame} then ({slope_numerator}) / ({slope_denominator}) end",
        "delta": f"{value} - lag({value}) over ({SERIES_WINDOW})",
    }[stat]
    return f"coalesce({expr}, 0)"


def feature_exprs(
    stats: list[str], window_sizes: tuple[int, ...] = (1, 5, 15, 30, 60)
) -> dict[str, str]:
    """Return the SQL expressions for the given statistics, keyed by feature name."""
    health_metrics = ["latency_p95_ms", "error_rate"]
    metrics_by_stat = {
        "mean": CORE_METRICS,
        "std": CORE_METRICS,
        "p95": health_metrics,
        "slope": health_metrics,
        "delta": [*health_metrics, "request_count", "cpu_pct"],
    }
    return {
        f"{metric}_{stat}_{window_size}m": feature(metric, stat, window_size)
        for stat in stats
        for window_size in ((1,) if stat == "delta" else window_sizes)
        for metric in metrics_by_stat[stat]
    }


SILVER_FEATURES = feature_exprs(["mean", "std", "p95", "slope", "delta"])


def features_cte(source: str, features: dict[str, str], sql_type: str = "float") -> str:
    """Build the `featured` CTE, which adds the given feature columns to `source`."""
    columns = ", ".join(
        f"{expr}::{sql_type} as {name}" for name, expr in features.items()
    )
    return f"featured as (select *, {columns} from (select *, row_number() over ({SERIES_WINDOW}) as n from {source}))"


def cooldown_cte(hits_query: str, series: str, cooldown_min: str = "15") -> str:
    """Build the `cooled` CTE, which adds `fired` and `alert_id` to `hits_query`. Requires `with recursive`."""
    cooldown_elapsed = (
        f"epoch_us(h.ts) - w.alert_us >= {cooldown_min}::bigint * {MINUTE_US}"
    )
    return f"""queued as materialized (
        select *, dense_rank() over (order by {series}) as series_no,
               row_number() over (partition by {series} order by ts, prediction_id) as hit_no
        from ({hits_query})),
    walk as (
        select series_no, hit_no, epoch_us(ts) as alert_us, prediction_id as alert_id from queued where hit_no = 1
        union all
        select h.series_no, h.hit_no, if({cooldown_elapsed}, epoch_us(h.ts), w.alert_us), if({cooldown_elapsed}, h.prediction_id, w.alert_id)
        from walk w join queued h on h.series_no = w.series_no and h.hit_no = w.hit_no + 1),
    cooled as (select *, prediction_id = alert_id as fired from queued join walk using (series_no, hit_no))"""


def ranking_metrics_cte(name: str, source: str, group_cols: str) -> str:
    """Build the CTEs `<name>_rows` (precision at each row's score) and `<name>` (ranking metrics per group)."""
    return f"""{name}_rows as (
        select *, sum(y_label_15min::int) over downward / count(*) over downward as precision_at,
               rank() over (partition by {group_cols} order by score)
                   + (count(*) over (partition by {group_cols}, score) - 1) / 2 as mid_rank
        from {source} window downward as (partition by {group_cols} order by score desc)),
    {name} as (
        select {group_cols}, count(*) as row_count, count(*) filter (y_label_15min) as positives,
               avg(precision_at) filter (y_label_15min) as average_precision,
               (sum(mid_rank) filter (y_label_15min) - positives * (positives + 1) / 2)
                   / nullif(positives * (row_count - positives), 0) as roc_auc,
               min(score) filter (precision_at >= 0.8::double) as calibrated
        from {name}_rows group by {group_cols})"""


DRIFT_LEVEL_EXPR = (
    "case when psi >= 0.25 then 'ALERT' when psi >= 0.1 then 'WARN' else 'ok' end"
)

# Computes each group's histogram bins and reference (validation) counts. Requires `ref(g, v)`: group and value.
BINS_CTE = """sorted as (select g, list(v order by v) as vs, count(*) - 1 as top from ref where v is not null group by g),
    deciles as (
        select g, vs[1] as low, vs[-1] + 1e-9 as high, list_sort(list_distinct([
            vs[k * top // 10 + 1] + (vs[(k * top + 9) // 10 + 1] - vs[k * top // 10 + 1]) * (k * top % 10 / 10)
            for k in range(11)])) as found
        from sorted),
    edges as (
        select g, if(len(found) >= 3, found, [low + k * ((high - low) / 10) for k in range(10)] || [high]) as e
        from deciles),
    bounds as (
        select g, bin_no, e[bin_no] as low_edge, e[bin_no + 1] as high_edge, bin_no = len(e) - 1 as is_last
        from (select *, unnest(range(1, len(e))) as bin_no from edges)),
    bins as (
        select b.g, bin_no, low_edge, high_edge, is_last, count(v) as ref_n
        from bounds b left join ref r on r.g = b.g and v >= low_edge and (v < high_edge or is_last and v = high_edge)
        group by all)"""

IN_BIN = "v >= low_edge and (v < high_edge or is_last and v = high_edge)"

# Computes the PSI and drift level per group `g` and period `p`.
# Requires `ref(g, v)`, `counted(g, p, ref_n, cur_n)` with one row per bin, and `sizes(g, p, cur_count)`.
DRIFT_LEVELS_CTE = f"""shares as (
        select g, p, greatest(ref_n / greatest(sum(ref_n) over period, 1), 1e-6) as r,
               greatest(cur_n / greatest(sum(cur_n) over period, 1), 1e-6) as c
        from counted window period as (partition by g, p)),
    drift as (
        select g, p, (select count(v) from ref where ref.g = sizes.g) as ref_count, cur_count,
               case when cur_count >= 10 and (select count(v) from ref where ref.g = sizes.g) >= 10 then total end
                   as psi
        from sizes left join (select g, p, sum((c - r) * ln(c / r)) as total from shares group by g, p) using (g, p)),
    graded as (select *, {DRIFT_LEVEL_EXPR} as level from drift)"""

# Computes drift for every group and period in `cur`, including those with only null values.
# Requires `ref(g, v)` and `cur(g, p, v)`.
DRIFT_CTE = f"""{BINS_CTE},
    sizes as (select g, p, count(v) as cur_count from cur group by g, p),
    counted as (select g, p, bin_no, ref_n, count(*) filter ({IN_BIN}) as cur_n from cur join bins using (g)
                group by all),
    {DRIFT_LEVELS_CTE}"""


def unpivot_cte(source: str, metrics: list[str]) -> str:
    """Build the `long` CTE, which unpivots `source` to one row per input row and `metric`, with the value in `v`."""
    values = ", ".join(f"{known(name)}::double" for name in metrics)
    return f"""long as (
        select ts, service_id, split, y_label_15min, unnest({metrics}) as metric, unnest([{values}]) as v
        from {source})"""
