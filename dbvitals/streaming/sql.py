"""DuckDB reference queries for the final output of the streaming jobs, used by the tests."""

from dbvitals.findings.sql import ANALYSE_QUERY_PLANS
from dbvitals.functions.sql import grade_by_thresholds, to_utc, percent, divide_half_up
from dbvitals.plans.sql import READABLE_PLANS
from dbvitals.shop.sql import (
    CHECK_FOREIGN_KEYS,
    STATUSES,
    MONEY_OVERFLOW_THRESHOLD,
    is_omitted,
    staged,
)
from dbvitals.telemetry.sql import EXECUTIONS, TIMED_EXECUTIONS

STREAM_STATEMENT_STATS = f"""
SELECT instance_id, fingerprint, count(*) AS calls, sum(exec_ms) AS total_exec_time,
       max(exec_ms) AS max_ms, sum(coalesce(row_count, 0))::BIGINT AS row_count,
       sum(coalesce(shared_blks_hit, 0))::BIGINT AS shared_blks_hit,
       sum(coalesce(shared_blks_read, 0))::BIGINT AS shared_blks_read,
       max(started_at) AS last_started_at
FROM {TIMED_EXECUTIONS} GROUP BY instance_id, fingerprint
"""

STREAM_SLOW_QUERY_WINDOWS = f"""
WITH slow_hours AS (
    SELECT instance_id,
           timezone('UTC', date_trunc('hour', {to_utc("started_at")})) AS window_start,
           count(*) AS calls, {divide_half_up("sum(micros)", "count(*) * 1000")} AS avg_ms,
           max(ms) AS max_ms
    FROM {EXECUTIONS} WHERE exec_ms IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 5 AND sum(micros) >= 100000 * count(*))
SELECT *, {grade_by_thresholds("avg_ms", 500, 1000)} AS severity FROM slow_hours
"""

# The expected log ids assume that all captures arrive in a single batch.
STREAM_PLAN_FINDINGS = f"""
SELECT plan_id, (SELECT coalesce(max(log_id), 0) FROM diagnostic_log)
           + row_number() OVER (ORDER BY plan_id) AS log_id,
       instance_id, check_name, severity, finding, recommendation, captured_at AS checked_at
FROM ({ANALYSE_QUERY_PLANS})
JOIN (SELECT DISTINCT plan_id, captured_at FROM query_plans) USING (plan_id)
WHERE check_name IS NOT NULL
"""

STREAM_PLAN_SPEEDUPS = f"""
WITH timed AS (FROM {READABLE_PLANS} WHERE ms IS NOT NULL)
SELECT b.plan_id AS before_plan_id, a.plan_id AS after_plan_id, instance_id, query_id,
       b.ms AS before_ms, a.ms AS after_ms, b.ms / nullif(a.ms, 0) AS speedup
FROM timed b JOIN timed a USING (instance_id, query_id)
WHERE b.phase = 'before' AND a.phase = 'after'
  AND a.captured_at BETWEEN b.captured_at AND b.captured_at + INTERVAL 24 HOUR
"""

STREAM_BLOAT_ALERTS = f"""
WITH graded AS (
    SELECT DISTINCT instance_id, relid, captured_at, relname,
           {percent("n_dead_tup", "n_live_tup")} AS bloat_pct,
           {grade_by_thresholds("bloat_pct", 20, 50)} AS severity
    FROM table_stats WHERE n_live_tup > 100)
SELECT * EXCLUDE (severity),
       lag(severity, 1, 'OK') OVER (PARTITION BY instance_id, relid ORDER BY captured_at)
           AS previous_severity,
       severity
FROM graded QUALIFY severity != previous_severity
"""

STREAM_SEVERITY_COUNTS = f"""
SELECT {to_utc("checked_at")}::DATE AS run_day, severity, count(*) AS finding_count,
       count(DISTINCT instance_id) AS instances
FROM diagnostic_log GROUP BY ALL
"""

STREAM_ORDER_INTAKE = f"""
WITH checked AS (
    SELECT row_id, nullif(concat_ws(',',
        if(quantity IS NULL OR unit_price IS NULL OR total_amount IS NULL
           OR order_id IS NULL AND NOT {is_omitted("order_id")}, 'not_null', NULL),
        if(order_id IN (SELECT order_id FROM shop_orders), 'unique', NULL),
        if(status NOT IN {STATUSES}, 'domain', NULL),
        if(row_id IN (SELECT row_id FROM ({CHECK_FOREIGN_KEYS})), 'foreign_key', NULL),
        if(length(status) > 20 OR abs(unit_price) >= {MONEY_OVERFLOW_THRESHOLD}
           OR abs(total_amount) >= {MONEY_OVERFLOW_THRESHOLD}, 'bounds', NULL)), '') AS reasons
    FROM {staged("orders")})
SELECT row_id, reasons IS NULL AS accepted, reasons FROM checked
"""
