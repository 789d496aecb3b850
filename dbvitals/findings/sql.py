"""DuckDB reference queries that the tests use to verify the diagnostic jobs' results."""

from dbvitals.functions.sql import (
    AS_OF,
    grade_by_thresholds,
    grade_cache,
    hit_percent,
    to_utc,
    latest_snapshot_sql,
    percent,
    divide_half_up,
    round_half_up,
    format_size,
)
from dbvitals.plans.sql import CAPTURES, PLAN_INTERPRETATION
from dbvitals.telemetry.sql import SEQ_SCAN_TABLES, UNUSED_INDEXES

_FINDING_COLUMNS = "check_name, severity, finding, recommendation"
_NEWEST_FIRST = "ORDER BY checked_at DESC NULLS FIRST, log_id DESC"


def _build_slow_queries_sql(min_calls: int, min_avg_ms: int) -> str:
    return f"""
    WITH slow AS (
        SELECT instance_id, query_id, row_number() OVER (
                   PARTITION BY instance_id ORDER BY total_exec_time / calls DESC, query_id
               )::INT AS rank,
               left(query_text, 120) AS query_preview, calls,
               {round_half_up("total_exec_time / calls", 10)}::DECIMAL(38,2) AS avg_ms,
               {round_half_up("total_exec_time", 2)} AS total_ms,
               {divide_half_up("row_count", "calls", places=1)} AS avg_rows,
               {hit_percent("shared_blks_hit", "shared_blks_read")} AS cache_hit_pct
        FROM {latest_snapshot_sql("statement_stats")}
        WHERE calls >= {min_calls} AND total_exec_time / calls >= {min_avg_ms})
    SELECT *, 'slow_query_' || rank AS check_name, {grade_by_thresholds("avg_ms", 500, 1000)} AS severity,
           'Query averaging ' || avg_ms || 'ms over ' || calls || ' calls' AS finding,
           if(cache_hit_pct >= 95, 'Review predicates and add/selective indexes where needed.',
              'Low cache hit: review shared_buffers and working set size.') AS recommendation
    FROM slow WHERE rank <= 15"""


ANALYSE_SLOW_QUERIES = _build_slow_queries_sql(5, 100)

CHECK_INDEX_HEALTH = f"""
WITH problems AS (
    SELECT instance_id, indexrelid AS object_id, 1 AS kind, rank, 'unused_index' AS check_name,
           'WARN' AS severity,
           printf('Index %s on %s (%s) has never been scanned', indexname, tablename, index_size)
               AS finding,
           printf('Consider DROP INDEX %s; after workload validation.', indexname) AS recommendation
    FROM ({UNUSED_INDEXES})
    UNION ALL
    SELECT instance_id, relid, 2, rank, 'high_seq_scan', if(seq_scan > 1000, 'CRITICAL', 'WARN'),
           printf('Table %s has %d sequential scans vs %d index scans',
                  tablename, seq_scan, idx_scan),
           'Review query predicates and add selective index strategy.'
    FROM ({SEQ_SCAN_TABLES}))
SELECT instance_id, object_id,
       row_number() OVER (PARTITION BY instance_id ORDER BY kind, rank) AS position, {_FINDING_COLUMNS}
FROM problems
"""

CHECK_CACHE_HIT_RATIO = f"""
WITH ratios AS (
    SELECT instance_id, {hit_percent("sum(heap_blks_hit)", "sum(heap_blks_read)")} AS t,
           {hit_percent("sum(idx_blks_hit)", "sum(idx_blks_read)")} AS i
    FROM (FROM {latest_snapshot_sql("table_stats")} UNION ALL BY NAME FROM {latest_snapshot_sql("index_stats")})
    GROUP BY instance_id)
SELECT instance_id, coalesce(t, 0.00) AS table_hit_pct, coalesce(i, 0.00) AS index_hit_pct,
       ((table_hit_pct + index_hit_pct) * 0.5)::DECIMAL(5,2) AS overall_pct,
       'cache_hit_ratio' AS check_name, {grade_cache("overall_pct")} AS severity,
       printf('Table hit: %s%% | Index hit: %s%% | Overall: %s%%', coalesce(t::VARCHAR, '0'),
              coalesce(i::VARCHAR, '0'), overall_pct::VARCHAR) AS finding,
       MAP {{'OK': 'Cache performance is healthy.',
            'WARN': 'Consider increasing shared_buffers and monitor I/O.',
            'CRITICAL': 'Increase shared_buffers promptly; excessive disk reads observed.'
       }}[severity] AS recommendation
FROM ratios
"""

DETECT_TABLE_BLOAT = f"""
WITH worst AS (
    SELECT instance_id, relid, row_number() OVER (
               PARTITION BY instance_id ORDER BY n_dead_tup DESC, relid)::INT AS rank,
           relname AS table_name, n_live_tup AS live_rows, n_dead_tup AS dead_rows,
           {percent("n_dead_tup", "n_live_tup")} AS bloat_pct,
           coalesce(last_vacuum, last_autovacuum) AS vacuumed_at,
           {format_size("total_bytes")} AS total_size
    FROM {latest_snapshot_sql("table_stats")} WHERE n_live_tup > 100 QUALIFY rank <= 10),
findings AS (
    SELECT instance_id, relid, 'table_bloat_' || table_name AS check_name,
           {grade_by_thresholds("bloat_pct", 20, 50)} AS severity,
           printf('%s has %s%% bloat (%d dead rows)', table_name, bloat_pct::VARCHAR, dead_rows)
               AS finding,
           printf(
               'Run VACUUM ANALYZE %s; consider VACUUM FULL during maintenance for severe bloat.',
               table_name) AS recommendation
    FROM worst WHERE bloat_pct > 20)
FROM worst LEFT JOIN findings USING (instance_id, relid)
"""

ANALYSE_QUERY_PLANS = f"""
WITH captures AS {CAPTURES}
SELECT plan_id, instance_id, has_seqscan, has_index, has_bitmap, has_join, has_sort,
       if(has_seqscan, 'query_plan_analysis', NULL) AS check_name,
       if(has_seqscan, 'WARN', NULL) AS severity,
       if(has_seqscan, 'Sequential scan found in query: ' || left(query_text, 100), NULL)
           AS finding,
       if(has_seqscan, 'Add/selectively tune indexes for filter and join columns.', NULL)
           AS recommendation
FROM captures WHERE error_text IS NULL
UNION ALL
SELECT plan_id, instance_id, NULL, NULL, NULL, NULL, NULL, 'query_plan_analysis_error', 'CRITICAL',
       'Failed to analyze query plan: ' || left(error_text, 300),
       'Validate SQL syntax and permissions, then retry.'
FROM captures WHERE error_text IS NOT NULL
"""

_SUITE_FINDINGS = f"""(FROM (
    SELECT 1 AS step, 'slow_query' AS found_by, instance_id, rank AS place, {_FINDING_COLUMNS}
    FROM ({_build_slow_queries_sql(3, 50)})
    UNION ALL SELECT 2, 'index', instance_id, position, {_FINDING_COLUMNS} FROM ({CHECK_INDEX_HEALTH})
    UNION ALL SELECT 3, 'cache', instance_id, 1, {_FINDING_COLUMNS} FROM ({CHECK_CACHE_HIT_RATIO})
    UNION ALL SELECT 4, 'bloat', instance_id, rank, {_FINDING_COLUMNS} FROM ({DETECT_TABLE_BLOAT})
    UNION ALL SELECT 5, 'plan', instance_id, plan_id, {_FINDING_COLUMNS} FROM ({ANALYSE_QUERY_PLANS})
) WHERE check_name IS NOT NULL)"""

_LAST_LOG_ID = "(SELECT coalesce(max(log_id), 0) FROM diagnostic_log)"

RUN_DIAGNOSTICS = (
    f"SELECT instance_id, {_FINDING_COLUMNS}, found_by FROM {_SUITE_FINDINGS}"
)

FULL_DIAGNOSTIC_RUN = f"""
SELECT {_LAST_LOG_ID} + row_number() OVER (ORDER BY step, instance_id, place) AS log_id,
       instance_id, {_FINDING_COLUMNS}, {AS_OF} AS checked_at
FROM {_SUITE_FINDINGS}
"""

RESUME_DIAGNOSTIC_RUN = f"""
SELECT instance_id, severity, count(*) FILTER (step = 0) AS rows_before,
       count(*) FILTER (step <= 4) AS rows_at_stop, count(*) AS rows_after
FROM (SELECT instance_id, severity, 0 AS step FROM diagnostic_log
      UNION ALL SELECT instance_id, severity, step FROM {_SUITE_FINDINGS})
GROUP BY instance_id, severity
"""

FLEET_HEALTH_RANKING = f"""
WITH instances AS (
    SELECT instance_id FROM statement_stats UNION SELECT instance_id FROM table_stats
    UNION SELECT instance_id FROM index_stats UNION SELECT instance_id FROM table_catalog
    UNION SELECT instance_id FROM query_plans),
health AS (
    SELECT instance_id, count(*) FILTER (severity = 'CRITICAL') AS critical_count,
           count(*) FILTER (severity = 'WARN') AS warn_count,
           count(*) FILTER (severity = 'OK') AS ok_count,
           count(*) FILTER (severity != 'OK' AND step = 1) AS slow_query_issues,
           count(*) FILTER (severity != 'OK' AND step = 2) AS index_issues,
           count(*) FILTER (severity != 'OK' AND step = 3) AS cache_issues,
           count(*) FILTER (severity != 'OK' AND step = 4) AS bloat_issues,
           count(*) FILTER (severity != 'OK' AND step = 5) AS plan_issues
    FROM instances LEFT JOIN {_SUITE_FINDINGS} USING (instance_id) GROUP BY instance_id)
SELECT instance_id,
       row_number() OVER (ORDER BY critical_count DESC, warn_count DESC, instance_id) AS rank,
       * EXCLUDE (instance_id)
FROM health
"""

APPEND_FINDINGS = f"""
FROM diagnostic_log
UNION ALL
SELECT {_LAST_LOG_ID} + row_number() OVER (ORDER BY checked_at, plan_id), instance_id, {_FINDING_COLUMNS},
       checked_at
FROM (SELECT *, unnest([{AS_OF}, {AS_OF} + INTERVAL 1 HOUR]) AS checked_at
      FROM ({ANALYSE_QUERY_PLANS}) WHERE severity = 'CRITICAL')
"""

FINDINGS_HISTORY = (
    f"SELECT row_number() OVER ({_NEWEST_FIRST}) AS position, * FROM diagnostic_log"
)

SEVERITY_SUMMARY = """
SELECT instance_id, severity,
       row_number() OVER (PARTITION BY instance_id ORDER BY severity NULLS LAST)::INT AS position,
       count(*) AS finding_count
FROM diagnostic_log GROUP BY instance_id, severity
"""

CRITICAL_FINDINGS = "FROM diagnostic_log WHERE severity = 'CRITICAL'"

ACTIONABLE_FINDINGS = f"""
SELECT log_id, instance_id,
       row_number() OVER (PARTITION BY instance_id {_NEWEST_FIRST})::INT AS rank, {_FINDING_COLUMNS}
FROM diagnostic_log WHERE severity != 'OK' QUALIFY rank <= 20
"""

WRITE_FINDINGS_REPORT = rf"""
SELECT DISTINCT instance_id, 6 AS section, 0 AS ordinal, '6. DIAGNOSTIC SUMMARY' AS line
FROM diagnostic_log
UNION ALL SELECT instance_id, 6, position, concat(severity, ' | ', finding_count)
FROM ({SEVERITY_SUMMARY})
UNION ALL SELECT DISTINCT instance_id, 7, 0, '7. CRITICAL AND WARN FINDINGS' FROM diagnostic_log
UNION ALL SELECT instance_id, 7, rank, regexp_replace(
    concat(check_name, ' | ', severity, ' | ', finding, ' | ', recommendation), '[\r\n]', ' ', 'g')
FROM ({ACTIONABLE_FINDINGS})
"""

SINGLE_CHECK_REPORTS = rf"""
WITH remarks AS (
    SELECT plan_id, list('[' || level || '] ' || message ORDER BY position) AS remarks
    FROM ({PLAN_INTERPRETATION}) GROUP BY plan_id),
paragraphs AS (
    SELECT instance_id, 3 AS section, 0 AS place, [
        'Table  Cache Hit Ratio : ' || split_part(finding, ' ', 3),
        'Index  Cache Hit Ratio : ' || split_part(finding, ' ', 7),
        concat('Overall Cache Hit      : ', overall_pct, '% - Status: ', severity),
        'Target: >= 99%'] AS lines
    FROM ({CHECK_CACHE_HIT_RATIO})
    UNION ALL SELECT instance_id, 4, rank, [concat(
        'Table: ', table_name, '  Live: ', live_rows, '  Dead: ', dead_rows, '  Bloat: ', bloat_pct,
        '%  Last Vacuum: ',
        coalesce(strftime({to_utc("vacuumed_at")}, '%Y-%m-%d %H:%M:%S+00'), 'Never'))]
    FROM ({DETECT_TABLE_BLOAT})
    UNION ALL SELECT instance_id, 5, plan_id,
        ['Query: ' || left(query_text, 200), '--- EXECUTION PLAN ---'] || if(
            error_text IS NOT NULL, [finding],
            [x FOR x IN regexp_split_to_array(coalesce(plan_text, ''), '\r?\n') IF x != '']
                || ['--- INTERPRETATION ---'] || remarks)
    FROM (SELECT DISTINCT * FROM query_plans)
    JOIN (SELECT plan_id, finding FROM ({ANALYSE_QUERY_PLANS})) USING (plan_id)
    LEFT JOIN remarks USING (plan_id))
SELECT DISTINCT instance_id, section, 0 AS ordinal,
       ['3. CACHE HIT RATIO', '4. TABLE BLOAT', '5. QUERY PLAN - BEFORE INDEX'][section - 2] AS line
FROM paragraphs
UNION ALL SELECT instance_id, section,
       row_number() OVER (PARTITION BY instance_id, section ORDER BY place, number)::INT,
       regexp_replace(line, '[\r\n]', ' ', 'g')
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM paragraphs)
"""

_DATED_LOG = f"""(
    SELECT *, {to_utc("checked_at")}::DATE AS run_day FROM diagnostic_log
    WHERE checked_at IS NOT NULL)"""

FINDINGS_RUN_DIFF = f"""
WITH graded AS (
    SELECT *, dense_rank() OVER (PARTITION BY instance_id ORDER BY run_day DESC) AS back,
           list_position(['OK', 'WARN', 'CRITICAL'], severity) AS level
    FROM {_DATED_LOG} WHERE severity IS NOT NULL QUALIFY back <= 2),
spans AS (
    SELECT instance_id, min(run_day) AS previous_day, max(run_day) AS latest_day
    FROM graded GROUP BY instance_id HAVING max(back) = 2),
checks AS (
    SELECT instance_id, check_name, arg_max(severity, level) FILTER (back = 2) AS previous_severity,
           arg_max(severity, level) FILTER (back = 1) AS latest_severity
    FROM graded GROUP BY instance_id, check_name)
SELECT instance_id, check_name, previous_day, latest_day, previous_severity, latest_severity,
       CASE coalesce(previous_severity, 'OK') || '>' || coalesce(latest_severity, 'OK')
           WHEN 'OK>WARN' THEN 'new' WHEN 'OK>CRITICAL' THEN 'new'
           WHEN 'WARN>OK' THEN 'resolved' WHEN 'CRITICAL>OK' THEN 'resolved'
           WHEN 'WARN>CRITICAL' THEN 'worse' WHEN 'CRITICAL>WARN' THEN 'better'
           ELSE 'same' END AS change
FROM checks JOIN spans USING (instance_id)
"""

FINDING_STREAKS = f"""
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY instance_id ORDER BY run_day) AS day_no,
           max(run_day) OVER (PARTITION BY instance_id) AS latest_day
    FROM {_DATED_LOG}),
warned AS (
    SELECT *, day_no - dense_rank() OVER (PARTITION BY instance_id, check_name ORDER BY run_day)
        AS streak
    FROM numbered WHERE severity != 'OK')
SELECT instance_id, check_name, min(run_day) AS first_day, max(run_day) AS last_day,
       count(DISTINCT run_day)::INT AS run_days, count(*) AS findings,
       if(bool_or(severity = 'CRITICAL'), 'CRITICAL', 'WARN') AS worst_severity,
       bool_or(run_day = latest_day) AS is_open
FROM warned GROUP BY instance_id, check_name, streak
"""
