"""DuckDB reference queries that the tests use to validate the telemetry jobs."""

from dbvitals.functions.sql import (
    AS_OF,
    grade_by_thresholds,
    grade_cache,
    hit_percent,
    latest_snapshot_sql,
    percent,
    divide_half_up,
    round_half_up,
    format_size,
)

_FINGERPRINT = r"""trim(regexp_replace(regexp_replace(regexp_replace(query_text,
    '''([^'']|'''')*(''|$)', '?', 'g'),
    '(^|[^A-Za-z0-9_$])[0-9]+(\.[0-9]+)?', '\1?', 'g'),
    '[ \t\n\v\f\r]+', ' ', 'g'), ' ')"""

EXECUTIONS = f"""(
    SELECT *, {_FINGERPRINT} AS fingerprint, {round_half_up("exec_ms", 3)} AS ms,
           CAST(ms * 1000 AS HUGEINT) AS micros
    FROM (SELECT DISTINCT * FROM query_log))"""

TIMED_EXECUTIONS = (
    f"(FROM {EXECUTIONS} WHERE query_text IS NOT NULL AND exec_ms IS NOT NULL)"
)

_NOT_PRIMARY_KEY = "NOT (length(indexrelname) > 4 AND ends_with(indexrelname, 'pkey'))"


def _build_ingestion_report_sql(source: str) -> str:
    return f"""
    SELECT '{source}' AS source, instance_id, sum(copies)::BIGINT AS rows_read,
           count(*) AS rows_stored, count(DISTINCT captured_at) AS snapshots,
           max(captured_at) AS latest_at, count(*) FILTER (captured_at = newest) AS current_rows
    FROM (SELECT *, max(captured_at) OVER (PARTITION BY instance_id) AS newest
          FROM (SELECT *, count(*) AS copies FROM {source} GROUP BY ALL))
    GROUP BY instance_id"""


INGEST_TELEMETRY_EXPORTS = f"""
{_build_ingestion_report_sql("statement_stats")} UNION ALL
{_build_ingestion_report_sql("table_stats")} UNION ALL
{_build_ingestion_report_sql("index_stats")} UNION ALL
SELECT 'table_catalog', instance_id, count(*), count(DISTINCT (schemaname, tablename)), 1, NULL,
       count(DISTINCT (schemaname, tablename))
FROM table_catalog GROUP BY instance_id
"""

MERGE_CURRENT_TABLE_STATS = """
SELECT instance_id, relid, captured_at,
       min(captured_at) OVER (PARTITION BY instance_id, relid) AS first_seen_at,
       schemaname, relname, seq_scan, idx_scan, n_live_tup, n_dead_tup, total_bytes,
       captured_at < max(captured_at) OVER (PARTITION BY instance_id) AS is_dropped
FROM table_stats
QUALIFY row_number() OVER (PARTITION BY instance_id, relid ORDER BY captured_at DESC) = 1
"""

FLEET_STATEMENT_RANKING = f"""
WITH costs AS (
    SELECT query_text, count(DISTINCT instance_id) AS instances, sum(calls)::BIGINT AS calls,
           sum({round_half_up("total_exec_time", 2)}) AS total_ms
    FROM {latest_snapshot_sql("statement_stats")} s
    WHERE query_text IS NOT NULL AND s.calls > 0 GROUP BY query_text)
SELECT query_text, row_number() OVER costliest AS rank, instances, calls, total_ms,
       {divide_half_up("total_ms * 100", "calls::HUGEINT * 100")} AS avg_ms,
       (sum(total_ms) OVER costliest)::DOUBLE / nullif(sum(total_ms) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM costs WINDOW costliest AS (ORDER BY total_ms DESC, query_text)
"""

STATEMENT_INTERVAL_DELTAS = """
WITH stats AS (SELECT DISTINCT * FROM statement_stats),
deltas AS (
    SELECT s.instance_id, s.query_id, s.captured_at, p.captured_at AS previous_at,
           s.calls < p.calls OR s.total_exec_time < p.total_exec_time OR s.row_count < p.row_count
               OR s.shared_blks_hit < p.shared_blks_hit OR s.shared_blks_read < p.shared_blks_read
               AS was_reset,
           s.calls - if(was_reset, 0, p.calls) AS calls,
           s.total_exec_time - if(was_reset, 0, p.total_exec_time) AS total_exec_time,
           s.row_count - if(was_reset, 0, p.row_count) AS row_count,
           s.shared_blks_hit - if(was_reset, 0, p.shared_blks_hit) AS shared_blks_hit,
           s.shared_blks_read - if(was_reset, 0, p.shared_blks_read) AS shared_blks_read
    FROM stats s ASOF JOIN stats p ON s.instance_id = p.instance_id AND s.query_id = p.query_id
        AND s.captured_at > p.captured_at)
SELECT *, total_exec_time / nullif(calls, 0) AS avg_ms FROM deltas
"""

ROLLUP_STATEMENTS = f"""
SELECT instance_id, fingerprint, count(*) AS calls, sum(exec_ms) AS total_exec_time,
       sum(coalesce(row_count, 0))::BIGINT AS row_count,
       sum(coalesce(shared_blks_hit, 0))::BIGINT AS shared_blks_hit,
       sum(coalesce(shared_blks_read, 0))::BIGINT AS shared_blks_read
FROM {TIMED_EXECUTIONS} GROUP BY instance_id, fingerprint
"""

SLOW_QUERIES_FROM_LOG = f"""
WITH statements AS (
    SELECT instance_id, fingerprint, count(*) AS calls, sum(micros) AS total_micros,
           sum(coalesce(shared_blks_hit, 0)) AS hits, sum(coalesce(shared_blks_read, 0)) AS misses
    FROM {TIMED_EXECUTIONS} GROUP BY instance_id, fingerprint)
SELECT instance_id, fingerprint,
       row_number() OVER (PARTITION BY instance_id
           ORDER BY total_micros * 1000000000000 // calls DESC, fingerprint)::INT AS rank,
       calls, {divide_half_up("total_micros", "calls * 1000")} AS avg_ms,
       {hit_percent("hits", "misses")} AS cache_hit_pct,
       {grade_by_thresholds("avg_ms", 500, 1000)} AS severity
FROM statements WHERE calls >= 5 AND total_micros >= 100000 * calls QUALIFY rank <= 15
"""

STATEMENT_REGRESSIONS = f"""
WITH weeks AS (
    SELECT instance_id, fingerprint, started_at >= TIMESTAMPTZ '2025-06-24 00:00:00+00' AS recent,
           count(*) AS calls, sum(micros) AS total_micros
    FROM {TIMED_EXECUTIONS}
    WHERE started_at >= TIMESTAMPTZ '2025-06-17 00:00:00+00' AND started_at < {AS_OF}
    GROUP BY ALL HAVING count(*) >= 5)
SELECT instance_id, fingerprint, e.calls AS earlier_calls, r.calls AS recent_calls,
       e.total_micros / 1000 / e.calls AS earlier_avg_ms,
       r.total_micros / 1000 / r.calls AS recent_avg_ms,
       recent_avg_ms / nullif(earlier_avg_ms, 0) AS slowdown
FROM weeks e JOIN weeks r USING (instance_id, fingerprint)
WHERE r.recent AND NOT e.recent AND r.total_micros * e.calls > 2 * e.total_micros * r.calls
"""

LATENCY_ANOMALIES = f"""
WITH executions AS {TIMED_EXECUTIONS},
medians AS (
    SELECT instance_id, fingerprint, list(ms ORDER BY ms)[(count(*) + 1) // 2] AS median_ms
    FROM executions GROUP BY instance_id, fingerprint HAVING count(*) >= 20),
spreads AS (
    SELECT instance_id, fingerprint, median_ms,
           list_sort(list(abs(ms - median_ms)))[(count(*) + 1) // 2] AS mad_ms
    FROM executions JOIN medians USING (instance_id, fingerprint)
    GROUP BY instance_id, fingerprint, median_ms)
SELECT exec_id, instance_id, fingerprint, ms AS exec_ms, median_ms, mad_ms
FROM executions JOIN spreads USING (instance_id, fingerprint)
WHERE mad_ms > 0 AND ms > median_ms + 10 * mad_ms
"""

REPEATED_STATEMENT_BURSTS = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY instance_id, session_id ORDER BY started_at, exec_id)
        - row_number() OVER (PARTITION BY instance_id, session_id, fingerprint
                             ORDER BY started_at, exec_id) AS burst
    FROM {EXECUTIONS} WHERE session_id IS NOT NULL AND query_text IS NOT NULL)
SELECT first(exec_id ORDER BY started_at, exec_id) AS first_exec_id, instance_id, session_id,
       fingerprint, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS calls,
       sum(coalesce(exec_ms, 0)) AS total_ms
FROM placed GROUP BY instance_id, session_id, fingerprint, burst HAVING count(*) >= 10
"""

LOCK_WAIT_ROOTS = """
WITH RECURSIVE executions AS (SELECT DISTINCT * FROM query_log),
queue AS (
    SELECT w.exec_id, w.instance_id, if(b.exec_id IS NULL, 'missing', 'resolved') AS outcome,
           w.blocked_by AS root_exec_id, 1 AS hops, b.query_text AS root_query_text
    FROM executions w
    LEFT JOIN executions b ON b.instance_id = w.instance_id AND b.exec_id = w.blocked_by
    WHERE w.blocked_by IS NOT NULL AND b.blocked_by IS NULL
    UNION ALL
    SELECT w.exec_id, w.instance_id, outcome, root_exec_id, hops + 1, root_query_text
    FROM queue q JOIN executions w ON w.instance_id = q.instance_id AND w.blocked_by = q.exec_id)
SELECT exec_id, instance_id, coalesce(outcome, 'deadlock') AS outcome, root_exec_id, hops,
       root_query_text
FROM executions LEFT JOIN queue USING (exec_id, instance_id) WHERE blocked_by IS NOT NULL
"""

UNUSED_INDEXES = f"""
SELECT instance_id, indexrelid,
       row_number() OVER (PARTITION BY instance_id ORDER BY index_bytes DESC, indexrelid) AS rank,
       schemaname, relname AS tablename, indexrelname AS indexname, index_bytes,
       {format_size("index_bytes")} AS index_size, idx_scan AS times_scanned
FROM {latest_snapshot_sql("index_stats")} WHERE idx_scan = 0 AND {_NOT_PRIMARY_KEY}
"""

SEQ_SCAN_TABLES = f"""
SELECT instance_id, relid,
       row_number() OVER (PARTITION BY instance_id ORDER BY seq_scan DESC, relid) AS rank,
       relname AS tablename, {format_size("total_bytes")} AS table_size, seq_scan, idx_scan
FROM {latest_snapshot_sql("table_stats")} t
WHERE schemaname = 'public' AND seq_scan > 10 AND idx_scan < seq_scan // 2 AND EXISTS (
    FROM table_catalog c
    WHERE c.instance_id = t.instance_id AND c.schemaname = 'public' AND c.tablename = t.relname)
"""

MOST_USED_INDEXES = f"""
SELECT instance_id, indexrelid,
       row_number() OVER (PARTITION BY instance_id ORDER BY idx_scan DESC, indexrelid)::INT AS rank,
       relname AS tablename, indexrelname AS indexname, idx_scan,
       {format_size("index_bytes")} AS size
FROM {latest_snapshot_sql("index_stats")} QUALIFY rank <= 10
"""

INDEX_USAGE = f"""
SELECT instance_id, indexrelid, indexrelname AS indexname, idx_scan, idx_tup_read, idx_tup_fetch
FROM {latest_snapshot_sql("index_stats")} WHERE indexrelname = 'idx_orders_customer_date_status'
"""

INDEXES_MATCHING = f"""
SELECT instance_id, indexrelid, indexrelname AS indexname, idx_scan,
       {format_size("index_bytes")} AS size
FROM {latest_snapshot_sql("index_stats")} WHERE regexp_matches(indexrelname, '(?s)^idx.orders')
"""

FLEET_DROPPABLE_INDEXES = f"""
WITH history AS (
    SELECT *, captured_at = max(captured_at) OVER (PARTITION BY instance_id) AS is_current
    FROM (SELECT DISTINCT * FROM index_stats))
SELECT schemaname, relname, indexrelname,
       count(DISTINCT instance_id) FILTER (is_current) AS instances,
       (sum(index_bytes) FILTER (is_current))::BIGINT AS reclaimable_bytes,
       min(captured_at) AS first_seen_at
FROM history WHERE {_NOT_PRIMARY_KEY}
GROUP BY schemaname, relname, indexrelname HAVING bool_and(idx_scan = 0) AND bool_or(is_current)
"""

_REVERSED_KEYS = "[if(k LIKE '% DESC', k[:-6], k || ' DESC') FOR k IN b.key_columns]"

REDUNDANT_INDEXES = f"""
WITH defined AS (SELECT DISTINCT * FROM index_definitions),
covers AS (
    SELECT instance_id, a.indexrelid AS wider, b.indexrelid, a.is_unique AS by_unique, b.is_unique
    FROM defined a JOIN defined b USING (instance_id, schemaname, relname)
    WHERE a.is_valid AND a.indexrelid != b.indexrelid
      AND a.key_columns[:len(b.key_columns)] IN (b.key_columns, {_REVERSED_KEYS})
      AND a.filter_column IS NOT DISTINCT FROM b.filter_column
      AND (a.filter_column IS NULL
           OR list_has_all(coalesce(a.filter_values, []), coalesce(b.filter_values, [])))),
compared AS (
    SELECT c.*, back.wider IS NOT NULL AS mutual FROM covers c LEFT JOIN covers back
    ON (back.instance_id, back.wider, back.indexrelid) = (c.instance_id, c.indexrelid, c.wider)),
redundant AS (
    SELECT DISTINCT instance_id, indexrelid FROM compared
    WHERE NOT is_unique AND (NOT mutual OR by_unique OR wider < indexrelid)),
kept AS (
    SELECT instance_id, indexrelid, min(wider) AS kept_indexrelid, arg_min(mutual, wider) AS mutual
    FROM compared SEMI JOIN redundant USING (instance_id, indexrelid)
    ANTI JOIN redundant r(instance_id, wider) USING (instance_id, wider) GROUP BY ALL)
SELECT instance_id, indexrelid, d.schemaname, d.relname, d.indexrelname,
       if(mutual, 'duplicate', 'covered') AS kind, kept_indexrelid, index_bytes, idx_scan
FROM kept JOIN defined d USING (instance_id, indexrelid)
LEFT JOIN {latest_snapshot_sql("index_stats")} USING (instance_id, indexrelid)
"""

RELATION_SIZES = f"""
WITH files AS (SELECT DISTINCT * FROM relation_files),
sizes AS (
    SELECT instance_id, schemaname, relname, indexrelname, count(*) AS file_count,
           sum(file_size)::BIGINT AS size_bytes
    FROM files WHERE indexrelname IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT instance_id, schemaname, relname, NULL, count(*), sum(file_size)::BIGINT
    FROM files GROUP BY instance_id, schemaname, relname)
SELECT *, {format_size("size_bytes")} AS size FROM sizes
"""

CACHE_MISS_TABLES = f"""
WITH traffic AS (
    SELECT instance_id, relid, t.relname,
           (heap_blks_hit + coalesce(sum(idx_blks_hit), 0))::BIGINT AS blocks_hit,
           (heap_blks_read + coalesce(sum(idx_blks_read), 0))::BIGINT AS blocks_read
    FROM {latest_snapshot_sql("table_stats")} t LEFT JOIN {latest_snapshot_sql("index_stats")} i USING (instance_id, relid)
    GROUP BY instance_id, relid, t.relname, heap_blks_hit, heap_blks_read),
ranked AS (
    SELECT *, sum(blocks_read) OVER (PARTITION BY instance_id) AS all_reads,
           row_number() OVER (PARTITION BY instance_id ORDER BY blocks_read DESC, relid) AS place
    FROM traffic)
SELECT instance_id, relid, place::INT AS rank, relname, blocks_hit, blocks_read,
       {hit_percent("blocks_hit", "blocks_read")} AS hit_pct,
       {percent("blocks_read", "all_reads", precision=5)} AS read_share_pct
FROM ranked WHERE place <= 10 AND blocks_read > 0
"""

CACHE_HIT_TREND = f"""
WITH objects AS (
    SELECT instance_id, 'table' AS kind, relid AS id, captured_at, heap_blks_hit AS hits,
           heap_blks_read AS misses FROM table_stats
    UNION
    SELECT instance_id, 'index', indexrelid, captured_at, idx_blks_hit, idx_blks_read
    FROM index_stats),
steps AS (
    SELECT *, hits - lag(hits) OVER life AS new_hits, misses - lag(misses) OVER life AS new_misses
    FROM objects WINDOW life AS (PARTITION BY instance_id, kind, id ORDER BY captured_at)),
intervals AS (
    SELECT instance_id, kind, captured_at,
           sum(if(least(new_hits, new_misses) < 0, hits, new_hits))::BIGINT AS blocks_hit,
           sum(if(least(new_hits, new_misses) < 0, misses, new_misses))::BIGINT AS blocks_read
    FROM steps WHERE new_hits IS NOT NULL GROUP BY ALL)
SELECT *, {hit_percent("blocks_hit", "blocks_read")} AS hit_pct,
       {grade_cache("hit_pct")} AS severity
FROM intervals
"""

VACUUM_BACKLOG = f"""
SELECT instance_id, relid, schemaname, relname, n_dead_tup AS dead_rows,
       {percent("n_dead_tup", "n_live_tup")} AS bloat_pct,
       {grade_by_thresholds("bloat_pct", 20, 50)} AS severity,
       greatest(last_vacuum, last_autovacuum) AS cleaned_at,
       row_number() OVER (PARTITION BY instance_id ORDER BY n_dead_tup DESC, relid) AS dead_rank
FROM {latest_snapshot_sql("table_stats")} WHERE n_live_tup > 100 QUALIFY bloat_pct > 20
"""

PARTITION_TREE_BLOAT = f"""
WITH RECURSIVE listed AS (SELECT DISTINCT * FROM table_catalog),
tree AS (
    SELECT instance_id, schemaname, tablename AS root_table, tablename AS relname, 0 AS depth
    FROM listed t WHERE NOT EXISTS (
        FROM listed p WHERE p.instance_id = t.instance_id AND p.schemaname = t.schemaname
                        AND p.tablename = t.parent_table)
    UNION ALL
    SELECT t.instance_id, t.schemaname, root_table, c.tablename, depth + 1
    FROM tree t JOIN listed c ON c.instance_id = t.instance_id AND c.schemaname = t.schemaname
                             AND c.parent_table = t.relname),
sums AS (
    SELECT instance_id, schemaname, root_table, count(DISTINCT relname) AS member_tables,
           max(depth) AS max_depth, coalesce(sum(n_live_tup), 0)::BIGINT AS live_rows,
           coalesce(sum(n_dead_tup), 0)::BIGINT AS dead_rows,
           coalesce(sum(total_bytes), 0)::BIGINT AS total_bytes
    FROM tree LEFT JOIN {latest_snapshot_sql("table_stats")} s USING (instance_id, schemaname, relname)
    GROUP BY instance_id, schemaname, root_table)
SELECT *, coalesce({percent("dead_rows", "live_rows")}, 0) AS bloat_pct FROM sums
"""
