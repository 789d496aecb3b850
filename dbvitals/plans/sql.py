"""DuckDB reference queries used by the tests to verify the output of the plan jobs."""

from string import ascii_lowercase, ascii_uppercase

from dbvitals.functions.sql import latest_snapshot_sql
from dbvitals.telemetry.sql import SEQ_SCAN_TABLES


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
_COST = rf"\(cost={_NUMBER}\.\.({_NUMBER}) rows=([0-9]+) width=[0-9]+\)"
_ACTUAL = rf"\(actual time={_NUMBER}\.\.({_NUMBER}) rows=([0-9]+) loops=([0-9]+)\)"

CAPTURES = f"""(
    SELECT *, contains(folded, 'seq scan') AS has_seqscan,
           regexp_matches(folded, 'index (only )?scan') AS has_index,
           regexp_matches(folded, 'bitmap (heap|index) scan') AS has_bitmap,
           regexp_matches(folded, 'hash join|nested loop|merge join') AS has_join,
           contains(folded, 'sort') AS has_sort,
           CASE WHEN has_seqscan THEN 'seq' WHEN has_bitmap THEN 'bitmap'
                WHEN has_index THEN 'index' ELSE 'other' END AS path,
           TRY_CAST(regexp_extract(folded, 'execution time: ({_NUMBER}) ms', 1) AS DOUBLE) AS ms
    FROM (SELECT DISTINCT *, coalesce({_ascii_lower("plan_text")}, '') AS folded FROM query_plans))"""

READABLE_PLANS = f"(FROM {CAPTURES} WHERE error_text IS NULL AND plan_text IS NOT NULL)"

_LINES = f"""(
    SELECT *, regexp_matches(line, '{_COST}') AS is_node,
           (count(*) FILTER (regexp_matches(line, '{_COST}'))
               OVER (PARTITION BY plan_id ORDER BY line_no))::INT AS node_no
    FROM (SELECT plan_id, instance_id, unnest(string_split(plan_text, chr(10))) AS line,
                 generate_subscripts(string_split(plan_text, chr(10)), 1) AS line_no
          FROM {READABLE_PLANS}))"""


def _extract_number(pattern: str, group: int, sql_type: str) -> str:
    return f"TRY_CAST(regexp_extract(line, '{pattern}', {group}) AS {sql_type})"


def _word_after(keyword: str) -> str:
    return f"""replace(nullif(regexp_extract(label, ' {keyword} +([^ ]+)', 1), ''), '"', '')"""


_NODES = f"""(
    SELECT plan_id, instance_id, node_no, length(regexp_extract(line, '^ *')) AS indent,
           regexp_split_to_array(label, ' (using|on) ')[1] AS node_type,
           {_ascii_lower("node_type")} AS kind,
           {_word_after("using")} AS index_name, {_word_after("on")} AS relation,
           nullif({_extract_number(_COST, 1, "DOUBLE")}, 'inf') AS total_cost,
           {_extract_number(_COST, 2, "BIGINT")} AS est_rows,
           nullif({_extract_number(_ACTUAL, 1, "DOUBLE")}, 'inf') AS actual_ms,
           {_extract_number(_ACTUAL, 1, "DECIMAL(38,9)")} AS exact_ms,
           {_extract_number(_ACTUAL, 2, "BIGINT")} AS actual_rows, {_extract_number(_ACTUAL, 3, "BIGINT")} AS loops
    FROM (SELECT *, trim(regexp_replace(split_part(line, '(cost=', 1), '^ *->', ''), ' ') AS label
          FROM {_LINES} WHERE is_node))"""

_TABLE_SCANS = f"""(FROM {_NODES}
    WHERE relation IS NOT NULL AND contains(kind, 'scan') AND kind != 'bitmap index scan')"""

PLAN_INTERPRETATION = f"""
WITH plans AS (FROM {CAPTURES} WHERE error_text IS NULL),
remarks AS (
    SELECT plan_id, 1 AS step, 'seq' AS topic, 'WARN' AS level,
           'Sequential Scan detected on at least one node.' AS message FROM plans WHERE has_seqscan
    UNION ALL SELECT plan_id, 2, 'index', 'OK', 'Index access path detected.'
    FROM plans WHERE has_index
    UNION ALL SELECT plan_id, 3, 'bitmap', 'INFO', 'Bitmap access path detected.'
    FROM plans WHERE has_bitmap
    UNION ALL SELECT plan_id, 4, 'join', 'INFO', 'Join strategy detected (Hash/Nested/Merge).'
    FROM plans WHERE has_join
    UNION ALL
    SELECT plan_id, 5, 'sort', 'INFO', 'Sort node detected; validate work_mem for large sorts.'
    FROM plans WHERE has_sort
    UNION ALL SELECT plan_id, 6, 'no_scan', 'INFO', 'No scan node matched, inspect full plan text.'
    FROM plans WHERE path = 'other')
SELECT plan_id, topic, row_number() OVER (PARTITION BY plan_id ORDER BY step)::INT AS position,
       level, message
FROM remarks
"""

PLAN_METRICS = f"""
SELECT plan_id, instance_id, query_id,
       TRY_CAST(regexp_extract(folded, 'planning time: ({_NUMBER}) ms', 1) AS DOUBLE)
           AS planning_ms,
       ms AS execution_ms,
       coalesce(list_sum(TRY_CAST(regexp_extract_all(folded, 'rows removed by filter: ([0-9]+)', 1)
                                  AS BIGINT[])), 0)::BIGINT AS rows_removed
FROM {CAPTURES} WHERE error_text IS NULL
"""

PLAN_SORT_SPILLS = f"""
WITH found AS (
    SELECT instance_id, plan_id, regexp_extract({_ascii_lower("line")},
        'sort method: .*?(memory|disk): ([0-9]+)kb', ['medium', 'kb']) AS sort
    FROM {_LINES}),
sorts AS (
    SELECT instance_id, plan_id, sort.medium = 'disk' AS on_disk,
           if(on_disk, TRY_CAST(sort.kb AS BIGINT), NULL) AS kb
    FROM found WHERE sort.medium != '')
SELECT instance_id, count(*) AS sorts, count(*) FILTER (on_disk) AS disk_sorts,
       count(DISTINCT plan_id) FILTER (on_disk) AS spilling_plans,
       coalesce(sum(kb), 0)::BIGINT AS disk_kb, max(kb) AS max_disk_kb,
       first(plan_id ORDER BY kb DESC, plan_id) FILTER (kb IS NOT NULL) AS worst_plan_id
FROM sorts GROUP BY instance_id
"""

_TREE = f"""(
    WITH nodes AS {_NODES}
    SELECT *, (SELECT max(p.node_no) FROM nodes p WHERE p.plan_id = n.plan_id
               AND p.node_no < n.node_no AND p.indent < n.indent) AS parent_no
    FROM nodes n)"""

PLAN_NODES = f"""
SELECT plan_id, node_no, parent_no, node_type, index_name, relation, total_cost, est_rows,
       actual_ms, actual_rows, loops
FROM {_TREE}
"""

PLAN_CRITICAL_PATH = f"""
WITH RECURSIVE timed AS (
    SELECT *, exact_ms * loops AS ms FROM {_TREE} WHERE exact_ms * loops IS NOT NULL),
costliest AS (
    FROM timed
    QUALIFY row_number() OVER (PARTITION BY plan_id, parent_no ORDER BY ms DESC, node_no) = 1),
way AS (
    SELECT plan_id, 1 AS path_length, node_type AS path, node_no AS leaf_no,
           relation AS leaf_relation, ms::DOUBLE AS leaf_ms
    FROM timed WHERE node_no = 1
    UNION ALL
    SELECT w.plan_id, path_length + 1, path || ' > ' || node_type, node_no, relation, ms::DOUBLE
    FROM way w JOIN costliest c ON c.plan_id = w.plan_id AND c.parent_no = w.leaf_no)
FROM way QUALIFY path_length = max(path_length) OVER (PARTITION BY plan_id)
"""

PLAN_ROW_MISESTIMATES = f"""
WITH compared AS (
    SELECT *, greatest(est_rows, actual_rows, 1) / greatest(least(est_rows, actual_rows), 1)
        AS factor
    FROM {_TABLE_SCANS} WHERE est_rows IS NOT NULL AND actual_rows IS NOT NULL)
SELECT instance_id, relation, count(*) AS scan_nodes,
       count(*) FILTER (factor >= 10) AS misjudged_nodes,
       count(*) FILTER (factor >= 10 AND actual_rows > est_rows) AS underestimated_nodes,
       max(factor) AS worst_factor, first(plan_id ORDER BY factor DESC, plan_id) AS worst_plan_id
FROM compared GROUP BY instance_id, relation HAVING max(factor) >= 10
"""

MISSING_INDEX_CANDIDATES = f"""
WITH filters AS (
    SELECT plan_id, node_no, TRY_CAST(first(digits ORDER BY line_no) AS BIGINT) AS removed
    FROM (SELECT *, regexp_extract({_ascii_lower("line")}, 'rows removed by filter: ([0-9]+)', 1)
              AS digits
          FROM {_LINES} WHERE NOT is_node)
    WHERE digits != '' GROUP BY plan_id, node_no),
totals AS (
    SELECT instance_id, relation, count(DISTINCT plan_id) AS plans,
           sum(coalesce(removed, 0) * loops)::BIGINT AS rows_removed,
           sum(actual_rows * loops)::BIGINT AS rows_kept
    FROM {_TABLE_SCANS} LEFT JOIN filters USING (plan_id, node_no)
    WHERE kind IN ('seq scan', 'parallel seq scan') AND actual_rows + loops IS NOT NULL
    GROUP BY instance_id, relation)
SELECT instance_id, relation,
       row_number() OVER (PARTITION BY instance_id ORDER BY rows_removed DESC, relation) AS rank,
       plans, rows_removed, rows_kept,
       EXISTS (FROM ({SEQ_SCAN_TABLES}) s
               WHERE s.instance_id = m.instance_id AND s.tablename = m.relation) AS flagged_by_stats
FROM totals m WHERE rows_removed > rows_kept
"""

TABLE_JOIN_GROUPS = f"""
WITH RECURSIVE scans AS (SELECT DISTINCT instance_id, plan_id, relation FROM {_TABLE_SCANS}),
links AS (
    SELECT DISTINCT a.instance_id, a.relation, b.relation AS other
    FROM scans a JOIN scans b USING (plan_id)),
reach AS (
    FROM links
    UNION
    SELECT r.instance_id, r.relation, l.other
    FROM reach r JOIN links l ON l.instance_id = r.instance_id AND l.relation = r.other)
SELECT instance_id, relation, min(other) AS group_name, count(*) AS group_size
FROM reach GROUP BY instance_id, relation
"""

COMPARE_PLANS = f"""
WITH newest AS (
    FROM {READABLE_PLANS} QUALIFY row_number() OVER (
        PARTITION BY instance_id, query_id, phase ORDER BY captured_at DESC, plan_id DESC) = 1)
SELECT instance_id, query_id, b.plan_id AS before_plan_id, a.plan_id AS after_plan_id,
       b.path AS before_path, a.path AS after_path, b.ms AS before_ms, a.ms AS after_ms,
       b.ms / nullif(a.ms, 0) AS speedup
FROM newest b JOIN newest a USING (instance_id, query_id)
WHERE b.phase = 'before' AND a.phase = 'after'
"""

PLAN_ACCESS_CHANGES = f"""
WITH steps AS (
    SELECT plan_id, instance_id, query_id, captured_at, lag(plan_id) OVER life AS previous_plan_id,
           lag(path) OVER life AS old_path, path AS new_path
    FROM {READABLE_PLANS}
    WINDOW life AS (PARTITION BY instance_id, query_id ORDER BY captured_at, plan_id))
SELECT *, new_path = 'seq' AND old_path != 'other' AS is_regression
FROM steps WHERE old_path != new_path
"""

SLOW_QUERIES_WITH_PLANS = f"""
SELECT s.instance_id, s.query_id, total_exec_time / calls AS avg_ms, p.plan_id,
       p.captured_at AS plan_captured_at, p.path AS access_path
FROM {latest_snapshot_sql("statement_stats")} s
LEFT JOIN {READABLE_PLANS} p
    ON p.instance_id = s.instance_id AND p.query_id = s.query_id AND p.captured_at <= s.captured_at
WHERE calls >= 5 AND total_exec_time / calls >= 100
QUALIFY row_number() OVER (
    PARTITION BY s.instance_id, s.query_id ORDER BY p.captured_at DESC, p.plan_id DESC) = 1
"""
