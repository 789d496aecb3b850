"""Tests for the diagnostic run: logging, reporting, failure handling and reruns."""

from dataclasses import replace

import pytest

from dbvitals.findings import jobs, report, sql
from dbvitals.sources.readers import SourceError
from tests.rows import NOW, ago, append_input_file, read_latest_report, table, values

EXPECTED_REPORT = """\
[1/1] 1. SLOW QUERY ANALYSIS
[1/1] Statement 1 [WARN]: SELECT a FROM t
[1/1]   3 calls, 600.00 ms on average, 1800.00 ms in all
[1/1]   0.0 rows on average, cache hit 0%
[1/1] Slow statements logged: 1
[1/2] 2. INDEX HEALTH
[1/2] Indexes that were never scanned:
[1/2]   [WARN] Index i on t (16 kB) has never been scanned (schema public, size 16 kB)
[1/2] Tables read mostly by full scans:
[1/2] Most scanned indexes:
[1/2]   i on t: 0 scans, 16 kB
[1/3] 3. CACHE HIT RATIO
[1/3] Table  Cache Hit Ratio : 0%
[1/3] Index  Cache Hit Ratio : 0%
[1/3] Overall Cache Hit      : 0.00% - Status: CRITICAL
[1/3] Target: >= 99%
[1/4] 4. TABLE BLOAT
[1/4] Table: t  Live: 200  Dead: 50  Bloat: 25.00%  Last Vacuum: Never
[1/5] 5. QUERY PLAN - BEFORE INDEX
[1/5] Query: SELECT 1
[1/5] --- EXECUTION PLAN ---
[1/5] Seq Scan on t
[1/5]   Filter: a
[1/5] --- INTERPRETATION ---
[1/5] [WARN] Sequential Scan detected on at least one node.
[1/5] Query: SELECT 2
[1/5] --- EXECUTION PLAN ---
[1/5] Failed to analyze query plan: no entry
[1/6] 6. DIAGNOSTIC SUMMARY
[1/6] CRITICAL | 2
[1/6] WARN | 4
[1/7] 7. CRITICAL AND WARN FINDINGS
[1/7] query_plan_analysis_error | CRITICAL | Failed to analyze query plan: no entry | Validate"""

INPUT_ROWS = {
    "statement_stats": [
        {"query_text": "SELECT a\nFROM t", "calls": 3, "total_exec_time": 1800}
    ],
    "table_stats": [{"relname": "t", "n_live_tup": 200, "n_dead_tup": 50}],
    "index_stats": [{"relname": "t", "indexrelname": "i", "index_bytes": 16384}],
    "table_catalog": [{"tablename": "t"}],
    "query_plans": [
        {"query_text": "SELECT 1", "plan_text": "Seq Scan on t\r\n  Filter: a"},
        {"query_text": "SELECT 2", "error_text": "no\nentry"},
    ],
    "diagnostic_log": [{"log_id": 40, "instance_id": 2, "checked_at": ago(days=9)}],
}


@pytest.fixture(scope="module")
def inputs(spark):
    return {name: table(spark, name, rows) for name, rows in INPUT_ROWS.items()}


@pytest.fixture
def fleet(tmp_path):
    for name, rows in INPUT_ROWS.items():
        append_input_file(tmp_path / "fleet", name, rows)
    return str(tmp_path / "fleet")


def test_rerun_updates_report_for_new_thresholds_and_rejects_changed_input(
    spark, fleet, tmp_path
):
    def analyse(**options):
        row_count = jobs.analyse_slow_queries(
            spark, fleet, out_dir=str(tmp_path), **options
        ).count()
        return row_count, read_latest_report(tmp_path, "slow_query").splitlines()[-1]

    assert analyse() == (0, "[1/1] No slow statements found.")
    assert analyse(min_calls=3) == (1, "[1/1] Slow statements logged: 1")
    assert analyse() == (0, "[1/1] No slow statements found.")
    append_input_file(
        tmp_path / "fleet", "statement_stats", [{"query_id": 2, "calls": 9}]
    )
    with pytest.raises(
        SourceError, match="other data than the present statement_stats"
    ):
        analyse()
