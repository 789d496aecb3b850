"""Threshold boundary tests for the five checks, with hand-computed expected results."""

from dbvitals.telemetry import indexes, statements
from tests.rows import ago, table, values


def get_slow_query_findings(spark, rows):
    slow_queries_df = statements.slow_queries(table(spark, "statement_stats", rows))
    return statements.slow_query_findings(slow_queries_df)


def test_slow_query_requires_min_calls_and_min_unrounded_average(spark):
    cases = [(4, 100), (5, 100), (5, 99.999), (0, 0)]
    rows = [{"calls": calls, "total_exec_time": calls * avg} for calls, avg in cases]
    assert values(get_slow_query_findings(spark, rows), "check_name", "finding") == [
        ("slow_query_1", "Query averaging 100.00ms over 5 calls")
    ]


def test_slow_query_severity_uses_rounded_average(spark):
    rows = [
        {"calls": 5, "total_exec_time": 5 * avg}
        for avg in (500, 500.01, 1000.004, 1000.01)
    ]
    severities = values(get_slow_query_findings(spark, rows), "severity", by="query_id")
    assert severities == ["OK", "WARN", "WARN", "CRITICAL"]


def test_slow_query_recommendation_depends_on_cache_hit_ratio(spark):
    rows = [
        {
            "calls": 5,
            "total_exec_time": 900,
            "shared_blks_hit": hit,
            "shared_blks_read": read,
        }
        for hit, read in ((0, 0), (94, 6), (95, 5))
    ]
    recommendations = values(
        get_slow_query_findings(spark, rows), "recommendation", by="query_id"
    )
    assert [text.startswith("Low cache hit") for text in recommendations] == [
        True,
        True,
        False,
    ]


def test_slow_queries_are_limited_to_top_15_in_latest_snapshot(spark):
    rows = [{"calls": 5, "total_exec_time": 900}] * 16
    rows.append({"calls": 5, "total_exec_time": 9000, "captured_at": ago(days=1)})
    assert values(get_slow_query_findings(spark, rows), "query_id", by="rank") == list(
        range(1, 16)
    )


def test_unused_indexes_exclude_primary_keys_by_name(spark):
    names = ("t_pkey", "xpkey", "pkey", "t_PKEY", "t_email_key")
    stats_df = table(spark, "index_stats", [{"indexrelname": name} for name in names])
    assert values(indexes.unused_indexes(stats_df), "indexname", by="rank") == list(
        names[2:]
    )


def test_scan_heavy_table_thresholds_and_severity(spark):
    scan_counts = [(10, 0), (11, 4), (11, 5), (50, None), (1000, 0), (1001, 0)]
    rows = [
        {"relname": "t", "seq_scan": seq, "idx_scan": idx} for seq, idx in scan_counts
    ]
    rows.append({"relname": "unlisted", "seq_scan": 99, "idx_scan": 0})
    scan_heavy_df = indexes.scan_heavy_tables(
        table(spark, "table_stats", rows),
        table(spark, "table_catalog", [{"tablename": "t"}]),
    )
    assert values(
        indexes.seq_scan_findings(scan_heavy_df), "finding", "severity", by="relid"
    ) == [
        ("Table t has 11 sequential scans vs 4 index scans", "WARN"),
        ("Table t has 1000 sequential scans vs 0 index scans", "WARN"),
        ("Table t has 1001 sequential scans vs 0 index scans", "CRITICAL"),
    ]
