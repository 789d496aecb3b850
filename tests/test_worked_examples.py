"""Small test cases with hand-computed results. All statements and plans are synthetic."""

from decimal import Decimal

import pytest

from dbvitals.cli import all_jobs
from dbvitals.sources.schemas import TABLES
from tests.rows import NOW, ago, append_input_file, node, values


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given rows, with all other tables empty, and return its sorted rows."""

    def run_job(job_name, **tables):
        for table_name in TABLES:
            append_input_file(tmp_path, table_name, tables.get(table_name, ()))
        result_df = all_jobs()[job_name](spark, str(tmp_path))
        return values(result_df, *result_df.columns)

    return run_job


def rows(columns, *records):
    return [dict(zip(columns.split(), row, strict=True)) for row in records]


def day(days_ago):
    return ago(days=days_ago).date()


def test_findings_run_diff(run):
    log = rows(
        "check_name severity checked_at",
        ("older", "WARN", ago(days=9)),
        ("a", "WARN", ago(days=5)),
        ("b", "CRITICAL", ago(days=5)),
        ("a", "OK", ago(days=2)),
        ("a", "CRITICAL", ago(days=1, hours=1)),
        ("c", "WARN", ago(days=2)),
        ("ungraded", None, NOW),
    )
    assert run("findings_run_diff", diagnostic_log=log) == [
        (1, "a", day(5), day(2), "WARN", "CRITICAL", "worse"),
        (1, "b", day(5), day(2), "CRITICAL", None, "resolved"),
        (1, "c", day(5), day(2), None, "WARN", "new"),
    ]


def test_finding_streaks(run):
    severity_history = [
        ("WARN", 9),
        ("CRITICAL", 6),
        ("WARN", 6),
        ("OK", 5),
        ("WARN", 1),
    ]
    log = [
        {"severity": severity, "checked_at": ago(days=n)}
        for severity, n in severity_history
    ]
    assert run("finding_streaks", diagnostic_log=log) == [
        (1, "x", day(9), day(6), 2, 3, "CRITICAL", False),
        (1, "x", day(1), day(1), 1, 1, "WARN", True),
    ]


def test_fleet_health_ranking(run):
    assert run(
        "fleet_health_ranking",
        statement_stats=rows("calls total_exec_time", (3, 1800), (3, 150), (2, 9000)),
        table_stats=[{"instance_id": 2, "n_live_tup": 200, "n_dead_tup": 50}],
        table_catalog=[{"instance_id": 3}],
        query_plans=[{"plan_text": "Seq Scan"}],
    ) == [
        (1, 2, 0, 2, 1, 1, 0, 0, 0, 1),
        (2, 1, 1, 1, 0, 0, 0, 1, 1, 0),
        (3, 3, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_fleet_statement_ranking(run):
    stats = rows(
        "instance_id query_text calls total_exec_time captured_at",
        (1, "a", 1, 10.004, NOW),
        (2, "a", 3, 19.995, NOW),
        (2, "A", 3, 10.0, NOW),
        (2, "idle", 0, 99.0, NOW),
        (2, "gone", 1, 99.0, ago(days=1)),
    )
    assert run("fleet_statement_ranking", statement_stats=stats) == [
        ("A", 2, 1, 3, Decimal(10), Decimal("3.33"), 1.0),
        ("a", 1, 2, 4, Decimal(30), Decimal("7.5"), 0.75),
    ]


def test_fleet_droppable_indexes(run):
    stats = rows(
        "instance_id indexrelid indexrelname idx_scan index_bytes captured_at",
        (1, 1, "idle", 0, 5, ago(days=1)),
        (1, 1, "idle", 0, 10, NOW),
        (2, 1, "idle", 0, 20, NOW),
        (1, 2, "reset", 4, 1, ago(days=1)),
        (1, 2, "reset", 0, 1, NOW),
        (1, 3, "t_pkey", 0, 1, NOW),
        (1, 4, "gone", 0, 1, ago(days=1)),
    )
    assert run("fleet_droppable_indexes", index_stats=stats) == [
        ("public", "x", "idle", 2, 30, ago(days=1))
    ]


def test_statement_interval_deltas(run):
    stats = rows(
        "query_id calls total_exec_time captured_at",
        (1, 2, 50.0, ago(days=1)),
        (1, 10, 100.0, ago(days=5)),
        (1, 14, 120.0, ago(days=2)),
        (1, 2, 50.0, NOW),
    )
    assert run("statement_interval_deltas", statement_stats=stats) == [
        (1, 1, ago(days=2), ago(days=5), False, 4, 20.0, 0, 0, 0, 5.0),
        (1, 1, ago(days=1), ago(days=2), True, 2, 50.0, 0, 0, 0, 25.0),
        (1, 1, NOW, ago(days=1), False, 0, 0.0, 0, 0, 0, None),
    ]


def test_statement_regressions(run):
    log = 5 * rows(
        "query_text exec_ms started_at",
        ("worse 1", 10.0, ago(days=14)),
        ("worse 2", 25.0, ago(days=7)),
        ("worse 3", 999.0, NOW),
        ("just twice", 10.0, ago(days=8)),
        ("just twice", 20.0, ago(days=1)),
    )
    assert run("statement_regressions", query_log=log) == [
        (1, "worse ?", 5, 5, 10.0, 25.0, 2.5)
    ]


def test_slow_queries_from_log(run):
    log = 5 * rows(
        "query_text exec_ms shared_blks_hit shared_blks_read",
        ("a 'x'", 500.005, 2, 1),
        ("b 7", 100.0, None, None),
        ("c", 99.999, 1, 1),
    )
    assert run("slow_queries_from_log", query_log=log) == [
        (1, "a ?", 1, 5, Decimal("500.01"), Decimal("66.67"), "WARN"),
        (1, "b ?", 2, 5, Decimal(100), None, "OK"),
    ]


def test_slow_queries_with_plans(run):
    slow_query = {"calls": 5, "total_exec_time": 500, "captured_at": ago(days=1)}
    plans = rows(
        "query_id plan_text captured_at",
        (1, "Seq Scan", ago(days=1)),
        (1, "bitmap index scan", ago(days=1)),
        (1, "Index Scan", NOW),
    )
    assert run(
        "slow_queries_with_plans",
        statement_stats=[slow_query, slow_query],
        query_plans=plans,
    ) == [
        (1, 1, 100.0, 2, ago(days=1), "bitmap"),
        (1, 2, 100.0, None, None, None),
    ]


def test_relation_sizes(run):
    files = rows("indexrelname file_size", (None, 1024), (None, 0), ("i", 9728))
    assert run("relation_sizes", relation_files=files) == [
        (1, "public", "x", None, 3, 10752, "11 kB"),
        (1, "public", "x", "i", 1, 9728, "9728 bytes"),
    ]


def test_cache_miss_tables(run):
    tables = rows(
        "relname heap_blks_hit heap_blks_read", ("a", 6, 1), ("b", 0, 1), ("c", 5, 0)
    )
    indexes = rows("relid idx_blks_hit idx_blks_read", (1, 0, 1), (9, 0, 50))
    assert run("cache_miss_tables", table_stats=tables, index_stats=indexes) == [
        (1, 1, 1, "a", 6, 2, Decimal(75), Decimal("66.67")),
        (1, 2, 2, "b", 0, 1, Decimal(0), Decimal("33.33")),
    ]


def test_cache_hit_trend(run):
    stats = rows(
        "relid heap_blks_hit heap_blks_read captured_at",
        (1, 100, 100, ago(days=2)),
        (1, 199, 101, ago(days=1)),
        (1, 300, 100, NOW),
        (2, 999, 999, NOW),
    )
    assert run("cache_hit_trend", table_stats=stats) == [
        (1, "table", ago(days=1), 99, 1, Decimal(99), "OK"),
        (1, "table", NOW, 300, 100, Decimal(75), "CRITICAL"),
    ]


def test_plan_metrics(run):
    full_plan = (
        "Rows Removed by Filter: 5\r\nRows Removed by Join Filter: 7\nrows removed by filter: 6\n"
        "Planning Time: 0.5 ms\nExecution Time: 12 ms"
    )
    plans = [
        {"plan_text": full_plan},
        {"plan_text": full_plan[:-1]},
        {},
        {"error_text": "failed"},
    ]
    assert run("plan_metrics", query_plans=plans) == [
        (1, 1, 0, 0.5, 12.0, 11),
        (2, 1, 0, 0.5, None, 11),
        (3, 1, 0, None, None, 0),
    ]


def test_plan_sort_spills(run):
    plan_texts = [
        "Sort Method: quicksort  Memory: 999kB",
        "Sort Method: external  Disk: 8kB\nsort method: external  disk: 30kb",
        "Sort Method: external  Disk: 30kB\nSort Method: external  Disk: 77",
    ]
    plans = [{"plan_text": text} for text in plan_texts]
    assert run("plan_sort_spills", query_plans=plans) == [(1, 4, 3, 2, 68, 30, 2)]


def test_plan_row_misestimates(run):
    scans = [("Seq Scan on a", 30), ("Seq Scan on a", 0), ("Seq Scan on b", 29)]
    scans.append(("Bitmap Index Scan on c", 999))
    plans = [
        {"plan_text": node(0, label, rows=count, loops=5)} for label, count in scans
    ]
    assert run("plan_row_misestimates", query_plans=plans) == [
        (1, "a", 2, 1, 1, 10.0, 1)
    ]


def test_plan_access_changes(run):
    plans = rows(
        "plan_text captured_at",
        ("Seq Scan", NOW),
        ("Result", ago(days=3)),
        ("Index Scan", ago(days=2)),
        ("Index Only Scan", ago(days=2)),
    )
    assert run("plan_access_changes", query_plans=plans) == [
        (1, 1, 0, NOW, 4, "index", "seq", True),
        (3, 1, 0, ago(days=2), 2, "other", "index", False),
    ]


def test_missing_index_candidates(run):
    def build_scan(table_name, loops, rows_removed):
        line = node(0, f"Parallel Seq Scan on {table_name}", loops=loops)
        return {"plan_text": f"{line}\n  Rows Removed by Filter: {rows_removed}"}

    assert run(
        "missing_index_candidates",
        query_plans=[
            build_scan("a", 3, 20),
            build_scan("a", 1, 0),
            build_scan("b", 1, 70),
            build_scan("c", 1, 10),
        ],
        table_stats=[{"relname": "a", "seq_scan": 11, "idx_scan": 0}],
        table_catalog=[{"tablename": "a"}],
    ) == [(1, "a", 2, 2, 60, 40, True), (1, "b", 1, 1, 70, 10, False)]


def test_compare_plans(run):
    plans = rows(
        "query_id phase plan_text",
        (1, "before", "Seq Scan\nExecution Time: 99 ms"),
        (1, "before", "Seq Scan\nExecution Time: 16 ms"),
        (1, "after", "Index Scan\nExecution Time: 0.5 ms"),
        (2, "before", "Seq Scan"),
    )
    assert run("compare_plans", query_plans=plans) == [
        (1, 1, 2, 3, "seq", "index", 16.0, 0.5, 32.0)
    ]


def test_analyze_tables(run):
    customers = rows(
        "full_name is_premium created_at",
        ("b", True, ago(microseconds=1)),
        ("Z", False, None),
        ("b", None, None),
    )
    profile = {
        row[:2]: row[2:] for row in run("analyze_tables", shop_customers=customers)
    }
    assert profile["shop_customers", "full_name"] == (3, 0, 2, "Z", "b")
    assert profile["shop_customers", "is_premium"] == (3, 1, 2, "false", "true")
    assert profile["shop_customers", "created_at"] == (
        3,
        2,
        1,
        *["2025-06-30 23:59:59"] * 2,
    )
    assert profile["shop_orders", "total_amount"] == (0, 0, 0, None, None)


def test_forecast_table_growth(run):
    sizes = {1: (100, 110, 120), 2: (90, 60, 30), 3: (7, 7, 7), 4: (1, 2)}
    stats = [
        {"relid": relid, "total_bytes": size, "captured_at": ago(days=days)}
        for relid, history in sizes.items()
        for days, size in enumerate(reversed(history))
    ]
    assert run("forecast_table_growth", table_stats=stats) == [
        (1, 1, "x", 3, 120, pytest.approx(10), pytest.approx(420)),
        (1, 2, "x", 3, 30, pytest.approx(-30), 0),
        (1, 3, "x", 3, 7, 0, 7),
    ]
