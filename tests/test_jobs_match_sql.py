"""Check that every job expressible in SQL returns exactly the same rows as its reference query."""

import re

import pytest

from dbvitals.cli import all_jobs
from tests.comparison import assert_same_rows, run_sql, get_reference_sql
from tests.sessions import get_physical_plan

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
EMPTY_INPUT_ROW_COUNTS = {
    "approx_column_distinct": 20,
    "approx_order_histogram": 101,
    "lookup_rows_discarded": 4,
    "seed_shop_database": 27,
}
UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|collect_list|collect_set"
)

# Jobs most sensitive to ties, malformed text and data skew. The rest only run with --thorough.
EDGE_CASE_SMOKE_JOBS = (
    "all_customer_order_histories",
    "check_bounds",
    "check_not_null",
    "customer_order_history",
    "finding_streaks",
    "fleet_statement_ranking",
    "latency_anomalies",
    "partition_tree_bloat",
    "plan_access_changes",
    "plan_critical_path",
    "plan_metrics",
    "plan_nodes",
    "plan_sort_spills",
    "redundant_indexes",
    "repeated_statement_bursts",
    "run_diagnostics",
    "single_check_reports",
)
DIRTY_SAMPLE_SMOKE_JOBS = (
    "active_order_backlog",
    "rollup_statements",
    "unused_indexes",
)
EMPTY_TABLE_SMOKE_JOBS = (
    "approx_column_distinct",
    "approx_order_histogram",
    "check_cache_hit_ratio",
    "customer_order_history",
    "lookup_rows_discarded",
    "plan_scan_columns",
    "stream_slow_query_windows",
)


def build_test_params(job_names, smoke_jobs):
    return [
        pytest.param(x, marks=() if x in smoke_jobs else pytest.mark.thorough)
        for x in job_names
    ]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    expected = run_sql(get_reference_sql(JOBS[name]), data_dir)
    assert expected.num_rows > 0
    result_df = JOBS[name](spark, data_dir)
    assert_same_rows(result_df, expected)
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(result_df))


@pytest.mark.parametrize("name", build_test_params(JOBS_WITH_SQL, EDGE_CASE_SMOKE_JOBS))
def test_matches_sql_on_edge_cases_with_cluster_config(cluster, odd_dir, name):
    expected = run_sql(get_reference_sql(JOBS[name]), odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](cluster, odd_dir), expected)


@pytest.mark.parametrize(
    "name", build_test_params(JOBS_WITH_SQL, DIRTY_SAMPLE_SMOKE_JOBS)
)
def test_matches_sql_on_samples_with_nulls_and_duplicates(spark, data_root, name):
    dirty_dir = data_root / "odd"
    if not dirty_dir.is_dir():
        pytest.skip("the samples come without their dirty copy")
    assert_same_rows(
        JOBS[name](spark, str(dirty_dir)),
        run_sql(get_reference_sql(JOBS[name]), str(dirty_dir)),
    )


@pytest.mark.parametrize("name", build_test_params(JOBS, EMPTY_TABLE_SMOKE_JOBS))
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_SQL:
        assert_same_rows(result_df, run_sql(get_reference_sql(JOBS[name]), empty_dir))
    else:
        assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
