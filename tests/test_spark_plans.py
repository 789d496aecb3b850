"""Tests for the jobs' physical plans: predicate pushdown, column pruning and shuffle counts."""

import re

import pytest

from dbvitals.cli import all_jobs
from dbvitals.session import configured
from tests.comparison import assert_same_rows, run_sql, get_reference_sql
from tests.sessions import get_physical_plan, list_scratch_dirs


def get_job_plan(spark, data_dir, job_name):
    return get_physical_plan(all_jobs()[job_name](spark, data_dir))


def test_order_history_pushes_down_filters_and_prunes_columns(spark, data_dir):
    plan = get_job_plan(spark, data_dir, "customer_order_history")
    assert plan.count("EqualTo(customer_id,500)") == 2
    assert (
        "EqualTo(status,DELIVERED)" in plan and "GreaterThanOrEqual(order_date" in plan
    )
    assert not re.search("ReadSchema: .*(unit_price|country|category)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "actionable_findings",
        "most_used_indexes",
        "slow_queries_from_log",
        "cache_miss_tables",
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_job_plan(spark, data_dir, name)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("orders_by_status", 0),
        ("critical_findings", 0),
        ("compare_plans", 1),
        ("plan_nodes", 1),
        ("plan_critical_path", 1),
        ("statement_interval_deltas", 1),
        ("repeated_statement_bursts", 1),
        ("latency_anomalies", 1),
        ("rollup_statements", 2),
    ],
)
def test_number_of_shuffles(spark, data_dir, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", get_job_plan(spark, data_dir, name), re.M))
        == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "customer_order_history",
        "recent_orders_by_status",
        "index_usage",
        "check_unique",
    ],
)
def test_large_table_lookups_write_no_scratch_data(cluster, data_dir, name):
    initial_dirs = list_scratch_dirs(cluster)
    assert all_jobs()[name](cluster, data_dir).count() > 0
    assert list_scratch_dirs(cluster) == initial_dirs


def test_skewed_customer_rows_are_numbered_without_window(cluster, odd_dir):
    job = all_jobs()["customer_order_history"]
    with configured(cluster, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        history_df = job(cluster, odd_dir)
    assert "Window" not in get_physical_plan(history_df)
    assert_same_rows(history_df, run_sql(get_reference_sql(job), odd_dir))


def test_unskewed_groups_are_numbered_by_one_window_without_extra_shuffle(
    cluster, data_dir
):
    initial_dirs = list_scratch_dirs(cluster)
    with configured(cluster, {"spark.sql.shuffle.partitions": "2"}):
        plan = get_job_plan(cluster, data_dir, "all_customer_order_histories")
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.M)
    assert [operators.count(op) for op in ("Window", "SortMergeJoin", "Exchange")] == [
        1,
        2,
        4,
    ]
    assert list_scratch_dirs(cluster) == initial_dirs


@pytest.mark.parametrize("name", ["lock_wait_roots", "table_join_groups"])
def test_graph_jobs_clean_up_intermediate_results(spark, data_dir, name):
    initial_dirs = list_scratch_dirs(spark)
    all_jobs()[name](spark, data_dir)
    assert len(list_scratch_dirs(spark) - initial_dirs) == 1


@pytest.mark.parametrize("name", ["approx_column_distinct", "approx_order_histogram"])
def test_sketches_preserve_scan_parallelism(spark, data_dir, name):
    assert "Coalesce" not in get_job_plan(spark, data_dir, name)
