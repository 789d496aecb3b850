"""Tests that sketch-based estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from dbvitals.shop import jobs as shop
from dbvitals.telemetry import jobs as telemetry
from dbvitals.telemetry.sql import EXECUTIONS, TIMED_EXECUTIONS
from tests.comparison import run_sql
from tests.rows import values


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def column(sql, data_dir):
    return run_sql(sql, data_dir).column(0).to_pylist()


def assert_quantile(estimate, sorted_values, quantile, error):
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank, "the estimate is one of the values"
    assert upper_rank >= (quantile - error) * len(sorted_values) and lower_rank <= (
        quantile + error
    ) * len(sorted_values)


def assert_frequent_items(results, all_values, min_support):
    counts = Counter(value for value in all_values if value is not None)
    threshold = min_support * len(all_values)
    assert {row[0] for row in results} >= {
        value for value, n in counts.items() if n >= threshold
    }
    for value, estimate, row_count in results:
        assert (
            counts[value] >= threshold / 2
            and abs(estimate - counts[value]) <= threshold / 2
        )
        assert row_count == len(all_values)


def test_latency_percentiles(cluster, folder):
    latencies = defaultdict(list)
    sql = f"SELECT fingerprint, exec_ms FROM {TIMED_EXECUTIONS} ORDER BY exec_ms"
    for row in run_sql(sql, folder).to_pylist():
        latencies[row["fingerprint"]].append(row["exec_ms"])
    results = telemetry.approx_latency_percentiles(cluster, folder).collect()
    assert sorted(row.fingerprint for row in results) == sorted(latencies)
    for fingerprint, calls, *percentiles, max_ms in results:
        assert (calls, max_ms) == (
            len(latencies[fingerprint]),
            latencies[fingerprint][-1],
        )
        assert percentiles == sorted(percentiles)
        for estimate, quantile in zip(percentiles, (0.5, 0.95, 0.99), strict=True):
            assert_quantile(estimate, latencies[fingerprint], quantile, error=0.005)


def test_heavy_statements(cluster, folder):
    fingerprints = column(
        f"SELECT fingerprint FROM {EXECUTIONS} WHERE query_text IS NOT NULL", folder
    )
    assert_frequent_items(
        telemetry.approx_heavy_statements(cluster, folder).collect(),
        fingerprints,
        0.002,
    )


def test_common_values(cluster, folder):
    results = shop.approx_common_values(cluster, folder).collect()
    for name in ("customer_id", "product_id", "status"):
        column_results = [row[1:] for row in results if row.column_name == name]
        assert_frequent_items(
            column_results,
            column(f"SELECT {name}::TEXT FROM shop_orders", folder),
            0.005,
        )


def test_column_distinct(cluster, folder):
    results = shop.approx_column_distinct(cluster, folder).collect()
    assert len(results) == 20
    tables = {
        name: run_sql(f"FROM {name}", folder)
        for name in {row.table_name for row in results}
    }
    for row in results:
        column_values = tables[row.table_name][row.column_name]
        exact_distinct = len(column_values.drop_null().unique())
        assert (row.row_count, row.null_count) == (
            len(column_values),
            column_values.null_count,
        )
        assert abs(row.est_distinct - exact_distinct) <= max(0.05 * exact_distinct, 2)
        assert row.est_distinct <= row.row_count - row.null_count


def test_order_histogram(cluster, folder):
    histogram_df = shop.approx_order_histogram(cluster, folder)
    for bound_column, source_column in (
        ("date_bound", "order_date"),
        ("amount_bound", "total_amount"),
    ):
        sql = (
            f"SELECT {source_column} FROM shop_orders WHERE {source_column} IS NOT NULL"
        )
        sorted_values = sorted(column(sql, folder))
        bounds = values(histogram_df, bound_column, by="bound_no")
        assert len(bounds) == 101 and bounds == sorted(bounds)
        assert (bounds[0], bounds[-1]) == (sorted_values[0], sorted_values[-1])
        for percentile, bound in enumerate(bounds):
            assert_quantile(bound, sorted_values, percentile / 100, error=0.002)
