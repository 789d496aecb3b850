"""Tests for seed data generation: fixed values, distributions and independence of partitioning."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException

from dbvitals.shop import jobs, seed
from dbvitals.sources.readers import read_table
from tests.rows import NOW, table


def to_sorted_pandas(df):
    return df.orderBy(df.columns[0]).toArrow().to_pandas()


def assert_rounded_uniform(samples, low, high):
    """Assert that `samples` follow Uniform(`low`, `high`) rounded to the nearest integer."""
    samples = np.sort(np.asarray(samples, dtype=float))
    support = np.arange(low, high + 1)
    expected_cdf = np.minimum((support + 0.5 - low) / (high - low), 1)
    empirical_cdf = np.searchsorted(samples, support, side="right") / len(samples)
    assert low <= samples[0] and samples[-1] <= high and (samples % 1 == 0).all()
    assert np.abs(empirical_cdf - expected_cdf).max() <= 2.5 / np.sqrt(len(samples))


def days_ago(timestamps):
    return (NOW - timestamps).dt.total_seconds() / 86400


def test_seed_customers(spark, data_dir):
    customers = to_sorted_pandas(jobs.seed_customers(spark, data_dir))
    count = read_table(spark, data_dir, "shop_customers").count()
    assert list(customers.customer_id) == list(range(1, count + 1))
    assert customers.email[11] == "customer12@example.com"
    assert customers.full_name[11] == "Customer 12"
    assert list(customers.country[:6]) == [
        "USA",
        "India",
        "Germany",
        "Brazil",
        "Japan",
        "USA",
    ]
    assert abs(customers.is_premium.mean() - 0.22) <= 2.5 / np.sqrt(count)
    assert_rounded_uniform(days_ago(customers.created_at), 0, 365)


def test_seed_products(spark, data_root):
    products = to_sorted_pandas(jobs.seed_products(spark, str(data_root / "sf0.1")))
    assert list(products.category[[0, 7, 8]]) == [
        "Electronics",
        "Grocery",
        "Electronics",
    ]
    assert products.product_name[0] == "Product 1" and not products.isna().any().any()
    assert_rounded_uniform(products.price * 100, 500, 100_000)
    assert_rounded_uniform(products.stock_qty, 10, 500)
    assert_rounded_uniform(days_ago(products.created_at), 0, 365)


def test_seed_orders(spark, data_dir):
    orders = to_sorted_pandas(jobs.seed_orders(spark, data_dir))
    customers = to_sorted_pandas(
        read_table(spark, data_dir, "shop_customers")
    ).set_index("customer_id")
    products = to_sorted_pandas(read_table(spark, data_dir, "shop_products")).set_index(
        "product_id"
    )
    count = read_table(spark, data_dir, "shop_orders").count()
    assert list(orders.order_id) == list(range(1, count + 1))
    assert list(orders.unit_price) == list(products.price[orders.product_id])
    assert (orders.total_amount == orders.unit_price * orders.quantity).all()

    statuses = ["PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED"]
    random_fields = [
        (customers.index.get_indexer(orders.customer_id), len(customers) - 1),
        (products.index.get_indexer(orders.product_id), len(products) - 1),
        (orders.quantity - 1, 4),
        (orders.status.map(statuses.index), 4),
        (np.floor(days_ago(orders.order_date)), 180),
    ]
    for samples, high in random_fields:
        assert_rounded_uniform(samples, 0, high)
    correlations = np.corrcoef([samples for samples, _ in random_fields]) - np.eye(
        len(random_fields)
    )
    assert np.abs(correlations).max() < 4 / np.sqrt(count)


def test_generated_rows_depend_on_seed_but_not_partitioning(spark, monkeypatch):
    baseline = seed.generate_products(spark, 200).collect()
    monkeypatch.setattr(seed, "_ROWS_PER_TASK", 3)
    assert seed.generate_products(spark, 200).collect() == baseline
    assert seed.generate_products(spark, 200, seed=43).collect() != baseline


def test_order_total_overflow_raises(spark):
    products_df = table(spark, "shop_products", [{"price": Decimal("99999999.99")}])
    with pytest.raises(PySparkException, match="overflows"):
        seed.generate_orders(
            table(spark, "shop_customers", [{}]), products_df, 20
        ).collect()


def test_seeding_non_empty_table_raises(spark, data_dir, tmp_path):
    jobs.seed_products(spark, data_dir, out_dir=str(tmp_path))
    with pytest.raises(ValueError, match="already has rows"):
        jobs.seed_products(spark, data_dir, out_dir=str(tmp_path))


def test_seed_shop_database_creates_valid_job_input_from_scratch(spark, tmp_path):
    shop_dir = str(tmp_path / "shop")
    counts = {"customer_count": 4, "product_count": 3, "order_count": 200}
    summary_df = jobs.seed_shop_database(
        spark, str(tmp_path), **counts, out_dir=shop_dir
    )
    row_counts = dict(summary_df.select("table_name", "row_count").collect())
    assert row_counts == {
        "customers": 4,
        "products": 3,
        "orders": 200,
        "diagnostic_log": 0,
    }
    assert read_table(spark, shop_dir, "diagnostic_log").isEmpty()
    history = jobs.customer_order_history(spark, shop_dir, customer_id=2).collect()
    assert history and {row.email for row in history} == {"customer2@example.com"}
