"""Tests for shop table writes and sorted copies. Names and addresses are synthetic."""

import re
from decimal import Decimal
from itertools import pairwise

import pytest

from dbvitals.operators.constraints import ConstraintError
from dbvitals.operators.inserts import insert_rows
from dbvitals.shop import jobs, loading, optimisation, orders
from dbvitals.shop.database import SHOP_TABLES, ShopDatabase
from dbvitals.shop.layout import active_orders_copy, clustered_orders_copy
from dbvitals.sources.readers import SourceError
from dbvitals.sources.schemas import CUSTOMERS, ORDERS
from tests.comparison import assert_same_rows, run_sql, get_reference_sql
from tests.rows import NOW, ago, append_input_file, read_latest_report, table, values


@pytest.fixture
def database(spark, tmp_path):
    return ShopDatabase(spark, str(tmp_path))


def test_order_history_date_range_is_inclusive(spark):
    dates = [
        NOW,
        ago(days=90),
        ago(days=90, microseconds=1),
        ago(microseconds=-1),
        None,
        NOW,
    ]
    order = {"customer_id": 500, "product_id": 1, "status": "DELIVERED"}
    orders_df = table(
        spark, "shop_orders", [order | {"order_date": date} for date in dates]
    )
    history_df = orders.customer_order_history(
        orders_df,
        table(spark, "shop_customers", [{"customer_id": 500}]),
        table(spark, "shop_products", [{}]),
    )
    assert values(history_df, "order_id", by="position") == [1, 6, 2]
    recent_df = orders.recent_orders_by_status(orders_df)
    assert values(recent_df, "order_id", by="position") == [5, 4, 1, 6, 2, 3]


def test_insert_fills_defaults_and_ids_and_rejects_entire_invalid_batch(
    spark, database
):
    def insert_customers(*emails):
        df = table(spark, "shop_customers", [{"email": email} for email in emails])
        insert_rows(
            customers_table, CUSTOMERS, df.select("email", "full_name", "country")
        )

    customers_table = database.adopt(
        CUSTOMERS, table(spark, "shop_customers", [{"customer_id": 7}])
    )
    insert_customers("b", "a")
    with pytest.raises(
        ConstraintError, match="email breaks bounds 1 .* email breaks unique 1"
    ):
        insert_customers("c", "a", "d" * 256)
    assert values(
        customers_table.read(), "customer_id", "email", "created_at", "is_premium"
    ) == [
        (7, "x", None, None),
        (8, "a", NOW, False),
        (9, "b", NOW, False),
    ]


def test_bootstrap_validates_foreign_keys_and_is_idempotent(spark, database):
    inputs = {spec.name: table(spark, spec.name, [{}]) for spec in SHOP_TABLES}
    orphan_df = table(spark, "shop_orders", [{"customer_id": 2}])
    with pytest.raises(ConstraintError, match="customer_id breaks foreign_key"):
        database.bootstrap(inputs | {"shop_orders": orphan_df})
    assert database.table(ORDERS).read().isEmpty()

    for _ in range(2):
        database.bootstrap(inputs)
    assert set(values(database.describe(), "row_count")) == {1}
    stats_df = spark.sql(f"DESCRIBE EXTENDED {database.name}.orders").filter(
        "col_name = 'Statistics'"
    )
    assert stats_df.first().data_type.endswith("1 rows")


def test_load_reports_rejected_batches_and_inserts_no_duplicates(spark, database):
    row = {
        "target_table": "customers",
        "omitted": ["customer_id"],
        "full_name": "",
        "country": "",
    }
    staged_rows = [
        row | {"batch_id": 1, "email": "twin"},
        row | {"batch_id": 1, "email": None},
        row | {"batch_id": 2, "email": "twin"},
        row | {"batch_id": 3, "email": "new"},
        row | {"batch_id": 3, "email": "own id", "customer_id": 50, "omitted": []},
        row | {"batch_id": 4, "email": "later"},
    ]
    for input_rows in (staged_rows[:5], staged_rows):
        loading.load_staged(
            database, CUSTOMERS, table(spark, "staged_rows", input_rows)
        )
    stored_rows = values(database.table(CUSTOMERS).read(), "customer_id", "email")
    assert stored_rows == [(50, "own id"), (51, "new"), (52, "later")]
    rejected_df = loading.rejections_table(database, "customers").read()
    assert values(rejected_df, *rejected_df.columns) == [
        (1, 2, "not_null", "email", None),
        (2, 3, "unique", "email", "twin"),
    ]


def test_merge_order_status_is_idempotent(spark, database):
    order = {"status": "PENDING", "total_amount": Decimal("9.99")}
    orders_table = database.adopt(ORDERS, table(spark, "shop_orders", [order] * 3))
    changes = [
        (1, "SHIPPED"),
        (1, None),
        (2, "PROCESSING"),
        (2, "shipped"),
        (9, "SHIPPED"),
    ]
    staged_rows = [
        {"target_table": "order_status", "order_id": n, "status": s} for n, s in changes
    ]
    for _ in range(2):
        loading.merge_order_status(database, table(spark, "staged_rows", staged_rows))
        assert values(orders_table.read(), "status", by="order_id") == [
            None,
            "PROCESSING",
            "PENDING",
        ]
    [update_path] = orders_table.updates()
    assert values(spark.read.parquet(update_path), "order_id") == [
        1,
        2,
    ] and orders_table.labels() == ["base"]
    assert set(values(orders_table.read(), "total_amount")) == {Decimal("9.99")}
    assert values(active_orders_copy(spark, database.folder).read(), "order_id") == [
        2,
        3,
    ]
    rejected_df = loading.rejections_table(database, "order_status").read()
    assert values(rejected_df, "row_id", "rule") == [(4, "domain"), (5, "foreign_key")]


def test_orders_are_not_reloaded_after_merge(spark, database):
    order = {"quantity": 1, "unit_price": Decimal(2), "total_amount": Decimal(2)}
    rows = [
        {"target_table": "orders", "omitted": ["order_id"], **order},
        {"target_table": "order_status", "order_id": 1, "status": "SHIPPED"},
    ]
    staged_df = table(spark, "staged_rows", rows)
    parent_tables = {
        name: table(spark, name) for name in ("shop_customers", "shop_products")
    }
    loading.load_staged(database, ORDERS, staged_df, parent_tables)
    loading.merge_order_status(database, staged_df)
    loading.load_staged(database, ORDERS, staged_df, parent_tables)
    assert values(spark.table(database.declare(ORDERS)), "status") == ["SHIPPED"]
    loading.load_staged(database, ORDERS, staged_df, parent_tables)
    assert values(database.table(ORDERS).read(), "order_id", "status") == [
        (1, "SHIPPED")
    ]


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        (jobs.write_clustered_orders, "true"),
        (jobs.write_active_orders, "status IN ('PENDING', 'PROCESSING')"),
    ],
)
def test_sorted_copy_contains_expected_orders_sorted_across_files(
    cluster, odd_dir, job, condition
):
    def sort_key(row):
        age = (
            NOW.timestamp() - row.order_date.timestamp()
            if row.order_date
            else float("-inf")
        )
        status_key = (row.status is None, row.status) if condition == "true" else ()
        return (row.customer_id is None, row.customer_id, age, *status_key)

    copy_df = job(cluster, odd_dir)
    expected = run_sql(f"FROM shop_orders WHERE {condition}", odd_dir)
    assert_same_rows(copy_df.drop("file_name", "row_in_file"), expected)
    stored_rows = copy_df.orderBy("file_name", "row_in_file").collect()
    assert all(sort_key(a) <= sort_key(b) for a, b in pairwise(stored_rows))
    assert len({row.file_name for row in stored_rows if row.customer_id == 500}) > 2


def test_lookups_on_sorted_copies_match_reference_sql(cluster, odd_dir, tmp_path):
    jobs.write_clustered_orders(cluster, odd_dir, out_dir=str(tmp_path))
    jobs.write_active_orders(cluster, odd_dir, out_dir=str(tmp_path))
    for lookup in (
        jobs.customer_order_history,
        jobs.orders_by_customer,
        jobs.active_order_backlog,
    ):
        result_df = lookup(cluster, odd_dir, copy_dir=str(tmp_path))
        assert_same_rows(result_df, run_sql(get_reference_sql(lookup), odd_dir))


def test_sorted_copy_is_created_once_and_can_be_rebuilt_or_dropped(spark, tmp_path):
    first_df, second_df = (
        table(spark, "shop_orders", [{"customer_id": n}]) for n in (1, 2)
    )
    sorted_copy = clustered_orders_copy(spark, str(tmp_path))
    sorted_copy.create(first_df, "one state")
    sorted_copy.create(second_df, "another")
    assert values(sorted_copy.read(), "customer_id") == [1]
    sorted_copy.rebuild(second_df, "another")
    assert (
        values(sorted_copy.of_customer(2), "customer_id") == [2]
        and sorted_copy.of_customer(1).isEmpty()
    )
    sorted_copy.drop()
    assert not sorted_copy.exists()
    with pytest.raises(SourceError, match="no sorted copy"):
        sorted_copy.of_customer(2)


def test_lookup_optimisation_reports_far_fewer_orders_read(spark, data_root, tmp_path):
    jobs.optimise_order_lookup(spark, str(data_root / "sf0.1"), out_dir=str(tmp_path))
    report = read_latest_report(tmp_path, "optimisation")
    read_before, read_after = map(int, re.findall(r"ms, (\d+) orders read", report))
    assert read_before > 10 * read_after > 0
    assert re.search(r"instance \d+, idx.orders.*: \d+ scans, \d+ \w+\n$", report)


def test_lookup_optimisation_handles_unknown_customer(spark, database):
    database.adopt(ORDERS, table(spark, "shop_orders", [{"customer_id": 1}]))
    assert optimisation.optimise_order_lookup(
        database, table(spark, "index_stats")
    ).isEmpty()


@pytest.fixture
def shop(tmp_path):
    """Write two customers with one order each, plus a staged new order and status update."""
    order = {"product_id": 1, "order_date": NOW}
    amounts = {"quantity": 1, "unit_price": Decimal(2), "total_amount": Decimal(2)}
    new_order = {
        "target_table": "orders",
        "order_id": 3,
        "customer_id": 7,
        "status": "PENDING",
    }
    tables = {
        "shop_orders": [
            order | {"customer_id": 500, "status": "DELIVERED"},
            order | {"customer_id": 7, "status": "PENDING"},
        ],
        "shop_customers": [{"customer_id": 500}, {"customer_id": 7}],
        "shop_products": [{}],
        "staged_rows": [
            order | amounts | new_order,
            {"target_table": "order_status", "order_id": 2, "status": "DELIVERED"},
        ],
        "index_stats": [
            {"indexrelname": "idx_orders_customer_date_status", "idx_scan": 3}
        ],
    }
    for name, rows in tables.items():
        append_input_file(tmp_path / "shop", name, rows)
    return str(tmp_path / "shop")


def test_sorted_copies_reflect_loads_and_merges_without_rebuild(spark, shop, tmp_path):
    def get_customer_orders():
        df = jobs.orders_by_customer(spark, shop, customer_id=7, copy_dir=out_dir)
        return values(df, "order_id", "status")

    out_dir = str(tmp_path)
    jobs.maintain_order_layouts(spark, shop, out_dir=out_dir)
    assert get_customer_orders() == [(2, "DELIVERED"), (3, "PENDING")]
    assert values(
        jobs.active_order_backlog(spark, shop, copy_dir=out_dir), "oldest_order_id"
    ) == [3]
    assert {path.name for path in tmp_path.glob("*orders/v*")} == {"v000001"}

    database = ShopDatabase(spark, out_dir)
    database.table(ORDERS).append(
        table(spark, "shop_orders", [{"order_id": 9, "customer_id": 7}])
    )
    with pytest.raises(SourceError, match="outdated"):
        get_customer_orders()
    loading.merge_order_status(database, table(spark, "staged_rows"))
    assert get_customer_orders() == [(2, "DELIVERED"), (3, "PENDING"), (9, None)]


def test_history_optimisation_reports_each_run_and_builds_both_copies(
    spark, shop, tmp_path
):
    for customer_id, rows_returned in ((500, 1), (7, 0)):
        jobs.optimise_order_history(
            spark, shop, customer_id=customer_id, out_dir=str(tmp_path)
        )
        report = read_latest_report(tmp_path, "optimisation_history")
        assert f"CUSTOMER {customer_id}," in report and "date_status: 3 scans" in report
        assert (
            f"2 orders read, {rows_returned} returned and {2 - rows_returned} discarded"
            in report
        )
    assert values(active_orders_copy(spark, str(tmp_path)).read(), "order_id") == [2]

    append_input_file(tmp_path / "shop", "shop_orders", [{"order_id": 9}])
    with pytest.raises(SourceError, match="outdated"):
        jobs.orders_by_status(spark, shop, copy_dir=str(tmp_path))


def test_discarded_rows_are_measured_and_reported_for_each_run(
    spark, data_root, tmp_path
):
    input_dir = str(data_root / "sf0.1")
    jobs.lookup_rows_discarded(spark, input_dir, customer_id=100, out_dir=str(tmp_path))
    metrics = jobs.lookup_rows_discarded(
        spark, input_dir, out_dir=str(tmp_path)
    ).collect()
    delivered_count = run_sql(
        get_reference_sql(jobs.orders_by_status), input_dir
    ).num_rows
    report = read_latest_report(tmp_path, "rows_discarded")
    assert len(metrics) == 4 and "CUSTOMER 500" in report
    for lookup, phase, rows_stored, rows_returned, rows_read, rows_discarded in metrics:
        assert (
            rows_returned == delivered_count
            if lookup == "status"
            else 0 < rows_returned < delivered_count
        )
        assert (
            rows_returned + rows_discarded
            == rows_read
            <= (rows_stored if phase == "before" else rows_stored / 2)
        )
        assert (
            f"{lookup}, {phase}: {rows_read} orders read, {rows_returned} returned"
            in report
        )
