"""Tests for what jobs write to their output directory, in addition to the rows they return."""

from decimal import Decimal

import pytest
from dbvitals.findings import jobs as findings
from dbvitals.shop import jobs as shop
from dbvitals.shop.database import ShopDatabase
from dbvitals.shop.loading import rejections_table
from dbvitals.sources import stored
from dbvitals.sources.readers import read_table
from dbvitals.streaming import jobs as streaming
from tests.rows import append_input_file, values

ORDER = {"target_table": "orders", "unit_price": Decimal(1), "total_amount": Decimal(1)}
STAGED_PRODUCT = {
    "target_table": "products",
    "product_name": "",
    "category": "",
    "stock_qty": 1,
}
INPUT_ROWS = {
    "statement_stats": [{"calls": 5, "total_exec_time": 500}],
    "table_stats": [{"n_live_tup": 200, "n_dead_tup": 50}],
    "index_stats": [
        {"indexrelname": f"i{scans}", "idx_scan": scans} for scans in range(12)
    ],
    "table_catalog": [{}],
    "query_plans": [{"error_text": "failed"}, {"plan_text": "Seq Scan"}],
    "diagnostic_log": [{"log_id": 40}],
    "shop_customers": [{}],
    "shop_products": [{}],
    "shop_orders": [{}],
    "staged_rows": [
        ORDER | {"batch_id": 1, "order_id": 5, "quantity": 1},
        ORDER | {"batch_id": 2, "order_id": 6, "quantity": 1},
        ORDER | {"batch_id": 2, "order_id": 7},
        STAGED_PRODUCT | {"batch_id": 3, "product_id": 5, "price": Decimal(1)},
        STAGED_PRODUCT | {"batch_id": 4, "product_id": 6, "price": Decimal(1)},
        STAGED_PRODUCT | {"batch_id": 4, "product_id": 7},
    ],
}


def write_selected_inputs(input_dir, table_names):
    for name in table_names:
        append_input_file(input_dir, name, INPUT_ROWS[name])
    return str(input_dir)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return write_selected_inputs(tmp_path_factory.mktemp("inputs"), INPUT_ROWS)


def read_stored_rows(spark, path):
    return spark.read.parquet(str(path / "v000001"), recursiveFileLookup=True)


def get_table_statistics(spark, db_dir, table_name):
    metadata_df = spark.sql(
        f"DESCRIBE EXTENDED {ShopDatabase(spark, str(db_dir)).name}.{table_name}"
    )
    return metadata_df.filter("col_name = 'Statistics'").first().data_type


def test_hourly_findings_are_appended_separately(spark, inputs, tmp_path):
    findings.append_findings(spark, inputs, out_dir=str(tmp_path))
    append_dirs = (tmp_path / "diagnostic_log" / "v000001").iterdir()
    ids = (values(spark.read.parquet(str(path)), "log_id") for path in append_dirs)
    assert sorted(ids) == [[40], [41], [42]]


@pytest.mark.parametrize(
    ("job", "target", "violation"),
    [
        (shop.load_staged_orders, "orders", (2, "not_null", "quantity")),
        (shop.load_staged_products, "products", (4, "not_null", "price")),
    ],
)
def test_load_stores_valid_batches_and_reports_rejections(
    spark, inputs, tmp_path, job, target, violation
):
    job(spark, inputs, out_dir=str(tmp_path))
    assert values(read_stored_rows(spark, tmp_path / target), f"{target[:-1]}_id") == [
        1,
        5,
    ]
    rejected_df = rejections_table(ShopDatabase(spark, str(tmp_path)), target).read()
    assert values(rejected_df, "batch_id", "rule", "column_name") == [violation]


def test_statistics_are_refreshed_and_stored(spark, inputs, tmp_path):
    shop.seed_orders(spark, inputs, out_dir=str(tmp_path))
    assert get_table_statistics(spark, tmp_path, "orders").endswith(" 1 rows")
    profile_df = shop.analyze_tables(spark, inputs, out_dir=str(tmp_path))
    assert (
        read_stored_rows(spark, tmp_path / "column_statistics").count()
        == profile_df.count()
        == 27
    )
    for name in ("customers", "products", "diagnostic_log"):
        assert get_table_statistics(spark, tmp_path, name).endswith(" 1 rows")


def test_streamed_orders_are_routed_to_accepted_or_rejected_table(
    spark, inputs, tmp_path
):
    streaming.stream_order_intake(spark, inputs, out_dir=str(tmp_path))
    [accepted_dir], [rejected_dir] = tmp_path.glob("*/accepted"), tmp_path.glob(
        "*/rejected"
    )
    assert values(read_stored_rows(spark, accepted_dir), "order_id") == [5, 6]
    [(order_id, reasons)] = values(
        read_stored_rows(spark, rejected_dir), "order_id", "reasons"
    )
    assert order_id == 7 and "not_null" in reasons


def test_updates_are_stored_separately_until_compaction_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_UPDATES", 3)
    table = stored.StoredTable(spark, str(tmp_path), "id bigint, value int", key=["id"])
    table.append(spark.range(4).selectExpr("id", "0 AS value"))
    for update_number, pending_count in ((1, 1), (2, 2), (3, 0)):
        table.update(
            spark.range(update_number, 4).selectExpr("id", f"{update_number} AS value")
        )
        assert values(table.read(), "value", by="id") == [
            min(n, update_number) for n in range(4)
        ]
        assert len(table.updates()) == pending_count
