"""Shop job entry points. Each job reads its tables from `data_dir` and returns a DataFrame.

Write jobs store the shop database in `out_dir`. Missing tables are initialised from the input,
which is never modified. If `copy_dir` is set to the `out_dir` containing the sorted copies,
lookups read those copies instead of the orders table. Copies track the orders table in the same
directory, falling back to the input orders. Lookups against a stale copy raise an error.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.functions.times import DEFAULT_AS_OF
from dbvitals.operators.sets import union_all
from dbvitals.session import run_concurrently
from dbvitals.shop import layout, loading, optimisation, orders, staging, statistics
from dbvitals.shop.database import SHOP_TABLES, ShopDatabase
from dbvitals.shop.orders import LOOKUP_CUSTOMER, LOOKUP_DAYS, LOOKUP_STATUS
from dbvitals.shop.seed import (
    DEFAULT_SEED,
    seed_empty_table,
    generate_customers,
    generate_orders,
    generate_products,
    seed_database,
)
from dbvitals.sources.folders import output_folder
from dbvitals.sources.readers import read_table, read_tables, table_version
from dbvitals.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS, TABLES, TableSpec

_SHOP = (ORDERS.name, CUSTOMERS.name, PRODUCTS.name)


def _database(spark: SparkSession, out_dir: str | None) -> ShopDatabase:
    return ShopDatabase(spark, output_folder(spark, out_dir))


def _copy_source_version(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Return the current version of the source orders for the copies in `folder`."""
    table = ShopDatabase(spark, folder).table(ORDERS)
    return (
        table.state if table.labels() else table_version(spark, data_dir, ORDERS.name)
    )


def _orders_to_copy(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[DataFrame, str]:
    """Return the source orders and their version for the copies in `folder`."""
    version = _copy_source_version(spark, data_dir, folder)
    table = ShopDatabase(spark, folder).table(ORDERS)
    return (
        table.read() if table.labels() else read_table(spark, data_dir, ORDERS.name)
    ), version


def _read_orders_for_customer(
    spark: SparkSession, data_dir: str, customer_id: int, copy_dir: str | None
) -> DataFrame:
    """Read a customer's orders from the copy in `copy_dir` if set, otherwise all input orders."""
    if copy_dir:
        copy = layout.clustered_orders_copy(spark, copy_dir)
        return copy.reflecting(
            _copy_source_version(spark, data_dir, copy_dir)
        ).of_customer(customer_id)
    return read_table(spark, data_dir, ORDERS.name)


def customer_order_history(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int = LOOKUP_CUSTOMER,
    status: str = LOOKUP_STATUS,
    days: int = LOOKUP_DAYS,
    as_of: datetime = DEFAULT_AS_OF,
    copy_dir: str | None = None,
) -> DataFrame:
    """Return a customer's recent orders in a given status, enriched with names, newest first."""

    def read_source(name: str) -> DataFrame:
        if name == ORDERS.name:
            return _read_orders_for_customer(spark, data_dir, customer_id, copy_dir)
        return read_table(spark, data_dir, name)

    tables = run_concurrently(spark, read_source, _SHOP)
    return orders.customer_order_history(*tables, customer_id, status, days, as_of)


def all_customer_order_histories(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str = LOOKUP_STATUS,
    days: int = LOOKUP_DAYS,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute the order history for all customers."""
    tables = read_tables(spark, data_dir, *_SHOP)
    return orders.all_customer_order_histories(
        **tables, status=status, days=days, as_of=as_of
    )


def orders_by_customer(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int = 100,
    copy_dir: str | None = None,
) -> DataFrame:
    """Return all orders for a customer."""
    shop_orders = _read_orders_for_customer(spark, data_dir, customer_id, copy_dir)
    return orders.orders_by_customer(shop_orders, customer_id)


def orders_by_status(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int = LOOKUP_CUSTOMER,
    status: str = LOOKUP_STATUS,
    copy_dir: str | None = None,
) -> DataFrame:
    """Return a customer's orders in a given status."""
    shop_orders = _read_orders_for_customer(spark, data_dir, customer_id, copy_dir)
    return orders.orders_by_status(shop_orders, customer_id, status)


def recent_orders_by_status(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int = LOOKUP_CUSTOMER,
    status: str = LOOKUP_STATUS,
    copy_dir: str | None = None,
) -> DataFrame:
    """Return a customer's orders in a given status, ranked newest first."""
    shop_orders = _read_orders_for_customer(spark, data_dir, customer_id, copy_dir)
    return orders.recent_orders_by_status(shop_orders, customer_id, status)


def active_order_backlog(
    spark: SparkSession, data_dir: str, *, copy_dir: str | None = None
) -> DataFrame:
    """Aggregate open orders per customer."""
    if copy_dir:
        copy = layout.active_orders_copy(spark, copy_dir)
        shop_orders = copy.reflecting(
            _copy_source_version(spark, data_dir, copy_dir)
        ).read()
    else:
        shop_orders = read_table(spark, data_dir, ORDERS.name)
    return orders.active_order_backlog(
        shop_orders, read_table(spark, data_dir, CUSTOMERS.name)
    )


def bootstrap_shop_database(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Create the four shop tables, validate and load their rows, and return a database summary."""
    inputs = read_tables(spark, data_dir, *(spec.name for spec in SHOP_TABLES))
    database = _database(spark, out_dir)
    database.bootstrap(inputs)
    return database.describe()


def seed_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Seed an empty customers table with benchmark data, matching the input row count."""
    row_count = read_table(spark, data_dir, CUSTOMERS.name).count()
    customers_df = generate_customers(spark, row_count, seed, as_of)
    return seed_empty_table(_database(spark, out_dir).table(CUSTOMERS), customers_df)


def seed_products(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Seed an empty products table with benchmark data, matching the input row count."""
    row_count = read_table(spark, data_dir, PRODUCTS.name).count()
    products_df = generate_products(spark, row_count, seed, as_of)
    return seed_empty_table(_database(spark, out_dir).table(PRODUCTS), products_df)


def seed_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Seed an empty orders table with benchmark orders for the input customers and products."""
    inputs = read_tables(spark, data_dir, *_SHOP)
    row_count = inputs[ORDERS.name].count()
    orders_df = generate_orders(
        inputs[CUSTOMERS.name], inputs[PRODUCTS.name], row_count, seed, as_of
    )
    database = _database(spark, out_dir)
    seeded_df = seed_empty_table(database.table(ORDERS), orders_df)
    database.analyze(ORDERS)
    return seeded_df


def seed_shop_database(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_count: int | None = None,
    product_count: int | None = None,
    order_count: int | None = None,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Seed the shop database with benchmark data and return a database summary.

    Each count defaults to the row count of the corresponding input table.
    """

    def resolve_count(spec: TableSpec, count: int | None) -> int:
        return (
            read_table(spark, data_dir, spec.name).count() if count is None else count
        )

    counts = map(
        resolve_count,
        (CUSTOMERS, PRODUCTS, ORDERS),
        (customer_count, product_count, order_count),
    )
    database = _database(spark, out_dir)
    seed_database(database, *counts, seed, as_of)
    return database.describe()


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NOT NULL violations in the staged rows."""
    return staging.check_not_null(read_table(spark, data_dir, "staged_rows"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged IDs and emails that duplicate those of other staged or existing rows."""
    tables = read_tables(spark, data_dir, *_SHOP)
    return staging.check_unique(read_table(spark, data_dir, "staged_rows"), tables)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order statuses and finding severities that are not among the allowed values."""
    tables = read_tables(spark, data_dir, ORDERS.name, "diagnostic_log")
    return staging.check_domain(read_table(spark, data_dir, "staged_rows"), tables)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged orders that reference a missing customer or product."""
    tables = read_tables(spark, data_dir, CUSTOMERS.name, PRODUCTS.name)
    return staging.check_foreign_keys(
        read_table(spark, data_dir, "staged_rows"), tables
    )


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged strings that are too long and amounts that overflow their column types."""
    return staging.check_bounds(read_table(spark, data_dir, "staged_rows"))


def rejected_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the loads and return the staged batches that would be rejected, with reasons."""
    tables = read_tables(spark, data_dir, *_SHOP)
    return staging.rejected_staged_batches(
        read_table(spark, data_dir, "staged_rows"), tables
    )


def apply_defaults(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Apply defaults to columns omitted from staged rows, preserving explicit nulls."""
    return staging.apply_defaults(read_table(spark, data_dir, "staged_rows"), as_of)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to staged rows without one, starting after each table's maximum ID."""
    tables = read_tables(spark, data_dir, *_SHOP)
    return staging.assign_ids(read_table(spark, data_dir, "staged_rows"), tables)


def _load_staged(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    as_of: datetime,
    out_dir: str | None,
) -> DataFrame:
    parent_names = [column.parent for column in spec.columns if column.parent]
    inputs = read_tables(spark, data_dir, "staged_rows", spec.name, *parent_names)
    database = _database(spark, out_dir)
    parent_tables = {}
    for name in parent_names:
        stored_parent = database.table(TABLES[name])
        parent_tables[name] = (
            stored_parent.read() if stored_parent.labels() else inputs[name]
        )
    table = database.adopt(spec, inputs[spec.name])
    loading.load_staged(database, spec, inputs["staged_rows"], parent_tables, as_of)
    return table.read()


def load_staged_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Insert staged customers atomically per batch and return the full table."""
    return _load_staged(spark, data_dir, CUSTOMERS, as_of, out_dir)


def load_staged_products(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Insert staged products atomically per batch and return the full table."""
    return _load_staged(spark, data_dir, PRODUCTS, as_of, out_dir)


def load_staged_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Insert staged orders atomically per batch and return the full table."""
    return _load_staged(spark, data_dir, ORDERS, as_of, out_dir)


def merge_order_status(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge staged status changes into the orders table and its sorted copies.

    Returns each order's old and new status, and whether it is now in the active orders copy.
    """
    inputs = read_tables(spark, data_dir, ORDERS.name, "staged_rows")
    database = _database(spark, out_dir)
    table = database.adopt(ORDERS, inputs[ORDERS.name])
    active_copy = layout.active_orders_copy(spark, database.folder)
    latest_changes = loading.merge_order_status(database, inputs["staged_rows"])
    return (
        inputs[ORDERS.name]
        .selectExpr("order_id", "status AS old_status")
        .join(table.read().select("order_id", "status"), "order_id")
        .join(latest_changes.select("order_id", "change_row_id"), "order_id", "left")
        .join(
            active_copy.read().select("order_id", F.lit(True).alias("is_active")),
            "order_id",
            "left",
        )
        .fillna({"is_active": False})
    )


def write_clustered_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    rebuild: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Write orders sorted by customer, date and status. Overwrite only if `rebuild` is set."""
    folder = output_folder(spark, out_dir)
    copy = layout.clustered_orders_copy(spark, folder)
    if rebuild or not copy.exists():
        copy.rebuild(*_orders_to_copy(spark, data_dir, folder))
    return copy.read_with_places()


def write_active_orders(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write open orders sorted by customer and date, replacing any existing copy."""
    folder = output_folder(spark, out_dir)
    copy = layout.active_orders_copy(spark, folder)
    copy.rebuild(*_orders_to_copy(spark, data_dir, folder))
    return copy.read_with_places()


def maintain_order_layouts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Build both sorted copies, then load orders and merge statuses, keeping the copies in sync.

    Returns a summary of each copy by customer and status after each of the three stages.
    """
    database = _database(spark, out_dir)
    table = database.adopt(ORDERS, read_table(spark, data_dir, ORDERS.name))
    copies = layout.order_copies(spark, database.folder)

    def summarise_copies(stage: str) -> DataFrame:
        return union_all(
            orders.orders_by_customer_and_status(
                copy.reflecting(table.state).read()
            ).select(F.lit(stage).alias("stage"), F.lit(name).alias("layout"), "*")
            for name, copy in copies.items()
        )

    stale_copies = [copy for copy in copies.values() if copy.source != table.state]
    run_concurrently(
        spark, lambda copy: copy.rebuild(table.read(), table.state), stale_copies
    )
    build_summary = summarise_copies("built")
    _load_staged(spark, data_dir, ORDERS, as_of, database.folder)
    load_summary = summarise_copies("loaded")
    loading.merge_order_status(database, read_table(spark, data_dir, "staged_rows"))
    return union_all([build_summary, load_summary, summarise_copies("merged")])


def optimise_order_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int = LOOKUP_CUSTOMER,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Benchmark a customer's order lookup before and after sorting, and report the speedup."""
    inputs = read_tables(spark, data_dir, ORDERS.name, "index_stats")
    database = _database(spark, out_dir)
    database.adopt(ORDERS, inputs[ORDERS.name])
    return optimisation.optimise_order_lookup(
        database, inputs["index_stats"], customer_id, as_of
    )


def optimise_order_history(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int = LOOKUP_CUSTOMER,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Benchmark a customer's order history query before and after building both sorted copies."""
    inputs = read_tables(spark, data_dir, CUSTOMERS.name, PRODUCTS.name, "index_stats")
    folder = output_folder(spark, out_dir)
    return optimisation.optimise_order_history(
        *_orders_to_copy(spark, data_dir, folder),
        *inputs.values(),
        folder,
        customer_id,
        as_of,
    )


def lookup_rows_discarded(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int = LOOKUP_CUSTOMER,
    status: str = LOOKUP_STATUS,
    days: int = LOOKUP_DAYS,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Count rows scanned but filtered out by a customer's lookups, before and after sorting."""
    folder = output_folder(spark, out_dir)
    return optimisation.lookup_rows_discarded(
        *_orders_to_copy(spark, data_dir, folder),
        folder,
        customer_id,
        status,
        days,
        as_of,
    )


def analyze_tables(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Refresh and store statistics for the four shop tables and return exact column profiles."""
    inputs = read_tables(spark, data_dir, *(spec.name for spec in SHOP_TABLES))
    database = _database(spark, out_dir)
    run_concurrently(
        spark, lambda spec: database.adopt(spec, inputs[spec.name]), SHOP_TABLES
    )
    return database.analyze_tables()


def approx_column_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column of the shop tables."""
    return statistics.approx_column_distinct(read_tables(spark, data_dir, *_SHOP))


def approx_common_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers, products and statuses are too frequent to benefit from an index."""
    return statistics.approx_common_values(read_table(spark, data_dir, ORDERS.name))


def approx_order_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate equi-depth histograms of order dates and amounts to estimate range selectivity."""
    return statistics.approx_order_histogram(read_table(spark, data_dir, ORDERS.name))
