"""Generate synthetic benchmark data for the shop tables at any scale.

Each random value is a hash of the seed, the row id and a stream name. The output is therefore
independent of partitioning and deterministic across task retries.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.functions.text import message
from dbvitals.functions.times import DEFAULT_AS_OF, SECONDS_PER_DAY, timestamp_literal
from dbvitals.operators.constraints import ConstraintError
from dbvitals.operators.inserts import cast_to_schema
from dbvitals.operators.ordering import number_rows
from dbvitals.shop.database import ShopDatabase
from dbvitals.sources.schemas import (
    CUSTOMERS,
    DIAGNOSTIC_LOG,
    MONEY,
    ORDER_STATUSES,
    ORDERS,
    PRODUCTS,
)
from dbvitals.sources.stored import StoredTable, empty_dataframe

DEFAULT_SEED = 42

# Values assigned round-robin, and sampling ranges for the random columns.
COUNTRIES = ("USA", "India", "Germany", "Brazil", "Japan")
CATEGORIES = (
    "Electronics",
    "Books",
    "Home",
    "Beauty",
    "Sports",
    "Toys",
    "Fashion",
    "Grocery",
)
PREMIUM_SHARE = 0.22
AGE_DAYS = (0, 365)
PRICE = (5, 1000)
STOCK = (10, 500)
QUANTITY = (1, 5)
ORDER_AGE_DAYS = (0, 180)

_ROWS_PER_TASK = 5_000_000


class _RandomColumns:
    """Builder for independent pseudorandom columns derived from the `id` column."""

    def __init__(self, seed: int, table: str):
        self._stream = f"{seed}/{table}"

    def uniform(self, name: str, low: int = 0, high: int = 1) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{self._stream}/{name}"), "id"), 11
        )
        return bits / 2**53 * (high - low) + low

    def whole(self, name: str, low: int, high: int) -> Column:
        """Round a uniform sample to the nearest integer. Both endpoints get half the weight."""
        return F.floor(self.uniform(name, low, high) + 0.5)


def _ids(spark: SparkSession, count: int) -> DataFrame:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(count / _ROWS_PER_TASK)
    )
    return spark.range(1, count + 1, numPartitions=num_partitions)


def _pick(values: Sequence[str], place: Column) -> Column:
    return F.get(F.lit(list(values)), place.cast("int"))


def _round_robin(values: Sequence[str]) -> Column:
    return _pick(values, (F.col("id") - 1) % len(values))


def _before(as_of: datetime, days: Column, seconds: Column | int = 0) -> Column:
    offset_micros = (days * SECONDS_PER_DAY + seconds) * 1_000_000
    return F.timestamp_micros(F.unix_micros(timestamp_literal(as_of)) - offset_micros)


def generate_customers(
    spark: SparkSession,
    count: int = 10_000,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate customers with ids starting at 1 and signup dates in the year before `as_of`."""
    rng = _RandomColumns(seed, CUSTOMERS.stored_name)
    columns = {
        "customer_id": F.col("id"),
        "email": message("customer{id}@example.com"),
        "full_name": message("Customer {id}"),
        "country": _round_robin(COUNTRIES),
        "created_at": _before(as_of, rng.whole("age", *AGE_DAYS)),
        "is_premium": rng.uniform("premium") < PREMIUM_SHARE,
    }
    return cast_to_schema(_ids(spark, count).withColumns(columns), CUSTOMERS)


def generate_products(
    spark: SparkSession,
    count: int = 500,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate products with ids starting at 1 and random prices and stock levels."""
    rng = _RandomColumns(seed, PRODUCTS.stored_name)
    columns = {
        "product_id": F.col("id"),
        "product_name": message("Product {id}"),
        "category": _round_robin(CATEGORIES),
        "price": rng.uniform("price", *PRICE),
        "stock_qty": rng.whole("stock", *STOCK),
        "created_at": _before(as_of, rng.whole("age", *AGE_DAYS)),
    }
    return cast_to_schema(_ids(spark, count).withColumns(columns), PRODUCTS)


def generate_orders(
    customers: DataFrame,
    products: DataFrame,
    count: int = 50_000,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate the last six months of orders for the given customers, priced from `products`.

    Customers and products are sampled by row number in id order, so ids need not be contiguous.
    The result is empty if either input is empty. A total that overflows its column raises an error.
    """
    rng = _RandomColumns(seed, ORDERS.stored_name)
    age = rng.whole("days", *ORDER_AGE_DAYS), rng.whole("seconds", 0, SECONDS_PER_DAY)
    orders_df = _ids(customers.sparkSession, count).select(
        F.col("id").alias("order_id"),
        rng.whole("customer", 1, customers.count()).alias("customer_place"),
        rng.whole("product", 1, products.count()).alias("product_place"),
        rng.whole("quantity", *QUANTITY).cast("int").alias("quantity"),
        _pick(ORDER_STATUSES, rng.whole("status", 0, len(ORDER_STATUSES) - 1)).alias(
            "status"
        ),
        _before(as_of, *age).alias("order_date"),
    )
    customer_lookup_df = number_rows(
        customers.select("customer_id"), ["customer_id"], name="customer_place"
    )
    prices_df = products.selectExpr("product_id", "price AS unit_price")
    product_lookup_df = number_rows(prices_df, ["product_id"], name="product_place")
    total_amount = F.coalesce(
        (F.col("unit_price") * F.col("quantity")).try_cast(MONEY),
        F.raise_error(message("total_amount of order {order_id} overflows its column")),
    )
    joined_df = orders_df.join(product_lookup_df, "product_place").join(
        customer_lookup_df, "customer_place"
    )
    return cast_to_schema(joined_df.withColumn("total_amount", total_amount), ORDERS)


def seed_empty_table(table: StoredTable, rows: DataFrame) -> DataFrame:
    """Write generated rows to a table and return it. Raise ConstraintError if it is not empty."""
    if table.labels() and not table.read().isEmpty():
        raise ConstraintError(
            f"cannot seed {table.location}: the table already has rows"
        )
    table.append(rows)
    return table.read()


def seed_database(
    database: ShopDatabase,
    customer_count: int,
    product_count: int,
    order_count: int,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> None:
    """Seed a new shop database with customers, products and orders, then refresh its statistics."""
    customers = generate_customers(database.spark, customer_count, seed, as_of)
    products = generate_products(database.spark, product_count, seed, as_of)
    orders = generate_orders(customers, products, order_count, seed, as_of)
    for spec, df in ((CUSTOMERS, customers), (PRODUCTS, products), (ORDERS, orders)):
        seed_empty_table(database.table(spec), df)
    database.adopt(
        DIAGNOSTIC_LOG, empty_dataframe(database.spark, DIAGNOSTIC_LOG.schema)
    )
    database.refresh_statistics()
