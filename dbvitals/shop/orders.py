"""Order lookups and summaries."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbvitals.functions.times import DEFAULT_AS_OF, to_utc, timestamp_literal
from dbvitals.operators.ordering import number_groups, number_rows
from dbvitals.operators.sets import union_all
from dbvitals.operators.skew import fits_one_partition, skew_aware_join
from dbvitals.sources.folders import require_shared_folder
from dbvitals.sources.schemas import ACTIVE_STATUSES

# Parameters of the shop's most frequent lookup, also used by the benchmark jobs.
LOOKUP_CUSTOMER = 500
LOOKUP_STATUS = "DELIVERED"
LOOKUP_DAYS = 90

_ORDER_COLUMNS = ("order_id", "order_date", "total_amount", "status")
_PRODUCT_COLUMNS = ["product_id", "product_name"]
_CUSTOMER_COLUMNS = ["customer_id", "full_name", "email"]
HISTORY_COLUMNS = ("position", *_ORDER_COLUMNS, "full_name", "email", "product_name")


def _newest_first() -> list[Column]:
    return [F.desc_nulls_first("order_date"), F.asc("order_id")]


def is_active() -> Column:
    """Return a predicate that matches open orders."""
    return F.col("status").isin(*ACTIVE_STATUSES)


def orders_by_customer(shop_orders: DataFrame, customer_id: int) -> DataFrame:
    """Return all orders for a customer."""
    return shop_orders.filter(F.col("customer_id") == customer_id)


def orders_by_status(
    shop_orders: DataFrame,
    customer_id: int = LOOKUP_CUSTOMER,
    status: str = LOOKUP_STATUS,
) -> DataFrame:
    """Return a customer's orders in a given status."""
    return orders_by_customer(shop_orders, customer_id).filter(
        F.col("status") == status
    )


def placed_within(shop_orders: DataFrame, days: int, as_of: datetime) -> DataFrame:
    """Select the columns needed for history from orders placed in the `days` days up to `as_of`."""
    date_range = timestamp_literal(
        to_utc(as_of) - timedelta(days=days)
    ), timestamp_literal(as_of)
    recent_orders = shop_orders.filter(F.col("order_date").between(*date_range))
    return recent_orders.select("customer_id", "product_id", *_ORDER_COLUMNS)


def _number_customer_orders(df: DataFrame, fits_in_partition: bool) -> DataFrame:
    """Rank a customer's orders newest first.

    Most customers have few orders, so a window function avoids distributed numbering overhead.
    """
    require_shared_folder(df.sparkSession)
    if not fits_in_partition:
        return number_rows(df, _newest_first())
    window = Window.partitionBy("customer_id").orderBy(*_newest_first())
    return df.withColumn("position", F.row_number().over(window).cast("bigint"))


def newest_first(customer_orders: DataFrame) -> DataFrame:
    """Add a `position` column ranking a customer's orders by date descending, nulls first."""
    ranked_df = _number_customer_orders(
        customer_orders, fits_one_partition(customer_orders)
    )
    return ranked_df.select("position", *customer_orders.columns)


def recent_orders_by_status(
    shop_orders: DataFrame,
    customer_id: int = LOOKUP_CUSTOMER,
    status: str = LOOKUP_STATUS,
) -> DataFrame:
    """Return a customer's orders in a given status, ranked newest first."""
    return newest_first(orders_by_status(shop_orders, customer_id, status))


def build_order_history(
    customer_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    customer_id: int,
) -> DataFrame:
    """Enrich a customer's orders with customer and product details, and rank them newest first.

    The single customer row is broadcast, as are the orders if they fit in one partition, so no
    large table is shuffled. Larger order sets use a skew-aware join and distributed numbering.
    """
    fits_in_partition = fits_one_partition(customer_orders)
    product_names = products.select(_PRODUCT_COLUMNS)
    if fits_in_partition:
        enriched_df = product_names.join(F.broadcast(customer_orders), "product_id")
    else:
        enriched_df = skew_aware_join(customer_orders, product_names, ["product_id"])
    customer = customers.filter(F.col("customer_id") == customer_id).select(
        _CUSTOMER_COLUMNS
    )
    history = enriched_df.join(F.broadcast(customer), "customer_id")
    return _number_customer_orders(history, fits_in_partition).select(*HISTORY_COLUMNS)


def customer_order_history(
    shop_orders: DataFrame,
    shop_customers: DataFrame,
    shop_products: DataFrame,
    customer_id: int = LOOKUP_CUSTOMER,
    status: str = LOOKUP_STATUS,
    days: int = LOOKUP_DAYS,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return a customer's recent orders in a given status, enriched with names, newest first."""
    orders = placed_within(
        orders_by_status(shop_orders, customer_id, status), days, as_of
    )
    return build_order_history(orders, shop_customers, shop_products, customer_id)


def all_customer_order_histories(
    shop_orders: DataFrame,
    shop_customers: DataFrame,
    shop_products: DataFrame,
    status: str = LOOKUP_STATUS,
    days: int = LOOKUP_DAYS,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute `customer_order_history` for all customers.

    Ranking runs before the customer join, while rows are narrow, and shares its partitioning.
    """
    orders = placed_within(shop_orders.filter(F.col("status") == status), days, as_of)
    orders = orders.filter(F.col("customer_id").isNotNull())
    enriched_df = skew_aware_join(
        orders, shop_products.select(_PRODUCT_COLUMNS), ["product_id"]
    )
    customers = shop_customers.select(_CUSTOMER_COLUMNS)
    ranked_dfs = number_groups(
        enriched_df, _newest_first(), ["customer_id"], sized_like=orders
    )
    histories = union_all(df.join(customers, "customer_id") for df in ranked_dfs)
    return histories.select("customer_id", *HISTORY_COLUMNS)


def orders_by_customer_and_status(shop_orders: DataFrame) -> DataFrame:
    """Return the order count, total amount and newest order ID per customer and status."""
    recency_key = F.struct(-F.unix_micros("order_date"), "order_id")
    return shop_orders.groupBy("customer_id", "status").agg(
        F.count("*").alias("orders"),
        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"),
        F.min_by("order_id", recency_key).alias("newest_order_id"),
    )


def active_order_backlog(
    shop_orders: DataFrame, shop_customers: DataFrame
) -> DataFrame:
    """Aggregate open orders per customer: counts by status, total amount and oldest order.

    Aggregating before the join reduces each customer to one row, which avoids join skew.
    """
    status_filters = {
        f"{status.lower()}_orders": F.col("status") == status
        for status in ACTIVE_STATUSES
    }
    date_key = F.when(
        F.col("order_date").isNotNull(), F.struct("order_date", "order_id")
    )
    open_orders = shop_orders.filter(is_active())
    backlog = open_orders.groupBy("customer_id").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in status_filters.items()
        ),
        F.sum("total_amount").cast("decimal(38,2)").alias("open_amount"),
        F.min("order_date").alias("oldest_order_date"),
        F.min_by("order_id", date_key).alias("oldest_order_id"),
    )
    enriched_df = backlog.join(
        shop_customers.select("customer_id", "email"), "customer_id", "left"
    )
    return enriched_df.select("customer_id", "email", *backlog.columns[1:])
