"""DuckDB reference queries that tests use as the expected output of the shop jobs."""

from dbvitals.functions.sql import AS_OF, to_utc
from dbvitals.shop.database import SHOP_TABLES
from dbvitals.sources.schemas import ColumnSpec

STATUSES = "('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED')"
MONEY_OVERFLOW_THRESHOLD = "99999999.995"

_ID_COLUMNS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
}
_UNION_ALL = "\nUNION ALL\n"


def staged(target: str) -> str:
    """Return a subquery that selects the distinct staged rows for a target."""
    return f"(SELECT DISTINCT * FROM staged_rows WHERE target_table = '{target}')"


def is_omitted(column: str) -> str:
    """Return a predicate that is true when a staged row omits `column` to use its default."""
    return f"coalesce(list_contains(omitted, '{column}'), false)"


def _or_default(column: str, default: str) -> str:
    return f"if({is_omitted(column)}, {default}, {column}) AS {column}"


ALL_CUSTOMER_ORDER_HISTORIES = f"""
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id) AS position,
       order_id, order_date, total_amount, status, full_name, email, product_name
FROM shop_orders JOIN shop_customers USING (customer_id) JOIN shop_products USING (product_id)
WHERE status = 'DELIVERED' AND order_date BETWEEN TIMESTAMPTZ '2025-04-02 00:00:00+00' AND {AS_OF}
"""

CUSTOMER_ORDER_HISTORY = f"""
SELECT * EXCLUDE (customer_id) FROM ({ALL_CUSTOMER_ORDER_HISTORIES}) WHERE customer_id = 500
"""

ORDERS_BY_CUSTOMER = "FROM shop_orders WHERE customer_id = 100"

ORDERS_BY_STATUS = "FROM shop_orders WHERE customer_id = 500 AND status = 'DELIVERED'"

RECENT_ORDERS_BY_STATUS = f"""
SELECT row_number() OVER (ORDER BY order_date DESC NULLS FIRST, order_id) AS position, *
FROM ({ORDERS_BY_STATUS})
"""

OPTIMISE_ORDER_LOOKUP = f"""
SELECT unnest(['before', 'after']) AS phase, * FROM ({RECENT_ORDERS_BY_STATUS})
"""

OPTIMISE_ORDER_HISTORY = f"""
SELECT unnest(['before', 'after']) AS phase, * FROM ({CUSTOMER_ORDER_HISTORY})
"""

ACTIVE_ORDER_BACKLOG = """
SELECT customer_id, email, count(*) FILTER (status = 'PENDING') AS pending_orders,
       count(*) FILTER (status = 'PROCESSING') AS processing_orders,
       sum(total_amount) AS open_amount, min(order_date) AS oldest_order_date,
       first(order_id ORDER BY order_date, order_id) FILTER (order_date IS NOT NULL)
           AS oldest_order_id
FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
WHERE status IN ('PENDING', 'PROCESSING') GROUP BY customer_id, email
"""

BOOTSTRAP_SHOP_DATABASE = _UNION_ALL.join(
    f"""SELECT '{spec.stored_name}' AS table_name, '{column.name}' AS column_name,
        {position} AS position, '{column.type}' AS data_type, count(*) AS row_count,
        count(*) - count({column.name}) AS null_count, $${spec.comment}$$ AS table_comment
    FROM {spec.name}"""
    for spec in SHOP_TABLES
    for position, column in enumerate(spec.columns, start=1)
)


def _aggregate_as_text(agg_func: str, column: ColumnSpec) -> str:
    agg_expr = f"{agg_func}({column.name})"
    if column.type == "timestamp":
        return f"strftime({to_utc(agg_expr)}, '%Y-%m-%d %H:%M:%S')"
    return f"{agg_expr}::VARCHAR"


ANALYZE_TABLES = _UNION_ALL.join(
    f"""SELECT '{spec.name}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
        count(*) - count({column.name}) AS null_count,
        count(DISTINCT {column.name}) AS distinct_count,
        {_aggregate_as_text("min", column)} AS min_value, {_aggregate_as_text("max", column)} AS max_value
    FROM {spec.name}"""
    for spec in SHOP_TABLES
    for column in spec.columns
)

_REQUIRED_COLUMNS = {
    "customers": ("customer_id", "email", "full_name", "country"),
    "products": ("product_id", "product_name", "category", "price", "stock_qty"),
    "orders": ("order_id", "quantity", "unit_price", "total_amount"),
}

CHECK_NOT_NULL = _UNION_ALL.join(
    f"""SELECT row_id, batch_id, target_table, '{column}' AS column_name FROM {staged(target)}
    WHERE {column} IS NULL AND NOT ({is_omitted(column)} AND {column in (_ID_COLUMNS[target], "stock_qty")})"""
    for target, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)

CHECK_UNIQUE = _UNION_ALL.join(
    f"""FROM (
        SELECT '{target}' AS target_table, '{column}' AS column_name,
               {column}::VARCHAR AS key_value, count(*) AS staged_count,
               (SELECT count(*) FROM shop_{target} t WHERE t.{column} = s.{column}) AS stored_count,
               min(row_id) AS first_row_id
        FROM {staged(target)} s WHERE {column} IS NOT NULL GROUP BY s.{column})
    WHERE staged_count + stored_count >= 2"""
    for target, column in (*_ID_COLUMNS.items(), ("customers", "email"))
)

CHECK_DOMAIN = f"""
SELECT DISTINCT 'staged_rows' AS source, row_id AS row_key, 'status' AS column_name,
       status AS bad_value
FROM staged_rows WHERE target_table IN ('orders', 'order_status') AND status NOT IN {STATUSES}
UNION ALL SELECT 'shop_orders', order_id, 'status', status
FROM shop_orders WHERE status NOT IN {STATUSES}
UNION ALL SELECT 'diagnostic_log', log_id, 'severity', severity
FROM diagnostic_log WHERE severity NOT IN ('OK', 'WARN', 'CRITICAL')
"""

CHECK_FOREIGN_KEYS = _UNION_ALL.join(
    f"""SELECT row_id, batch_id, '{_ID_COLUMNS[parent]}' AS column_name, {_ID_COLUMNS[parent]} AS missing_id
    FROM {staged("orders")} ANTI JOIN shop_{parent} USING ({_ID_COLUMNS[parent]})
    WHERE {_ID_COLUMNS[parent]} IS NOT NULL"""
    for parent in ("customers", "products")
)

_MAX_LENGTHS = (
    ("customers", "email", 255),
    ("customers", "full_name", 100),
    ("customers", "country", 50),
    ("products", "product_name", 200),
    ("products", "category", 50),
    ("orders", "status", 20),
    ("order_status", "status", 20),
)
_AMOUNT_COLUMNS = (
    ("products", "price"),
    ("orders", "unit_price"),
    ("orders", "total_amount"),
)

CHECK_BOUNDS = _UNION_ALL.join(
    [
        f"""SELECT row_id, target_table, '{column}' AS column_name,
            length({column})::INT AS actual_length, NULL::DECIMAL(18,4) AS amount
        FROM {staged(target)} WHERE length({column}) > {max_length}"""
        for target, column, max_length in _MAX_LENGTHS
    ]
    + [
        f"""SELECT row_id, target_table, '{column}', NULL, {column}
        FROM {staged(target)} WHERE abs({column}) >= {MONEY_OVERFLOW_THRESHOLD}"""
        for target, column in _AMOUNT_COLUMNS
    ]
)

APPLY_DEFAULTS = f"""
SELECT row_id, target_table, {_or_default("created_at", AS_OF)},
       {_or_default("is_premium", "false")}
FROM {staged("customers")}
UNION ALL BY NAME
SELECT row_id, target_table, {_or_default("created_at", AS_OF)}, {_or_default("stock_qty", "0")}
FROM {staged("products")}
UNION ALL BY NAME
SELECT row_id, target_table, {_or_default("order_date", AS_OF)} FROM {staged("orders")}
"""

ASSIGN_IDS = _UNION_ALL.join(
    f"""SELECT row_id, target_table, (SELECT coalesce(max({key}), 0) FROM shop_{target})
        + row_number() OVER (ORDER BY row_id) AS assigned_id
    FROM {staged(target)} WHERE {is_omitted(key)}"""
    for target, key in _ID_COLUMNS.items()
)


def _violations_sql(target: str) -> str:
    """Return a subquery that pairs a target's staged rows with each constraint they violate."""
    key = _ID_COLUMNS[target]
    return f"""(
        SELECT batch_id, row_id, rule_no FROM {staged(target)} JOIN (
            SELECT row_id, 1 AS rule_no FROM ({CHECK_NOT_NULL})
            UNION SELECT row_id, 2
            FROM (SELECT row_id, target_table, unnest(['{key}', 'email']) AS column_name,
                         unnest([{key}::VARCHAR, email]) AS key_value FROM {staged(target)})
            JOIN ({CHECK_UNIQUE}) USING (target_table, column_name, key_value)
            WHERE stored_count > 0 OR row_id > first_row_id
            UNION SELECT row_key, 3 FROM ({CHECK_DOMAIN}) WHERE source = 'staged_rows'
            UNION SELECT row_id, 4 FROM ({CHECK_FOREIGN_KEYS})
            UNION SELECT row_id, 5 FROM ({CHECK_BOUNDS})) USING (row_id))"""


REJECTED_STAGED_BATCHES = _UNION_ALL.join(
    f"""SELECT '{target}' AS target_table, batch_id,
        (SELECT count(*) FROM {staged(target)} s WHERE s.batch_id = f.batch_id) AS batch_rows,
        count(DISTINCT row_id) AS bad_rows, min(row_id) AS first_bad_row_id,
        array_to_string(list_select(['not_null', 'unique', 'domain', 'foreign_key', 'bounds'],
                                    list_sort(list(DISTINCT rule_no))), ',') AS reasons
    FROM {_violations_sql(target)} f GROUP BY batch_id""" for target in _ID_COLUMNS
)


def _loaded_table_sql(target: str, select_list: str) -> str:
    """Return a query for the loaded table. `select_list` has the new rows' columns after the id."""
    key = _ID_COLUMNS[target]
    return f"""
    WITH accepted AS (FROM {staged(target)} ANTI JOIN {_violations_sql(target)} USING (batch_id)),
    taken AS (SELECT {key} AS id FROM shop_{target} UNION ALL SELECT {key} FROM accepted)
    FROM shop_{target}
    UNION ALL
    SELECT coalesce({key}, (SELECT coalesce(max(id), 0) FROM taken)
               + row_number() OVER (PARTITION BY {key} IS NULL ORDER BY row_id)), {select_list}
    FROM accepted"""


LOAD_STAGED_CUSTOMERS = _loaded_table_sql(
    "customers",
    f"""email, full_name, country, {_or_default("created_at", AS_OF)},
    {_or_default("is_premium", "false")}""",
)

LOAD_STAGED_PRODUCTS = _loaded_table_sql(
    "products",
    f"""product_name, category, price::DECIMAL(10,2), {_or_default("stock_qty", "0")},
    {_or_default("created_at", AS_OF)}""",
)

LOAD_STAGED_ORDERS = _loaded_table_sql(
    "orders",
    f"""customer_id, product_id, quantity, unit_price::DECIMAL(10,2), total_amount::DECIMAL(10,2),
    status, {_or_default("order_date", AS_OF)}""",
)

MERGE_ORDER_STATUS = f"""
WITH winners AS (
    FROM {staged("order_status")} WHERE status IS NULL OR status IN {STATUSES}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, row_id DESC) = 1),
merged AS (
    SELECT order_id, o.status AS old_status, if(w.row_id IS NULL, o.status, w.status) AS status,
           w.row_id AS change_row_id
    FROM shop_orders o LEFT JOIN winners w USING (order_id))
SELECT *, coalesce(status IN ('PENDING', 'PROCESSING'), false) AS is_active FROM merged
"""

MAINTAIN_ORDER_LAYOUTS = f"""
WITH loaded AS ({LOAD_STAGED_ORDERS}),
winners AS (
    FROM {staged("order_status")} WHERE status IS NULL OR status IN {STATUSES}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, row_id DESC) = 1),
stages AS (
    SELECT 'built' AS stage, * FROM shop_orders
    UNION ALL SELECT 'loaded', * FROM loaded
    UNION ALL SELECT 'merged', o.* REPLACE (if(w.row_id IS NULL, o.status, w.status) AS status)
    FROM loaded o LEFT JOIN winners w ON o.order_id = w.order_id)
SELECT stage, layout, customer_id, status, count(*) AS orders, sum(total_amount) AS total_amount,
       first(order_id ORDER BY order_date DESC NULLS FIRST, order_id) AS newest_order_id
FROM stages, (VALUES ('clustered'), ('active')) AS layouts(layout)
WHERE layout = 'clustered' OR status IN ('PENDING', 'PROCESSING')
GROUP BY ALL
"""
