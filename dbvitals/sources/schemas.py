"""Specs for the tables that the jobs read and write: columns, keys, constraints and defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import Self

from pyspark.sql import DataFrame

from dbvitals.functions.grading import SEVERITIES

# DataFrames keyed by table name.
Tables = Mapping[str, DataFrame]

ORDER_STATUSES = ("PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED")
ACTIVE_STATUSES = ("PENDING", "PROCESSING")

MONEY = "decimal(10,2)"
STAGED_MONEY = "decimal(18,4)"


class GeneratedDefault(Enum):
    """Default values generated at insert time."""

    NOW = auto()
    NEXT_ID = auto()


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and its constraints.

    `parent` declares a foreign key: non-null values must exist in that table's same-named column.
    """

    name: str
    type: str
    nullable: bool = False
    unique: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    parent: str | None = None
    default: GeneratedDefault | bool | int | None = None

    @property
    def is_amount(self) -> bool:
        """Whether the column is a decimal and therefore subject to precision overflow."""
        return self.type.startswith("decimal")


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Rows with the same `key` are duplicates."""

    name: str
    comment: str
    key: tuple[str, ...]
    columns: tuple[ColumnSpec, ...]

    @property
    def stored_name(self) -> str:
        """The table name without the `shop_` prefix, as used in the shop database and staging."""
        return self.name.removeprefix("shop_")

    @property
    def column_names(self) -> list[str]:
        """The column names, in schema order."""
        return [column.name for column in self.columns]

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)

    @property
    def id_column(self) -> str:
        """The name of the auto-increment column, whose value is generated if an insert omits it."""
        return next(
            column.name
            for column in self.columns
            if column.default is GeneratedDefault.NEXT_ID
        )

    def with_column(self, column: ColumnSpec) -> Self:
        """Return a copy with an extra column, which reads as null in rows written without it."""
        return replace(self, columns=(*self.columns, column))


def _id(name: str) -> ColumnSpec:
    return ColumnSpec(name, "bigint", unique=True, default=GeneratedDefault.NEXT_ID)


def _timestamp_column(name: str) -> ColumnSpec:
    return ColumnSpec(name, "timestamp", nullable=True, default=GeneratedDefault.NOW)


ORDER_STATUS = ColumnSpec(
    "status", "string", nullable=True, max_length=20, allowed=ORDER_STATUSES
)

CUSTOMERS = TableSpec(
    "shop_customers",
    "The shop's customers, one row for each account.",
    key=("customer_id",),
    columns=(
        _id("customer_id"),
        ColumnSpec("email", "string", unique=True, max_length=255),
        ColumnSpec("full_name", "string", max_length=100),
        ColumnSpec("country", "string", max_length=50),
        _timestamp_column("created_at"),
        ColumnSpec("is_premium", "boolean", nullable=True, default=False),
    ),
)

PRODUCTS = TableSpec(
    "shop_products",
    "The items on sale, with their prices and stock.",
    key=("product_id",),
    columns=(
        _id("product_id"),
        ColumnSpec("product_name", "string", max_length=200),
        ColumnSpec("category", "string", max_length=50),
        ColumnSpec("price", MONEY),
        ColumnSpec("stock_qty", "int", default=0),
        _timestamp_column("created_at"),
    ),
)

ORDERS = TableSpec(
    "shop_orders",
    "The shop's orders, each of one product by one customer.",
    key=("order_id",),
    columns=(
        _id("order_id"),
        ColumnSpec("customer_id", "bigint", nullable=True, parent=CUSTOMERS.name),
        ColumnSpec("product_id", "bigint", nullable=True, parent=PRODUCTS.name),
        ColumnSpec("quantity", "int"),
        ColumnSpec("unit_price", MONEY),
        ColumnSpec("total_amount", MONEY),
        ORDER_STATUS,
        _timestamp_column("order_date"),
    ),
)

DIAGNOSTIC_LOG = TableSpec(
    "diagnostic_log",
    "Every finding of every diagnostic run, with its severity and advice.",
    key=("log_id",),
    columns=(
        _id("log_id"),
        ColumnSpec("instance_id", "bigint"),
        ColumnSpec("check_name", "string", max_length=100),
        ColumnSpec(
            "severity", "string", nullable=True, max_length=10, allowed=SEVERITIES
        ),
        ColumnSpec("finding", "string"),
        ColumnSpec("recommendation", "string", nullable=True),
        _timestamp_column("checked_at"),
    ),
)

STAGED_ROWS = TableSpec(
    "staged_rows",
    "Rows sent for writing to the shop and not yet checked; target_table says which columns apply.",
    key=("row_id",),
    columns=(
        ColumnSpec("row_id", "bigint"),
        ColumnSpec("batch_id", "bigint"),
        ColumnSpec("sent_at", "timestamp"),
        ColumnSpec("target_table", "string"),
        ColumnSpec("omitted", "array<string>"),
        ColumnSpec("order_id", "bigint", nullable=True),
        ColumnSpec("customer_id", "bigint", nullable=True),
        ColumnSpec("product_id", "bigint", nullable=True),
        ColumnSpec("quantity", "int", nullable=True),
        ColumnSpec("unit_price", STAGED_MONEY, nullable=True),
        ColumnSpec("total_amount", STAGED_MONEY, nullable=True),
        ColumnSpec("status", "string", nullable=True),
        ColumnSpec("order_date", "timestamp", nullable=True),
        ColumnSpec("email", "string", nullable=True),
        ColumnSpec("full_name", "string", nullable=True),
        ColumnSpec("country", "string", nullable=True),
        ColumnSpec("is_premium", "boolean", nullable=True),
        ColumnSpec("product_name", "string", nullable=True),
        ColumnSpec("category", "string", nullable=True),
        ColumnSpec("price", STAGED_MONEY, nullable=True),
        ColumnSpec("stock_qty", "int", nullable=True),
        ColumnSpec("created_at", "timestamp", nullable=True),
    ),
)

QUERY_LOG = TableSpec(
    "query_log",
    "One row for each execution of a statement.",
    key=("exec_id",),
    columns=(
        ColumnSpec("exec_id", "bigint"),
        ColumnSpec("instance_id", "bigint"),
        ColumnSpec("session_id", "bigint", nullable=True),
        ColumnSpec("started_at", "timestamp"),
        ColumnSpec("query_text", "string", nullable=True),
        ColumnSpec("exec_ms", "double", nullable=True),
        ColumnSpec("row_count", "bigint", nullable=True),
        ColumnSpec("shared_blks_hit", "bigint", nullable=True),
        ColumnSpec("shared_blks_read", "bigint", nullable=True),
        ColumnSpec("blocked_by", "bigint", nullable=True),
    ),
)

STATEMENT_STATS = TableSpec(
    "statement_stats",
    "Cumulative counters of one normalised statement in one snapshot.",
    key=("instance_id", "captured_at", "query_id"),
    columns=(
        ColumnSpec("instance_id", "bigint"),
        ColumnSpec("captured_at", "timestamp"),
        ColumnSpec("query_id", "bigint"),
        ColumnSpec("query_text", "string", nullable=True),
        ColumnSpec("calls", "bigint"),
        ColumnSpec("total_exec_time", "double"),
        ColumnSpec("row_count", "bigint"),
        ColumnSpec("shared_blks_hit", "bigint"),
        ColumnSpec("shared_blks_read", "bigint"),
    ),
)

TABLE_STATS = TableSpec(
    "table_stats",
    "Scans, live and dead rows, blocks and size of one table in one snapshot.",
    key=("instance_id", "captured_at", "relid"),
    columns=(
        ColumnSpec("instance_id", "bigint"),
        ColumnSpec("captured_at", "timestamp"),
        ColumnSpec("relid", "bigint"),
        ColumnSpec("schemaname", "string"),
        ColumnSpec("relname", "string"),
        ColumnSpec("seq_scan", "bigint"),
        ColumnSpec("idx_scan", "bigint", nullable=True),
        ColumnSpec("n_live_tup", "bigint"),
        ColumnSpec("n_dead_tup", "bigint"),
        ColumnSpec("last_vacuum", "timestamp", nullable=True),
        ColumnSpec("last_autovacuum", "timestamp", nullable=True),
        ColumnSpec("total_bytes", "bigint"),
        ColumnSpec("heap_blks_hit", "bigint"),
        ColumnSpec("heap_blks_read", "bigint"),
    ),
)

INDEX_STATS = TableSpec(
    "index_stats",
    "Scans, blocks and size of one index in one snapshot.",
    key=("instance_id", "captured_at", "indexrelid"),
    columns=(
        ColumnSpec("instance_id", "bigint"),
        ColumnSpec("captured_at", "timestamp"),
        ColumnSpec("indexrelid", "bigint"),
        ColumnSpec("relid", "bigint"),
        ColumnSpec("schemaname", "string"),
        ColumnSpec("relname", "string"),
        ColumnSpec("indexrelname", "string"),
        ColumnSpec("idx_scan", "bigint"),
        ColumnSpec("idx_tup_read", "bigint"),
        ColumnSpec("idx_tup_fetch", "bigint"),
        ColumnSpec("index_bytes", "bigint"),
        ColumnSpec("idx_blks_hit", "bigint"),
        ColumnSpec("idx_blks_read", "bigint"),
    ),
)

TABLE_CATALOG = TableSpec(
    "table_catalog",
    "The tables that each instance lists, and the table of which each is a slice.",
    key=("instance_id", "schemaname", "tablename"),
    columns=(
        ColumnSpec("instance_id", "bigint"),
        ColumnSpec("schemaname", "string"),
        ColumnSpec("tablename", "string"),
        ColumnSpec("parent_table", "string", nullable=True),
    ),
)

RELATION_FILES = TableSpec(
    "relation_files",
    "One data file of a table, or of one of its indexes if indexrelname is set.",
    key=("instance_id", "file_path"),
    columns=(
        ColumnSpec("instance_id", "bigint"),
        ColumnSpec("schemaname", "string"),
        ColumnSpec("relname", "string"),
        ColumnSpec("indexrelname", "string", nullable=True),
        ColumnSpec("file_path", "string"),
        ColumnSpec("file_size", "bigint"),
    ),
)

QUERY_PLANS = TableSpec(
    "query_plans",
    "One attempt to capture a statement's execution plan as text.",
    key=("plan_id",),
    columns=(
        ColumnSpec("plan_id", "bigint"),
        ColumnSpec("instance_id", "bigint"),
        ColumnSpec("query_id", "bigint"),
        ColumnSpec("captured_at", "timestamp"),
        ColumnSpec("phase", "string", nullable=True),
        ColumnSpec("query_text", "string"),
        ColumnSpec("plan_text", "string", nullable=True),
        ColumnSpec("error_text", "string", nullable=True),
    ),
)

SLOW_PLANS = TableSpec(
    "slow_plans",
    "One plan that an instance logged by itself, because the execution passed its time limit.",
    key=("plan_id",),
    columns=(
        ColumnSpec("plan_id", "bigint"),
        ColumnSpec("instance_id", "bigint"),
        ColumnSpec("captured_at", "timestamp"),
        ColumnSpec("query_text", "string"),
        ColumnSpec("plan_text", "string", nullable=True),
    ),
)

PLAN_SCHEMAS = TableSpec(
    "plan_schemas",
    "The schema of the table that one scan node of a plan reads.",
    key=("node_no", "plan_id"),
    columns=(
        ColumnSpec("plan_id", "bigint"),
        ColumnSpec("node_no", "int"),
        ColumnSpec("schemaname", "string"),
    ),
)

INDEX_DEFINITIONS = TableSpec(
    "index_definitions",
    "One index as an instance's catalog defines it: its keys in order, and its filter.",
    key=("instance_id", "indexrelid"),
    columns=(
        ColumnSpec("instance_id", "bigint"),
        ColumnSpec("indexrelid", "bigint"),
        ColumnSpec("schemaname", "string"),
        ColumnSpec("relname", "string"),
        ColumnSpec("indexrelname", "string"),
        ColumnSpec("key_columns", "array<string>"),
        ColumnSpec("is_unique", "boolean"),
        ColumnSpec("is_valid", "boolean"),
        ColumnSpec("filter_column", "string", nullable=True),
        ColumnSpec("filter_values", "array<string>", nullable=True),
    ),
)

TABLES = {
    spec.name: spec
    for spec in (
        CUSTOMERS,
        PRODUCTS,
        ORDERS,
        DIAGNOSTIC_LOG,
        STAGED_ROWS,
        QUERY_LOG,
        STATEMENT_STATS,
        TABLE_STATS,
        INDEX_STATS,
        TABLE_CATALOG,
        RELATION_FILES,
        QUERY_PLANS,
        SLOW_PLANS,
        PLAN_SCHEMAS,
        INDEX_DEFINITIONS,
    )
}
