"""Apply staged bulk inserts and order status updates to the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.times import DEFAULT_AS_OF
from dbvitals.operators import constraints
from dbvitals.operators.inserts import (
    cast_to_schema,
    defaulted_columns,
    assign_sequential_ids,
)
from dbvitals.operators.sets import latest_per_key
from dbvitals.operators.skew import skew_aware_join
from dbvitals.shop.database import ShopDatabase, with_lineage
from dbvitals.shop.layout import active_orders_copy, update_copies
from dbvitals.shop.staging import (
    STAGED_ROW_KEY,
    STATUS_TARGET,
    batch_violations,
    is_for_target,
    staged_rows_for_table,
)
from dbvitals.sources.schemas import ORDER_STATUS, ORDERS, Tables, TableSpec
from dbvitals.sources.scratch import materialize_and_cleanup, materialize, scratch_scope
from dbvitals.sources.stored import StoredTable

VIOLATIONS_SCHEMA = (
    "batch_id bigint, row_id bigint, rule string, column_name string, value string"
)


def rejections_table(database: ShopDatabase, target: str) -> StoredTable:
    """Return the table of constraint violations from the latest load into `target`."""
    return StoredTable(
        database.spark, f"{database.folder}/rejected_{target}", VIOLATIONS_SCHEMA
    )


def _not_yet_loaded(staged_rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate staged rows and exclude those already loaded, without scanning older loads."""
    min_row_id = staged_rows.agg(F.min("row_id")).scalar()
    loaded_ids = existing_df.select("row_id").filter(F.col("row_id") >= min_row_id)
    return staged_rows.distinct().join(loaded_ids, "row_id", "left_anti")


def load_staged(
    database: ShopDatabase,
    spec: TableSpec,
    staged_rows: DataFrame,
    parent_tables: Tables | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> None:
    """Insert a table's staged rows atomically per batch.

    Any invalid row causes its whole batch to be rejected, with the violations recorded in
    `rejections_table`. Previously loaded rows are skipped, so the load can be rerun as the staging
    area grows. New orders are also added to the sorted copies.
    """
    table = database.table(with_lineage(spec))
    previous_version, inserted_df = table.state, None
    rejections = rejections_table(database, spec.stored_name)
    with scratch_scope(database.spark):
        existing_df = table.read()
        pending_df = _not_yet_loaded(
            staged_rows_for_table(staged_rows, spec), existing_df
        )
        defaulted_df = materialize(
            pending_df.withColumns(defaulted_columns(pending_df, spec, as_of))
        )
        rejections.replace(
            batch_violations(defaulted_df, spec, existing_df, parent_tables or {})
        )

        rejected_batches = rejections.read().select("batch_id").distinct()
        valid_df = materialize(
            skew_aware_join(defaulted_df, rejected_batches, ["batch_id"], "left_anti")
        )
        if not valid_df.isEmpty():
            is_missing_id = F.col(spec.id_column).isNull()
            with_new_ids_df = assign_sequential_ids(
                valid_df.filter(is_missing_id),
                spec.id_column,
                ["row_id"],
                after=[existing_df, valid_df],
            )
            to_insert_df = cast_to_schema(
                valid_df.filter(~is_missing_id).unionByName(with_new_ids_df),
                with_lineage(spec),
            )
            inserted_df = table.read_writes([table.append(to_insert_df)])
    if spec is ORDERS:
        update_copies(table, database.folder, previous_version, inserted_df)


def _status_changes(staged_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each distinct status change to its order as a `stored` struct (null if unmatched)."""
    changes = staged_rows.filter(is_for_target(STATUS_TARGET))
    changes = materialize(
        changes.select(*STAGED_ROW_KEY, "sent_at", "order_id", "status").distinct()
    )
    existing_orders = orders.select("order_id", F.struct("*").alias("stored"))
    return materialize(skew_aware_join(changes, existing_orders, ["order_id"], "left"))


def merge_order_status(database: ShopDatabase, staged_rows: DataFrame) -> DataFrame:
    """Apply the latest valid status change per order to the table and its sorted copies.

    Only orders whose status differs are written, so the merge is idempotent. A rerun also repairs
    copies left stale by an interrupted run. Invalid changes are recorded in `rejections_table`.
    Returns `order_id`, `new_status` and `change_row_id` for each order's latest valid change.
    """
    table = database.table(with_lineage(ORDERS))
    previous_version = table.state
    active_orders_copy(database.spark, database.folder).create(
        table.read(), previous_version
    )

    def merge() -> DataFrame:
        changes = _status_changes(staged_rows, table.read())
        checks = constraints.build_row_violations(
            changes, [ORDER_STATUS], [constraints.DOMAIN]
        )
        checks.append(
            constraints.Violation(
                constraints.FOREIGN_KEY, "order_id", F.isnull("stored")
            )
        )
        violations = constraints.find_violations(changes, checks, STAGED_ROW_KEY)
        rejections_table(database, STATUS_TARGET).replace(violations)

        valid_changes = changes.filter(
            ~constraints.has_any_violation(checks).eqNullSafe(True)
        )
        sort_key = F.struct("sent_at", "row_id")
        latest_changes = materialize(
            latest_per_key(valid_changes.withColumn("at", sort_key), ["order_id"], "at")
        )
        updates = latest_changes.filter(
            ~F.col("status").eqNullSafe(F.col("stored.status"))
        )
        updated_order = (
            F.col("stored").withField("status", F.col("status")).alias("order")
        )
        changed_df = updates.select(updated_order).select("order.*")
        if not changed_df.isEmpty():
            table.update(changed_df)
        update_copies(table, database.folder, previous_version, changed_df)
        return latest_changes.selectExpr(
            "order_id", "status AS new_status", "row_id AS change_row_id"
        )

    return materialize_and_cleanup(database.spark, merge)
