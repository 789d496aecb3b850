"""Streaming validation of staged orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.operators import constraints
from dbvitals.operators.sets import union_all
from dbvitals.operators.skew import skew_aware_join
from dbvitals.shop.staging import staged_rows_for_table
from dbvitals.sources.schemas import ORDERS, STAGED_ROWS, Tables
from dbvitals.sources.scratch import materialize
from dbvitals.sources.stored import StoredTable
from dbvitals.streaming.base import DeduplicatingStreamJob

_ROW_KEY = ("row_id",)
_STAGED_ORDER_SCHEMA = ", ".join(
    f"{column.name} {column.type}"
    for column in STAGED_ROWS.columns
    if column.name in ("row_id", "batch_id", "omitted", *ORDERS.column_names)
)


class OrderIntake(DeduplicatingStreamJob):
    """Routes valid staged orders to `accepted`, and invalid ones to `rejected` with reasons.

    Each order is validated independently against orders, customers and products in `shop_tables`.
    """

    name = "order_intake"
    id_column = "row_id"

    def __init__(self, spark: SparkSession, folder: str, shop_tables: Tables):
        super().__init__(spark, folder)
        self._shop = shop_tables
        self.accepted = StoredTable(
            spark, f"{self.path}/accepted", _STAGED_ORDER_SCHEMA
        )
        self.rejected = StoredTable(
            spark, f"{self.path}/rejected", f"{_STAGED_ORDER_SCHEMA}, reasons string"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return staged_rows_for_table(stream_df, ORDERS)

    def store_unseen(self, unseen_df: DataFrame, batch_no: int) -> None:
        batch_df = materialize(unseen_df)
        reasons_df = materialize(self._reasons(batch_df))
        self.accepted.append(
            batch_df.join(reasons_df, "row_id", "left_anti"), self.label(batch_no)
        )
        self.rejected.append(batch_df.join(reasons_df, "row_id"), self.label(batch_no))

    def _reasons(self, batch_df: DataFrame) -> DataFrame:
        """Return the names of the rules that each invalid order violates, in rule order."""
        incoming_ids_df = batch_df.select(*_ROW_KEY, "order_id").dropna()
        existing_ids_df = self._shop[ORDERS.name].select("order_id")
        duplicate_ids_df = skew_aware_join(
            incoming_ids_df, existing_ids_df, ["order_id"], "left_semi"
        )
        row_checks = constraints.build_row_violations(batch_df, ORDERS.columns)
        violations = [
            constraints.find_violations(batch_df, row_checks, _ROW_KEY),
            duplicate_ids_df.select(
                *_ROW_KEY, *constraints.violation(constraints.UNIQUE, "order_id")
            ),
            *constraints.foreign_key_violations(batch_df, ORDERS, self._shop, _ROW_KEY),
        ]
        return (
            union_all(violations)
            .groupBy(*_ROW_KEY)
            .agg(constraints.violated_rule_names().alias("reasons"))
        )

    def result(self) -> DataFrame:
        results_df = self.rejected.read().unionByName(
            self.accepted.read(), allowMissingColumns=True
        )
        return results_df.select(
            "row_id", F.isnull("reasons").alias("accepted"), "reasons"
        )
