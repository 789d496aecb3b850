"""The shop database: four stored tables in one folder, registered in the Spark catalog."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.operators.inserts import cast_to_schema, insert_rows
from dbvitals.operators.sets import union_all
from dbvitals.session import run_concurrently
from dbvitals.shop.layout import update_copies
from dbvitals.shop.statistics import (
    PROFILE_SCHEMA,
    null_count_aggregates,
    profile_table,
    aggregate_per_column,
)
from dbvitals.sources.folders import make_folder
from dbvitals.sources.schemas import (
    CUSTOMERS,
    DIAGNOSTIC_LOG,
    ORDERS,
    PRODUCTS,
    ColumnSpec,
    Tables,
    TableSpec,
)
from dbvitals.sources.stored import FIRST_WRITE, StoredTable, empty_dataframe

# Parent tables come before the tables that reference them.
SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, DIAGNOSTIC_LOG)


def with_lineage(spec: TableSpec) -> TableSpec:
    """Add a `row_id` column linking each row to its staging row. Other readers do not see it."""
    return spec.with_column(ColumnSpec("row_id", "bigint", nullable=True))


class ShopDatabase:
    """The tables in `folder`. Once registered, SQL can query them as <name>.orders and so on."""

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        self.spark = spark
        self.folder = folder
        self.name = name or f"shop_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the stored table for `spec`."""
        return StoredTable.of(self.spark, self.folder, spec)

    def adopt(self, spec: TableSpec, df: DataFrame) -> StoredTable:
        """Return the stored table, initializing it from `df` without validation if it is new."""
        table = self.table(spec)
        table.start_with(cast_to_schema(df, spec))
        return table

    def compact_orders(self) -> None:
        """Merge any pending updates into the orders data files. Table contents are unchanged."""
        table = self.table(with_lineage(ORDERS))
        if table.updates():
            previous_state = table.state
            table.compact()
            update_copies(
                table,
                self.folder,
                previous_state,
                empty_dataframe(self.spark, ORDERS.schema),
            )

    def declare(
        self, spec: TableSpec, name: str | None = None, location: str | None = None
    ) -> str:
        """Register a table, or a copy with its own `name` and `location`, in the catalog if absent.

        Returns the qualified name, which points to the table's current data files. SQL queries do
        not see updates stored separately from those files, so the table is compacted first.
        """
        if spec is ORDERS and not location:
            self.compact_orders()
        qualified_name = f"{self.name}.{name or spec.stored_name}"
        params = {
            "database": self.name,
            "folder": make_folder(self.spark, self.folder),
            "table": qualified_name,
            "comment": spec.comment,
            "location": make_folder(self.spark, location or self.table(spec).location),
        }
        statements = (
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :folder",
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({spec.schema}) USING parquet "
            "OPTIONS (recursiveFileLookup true) COMMENT :comment LOCATION :location",
            "ALTER TABLE IDENTIFIER(:table) SET LOCATION :location",
        )
        for statement in statements:
            self.spark.sql(statement, params)
        return qualified_name

    def create_tables(self) -> None:
        """Register all four tables. Existing tables keep their rows."""
        for spec in SHOP_TABLES:
            self.declare(spec)

    def analyze(
        self, spec: TableSpec, name: str | None = None, location: str | None = None
    ) -> str:
        """Register a table with `declare` and refresh its optimizer statistics."""
        qualified_name = self.declare(spec, name, location)
        self.spark.sql(
            "ANALYZE TABLE IDENTIFIER(?) COMPUTE STATISTICS FOR ALL COLUMNS",
            [qualified_name],
        )
        return qualified_name

    def refresh_statistics(self) -> None:
        """Run `analyze` on all four tables concurrently."""
        run_concurrently(self.spark, self.analyze, SHOP_TABLES)

    def analyze_tables(self) -> DataFrame:
        """Refresh all table statistics and store exact column profiles in the database folder."""
        self.refresh_statistics()
        profiles = (
            profile_table(spec.name, self.table(spec).read()) for spec in SHOP_TABLES
        )
        stats_table = StoredTable(
            self.spark, f"{self.folder}/column_statistics", PROFILE_SCHEMA
        )
        stats_table.replace(union_all(profiles))
        return stats_table.read()

    def bootstrap(self, inputs: Tables) -> None:
        """Register the tables, validate and load those never written to, and refresh statistics."""
        self.create_tables()
        loaded: dict[str, DataFrame] = {}
        for spec in SHOP_TABLES:
            table = self.table(spec)
            if not table.labels():
                insert_rows(
                    table, spec, inputs[spec.name], parents=loaded, label=FIRST_WRITE
                )
            loaded[spec.name] = table.read()
        self.refresh_statistics()

    def describe(self) -> DataFrame:
        """Return catalog metadata and null counts, one row per column of the registered tables."""
        return union_all(self._describe(spec.stored_name) for spec in SHOP_TABLES)

    def _describe(self, name: str) -> DataFrame:
        qualified_name = f"{self.name}.{name}"
        df = self.spark.table(qualified_name)
        types = dict(df.dtypes)

        def build_metrics(column: str) -> dict[str, Column]:
            return {
                "position": F.lit(df.columns.index(column) + 1),
                "data_type": F.lit(types[column]),
                **null_count_aggregates(column),
            }

        comment = F.lit(self.spark.catalog.getTable(qualified_name).description)
        return aggregate_per_column(name, df, list(types), build_metrics).withColumn(
            "table_comment", comment
        )
