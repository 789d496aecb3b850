"""Copies of the orders table sorted by customer, serving as indexes over Parquet data.

Lookups prune files by their min/max customer ID, and Parquet page statistics then skip most of
each remaining file. Each copy records its source table version. Table writes are applied to the
copy as patches containing only the changed rows. Lookups against a stale copy raise an error.
"""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.operators.sets import apply_upserts
from dbvitals.session import run_concurrently
from dbvitals.shop.orders import is_active, orders_by_customer
from dbvitals.sources.folders import (
    VersionedFolder,
    exists,
    make_folder,
    publishing,
    read_text_file,
    write_text_file,
)
from dbvitals.sources.readers import SourceError
from dbvitals.sources.schemas import ORDERS
from dbvitals.sources.stored import MAX_UPDATES, StoredTable, empty_dataframe

# A page is the smallest unit a lookup can read, so use a tenth of the default page row limit.
_WRITE_OPTIONS = {"parquet.page.row.count.limit": "2000"}
_FILE_RANGES_SCHEMA = "file_name string, first_customer bigint, last_customer bigint"
_SOURCE = "_source"


class ClusteredOrders:
    """A stored copy of the orders matching `predicate`, sorted by customer and then by `order`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: Sequence[Column],
        predicate: Column | None = None,
    ):
        self.spark = spark
        self._versions = VersionedFolder(spark, path)
        # Ending the sort key with order_id lets a high-volume customer's orders span several files.
        self._order = [F.asc_nulls_last("customer_id"), *order, F.asc("order_id")]
        self._only = F.lit(True) if predicate is None else predicate

    @property
    def location(self) -> str:
        """The directory of base Parquet files from the last build, excluding patches."""
        return f"{self._versions.current()}/rows"

    @property
    def source(self) -> str | None:
        """The source table version that this copy was last synced to."""
        *_, latest_dir = self._versions.current(), *self._patches().all()
        return read_text_file(self.spark, latest_dir, _SOURCE)

    def _patches(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self._versions.current()}/patches")

    def exists(self) -> bool:
        """Return whether the copy has been built and not subsequently dropped."""
        return exists(self.spark, self.location)

    def create(self, shop_orders: DataFrame, source_version: str) -> None:
        """Build the copy if it does not exist."""
        if not self.exists():
            self.rebuild(shop_orders, source_version)

    def rebuild(self, shop_orders: DataFrame, source_version: str) -> None:
        """Rebuild the copy. Readers see the previous version until the new one is published."""
        with publishing(self.spark, self._versions.next()) as temp_dir:
            self._write(shop_orders.filter(self._only), source_version, temp_dir)
            written_df = self._read(f"{temp_dir}/rows").select(
                "_metadata.file_name", "customer_id"
            )
            file_ranges = written_df.groupBy("file_name").agg(
                F.min("customer_id").alias("first_customer"),
                F.max("customer_id").alias("last_customer"),
            )
            file_ranges.write.parquet(f"{temp_dir}/ranges")

    def follow(
        self, table: StoredTable, previous_version: str, changed_df: DataFrame | None
    ) -> None:
        """Sync with `table` by applying `changed_df`, all rows upserted since `previous_version`.

        Falls back to a full rebuild if `changed_df` is None, the copy is not at
        `previous_version`, or the patch limit has been reached.
        """
        current_version = table.state
        synced_version = self.source
        if not self.exists() or synced_version == current_version:
            return
        if (
            changed_df is None
            or synced_version != previous_version
            or len(self._patches().all()) >= MAX_UPDATES
        ):
            self.rebuild(table.read(), current_version)
            return
        with publishing(self.spark, self._patches().next()) as temp_dir:
            self._write(changed_df, current_version, temp_dir)

    def _write(self, orders: DataFrame, source_version: str, folder: str) -> None:
        partitioned_df = orders.select(ORDERS.column_names).repartitionByRange(
            *self._order
        )
        sorted_df = partitioned_df.sortWithinPartitions(*self._order)
        sorted_df.write.options(**_WRITE_OPTIONS).parquet(f"{folder}/rows")
        write_text_file(self.spark, f"{folder}/{_SOURCE}", source_version)

    def drop(self) -> None:
        """Drop the copy, if it exists, by adding an empty version as a tombstone."""
        if self.exists():
            make_folder(self.spark, self._versions.next())

    def reflecting(self, expected_version: str) -> Self:
        """Return this copy, or raise `SourceError` if it is missing or not at `expected_version`."""
        self._built_version()
        if self.source != expected_version:
            raise SourceError(
                f"the sorted copy at {self._versions.path} is outdated and must be rebuilt: "
                f"it reflects {self.source}, but the orders are now {expected_version}"
            )
        return self

    def _built_version(self) -> str:
        if not self.exists():
            raise SourceError(f"no sorted copy of the orders at {self._versions.path}")
        return self._versions.current()

    def _read(self, *paths: str) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, ORDERS.schema)
        return self.spark.read.schema(ORDERS.schema).parquet(*paths)

    def _patched(self, read: Callable[..., DataFrame], *base_paths: str) -> DataFrame:
        patches = [read(f"{patch_dir}/rows") for patch_dir in self._patches().all()]
        return apply_upserts(read(*base_paths), patches, ORDERS.key).filter(self._only)

    def read(self) -> DataFrame:
        """Read the full copy with patches applied."""
        return self._patched(self._read, f"{self._built_version()}/rows")

    def read_with_places(self) -> DataFrame:
        """Read the full copy with `file_name` and `row_in_file` metadata columns."""
        metadata_columns = "_metadata.file_name", F.col("_metadata.row_index").alias(
            "row_in_file"
        )
        base_path = f"{self._built_version()}/rows"
        return self._patched(
            lambda path: self._read(path).select("*", *metadata_columns), base_path
        )

    def of_customer(self, customer_id: int) -> DataFrame:
        """Read a customer's orders, pruning files by customer ID range.

        Writes never change an order's customer, so patches can safely be filtered by customer too.
        """
        version_dir = self._built_version()
        file_ranges = self.spark.read.schema(_FILE_RANGES_SCHEMA).parquet(
            f"{version_dir}/ranges"
        )
        in_range = F.lit(customer_id).between(
            F.col("first_customer"), F.col("last_customer")
        )
        files = [
            f"{version_dir}/rows/{row.file_name}"
            for row in file_ranges.filter(in_range).collect()
        ]
        return self._patched(
            lambda *paths: orders_by_customer(self._read(*paths), customer_id), *files
        )


def clustered_orders_copy(spark: SparkSession, folder: str) -> ClusteredOrders:
    """Return the copy sorted by customer, date descending and status (a composite index)."""
    order = [F.desc_nulls_first("order_date"), F.asc_nulls_last("status")]
    return ClusteredOrders(spark, f"{folder}/clustered_orders", order)


def active_orders_copy(spark: SparkSession, folder: str) -> ClusteredOrders:
    """Return the copy of open orders sorted by customer and date descending (a partial index)."""
    order = [F.desc_nulls_first("order_date")]
    return ClusteredOrders(spark, f"{folder}/active_orders", order, is_active())


def order_copies(spark: SparkSession, folder: str) -> dict[str, ClusteredOrders]:
    """Return both copies in `folder`, keyed by layout name, whether or not they have been built."""
    return {
        "clustered": clustered_orders_copy(spark, folder),
        "active": active_orders_copy(spark, folder),
    }


def update_copies(
    table: StoredTable, folder: str, previous_version: str, changed_df: DataFrame | None
) -> None:
    """Sync each existing copy in `folder` after a write to the orders table."""
    copies = order_copies(table.spark, folder).values()
    run_concurrently(
        table.spark,
        lambda copy: copy.follow(table, previous_version, changed_df),
        copies,
    )
