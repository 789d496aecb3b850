"""Benchmarks comparing customer lookups on the unsorted orders table and on a sorted copy."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.times import DEFAULT_AS_OF
from dbvitals.session import configured
from dbvitals.shop import orders
from dbvitals.shop.database import ShopDatabase
from dbvitals.shop.layout import active_orders_copy, clustered_orders_copy
from dbvitals.sources.reports import Report, format_paragraph
from dbvitals.sources.schemas import ORDERS
from dbvitals.telemetry import indexes


class ScanMetrics(NamedTuple):
    """Row, file and byte counts for a filtered scan of the orders."""

    rows_returned: int
    rows_read: int
    files_opened: int
    bytes_opened: int

    def summary(self) -> str:
        """Format the metrics for use in a report line."""
        return (
            f"{self.rows_read} orders read, {self.rows_returned} returned and "
            f"{self.rows_read - self.rows_returned} discarded by the filter, "
            f"from {self.files_opened} file(s) of {self.bytes_opened} bytes"
        )


@dataclass(frozen=True)
class PhaseResult:
    """Result rows, elapsed time and scan metrics for one benchmark phase."""

    name: str
    rows: DataFrame
    seconds: float
    scan: ScanMetrics


def measure_scan(filtered_df: DataFrame) -> ScanMetrics:
    """Execute the physical plan of `filtered_df` and sum the metrics of its file scans."""
    # Disable AQE, which would hide the scan nodes inside query stages.
    with configured(filtered_df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = filtered_df.select("*")._jdf.queryExecution()
        rows_returned = execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    leaf_metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]
    scans = [metrics for metrics in leaf_metrics if metrics.contains("numFiles")]
    metric_names = ("numOutputRows", "numFiles", "filesSize")
    return ScanMetrics(
        rows_returned,
        *(sum(scan.apply(name).value() for scan in scans) for name in metric_names),
    )


def run_phase(
    name: str,
    scan_orders: Callable[[], DataFrame],
    transform: Callable[[DataFrame], DataFrame],
) -> PhaseResult:
    """Time a lookup that applies `transform` to the filtered orders from `scan_orders`.

    Scan metrics are collected in a separate run first, so the timing covers only the lookup.
    """
    scan_metrics = measure_scan(scan_orders())
    start_time = time.perf_counter()
    result_df = transform(scan_orders())
    result_df.write.save(format="noop", mode="append")
    seconds = time.perf_counter() - start_time
    return PhaseResult(
        name, result_df.select(F.lit(name).alias("phase"), "*"), seconds, scan_metrics
    )


def _format_comparison(
    customer_id: int, before: PhaseResult, after: PhaseResult
) -> list[str]:
    return [
        f"ORDER LOOKUP FOR CUSTOMER {customer_id}, BEFORE AND AFTER SORTING BY CUSTOMER",
        *(
            f"{x.name}: {x.seconds * 1000:.0f} ms, {x.scan.summary()}"
            for x in (before, after)
        ),
        f"gain: {before.seconds / after.seconds:.1f} times as fast, "
        f"{before.scan.rows_read - after.scan.rows_read} fewer orders read",
    ]


def _write_benchmark_report(
    report: Report, header_lines: Sequence[str], index_stats: DataFrame, details: str
) -> None:
    """Write the header lines, then one line per index using the `details` template."""
    header_df = report.spark.sql("SELECT ? AS text", ["\n".join(header_lines)])
    line = format_paragraph("  instance {instance_id}, {indexname}: " + details)
    body_df = index_stats.select("instance_id", "indexrelid", line.alias("text"))
    # The header has a null instance_id, so it sorts first.
    report.write(
        header_df.unionByName(body_df, allowMissingColumns=True),
        ["instance_id", "indexrelid"],
    )


def optimise_order_lookup(
    database: ShopDatabase,
    index_stats: DataFrame,
    customer_id: int = orders.LOOKUP_CUSTOMER,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Benchmark a customer's delivered orders lookup on the table, then on a new sorted copy."""
    table = database.table(ORDERS)
    copy = clustered_orders_copy(database.spark, database.folder)

    def benchmark_lookup(
        name: str, read_orders: Callable[[], DataFrame]
    ) -> PhaseResult:
        return run_phase(
            name,
            lambda: orders.orders_by_status(read_orders(), customer_id),
            orders.newest_first,
        )

    copy.drop()
    database.analyze(ORDERS)
    before = benchmark_lookup("before", table.read)

    copy.create(table.read(), table.state)
    database.analyze(ORDERS, "clustered_orders", copy.location)
    after = benchmark_lookup("after", lambda: copy.of_customer(customer_id))

    _write_benchmark_report(
        Report(database.spark, database.folder, "optimisation", as_of),
        [
            *_format_comparison(customer_id, before, after),
            f"Indexes named like {indexes.ORDER_INDEX_PATTERN}:",
        ],
        indexes.indexes_matching(index_stats),
        details="{idx_scan} scans, {size}",
    )
    return before.rows.unionByName(after.rows)


def optimise_order_history(
    shop_orders: DataFrame,
    source_version: str,
    shop_customers: DataFrame,
    shop_products: DataFrame,
    index_stats: DataFrame,
    folder: str,
    customer_id: int = orders.LOOKUP_CUSTOMER,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Benchmark a customer's order history before and after sorting, and build the active copy.

    `source_version` is the version of `shop_orders` and is recorded in both copies.
    """
    spark = shop_orders.sparkSession
    copy = clustered_orders_copy(spark, folder)

    def benchmark_history(
        name: str, read_orders: Callable[[], DataFrame]
    ) -> PhaseResult:
        def scan_orders() -> DataFrame:
            delivered_orders = orders.orders_by_status(read_orders(), customer_id)
            return orders.placed_within(delivered_orders, orders.LOOKUP_DAYS, as_of)

        def build_history(filtered_df: DataFrame) -> DataFrame:
            return orders.build_order_history(
                filtered_df, shop_customers, shop_products, customer_id
            )

        return run_phase(name, scan_orders, build_history)

    before = benchmark_history("before", lambda: shop_orders)
    copy.rebuild(shop_orders, source_version)
    after = benchmark_history("after", lambda: copy.of_customer(customer_id))
    active_orders_copy(spark, folder).rebuild(shop_orders, source_version)

    _write_benchmark_report(
        Report(spark, folder, "optimisation_history", as_of),
        [
            *_format_comparison(customer_id, before, after),
            f"Counters of {indexes.ORDER_LOOKUP_INDEX}:",
        ],
        indexes.index_usage(index_stats),
        details="{idx_scan} scans, {idx_tup_read} entries read, {idx_tup_fetch} rows fetched",
    )
    return before.rows.unionByName(after.rows)


def lookup_rows_discarded(
    shop_orders: DataFrame,
    source_version: str,
    folder: str,
    customer_id: int = orders.LOOKUP_CUSTOMER,
    status: str = orders.LOOKUP_STATUS,
    days: int = orders.LOOKUP_DAYS,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Count and report rows scanned but filtered out by both lookups, before and after sorting."""
    spark = shop_orders.sparkSession
    copy = clustered_orders_copy(spark, folder)
    copy.rebuild(shop_orders, source_version)
    order_count = shop_orders.count()
    lines = [f"READS OF THE LOOKUPS FOR CUSTOMER {customer_id} IN {order_count} ORDERS"]
    rows = []
    for phase, orders_df in (
        ("before", shop_orders),
        ("after", copy.of_customer(customer_id)),
    ):
        status_df = orders.orders_by_status(orders_df, customer_id, status)
        lookups = {
            "status": status_df,
            "history": orders.placed_within(status_df, days, as_of),
        }
        for lookup, filtered_df in lookups.items():
            scan_metrics = measure_scan(filtered_df)
            lines.append(f"{lookup}, {phase}: {scan_metrics.summary()}")
            rows.append(
                {"lookup": lookup, "phase": phase, "rows_stored": order_count}
                | scan_metrics._asdict()
            )
    report_df = spark.sql("SELECT ? AS text", ["\n".join(lines)])
    Report(spark, folder, "rows_discarded", as_of).write(report_df, ["text"])
    metrics_df = spark.createDataFrame(pa.Table.from_pylist(rows)).drop(
        "files_opened", "bytes_opened"
    )
    return metrics_df.withColumn(
        "rows_discarded", F.col("rows_read") - F.col("rows_returned")
    )
