"""Streaming jobs. Each processes the files available in `data_dir` and returns its result.

Checkpoints and tables are stored in `out_dir`. Rerun a job with the same `out_dir` to process only
new files, or call the job class's `start` method to run it continuously.
"""

from pyspark.sql import DataFrame, SparkSession

from dbvitals.sources.folders import output_folder
from dbvitals.sources.readers import read_stream, read_table, read_tables
from dbvitals.streaming.bloat import BloatAlerts
from dbvitals.streaming.executions import SlowQueryWindows, StatementStats
from dbvitals.streaming.findings import SeverityCounts
from dbvitals.streaming.orders import OrderIntake
from dbvitals.streaming.plans import PlanFindings, PlanSpeedups


def stream_statement_stats(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update per-statement counters from the query log."""
    executions_df = read_stream(spark, data_dir, "query_log")
    return StatementStats(spark, output_folder(spark, out_dir)).catch_up(executions_df)


def stream_slow_query_windows(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Flag hourly windows in which an instance had a high average execution time."""
    executions_df = read_stream(spark, data_dir, "query_log")
    return SlowQueryWindows(spark, output_folder(spark, out_dir)).catch_up(
        executions_df
    )


def stream_plan_findings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Check plans as they are captured, and log each finding exactly once."""
    captures_df = read_stream(spark, data_dir, "query_plans")
    existing_log_df = read_table(spark, data_dir, "diagnostic_log")
    return PlanFindings(spark, output_folder(spark, out_dir), existing_log_df).catch_up(
        captures_df
    )


def stream_plan_speedups(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Join 'before' and 'after' plan captures as they arrive, and write each pair's speedup."""
    captures_df = read_stream(spark, data_dir, "query_plans")
    return PlanSpeedups(spark, output_folder(spark, out_dir)).catch_up(captures_df)


def stream_bloat_alerts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Alert when a table's bloat severity changes between consecutive snapshots."""
    snapshots_df = read_stream(spark, data_dir, "table_stats")
    return BloatAlerts(spark, output_folder(spark, out_dir)).catch_up(snapshots_df)


def stream_severity_counts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily counts of findings and affected instances by severity."""
    findings_df = read_stream(spark, data_dir, "diagnostic_log")
    return SeverityCounts(spark, output_folder(spark, out_dir)).catch_up(findings_df)


def stream_order_intake(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate incoming staged orders, accepting valid ones and rejecting the rest with reasons."""
    staged_df = read_stream(spark, data_dir, "staged_rows")
    shop_tables = read_tables(
        spark, data_dir, "shop_orders", "shop_customers", "shop_products"
    )
    return OrderIntake(spark, output_folder(spark, out_dir), shop_tables).catch_up(
        staged_df
    )
