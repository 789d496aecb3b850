"""Plan analysis jobs. Each reads its input tables from `data_dir` and returns a DataFrame."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dbvitals.functions.times import DEFAULT_AS_OF
from dbvitals.plans import (
    advice,
    flags,
    history,
    maintenance,
    metrics,
    nodes,
    scan_columns,
    scans,
)
from dbvitals.plans.advice import AdviceSettings
from dbvitals.sources.folders import output_folder
from dbvitals.sources.readers import read_table, read_tables
from dbvitals.sources.reports import Report


def plan_interpretation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each captured plan as human-readable remarks with severity levels."""
    return flags.plan_interpretation(read_table(spark, data_dir, "query_plans"))


def plan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each plan's planning time, execution time and count of rows removed by filters."""
    return metrics.plan_metrics(read_table(spark, data_dir, "query_plans"))


def plan_sort_spills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and size of sort spills to disk for each instance."""
    return metrics.plan_sort_spills(read_table(spark, data_dir, "query_plans"))


def plan_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse plan text into a table of nodes with their parents, estimates and runtime statistics."""
    return nodes.plan_nodes(read_table(spark, data_dir, "query_plans"))


def plan_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each plan's critical path through its most expensive nodes to locate bottlenecks."""
    return nodes.plan_critical_path(read_table(spark, data_dir, "query_plans"))


def plan_row_misestimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables whose scan row estimates are off by 10x, a sign of stale statistics."""
    return scans.plan_row_misestimates(read_table(spark, data_dir, "query_plans"))


def missing_index_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tables by the number of rows their full scans read and then filter out."""
    tables = read_tables(spark, data_dir, "query_plans", "table_stats", "table_catalog")
    return scans.missing_index_candidates(**tables)


def table_join_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables that are queried together and so must be tuned or migrated together."""
    return scans.table_join_groups(read_table(spark, data_dir, "query_plans"))


def compare_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each statement's access path and execution time before and after adding an index."""
    return history.compare_plans(read_table(spark, data_dir, "query_plans"))


def plan_access_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find access path changes between captures, flagging regressions to a full scan."""
    return history.plan_access_changes(read_table(spark, data_dir, "query_plans"))


def slow_queries_with_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each slow statement to its latest plan as of the snapshot time."""
    tables = read_tables(spark, data_dir, "statement_stats", "query_plans")
    return history.slow_queries_with_plans(**tables)


def plan_scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the filter and sort columns of each full scan."""
    tables = read_tables(spark, data_dir, "query_plans", "slow_plans")
    return scan_columns.plan_scan_columns(**tables)


def composite_index_advice(
    spark: SparkSession,
    data_dir: str,
    *,
    min_calls: int = AdviceSettings.min_calls,
    min_avg_ms: float = AdviceSettings.min_avg_ms,
    min_table_rows: int = AdviceSettings.min_table_rows,
    max_kept_share: float = AdviceSettings.max_kept_share,
) -> DataFrame:
    """Propose composite and partial indexes for full scans in slow statements.

    All proposals are returned. `pays` is true unless an existing index covers the proposal, its
    table has fewer than `min_table_rows` rows, or its scans return more than `max_kept_share` of
    the rows they read.
    """
    settings = AdviceSettings(min_calls, min_avg_ms, min_table_rows, max_kept_share)
    tables = read_tables(spark, data_dir, *advice.SOURCE_TABLES)
    return advice.propose_indexes(tables, settings).drop(
        *advice.INDEX_DEFINITION_COLUMNS
    )


def fleet_maintenance_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a script of CREATE INDEX, DROP INDEX and VACUUM statements for each instance."""
    plan = maintenance.build_maintenance_plan(
        read_tables(spark, data_dir, *advice.SOURCE_TABLES)
    )
    report = Report(spark, output_folder(spark, out_dir), "maintenance", as_of)
    maintenance.write_scripts(plan, report)
    return plan
