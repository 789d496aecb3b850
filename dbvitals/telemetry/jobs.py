"""Telemetry jobs. Each reads its tables from `data_dir` and returns its result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dbvitals.functions.times import DEFAULT_AS_OF
from dbvitals.sources.folders import output_folder
from dbvitals.sources.readers import read_table, read_tables
from dbvitals.telemetry import (
    bloat,
    cache,
    coverage,
    executions,
    indexes,
    ingest,
    locks,
    sizes,
    statements,
)


def ingest_telemetry_exports(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store the four statistics exports, and report row counts per instance."""
    exports = read_tables(spark, data_dir, *ingest.EXPORTS)
    return ingest.ingest_exports(spark, exports, output_folder(spark, out_dir))


def merge_current_table_stats(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert table statistics into a stored table with the latest row per database table."""
    table_stats = read_table(spark, data_dir, "table_stats")
    current_stats = ingest.CurrentTableStats(spark, output_folder(spark, out_dir))
    current_stats.backfill(table_stats)
    return current_stats.read()


def fleet_statement_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all statements by total execution time across the fleet, to prioritize tuning."""
    return statements.fleet_statement_ranking(
        read_table(spark, data_dir, "statement_stats")
    )


def statement_interval_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative statement counters to per-interval deltas, handling counter resets."""
    return statements.statement_interval_deltas(
        read_table(spark, data_dir, "statement_stats")
    )


def rollup_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll executions up into counters per statement, with literals masked."""
    return executions.rollup_statements(read_table(spark, data_dir, "query_log"))


def slow_queries_from_log(
    spark: SparkSession,
    data_dir: str,
    *,
    min_calls: int = statements.MIN_CALLS,
    min_avg_ms: float = statements.MIN_AVG_MS,
) -> DataFrame:
    """Grade each instance's slowest statements from the log, for when counters are not exported."""
    query_log = read_table(spark, data_dir, "query_log")
    return executions.slow_queries_from_log(query_log, min_calls, min_avg_ms)


def statement_regressions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find statements whose mean latency more than doubled week over week."""
    return executions.statement_regressions(
        read_table(spark, data_dir, "query_log"), as_of
    )


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individual executions far slower than their statement's median latency."""
    return executions.latency_anomalies(read_table(spark, data_dir, "query_log"))


def repeated_statement_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that ran the same statement at least ten times in a row."""
    return executions.repeated_statement_bursts(
        read_table(spark, data_dir, "query_log")
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each statement's median and tail latency across the fleet."""
    return executions.approx_latency_percentiles(
        read_table(spark, data_dir, "query_log")
    )


def approx_heavy_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: statements with a significant share of all executions."""
    return executions.approx_heavy_statements(read_table(spark, data_dir, "query_log"))


def lock_wait_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every execution that waited for a lock to its root blocker."""
    return locks.lock_wait_roots(read_table(spark, data_dir, "query_log"))


def unused_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all never-scanned indexes, largest first, excluding primary keys."""
    return indexes.unused_indexes(read_table(spark, data_dir, "index_stats"))


def seq_scan_tables(
    spark: SparkSession, data_dir: str, *, schema: str = indexes.APPLICATION_SCHEMA
) -> DataFrame:
    """List the catalogued tables that are read mostly by sequential scans."""
    tables = read_tables(spark, data_dir, "table_stats", "table_catalog")
    return indexes.seq_scan_tables(**tables, schema=schema)


def most_used_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each instance's ten most scanned indexes."""
    return indexes.most_used_indexes(read_table(spark, data_dir, "index_stats"))


def index_usage(
    spark: SparkSession, data_dir: str, *, name: str = indexes.ORDER_LOOKUP_INDEX
) -> DataFrame:
    """Report usage counters for the named index on each instance that has it."""
    return indexes.index_usage(read_table(spark, data_dir, "index_stats"), name)


def indexes_matching(
    spark: SparkSession, data_dir: str, *, pattern: str = indexes.ORDER_INDEX_PATTERN
) -> DataFrame:
    """List the scan count and size of indexes whose names match a LIKE pattern."""
    return indexes.indexes_matching(read_table(spark, data_dir, "index_stats"), pattern)


def fleet_droppable_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indexes never scanned on any instance, with the space reclaimable by dropping them."""
    return indexes.fleet_droppable_indexes(read_table(spark, data_dir, "index_stats"))


def redundant_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indexes that are duplicates or covered by a wider one, with their size."""
    tables = read_tables(spark, data_dir, "index_definitions", "index_stats")
    return coverage.redundant_indexes(**tables)


def relation_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum file sizes per index, and per table including its indexes."""
    return sizes.relation_sizes(read_table(spark, data_dir, "relation_files"))


def cache_miss_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each instance's top ten tables by disk reads, to explain a low cache hit ratio."""
    return cache.cache_miss_tables(
        **read_tables(spark, data_dir, "table_stats", "index_stats")
    )


def cache_hit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade cache hit ratios per snapshot interval, since cumulative counters mask changes."""
    return cache.cache_hit_trend(
        **read_tables(spark, data_dir, "table_stats", "index_stats")
    )


def vacuum_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every bloated table, including those outside the bloat check's top ten."""
    return bloat.vacuum_backlog(read_table(spark, data_dir, "table_stats"))


def partition_tree_bloat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the size and bloat of nested partitions up to their root tables."""
    tables = read_tables(spark, data_dir, "table_catalog", "table_stats")
    return bloat.partition_tree_bloat(**tables)
