"""Index health: unused indexes, and tables whose sequential scans suggest a missing index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.grading import CRITICAL, FINDING_COLUMNS, WARN, finding_columns
from dbvitals.functions.numbers import size_label
from dbvitals.functions.text import message
from dbvitals.operators.ordering import number_rows, top_k_per_group
from dbvitals.operators.skew import skew_aware_join
from dbvitals.operators.snapshots import (
    INSTANCE,
    latest_snapshot,
    latest_snapshot_times,
)

# Primary keys are detected by name only. The underscore is a single-character LIKE wildcard.
PRIMARY_KEY_PATTERN = "%_pkey"
# Sequential scan thresholds: a table is graded above the first and critical above the second.
MIN_SEQ_SCANS, CRITICAL_SEQ_SCANS = 10, 1000
APPLICATION_SCHEMA = "public"

# The index used for order lookups, and the pattern matching all indexes on orders.
ORDER_LOOKUP_INDEX = "idx_orders_customer_date_status"
ORDER_INDEX_PATTERN = "idx_orders%"

# Check names and message templates for index findings.
UNUSED_CHECK = "unused_index"
UNUSED_FINDING = (
    "Index {indexname} on {tablename} ({index_size}) has never been scanned"
)
UNUSED_ADVICE = "Consider DROP INDEX {indexname}; after workload validation."
SEQ_SCAN_CHECK = "high_seq_scan"
SEQ_SCAN_FINDING = (
    "Table {tablename} has {seq_scan} sequential scans vs {idx_scan} index scans"
)
SEQ_SCAN_ADVICE = "Review query predicates and add selective index strategy."


def _is_primary_key() -> Column:
    return F.col("indexrelname").like(PRIMARY_KEY_PATTERN)


def _index_name() -> Column:
    return F.col("indexrelname").alias("indexname")


def _table_name() -> Column:
    return F.col("relname").alias("tablename")


def _index_size() -> Column:
    return size_label(F.col("index_bytes"))


def never_scanned_indexes(index_stats: DataFrame) -> DataFrame:
    """Return indexes with no scans in their instance's latest snapshot, excluding primary keys."""
    columns = ["indexrelid", "schemaname", _table_name(), _index_name(), "index_bytes"]
    unused = latest_snapshot(
        index_stats, columns, (F.col("idx_scan") == 0) & ~_is_primary_key()
    )
    return unused.withColumn("index_size", _index_size())


def scan_heavy_tables(
    table_stats: DataFrame,
    table_catalog: DataFrame,
    schema: str = APPLICATION_SCHEMA,
    min_seq_scans: int = MIN_SEQ_SCANS,
) -> DataFrame:
    """Return a schema's catalogued tables whose index scans are under half their sequential scans.

    A table with no indexes has a null index scan count and is not reported.
    """
    is_scan_heavy = (F.col("seq_scan") > min_seq_scans) & F.expr(
        "idx_scan < seq_scan div 2"
    )
    tables = latest_snapshot(
        table_stats,
        ["relid", _table_name(), "total_bytes", "seq_scan", "idx_scan"],
        (F.col("schemaname") == schema) & is_scan_heavy,
    )
    join_keys = ["instance_id", "tablename"]
    catalog_keys = table_catalog.filter(F.col("schemaname") == schema).select(join_keys)
    catalogued = skew_aware_join(tables, catalog_keys, join_keys, "left_semi")
    return catalogued.withColumn("table_size", size_label(F.col("total_bytes")))


def unused_indexes(index_stats: DataFrame) -> DataFrame:
    """Rank all never-scanned indexes within each instance, largest first."""
    order = [F.desc("index_bytes"), "indexrelid"]
    return number_rows(
        never_scanned_indexes(index_stats), order, INSTANCE, "rank"
    ).select(
        "instance_id",
        "indexrelid",
        "rank",
        "schemaname",
        "tablename",
        "indexname",
        "index_bytes",
        "index_size",
        F.lit(0).cast("bigint").alias("times_scanned"),
    )


def seq_scan_tables(
    table_stats: DataFrame,
    table_catalog: DataFrame,
    schema: str = APPLICATION_SCHEMA,
    min_seq_scans: int = MIN_SEQ_SCANS,
) -> DataFrame:
    """Rank all scan-heavy tables within each instance by sequential scan count, highest first."""
    tables = scan_heavy_tables(table_stats, table_catalog, schema, min_seq_scans)
    return number_rows(tables, [F.desc("seq_scan"), "relid"], INSTANCE, "rank").select(
        "instance_id",
        "relid",
        "rank",
        "tablename",
        "table_size",
        "seq_scan",
        "idx_scan",
    )


def unused_index_findings(unused: DataFrame) -> DataFrame:
    """Add a warning to every never-scanned index."""
    return unused.withColumns(
        finding_columns(
            F.lit(UNUSED_CHECK),
            F.lit(WARN),
            message(UNUSED_FINDING),
            message(UNUSED_ADVICE),
        )
    )


def seq_scan_findings(tables: DataFrame) -> DataFrame:
    """Add a finding to every scan-heavy table, graded by its sequential scan count."""
    severity = F.when(F.col("seq_scan") > CRITICAL_SEQ_SCANS, CRITICAL).otherwise(WARN)
    return tables.withColumns(
        finding_columns(
            F.lit(SEQ_SCAN_CHECK),
            severity,
            message(SEQ_SCAN_FINDING),
            F.lit(SEQ_SCAN_ADVICE),
        )
    )


def index_health_findings(
    index_stats: DataFrame, table_stats: DataFrame, table_catalog: DataFrame
) -> DataFrame:
    """Union the unused index and sequential scan findings, each with the affected `object_id`.

    `priority` orders an instance's findings: indexes by size, then tables by sequential scan
    count, both descending. `schemaname` and `size` describe the object for reports.
    """
    indexes = unused_index_findings(never_scanned_indexes(index_stats)).selectExpr(
        "instance_id",
        "indexrelid AS object_id",
        "struct(1 AS kind, -index_bytes AS weight, indexrelid AS id) AS priority",
        "schemaname",
        "index_size AS size",
        *FINDING_COLUMNS,
    )
    tables = seq_scan_findings(
        scan_heavy_tables(table_stats, table_catalog)
    ).selectExpr(
        "instance_id",
        "relid AS object_id",
        "struct(2 AS kind, -seq_scan AS weight, relid AS id) AS priority",
        f"'{APPLICATION_SCHEMA}' AS schemaname",
        "table_size AS size",
        *FINDING_COLUMNS,
    )
    return indexes.unionByName(tables)


def most_used_indexes(index_stats: DataFrame, limit: int = 10) -> DataFrame:
    """Return each instance's most scanned indexes, including primary keys."""
    current = latest_snapshot(
        index_stats,
        ["indexrelid", _table_name(), _index_name(), "idx_scan", "index_bytes"],
    )
    top_indexes = top_k_per_group(
        current, limit, [F.desc("idx_scan"), "indexrelid"], INSTANCE
    )
    return top_indexes.withColumn("size", _index_size()).select(
        "instance_id",
        "indexrelid",
        "rank",
        "tablename",
        "indexname",
        "idx_scan",
        "size",
    )


def index_usage(index_stats: DataFrame, name: str = ORDER_LOOKUP_INDEX) -> DataFrame:
    """Return counters for the index with this exact name from each instance's latest snapshot."""
    columns = ["indexrelid", _index_name(), "idx_scan", "idx_tup_read", "idx_tup_fetch"]
    return latest_snapshot(index_stats, columns, F.col("indexrelname") == name)


def indexes_matching(
    index_stats: DataFrame, pattern: str = ORDER_INDEX_PATTERN
) -> DataFrame:
    """Return the scan count and size of current indexes whose names match a LIKE pattern."""
    columns = ["indexrelid", _index_name(), "idx_scan", _index_size().alias("size")]
    return latest_snapshot(index_stats, columns, F.col("indexrelname").like(pattern))


def fleet_droppable_indexes(index_stats: DataFrame) -> DataFrame:
    """Find index definitions with no scans in any instance or snapshot, and their current size.

    Safer than one instance's latest counters, which miss usage before a reset or on other instances.
    """
    definition_key = ["schemaname", "relname", "indexrelname"]
    history = index_stats.filter(~_is_primary_key())
    indexes = history.groupBy(*definition_key, "instance_id", "indexrelid").agg(
        F.max("idx_scan").alias("most_scans"),
        F.min("captured_at").alias("first_seen_at"),
        F.max("captured_at").alias("last_seen_at"),
        F.max_by("index_bytes", "captured_at").alias("index_bytes"),
    )
    with_latest_time = skew_aware_join(
        indexes, latest_snapshot_times(index_stats), INSTANCE
    )
    is_current = F.col("last_seen_at") == F.col("captured_at")
    definitions = with_latest_time.groupBy(*definition_key).agg(
        F.count_distinct(F.when(is_current, F.col("instance_id"))).alias("instances"),
        F.sum(
            F.when(is_current & (F.col("most_scans") == 0), F.col("index_bytes"))
        ).alias("reclaimable_bytes"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("most_scans").alias("most_scans"),
    )
    return definitions.filter("most_scans = 0 AND instances > 0").drop("most_scans")
