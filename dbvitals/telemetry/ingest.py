"""Ingest exported statistics into stored tables, tolerating late and duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.operators import constraints
from dbvitals.operators.sets import union_all
from dbvitals.operators.skew import skew_aware_join
from dbvitals.operators.snapshots import INSTANCE, latest_snapshot_times
from dbvitals.session import run_concurrently
from dbvitals.sources.schemas import TABLES, Tables, TableSpec
from dbvitals.sources.scratch import materialize, scratch_scope
from dbvitals.sources.stored import StoredTable

EXPORTS = ("statement_stats", "table_stats", "index_stats", "table_catalog")


def ingest_exports(spark: SparkSession, exports: Tables, folder: str) -> DataFrame:
    """Write each export to the table of the same name and return a per-instance ingestion report.

    Nothing is written if any export has a null in a required column. This also catches a single
    file that is missing the column, since it is read as null.
    """

    def validate(name: str) -> None:
        row_checks = constraints.build_row_violations(
            exports[name], TABLES[name].columns
        )
        violations = constraints.find_violations(exports[name], row_checks, keep=())
        constraints.raise_on_violations([violations], name)

    def ingest(name: str) -> DataFrame:
        table = StoredTable.of(spark, folder, TABLES[name])
        with scratch_scope(spark):
            _store(table, TABLES[name], exports[name])
        return _build_ingestion_report(name, exports[name], table.read())

    run_concurrently(spark, validate, exports)
    return union_all(run_concurrently(spark, ingest, exports))


def _store(table: StoredTable, spec: TableSpec, export: DataFrame) -> None:
    """Append new snapshot rows or, if the export has no timestamp, overwrite its instances' rows."""
    incoming = export.select(spec.column_names).distinct()
    if not table.labels():
        table.start_with(incoming)
    elif "captured_at" in spec.key:
        min_captured_at = export.agg(F.min("captured_at")).scalar()
        existing = table.read().filter(F.col("captured_at") >= min_captured_at)
        new_rows = materialize(incoming.join(existing, list(spec.key), "left_anti"))
        if not new_rows.isEmpty():
            table.append(new_rows.select(spec.column_names))
    else:
        incoming_instances = export.select(*INSTANCE).distinct()
        unaffected_rows = skew_aware_join(
            table.read(), incoming_instances, INSTANCE, "left_anti"
        )
        table.replace(incoming.unionByName(unaffected_rows))


def _build_ingestion_report(
    name: str, export: DataFrame, stored: DataFrame
) -> DataFrame:
    if "captured_at" not in stored.columns:
        stored = stored.withColumn("captured_at", F.lit(None).cast("timestamp"))
    snapshot_counts = stored.groupBy("instance_id", "captured_at").count()
    stored_stats = snapshot_counts.groupBy("instance_id").agg(
        F.sum("count").alias("rows_stored"),
        F.count("*").alias("snapshots"),
        F.max("captured_at").alias("latest_at"),
        F.max(F.struct("captured_at", "count"))["count"].alias("current_rows"),
    )
    read_counts = export.groupBy("instance_id").agg(F.count("*").alias("rows_read"))
    return read_counts.join(stored_stats, "instance_id").select(
        F.lit(name).alias("source"), "*"
    )


class CurrentTableStats:
    """A stored table with the latest statistics for every database table ever seen.

    A merge keeps the latest row and the earliest timestamp. It is order-independent and
    idempotent, so loads may arrive late, overlap or be replayed.
    """

    SCHEMA = (
        "instance_id bigint, relid bigint, captured_at timestamp, first_seen_at timestamp, "
        "schemaname string, relname string, seq_scan bigint, idx_scan bigint, n_live_tup bigint, "
        "n_dead_tup bigint, total_bytes bigint, is_dropped boolean"
    )
    _FIGURES = (
        "schemaname",
        "relname",
        "seq_scan",
        "idx_scan",
        "n_live_tup",
        "n_dead_tup",
        "total_bytes",
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, f"{folder}/current_table_stats", self.SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per table, marked `is_dropped` if not in its instance's latest snapshot."""
        return self._table.read()

    def merge(self, table_stats: DataFrame) -> None:
        """Upsert one batch of table statistics."""
        columns = [
            "instance_id",
            "relid",
            "captured_at",
            "first_seen_at",
            *self._FIGURES,
        ]
        incoming = table_stats.withColumn("first_seen_at", F.col("captured_at"))
        combined = incoming.select(columns).unionByName(self.read().select(columns))
        latest_stats = combined.groupBy("instance_id", "relid").agg(
            F.max("captured_at").alias("captured_at"),
            F.min("first_seen_at").alias("first_seen_at"),
            *(F.max_by(name, "captured_at").alias(name) for name in self._FIGURES),
        )
        latest_times = latest_snapshot_times(combined).withColumnRenamed(
            "captured_at", "latest_at"
        )
        is_dropped = (F.col("captured_at") < F.col("latest_at")).alias("is_dropped")
        with scratch_scope(self._table.spark):
            merged = skew_aware_join(latest_stats, latest_times, INSTANCE)
            self._table.replace(merged.select(*columns, is_dropped))

    def backfill(self, table_stats: DataFrame) -> None:
        """Backfill history in two halves, newer half first so that the table is usable sooner."""
        micros = F.unix_micros("captured_at")
        min_micros, max_micros = table_stats.agg(F.min(micros), F.max(micros)).first()
        if min_micros is not None:
            is_newer = micros > (min_micros + max_micros) // 2
            self.merge(table_stats.filter(is_newer))
            self.merge(table_stats.filter(~is_newer))
