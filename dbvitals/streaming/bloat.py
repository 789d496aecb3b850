"""Streaming alerts for changes in a table's bloat severity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.functions.grading import OK, grade_bloat
from dbvitals.operators.ordering import with_previous
from dbvitals.operators.sets import latest_per_key
from dbvitals.operators.skew import skew_aware_join
from dbvitals.sources.scratch import materialize
from dbvitals.sources.stored import StoredTable
from dbvitals.streaming.base import StreamJob
from dbvitals.streaming.upserts import KeyedTable
from dbvitals.telemetry.bloat import MIN_LIVE_ROWS, bloat_percent

_TABLE_KEY = ["instance_id", "relid"]
_SNAPSHOT_KEY = [*_TABLE_KEY, "captured_at"]
_SNAPSHOT_SCHEMA = (
    "instance_id bigint, relid bigint, captured_at timestamp, relname string, "
    "bloat_pct decimal(38,2)"
)
_IS_ALERT = "severity != previous_severity"


class BloatAlerts(StreamJob):
    """Emits an alert whenever a table's bloat severity differs from its previous snapshot.

    An in-order snapshot is compared with the table's latest severity. History is read only for a
    late snapshot, because it changes the baseline for the next one. That next snapshot's alert row
    is then overwritten; a row with equal current and previous severities is a retracted alert.
    Redelivered snapshots are deduplicated against the same stored snapshots.
    """

    name = "bloat_alerts"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        graded_schema = f"{_SNAPSHOT_SCHEMA}, severity string"
        alert_schema = f"{_SNAPSHOT_SCHEMA}, previous_severity string, severity string"
        self._history = StoredTable(spark, f"{self.path}/history", graded_schema)
        self._newest = KeyedTable(
            spark, f"{self.path}/newest", graded_schema, key=_TABLE_KEY
        )
        self._alerts = KeyedTable(
            spark, f"{self.path}/alerts", alert_schema, key=_SNAPSHOT_KEY
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        eligible_df = stream_df.filter(F.col("n_live_tup") > MIN_LIVE_ROWS)
        bloat_df = eligible_df.select(
            *_SNAPSHOT_KEY, "relname", bloat_percent().alias("bloat_pct")
        )
        return bloat_df.withColumn("severity", grade_bloat(F.col("bloat_pct")))

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        # Write alerts first, while the other two tables still contain only earlier batches.
        existing_df = materialize(self._earlier_grades(batch_df)).withColumn(
            "is_new", F.lit(False)
        )
        unseen_df = materialize(
            batch_df.dropDuplicates(_SNAPSHOT_KEY).join(
                existing_df, _SNAPSHOT_KEY, "left_anti"
            )
        )
        snapshots_df = unseen_df.withColumn("is_new", F.lit(True)).unionByName(
            existing_df
        )
        transitions_df = with_previous(
            snapshots_df, _TABLE_KEY, ["captured_at"], ["severity", "is_new"]
        )
        transitions_df = transitions_df.withColumn(
            "previous_severity", F.coalesce("previous.severity", F.lit(OK))
        )
        changed_df = transitions_df.filter(f"if(is_new, {_IS_ALERT}, previous.is_new)")
        self._alerts.upsert(changed_df.drop("previous", "is_new"), batch_no)
        self._history.append(unseen_df, self.label(batch_no))
        self._newest.upsert(
            latest_per_key(snapshots_df.drop("is_new"), _TABLE_KEY, "captured_at"),
            batch_no,
        )

    def _earlier_grades(self, batch_df: DataFrame) -> DataFrame:
        """Return stored snapshots that may duplicate or be adjacent to a snapshot in the batch."""
        earliest_df = batch_df.groupBy(_TABLE_KEY).agg(
            F.min("captured_at").alias("first_arrival")
        )
        matched_df = materialize(self._newest.read().join(earliest_df, _TABLE_KEY))
        latest_df = matched_df.select(batch_df.columns)
        late_keys_df = matched_df.filter("first_arrival < captured_at").select(
            _TABLE_KEY
        )
        if late_keys_df.isEmpty():
            return latest_df
        return latest_df.unionByName(
            skew_aware_join(self._history.read(), late_keys_df, _TABLE_KEY)
        )

    def result(self) -> DataFrame:
        return self._alerts.read().filter(_IS_ALERT)
