"""Streaming daily counts over the findings log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.functions.times import utc_date
from dbvitals.streaming.base import StreamJob
from dbvitals.streaming.upserts import KeyedTable

_GROUP_KEY = ("run_day", "severity")


class SeverityCounts(StreamJob):
    """Counts findings and affected instances per day and severity.

    Streaming aggregations do not support distinct counts, so state holds one count per instance.
    Counting those rows gives the distinct instances without any task holding a set of them.
    """

    name = "severity_counts"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_schema = "run_day date, severity string"
        self._tallies = KeyedTable(
            spark,
            f"{self.path}/tallies",
            f"{key_schema}, instance_id bigint, findings bigint",
            key=[*_GROUP_KEY, "instance_id"],
        )
        self._counts = KeyedTable(
            spark,
            f"{self.path}/counts",
            f"{key_schema}, finding_count bigint, instances bigint",
            _GROUP_KEY,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        findings_df = stream_df.withColumn("run_day", utc_date(F.col("checked_at")))
        return findings_df.groupBy(*_GROUP_KEY, "instance_id").agg(
            F.count("*").alias("findings")
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self._tallies.upsert(batch_df, batch_no)
        affected_days = [
            row.run_day
            for row in batch_df.select("run_day").dropna().distinct().collect()
        ]
        per_instance_df = self._tallies.read().filter(
            F.col("run_day").isin(affected_days) | F.isnull("run_day")
        )
        counts_df = per_instance_df.groupBy(*_GROUP_KEY).agg(
            F.sum("findings").alias("finding_count"), F.count("*").alias("instances")
        )
        self._counts.upsert(counts_df, batch_no)

    def result(self) -> DataFrame:
        return self._counts.read()
