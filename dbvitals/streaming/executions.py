"""Incremental aggregations over the stream of query executions."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.functions.grading import grade_latency
from dbvitals.functions.numbers import divide_half_up, round_half_up
from dbvitals.functions.times import utc_hour
from dbvitals.sources.scratch import materialize
from dbvitals.streaming.base import DeduplicatingStreamJob
from dbvitals.streaming.upserts import KeyedTable
from dbvitals.telemetry import executions
from dbvitals.telemetry.statements import MIN_AVG_MS, MIN_CALLS


class ExecutionTotals(DeduplicatingStreamJob):
    """Maintains running sums and maxima per `key`, counting each execution once."""

    id_column = "exec_id"
    key: tuple[str, ...]
    schema: str
    sums: tuple[str, ...]
    maxima: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = KeyedTable(spark, f"{self.path}/totals", self.schema, self.key)

    @abstractmethod
    def figures(self) -> list[Column]:
        """Return the aggregate expressions that compute the `sums` and `maxima` columns."""

    def graded(self, totals_df: DataFrame) -> DataFrame:
        """Add any derived columns to the totals before they are stored."""
        return totals_df

    def store_unseen(self, unseen_df: DataFrame, batch_no: int) -> None:
        batch_totals_df = materialize(unseen_df.groupBy(*self.key).agg(*self.figures()))
        stored_df = self._totals.read()
        previous_totals_df = stored_df.select(batch_totals_df.columns).join(
            batch_totals_df, list(self.key), "left_semi"
        )
        dtypes = dict(stored_df.dtypes)
        totals_df = (
            previous_totals_df.unionByName(batch_totals_df)
            .groupBy(*self.key)
            .agg(
                *(F.sum(name).cast(dtypes[name]).alias(name) for name in self.sums),
                *(F.max(name).cast(dtypes[name]).alias(name) for name in self.maxima),
            )
        )
        self._totals.upsert(self.graded(totals_df), batch_no)

    def result(self) -> DataFrame:
        return self._totals.read()


class StatementStats(ExecutionTotals):
    """Maintains counters per statement and instance from the query log."""

    name = "statement_counters"
    key = executions.STATEMENT_KEY
    schema = (
        "instance_id bigint, fingerprint string, calls bigint, total_exec_time double, "
        "max_ms double, row_count bigint, shared_blks_hit bigint, shared_blks_read bigint, "
        "last_started_at timestamp"
    )
    sums = ("calls", "total_exec_time", *executions.WORK_COUNTERS)
    maxima = ("max_ms", "last_started_at")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        columns = ("instance_id", "started_at", *executions.WORK_COUNTERS)
        return executions.timed_executions(stream_df, *columns)

    def figures(self) -> list[Column]:
        return [
            *executions.statement_counters(),
            F.max("exec_ms").alias("max_ms"),
            F.max("started_at").alias("last_started_at"),
        ]


class SlowQueryWindows(ExecutionTotals):
    """Flags hourly windows in which an instance had a high average execution time.

    Every window is stored with an `is_slow` flag, so late data can retract a flagged window.
    """

    name = "slow_query_windows"
    key = ("instance_id", "window_start")
    schema = (
        "instance_id bigint, window_start timestamp, calls bigint, avg_ms decimal(38,2), "
        "max_ms decimal(38,3), severity string, total_ms decimal(38,3), is_slow boolean"
    )
    sums = ("calls", "total_ms")
    maxima = ("max_ms",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_calls: int = MIN_CALLS,
        min_avg_ms: float = MIN_AVG_MS,
    ):
        super().__init__(spark, folder)
        self._min_calls = min_calls
        self._min_avg_ms = min_avg_ms

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("exec_ms").isNotNull()).select(
            "exec_id",
            "instance_id",
            utc_hour(F.col("started_at")).alias("window_start"),
            "exec_ms",
        )

    def figures(self) -> list[Column]:
        return [
            F.count("*").alias("calls"),
            F.sum(executions.exact_ms()).alias("total_ms"),
            round_half_up(F.max("exec_ms"), 3).alias("max_ms"),
        ]

    def graded(self, totals_df: DataFrame) -> DataFrame:
        calls = F.col("calls")
        total_ms = F.col("total_ms")
        has_min_calls = calls >= self._min_calls
        return totals_df.withColumn(
            "avg_ms", divide_half_up(total_ms, calls, 2)
        ).withColumns(
            {
                "severity": grade_latency(F.col("avg_ms")),
                "is_slow": has_min_calls
                & executions.meets_avg_threshold(total_ms, calls, self._min_avg_ms),
            }
        )

    def result(self) -> DataFrame:
        return super().result().filter("is_slow").drop("total_ms", "is_slow")
