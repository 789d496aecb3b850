"""Streaming checks on captured query plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.findings.log import findings_of
from dbvitals.functions.times import MICROS_PER_DAY
from dbvitals.operators.inserts import insert_rows
from dbvitals.operators.skew import shuffle_partitions
from dbvitals.plans import flags
from dbvitals.plans.history import AFTER, BEFORE, STATEMENT_KEY, speedup
from dbvitals.plans.metrics import execution_ms
from dbvitals.sources.schemas import DIAGNOSTIC_LOG, ColumnSpec
from dbvitals.sources.scratch import materialize
from dbvitals.sources.stored import StoredTable
from dbvitals.streaming.base import DeduplicatingStreamJob

# The findings log plus each streamed finding's source plan ID, which other readers ignore.
_LOG_WITH_PLAN_ID = DIAGNOSTIC_LOG.with_column(
    ColumnSpec("plan_id", "bigint", nullable=True)
)
_JOIN_KEY = [*STATEMENT_KEY, "phase", "day"]


class PlanFindings(DeduplicatingStreamJob):
    """Logs full scans and failed captures to the findings log in `folder`, with capture times."""

    name = "plan_findings"
    id_column = "plan_id"

    def __init__(
        self, spark: SparkSession, folder: str, existing_log_df: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self._log = StoredTable.of(spark, folder, _LOG_WITH_PLAN_ID)
        if existing_log_df is not None:
            self._log.start_with(existing_log_df)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        findings_df = flags.plan_findings(flags.with_plan_flags(stream_df))
        timestamped_df = findings_df.withColumnRenamed("captured_at", "checked_at")
        return findings_of(timestamped_df, "plan_id", "checked_at")

    def store_unseen(self, unseen_df: DataFrame, batch_no: int) -> None:
        batch_df = materialize(unseen_df)
        if batch_df.isEmpty():
            return
        insert_rows(
            self._log,
            _LOG_WITH_PLAN_ID,
            batch_df,
            order=["plan_id"],
            label=self.label(batch_no),
        )

    def result(self) -> DataFrame:
        streamed_df = self._log.read().filter(F.col("plan_id").isNotNull())
        return streamed_df.select("plan_id", *DIAGNOSTIC_LOG.column_names)


class PlanSpeedups(DeduplicatingStreamJob):
    """Joins each 'before' capture to the same statement's 'after' captures in the next 24 hours.

    Either side may arrive first, with unbounded delay, so captures are kept in a stored table. The
    batch containing the second arrival writes the pair, reading only its own time range +/- a day.
    """

    name = "plan_speedups"
    id_column = "plan_id"

    def __init__(self, spark: SparkSession, folder: str, pairs_per_task: int = 100_000):
        super().__init__(spark, folder)
        self._pairs_per_task = pairs_per_task
        self._captures = StoredTable(
            spark,
            f"{self.path}/captures",
            "plan_id bigint, instance_id bigint, query_id bigint, phase string, micros bigint, "
            "ms double, batch_no bigint",
        )
        self._pairs = StoredTable(
            spark,
            f"{self.path}/pairs",
            "before_plan_id bigint, after_plan_id bigint, instance_id bigint, query_id bigint, "
            "before_ms double, after_ms double, speedup double",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        captures_df = flags.readable_plans(stream_df).filter(
            F.col("phase").isin(BEFORE, AFTER)
        )
        micros = F.unix_micros("captured_at").alias("micros")
        timings_df = captures_df.select(
            "plan_id", *STATEMENT_KEY, "phase", micros, execution_ms().alias("ms")
        )
        return timings_df.filter(F.col("ms").isNotNull())

    def store_unseen(self, unseen_df: DataFrame, batch_no: int) -> None:
        batch_df = materialize(unseen_df)
        min_micros, max_micros = batch_df.agg(F.min("micros"), F.max("micros")).first()
        if min_micros is None:
            return
        new_df = batch_df.withColumn("batch_no", F.lit(batch_no).cast("bigint"))
        self._captures.append(new_df, self.label(batch_no))
        in_time_range = F.col("micros").between(
            min_micros - MICROS_PER_DAY, max_micros + MICROS_PER_DAY
        )
        # Within a batch, only match 'after' captures to 'before' captures to avoid duplicate pairs.
        is_candidate = (F.col("batch_no") < batch_no) | (F.col("phase") == BEFORE)
        stored_df = self._captures.read().filter(in_time_range & is_candidate)
        pairs_df = _pairs_within_a_day(new_df, stored_df, self._pairs_per_task)
        self._pairs.append(pairs_df, self.label(batch_no))

    def result(self) -> DataFrame:
        return self._pairs.read()


def _join_salted_by_pair_count(
    candidates_df: DataFrame, probe_df: DataFrame, pairs_per_task: int
) -> DataFrame:
    """Run a salted join, sizing each key's salt count by output pairs rather than input rows."""
    counts = [df.groupBy(_JOIN_KEY).count() for df in (candidates_df, probe_df)]
    key_counts_df = (
        counts[0]
        .toDF(*_JOIN_KEY, "sought")
        .join(counts[1].toDF(*_JOIN_KEY, "seekers"), _JOIN_KEY)
    )
    num_tasks = F.ceil(
        F.col("sought").cast("double") * F.col("seekers") / pairs_per_task
    )
    num_salts = F.least(
        num_tasks, F.col("sought"), F.lit(4 * shuffle_partitions(candidates_df))
    ).alias("salts")
    skewed_keys_df = materialize(
        key_counts_df.select(*_JOIN_KEY, num_salts).filter("salts > 1")
    )

    candidates_df, probe_df = (
        df.join(skewed_keys_df, _JOIN_KEY, "left").fillna({"salts": 1})
        for df in (candidates_df, probe_df)
    )
    salted_df = candidates_df.withColumn(
        "salt", F.pmod(F.xxhash64("found.plan_id"), F.col("salts"))
    )
    replicated_df = probe_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    # An explicit partition count stops AQE from coalescing the small salted partitions.
    salted_key = [*_JOIN_KEY, "salt"]
    return salted_df.repartition(shuffle_partitions(salted_df), *salted_key).join(
        replicated_df.hint("merge"), salted_key
    )


def _pairs_within_a_day(
    new_df: DataFrame, stored_df: DataFrame, pairs_per_task: int
) -> DataFrame:
    """Pair new captures with stored captures of the opposite phase, joining on statement and day.

    Each new capture probes only its own day bucket and one adjacent bucket.
    """
    day = F.floor(F.col("micros") / MICROS_PER_DAY)
    capture = F.struct("plan_id", "micros", "ms")
    is_before = F.col("phase") == BEFORE
    probe_df = new_df.select(
        *STATEMENT_KEY,
        F.when(is_before, AFTER).otherwise(BEFORE).alias("phase"),
        F.explode(F.array(day, day + F.when(is_before, 1).otherwise(-1))).alias("day"),
        capture.alias("seeker"),
    )
    candidates_df = stored_df.select(
        *STATEMENT_KEY, "phase", day.alias("day"), capture.alias("found")
    )
    joined_df = _join_salted_by_pair_count(
        candidates_df, probe_df, pairs_per_task
    ).select(
        *STATEMENT_KEY,
        F.when(is_before, F.col("found")).otherwise(F.col("seeker")).alias(BEFORE),
        F.when(is_before, F.col("seeker")).otherwise(F.col("found")).alias(AFTER),
    )
    pairs_df = joined_df.filter(
        F.expr("after.micros - before.micros").between(0, MICROS_PER_DAY)
    ).selectExpr(
        "before.plan_id AS before_plan_id",
        "after.plan_id AS after_plan_id",
        *STATEMENT_KEY,
        "before.ms AS before_ms",
        "after.ms AS after_ms",
    )
    return pairs_df.withColumn("speedup", speedup())
