"""Analyses of the raw execution log, with statements identified by fingerprint.

The log is the largest input. Literals are masked during the scan, and each analysis prunes unused
columns before the single shuffle that deduplicates redelivered executions.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.grading import grade_latency
from dbvitals.functions.numbers import (
    hit_percent,
    divide_half_up,
    round_half_up,
    total,
    widen_to_decimal,
)
from dbvitals.functions.text import fingerprint
from dbvitals.functions.times import DEFAULT_AS_OF, to_utc, timestamp_literal
from dbvitals.operators.medians import with_median_and_mad
from dbvitals.operators.ordering import collapse_runs, top_k_per_group
from dbvitals.operators.sketches import frequent_values
from dbvitals.operators.snapshots import INSTANCE
from dbvitals.telemetry.statements import MIN_AVG_MS, MIN_CALLS, SLOW_QUERY_LIMIT

STATEMENT_KEY = ("instance_id", "fingerprint")
BLOCK_COUNTERS = ("shared_blks_hit", "shared_blks_read")
WORK_COUNTERS = ("row_count", *BLOCK_COUNTERS)

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def fingerprint_executions(query_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `exec_id`, `fingerprint` and `columns` for rows with query text, keeping duplicates."""
    with_text = query_log.filter(F.col("query_text").isNotNull())
    fingerprint_col = fingerprint(F.col("query_text")).alias("fingerprint")
    return with_text.select("exec_id", fingerprint_col, *columns)


def timed_executions(query_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Apply `fingerprint_executions` to non-cancelled executions, also selecting `exec_ms`."""
    return fingerprint_executions(
        query_log.filter(F.col("exec_ms").isNotNull()), "exec_ms", *columns
    )


def exact_ms() -> Column:
    """Return `exec_ms` as a decimal with microsecond precision, so that sums are exact."""
    return round_half_up(F.col("exec_ms"), 3)


def meets_avg_threshold(total_ms: Column, calls: Column, min_avg_ms: float) -> Column:
    """Check whether the exact mean latency of `calls` executions is at least `min_avg_ms`."""
    return total_ms >= calls * F.lit(min_avg_ms).cast("decimal(17,3)")


def statement_counters() -> list[Column]:
    """Return the aggregate expressions that roll a statement's executions up into counters."""
    return [
        F.count("*").alias("calls"),
        F.sum("exec_ms").alias("total_exec_time"),
        *map(total, WORK_COUNTERS),
    ]


def rollup_statements(query_log: DataFrame) -> DataFrame:
    """Aggregate calls, execution time, rows and blocks per instance and statement."""
    executions = timed_executions(query_log, "instance_id", *WORK_COUNTERS).distinct()
    return executions.groupBy(*STATEMENT_KEY).agg(*statement_counters())


def slow_queries_from_log(
    query_log: DataFrame,
    min_calls: int = MIN_CALLS,
    min_avg_ms: float = MIN_AVG_MS,
    limit: int = SLOW_QUERY_LIMIT,
) -> DataFrame:
    """Rank and grade each instance's slowest statements, using executions instead of counters."""
    executions = timed_executions(query_log, "instance_id", *BLOCK_COUNTERS).distinct()
    statements = executions.groupBy(*STATEMENT_KEY).agg(
        F.count("*").alias("calls"),
        F.sum(exact_ms()).alias("total_ms"),
        *map(total, BLOCK_COUNTERS),
    )
    calls = F.col("calls")
    total_ms = F.col("total_ms")
    slow = statements.filter(
        (calls >= min_calls) & meets_avg_threshold(total_ms, calls, min_avg_ms)
    )
    # Compare means as whole microseconds plus a remainder, so that equal means always tie.
    micros = widen_to_decimal(total_ms * 1000)
    remainder = micros % calls
    slow = slow.withColumns(
        {
            "whole": (micros - remainder) / calls,
            "fraction": remainder.cast("double") / calls,
        }
    )
    order = [F.desc("whole"), F.desc("fraction"), "fingerprint"]
    ranked = top_k_per_group(slow, limit, order, INSTANCE).select(
        *STATEMENT_KEY,
        "rank",
        "calls",
        divide_half_up(total_ms, calls, 2).alias("avg_ms"),
        hit_percent(*map(F.col, BLOCK_COUNTERS)).alias("cache_hit_pct"),
    )
    return ranked.withColumn("severity", grade_latency(F.col("avg_ms")))


def statement_regressions(
    query_log: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 7,
    factor: int = 2,
    min_calls: int = MIN_CALLS,
) -> DataFrame:
    """Find statements averaging over `factor` times slower in the last `days` than the period before."""
    end, midpoint, start = (
        timestamp_literal(to_utc(as_of) - timedelta(days=days * n)) for n in range(3)
    )
    started_at = F.col("started_at")
    is_recent = F.col("is_recent")
    executions = timed_executions(
        query_log.filter((started_at >= start) & (started_at < end)),
        "instance_id",
        (started_at >= midpoint).alias("is_recent"),
    ).distinct()
    period_totals = executions.groupBy(*STATEMENT_KEY).agg(
        F.count_if(~is_recent).alias("earlier_calls"),
        F.count_if(is_recent).alias("recent_calls"),
        F.sum(F.when(~is_recent, exact_ms())).alias("earlier_ms"),
        F.sum(F.when(is_recent, exact_ms())).alias("recent_ms"),
    )
    # Cross-multiply to compare the two means exactly.
    regressed = period_totals.filter(
        (F.least("earlier_calls", "recent_calls") >= min_calls)
        & (
            F.expr("recent_ms * earlier_calls")
            > F.expr("earlier_ms * recent_calls") * factor
        )
    )
    means = regressed.selectExpr(
        *STATEMENT_KEY,
        "earlier_calls",
        "recent_calls",
        "double(earlier_ms) / earlier_calls AS earlier_avg_ms",
        "double(recent_ms) / recent_calls AS recent_avg_ms",
    )
    return means.withColumn("slowdown", F.try_divide("recent_avg_ms", "earlier_avg_ms"))


def latency_anomalies(
    query_log: DataFrame, min_calls: int = 20, deviations: int = 10
) -> DataFrame:
    """Find executions more than `deviations` MADs above their statement's median latency.

    Unlike mean and standard deviation, median and MAD (median absolute deviation) resist outliers.
    """
    # Doubles are exact for centuries' worth of microseconds, and sort faster than wide decimals.
    micros = (exact_ms() * 1000).cast("double")
    executions = timed_executions(
        query_log, "instance_id", micros.alias("micros")
    ).drop("exec_ms")
    with_stats = with_median_and_mad(
        executions, STATEMENT_KEY, "micros", costly_key=True
    )
    has_baseline = (F.col("group_size") >= min_calls) & (F.col("mad") > 0)
    is_outlier = F.col("micros") > F.col("median") + F.col("mad") * deviations
    metrics = {"exec_ms": "micros", "median_ms": "median", "mad_ms": "mad"}
    ms_cols = (
        round_half_up(F.col(source) / 1000, 3).alias(name)
        for name, source in metrics.items()
    )
    return with_stats.filter(has_baseline & is_outlier).select(
        "exec_id", *STATEMENT_KEY, *ms_cols
    )


def repeated_statement_bursts(query_log: DataFrame, min_calls: int = 10) -> DataFrame:
    """Find consecutive executions of the same statement in a session, a sign of N+1 queries."""
    executions = fingerprint_executions(
        query_log.filter(F.col("session_id").isNotNull()),
        "instance_id",
        "session_id",
        F.struct("started_at", "exec_id").alias("start"),
        F.col("started_at").alias("last_at"),
        F.lit(1).cast("bigint").alias("calls"),
        F.col("exec_ms").alias("total_ms"),
    )
    runs = collapse_runs(
        executions.drop("exec_id"),
        by=["instance_id", "session_id"],
        order="start",
        value="fingerprint",
        aggregates=[
            F.max("last_at").alias("last_at"),
            total("calls"),
            total("total_ms"),
        ],
    )
    return runs.filter(F.col("calls") >= min_calls).select(
        F.col("start.exec_id").alias("first_exec_id"),
        "instance_id",
        "session_id",
        "fingerprint",
        F.col("start.started_at").alias("first_at"),
        "last_at",
        "calls",
        "total_ms",
    )


def approx_latency_percentiles(query_log: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate fleet-wide latency percentiles per statement, with rank error <= 1 / `accuracy`."""
    executions = timed_executions(query_log).distinct()
    summaries = executions.groupBy("fingerprint").agg(
        F.count("*").alias("calls"),
        F.percentile_approx(
            "exec_ms", list(LATENCY_QUANTILES.values()), accuracy
        ).alias("marks"),
        F.max("exec_ms").alias("max_ms"),
    )
    percentiles = (
        F.col("marks")[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)
    )
    return summaries.select("fingerprint", "calls", *percentiles, "max_ms")


def approx_heavy_statements(
    query_log: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Estimate the heavy hitters: statements with at least `min_share` of fleet-wide executions."""
    executions = fingerprint_executions(query_log).distinct()
    return frequent_values(executions, ["fingerprint"], min_share).selectExpr(
        "value AS fingerprint", "est_count AS est_calls", "row_count AS total_calls"
    )
