"""Slow queries, cost rankings and interval deltas from cumulative statement counters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.grading import (
    CACHE_CRITICAL_PCT,
    finding_columns,
    grade_latency,
)
from dbvitals.functions.numbers import hit_percent, divide_half_up, round_half_up
from dbvitals.functions.text import message
from dbvitals.operators.ordering import rank_with_running_total, top_k_per_group
from dbvitals.operators.snapshots import INSTANCE, counter_deltas, latest_snapshot

# Default slow-query thresholds and the maximum number of queries reported per instance.
MIN_CALLS = 5
MIN_AVG_MS = 100.0
SLOW_QUERY_LIMIT = 15
PREVIEW_LENGTH = 120

# Message templates for slow-query findings.
SLOW_QUERY_CHECK_TEMPLATE = "slow_query_{rank}"
SLOW_QUERY_FINDING_TEMPLATE = "Query averaging {avg_ms}ms over {calls} calls"
LOW_CACHE_ADVICE = "Low cache hit: review shared_buffers and working set size."
PREDICATE_ADVICE = "Review predicates and add/selective indexes where needed."

COUNTER_COLUMNS = (
    "calls",
    "total_exec_time",
    "row_count",
    "shared_blks_hit",
    "shared_blks_read",
)


def mean_ms() -> Column:
    """Return the unrounded mean execution time per call, or null if there are no calls."""
    return F.try_divide("total_exec_time", "calls")


def is_slow(min_calls: int = MIN_CALLS, min_avg_ms: float = MIN_AVG_MS) -> Column:
    """Check whether a statement meets both the call count and mean latency thresholds."""
    return (F.col("calls") >= min_calls) & (mean_ms() >= min_avg_ms)


def slow_queries(
    statement_stats: DataFrame,
    min_calls: int = MIN_CALLS,
    min_avg_ms: float = MIN_AVG_MS,
    limit: int = SLOW_QUERY_LIMIT,
) -> DataFrame:
    """Return the slowest statements in each instance's latest snapshot, ranked by mean latency."""
    preview = F.substring("query_text", 1, PREVIEW_LENGTH).alias("query_preview")
    slow_queries_df = latest_snapshot(
        statement_stats,
        ["query_id", preview, *COUNTER_COLUMNS],
        is_slow(min_calls, min_avg_ms),
    )
    # Round to 10 decimal places first to remove floating-point error from the division, which
    # could otherwise cause an exact half to round down.
    avg_ms = round_half_up(F.round(mean_ms(), 10), 2)
    return top_k_per_group(
        slow_queries_df, limit, [mean_ms().desc(), "query_id"], INSTANCE
    ).select(
        "instance_id",
        "query_id",
        "rank",
        "query_preview",
        "calls",
        avg_ms.alias("avg_ms"),
        round_half_up(F.col("total_exec_time"), 2).alias("total_ms"),
        divide_half_up(F.col("row_count"), F.col("calls"), 1).alias("avg_rows"),
        hit_percent(F.col("shared_blks_hit"), F.col("shared_blks_read")).alias(
            "cache_hit_pct"
        ),
    )


def slow_query_findings(slow_queries_df: DataFrame) -> DataFrame:
    """Add finding columns to `slow_queries` output, with severity based on rounded mean latency."""
    is_cache_healthy = F.col("cache_hit_pct") >= CACHE_CRITICAL_PCT
    return slow_queries_df.withColumns(
        finding_columns(
            message(SLOW_QUERY_CHECK_TEMPLATE),
            grade_latency(F.col("avg_ms")),
            message(SLOW_QUERY_FINDING_TEMPLATE),
            F.when(is_cache_healthy, PREDICATE_ADVICE).otherwise(LOW_CACHE_ADVICE),
        )
    )


def fleet_statement_ranking(statement_stats: DataFrame) -> DataFrame:
    """Rank query texts by fleet-wide execution time and compute their cumulative share."""
    latest_df = latest_snapshot(
        statement_stats,
        ["query_id", "query_text", "calls", "total_exec_time"],
        F.col("query_text").isNotNull() & (F.col("calls") > 0),
    )
    totals_df = latest_df.groupBy("query_text").agg(
        F.count_distinct("instance_id").alias("instances"),
        F.sum("calls").alias("calls"),
        F.sum(round_half_up(F.col("total_exec_time"), 2)).alias("total_ms"),
    )
    ranked_df = rank_with_running_total(
        totals_df, [F.desc("total_ms"), "query_text"], "total_ms"
    )
    share = F.try_divide(
        F.col("running_total").cast("double"), F.col("grand_total").cast("double")
    )
    return ranked_df.select(
        "query_text",
        "rank",
        "instances",
        "calls",
        "total_ms",
        divide_half_up(F.col("total_ms"), F.col("calls"), 2).alias("avg_ms"),
        share.alias("cumulative_share"),
    )


def statement_interval_deltas(statement_stats: DataFrame) -> DataFrame:
    """Compute each statement's counter deltas and mean latency between consecutive snapshots."""
    deltas_df = counter_deltas(
        statement_stats, ["instance_id", "query_id"], COUNTER_COLUMNS
    )
    return deltas_df.withColumn("avg_ms", mean_ms())
