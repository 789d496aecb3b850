"""Track changes to a statement's plan across captures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.operators.ordering import with_previous
from dbvitals.operators.skew import skew_aware_join
from dbvitals.operators.snapshots import latest_snapshot
from dbvitals.plans.flags import access_path, with_plan_flags, readable_plans
from dbvitals.plans.metrics import execution_ms
from dbvitals.telemetry.statements import MIN_AVG_MS, MIN_CALLS, is_slow, mean_ms

STATEMENT_KEY = ("instance_id", "query_id")
BEFORE, AFTER = "before", "after"


def latest_capture(*columns: Column | str, where: Column | None = None) -> Column:
    """Aggregate to a struct of the latest capture's `captured_at`, `plan_id` and `columns`."""
    capture = F.struct("captured_at", "plan_id", *columns)
    return F.max(capture if where is None else F.when(where, capture))


def speedup() -> Column:
    """Return the ratio of `before_ms` to `after_ms`, or null if `after_ms` is zero."""
    return F.try_divide("before_ms", "after_ms")


def latest_captures_by_phase(query_plans: DataFrame, **columns: Column) -> DataFrame:
    """Return `columns` from the latest capture per phase, for statements captured in both phases.

    The `before` and `after` structs are computed in a single aggregation to avoid a self-join.
    """
    phase = F.col("phase")
    captures = (
        readable_plans(query_plans)
        .filter(phase.isin(BEFORE, AFTER))
        .withColumns(columns)
    )
    agg_exprs = (
        latest_capture(*columns, where=phase == name).alias(name)
        for name in (BEFORE, AFTER)
    )
    return captures.groupBy(*STATEMENT_KEY).agg(*agg_exprs).dropna()


def compare_plans(query_plans: DataFrame) -> DataFrame:
    """Compare each statement's access path and execution time before and after adding an index."""
    pairs = latest_captures_by_phase(
        with_plan_flags(query_plans), path=access_path(), ms=execution_ms()
    )
    phase_cols = (
        F.col(phase)[field].alias(f"{phase}_{field}")
        for field in ("plan_id", "path", "ms")
        for phase in (BEFORE, AFTER)
    )
    return pairs.select(*STATEMENT_KEY, *phase_cols).withColumn("speedup", speedup())


def plan_access_changes(query_plans: DataFrame) -> DataFrame:
    """Return captures whose access path changed since the statement's previous capture."""
    captures = with_plan_flags(readable_plans(query_plans)).select(
        "plan_id", *STATEMENT_KEY, "captured_at", access_path().alias("path")
    )
    lagged = with_previous(
        captures, STATEMENT_KEY, ["captured_at", "plan_id"], ["plan_id", "path"]
    )
    return lagged.filter("path != previous.path").selectExpr(
        "plan_id",
        *STATEMENT_KEY,
        "captured_at",
        "previous.plan_id AS previous_plan_id",
        "previous.path AS old_path",
        "path AS new_path",
        "path = 'seq' AND previous.path IN ('index', 'bitmap') AS is_regression",
    )


def slow_queries_with_plans(
    statement_stats: DataFrame,
    query_plans: DataFrame,
    min_calls: int = MIN_CALLS,
    min_avg_ms: float = MIN_AVG_MS,
) -> DataFrame:
    """Join each slow statement to its latest plan as of the snapshot time, if one exists."""
    columns = [
        "query_id",
        mean_ms().alias("avg_ms"),
        F.col("captured_at").alias("snapshot_at"),
    ]
    slow_statements = latest_snapshot(
        statement_stats, columns, is_slow(min_calls, min_avg_ms)
    )
    captures = with_plan_flags(readable_plans(query_plans)).select(
        *STATEMENT_KEY, "captured_at", "plan_id", access_path().alias("access_path")
    )
    prior_captures = skew_aware_join(captures, slow_statements, STATEMENT_KEY).filter(
        "captured_at <= snapshot_at"
    )
    latest_plans = prior_captures.groupBy(*STATEMENT_KEY).agg(
        latest_capture("access_path").alias("plan")
    )
    return slow_statements.join(latest_plans, list(STATEMENT_KEY), "left").selectExpr(
        *STATEMENT_KEY,
        "avg_ms",
        "plan.plan_id",
        "plan.captured_at AS plan_captured_at",
        "plan.access_path",
    )
