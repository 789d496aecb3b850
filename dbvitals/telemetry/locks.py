"""Reconstruct lock wait chains from the execution log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.operators.graphs import find_roots
from dbvitals.operators.skew import skew_aware_join
from dbvitals.operators.snapshots import INSTANCE

_ROOT_KEY_COLUMNS = ("instance_id", "root_exec_id")


def lock_wait_roots(query_log: DataFrame) -> DataFrame:
    """Trace each blocked execution to its root blocker.

    The `outcome` is 'resolved' if the chain ends at an unblocked execution, 'missing' if it ends
    at one that the instance never logged, and 'deadlock' if it leads into a cycle.
    """
    waits = query_log.filter(F.col("blocked_by").isNotNull())
    edges = waits.selectExpr(
        "instance_id", "exec_id AS node", "blocked_by AS target"
    ).distinct()
    chains = find_roots(edges, INSTANCE).withColumnsRenamed(
        {"node": "exec_id", "root": "root_exec_id"}
    )

    executions = query_log.selectExpr(
        "instance_id",
        "exec_id AS root_exec_id",
        "query_text AS root_query_text",
        "true AS logged",
    )
    roots = skew_aware_join(
        executions,
        chains.select(*_ROOT_KEY_COLUMNS).distinct(),
        _ROOT_KEY_COLUMNS,
        "left_semi",
    ).distinct()
    outcome = (
        F.when(F.col("root_exec_id").isNull(), "deadlock")
        .when(F.col("logged"), "resolved")
        .otherwise("missing")
    )
    return skew_aware_join(chains, roots, _ROOT_KEY_COLUMNS, "left").select(
        "exec_id",
        "instance_id",
        outcome.alias("outcome"),
        "root_exec_id",
        F.col("hops").cast("int"),
        "root_query_text",
    )
