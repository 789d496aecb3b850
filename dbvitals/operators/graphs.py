"""Find root nodes and connected components in a logarithmic number of iterations.

Each iteration is materialized, so losing an executor costs at most one iteration. Intermediate
results are cleaned up at the end. Nodes are only compared within the same `by` group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.operators.sets import union_all
from dbvitals.operators.skew import skew_aware_join
from dbvitals.sources.scratch import materialize_and_cleanup, materialize


def find_roots(edges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find each node's root by following edges to a node with no outgoing edge.

    `edges_df` has `by`, `node` and `target`, with one row per node. The result has each node's
    `root` and the number of `hops` to it; both are null for a node on a cycle or leading into one.

    Uses pointer jumping: each iteration joins unfinished paths to the paths that start where they
    end, doubling their length. The shortest remaining acyclic path always finishes, so once an
    iteration finishes no paths, only cycles remain.
    """
    return materialize_and_cleanup(
        edges_df.sparkSession, lambda: _find_roots_by_pointer_jumping(edges_df, by)
    )


def _find_roots_by_pointer_jumping(edges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    unfinished_df = materialize(
        edges_df.withColumns(
            {"hops": F.lit(1).cast("bigint"), "finished": F.lit(False)}
        )
    )
    finished_dfs: list[DataFrame] = []
    finished_flags = {True, False}
    while finished_flags == {True, False}:
        successors_df = union_all([unfinished_df, *finished_dfs]).select(
            *by,
            F.col("node").alias("target"),
            F.struct("target", "hops", "finished").alias("onward"),
        )
        paths_df = materialize(
            skew_aware_join(
                unfinished_df, successors_df, [*by, "target"], "left"
            ).selectExpr(
                *by,
                "node",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.finished, true) AS finished",
            )
        )
        finished_flags = {
            row.finished for row in paths_df.select("finished").distinct().collect()
        }
        finished_dfs.append(paths_df.filter("finished"))
        unfinished_df = paths_df.filter("NOT finished")
    return union_all([unfinished_df, *finished_dfs]).selectExpr(
        *by,
        "node",
        "if(finished, target, NULL) AS root",
        "if(finished, hops, NULL) AS hops",
    )


def connected_components(edges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`, the smallest reachable node.

    `edges_df` has `by`, `node` and `neighbour`; a self-loop represents an isolated node. Uses the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which rewires edges without adding any until each component is a star around its smallest node.
    """
    return materialize_and_cleanup(
        edges_df.sparkSession, lambda: _components_by_star_contraction(edges_df, by)
    )


def _components_by_star_contraction(
    edges_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    oriented_df = materialize(
        edges_df.selectExpr(
            *by, "greatest(node, neighbour) AS high", "least(node, neighbour) AS low"
        ).distinct()
    )
    stars_df = oriented_df.filter("high != low")
    while True:
        contracted_df = materialize(_star_contraction_step(stars_df, by))
        stars_df = contracted_df.drop("moved")
        if contracted_df.filter("moved").isEmpty():
            break
    nodes_df = oriented_df.select(
        *by, F.explode(F.array("high", "low")).alias("high")
    ).distinct()
    return nodes_df.join(stars_df, [*by, "high"], "left").selectExpr(
        *by, "high AS node", "coalesce(low, high) AS component"
    )


def _star_contraction_step(edges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Apply large-star then small-star to (high, low) edges, flagging changed edges as `moved`."""

    def find_min_neighbours(graph_df: DataFrame) -> DataFrame:
        return graph_df.groupBy(*by, "high").agg(F.min("low").alias("least"))

    min_neighbours_df = find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    large_star_df = materialize(
        skew_aware_join(edges_df, min_neighbours_df, [*by, "low"], "left").selectExpr(
            *by, "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
    )
    small_star_df = skew_aware_join(
        large_star_df, find_min_neighbours(large_star_df), [*by, "high"]
    ).selectExpr(
        *by,
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
    return small_star_df.groupBy(*by, "high", "low").agg(F.max("moved").alias("moved"))
