"""Tests for plan tree parsing and critical paths, on synthetic plans."""

from dbvitals.plans.nodes import plan_critical_path, plan_nodes
from tests.rows import node, table, values


def plan(spark, *lines):
    return table(spark, "query_plans", [{"plan_text": "\n".join(lines)}])


def test_plan_nodes_parses_parents_and_names(spark):
    nodes_df = plan_nodes(
        plan(
            spark,
            node(0, "Nested Loop"),
            node(2, 'Index Scan using "I" on t a') + "\r",
            "        Index Cond: (cost=1)",
            node(1, "Hash"),
            node(2, "Seq Scan on u", ms=None),
            node(1, "Cut Off")[:30],
        )
    )
    columns = ("node_no", "parent_no", "node_type", "index_name", "relation", "loops")
    assert values(nodes_df, *columns) == [
        (1, None, "Nested Loop", None, None, 1),
        (2, 1, "Index Scan", "I", "t", 1),
        (3, 1, "Hash", None, None, 1),
        (4, 3, "Seq Scan", None, "u", None),
    ]


def test_critical_path_compares_times_exactly(spark):
    # In floating point, three loops of 0.1 ms would compare greater than one loop of 0.3 ms.
    children = node(1, "Seq Scan on once", "0.3"), node(
        1, "Seq Scan on thrice", "0.1", loops=3
    )
    path_df = plan_critical_path(plan(spark, node(0, "Append"), *children))
    assert values(path_df, "path", "leaf_relation", "leaf_ms") == [
        ("Append > Seq Scan", "once", 0.3)
    ]


def test_critical_path_handles_deep_and_wide_plans(spark):
    nested_nodes = [node(depth, "Limit") for depth in range(300)]
    leaf_nodes = [
        node(300, f"Seq Scan on slice_{n}", ms=str(n + 1)) for n in range(2000)
    ]
    path_df = plan_critical_path(plan(spark, *nested_nodes, *leaf_nodes))
    assert values(path_df, "path_length", "leaf_relation") == [(301, "slice_1999")]
