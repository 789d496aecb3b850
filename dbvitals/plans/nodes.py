"""Parse plan text into node rows and traverse the tree defined by their indentation.

A node is a line with the planner's estimates, such as

    ->  Index Scan using i on t a  (cost=0.00..4.05 rows=3 width=80) (actual time=... loops=1)

and the lines up to the next node are its details.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.text import extract_first_match
from dbvitals.plans.flags import readable_plans
from dbvitals.plans.metrics import NUMBER, ROWS_REMOVED

_ESTIMATES = rf"\(cost={NUMBER}\.\.({NUMBER}) rows=(\d+) width=(\d+)\)"
_MEASUREMENTS = rf"\(actual time={NUMBER}\.\.({NUMBER}) rows=(\d+) loops=(\d+)\)"

NODE_COLUMNS = (
    "node_type",
    "index_name",
    "relation",
    "total_cost",
    "est_rows",
    "actual_ms",
    "actual_rows",
    "loops",
)


def node_lines(plan_text: Column) -> Column:
    """Return an array of the plan's node lines, without their details."""
    lines = F.split(plan_text, "\n")
    return F.filter(
        lines, lambda line: line.contains("(cost=") & line.rlike(_ESTIMATES)
    )


def node_texts(plan_text: Column) -> Column:
    """Return each node's line with its details. Four times as expensive as `node_lines`."""
    blocks = F.split(plan_text, rf"\n(?=[^\n]*?{_ESTIMATES})")
    return F.filter(blocks, lambda block, index: (index > 0) | block.rlike(_ESTIMATES))


def _finite_or_null(number: Column) -> Column:
    return F.get(F.array_remove(F.array(number.cast("double")), float("inf")), 0)


class PlanNode:
    """Fields parsed from one node's text. A field is null if it is absent or overflows its type."""

    def __init__(self, text: Column):
        self.text = text
        self._line = F.substring_index(text, "\n", 1)
        prefix = F.trim(F.substring_index(text, "(cost=", 1))
        self._label = F.regexp_replace(prefix, "^-> *", "")

    def _word_after(self, keyword: str) -> Column:
        return F.replace(
            extract_first_match(self._label, f" {keyword} +([^ ]+)"), F.lit('"')
        )

    def _estimate(self, group: int) -> Column:
        return extract_first_match(self._line, _ESTIMATES, group)

    def _measurement(self, group: int) -> Column:
        return extract_first_match(self._line, _MEASUREMENTS, group)

    def fields(self, *names: str) -> list[Column]:
        """Return the requested fields as columns aliased to their names."""
        return [getattr(self, name).alias(name) for name in names]

    @property
    def indent(self) -> Column:
        """The number of leading spaces, which increases with tree depth."""
        return F.octet_length(self._line) - F.octet_length(F.ltrim(self._line))

    @property
    def node_type(self) -> Column:
        """The operator, such as 'Index Scan': the node's label up to ' using ' or ' on '."""
        return F.least(
            *(F.substring_index(self._label, word, 1) for word in (" using ", " on "))
        )

    @property
    def index_name(self) -> Column:
        """The index that the node uses."""
        return self._word_after("using")

    @property
    def relation(self) -> Column:
        """What the node works on: a table, or an index in the case of a bitmap index scan."""
        return self._word_after("on")

    @property
    def alias(self) -> Column:
        """The table alias used in the rest of the plan, if any."""
        return self._word_after("on +[^ ]+")

    @property
    def total_cost(self) -> Column:
        """The estimated cost of the node, including its descendants."""
        return _finite_or_null(self._estimate(1))

    @property
    def est_rows(self) -> Column:
        """The estimated row count per loop."""
        return self._estimate(2).try_cast("bigint")

    @property
    def width(self) -> Column:
        """The estimated row width in bytes."""
        return self._estimate(3).try_cast("bigint")

    @property
    def actual_ms(self) -> Column:
        """The actual time per loop in milliseconds, including descendants."""
        return _finite_or_null(self._measurement(1))

    @property
    def exact_ms(self) -> Column:
        """`actual_ms` as a decimal, for products that must compare exactly."""
        return self._measurement(1).try_cast("decimal(25,12)")

    @property
    def actual_rows(self) -> Column:
        """The number of rows returned per loop."""
        return self._measurement(2).try_cast("bigint")

    @property
    def loops(self) -> Column:
        """The number of times the node was executed."""
        return self._measurement(3).try_cast("bigint")

    @property
    def details(self) -> Column:
        """The detail lines that follow the node line."""
        return F.substr(self.text, F.length(self._line) + 1)

    @property
    def rows_removed(self) -> Column:
        """The number of rows removed by the node's filter per loop; 0 without a filter."""
        return F.coalesce(
            extract_first_match(self.details, ROWS_REMOVED).try_cast("bigint"), F.lit(0)
        )


def parent_numbers(texts: Column) -> Column:
    """Return the number of each node's parent: the nearest preceding node with less indentation.

    A single pass over the nodes maintains a stack of ancestors. Appending to an array copies it,
    so parents are collected in small chunks that are then concatenated.
    """
    chunk_size = F.sqrt(F.size(texts)).cast("int") + 16

    def make_state(ancestors: Column, parents: Column) -> Column:
        return F.struct(ancestors, parents).cast(
            "struct<open: array<struct<number: int, indent: int>>, parents: array<int>>"
        )

    def visit_node(state: Column, node: Column) -> Column:
        ancestors = F.filter(
            state["open"], lambda ancestor: ancestor["indent"] < node["indent"]
        )
        parent = F.try_element_at(ancestors, F.lit(-1))["number"]
        return make_state(
            F.array_append(ancestors, node), F.array_append(state["parents"], parent)
        )

    def visit_chunk(state: Column, start: Column) -> Column:
        def parse_node(text: Column, index: Column) -> Column:
            return F.struct(
                (start + index).alias("number"), PlanNode(text).indent.alias("indent")
            )

        return F.aggregate(
            F.transform(F.slice(texts, start, chunk_size), parse_node),
            make_state(state["open"], F.array()),
            visit_node,
            lambda chunk: make_state(
                chunk["open"], F.concat(state["parents"], chunk["parents"])
            ),
        )

    chunk_starts = F.sequence(F.lit(1), F.greatest(F.size(texts), F.lit(1)), chunk_size)
    return F.aggregate(chunk_starts, make_state(F.array(), F.array()), visit_chunk)[
        "parents"
    ]


def explode_plan_nodes(
    query_plans: DataFrame, keep_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per node with `plan_id`, `node_no`, the plan's `keep_cols` and node `fields`.

    Duplicate captures produce duplicate nodes: callers first filter out the nodes they do not
    need, and then deduplicate.
    """
    split_nodes = node_texts if "rows_removed" in fields else node_lines
    texts = F.posexplode(split_nodes(F.col("plan_text"))).alias("index", "text")
    nodes = readable_plans(query_plans).select("plan_id", *keep_cols, texts)
    node_no = (F.col("index") + 1).alias("node_no")
    return nodes.select(
        "plan_id", node_no, *keep_cols, *PlanNode(F.col("text")).fields(*fields)
    )


def plan_nodes(query_plans: DataFrame) -> DataFrame:
    """Return one row per plan node, with its parent, estimates and measurements."""
    lines = node_lines(F.col("plan_text")).alias("text")
    trees = readable_plans(query_plans).select("plan_id", lines).distinct()
    trees = trees.withColumn("parent_no", parent_numbers(F.col("text")))
    nodes = trees.select(
        "plan_id",
        F.posexplode(F.arrays_zip("text", "parent_no")).alias("index", "node"),
    )
    return nodes.select(
        "plan_id",
        (F.col("index") + 1).alias("node_no"),
        "node.parent_no",
        *PlanNode(F.col("node.text")).fields(*NODE_COLUMNS),
    )


def plan_critical_path(query_plans: DataFrame) -> DataFrame:
    """Return the path from the root through the slowest children of each plan with actual timings.

    A node's total time is its time per loop multiplied by its loop count. With the nodes sorted by
    parent and then by descending time, a single pass finds the path: the next node whose parent is
    the last node on the path is that node's slowest child.
    """

    def parse_node(text: Column, index: Column) -> Column:
        fields = PlanNode(text).fields(
            "node_type", "relation", "actual_ms", "exact_ms", "loops"
        )
        return F.struct((index + 1).alias("node_no"), *fields)

    def to_sortable(node: Column, parent_no: Column) -> Column:
        exact_total_ms = node["exact_ms"] * node["loops"].try_cast("decimal(12,0)")
        total_ms = F.coalesce(
            exact_total_ms.cast("double"), node["actual_ms"] * node["loops"]
        )
        return F.struct(
            F.when(node["node_no"] == 1, 0).otherwise(parent_no).alias("parent_no"),
            (-total_ms).alias("minus_ms"),
            (-exact_total_ms).alias("minus_exact_ms"),
            *(node[name].alias(name) for name in ("node_no", "node_type", "relation")),
        )

    def extend_path(path: Column, node: Column) -> Column:
        last_node_no = F.coalesce(
            F.try_element_at(path, F.lit(-1))["node_no"], F.lit(0)
        )
        is_next = (node["parent_no"] == last_node_no) & node["minus_ms"].isNotNull()
        return F.when(is_next, F.array_append(path, node)).otherwise(path)

    texts, nodes = F.col("texts"), F.col("nodes")
    plans = readable_plans(query_plans).withColumn(
        "texts", node_lines(F.col("plan_text"))
    )
    sortable_nodes = F.zip_with(
        F.transform(texts, parse_node), parent_numbers(texts), to_sortable
    )
    plans = plans.withColumn("nodes", F.sort_array(sortable_nodes))
    # Explode a single-element array so Spark does not recompute the path for the filter below.
    path = F.explode(F.array(F.aggregate(nodes, F.slice(nodes, 1, 0), extend_path)))
    paths = plans.select("plan_id", path.alias("way")).filter(F.size("way") > 0)
    leaf = F.element_at("way", -1)
    return paths.select(
        "plan_id",
        F.size("way").alias("path_length"),
        F.array_join("way.node_type", " > ").alias("path"),
        leaf["node_no"].alias("leaf_no"),
        leaf["relation"].alias("leaf_relation"),
        F.abs(leaf["minus_ms"]).alias("leaf_ms"),
    ).distinct()
