"""Extract the filter columns and required sort order of each full table scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.text import extract_first_match, build_in_predicate
from dbvitals.plans.filters import (
    KINDS,
    LIST,
    IDENTIFIER,
    parse_conditions,
    tokenize_filter,
    unquote_identifier,
)
from dbvitals.plans.flags import readable_plans
from dbvitals.plans.nodes import PlanNode, node_texts
from dbvitals.plans.scans import is_full_scan

_SORT_KEY = rf"(?i)^(?:({IDENTIFIER})\.)?({IDENTIFIER})( +DESC)?\z"
_TRAVERSAL_STATE_SCHEMA = (
    "struct<above: array<struct<indent: int, sort_key: string>>, nodes: int, "
    "scans: array<struct<node_no: int, text: string, sort_key: string>>>"
)


def extract_full_scans(plans: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per full table scan. Duplicate plans produce duplicate rows.

    Each row has `plan_id`, `node_no`, `keep_cols`, the scan's `relation`, `rows_kept` and
    `rows_removed` across all loops, its `cost_share` of the plan, and its filter and sort
    `columns`, each with `column_name`, `kind`, list `elements`, `sort_position` and `descending`.
    """
    texts = F.col("texts")
    scan = PlanNode(F.col("text"))
    trees = plans.filter(F.lower("plan_text").contains("seq scan"))
    trees = trees.withColumn("texts", node_texts(F.col("plan_text")))
    plan_cost = PlanNode(F.get(texts, 0)).total_cost.alias("plan_cost")
    scans = trees.select(
        "plan_id", *keep_cols, plan_cost, F.inline(_scans_with_sorts(texts))
    )
    loops = scan.loops.cast("double")
    enriched = scans.filter(scan.relation.isNotNull()).withColumns(
        {
            "relation": scan.relation,
            "rows_kept": scan.actual_rows * loops,
            "rows_removed": scan.rows_removed * loops,
            "cost_share": F.try_divide(
                scan.total_cost, F.greatest("plan_cost", scan.total_cost)
            ),
            "tokens": tokenize_filter(_extract_detail(scan.text, "Filter")),
            "sorted_by": _sort_columns(
                F.col("sort_key"), F.coalesce(scan.alias, scan.relation)
            ),
        }
    )
    # Explode a single-element array so Spark does not recompute the expression for each use.
    parsed = enriched.withColumn(
        "tests", F.explode(F.array(parse_conditions(F.col("tokens"))))
    )
    columns = F.explode(
        F.array(_summarize_by_column(F.col("tests"), F.col("sorted_by")))
    ).alias("columns")
    scan_fields = ("relation", "rows_kept", "rows_removed", "cost_share")
    return parsed.select("plan_id", "node_no", *keep_cols, *scan_fields, columns)


def plan_scan_columns(query_plans: DataFrame, slow_plans: DataFrame) -> DataFrame:
    """Return one row per filter or sort column of each full scan in either input."""
    common_cols = ["plan_id", "instance_id", "plan_text"]
    plans = (
        readable_plans(query_plans)
        .select(common_cols)
        .union(slow_plans.select(common_cols))
    )
    columns = extract_full_scans(plans, ["instance_id"]).select(
        "*", F.inline("columns")
    )
    predicate = F.when(
        F.col("kind") == LIST,
        build_in_predicate(F.col("column_name"), F.col("elements")),
    )
    return columns.select(
        "plan_id",
        "node_no",
        "column_name",
        "instance_id",
        "relation",
        "kind",
        predicate.alias("predicate"),
        "sort_position",
        "descending",
    ).distinct()


def _extract_detail(text: Column, label: str) -> Column:
    return extract_first_match(text, rf"(?i)\n *{label}:([^\n]*)")


def _scans_with_sorts(texts: Column) -> Column:
    """Return a plan's full scans, each with the key of its nearest ancestor sort.

    Each node propagates a sort key to its children: its own, or else the one it inherited.
    An aggregate stops propagation, since its input order is not its output order.
    """

    def visit_node(state: Column, text: Column) -> Column:
        node, node_no = PlanNode(text), state["nodes"] + 1
        ancestors = F.filter(
            state["above"], lambda ancestor: ancestor["indent"] < node.indent
        )
        parent_key = F.try_element_at(ancestors, F.lit(-1))["sort_key"]
        inherited_key = F.when(~node.node_type.rlike("(?i)Aggregate"), parent_key)
        sort_key = F.coalesce(_extract_detail(text, "Sort Key"), inherited_key).alias(
            "sort_key"
        )
        scan = F.struct(
            node_no.alias("node_no"), text.alias("text"), parent_key.alias("sort_key")
        )
        scans = F.when(
            is_full_scan(node.node_type), F.array_append(state["scans"], scan)
        )
        return F.struct(
            F.array_append(ancestors, F.struct(node.indent.alias("indent"), sort_key)),
            node_no,
            scans.otherwise(state["scans"]),
        ).cast(_TRAVERSAL_STATE_SCHEMA)

    initial_state = F.struct(F.array(), F.lit(0), F.array()).cast(
        _TRAVERSAL_STATE_SCHEMA
    )
    return F.aggregate(texts, initial_state, visit_node, lambda state: state["scans"])


def _sort_columns(sort_key: Column, table: Column) -> Column:
    """Return the sort columns, or an empty array unless all keys are plain columns of `table`."""

    def is_table_column(key: Column) -> Column:
        qualifier = unquote_identifier(F.regexp_extract(key, _SORT_KEY, 1))
        return key.rlike(_SORT_KEY) & ((qualifier == "") | (qualifier == table))

    def parse_key(key: Column) -> Column:
        return F.struct(
            unquote_identifier(F.regexp_extract(key, _SORT_KEY, 2)).alias(
                "column_name"
            ),
            (F.regexp_extract(key, _SORT_KEY, 3) != "").alias("descending"),
        )

    raw_keys = F.regexp_extract_all(sort_key, F.lit(r'(?:"[^"]*+"|[^,])++'), 0)
    keys = F.transform(raw_keys, lambda key: F.btrim(key, F.lit(" \r")))
    return F.when(
        F.forall(keys, is_table_column), F.transform(keys, parse_key)
    ).otherwise(F.array())


def _summarize_by_column(conditions: Column, sorted_by: Column) -> Column:
    def summarize_column(name: Column) -> Column:
        matches = F.filter(
            conditions, lambda condition: condition["column_name"] == name
        )
        first_list = F.get(
            F.filter(matches, lambda condition: condition["kind"] == LIST), 0
        )
        position = F.array_position(sorted_by["column_name"], name).cast("int")
        return F.struct(
            name.alias("column_name"),
            F.get(F.array_intersect(F.lit(list(KINDS)), matches["kind"]), 0).alias(
                "kind"
            ),
            first_list["elements"].alias("elements"),
            F.when(position > 0, position).alias("sort_position"),
            F.get(sorted_by, position - 1)["descending"].alias("descending"),
        )

    names = F.array_union(conditions["column_name"], sorted_by["column_name"])
    return F.transform(F.sort_array(names), summarize_column)
