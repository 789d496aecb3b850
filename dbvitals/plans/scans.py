"""Table-level diagnostics derived from the scan nodes of query plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.numbers import widen_to_decimal
from dbvitals.operators.graphs import connected_components
from dbvitals.operators.ordering import number_rows
from dbvitals.operators.skew import skew_aware_join
from dbvitals.operators.snapshots import INSTANCE
from dbvitals.plans.flags import readable_plans
from dbvitals.plans.nodes import PlanNode, node_lines, explode_plan_nodes
from dbvitals.telemetry.indexes import scan_heavy_tables

_TABLE_KEY = ("instance_id", "relation")


def is_table_scan(node_type: Column) -> Column:
    """Whether a node is a scan other than a bitmap index scan, which reads only an index."""
    return node_type.rlike(r"(?is)^(?!Bitmap Index Scan\z).*Scan")


def is_full_scan(node_type: Column) -> Column:
    """Return whether a node is a full table scan."""
    return node_type.rlike(r"(?i)^(?:Parallel )?Seq Scan\z")


def plan_row_misestimates(query_plans: DataFrame, min_factor: int = 10) -> DataFrame:
    """Return tables with a scan whose row estimate is off by a factor of `min_factor` or more."""
    nodes = explode_plan_nodes(
        query_plans, INSTANCE, ["node_type", "relation", "est_rows", "actual_rows"]
    )
    scans = (
        nodes.filter(is_table_scan(F.col("node_type")))
        .drop("node_type")
        .dropna()
        .distinct()
    )
    max_rows = F.greatest("est_rows", "actual_rows", F.lit(1))
    min_rows = F.greatest(F.least("est_rows", "actual_rows"), F.lit(1))
    estimate_errors = scans.withColumns(
        {
            "factor": max_rows / min_rows,
            "misjudged": max_rows >= widen_to_decimal(min_rows) * min_factor,
        }
    )
    tables = estimate_errors.groupBy(*_TABLE_KEY).agg(
        F.count("*").alias("scan_nodes"),
        F.count_if("misjudged").alias("misjudged_nodes"),
        F.count_if(F.expr("misjudged AND actual_rows > est_rows")).alias(
            "underestimated_nodes"
        ),
        F.max("factor").alias("worst_factor"),
        F.min_by("plan_id", F.struct(-F.col("factor"), "plan_id")).alias(
            "worst_plan_id"
        ),
    )
    return tables.filter("misjudged_nodes > 0")


def missing_index_candidates(
    query_plans: DataFrame, table_stats: DataFrame, table_catalog: DataFrame
) -> DataFrame:
    """Return tables whose full scans filter out more rows than they keep, ranked by rows removed.

    `flagged_by_stats` is true if the instance's scan counters also mark the table as scan-heavy.
    """
    fields = ["node_type", "relation", "actual_rows", "loops", "rows_removed"]
    nodes = explode_plan_nodes(query_plans, INSTANCE, fields)
    scans = (
        nodes.filter(is_full_scan(F.col("node_type")))
        .drop("node_type")
        .dropna()
        .distinct()
    )
    tables = scans.groupBy(*_TABLE_KEY).agg(
        F.count_distinct("plan_id").alias("plans"),
        F.try_sum(F.try_multiply("rows_removed", "loops")).alias("rows_removed"),
        F.try_sum(F.try_multiply("actual_rows", "loops")).alias("rows_kept"),
    )
    candidates = tables.filter("rows_removed > rows_kept")
    ranked = number_rows(
        candidates, [F.desc("rows_removed"), "relation"], INSTANCE, "rank"
    )

    flagged = scan_heavy_tables(table_stats, table_catalog).selectExpr(
        "instance_id", "tablename AS relation", "true AS flagged"
    )
    return ranked.join(flagged.distinct(), list(_TABLE_KEY), "left").select(
        *_TABLE_KEY,
        "rank",
        "plans",
        "rows_removed",
        "rows_kept",
        F.col("flagged").isNotNull().alias("flagged_by_stats"),
    )


def table_join_groups(query_plans: DataFrame) -> DataFrame:
    """Group tables that are scanned in the same plans, directly or transitively.

    Linking each table in a plan to the first by name gives the same connected components as
    linking all pairs.
    """

    def get_scanned_table(text: Column) -> Column:
        node = PlanNode(text)
        return F.when(is_table_scan(node.node_type), node.relation)

    tables = F.array_compact(
        F.transform(node_lines(F.col("plan_text")), get_scanned_table)
    )
    plans = readable_plans(query_plans).select("instance_id", tables.alias("tables"))
    edges = plans.withColumn("neighbour", F.array_min("tables")).select(
        "instance_id", "neighbour", F.explode_outer("tables").alias("node")
    )
    components = connected_components(edges.filter(F.col("node").isNotNull()), INSTANCE)
    members = components.toDF(*_TABLE_KEY, "group_name")

    group_key = ["instance_id", "group_name"]
    sizes = members.groupBy(*group_key).agg(F.count("*").alias("group_size"))
    return skew_aware_join(members, sizes, group_key).select(
        *_TABLE_KEY, "group_name", "group_size"
    )
