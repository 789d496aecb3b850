"""Generate per-instance maintenance scripts that create and drop indexes and vacuum tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.text import message, quote_qualified_name
from dbvitals.operators.joins import sort_merge_join
from dbvitals.operators.ordering import number_rows
from dbvitals.operators.snapshots import INSTANCE
from dbvitals.plans.advice import AdviceSettings, propose_indexes
from dbvitals.session import run_concurrently
from dbvitals.sources.reports import Report
from dbvitals.sources.schemas import Tables
from dbvitals.sources.scratch import materialize_and_cleanup, materialize
from dbvitals.telemetry.bloat import vacuum_backlog
from dbvitals.telemetry.coverage import TABLE, superseded
from dbvitals.telemetry.indexes import never_scanned_indexes

ACTIONS = ["create", "drop", "vacuum"]
_INDEX_KEY = ["instance_id", "indexrelid"]
_DETAIL_COLUMNS = (
    "schemaname",
    "relname",
    "object_id",
    "index_columns",
    "predicate",
    "statement",
)


def build_maintenance_plan(
    tables: Tables, settings: AdviceSettings = AdviceSettings()
) -> DataFrame:
    """Return one row per action with its SQL `statement` and `position` in the instance's script.

    Creates precede drops so that no query loses an index before its replacement exists. An index
    is dropped only if it is redundant or unused, known to be non-unique, and not needed to cover
    another index or a proposal. The statements are not executed.
    """
    spark = tables["table_stats"].sparkSession
    definitions = tables["index_definitions"].distinct()

    def build_actions() -> DataFrame:
        steps = (
            lambda: propose_indexes(tables, settings),
            lambda: superseded(definitions, "indexrelid"),
            lambda: vacuum_backlog(tables["table_stats"]),
        )
        proposals, redundant, bloated_tables = run_concurrently(
            spark, lambda step: materialize(step()), steps
        )
        unused = never_scanned_indexes(tables["index_stats"])
        drops = _drop_index_actions(definitions, redundant, unused, proposals)
        cleanup_actions = drops.unionByName(_vacuum_actions(bloated_tables))
        actions = materialize(
            _create_index_actions(proposals).unionByName(
                cleanup_actions, allowMissingColumns=True
            )
        )
        numbered = number_rows(actions, ["step", "place"], INSTANCE)
        return numbered.select("instance_id", "position", "action", *_DETAIL_COLUMNS)

    return materialize_and_cleanup(spark, build_actions)


def write_scripts(plan: DataFrame, report: Report) -> None:
    """Write each instance's statements, in order, to a separate directory."""
    lines = plan.select("instance_id", "position", F.col("statement").alias("text"))
    report.write(lines, ["instance_id", "position"], split_by="instance_id")


def _action_columns(
    action: str, order_col: str, statement: Column
) -> list[Column | str]:
    return [
        *TABLE,
        F.lit(action).alias("action"),
        F.lit(ACTIONS.index(action)).alias("step"),
        F.col(order_col).alias("place"),
        statement.alias("statement"),
    ]


def _create_index_actions(proposals: DataFrame) -> DataFrame:
    candidates = proposals.filter("schemaname IS NOT NULL AND covered_by IS NULL")
    definitions = candidates.withColumns(
        {"is_unique": F.lit(False), "is_valid": F.lit(True)}
    )
    redundant = superseded(definitions, "rank")
    to_create = sort_merge_join(
        candidates, redundant, ["instance_id", "rank"], "left_anti"
    )
    return to_create.select(
        *_action_columns("create", "rank", F.col("ddl")), "index_columns", "predicate"
    )


def _drop_index_actions(
    definitions: DataFrame,
    redundant: DataFrame,
    unused: DataFrame,
    proposals: DataFrame,
) -> DataFrame:
    candidates = redundant.select(_INDEX_KEY).union(unused.select(_INDEX_KEY))
    covering_indexes = redundant.select("instance_id", "kept").toDF(*_INDEX_KEY)
    required_indexes = covering_indexes.union(
        proposals.select("instance_id", "covered_by")
    ).distinct()
    droppable = sort_merge_join(
        definitions.filter("NOT is_unique"), candidates, _INDEX_KEY, "left_semi"
    )
    statement = message(
        "DROP INDEX CONCURRENTLY IF EXISTS {name};",
        name=quote_qualified_name("schemaname", "indexrelname"),
    )
    return sort_merge_join(droppable, required_indexes, _INDEX_KEY, "left_anti").select(
        *_action_columns("drop", "indexrelid", statement),
        F.col("indexrelid").alias("object_id")
    )


def _vacuum_actions(bloated_tables: DataFrame) -> DataFrame:
    statement = message(
        "VACUUM ANALYZE {name};", name=quote_qualified_name("schemaname", "relname")
    )
    return bloated_tables.select(
        *_action_columns("vacuum", "dead_rank", statement),
        F.col("relid").alias("object_id")
    )
