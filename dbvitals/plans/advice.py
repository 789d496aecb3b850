"""Propose indexes based on the filters and sorts of full table scans in slow statements.

An index key starts with the numeric equality columns, which are mostly IDs. These are followed by
the columns of the sort above the scan, so the index returns rows in order, and one range column.
String equality columns, such as a status, tend to have low cardinality, so they go last unless
there is no numeric equality column. A string IN list becomes a partial index predicate, provided
at least one key column remains.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.numbers import round_half_up
from dbvitals.functions.text import (
    quote_identifier,
    build_in_predicate,
    message,
    quote_qualified_name,
)
from dbvitals.operators.joins import sort_merge_join
from dbvitals.operators.ordering import number_rows
from dbvitals.operators.snapshots import INSTANCE, latest_snapshot
from dbvitals.plans.filters import LIST, NUMBER, RANGE, TEXT
from dbvitals.plans.flags import readable_plans
from dbvitals.plans.history import STATEMENT_KEY, latest_capture
from dbvitals.plans.metrics import execution_ms
from dbvitals.plans.scan_columns import extract_full_scans
from dbvitals.sources.schemas import Tables
from dbvitals.sources.scratch import materialize_and_cleanup, materialize
from dbvitals.telemetry.coverage import TABLE, find_covering_indexes, shape
from dbvitals.telemetry.statements import MIN_AVG_MS, MIN_CALLS, is_slow

SOURCE_TABLES = (
    "query_plans",
    "slow_plans",
    "plan_schemas",
    "statement_stats",
    "table_stats",
    "index_stats",
    "index_definitions",
)
INDEX_DEFINITION_COLUMNS = ("key_columns", "filter_column", "filter_values")


@dataclass(frozen=True)
class AdviceSettings:
    """Thresholds for identifying slow statements and flagging proposals as worthwhile.

    An index offers no benefit over a full scan if the table has fewer than `min_table_rows` rows
    or the scan returns more than `max_kept_share` of the rows it reads. Such proposals are still
    included in the output.
    """

    min_calls: int = MIN_CALLS
    min_avg_ms: float = MIN_AVG_MS
    min_table_rows: int = 1000
    max_kept_share: float = 0.5


def propose_indexes(
    tables: Tables, settings: AdviceSettings = AdviceSettings()
) -> DataFrame:
    """Return index proposals for slow full scans, with supporting metrics and DDL.

    Metrics come from all `slow_plans` and each slow statement's latest plan, so a statement that
    has since been indexed yields no proposal. `est_saving_ms` is the time the scans spent on rows
    they filtered out. It and `kept_share` are null if no scan has runtime statistics; `schemaname`
    and `table_rows` are null when unknown. `covered_by` identifies an existing index that covers
    the proposal, and `covering_scans` is that index's scan count.

    `pays` is true unless the proposal is covered or its known metrics fail the thresholds.
    Proposals are ranked within each instance by `pays`, then by estimated saving, both descending.
    """

    def build_enriched_proposals() -> DataFrame:
        proposals = materialize(
            _aggregate_evidence(_index_candidates(tables, settings))
        )
        sizes = latest_snapshot(
            tables["table_stats"], ["schemaname", "relname", "n_live_tup"]
        )
        sizes = sizes.groupBy(*TABLE).agg(F.max("n_live_tup").alias("table_rows"))
        return sort_merge_join(
            _with_covering_index(proposals, tables), sizes, list(TABLE), "left"
        )

    enriched = materialize_and_cleanup(
        tables["query_plans"].sparkSession, build_enriched_proposals
    )
    is_low_benefit = (F.col("table_rows") < settings.min_table_rows) | (
        F.col("kept_share") > settings.max_kept_share
    )
    flagged = enriched.withColumn(
        "pays", F.isnull("covered_by") & ~is_low_benefit.eqNullSafe(True)
    )
    order_by = [
        F.desc("pays"),
        F.desc_nulls_last("est_saving_ms"),
        *TABLE[1:],
        *INDEX_DEFINITION_COLUMNS,
    ]
    ranked = number_rows(flagged, order_by, INSTANCE, "rank").withColumns(
        {
            "index_columns": F.array_join("key_columns", ", "),
            "predicate": build_in_predicate(
                F.col("filter_column"), F.col("filter_values")
            ),
        }
    )
    return ranked.select(
        "instance_id",
        "rank",
        *TABLE[1:],
        "index_columns",
        "predicate",
        "pays",
        "plans",
        "scans",
        "kept_share",
        "est_saving_ms",
        "table_rows",
        "covered_by",
        "covering_scans",
        _create_index_statement().alias("ddl"),
        *INDEX_DEFINITION_COLUMNS,
    )


def _slow_plans(tables: Tables, settings: AdviceSettings) -> DataFrame:
    """Union each slow statement's latest plan with the logged slow plans, adding `spent_ms`."""
    slow_predicate = is_slow(settings.min_calls, settings.min_avg_ms)
    slow_statements = latest_snapshot(
        tables["statement_stats"], ["query_id", "total_exec_time"], slow_predicate
    )
    captures = readable_plans(tables["query_plans"])
    latest_plans = captures.groupBy(*STATEMENT_KEY).agg(
        latest_capture()["plan_id"].alias("plan_id")
    )
    weights = sort_merge_join(latest_plans, slow_statements, list(STATEMENT_KEY))
    weights = weights.selectExpr("plan_id", "total_exec_time AS spent_ms")
    logged_plans = tables["slow_plans"].withColumn("spent_ms", execution_ms())
    columns = ["plan_id", "instance_id", "plan_text", "spent_ms"]
    return (
        sort_merge_join(captures, weights, "plan_id")
        .select(columns)
        .union(logged_plans.select(columns))
    )


def _index_candidates(tables: Tables, settings: AdviceSettings) -> DataFrame:
    """Derive a candidate index definition for each full scan with filter or sort columns."""

    def get_filter_columns(kind: str) -> Column:
        return F.filter("columns", lambda column: column["kind"] == kind)

    def build_sort_key(column: Column) -> Column:
        key = F.concat_ws(
            " ", column["column_name"], F.when(column["descending"], "DESC")
        )
        return F.struct(column["sort_position"], key.alias("key"))

    def get_filter_only_columns(kind: str) -> Column:
        return F.filter(
            get_filter_columns(kind), lambda column: column["sort_position"].isNull()
        )

    def affects_sort_order(column: Column) -> Column:
        is_constant = column["kind"].isin(NUMBER, TEXT).eqNullSafe(True)
        return column["sort_position"].isNotNull() & ~is_constant

    numeric_keys = get_filter_columns(NUMBER)["column_name"]
    text_keys = get_filter_columns(TEXT)["column_name"]
    sort_keys = F.sort_array(
        F.transform(F.filter("columns", affects_sort_order), build_sort_key)
    )["key"]
    sort_and_range_keys = F.concat(
        sort_keys, F.slice(get_filter_only_columns(RANGE)["column_name"], 1, 1)
    )
    keys = F.when(
        F.size(numeric_keys) > 0, F.concat(numeric_keys, sort_and_range_keys, text_keys)
    )
    list_filter = F.get(get_filter_columns(LIST), 0)
    other_list_keys = F.array_except(
        get_filter_only_columns(LIST)["column_name"],
        F.array(list_filter["column_name"]),
    )
    keys = F.concat(
        keys.otherwise(F.concat(text_keys, sort_and_range_keys)), other_list_keys
    )

    scans = extract_full_scans(
        _slow_plans(tables, settings), ["instance_id", "spent_ms"]
    )
    indexable_scans = (
        scans.filter(F.size("columns") > 0).distinct().withColumn("keys", keys)
    )
    has_keys = F.size("keys") > 0
    definition = {
        "relname": F.col("relation"),
        "key_columns": F.when(has_keys, F.col("keys")).otherwise(
            F.array(list_filter["column_name"])
        ),
        "filter_column": F.when(has_keys, list_filter["column_name"]),
        "filter_values": F.when(has_keys, list_filter["elements"]),
    }
    schemas = tables["plan_schemas"].distinct()
    return sort_merge_join(
        indexable_scans.withColumns(definition), schemas, ["plan_id", "node_no"], "left"
    )


def _aggregate_evidence(candidates: DataFrame) -> DataFrame:
    rows_read = F.col("rows_kept") + F.col("rows_removed")
    wasted_ms = (
        F.col("spent_ms")
        * F.col("cost_share")
        * F.try_divide("rows_removed", rows_read)
    )
    return candidates.groupBy(*TABLE, *INDEX_DEFINITION_COLUMNS).agg(
        F.count_distinct("plan_id").alias("plans"),
        F.count("*").alias("scans"),
        F.try_divide(F.sum("rows_kept"), F.sum(rows_read)).alias("kept_share"),
        F.sum(round_half_up(wasted_ms, 2)).alias("est_saving_ms"),
    )


def _with_covering_index(proposals: DataFrame, tables: Tables) -> DataFrame:
    with_shape = proposals.withColumn("shape", shape())
    indexes_by_shape = (
        tables["index_definitions"].filter("is_valid").groupBy(shape().alias("shape"))
    )
    covering_indexes = find_covering_indexes(
        with_shape, indexes_by_shape.agg(F.min("indexrelid").alias("covered_by"))
    )
    min_index_ids = covering_indexes.groupBy("shape").agg(
        F.min("covered_by").alias("covered_by")
    )
    usage = latest_snapshot(tables["index_stats"], ["indexrelid", "idx_scan"])
    usage = usage.toDF("instance_id", "covered_by", "covering_scans")
    with_coverage = sort_merge_join(with_shape, min_index_ids, "shape", "left").drop(
        "shape"
    )
    return sort_merge_join(with_coverage, usage, ["instance_id", "covered_by"], "left")


def _create_index_statement() -> Column:
    def quote_key(key: Column) -> Column:
        name = quote_identifier(F.regexp_replace(key, r" DESC\z", ""))
        return F.concat_ws(" ", name, F.when(key.endswith(" DESC"), "DESC"))

    return message(
        "CREATE INDEX CONCURRENTLY ON {table} ({keys}){where};",
        table=quote_qualified_name("schemaname", "relname"),
        keys=F.array_join(F.transform("key_columns", quote_key), ", "),
        where=F.concat(F.lit(" WHERE "), F.col("predicate")),
    )
