"""Validate staged rows before a load, and preview the defaults and ids they would be assigned."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.times import DEFAULT_AS_OF
from dbvitals.operators import constraints
from dbvitals.operators.inserts import defaulted_columns, assign_sequential_ids
from dbvitals.operators.sets import union_all
from dbvitals.operators.skew import skew_aware_join
from dbvitals.session import run_concurrently
from dbvitals.sources.schemas import (
    CUSTOMERS,
    DIAGNOSTIC_LOG,
    ORDER_STATUS,
    ORDERS,
    PRODUCTS,
    STAGED_MONEY,
    Tables,
    TableSpec,
)
from dbvitals.sources.scratch import materialize

# Target tables for staged inserts, and the target name for order status updates.
INSERT_TARGETS = (CUSTOMERS, PRODUCTS, ORDERS)
STATUS_TARGET = "order_status"

STAGED_ROW_KEY = ("batch_id", "row_id")


def is_for_target(target: str) -> Column:
    """Return a predicate that matches the staged rows for `target`."""
    return F.col("target_table") == target


def staged_rows_for_table(staged_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the staged rows and columns that apply to one table, without deduplicating."""
    df = staged_rows.filter(is_for_target(spec.stored_name))
    return df.select("row_id", "batch_id", "omitted", *spec.column_names)


def _staged_violations(staged_rows: DataFrame, rule: str) -> DataFrame:
    """Find violations of one rule across all targets. Only the output is deduplicated."""
    columns_by_target = {spec.stored_name: spec.columns for spec in INSERT_TARGETS}
    columns_by_target[STATUS_TARGET] = (ORDER_STATUS,)
    checks = [
        replace(check, condition=is_for_target(target) & check.condition)
        for target, column_specs in columns_by_target.items()
        for check in constraints.build_row_violations(staged_rows, column_specs, [rule])
    ]
    keep_columns = ("row_id", "batch_id", "target_table")
    return constraints.find_violations(staged_rows, checks, keep_columns).distinct()


def check_not_null(staged_rows: DataFrame) -> DataFrame:
    """Find required columns that are null in a staged row and not filled by a default."""
    return _staged_violations(staged_rows, constraints.NOT_NULL).drop("rule", "value")


def check_bounds(staged_rows: DataFrame) -> DataFrame:
    """Find overlong staged strings, with their lengths, and amounts that overflow when rounded."""
    amount_columns = [
        c.name for spec in INSERT_TARGETS for c in spec.columns if c.is_amount
    ]
    is_amount = F.col("column_name").isin(amount_columns)
    return _staged_violations(staged_rows, constraints.BOUNDS).select(
        "row_id",
        "target_table",
        "column_name",
        F.when(~is_amount, F.length("value")).alias("actual_length"),
        F.when(is_amount, F.col("value").cast(STAGED_MONEY)).alias("amount"),
    )


def check_domain(staged_rows: DataFrame, stored_tables: Tables) -> DataFrame:
    """Find staged and stored order statuses, and log severities, outside their allowed values."""
    violations_by_source = {
        ("staged_rows", "row_id"): _staged_violations(staged_rows, constraints.DOMAIN)
    }
    for spec in (ORDERS, DIAGNOSTIC_LOG):
        df = stored_tables[spec.name]
        checks = constraints.build_row_violations(
            df, spec.columns, [constraints.DOMAIN]
        )
        violations_by_source[spec.name, spec.id_column] = constraints.find_violations(
            df, checks, spec.key
        )
    return union_all(
        violations_df.select(
            F.lit(source).alias("source"),
            F.col(key).alias("row_key"),
            "column_name",
            F.col("value").alias("bad_value"),
        )
        for (source, key), violations_df in violations_by_source.items()
    )


def _collisions(staged_df: DataFrame, stored_df: DataFrame, column: str) -> DataFrame:
    """Find the duplicate values of a unique column, each with its `first_row_id`."""
    first_row_id = F.min("row_id").alias("first_row_id")
    return constraints.find_duplicate_keys(staged_df, stored_df, column, first_row_id)


def check_unique(staged_rows: DataFrame, stored_tables: Tables) -> DataFrame:
    """Find staged ids and emails that are duplicated in staging or already stored."""

    def find_duplicates(spec: TableSpec, column: str) -> DataFrame:
        staged_df = (
            staged_rows_for_table(staged_rows, spec).select("row_id", column).distinct()
        )
        return _collisions(staged_df, stored_tables[spec.name], column).select(
            F.lit(spec.stored_name).alias("target_table"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            F.col("new_count").alias("staged_count"),
            "stored_count",
            "first_row_id",
        )

    return union_all(
        find_duplicates(spec, c.name)
        for spec in INSERT_TARGETS
        for c in spec.columns
        if c.unique
    )


def check_foreign_keys(staged_rows: DataFrame, stored_tables: Tables) -> DataFrame:
    """Find customer and product ids in staged orders that are missing from the parent tables."""
    keep_columns = ("row_id", "batch_id")
    violation_dfs = constraints.foreign_key_violations(
        staged_rows_for_table(staged_rows, ORDERS), ORDERS, stored_tables, keep_columns
    )
    missing_id = F.col("value").cast("bigint").alias("missing_id")
    return (
        union_all(violation_dfs)
        .select(*keep_columns, "column_name", missing_id)
        .distinct()
    )


def batch_violations(
    staged_df: DataFrame, spec: TableSpec, stored_df: DataFrame, parent_tables: Tables
) -> DataFrame:
    """Find all constraint violations in `staged_df`, the deduplicated staged rows of one table.

    When staged rows share a value in a unique column, all but the first violate the constraint.
    The first also violates it if the value already exists in `stored_df`.
    """
    checks = constraints.build_row_violations(staged_df, spec.columns)
    violation_dfs = [constraints.find_violations(staged_df, checks, STAGED_ROW_KEY)]
    violation_dfs += constraints.foreign_key_violations(
        staged_df, spec, parent_tables, STAGED_ROW_KEY
    )
    for column in (column.name for column in spec.columns if column.unique):
        duplicates_df = skew_aware_join(
            staged_df, _collisions(staged_df, stored_df, column), [column]
        )
        invalid_df = duplicates_df.filter("stored_count > 0 OR row_id > first_row_id")
        violation_dfs.append(
            invalid_df.select(
                *STAGED_ROW_KEY, *constraints.violation(constraints.UNIQUE, column)
            )
        )
    return union_all(violation_dfs)


def rejected_staged_batches(staged_rows: DataFrame, stored_tables: Tables) -> DataFrame:
    """Return the batches a load would reject, with their size, invalid rows and violated rules."""

    def find_rejected_batches(spec: TableSpec) -> DataFrame:
        staged_df = materialize(staged_rows_for_table(staged_rows, spec).distinct())
        violations_df = batch_violations(
            staged_df, spec, stored_tables[spec.name], stored_tables
        )
        violation_summary_df = violations_df.groupBy("batch_id").agg(
            F.count_distinct("row_id").alias("bad_rows"),
            F.min("row_id").alias("first_bad_row_id"),
            constraints.violated_rule_names().alias("reasons"),
        )
        batch_sizes_df = staged_df.groupBy("batch_id").agg(
            F.count("*").alias("batch_rows")
        )
        target = F.lit(spec.stored_name).alias("target_table")
        return batch_sizes_df.join(violation_summary_df, "batch_id").select(target, "*")

    return union_all(map(find_rejected_batches, INSERT_TARGETS))


def apply_defaults(
    staged_rows: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each staged insert's columns that have defaults, filling in omitted values."""
    exprs_by_column: dict[str, list[Column]] = {}
    for spec in INSERT_TARGETS:
        for name, expr in defaulted_columns(staged_rows, spec, as_of).items():
            exprs_by_column.setdefault(name, []).append(
                F.when(is_for_target(spec.stored_name), expr)
            )
    inserts_df = staged_rows.filter(
        F.col("target_table").isin([s.stored_name for s in INSERT_TARGETS])
    )
    filled_columns = (
        F.coalesce(*exprs).alias(name) for name, exprs in exprs_by_column.items()
    )
    return inserts_df.select("row_id", "target_table", *filled_columns).distinct()


def assign_ids(staged_rows: DataFrame, stored_tables: Tables) -> DataFrame:
    """Return sequential ids for staged rows that omit one, starting after each table's max id."""

    def assign_table_ids(spec: TableSpec) -> DataFrame:
        needs_id = is_for_target(spec.stored_name) & constraints.is_omitted(
            staged_rows, spec.id_column
        )
        df = staged_rows.filter(needs_id).select("row_id", "target_table").distinct()
        with_ids_df = assign_sequential_ids(
            df, spec.id_column, ["row_id"], [stored_tables[spec.name]]
        )
        return with_ids_df.withColumnRenamed(spec.id_column, "assigned_id")

    return union_all(
        run_concurrently(staged_rows.sparkSession, assign_table_ids, INSERT_TARGETS)
    )
