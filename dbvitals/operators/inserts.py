"""Database-style inserts: apply defaults, generate IDs, validate constraints, then write."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.times import DEFAULT_AS_OF, timestamp_literal
from dbvitals.operators import constraints
from dbvitals.operators.ordering import Order, number_and_count
from dbvitals.operators.sets import union_all
from dbvitals.sources.schemas import ColumnSpec, GeneratedDefault, Tables, TableSpec
from dbvitals.sources.scratch import scratch_scope
from dbvitals.sources.stored import StoredTable


def defaulted_columns(
    df: DataFrame, spec: TableSpec, as_of: datetime
) -> dict[str, Column]:
    """Return an expression that fills in omitted values for each column with a default value.

    A column is omitted if it is missing from `df` or listed in the row's `omitted` array. Explicit
    nulls are preserved.
    """

    def apply_default(column: ColumnSpec) -> Column:
        default = (
            timestamp_literal(as_of)
            if column.default is GeneratedDefault.NOW
            else F.lit(column.default)
        )
        if column.name not in df.columns:
            return default
        omitted = constraints.is_omitted(df, column.name)
        return F.when(omitted, default).otherwise(F.col(column.name))

    return {
        column.name: apply_default(column)
        for column in spec.columns
        if column.default is not None and column.default is not GeneratedDefault.NEXT_ID
    }


def _max_id(dfs: Sequence[DataFrame], column: str) -> int:
    return union_all(df.select(column) for df in dfs).agg(F.max(column)).first()[0] or 0


def _with_ids_after(
    df: DataFrame, column: str, order: Order, last_id: int
) -> tuple[DataFrame, int]:
    """Assign consecutive IDs after `last_id`, returning the DataFrame and the new last ID."""
    numbered_df, count = number_and_count(df.drop(column), order, column)
    return numbered_df.withColumn(column, F.col(column) + last_id), last_id + count


def assign_sequential_ids(
    df: DataFrame, column: str, order: Order, after: Sequence[DataFrame]
) -> DataFrame:
    """Set `column` to consecutive IDs in `order`, continuing from its maximum value in `after`."""
    return _with_ids_after(df, column, order, _max_id(after, column))[0]


def cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns, cast to their declared types. Rounds amounts to their scale."""
    return df.select(*(F.col(column.name).cast(column.type) for column in spec.columns))


def insert_rows(
    table: StoredTable,
    spec: TableSpec,
    df: DataFrame,
    *,
    order: Order = (),
    parents: Tables | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    label: str | None = None,
) -> None:
    """Append all rows of `df` to a table, or raise a ConstraintError and write nothing.

    Missing columns take their defaults, and missing IDs are assigned in `order`. `parents` holds
    the tables referenced by foreign keys. The insert is skipped if its `label` was already used.
    The last generated ID is recorded so that the next insert does not have to scan the table.
    """
    if label and table.has(label):
        return
    with scratch_scope(table.spark):
        supplied_keys = [
            c.name for c in spec.columns if c.unique and c.name in df.columns
        ]
        prepared_df = df.withColumns(defaulted_columns(df, spec, as_of))
        last_id = None
        if spec.id_column not in df.columns:
            last_id = table.recorded_greatest_id()
            if last_id is None:
                last_id = _max_id([table.read()], spec.id_column)
            prepared_df, last_id = _with_ids_after(
                prepared_df, spec.id_column, order or df.columns, last_id
            )

        checks = constraints.build_row_violations(prepared_df, spec.columns)
        violations = [constraints.find_violations(prepared_df, checks, keep=())]
        violations += constraints.foreign_key_violations(
            prepared_df, spec, parents or {}, keep=()
        )
        for key in supplied_keys:
            duplicates_df = constraints.find_duplicate_keys(
                prepared_df, table.read(), key
            )
            violations.append(
                duplicates_df.select(*constraints.violation(constraints.UNIQUE, key))
            )
        constraints.raise_on_violations(violations, spec.stored_name)
        table.append(cast_to_schema(prepared_df, spec), label, greatest_id=last_id)
