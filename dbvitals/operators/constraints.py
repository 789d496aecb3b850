"""Validate rows against table constraints, which Parquet does not enforce.

Each violation is reported as a row with the caller's identifying columns, followed by `rule`,
`column_name` and the invalid `value` as a string. Input rows may have an `omitted` array listing
the columns that were not supplied and should take the table's defaults.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.operators.sets import union_all
from dbvitals.operators.skew import is_broadcastable, skew_aware_join
from dbvitals.sources.schemas import ColumnSpec, Tables, TableSpec

NOT_NULL = "not_null"
UNIQUE = "unique"
DOMAIN = "domain"
FOREIGN_KEY = "foreign_key"
BOUNDS = "bounds"
RULES = (NOT_NULL, UNIQUE, DOMAIN, FOREIGN_KEY, BOUNDS)


class ConstraintError(ValueError):
    """Raised when rows to be written violate a table constraint."""


@dataclass(frozen=True)
class Violation:
    """The condition under which a row violates one rule on one column."""

    rule: str
    column: str
    condition: Column


def is_omitted(df: DataFrame, column: str) -> Column:
    """Return whether `column` was omitted from a row, as opposed to explicitly set to null."""
    if "omitted" not in df.columns:
        return F.lit(False)
    return F.coalesce(F.array_contains("omitted", column), F.lit(False))


def build_row_violations(
    df: DataFrame, columns: Sequence[ColumnSpec], rules: Sequence[str] = RULES
) -> list[Violation]:
    """Build violation conditions for the row-level `rules`: not-null, domain and bounds."""
    checks = []
    for column in columns:
        value = F.col(column.name)
        if NOT_NULL in rules and not column.nullable:
            is_missing = value.isNull()
            if column.default is not None:
                is_missing &= ~is_omitted(df, column.name)
            checks.append(Violation(NOT_NULL, column.name, is_missing))
        if DOMAIN in rules and column.allowed:
            checks.append(Violation(DOMAIN, column.name, ~value.isin(*column.allowed)))
        if BOUNDS in rules and column.max_length:
            checks.append(
                Violation(BOUNDS, column.name, F.length(value) > column.max_length)
            )
        if BOUNDS in rules and column.is_amount:
            overflows = value.isNotNull() & value.try_cast(column.type).isNull()
            checks.append(Violation(BOUNDS, column.name, overflows))
    return checks


def has_any_violation(checks: Sequence[Violation]) -> Column:
    """Return true for rows that fail any check, and false or null otherwise."""
    return reduce(or_, (check.condition for check in checks), F.lit(False))


def violation(rule: str, column: str) -> list[Column]:
    """Build the `rule`, `column_name` and `value` columns of a violation."""
    value = F.col(column).cast("string")
    return [
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        value.alias("value"),
    ]


def find_violations(
    df: DataFrame, checks: Sequence[Violation], keep: Sequence[str]
) -> DataFrame:
    """Return one violation per row and failed check, in a single scan."""
    violations = [
        F.when(c.condition, F.struct(*violation(c.rule, c.column))) for c in checks
    ]
    invalid_df = df.filter(has_any_violation(checks))
    return invalid_df.select(*keep, F.inline(F.array_compact(F.array(*violations))))


def violated_rule_names() -> Column:
    """Aggregate violations into a comma-separated list of rule names, in `RULES` order."""
    return F.concat_ws(
        ",", *(F.when(F.bool_or(F.col("rule") == rule), rule) for rule in RULES)
    )


def find_duplicate_keys(
    df: DataFrame, stored_df: DataFrame, column: str, *aggregates: Column
) -> DataFrame:
    """Find values of a unique column that are duplicated in `df` or already in `stored_df`.

    Returns `column`, its `new_count` and `stored_count`, and `aggregates` over the new rows with
    that value. Nulls are never duplicates. Keys are deduplicated before joining to avoid skew, and
    the stored table is scanned without a shuffle as long as there are few new values.
    """
    non_null_df = df.filter(F.col(column).isNotNull())
    new_counts_df = non_null_df.groupBy(column).agg(
        F.count("*").alias("new_count"), *aggregates
    )
    stored_keys_df = stored_df.select(column)
    if not is_broadcastable(stored_keys_df):
        stored_keys_df = stored_keys_df.join(
            non_null_df.select(column).distinct(), column, "left_semi"
        )
    stored_counts_df = stored_keys_df.groupBy(column).agg(
        F.count("*").alias("stored_count")
    )
    counts_df = new_counts_df.join(stored_counts_df, column, "left").fillna(
        {"stored_count": 0}
    )
    return counts_df.filter("new_count + stored_count > 1")


def foreign_key_violations(
    df: DataFrame, spec: TableSpec, parents: Tables, keep: Sequence[str]
) -> list[DataFrame]:
    """For each foreign key, find rows whose non-null value is missing from the parent table."""
    violations = []
    for column in spec.columns:
        if column.parent:
            child_df = df.select(*keep, column.name).filter(
                F.col(column.name).isNotNull()
            )
            parent_keys_df = parents[column.parent].select(column.name)
            orphans_df = skew_aware_join(
                child_df, parent_keys_df, [column.name], "left_anti"
            )
            violations.append(
                orphans_df.select(*keep, *violation(FOREIGN_KEY, column.name))
            )
    return violations


def raise_on_violations(violations: Sequence[DataFrame], table: str) -> None:
    """Raise a ConstraintError summarising the violations by rule and column, if there are any."""
    violations_df = union_all(violations)
    if violations_df.isEmpty():
        return
    summary_df = violations_df.groupBy("column_name", "rule").agg(
        F.count("*"), F.min("value")
    )
    messages = [
        f"{column} breaks {rule} {count} time(s)"
        + (f", such as {value!r:.80}" if value else "")
        for column, rule, count, value in summary_df.collect()
    ]
    raise ConstraintError(f"nothing written to {table}: {'; '.join(sorted(messages))}")
