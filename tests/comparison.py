"""Helpers for comparing a job's output with the result of its reference SQL."""

import importlib
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dbvitals.cli import Job
from dbvitals.sources.schemas import TABLES


def get_reference_sql(job: Job) -> str | None:
    """Return a job's reference query from its sibling `sql` module, or None if it has none."""
    module = importlib.import_module(job.__module__.replace(".jobs", ".sql"))
    return getattr(module, job.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def _plain(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-float columns so floating-point error cannot affect the order."""
    key_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(map(_plain, column.to_pylist()) for column in table.columns))
    return sorted(rows, key=lambda row: [(row[i] is None, row[i]) for i in key_indices])


def _agree(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    table = actual.toArrow()
    assert table.schema.names == expected.schema.names
    assert table.schema.types == expected.schema.types
    assert table.num_rows == expected.num_rows
    for row, expected_row in zip(_sort_rows(table), _sort_rows(expected)):
        assert row == expected_row or all(
            map(_agree, row, expected_row)
        ), f"{row} is not {expected_row}"
