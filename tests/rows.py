"""Build small input tables from partial rows that specify only the columns under test."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dbvitals.sources.schemas import TABLES

NOW = datetime(2025, 7, 1, tzinfo=UTC)

# Maps each Spark SQL type to its Arrow type and the default for omitted non-nullable columns.
_ARROW_TYPES_AND_DEFAULTS = {
    "bigint": (pa.int64(), 0),
    "int": (pa.int32(), 1),
    "double": (pa.float64(), 0.0),
    "string": (pa.string(), "x"),
    "boolean": (pa.bool_(), False),
    "timestamp": (pa.timestamp("us", tz="UTC"), NOW),
    "decimal(10,2)": (pa.decimal128(10, 2), Decimal(1)),
    "decimal(18,4)": (pa.decimal128(18, 4), Decimal(1)),
    "array<string>": (pa.list_(pa.string()), []),
}


def ago(**interval: float) -> datetime:
    """Return NOW minus the given interval."""
    return NOW - timedelta(**interval)


def build_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build a table, defaulting to instance 1, schema public, IDs from 1 and nulls if allowed."""
    spec = TABLES[table_name]
    defaults = {
        c.name: _ARROW_TYPES_AND_DEFAULTS[c.type][1]
        for c in spec.columns
        if not c.nullable
    }
    defaults |= {"instance_id": 1, "schemaname": "public"}
    id_column = spec.key[-1]
    id_type = type(defaults[id_column])
    filled_rows = [
        defaults | {id_column: id_type(n)} | row for n, row in enumerate(rows, start=1)
    ]
    schema = pa.schema(
        (column.name, _ARROW_TYPES_AND_DEFAULTS[column.type][0])
        for column in spec.columns
    )
    return pa.Table.from_pylist(filled_rows, schema)


def table(spark: SparkSession, table_name: str, rows: Iterable[dict] = ()) -> DataFrame:
    """Create an in-memory DataFrame for an input table."""
    return spark.createDataFrame(build_arrow_table(table_name, rows))


def append_input_file(
    data_dir: Path, table_name: str, rows: Iterable[dict] | pa.Table = ()
) -> None:
    """Atomically add a Parquet file to an input table in the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else build_arrow_table(table_name, rows)
    )
    target_path = table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(target_path)


def values(rows: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect one column as values or several as tuples, sorted by `by` (default: `columns`)."""
    arrow_table = rows.orderBy(by or list(columns)).select(*columns).toArrow()
    column_values = [column.to_pylist() for column in arrow_table.columns]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))


def read_latest_report(
    out_dir: Path, report_type: str, timestamp: str = "20250701_000000"
) -> str:
    """Read the latest version of a report from the output directory."""
    latest_dir = max((out_dir / "reports" / f"{report_type}_{timestamp}").glob("v*"))
    return "".join(
        part.read_text("utf-8") for part in sorted(latest_dir.rglob("part-*"))
    )


def node(
    depth: int, label: str, ms: str | None = "1.0", loops: int = 1, rows: int = 10
) -> str:
    """Format a query plan node line with a planner estimate of three rows."""
    prefix = " " * (6 * depth - 4) + "->  " if depth else ""
    actual_stats = (
        f"(actual time=0.0..{ms} rows={rows} loops={loops})"
        if ms
        else "(never executed)"
    )
    return f"{prefix}{label}  (cost=0.00..50.00 rows=3 width=8) {actual_stats}"
