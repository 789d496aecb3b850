"""DuckDB SQL fragments used by each package's `sql` module to build reference queries.

The jobs never run this SQL. It reimplements them with plain window functions and recursion, and
the tests compare the results of the two implementations.
"""

AS_OF = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"


def latest_snapshot_sql(table: str) -> str:
    """Return a subquery for the distinct rows of each instance's latest snapshot."""
    return f"""(SELECT DISTINCT * FROM {table}
        QUALIFY captured_at = max(captured_at) OVER (PARTITION BY instance_id))"""


def divide_half_up(
    dividend: str, divisor: str, places: int = 2, precision: int = 38
) -> str:
    """Return SQL that divides two integers, rounding half up with integer arithmetic."""
    a = f"CAST({dividend} AS HUGEINT)"
    b = f"CAST({divisor} AS HUGEINT)"
    unscaled = f"({2 * 10**places} * {a} + {b}) // nullif(2 * {b}, 0)"
    return f"CAST(CAST({unscaled} AS DECIMAL(34,0)) * {10**-places} AS DECIMAL({precision},{places}))"


def percent(part: str, total: str, precision: int = 38) -> str:
    """Return SQL for 100 * part / total, rounded to two decimal places."""
    return divide_half_up(f"100 * CAST({part} AS HUGEINT)", total, precision=precision)


def hit_percent(blocks_hit: str, blocks_read: str) -> str:
    """Return SQL for the cache hit ratio as a percentage."""
    return percent(
        blocks_hit, f"CAST({blocks_hit} AS HUGEINT) + {blocks_read}", precision=5
    )


def round_half_up(value: str, places: int) -> str:
    """Return SQL that rounds a double half up, based on its string representation."""
    return f"CAST(CAST({value} AS VARCHAR) AS DECIMAL(38,{places}))"


def format_size(size_bytes: str) -> str:
    """Return SQL that formats a byte count as a human-readable size."""
    cases = []
    for power, unit in enumerate(("bytes", "kB", "MB", "GB", "TB", "PB")):
        amount = (
            f"(CAST({size_bytes} AS HUGEINT) + {1024**power // 2}) // {1024**power}"
        )
        cases.append(f"WHEN {amount} < 10240 THEN ({amount}) || ' {unit}'")
    return f"CASE {' '.join(cases)} END"


def grade_by_thresholds(value: str, warn: int, critical: int) -> str:
    """Return SQL for the severity of a metric where higher values are worse."""
    return f"""CASE WHEN {value} > {critical} THEN 'CRITICAL'
        WHEN {value} > {warn} THEN 'WARN' ELSE 'OK' END"""


def grade_cache(value: str) -> str:
    """Return SQL for the severity of a cache hit ratio."""
    return f"""CASE WHEN {value} >= 99 THEN 'OK' WHEN {value} >= 95 THEN 'WARN'
        WHEN {value} < 95 THEN 'CRITICAL' END"""


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"
