"""Severity levels, grading thresholds and finding columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "OK"
WARN = "WARN"
CRITICAL = "CRITICAL"
SEVERITIES = (OK, WARN, CRITICAL)

FINDING_COLUMNS = ("check_name", "severity", "finding", "recommendation")

# WARN and CRITICAL thresholds for each metric.
LATENCY_WARN_MS, LATENCY_CRITICAL_MS = 500, 1000
BLOAT_WARN_PCT, BLOAT_CRITICAL_PCT = 20, 50
CACHE_WARN_PCT, CACHE_CRITICAL_PCT = 99, 95


def _grade(is_warn: Column, is_critical: Column) -> Column:
    return F.when(is_critical, CRITICAL).when(is_warn, WARN).when(~is_warn, OK)


def grade_latency(avg_ms: Column) -> Column:
    """Return CRITICAL above 1000 ms, WARN above 500 ms, otherwise OK."""
    return _grade(avg_ms > LATENCY_WARN_MS, avg_ms > LATENCY_CRITICAL_MS)


def grade_bloat(bloat_pct: Column) -> Column:
    """Return CRITICAL above 50 dead rows per 100 live rows, WARN above 20, otherwise OK."""
    return _grade(bloat_pct > BLOAT_WARN_PCT, bloat_pct > BLOAT_CRITICAL_PCT)


def grade_cache(hit_pct: Column) -> Column:
    """Return CRITICAL below 95%, WARN below 99%, otherwise OK; null if the hit ratio is null."""
    return _grade(hit_pct < CACHE_WARN_PCT, hit_pct < CACHE_CRITICAL_PCT)


def is_actionable(severity: Column) -> Column:
    """Return whether the severity is WARN or CRITICAL."""
    return severity.isin(WARN, CRITICAL)


def severity_level(severity: Column) -> Column:
    """Map a severity name to its numeric level, from 1 (OK) to 3 (CRITICAL)."""
    return F.array_position(F.lit(list(SEVERITIES)), severity).cast("int")


def severity_name(level: Column) -> Column:
    """Map a numeric level to its severity name; the inverse of `severity_level`."""
    return F.get(F.lit(list(SEVERITIES)), level - 1)


def finding_columns(
    check_name: Column,
    severity: Column,
    finding: Column,
    recommendation: Column,
    only_if: Column | None = None,
) -> dict[str, Column]:
    """Build the four finding columns for `withColumns`; all null where `only_if` is not met."""
    columns = dict(
        zip(FINDING_COLUMNS, (check_name, severity, finding, recommendation))
    )
    if only_if is None:
        return columns
    return {name: F.when(only_if, value) for name, value in columns.items()}
