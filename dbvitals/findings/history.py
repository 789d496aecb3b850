"""Queries over the findings log for new, actionable and persistent findings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbvitals.functions.grading import (
    CRITICAL,
    FINDING_COLUMNS,
    OK,
    is_actionable,
    severity_level,
    severity_name,
)
from dbvitals.functions.times import utc_date
from dbvitals.operators.ordering import number_rows, top_k_per_group
from dbvitals.operators.skew import skew_aware_join
from dbvitals.operators.snapshots import INSTANCE

_CHECK_KEY = ("instance_id", "check_name")
_RUN_DAY_KEY = ("instance_id", "day")


def _newest_first() -> list[Column]:
    return [F.desc_nulls_first("checked_at"), F.desc("log_id")]


def findings_history(diagnostic_log: DataFrame) -> DataFrame:
    """Return the full log with a `position` row number, newest first with null timestamps first."""
    return number_rows(diagnostic_log, _newest_first()).select(
        "position", *diagnostic_log.columns
    )


def severity_summary(diagnostic_log: DataFrame) -> DataFrame:
    """Count findings by instance and severity over all runs, ranking severities alphabetically."""
    counts_df = diagnostic_log.groupBy("instance_id", "severity").count()
    severity_window = Window.partitionBy("instance_id").orderBy(
        F.asc_nulls_last("severity")
    )
    return counts_df.select(
        "instance_id",
        "severity",
        F.row_number().over(severity_window).alias("position"),
        F.col("count").alias("finding_count"),
    )


def critical_findings(diagnostic_log: DataFrame) -> DataFrame:
    """Return all critical findings in the log."""
    return diagnostic_log.filter(F.col("severity") == CRITICAL)


def actionable_findings(diagnostic_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return each instance's latest WARN and CRITICAL findings, ranked by time, not severity."""
    actionable_df = diagnostic_log.filter(is_actionable(F.col("severity")))
    latest_df = top_k_per_group(actionable_df, limit, _newest_first(), INSTANCE)
    return latest_df.select("log_id", "instance_id", "rank", *FINDING_COLUMNS)


def _with_run_day(diagnostic_log: DataFrame) -> DataFrame:
    dated_df = diagnostic_log.filter(F.col("checked_at").isNotNull())
    return dated_df.withColumn("day", utc_date(F.col("checked_at")))


def _rank_run_days(dated_df: DataFrame) -> DataFrame:
    """Rank each instance's run days as `age` (0 is the latest) and add its last two run days.

    Each window partition has one row per calendar day, regardless of the number of findings.
    """
    recency_window = Window.partitionBy("instance_id").orderBy(F.desc("day"))
    full_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_days_df = dated_df.select(*_RUN_DAY_KEY).distinct()
    return run_days_df.select(
        *_RUN_DAY_KEY,
        (F.row_number().over(recency_window) - 1).alias("age"),
        F.nth_value("day", 2).over(full_window).alias("previous_day"),
        F.nth_value("day", 1).over(full_window).alias("latest_day"),
    )


def _aggregate_daily_findings(dated_df: DataFrame) -> DataFrame:
    """Compute the finding count and maximum severity level per instance, check and day."""
    return dated_df.groupBy(*_CHECK_KEY, "day").agg(
        F.count("*").alias("findings"),
        F.max(severity_level(F.col("severity"))).alias("level"),
    )


def findings_run_diff(diagnostic_log: DataFrame) -> DataFrame:
    """Compare each check's maximum severity between an instance's last two run days."""
    graded_df = _with_run_day(diagnostic_log).filter(F.col("severity").isNotNull())
    last_two_days_df = _rank_run_days(graded_df).filter(
        "age <= 1 AND previous_day IS NOT NULL"
    )
    daily_df = skew_aware_join(
        _aggregate_daily_findings(graded_df), last_two_days_df, _RUN_DAY_KEY
    )

    def max_severity_at(age: int) -> Column:
        return severity_name(F.max(F.when(F.col("age") == age, F.col("level"))))

    comparison_df = daily_df.groupBy(*_CHECK_KEY, "previous_day", "latest_day").agg(
        max_severity_at(1).alias("previous_severity"),
        max_severity_at(0).alias("latest_severity"),
    )
    previous, latest = (
        F.coalesce(name, F.lit(OK)) for name in ("previous_severity", "latest_severity")
    )
    change = (
        F.when(previous == latest, "same")
        .when(previous == OK, "new")
        .when(latest == OK, "resolved")
        .when(latest == CRITICAL, "worse")
        .otherwise("better")
    )
    return comparison_df.withColumn("change", change)


def finding_streaks(diagnostic_log: DataFrame) -> DataFrame:
    """Find streaks of consecutive run days with actionable findings, per instance and check."""
    dated_df = _with_run_day(diagnostic_log)
    actionable_df = _aggregate_daily_findings(
        dated_df.filter(is_actionable(F.col("severity")))
    )
    daily_df = skew_aware_join(
        actionable_df,
        _rank_run_days(dated_df).select(*_RUN_DAY_KEY, "age"),
        _RUN_DAY_KEY,
    )
    # Gaps and islands: within a streak, `age` falls as the row number rises, so the sum is constant.
    row_num = F.row_number().over(Window.partitionBy(*_CHECK_KEY).orderBy("day"))
    streaks = daily_df.withColumn("streak", F.col("age") + row_num).groupBy(
        *_CHECK_KEY, "streak"
    )
    return streaks.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").cast("int").alias("run_days"),
        F.sum("findings").alias("findings"),
        severity_name(F.max("level")).alias("worst_severity"),
        (F.min("age") == 0).alias("is_open"),
    ).drop("streak")
