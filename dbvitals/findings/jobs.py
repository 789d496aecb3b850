"""Diagnostic jobs. Each reads its tables from `data_dir` and returns a DataFrame.

Jobs that log findings write the log and their reports to `out_dir`. A new log is initialized from
the input log. Runs are identified by `as_of` and are idempotent: a rerun logs no duplicates, and a
rerun with different input data is rejected.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.findings import checks, history, report
from dbvitals.findings.log import FindingsLog, findings_of
from dbvitals.findings.suite import DiagnosticRun, RunStopped
from dbvitals.functions.grading import FINDING_COLUMNS
from dbvitals.functions.times import DEFAULT_AS_OF, format_run_timestamp
from dbvitals.operators.ordering import number_rows
from dbvitals.operators.sets import union_all
from dbvitals.operators.snapshots import INSTANCE
from dbvitals.plans.flags import has_failed
from dbvitals.session import run_concurrently
from dbvitals.sources.folders import output_folder
from dbvitals.sources.readers import fingerprint, read_table, read_tables
from dbvitals.sources.reports import Report
from dbvitals.sources.scratch import materialize, scratch_scope
from dbvitals.telemetry.statements import MIN_AVG_MS, MIN_CALLS


def _create_run(
    spark: SparkSession,
    data_dir: str,
    planned: Sequence[checks.Check],
    out_dir: str | None,
    as_of: datetime,
) -> DiagnosticRun:
    inputs = read_tables(spark, data_dir, *checks.sources_of(planned), "diagnostic_log")
    return DiagnosticRun(spark, inputs, output_folder(spark, out_dir), as_of)


def analyse_slow_queries(
    spark: SparkSession,
    data_dir: str,
    *,
    min_calls: int = MIN_CALLS,
    min_avg_ms: float = MIN_AVG_MS,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Grade and log each instance's slowest statements, and report their count."""
    check = checks.slow_query_check(min_calls, min_avg_ms)
    return _create_run(spark, data_dir, [check], out_dir, as_of).run_alone(check)


def check_index_health(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Log unused indexes and scan-heavy tables, and report the most scanned indexes."""
    check = checks.INDEX_CHECK
    findings_df = _create_run(spark, data_dir, [check], out_dir, as_of).run_alone(check)
    ranked_df = number_rows(findings_df, check.order, INSTANCE)
    return ranked_df.select("instance_id", "object_id", "position", *FINDING_COLUMNS)


def check_cache_hit_ratio(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Grade and log each instance's buffer cache hit ratio."""
    check = checks.CACHE_CHECK
    return _create_run(spark, data_dir, [check], out_dir, as_of).run_alone(check)


def detect_table_bloat(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """List each instance's top ten tables by dead row count, and log those that need a vacuum."""
    check = checks.BLOAT_CHECK
    return _create_run(spark, data_dir, [check], out_dir, as_of).run_alone(check)


def analyse_query_plans(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Flag scans, joins and sorts in each plan, and log sequential scans and failed captures."""
    check = checks.PLAN_CHECK
    return _create_run(spark, data_dir, [check], out_dir, as_of).run_alone(check)


def single_check_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the cache, bloat and plan checks separately, and return their report lines."""
    folder = output_folder(spark, out_dir)
    reports = []
    for check in (checks.CACHE_CHECK, checks.BLOAT_CHECK, checks.PLAN_CHECK):
        run = _create_run(spark, data_dir, [check], folder, as_of)
        run.run_alone(check)
        reports.append(run.report_of(check))
    return union_all(run_concurrently(spark, report.report_lines, reports))


def full_diagnostic_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Run all five checks, log their findings, write the report and return the new log rows."""
    run = _create_run(spark, data_dir, checks.SUITE, out_dir, as_of)
    run.run_suite()
    return run.logged_findings()


def diagnostic_report_text(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Complete any remaining steps of a run and return its report lines."""
    run = _create_run(spark, data_dir, checks.SUITE, out_dir, as_of)
    return report.report_lines(run.run_suite())


def resume_diagnostic_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: stop the suite during the plan check, then resume from storage.

    Returns log row counts by instance and severity before the run, at the stop and after resuming.
    """
    initial_run = _create_run(spark, data_dir, checks.SUITE, out_dir, as_of)
    log_snapshots = {"rows_before": initial_run.log.read()}
    with suppress(RunStopped):
        initial_run.run_suite(stop_requested=lambda check: check is checks.PLAN_CHECK)
    log_snapshots["rows_at_stop"] = initial_run.log.read()

    resumed_run = DiagnosticRun(spark, initial_run.inputs, initial_run.folder, as_of)
    resumed_run.run_suite()
    log_snapshots["rows_after"] = resumed_run.log.read()

    snapshots_df = union_all(
        df.withColumn("moment", F.lit(phase)) for phase, df in log_snapshots.items()
    )
    count_exprs = (
        F.count_if(F.col("moment") == phase).alias(phase) for phase in log_snapshots
    )
    return snapshots_df.groupBy("instance_id", "severity").agg(*count_exprs)


def run_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the suite: return the findings of a full run without logging them."""
    return checks.run_diagnostics(
        read_tables(spark, data_dir, *checks.sources_of(checks.SUITE))
    )


def fleet_health_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all instances by the suite's findings, least healthy first."""
    inputs = read_tables(spark, data_dir, *checks.sources_of(checks.SUITE))
    return checks.fleet_health_ranking(inputs)


def append_findings(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    hourly_runs: int = 2,
    out_dir: str | None = None,
) -> DataFrame:
    """Log failed plan captures once per hourly run starting at `as_of`, and return the full log."""
    tables = read_tables(spark, data_dir, "diagnostic_log", "query_plans")
    log = FindingsLog(spark, output_folder(spark, out_dir), tables["diagnostic_log"])
    with scratch_scope(spark):
        failures_df = checks.PLAN_CHECK.analyse(
            tables["query_plans"].filter(has_failed())
        )
        findings_df = materialize(findings_of(failures_df, "plan_id"))
        for hour in range(hourly_runs):
            checked_at = as_of + timedelta(hours=hour)
            label = f"{format_run_timestamp(checked_at)}-failed-plans-{fingerprint(tables['query_plans'])}"
            log.append(findings_df, ["plan_id"], checked_at, label)
    return log.read()


def write_findings_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each instance's severity summary and latest actionable findings as a text report."""
    log_df = read_table(spark, data_dir, "diagnostic_log")
    output_report = Report(
        spark, output_folder(spark, out_dir), report.REPORT_KIND, as_of
    )
    report.write_sections(
        report.build_log_sections(log_df),
        log_df.select(*INSTANCE).distinct(),
        output_report,
    )
    return report.report_lines(output_report)


def findings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full findings log with row numbers, newest first."""
    return history.findings_history(read_table(spark, data_dir, "diagnostic_log"))


def severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each instance's logged findings by severity over all runs."""
    return history.severity_summary(read_table(spark, data_dir, "diagnostic_log"))


def critical_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all critical findings in the log."""
    return history.critical_findings(read_table(spark, data_dir, "diagnostic_log"))


def actionable_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's 20 latest WARN and CRITICAL findings."""
    return history.actionable_findings(read_table(spark, data_dir, "diagnostic_log"))


def findings_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which checks are new, resolved, worse or better since each instance's prior run day."""
    return history.findings_run_diff(read_table(spark, data_dir, "diagnostic_log"))


def finding_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive run days with actionable findings, per instance and check."""
    return history.finding_streaks(read_table(spark, data_dir, "diagnostic_log"))
