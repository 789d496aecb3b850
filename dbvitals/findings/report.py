"""Diagnostic text report with seven sections per instance.

Each section is a DataFrame of paragraphs with columns `instance_id`, `section`, `place` (the sort
key within the section) and `text`. Every output line is prefixed with [<instance>/<section>], so
a single instance's report can be extracted from the fleet report with a text search.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbvitals.findings.history import actionable_findings, severity_summary
from dbvitals.functions.grading import CACHE_WARN_PCT
from dbvitals.functions.text import message
from dbvitals.functions.times import utc_text
from dbvitals.operators.sets import union_all
from dbvitals.plans.flags import has_failed, plan_remarks
from dbvitals.sources.reports import Report, format_paragraph
from dbvitals.sources.schemas import Tables
from dbvitals.sources.scratch import materialize
from dbvitals.telemetry.indexes import most_used_indexes

REPORT_KIND = "diagnostic"
SLOW_QUERIES, INDEX_HEALTH, CACHE, BLOAT, PLANS, SUMMARY, ACTIONABLE = range(1, 8)

# Static headings for each section. A paragraph whose `place` starts with n sorts after heading n.
HEADINGS = {
    SLOW_QUERIES: ("1. SLOW QUERY ANALYSIS",),
    INDEX_HEALTH: (
        "2. INDEX HEALTH",
        "Indexes that were never scanned:",
        "Tables read mostly by full scans:",
        "Most scanned indexes:",
    ),
    CACHE: ("3. CACHE HIT RATIO",),
    BLOAT: ("4. TABLE BLOAT",),
    PLANS: ("5. QUERY PLAN - BEFORE INDEX",),
    SUMMARY: ("6. DIAGNOSTIC SUMMARY",),
    ACTIONABLE: ("7. CRITICAL AND WARN FINDINGS",),
}
PLAN_QUERY_LENGTH = 200

_MARKED_LINE = r"(?s)^\[(-?\d+)/(\d+)\] (.*)"


def _to_section_rows(
    df: DataFrame, section: int, sort_keys: Sequence[Column | str | int], text: Column
) -> DataFrame:
    sort_cols = (F.lit(key) if isinstance(key, int) else key for key in sort_keys)
    return df.select(
        "instance_id",
        F.lit(section).alias("section"),
        F.array(*sort_cols).cast("array<bigint>").alias("place"),
        text.alias("text"),
    )


def _prefix_lines(text: Column, prefix: Column) -> Column:
    """Prepend `prefix` to each line of `text`."""
    return F.concat(prefix, F.replace(text, F.lit("\n"), F.concat(F.lit("\n"), prefix)))


def format_slow_query_paragraphs(
    results: DataFrame, inputs: Tables, instances: DataFrame
) -> DataFrame:
    """Format each slow statement's metrics, followed by a count or a note that none were found."""
    details = format_paragraph(
        "Statement {rank} [{severity}]: {query_preview}",
        "  {calls} calls, {avg_ms} ms on average, {total_ms} ms in all",
        "  {avg_rows} rows on average, cache hit {hit}%",
        hit=F.coalesce(F.col("cache_hit_pct").cast("string"), F.lit("0")),
    )
    counts_df = instances.join(
        results.groupBy("instance_id").count(), "instance_id", "left"
    )
    summary = F.when(
        F.col("count").isNull(), format_paragraph("No slow statements found.")
    ).otherwise(format_paragraph("Slow statements logged: {count}"))
    return _to_section_rows(results, SLOW_QUERIES, [0, "rank"], details).unionByName(
        _to_section_rows(counts_df, SLOW_QUERIES, [1], summary)
    )


def format_index_paragraphs(
    results: DataFrame, inputs: Tables, instances: DataFrame
) -> DataFrame:
    """Format the unused indexes, scan-heavy tables and most scanned indexes."""
    sort_keys = ["priority.kind", "priority.weight", "priority.id"]
    finding_text = format_paragraph(
        "  [{severity}] {finding} (schema {schemaname}, size {size})"
    )
    usage_text = format_paragraph(
        "  {indexname} on {tablename}: {idx_scan} scans, {size}"
    )
    return _to_section_rows(results, INDEX_HEALTH, sort_keys, finding_text).unionByName(
        _to_section_rows(
            most_used_indexes(inputs["index_stats"]),
            INDEX_HEALTH,
            [3, "rank"],
            usage_text,
        )
    )


def format_cache_paragraphs(
    results: DataFrame, inputs: Tables, instances: DataFrame
) -> DataFrame:
    """Format the table, index and overall hit ratios as they appear in the finding text."""
    ratios_text = format_paragraph(
        "Table  Cache Hit Ratio : {table}%",
        "Index  Cache Hit Ratio : {index}%",
        "Overall Cache Hit      : {overall_pct}% - Status: {severity}",
        "Target: >= {target}%",
        table=F.regexp_extract("finding", "Table hit: ([0-9.]+)", 1),
        index=F.regexp_extract("finding", "Index hit: ([0-9.]+)", 1),
        target=F.lit(CACHE_WARN_PCT),
    )
    return _to_section_rows(results, CACHE, [0, 0], ratios_text)


def format_bloat_paragraphs(
    results: DataFrame, inputs: Tables, instances: DataFrame
) -> DataFrame:
    """Format the tables with the most dead rows, including those without a finding."""
    table_text = format_paragraph(
        "Table: {table_name}  Live: {live_rows}  Dead: {dead_rows}  Bloat: {bloat_pct}%  "
        "Last Vacuum: {vacuumed}",
        vacuumed=F.coalesce(
            F.concat(utc_text(F.col("vacuumed_at")), F.lit("+00")), F.lit("Never")
        ),
    )
    return _to_section_rows(results, BLOAT, [0, "rank"], table_text)


def format_plan_paragraphs(
    results: DataFrame, inputs: Tables, instances: DataFrame
) -> DataFrame:
    """Format each captured query with its full plan and remarks, or the error if capture failed.

    Plans are read directly from the input and remarks are derived from the stored flags. They are
    brought together only by the report's single sort, which also drops duplicate captures.
    """
    non_empty_lines = F.array_join(
        F.array_remove(F.split("plan_text", r"\r?\n"), ""), "\n"
    )
    plan_text = F.when(
        ~has_failed(),
        F.nullif(F.replace(non_empty_lines, F.lit("\r"), F.lit(" ")), F.lit("")),
    )
    statement = F.substring("query_text", 1, PLAN_QUERY_LENGTH)
    header = format_paragraph(
        "Query: {statement}", "--- EXECUTION PLAN ---", statement=statement
    )
    plans_df = _to_section_rows(
        inputs["query_plans"],
        PLANS,
        [0, "plan_id"],
        F.concat_ws("\n", header, plan_text),
    )

    def format_remark(remark: Column) -> Column:
        return message(
            "[{level}] {text}", level=remark["level"], text=remark["message"]
        )

    remark_lines = F.transform(plan_remarks(), format_remark)
    interpretation = F.concat_ws("\n", F.lit("--- INTERPRETATION ---"), remark_lines)
    footer = F.when(F.isnull("has_seqscan"), format_paragraph("{finding}")).otherwise(
        interpretation
    )
    return plans_df.unionByName(
        _to_section_rows(results, PLANS, [0, "plan_id", 0], footer)
    )


def build_log_sections(diagnostic_log: DataFrame) -> dict[int, DataFrame]:
    """Build the summary and actionable findings sections, which cover all runs in the log."""
    count_text = format_paragraph("{severity} | {finding_count}")
    finding_text = format_paragraph(
        "{check_name} | {severity} | {finding} | {recommendation}"
    )
    summary_df = severity_summary(diagnostic_log)
    actionable_df = actionable_findings(diagnostic_log)
    return {
        SUMMARY: _to_section_rows(summary_df, SUMMARY, [0, "position"], count_text),
        ACTIONABLE: _to_section_rows(
            actionable_df, ACTIONABLE, [0, "rank"], finding_text
        ),
    }


def write_sections(
    sections: Mapping[int, DataFrame],
    instances: DataFrame,
    report: Report,
    origin: str = "",
) -> None:
    """Write a report containing all `sections`, with headings, for each of `instances`."""
    headings = (
        F.struct(
            F.lit(section).alias("section"),
            F.lit([index]).cast("array<bigint>").alias("place"),
            F.lit(heading).alias("text"),
        )
        for section in sections
        for index, heading in enumerate(HEADINGS[section])
    )
    headings_df = instances.select("instance_id", F.inline(F.array(*headings)))
    paragraphs_df = union_all([headings_df, *sections.values()])
    prefixed_text = _prefix_lines(F.col("text"), message("[{instance_id}/{section}] "))
    report.write(
        paragraphs_df.withColumn("text", prefixed_text),
        ["instance_id", "section", "place"],
        origin,
    )


def report_lines(report: Report) -> DataFrame:
    """Read a stored report as `instance_id`, `section`, `ordinal` (0-based per section) and `line`.

    The files are already sorted, so lines are not re-sorted. A line's ordinal is its `serial` in
    its file block, offset by the section's start in that block and its line count in earlier blocks.
    """
    lines_df = report.read().select(
        F.regexp_extract("line", _MARKED_LINE, 1).cast("bigint").alias("instance_id"),
        F.regexp_extract("line", _MARKED_LINE, 2).cast("int").alias("section"),
        F.regexp_extract("line", _MARKED_LINE, 3).alias("line"),
        "block",
        "serial",
    )
    block_keys = ["instance_id", "section", "block"]
    block_stats_df = lines_df.groupBy(block_keys).agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    running_total = F.sum("size").over(
        Window.partitionBy("instance_id", "section").orderBy("block")
    )
    offsets_df = materialize(
        block_stats_df.select(
            *block_keys, (running_total - F.col("last") - 1).alias("shift")
        )
    )
    return lines_df.join(offsets_df, block_keys).selectExpr(
        "instance_id", "section", "int(serial + shift) AS ordinal", "line"
    )
