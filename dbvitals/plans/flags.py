"""Flag the node types in a plan and derive remarks and findings from those flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.grading import CRITICAL, OK, WARN, finding_columns
from dbvitals.functions.text import contains_any, message

INFO = "INFO"

# Substrings that set each flag. They match anywhere in the plan text, even inside an identifier.
FLAG_PHRASES = {
    "has_seqscan": ("Seq Scan",),
    "has_index": ("Index Scan", "Index Only Scan"),
    "has_bitmap": ("Bitmap Heap Scan", "Bitmap Index Scan"),
    "has_join": ("Hash Join", "Nested Loop", "Merge Join"),
    "has_sort": ("Sort",),
}

# Remark rules in output order, as (condition, topic, level, message).
_NO_SCAN = "NOT (has_seqscan OR has_index OR has_bitmap)"
REMARKS = (
    ("has_seqscan", "seq", WARN, "Sequential Scan detected on at least one node."),
    ("has_index", "index", OK, "Index access path detected."),
    ("has_bitmap", "bitmap", INFO, "Bitmap access path detected."),
    ("has_join", "join", INFO, "Join strategy detected (Hash/Nested/Merge)."),
    (
        "has_sort",
        "sort",
        INFO,
        "Sort node detected; validate work_mem for large sorts.",
    ),
    (_NO_SCAN, "no_scan", INFO, "No scan node matched, inspect full plan text."),
)

# Message templates for plan findings, and the maximum lengths of query and error excerpts.
FULL_SCAN_CHECK = "query_plan_analysis"
FULL_SCAN_FINDING = "Sequential scan found in query: {quote}"
FULL_SCAN_ADVICE = "Add/selectively tune indexes for filter and join columns."
FAILURE_CHECK = "query_plan_analysis_error"
FAILURE_FINDING = "Failed to analyze query plan: {quote}"
FAILURE_ADVICE = "Validate SQL syntax and permissions, then retry."
QUERY_QUOTE_LENGTH, ERROR_QUOTE_LENGTH = 100, 300


def has_failed() -> Column:
    """Return a predicate for failed captures, whose plan text is unreliable."""
    return F.col("error_text").isNotNull()


def readable_plans(query_plans: DataFrame) -> DataFrame:
    """Return successful captures with non-null plan text."""
    return query_plans.filter(~has_failed() & F.col("plan_text").isNotNull())


def with_plan_flags(query_plans: DataFrame) -> DataFrame:
    """Add the five node-type flags, ignoring ASCII case. Flags are null for failed captures.

    Unicode lowercasing is safe here: the only non-ASCII characters that lowercase to ASCII letters
    are the Kelvin sign and the dotted capital I, and neither can complete one of the phrases.
    """
    lowercase_text = F.when(~has_failed(), F.lower(F.coalesce("plan_text", F.lit(""))))
    flags = {
        name: contains_any(F.col("folded"), map(str.lower, phrases))
        for name, phrases in FLAG_PHRASES.items()
    }
    return (
        query_plans.withColumn("folded", lowercase_text)
        .withColumns(flags)
        .drop("folded")
    )


def access_path() -> Column:
    """Return a flagged plan's most expensive access path: seq, bitmap, index or other."""
    return (
        F.when(F.col("has_seqscan"), "seq")
        .when(F.col("has_bitmap"), "bitmap")
        .when(F.col("has_index"), "index")
        .otherwise("other")
    )


def plan_findings(flagged_plans: DataFrame) -> DataFrame:
    """Add finding columns, populated for failed captures and full scans and null otherwise."""
    is_failed = has_failed()
    error_message = message(
        FAILURE_FINDING, quote=F.substring("error_text", 1, ERROR_QUOTE_LENGTH)
    )
    scan_message = message(
        FULL_SCAN_FINDING, quote=F.substring("query_text", 1, QUERY_QUOTE_LENGTH)
    )
    return flagged_plans.withColumns(
        finding_columns(
            F.when(is_failed, FAILURE_CHECK).otherwise(FULL_SCAN_CHECK),
            F.when(is_failed, CRITICAL).otherwise(WARN),
            F.when(is_failed, error_message).otherwise(scan_message),
            F.when(is_failed, FAILURE_ADVICE).otherwise(FULL_SCAN_ADVICE),
            only_if=is_failed | F.col("has_seqscan"),
        )
    )


def plan_remarks() -> Column:
    """Return an array of the (topic, level, message) structs that apply to a flagged plan."""

    def build_remark(condition: str, topic: str, level: str, text: str) -> Column:
        fields = {"topic": topic, "level": level, "message": text}
        return F.when(
            F.expr(condition), F.struct(*(F.lit(v).alias(k) for k, v in fields.items()))
        )

    return F.array_compact(F.array(*(build_remark(*rule) for rule in REMARKS)))


def plan_interpretation(query_plans: DataFrame) -> DataFrame:
    """Return one row per remark for each successfully captured plan."""
    flags = with_plan_flags(query_plans.filter(~has_failed())).select(
        "plan_id", *FLAG_PHRASES
    )
    remarks = flags.distinct().select(
        "plan_id", F.posexplode(plan_remarks()).alias("index", "remark")
    )
    return remarks.selectExpr(
        "plan_id",
        "remark.topic",
        "index + 1 AS position",
        "remark.level",
        "remark.message",
    )
