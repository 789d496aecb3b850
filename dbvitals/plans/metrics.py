"""Extract runtime metrics from plan text: timings, rows removed by filters and sort spills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.numbers import total
from dbvitals.functions.text import extract_first_match
from dbvitals.plans.flags import has_failed, readable_plans

NUMBER = r"\d+(?:\.\d+)?"
ROWS_REMOVED = r"(?i)Rows Removed by Filter: (\d+)"
# Group 1 captures the size of an on-disk sort and is empty for an in-memory sort.
_SORT_LINE = r"(?i)Sort Method: [^\n]*?(?:Memory: \d+|Disk: (\d+))kB[^\n]*"


def _extract_timing_ms(label: str) -> Column:
    return extract_first_match(F.col("plan_text"), f"(?i){label}: ({NUMBER}) ms").cast(
        "double"
    )


def execution_ms() -> Column:
    """Extract the execution time in ms, or null if the plan has no timings or is truncated."""
    return _extract_timing_ms("Execution Time")


def rows_removed() -> Column:
    """Sum the per-loop "Rows Removed by Filter" counts in a plan, returning 0 if there are none."""
    zero = F.lit(0).cast("bigint")

    def add_count(acc: Column, count_str: Column) -> Column:
        return F.try_add(acc, F.coalesce(count_str.try_cast("bigint"), zero))

    counts = F.regexp_extract_all(
        F.coalesce("plan_text", F.lit("")), F.lit(ROWS_REMOVED)
    )
    return F.aggregate(counts, zero, add_count)


def plan_metrics(query_plans: DataFrame) -> DataFrame:
    """Return planning time, execution time and rows removed for each successful capture."""
    metrics = query_plans.filter(~has_failed()).select(
        "plan_id",
        "instance_id",
        "query_id",
        _extract_timing_ms("Planning Time").alias("planning_ms"),
        execution_ms().alias("execution_ms"),
        rows_removed().alias("rows_removed"),
    )
    return metrics.distinct()


def plan_sort_spills(query_plans: DataFrame) -> DataFrame:
    """Return each instance's sort spill counts and sizes, and the plan with the largest spill."""
    spill_sizes = F.regexp_extract_all("plan_text", F.lit(_SORT_LINE))
    sorts = readable_plans(query_plans).select(
        "instance_id", "plan_id", F.posexplode(spill_sizes).alias("sort_no", "size")
    )
    is_spill = F.col("size") != ""
    sorts_with_size = sorts.distinct().withColumn(
        "disk_kb", F.when(is_spill, F.col("size").try_cast("bigint"))
    )
    largest_spill_first = F.when(
        F.col("disk_kb").isNotNull(), F.struct(-F.col("disk_kb"), "plan_id")
    )
    return sorts_with_size.groupBy("instance_id").agg(
        F.count("*").alias("sorts"),
        F.count_if(is_spill).alias("disk_sorts"),
        F.count_distinct(F.when(is_spill, F.col("plan_id"))).alias("spilling_plans"),
        total("disk_kb"),
        F.max("disk_kb").alias("max_disk_kb"),
        F.min_by("plan_id", largest_spill_first).alias("worst_plan_id"),
    )
