"""Exact group medians and median absolute deviations, for groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbvitals.operators.skew import transform_by_group_size, skew_aware_join
from dbvitals.sources.scratch import materialize

_AddMedian = Callable[[DataFrame, Sequence[str], Column, str], DataFrame]


def with_median_and_mad(
    rows: DataFrame, by: Sequence[str], value: str, costly_key: bool = False
) -> DataFrame:
    """Add the `group_size`, `median` and `mad` (median absolute deviation) of each row's group.

    Rows are deduplicated, and `value` must be non-null and non-negative. The median of n values is
    the one at position ceil(n / 2). Ordinary groups are sorted after a single shuffle. Medians for
    hot keys are computed from value counts, so no single task receives a whole group.
    """

    def add_stats(df: DataFrame, add_median: _AddMedian) -> DataFrame:
        with_median_df = add_median(df, by, F.col(value), "median").drop("group_size")
        return add_median(
            with_median_df, by, F.abs(F.col(value) - F.col("median")), "mad"
        )

    return transform_by_group_size(
        rows,
        by,
        ordinary=lambda groups_df: add_stats(groups_df, _median_by_sorting),
        hot=lambda groups_df: add_stats(materialize(groups_df), _median_by_counting),
        costly_key=costly_key,
    )


def _median_position() -> Column:
    return F.expr("(group_size + 1) div 2")


def _median_by_sorting(
    rows: DataFrame, by: Sequence[str], value: Column, name: str
) -> DataFrame:
    ordered_window = Window.partitionBy(*by).orderBy("_value")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = rows.withColumn("_value", value).withColumns(
        {
            "_place": F.row_number().over(ordered_window),
            "group_size": F.count("*").over(full_window),
        }
    )
    median = F.max(F.when(F.col("_place") == _median_position(), F.col("_value"))).over(
        full_window
    )
    return ranked_df.withColumn(name, median).drop("_value", "_place")


def _median_by_counting(
    rows: DataFrame, by: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Find the histogram bucket that contains the median, then the exact value within it.

    Values are bucketed by floor(sqrt(value)), so the number of buckets and of distinct values per
    bucket depends on the value range rather than the row count.
    """
    group_window = Window.partitionBy(*by)
    bucketed_df = rows.select(
        *by, value.alias(name), F.floor(F.sqrt(value)).alias("_band")
    )
    contains_median = _median_position().between(
        F.col("_below") + 1, F.col("_below") + F.col("count")
    )

    def count_preceding(column: str) -> Column:
        return F.sum("count").over(group_window.orderBy(column)) - F.col("count")

    histogram_df = bucketed_df.groupBy(*by, "_band").count()
    histogram_df = histogram_df.withColumns(
        {
            "group_size": F.sum("count").over(group_window),
            "_below": count_preceding("_band"),
        }
    )
    median_bucket_df = materialize(histogram_df.filter(contains_median).drop("count"))

    values_df = skew_aware_join(bucketed_df, median_bucket_df, [*by, "_band"])
    values_df = values_df.groupBy(*by, "group_size", "_below", name).count()
    values_df = values_df.withColumn("_below", F.col("_below") + count_preceding(name))
    medians_df = materialize(
        values_df.filter(contains_median).select(*by, "group_size", name)
    )
    return skew_aware_join(rows, medians_df, by)
