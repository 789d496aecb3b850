"""Fixed-size sketches that avoid shuffling every distinct value."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# 2^14 registers give distinct counts a standard error of 0.8 percent.
_DISTINCT_REGISTER_BITS = 14
# Merge per-task sketches in this many groups first, so that no single task merges them all.
_MERGE_GROUPS = 256


def group_for_sketch_merge(df: DataFrame) -> GroupedData:
    """Group by input partition so that sketches are built locally and merged in two stages."""
    return df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch."""
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, _DISTINCT_REGISTER_BITS)


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the non-null values that occur in at least `min_share` of rows, for each of `columns`.

    Returns `column_name`, `value` as a string, `est_count` and the exact `row_count`. The
    frequent-items sketch is sized for an error below a quarter of `min_share`, so there are no
    false negatives, and no value with less than half that share is reported.
    """
    max_items_tracked = F.lit(math.ceil(16 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    values_df = df.select(*(F.col(name).cast("string") for name in columns))
    values_df = values_df.unpivot([], list(columns), "column_name", "value")
    values_df = values_df.withColumn(
        "merge_group", F.spark_partition_id() % _MERGE_GROUPS
    )
    sketches_df = values_df.groupBy("column_name", "merge_group").agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("value"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("row_count"),
    )
    merged_df = sketches_df.groupBy("column_name").agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("row_count").alias("row_count"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    estimates_df = merged_df.select(
        "column_name", F.inline(top_items).alias("value", "est_count"), "row_count"
    )
    is_frequent = F.col("est_count") >= F.col("row_count") * (0.75 * min_share)
    return estimates_df.filter(F.col("value").isNotNull() & is_frequent)
