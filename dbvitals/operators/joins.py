"""Joins where both sides scale with the input size."""

from pyspark.sql import DataFrame


def sort_merge_join(
    left: DataFrame, right: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join so that neither side is collected on the driver for broadcast.

    Spark chooses to broadcast based on compressed file size and ignores rows added by an explode.
    Repetitive data, such as a fleet's catalogs, is many times larger in memory. A sort-merge join
    can spill to disk, and adaptive query execution can still split its skewed partitions.
    """
    return left.join(right.hint("merge"), join_key, how)
