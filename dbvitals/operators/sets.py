"""Union, deduplicate and upsert DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def distinct_values(dfs: Iterable[DataFrame], column: str) -> DataFrame:
    """Return the distinct values of `column` across all DataFrames."""
    return union_all(df.select(column) for df in dfs).distinct()


def latest_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest `order` per key, using map-side partial aggregation."""
    values = F.struct(*(name for name in df.columns if name not in key))
    latest_df = df.groupBy(*key).agg(F.max_by(values, order).alias("_last"))
    return latest_df.select(*key, "_last.*").select(df.columns)


def apply_upserts(
    df: DataFrame, batches: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Upsert `batches` into `df` by `key`, with later batches taking precedence."""
    if not batches:
        return df
    upserts_df = union_all(
        batch.withColumn("_layer", F.lit(n)) for n, batch in enumerate(batches)
    )
    unchanged_df = df.join(upserts_df.select(*key), list(key), "left_anti").select(
        df.columns
    )
    return unchanged_df.unionByName(
        latest_per_key(upserts_df, key, "_layer").drop("_layer")
    )
