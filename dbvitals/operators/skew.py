"""Detect hot keys and mitigate data skew in joins and grouped transformations."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.sources.folders import require_shared_folder
from dbvitals.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys, and the minimum sampled count for a key to qualify.
SAMPLE_FRACTION = 0.02
MIN_SAMPLE_COUNT = 10
# Approximate in-memory size of a field, excluding string contents.
FIELD_BYTES = 16


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate for `rows` is within spark.sql.autoBroadcastJoinThreshold."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _target_partition_bytes(df: DataFrame) -> int:
    size = df.sparkSession.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return (
        df.sparkSession._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            size
        )
    )


def fits_one_partition(df: DataFrame) -> bool:
    """Check whether a DataFrame of narrow rows fits in one partition of the advisory size.

    Spark's size estimate ignores filter selectivity, so a large estimate falls back to a row count.
    """
    if is_broadcastable(df):
        return True
    return df.count() * df._jdf.schema().defaultSize() <= _target_partition_bytes(df)


def repartition_by_size(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition by `partition_cols` into enough partitions to meet the advisory partition size.

    By default, Spark sizes partitions by compressed bytes and never exceeds the shuffle partition
    count, so per-task memory grows with the input. The in-memory size is estimated from a sample,
    which affects only the partition count, not the result.
    """
    if is_broadcastable(df):
        return df.repartition(*partition_cols)
    string_cols = (name for name, dtype in df.dtypes if dtype == "string")
    lengths = (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols)
    row_bytes = sum(lengths, F.lit(FIELD_BYTES * len(df.columns)).cast("bigint"))
    sampled_bytes = (
        df.sample(SAMPLE_FRACTION, seed=0).agg(F.sum(row_bytes)).first()[0] or 0
    )
    num_partitions = ceil(sampled_bytes / SAMPLE_FRACTION / _target_partition_bytes(df))
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism),
        *partition_cols
    )


def hot_key_predicate(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a predicate for keys with more rows than an average partition, or None if none exist.

    There are always fewer hot keys than shuffle partitions, so the list of hashes stays small. The
    predicate only selects how a key's rows are processed and does not affect the result.
    """
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(name).try_cast(dtypes[name]) for name in key_cols))
    key_counts = (
        df.sample(SAMPLE_FRACTION, seed=0).groupBy(key_hash.alias("key_hash")).count()
    )
    threshold = key_counts.agg(F.sum("count") / shuffle_partitions(df)).scalar()
    hot_keys = key_counts.filter(
        (F.col("count") >= MIN_SAMPLE_COUNT) & (F.col("count") > threshold)
    ).collect()
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def transform_by_group_size(
    df: DataFrame,
    group_cols: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
    costly_key: bool = False,
) -> DataFrame:
    """Deduplicate each group and apply one of two equivalent transformations, based on its size.

    `ordinary` receives rows partitioned by group, reusing the deduplication shuffle, and may use
    window functions. `hot` receives any groups that are too large for a single task. Splitting
    evaluates the keys twice, so set `costly_key` to materialize the input first.
    """
    require_shared_folder(df.sparkSession)
    is_hot = hot_key_predicate(df, group_cols)
    if is_hot is None:
        return ordinary(repartition_by_size(df, group_cols).distinct())
    if costly_key:
        df = materialize(df)
    result = ordinary(repartition_by_size(df.filter(~is_hot), group_cols).distinct())
    return result.unionByName(hot(df.filter(is_hot).distinct()))


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame with a lookup table that has few rows per key.

    `how` is inner, left, left_semi or left_anti. Spark broadcasts a small lookup automatically.
    If only `df` is small, a semi join prefilters the lookup so it is scanned but not shuffled.
    When both sides may be large, hot keys are salted, and adaptive execution still broadcasts a
    side that turns out to be small. None of these strategies materializes data.
    """
    join_keys = list(join_keys)
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, join_keys, how)
    if is_broadcastable(df):
        return df.join(
            lookup_df.join(df.select(join_keys), join_keys, "left_semi"), join_keys, how
        )
    return _salted_join(df, lookup_df, join_keys, how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted by input partition ID, replicating their lookup rows per salt."""
    is_hot = hot_key_predicate(df, join_keys)
    if is_hot is None:
        return df.join(lookup_df, join_keys, how)
    num_salts = F.when(is_hot, shuffle_partitions(df)).otherwise(1)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
