"""Ranks, running totals, lagged values and consecutive runs over ordered rows.

A window function sends a whole group to one task, which is fine for ordinary groups. For hot keys
and global orderings, these operators range-partition the rows evenly, compute within each
partition, then carry one value across each partition boundary. Group keys must not be null.
"""

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dbvitals.operators.sets import union_all
from dbvitals.operators.skew import transform_by_group_size, hot_key_predicate
from dbvitals.sources.folders import require_shared_folder
from dbvitals.sources.scratch import materialize

Order = Sequence[Column | str]

_PARTITION_ID = "_slice"
_PARTITION_ROW_NUMBER = "_place"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def _range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort `df`, adding the partition ID and a 1-based row number within it.

    The result is materialized because range boundaries can change between evaluations.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    return materialize(
        sorted_df.withColumns(
            {_PARTITION_ID: F.spark_partition_id(), _PARTITION_ROW_NUMBER: row_number}
        )
    )


def _partition_offsets(
    partitioned_df: DataFrame, amount: Column
) -> tuple[Column, int | Decimal]:
    """Return the sum of `amount` over each row's preceding partitions, and the grand total.

    Collects one sum per partition to the driver.
    """
    totals_df = partitioned_df.groupBy(_PARTITION_ID).agg(F.sum(amount).alias("total"))
    totals = dict(totals_df.collect())
    ordered_totals = (
        totals.get(partition_id) or 0
        for partition_id in range(max(totals, default=0) + 1)
    )
    *offsets, total = accumulate(ordered_totals, initial=0)
    # One string, constant-folded into an array, is much faster to build than thousands of literals.
    offsets_array = F.split(F.lit(",".join(map(str, offsets))), ",")
    return (
        F.get(
            offsets_array.cast(ArrayType(totals_df.schema["total"].dataType)),
            _PARTITION_ID,
        ),
        total,
    )


def number_and_count(df: DataFrame, order: Order, name: str) -> tuple[DataFrame, int]:
    """Add a global 1-based row number in `order`, returning the DataFrame and its row count."""
    partitioned_df = _range_partition_and_sort(df, order)
    row_offset, count = _partition_offsets(partitioned_df, F.lit(1))
    return (
        partitioned_df.select(
            *df.columns, (row_offset + F.col(_PARTITION_ROW_NUMBER)).alias(name)
        ),
        count,
    )


def number_rows(
    df: DataFrame, order: Order, by: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add consecutive 1-based row numbers in `order`, restarting for each `by` group."""
    if by:
        return union_all(number_groups(df, order, by, name))
    return number_and_count(df, order, name)[0]


def number_groups(
    df: DataFrame,
    order: Order,
    by: Sequence[str],
    name: str = "position",
    sized_like: DataFrame | None = None,
) -> list[DataFrame]:
    """Number rows per group, returning ordinary groups and any hot groups as separate DataFrames.

    The first DataFrame stays partitioned by the group key, so joining on it avoids another shuffle.
    Pass `sized_like` to detect hot keys on a cheaper DataFrame whose groups are just as large.
    """
    require_shared_folder(df.sparkSession)
    is_hot = hot_key_predicate(df if sized_like is None else sized_like, by)
    row_number = (
        F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("bigint")
    )
    if is_hot is None:
        return [df.withColumn(name, row_number)]

    # A segment is one group's rows in one partition. Its last row gets the group's running count.
    # There are fewer hot keys than partitions, so at most twice as many segments as partitions.
    partitioned_df = _range_partition_and_sort(df.filter(is_hot), [*by, *order])
    segments_df = partitioned_df.groupBy(*by, _PARTITION_ID).agg(
        F.count("*").alias("_size"), F.max(_PARTITION_ROW_NUMBER).alias("_last")
    )
    running_count = F.sum("_size").over(Window.partitionBy(*by).orderBy(_PARTITION_ID))
    offsets_df = segments_df.select(
        *by, _PARTITION_ID, (running_count - F.col("_last")).alias("_shift")
    )
    joined_df = partitioned_df.join(F.broadcast(offsets_df), [*by, _PARTITION_ID])
    hot_df = joined_df.select(
        *df.columns, (F.col(_PARTITION_ROW_NUMBER) + F.col("_shift")).alias(name)
    )
    return [df.filter(~is_hot).withColumn(name, row_number), hot_df]


def rank_with_running_total(df: DataFrame, order: Order, amount: str) -> DataFrame:
    """Add each row's `rank` in `order`, the `running_total` of `amount`, and its `grand_total`."""
    partitioned_df = _range_partition_and_sort(df, order)
    row_offset, _ = _partition_offsets(partitioned_df, F.lit(1))
    amount_offset, _ = _partition_offsets(partitioned_df, F.col(amount))
    running_window = Window.partitionBy(_PARTITION_ID).orderBy(_PARTITION_ROW_NUMBER)
    local_running_total = F.coalesce(F.sum(amount).over(running_window), F.lit(0))
    return partitioned_df.select(
        *df.columns,
        (row_offset + F.col(_PARTITION_ROW_NUMBER)).alias("rank"),
        (amount_offset + local_running_total).alias("running_total"),
        partitioned_df.agg(F.sum(amount)).scalar().alias("grand_total"),
    )


def top_k_per_group(
    df: DataFrame, k: int, order: Order, by: Sequence[str]
) -> DataFrame:
    """Return the first `k` rows of each group with their 1-based `rank`.

    Spark limits each group to `k` rows per task before the shuffle, so no task receives a whole
    group. This only applies up to a configured threshold; larger `k` falls back to `number_rows`.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )
    ranked_df = number_rows(df, order, by, "rank").filter(F.col("rank") <= k)
    return ranked_df.withColumn("rank", F.col("rank").cast("int"))


def with_previous(
    df: DataFrame, by: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the group's preceding row (null for the first).

    Rows are deduplicated.
    """
    values = F.struct(*columns)

    def lag_ordinary_groups(groups_df: DataFrame) -> DataFrame:
        previous = F.lag(values).over(Window.partitionBy(*by).orderBy(*order))
        return groups_df.withColumn("previous", previous)

    def lag_hot_groups(groups_df: DataFrame) -> DataFrame:
        partitioned_df = _range_partition_and_sort(groups_df, [*by, *order])
        last_values_df = partitioned_df.groupBy(*by, _PARTITION_ID).agg(
            F.max_by(values, _PARTITION_ROW_NUMBER).alias("_end")
        )
        boundary_lag = F.lag("_end").over(
            Window.partitionBy(*by).orderBy(_PARTITION_ID)
        )
        # At most one row per partition: only its first group can start in an earlier partition.
        carryover_df = last_values_df.withColumn("_end", boundary_lag).filter(
            F.col("_end").isNotNull()
        )
        local_lag = F.lag(values).over(
            Window.partitionBy(*by, _PARTITION_ID).orderBy(_PARTITION_ROW_NUMBER)
        )
        return partitioned_df.join(
            F.broadcast(carryover_df), [*by, _PARTITION_ID], "left"
        ).select(*df.columns, F.coalesce(local_lag, "_end").alias("previous"))

    return transform_by_group_size(
        df, by, ordinary=lag_ordinary_groups, hot=lag_hot_groups
    )


def collapse_runs(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Collapse each group's consecutive rows with the same `value` into one (gaps and islands).

    Rows are deduplicated, and each run keeps its minimum `order`. Runs that span partitions are
    merged from partial results, so `aggregates` must accept their own output as input, such as a
    sum or max aliased to its input column name.
    """

    def collapse(
        input_df: DataFrame, group_key: Sequence[str], across_partitions: bool = False
    ) -> DataFrame:
        window = Window.partitionBy(*group_key).orderBy(order)
        is_same_run = F.lag(value).over(window) == F.col(value)
        if across_partitions:
            # A partition's first and last runs appear adjacent here but must not be merged.
            is_same_run &= F.lag(_PARTITION_ID).over(window) != F.col(_PARTITION_ID)
        flagged_df = input_df.withColumn("_starts", F.when(is_same_run, 0).otherwise(1))
        runs_df = flagged_df.withColumn("_run", F.sum("_starts").over(window))
        return runs_df.groupBy(*group_key, "_run", value).agg(
            F.min(order).alias(order), *aggregates
        )

    def collapse_ordinary_groups(groups_df: DataFrame) -> DataFrame:
        return collapse(groups_df, by).drop("_run")

    def collapse_hot_groups(groups_df: DataFrame) -> DataFrame:
        local_runs_df = collapse(
            _range_partition_and_sort(groups_df, [*by, order]), [*by, _PARTITION_ID]
        )
        last_run = F.max("_run").over(Window.partitionBy(*by, _PARTITION_ID))
        local_runs_df = materialize(
            local_runs_df.withColumn("_at_edge", F.col("_run").isin(F.lit(1), last_run))
        )
        merged_df = collapse(
            local_runs_df.filter("_at_edge"), by, across_partitions=True
        ).drop("_run")
        return merged_df.unionByName(
            local_runs_df.filter("NOT _at_edge").select(*merged_df.columns)
        )

    return transform_by_group_size(
        df, by, ordinary=collapse_ordinary_groups, hot=collapse_hot_groups
    )
