"""Select the latest statistics snapshot and compute deltas between consecutive snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.operators.ordering import with_previous
from dbvitals.sources.scratch import materialize

INSTANCE = ("instance_id",)
# Maximum (bucket, timestamp) rows broadcast by `latest_snapshot_prefilter`, for any fleet size.
MAX_CUTOFFS = 16_384


def latest_snapshot_times(stats: DataFrame) -> DataFrame:
    """Return the latest `captured_at` for each instance."""
    return stats.groupBy("instance_id").agg(F.max("captured_at").alias("captured_at"))


def latest_snapshot_prefilter(stats: DataFrame) -> Column:
    """Build a predicate for `latest_snapshot` that drops most older snapshots before the shuffle.

    Instances are hashed into a fixed number of buckets. A bucket's cutoff is the minimum of its
    instances' latest timestamps, so earlier rows cannot belong to a latest snapshot. A lagging
    instance makes the filter less selective for its bucket but does not affect the result.
    """
    if "captured_at" not in stats.columns:
        return F.lit(True)

    def hash_to_bucket(instance_id: Column) -> Column:
        return F.pmod(F.xxhash64(instance_id), F.lit(MAX_CUTOFFS))

    cutoffs = (
        latest_snapshot_times(stats.filter("instance_id IS NOT NULL"))
        .groupBy(hash_to_bucket(F.col("instance_id")).alias("group"))
        .agg(F.min("captured_at").alias("cutoff"))
    )
    is_same_bucket = F.col("group") == hash_to_bucket(F.col("instance_id").outer())
    meets_cutoff = F.col("cutoff") <= F.col("captured_at").outer()
    return F.broadcast(cutoffs).filter(is_same_bucket & meets_cutoff).exists()


def latest_snapshot(
    stats: DataFrame, columns: Sequence[Column | str], where: Column | None = None
) -> DataFrame:
    """Return deduplicated `instance_id` and `columns` from each instance's latest snapshot.

    The latest timestamp is computed over all of an instance's rows, regardless of `where`.
    `columns` must include the ID of the object that a row describes. Filtering and projection run
    before deduplication to minimize shuffled data. Adaptive execution broadcasts the latest
    timestamps if they are small enough, and otherwise splits skewed partitions. Input without
    `captured_at`, such as `materialize_latest_snapshot` output, is treated as a single snapshot.
    """
    candidates = stats if where is None else stats.filter(where)
    if "captured_at" not in stats.columns:
        return candidates.select("instance_id", *columns)
    latest = candidates.join(
        latest_snapshot_times(stats), ["instance_id", "captured_at"], "left_semi"
    )
    return latest.select("instance_id", *columns).distinct()


def materialize_latest_snapshot(stats: DataFrame) -> DataFrame:
    """Materialize the latest snapshot so multiple analyses can reuse it in place of `stats`."""
    columns = [
        name for name in stats.columns if name not in ("instance_id", "captured_at")
    ]
    return materialize(latest_snapshot(stats, columns))


def counter_deltas(
    stats: DataFrame, by: Sequence[str], counter_cols: Sequence[str]
) -> DataFrame:
    """Compute the increase in each object's cumulative counters since its previous snapshot.

    Returns `by`, `captured_at`, `previous_at`, `was_reset` and the counter deltas. If any counter
    decreased, all are treated as reset and their current values are used as the deltas. An
    object's first snapshot produces no row.
    """
    history = stats.select(*by, "captured_at", *counter_cols)
    lagged = with_previous(history, by, ["captured_at"], ["captured_at", *counter_cols])
    reset_condition = " OR ".join(f"{name} < previous.{name}" for name in counter_cols)
    flagged = lagged.filter("previous IS NOT NULL").withColumn(
        "was_reset", F.expr(reset_condition)
    )
    return flagged.selectExpr(
        *by,
        "captured_at",
        "previous.captured_at AS previous_at",
        "was_reset",
        *(
            f"if(was_reset, {name}, {name} - previous.{name}) AS {name}"
            for name in counter_cols
        ),
    )
