"""Stratified sharding that preserves the corpus's source mix through proportional interleaving.

Rows are shuffled within each source by a seeded hash and ranked. Dividing the rank by the source's
size spreads every source evenly from 0 to 1. Any contiguous range in that order, including every
shard and every prefix of a shard, therefore contains the sources in their overall proportions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.llm.frames import rank_by_uniform_key, uniform


def interleave_shards(
    df: DataFrame,
    num_shards: int,
    *,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, both numbered consecutively from 0.

    Shard sizes differ by at most one row, and no source is ever shuffled into a single task. The
    result depends on the rows and the seed, not on input order or partitioning.

    A null source is treated as its own source. Rows with null or duplicate keys are all kept, each
    in its own slot. Existing `shard` or `slot` columns are replaced. If there are fewer rows than
    shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    wrapped_df = df.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        F.to_json(F.array(source)).alias("stratum"),
        uniform(F.lit(seed), key).alias("draw"),
    )
    shuffled_df = rank_by_uniform_key(
        wrapped_df, F.col("stratum"), F.col("draw"), [F.xxhash64(F.to_json("row"))]
    )
    # Use a random offset per source; otherwise all single-row sources would cluster at the midpoint.
    fraction = (F.col("rank") + uniform(F.lit(seed), "stratum")) / F.col("group_size")
    fractions_df = shuffled_df.select("row", "stratum", fraction.alias("fraction"))
    ranked_df = rank_by_uniform_key(
        fractions_df, F.lit(0), F.col("fraction"), ["stratum"]
    )
    sharded_df = ranked_df.withColumn(
        "shard", F.expr(f"rank * {num_shards} div group_size")
    )
    first_rank = F.expr(f"(shard * group_size + {num_shards - 1}) div {num_shards}")
    slot = F.col("rank") - first_rank
    return sharded_df.select("row.*", F.col("shard").cast("int"), slot.alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
