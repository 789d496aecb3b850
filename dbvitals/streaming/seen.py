"""Track the ids a stream has processed, as bitmaps in a stored table.

Consecutive ids cost a few bits each, whereas a streaming `dropDuplicates` keeps one state key per
id, with a partition count fixed at the first start. Duplicates are caught however late they arrive.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.sources.stored import StoredTable

# Maximum number of bitmap ranges read per batch. Parquet statistics let the scan skip the rest.
_MAX_READ_RANGES = 64


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("block").agg(F.bit_or("bits").alias("bits"))


class SeenIds:
    """A persistent set of `column` values. Each `block` of 64 ids has one bitmask in `bits`."""

    def __init__(
        self, spark: SparkSession, path: str, column: str, compact_every: int = 32
    ):
        self._bitmaps = StoredTable(spark, path, "block bigint, bits bigint")
        self._block = F.shiftright(column, 6)
        self._bit = F.expr(f"shiftleft(1L, int({column} & 63))")
        self._compact_every = compact_every

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return one row per id not yet in the set. Rows with the same id must be identical."""
        if not self._bitmaps.labels():
            return df.distinct()
        with_block = df.withColumn("block", self._block)
        seen_bitmaps = _merge_bitmaps(
            self._bitmaps.read().filter(_block_range_filter(with_block))
        )
        joined = (
            with_block.repartition("block")
            .distinct()
            .join(seen_bitmaps, "block", "left")
        )
        is_new = F.coalesce("bits", F.lit(0)).bitwiseAND(self._bit) == 0
        return joined.filter(is_new).select(df.columns)

    def add(self, df: DataFrame, label: str) -> None:
        """Add the ids in `df` to the set. Idempotent for a given `label`."""
        bitmaps = _merge_bitmaps(
            df.select(self._block.alias("block"), self._bit.alias("bits"))
        )
        self._bitmaps.append(bitmaps.sortWithinPartitions("block"), label)
        if len(self._bitmaps.labels()) > self._compact_every:
            self._bitmaps.replace(_merge_bitmaps(self._bitmaps.read()).orderBy("block"))


def _block_range_filter(df: DataFrame) -> Column:
    """Build a multi-range predicate on `df`'s blocks, so one old id does not widen the scan."""
    min_block, max_block = df.agg(F.min("block"), F.max("block")).first()
    if min_block is None:
        return F.lit(False)
    bucket = F.expr(
        f"(block - ({min_block})) div {(max_block - min_block) // _MAX_READ_RANGES + 1}"
    )
    ranges = df.groupBy(bucket).agg(F.min("block"), F.max("block")).collect()
    return reduce(or_, (F.col("block").between(low, high) for _, low, high in ranges))
