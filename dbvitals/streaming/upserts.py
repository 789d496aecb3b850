"""Streaming upsert sink, backed by a stored table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.operators.sets import latest_per_key
from dbvitals.sources.stored import StoredTable


class KeyedTable:
    """A merge-on-read table with one row per key, upserted by numbered micro-batches.

    An upsert appends only the changed rows, and a read takes the latest row per key. The table is
    compacted every `compact_every` batches to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 32,
    ):
        self._changes = StoredTable(spark, path, f"{schema}, batch_no bigint")
        self._key = list(key)
        self._compact_every = compact_every

    def _newest(self) -> DataFrame:
        changes = self._changes.read()
        needs_dedup = len(self._changes.labels()) > 1
        return (
            latest_per_key(changes, self._key, "batch_no") if needs_dedup else changes
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest().drop("batch_no")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert `updates`, which must have one row per key. Skip batches already applied."""
        self._changes.append(
            updates.withColumn("batch_no", F.lit(batch_id).cast("bigint")),
            f"batch-{batch_id}",
        )
        if len(self._changes.labels()) > self._compact_every:
            self._changes.replace(self._newest())
