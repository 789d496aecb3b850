"""Base classes for streaming jobs: checkpointing, state store config and idempotent batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dbvitals.sources.scratch import materialize, scratch_scope
from dbvitals.streaming.seen import SeenIds

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [
        name for name in _STATE_STORE_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _STATE_STORE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under <folder>/<name>.

    On restart, Spark replays the unfinished micro-batch with the same batch number. Each write is
    labelled with that number and skipped if already committed, giving exactly-once semantics.
    """

    name: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder}/{self.name}"

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's stateless or stateful transformations to the input stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        """Update the stored tables with one transformed micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def label(self, batch_no: int) -> str:
        """Return the write label used as the idempotency key when appending a batch."""
        return f"{self.name}-{batch_no}"

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job, triggered at interval `every` ('1 minute') or `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        with _state_store_defaults(self.spark):
            return writer.foreachBatch(self._take_batch).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _take_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        # State is only committed when a batch is fully evaluated, so always materialize it once.
        with scratch_scope(self.spark):
            self.store(materialize(batch_df, self.spark), batch_no)


class DeduplicatingStreamJob(StreamJob):
    """A streaming job that deduplicates on `id_column`, however late a duplicate arrives.

    Results are committed before the batch's IDs are marked as seen, so on replay either the IDs
    are still unseen or the results have already been written.
    """

    id_column: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = SeenIds(spark, f"{self.path}/seen", self.id_column)

    @abstractmethod
    def store_unseen(self, unseen_df: DataFrame, batch_no: int) -> None:
        """Update the stored tables with a micro-batch's previously unseen rows."""

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.store_unseen(self._seen.unseen(batch_df), batch_no)
        self._seen.add(batch_df, self.label(batch_no))
