"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dbvitals.operators.skew import shuffle_partitions
from dbvitals.session import configured
from dbvitals.sources.scratch import materialize_and_cleanup, materialize

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

BATCH_BYTES = 1 << 20
ARROW_BATCH_BYTES = 4_000_000
MAX_BROADCAST_ROWS = 1_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_texts(
    docs: DataFrame, *extra_cols: Column, key: str = "doc_id"
) -> DataFrame:
    """Select the ID, `text` and `extra_cols`, dropping null IDs and replacing null text with ''."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint"), text, *extra_cols
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns | list[tuple]],
    schema: str,
    sized_by: Sequence[str] = ("text",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func`, which returns a column mapping or a list of rows, to each Arrow batch.

    Each batch is limited to `batch_bytes` of the `sized_by` columns plus one row, which bounds
    task memory regardless of partition size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch_by_bytes(batch, sized_by, batch_bytes):
                result = func(chunk)
                if isinstance(result, list):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(result, pa.struct(arrow_schema))
                    )
                else:
                    yield pa.RecordBatch.from_pydict(dict(result), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def batched_column(
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text: Column,
    **extra_cols: Column,
) -> Column:
    """Build a struct column by applying `func` to batches of `text` and `extra_cols`.

    Null text is passed to `func` as an empty string.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)
    names = ["text", *extra_cols]

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = _split_batch_by_bytes(
            pa.record_batch(list(columns), names), ["text"], BATCH_BYTES
        )
        results = [
            pa.RecordBatch.from_pydict(dict(func(chunk)), arrow_schema)
            for chunk in chunks
        ]
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    return F.arrow_udf(process_batch, return_type)(
        F.coalesce(text.cast("string"), F.lit("")), *extra_cols.values()
    )


def _split_batch_by_bytes(
    batch: pa.RecordBatch, columns: Sequence[str], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    row_bytes = np.ones(len(batch), np.int64)
    for name in columns:
        row_bytes += pc.binary_length(batch[name]).fill_null(0).to_numpy()
    total_bytes = max(int(row_bytes.sum()), 1)
    chunk_ids = (
        (np.cumsum(row_bytes) - row_bytes) * -(-total_bytes // max_bytes) // total_bytes
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def low_footprint_conf(
    spark: SparkSession, transfer_bytes: int = ARROW_BATCH_BYTES
) -> AbstractContextManager:
    """Return a context manager that limits the disk and memory usage of materialized steps.

    Spark deletes a step's shuffle files as soon as its output is materialized. Arrow batches are
    capped at `transfer_bytes` because both the JVM and Python hold them outside the executor heap.
    """
    return configured(
        spark,
        {_SHUFFLE_CLEANUP_CONF: "true", _ARROW_BATCH_BYTES_CONF: str(transfer_bytes)},
    )


def run_with_cleanup(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    transfer_bytes: int = ARROW_BATCH_BYTES,
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate data."""
    with low_footprint_conf(spark, transfer_bytes):
        return materialize_and_cleanup(spark, compute)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_BROADCAST_ROWS` rows.

    Broadcasting avoids shuffling the other side of a join. The check triggers a count and ignores
    row width, so `df` should be materialized and have only a few numeric columns.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is null or appears in `ids`, which should be materialized."""
    remaining = docs.join(
        broadcast_if_small(ids.select("doc_id")), "doc_id", "left_anti"
    )
    return remaining.where(F.col("doc_id").isNotNull()).to(docs.schema)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null `doc_id`, chosen by content hash.

    Duplicates are detected from the IDs alone and only their rows are ranked, so no text is
    shuffled when all IDs are unique.
    """
    counts = docs.groupBy("doc_id").count()
    duplicate_ids = materialize(counts.where("count > 1").select("doc_id").dropna())
    if duplicate_ids.isEmpty():
        return docs.where(F.col("doc_id").isNotNull())
    row_structs = docs.select("doc_id", F.struct("*").alias("row"))
    duplicates = row_structs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
    )
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64(F.to_json("row")))
    )
    deduplicated = (
        duplicates.withColumn("place", row_num).where("place = 1").select("row.*")
    )
    return exclude_ids(docs, duplicate_ids).union(deduplicated)


def uniform(*cols: Column | str) -> Column:
    """Hash `cols` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def rank_by_uniform_key(
    df: DataFrame,
    group_key: Column,
    sort_key: Column,
    tiebreakers: Sequence[Column | str],
) -> DataFrame:
    """Add `group_size` and a zero-based `rank` per group, ordered by `sort_key` and `tiebreakers`.

    `sort_key` must be uniformly distributed between 0 and 1 so that it splits a group of any size
    into balanced buckets. Each bucket is ranked independently, then offset by the row count of the
    preceding buckets. No sampling is involved, so a retried task produces the same ranks.
    """
    num_buckets = 16 * shuffle_partitions(df)
    bucketed = df.withColumns(
        {"_group": group_key, "_slice": F.floor(sort_key * num_buckets)}
    )
    window = Window.partitionBy("_group")
    offsets = (
        bucketed.groupBy("_group", "_slice")
        .count()
        .withColumn(
            "_before", F.sum("count").over(window.orderBy("_slice")) - F.col("count")
        )
        .select(
            "_group",
            "_slice",
            "_before",
            F.sum("count").over(window).alias("group_size"),
        )
    )
    row_num = F.row_number().over(
        Window.partitionBy("_group", "_slice").orderBy(sort_key, *tiebreakers)
    )
    return bucketed.join(offsets, ["_group", "_slice"]).select(
        *df.columns, (F.col("_before") + row_num - 1).alias("rank"), "group_size"
    )
