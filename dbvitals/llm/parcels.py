"""Batch integer arrays into message rows, for shuffles too large to use one row per value.

Each message is addressed to a logical partition (`part`). Spark groups the messages by partition,
and a handler maps each partition's messages to new ones. `amount` is a numeric column that Spark
can sum without decoding the payload.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.operators.sets import union_all
from dbvitals.sources.scratch import materialize

MESSAGE_SCHEMA = (
    "part bigint, sender bigint, amount bigint, content binary, topic string"
)
_MESSAGE_ARROW_TYPE = pa.struct(
    dict.fromkeys(["part", "sender", "amount"], pa.int64())
    | {"content": pa.binary(), "topic": pa.string()}
)

# One partition's decoded messages, keyed by topic and sorted by `sender`.
Inbox = Mapping[str, list[SimpleNamespace]]


def encode_message(
    topic: str, partition_id: int, sender: int, amount: int = 0, **arrays: np.ndarray
) -> tuple:
    """Compress and serialize `arrays` into one row matching MESSAGE_SCHEMA."""
    payload = pickle.dumps({name: _compress(values) for name, values in arrays.items()})
    return int(partition_id), int(sender), int(amount), payload, topic


def shuffle_and_map_messages(
    handler: Callable[[int, Inbox], Iterable[tuple]], *message_dfs: DataFrame
) -> DataFrame:
    """Group messages by partition and return the messages emitted by `handler(partition_id, inbox)`."""

    def process_partition(table: pa.Table) -> pa.Table:
        output_rows = list(handler(table["part"][0].as_py(), decode_messages(table)))
        return pa.Table.from_struct_array(pa.array(output_rows, _MESSAGE_ARROW_TYPE))

    return (
        union_all(message_dfs)
        .groupBy("part")
        .applyInArrow(process_partition, MESSAGE_SCHEMA)
    )


def map_messages(
    handler: Callable[[int, Inbox], Iterable[tuple]], messages: DataFrame
) -> DataFrame:
    """Like `shuffle_and_map_messages`, but without a shuffle. Requires one message per `part`."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, partition_id in enumerate(batch["part"].to_pylist()):
                output_rows = list(
                    handler(partition_id, decode_messages(batch.slice(row_idx, 1)))
                )
                yield pa.RecordBatch.from_struct_array(
                    pa.array(output_rows, _MESSAGE_ARROW_TYPE)
                )

    return messages.mapInArrow(process_batches, MESSAGE_SCHEMA)


def decode_messages(messages: pa.Table | pa.RecordBatch) -> Inbox:
    """Decode each message into its `sender` and arrays, grouped by topic."""
    inbox = defaultdict(list)
    for row in messages.sort_by("sender").to_pylist():
        arrays = {
            name: _decompress(*compressed)
            for name, compressed in pickle.loads(row["content"]).items()
        }
        inbox[row["topic"]].append(SimpleNamespace(sender=row["sender"], **arrays))
    return inbox


def concat_field(messages: Sequence[SimpleNamespace], field_name: str) -> np.ndarray:
    """Concatenate the named array across messages."""
    return np.concatenate([getattr(message, field_name) for message in messages])


def iter_partition_slices(partition_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct id in a sorted array of partition ids, with the slice it occupies."""
    boundaries = [
        0,
        *(np.flatnonzero(partition_ids[1:] != partition_ids[:-1]) + 1).tolist(),
        len(partition_ids),
    ]
    return (
        (partition_ids[start], slice(start, end)) for start, end in pairwise(boundaries)
    )


class MessageStore:
    """Messages materialized to shared storage, partitioned so each topic can be read separately."""

    def __init__(self, messages: DataFrame):
        self._parcels = materialize(messages, split_by="topic")

    def on(self, *topics: str) -> DataFrame:
        """Return the messages for the given topics."""
        return self._parcels.filter(F.col("topic").isin(*topics))

    def amount(self, topic: str) -> int:
        """Return the sum of `amount` for a topic."""
        return self.on(topic).agg(F.sum("amount")).first()[0] or 0


def _compress(values: np.ndarray) -> tuple[str, int, bool, list[bytes]]:
    """Delta-encode the values if they are sorted, then compress each byte plane with zstd."""
    encoded = values.astype("<u8")
    is_sorted = bool((encoded[1:] >= encoded[:-1]).all())
    if is_sorted:
        encoded[1:] = np.diff(encoded)
    byte_width = (int(encoded.max(initial=0)).bit_length() + 7) // 8
    planes = encoded.view(np.uint8).reshape(-1, 8).T[:byte_width]
    compressed = [
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
    ]
    return values.dtype.str, len(values), is_sorted, compressed


def _decompress(
    dtype: str, count: int, is_delta_encoded: bool, planes: list[bytes]
) -> np.ndarray:
    encoded = np.zeros(count, "<u8")
    for byte_idx, plane in enumerate(planes):
        decompressed = pa.decompress(plane, count, "zstd")
        encoded.view(np.uint8)[byte_idx::8] = np.frombuffer(decompressed, np.uint8)
    return (np.cumsum(encoded) if is_delta_encoded else encoded).astype(
        dtype, copy=False
    )
