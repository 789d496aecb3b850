"""Pack tokenized documents into fixed-length sequences using minimum bin slack bin packing.

Bin packing depends only on piece lengths. Spark computes a length histogram with at most
`capacity` entries, the driver plans the bins from it, and Spark assigns each piece to its planned
position. The plan covers the whole corpus, but its size does not grow with the corpus.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from dbvitals.llm.frames import (
    Columns,
    low_footprint_conf,
    map_batches,
    rank_by_uniform_key,
    select_texts,
    uniform,
)
from dbvitals.llm.tokenizing import TextEncoder
from dbvitals.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class _PlacementRange(NamedTuple):
    """Maps a rank range of equal-length pieces to their sequences and offsets."""

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _DocumentSplitter:
    """Tokenizes and splits batches of documents, using one lazily created encoder per task."""

    def __init__(self, tokenizer_definition: Broadcast, capacity: int, end_id: int):
        self.definition = tokenizer_definition
        self.capacity = capacity
        self.end_id = end_id
        self.encoder: TextEncoder | None = None

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        self.encoder = self.encoder or TextEncoder(self.definition.value)
        token_ids, token_counts = self.encoder.encode(batch["text"])
        token_stream = np.insert(
            token_ids, np.cumsum(token_counts), self.end_id
        ).astype("<u4")
        piece_counts = token_counts // self.capacity + 1
        doc_indices = sizes_to_segment_ids(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        ends = (token_counts % self.capacity + 1)[
            doc_indices
        ] + piece_indices * self.capacity
        starts = np.maximum(ends - self.capacity, 0)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": starts,
            "length": ends - starts,
            "ids": [
                token_stream[start:end].tobytes()
                for start, end in pairwise(sizes_to_offsets(ends - starts).tolist())
            ],
        }


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of up to `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian uint32). Only
    a document's first piece may be shorter than `capacity`. A null or empty text produces just
    `end_id`. Duplicate rows produce duplicate pieces, rows with a null id are dropped, and other
    columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    splitter = _DocumentSplitter(tokenizer_definition, capacity, end_id)
    return map_batches(select_texts(docs), splitter, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both zero-based and gapless.

    `pieces` needs `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises
    ValueError. Other columns are preserved, but existing `sequence_id` and `offset` columns are
    overwritten. Duplicate pieces each get their own position, and empty input returns no rows.
    """
    input_df = pieces.drop("sequence_id", "offset")
    with low_footprint_conf(pieces.sparkSession):
        materialized = materialize(
            input_df.select(F.struct("*").alias("row"), "length")
        )
    length_counts = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = np.array(
        list(_plan_placement_ranges(length_counts, capacity)), np.int64
    ).reshape(-1, len(_PlacementRange._fields))
    plan_df = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=_PlacementRange._fields)
    )

    sort_key = uniform("row.doc_id", "row.piece")
    tiebreaker = F.xxhash64(F.to_json("row"))
    ranked = rank_by_uniform_key(materialized, F.col("length"), sort_key, [tiebreaker])
    joined = ranked.join(F.broadcast(plan_df), "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (packing pattern, number of bins) pairs that cover all pieces in `length_counts`.

    Each pattern takes the longest remaining piece plus the combination of others that minimizes
    slack. It remains the best pattern until its pieces run out. Each pattern at least halves the
    remaining count of some length, which can happen only a few times before that length is
    exhausted, so there are O(capacity * log(capacity)) patterns.
    """
    remaining = Counter(dict(sorted(length_counts.items(), reverse=True)))
    while remaining := +remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest])
        pattern += solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        remaining.subtract(
            {length: count * num_bins for length, count in pattern.items()}
        )
        yield pattern, num_bins


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of piece lengths with the largest sum that does not exceed `capacity`.

    Pieces are processed from shortest to longest, and bit n of `reachable` is set if some subset of
    them sums to n. Backtracking selects a piece whenever shorter ones can cover the remainder. Ties
    therefore go to the combination with the longest pieces, saving short ones to fill later bins.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    history: list[tuple[int, int]] = []
    for length in sorted(length_counts):
        for _ in range(min(length_counts[length], capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
    remainder = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        if length <= remainder and prev_reachable >> (remainder - length) & 1:
            selected[length] += 1
            remainder -= length
    return selected


def _plan_placement_ranges(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[_PlacementRange]:
    next_rank, next_sequence = Counter(), 0
    for pattern, num_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, count in pattern.items():
            yield _PlacementRange(
                length,
                next_rank[length],
                next_rank[length] + count * num_bins,
                count,
                next_sequence,
                offset,
            )
            next_rank[length] += count * num_bins
            offset += count * length
        next_sequence += num_bins
