"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

LSH banding of BagMinHash signatures assigns similar texts to the same buckets. Candidate pairs are
verified by the exact overlap of their shingle multisets, and each connected component of the
verified pairs forms a class.

Buckets are never expanded into all of their pairs. Exact duplicates are collapsed first. Each text
is then compared with the representative (smallest id) of its buckets, which clusters a large group
of near duplicates in linear time. Buckets that still contain multiple classes are searched in tiles
of bounded size. Within a tile, an upper bound on the similarity prunes most pairs. Each text's top
remaining candidates are verified, with a higher limit in each pass, until none are left.
"""

import heapq
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbvitals.llm.arrays import sizes_to_offsets, mix64, sum_segments
from dbvitals.llm.bagminhash import Bags, compute_signatures
from dbvitals.llm.frames import (
    Columns,
    broadcast_if_small,
    run_with_cleanup,
    map_batches,
    select_texts,
)
from dbvitals.operators.graphs import connected_components
from dbvitals.sources.scratch import materialize

_SKETCH_SCHEMA = (
    "doc_id bigint, bag binary, size bigint, buckets array<bigint>, parity binary"
)
_PAIR_SCHEMA = "doc_id bigint, other bigint"
_TILE_POSITIONS_TYPE = "array<struct<asks: boolean, row: bigint, column: bigint>>"
_PARITY_BITS_PER_SHINGLE = 4
_PAIRS_PER_BATCH = 64
_QUOTA_GROWTH = 8


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the default bands, the LSH false negative rate is 1 in 16,000 at the threshold and 1 in
    four million at a similarity of 0.85. A tile compares about `tile_rows` texts with as many
    others. `first_quota` is the candidate limit per text in the first pass over the tiles. Each
    task contracts about `links_per_task` edges.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 6
    tile_rows: int = 512
    first_quota: int = 4
    links_per_task: int = 200_000


class _TileMember(NamedTuple):
    """A text in a tile. `halved` is its parity bitmap XOR-folded to half the width."""

    size: int
    doc_id: int
    class_id: int
    outsider: bool
    bits: int
    parity: int
    halved: int


def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`, the smallest id in its connected component.

    Matching ignores case and whitespace differences. A text shorter than one shingle only matches
    texts with the same words; null, empty and blank texts form one class. Duplicate rows count
    once, and an id with multiple texts gets the smallest of their class ids. Rows with a null id
    and extra columns are ignored.
    """

    def assign_classes() -> DataFrame:
        texts = select_texts(docs)
        sketches = materialize(
            map_batches(
                texts, lambda batch: _compute_sketches(batch, settings), _SKETCH_SCHEMA
            )
        )
        sketch_aggs = [
            F.any_value(name).alias(name) for name in ("size", "buckets", "parity")
        ]
        min_doc_id = F.min("doc_id").alias("doc_id")
        distinct_sketches = materialize(
            sketches.groupBy("bag").agg(min_doc_id, *sketch_aggs)
        )
        classes = _with_class_id(
            distinct_sketches.select("bag", "doc_id"),
            _cluster_similar_texts(distinct_sketches, texts, settings),
        )
        doc_classes = sketches.select("doc_id", "bag").join(
            classes.drop("doc_id"), "bag"
        )
        return doc_classes.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))

    return run_with_cleanup(docs.sparkSession, assign_classes)


def _compute_sketches(
    batch: pa.RecordBatch, settings: NearDuplicateSettings
) -> Columns:
    """Compute each text's fingerprint (`bag`), shingle count, LSH buckets and parity bitmap.

    Each shingle flips one bit of the bitmap, so the Hamming distance between two bitmaps is a lower
    bound on the number of shingles in which their texts differ.
    """
    bags = Bags.of(batch["text"], settings.shingle_words)
    sizes, shingle_hashes = bags.sizes, bags.members()
    signatures = compute_signatures(bags, settings.bands * settings.rows_per_band)
    band_hashes = mix64(signatures).reshape(len(batch), settings.bands, -1).sum(axis=2)
    fingerprints = np.column_stack(
        [
            sum_segments(hashes, sizes_to_offsets(sizes))
            for hashes in (shingle_hashes, mix64(shingle_hashes))
        ]
    )

    num_bits = 1 << np.frexp(_PARITY_BITS_PER_SHINGLE * sizes + 15)[1].astype(np.int64)
    bit_offsets = sizes_to_offsets(num_bits)
    bit_indices = np.repeat(bit_offsets[:-1], sizes) + (
        shingle_hashes.view(np.int64) & np.repeat(num_bits - 1, sizes)
    )
    flip_counts = np.bincount(bit_indices, minlength=bit_offsets[-1]).astype(np.uint8)
    parity = np.packbits(flip_counts & 1, bitorder="little").tobytes()
    return {
        "doc_id": batch["doc_id"],
        "bag": [row.tobytes() for row in fingerprints],
        "size": sizes,
        "buckets": list(
            (band_hashes + mix64(np.arange(settings.bands))).view(np.int64)
        ),
        "parity": [
            parity[start:end] for start, end in pairwise((bit_offsets // 8).tolist())
        ],
    }


def _cluster_similar_texts(
    sketches: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the `class_id` of each distinct text that has a near duplicate."""
    doc_buckets = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("other"), F.count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter("n > 1").drop("n"))
    members = materialize(
        doc_buckets.join(broadcast_if_small(shared_buckets), "bucket")
    )
    texts = _materialize_candidate_texts(texts, members)

    collision_counts = (
        members.filter("doc_id != other")
        .groupBy("doc_id", "other")
        .count()
        .filter("count > 1")
    )
    best_candidate = F.max_by("other", F.struct("count", -F.col("other"))).alias(
        "other"
    )
    classes = _find_connected_components(
        _verify_pairs(
            collision_counts.groupBy("doc_id").agg(best_candidate), texts, settings
        ),
        settings,
    )

    max_candidates = settings.first_quota
    needs_another_pass = True
    while needs_another_pass:
        members = _filter_unresolved_buckets(members, classes)
        pairs = materialize(
            _rank_candidate_pairs(members, sketches, max_candidates, settings)
        )
        max_rank = pairs.agg(F.max("rank")).first()[0]
        if max_rank:
            classes = _find_connected_components(
                _verify_pairs(pairs, texts, settings).union(classes), settings
            )
        max_candidates, needs_another_pass = (
            max_candidates * _QUOTA_GROWTH,
            max_rank == max_candidates,
        )
    return classes


def _materialize_candidate_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Materialize the texts that share a bucket, so later passes avoid joining the whole corpus.

    Rows are deduplicated here, as all duplicates would otherwise be shuffled to the task that
    verifies their pair.
    """
    candidate_ids = materialize(members.select("doc_id").distinct())
    return materialize(
        texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi").distinct()
    )


def _find_connected_components(
    links: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Find connected components, first contracting each partition's edges into star graphs."""
    num_partitions = links.count() // settings.links_per_task + 1
    grouped_edges = links.withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(num_partitions))
    ).groupBy("part")
    star_edges = materialize(
        grouped_edges.applyInArrow(_contract_edges, "node bigint, neighbour bigint")
    )
    return (
        star_edges if num_partitions == 1 else connected_components(star_edges, by=[])
    ).toDF("doc_id", "class_id")


def _contract_edges(links: pa.Table) -> pa.Table:
    """Map each node to the smallest node in its component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique([links["doc_id"], links["other"]], return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    return pa.table({"node": nodes, "neighbour": nodes[parents]})


def _with_class_id(df: DataFrame, classes: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(classes), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the (`doc_id`, `other`) pairs whose exact similarity meets the threshold.

    Pairs are verified in small batches, and each text is fetched once per batch. The representative
    of a very large group is therefore not shuffled once per pair, and does not skew a single task.
    """

    def verify_batch(batch: pa.Table) -> pa.Table:
        bags = Bags.of(batch["text"].combine_chunks(), settings.shingle_words)
        shingle_sets = np.split(bags.members(), np.cumsum(bags.sizes)[:-1])
        ids = batch["doc_id"].to_pylist()
        shingles_by_id = dict(zip(ids, shingle_sets, strict=True))
        matches = []
        for doc_id, shingles, other_ids in zip(
            ids, shingle_sets, batch["others"].to_pylist(), strict=True
        ):
            for other_id in other_ids:
                overlap = len(
                    np.intersect1d(
                        shingles, shingles_by_id[other_id], assume_unique=True
                    )
                )
                if (
                    overlap
                    / max(len(shingles) + len(shingles_by_id[other_id]) - overlap, 1)
                    >= settings.threshold
                ):
                    matches.append((doc_id, other_id))
        return pa.table(
            list(np.array(matches, np.int64).reshape(-1, 2).T), ["doc_id", "other"]
        )

    sorted_pairs = pairs.sortWithinPartitions("other", "doc_id")
    batched_pairs = sorted_pairs.withColumn(
        "lot", F.expr(f"monotonically_increasing_id() div {_PAIRS_PER_BATCH}")
    )
    explode_pair_expr = (
        "inline(array(struct(doc_id, other), struct(other AS doc_id, NULL AS other)))"
    )
    lookups = batched_pairs.selectExpr("lot", explode_pair_expr).groupBy(
        "lot", "doc_id"
    )
    lookups = materialize(lookups.agg(F.collect_list("other").alias("others")))
    batched_texts = texts.join(broadcast_if_small(lookups), "doc_id")
    return materialize(
        batched_texts.groupBy("lot").applyInArrow(verify_batch, _PAIR_SCHEMA)
    )


def _filter_unresolved_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep members of multi-class buckets. `outsider` flags those not in the bucket's largest class."""
    labelled = materialize(_with_class_id(members.select("bucket", "doc_id"), classes))
    bucket_stats = (
        labelled.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("class_id", F.struct("count", "class_id")).alias("largest"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    unresolved = labelled.join(
        broadcast_if_small(materialize(bucket_stats.filter("outsiders > 0"))), "bucket"
    )
    return unresolved.withColumn("outsider", F.col("class_id") != F.col("largest"))


def _rank_candidate_pairs(
    members: DataFrame,
    sketches: DataFrame,
    max_candidates: int,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Return the top `max_candidates` same-bucket texts (`other`) per `outsider`, with their `rank`."""

    def count_blocks(count_col: str) -> Column:
        return F.ceil(F.col(count_col) / settings.tile_rows)

    def assign_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), count_blocks(count_col))

    def map_blocks(count_col: str, to_position: Callable[[Column], Column]) -> Column:
        return F.transform(
            F.sequence(F.lit(0), count_blocks(count_col) - 1), to_position
        ).cast(_TILE_POSITIONS_TYPE)

    def search_batch(batch: pa.RecordBatch) -> list[tuple]:
        tiles = (tile.as_py() for tile in batch["tile"])
        return [
            pair
            for tile in tiles
            for pair in _search_tile(tile, max_candidates, settings.threshold)
        ]

    query_positions = map_blocks(
        "members", lambda block: F.struct(F.lit(True), assign_block("outsiders"), block)
    )
    candidate_positions = map_blocks(
        "outsiders",
        lambda block: F.struct(F.lit(False), block, assign_block("members")),
    )
    positions = F.when(
        F.col("outsider"), F.concat(query_positions, candidate_positions)
    ).otherwise(candidate_positions)
    member_sketches = members.join(
        sketches.select("doc_id", "size", "parity"), "doc_id"
    )
    tiles = member_sketches.select("*", F.inline(positions)).groupBy(
        "bucket", "row", "column"
    )
    member = F.struct("asks", "size", "doc_id", "class_id", "outsider", "parity")
    tiles = tiles.agg(F.collect_list(member).alias("tile")).select("tile")
    pairs = map_batches(
        tiles, search_batch, f"{_PAIR_SCHEMA}, bound double", sized_by=[]
    )
    rank = F.dense_rank().over(
        Window.partitionBy("doc_id").orderBy(F.desc("bound"), "other")
    )
    return (
        pairs.withColumn("rank", rank)
        .filter(F.col("rank") <= max_candidates)
        .distinct()
    )


def _search_tile(
    tile: list[dict], max_candidates: int, threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Yield each query row's top candidates from other classes, ranked by similarity upper bound."""
    candidates = sorted(_build_tile_member(row) for row in tile if not row["asks"])
    sizes = [candidate.size for candidate in candidates]
    for query in (_build_tile_member(row) for row in tile if row["asks"]):
        start = bisect_left(sizes, int(query.size * threshold))
        end = bisect_right(sizes, query.size / threshold + 1)
        scored_candidates = []
        for size, doc_id, class_id, outsider, bits, parity, halved in candidates[
            start:end
        ]:
            if class_id == query.class_id or (outsider and doc_id > query.doc_id):
                continue
            if bits == query.bits:
                min_distance = (parity ^ query.parity).bit_count()
            elif bits == 2 * query.bits:
                min_distance = (halved ^ query.parity).bit_count()
            elif 2 * bits == query.bits:
                min_distance = (parity ^ query.halved).bit_count()
            else:
                min_distance = abs(size - query.size)
            bound = (size + query.size - min_distance) / (
                size + query.size + min_distance
            )
            if bound >= threshold:
                scored_candidates.append((-bound, doc_id))
        for neg_bound, doc_id in heapq.nsmallest(max_candidates, scored_candidates):
            yield query.doc_id, doc_id, -neg_bound


def _build_tile_member(row: dict) -> _TileMember:
    bits = 8 * len(row["parity"])
    parity = int.from_bytes(row["parity"], "little")
    halved = (parity >> bits // 2) ^ (parity & ((1 << bits // 2) - 1))
    fields = row["size"], row["doc_id"], row["class_id"], row["outsider"]
    return _TileMember(*fields, bits, parity, halved)
