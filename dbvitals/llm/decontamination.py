"""Detect exact and edited copies of benchmark items in training text by seed-and-extend alignment.

An item's seeds are the n-grams that are unlikely to occur by chance, given the corpus word
frequencies. Passages are joined to items on these seeds, and each candidate pair is scored with
word-level Smith-Waterman alignment. Rarity is estimated from word counts rather than n-gram counts,
so an item that has leaked into thousands of documents keeps its seeds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbvitals.llm.arrays import HashFilter, sizes_to_segment_ids, concat_ranges
from dbvitals.llm.frames import Columns, run_with_cleanup, map_batches, select_texts
from dbvitals.llm.words import split_alphanumeric
from dbvitals.operators.skew import skew_aware_join
from dbvitals.sources.scratch import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

_SEED_HIT_TYPE = pa.struct({"seed": pa.int64(), "place": pa.int64()})
_ALIGNMENT_SCHEMA = "doc_id bigint, item_id bigint, start bigint, end bigint, score bigint, similarity double"


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for seed selection and leak detection.

    A seed is an n-gram of `seed_words` words with at least `seed_bits` bits of information. The
    rarest n-gram in each window of `seed_spacing` n-grams of an item is always a seed.

    A passage is a leak if it scores at least as high as an exact match of `sure_words` words. It is
    also a leak if it reaches `min_similarity` of the item's maximum score and either scores as high
    as an exact match of `least_words` words or matches the entire item.
    """

    seed_words: int = 3
    seed_bits: float = 28.0
    seed_spacing: int = 4
    sure_words: int = 13
    least_words: int = 8
    min_similarity: float = 0.5

    def passing_score(self, item_length: int) -> float:
        """Return the minimum alignment score for a leak of an item with `item_length` words."""
        required_words = max(
            self.min_similarity * item_length, min(self.least_words, item_length)
        )
        return MATCH * min(required_words, self.sure_words)


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Find each document's best-matching passage for each leaked item (`item_id`, `text`).

    Returns `doc_id`, `item_id`, the passage's `start` and `end` in code points, its alignment
    `score`, and that score as a `similarity` from 0 to 1. Matching ignores case and punctuation.

    Null and empty texts, rows with a null id and items shorter than a seed never match. Duplicate
    rows count once, and other columns are ignored. Only documents with a seed hit are shuffled.
    """

    def compute_leaks() -> DataFrame:
        items_df = select_texts(benchmark_df, key="item_id").distinct()
        items_df = materialize(
            items_df.withColumn("wording", F.xxhash64("item_id", "text"))
        )
        texts_df = select_texts(docs_df)
        seeds_df = materialize(_select_rare_seeds(items_df, texts_df, settings))
        candidates_df = _find_candidate_docs(
            texts_df, _build_hash_filter(seeds_df, "seed"), settings.seed_words
        )
        candidates_df = materialize(
            candidates_df.withColumn("version", F.xxhash64("doc_id", "text"))
        )

        hits_df = candidates_df.select("version", F.inline("hits"))
        diagonals = F.collect_set(F.col("place") - F.col("item_place")).alias(
            "diagonals"
        )
        pairs_df = (
            skew_aware_join(hits_df, seeds_df, ["seed"])
            .groupBy("version", "wording")
            .agg(diagonals)
        )
        pairs_df = skew_aware_join(
            pairs_df, items_df.withColumnRenamed("text", "item"), ["wording"]
        )
        pairs_df = pairs_df.join(candidates_df.drop("hits"), "version")
        alignments_df = map_batches(
            pairs_df,
            lambda batch: _align_pairs(batch, settings),
            _ALIGNMENT_SCHEMA,
            ["text", "item"],
        )
        best = F.max(
            F.struct("score", -F.col("start"), "start", "end", "similarity")
        ).alias("best")
        leaks_df = alignments_df.groupBy("doc_id", "item_id").agg(best)
        return leaks_df.select(
            "doc_id",
            "item_id",
            "best.start",
            "best.end",
            "best.score",
            "best.similarity",
        )

    return run_with_cleanup(docs_df.sparkSession, compute_leaks)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its first and last index in `passage`.

    Each cell packs its score and start position into one integer (score * scale + start), so no
    traceback matrix is needed. Gaps along a row are computed with a running maximum.
    """
    positions = np.arange(len(passage) + 1)
    scale = len(positions)
    gap_penalties = GAP * scale * positions
    row, best = positions, (0, 0, -1)
    for word in item:
        diagonal_scores = row[:-1] + np.where(
            passage == word, MATCH * scale, MISMATCH * scale
        )
        row = np.maximum(positions, row + GAP * scale)
        np.maximum(row[1:], diagonal_scores, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        if row[end] // scale > best[0]:
            best = (*divmod(int(row[end]), scale), end - 1)
    return best


def _build_hash_filter(df: DataFrame, column: str) -> HashFilter:
    """Build a filter from a hash column. Its size is capped, so it can be sent to every task."""
    index_bits = HashFilter.bits_for(df.count())
    slots_df = df.select(F.col(column).bitwiseAND((1 << index_bits) - 1).alias("slot"))
    grouped = slots_df.groupBy(F.shiftright("slot", 6).alias("at"))
    bitmasks = grouped.agg(
        F.expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(1 << index_bits - 6, "<i8")
    bitmap[bitmasks["at"].to_numpy()] = bitmasks["bits"].to_numpy()
    return HashFilter(index_bits, bitmap.view(np.uint8))


def _select_rare_seeds(
    items_df: DataFrame, texts_df: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return each `seed` with its item's hash (`wording`) and its position (`item_place`)."""

    def extract_ngrams(batch: pa.RecordBatch) -> Columns:
        words = split_alphanumeric(batch["text"])
        ngrams, is_valid = words.grams(settings.seed_words)
        word_idx = np.flatnonzero(is_valid)[:, None] + np.arange(settings.seed_words)
        return {
            "wording": batch["wording"].take(
                sizes_to_segment_ids(words.counts)[is_valid]
            ),
            "item_place": concat_ranges(0, words.counts)[is_valid],
            "seed": ngrams[is_valid].view(np.int64),
            "words": words.hashes[word_idx].view(np.int64).tolist(),
        }

    schema = "wording bigint, item_place bigint, seed bigint, words array<bigint>"
    ngrams_df = map_batches(items_df, extract_ngrams, schema)
    ngram_words_df = materialize(
        ngrams_df.withColumn("word", F.explode("words")).drop("words")
    )
    counts_df = materialize(
        _count_words(texts_df, _build_hash_filter(ngram_words_df, "word"))
    )
    total_words = counts_df.agg(F.sum("count")).first()[0] or 0
    surprisal = F.log2((total_words + 1) / (F.coalesce("count", F.lit(0)) + 0.5))
    with_counts_df = skew_aware_join(ngram_words_df, counts_df, ["word"], "left")
    seed_window = Window.partitionBy(
        "wording", F.floor(F.col("item_place") / settings.seed_spacing)
    )
    return (
        with_counts_df.groupBy("wording", "item_place", "seed")
        .agg(F.round(F.sum(surprisal), 6).alias("bits"))
        .withColumn(
            "rarity",
            F.row_number().over(seed_window.orderBy(F.desc("bits"), "item_place")),
        )
        .filter((F.col("bits") >= settings.seed_bits) | (F.col("rarity") == 1))
        .select("seed", "wording", "item_place")
    )


def _count_words(texts_df: DataFrame, word_filter: HashFilter) -> DataFrame:
    """Count each corpus word that passes `word_filter`, grouping the rest under a null `word`."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        hashes = split_alphanumeric(batch["text"]).hashes.view(np.int64)
        words, counts = np.unique(
            hashes[word_filter.admits(hashes)], return_counts=True
        )
        other_count = len(hashes) - counts.sum()
        return {
            "word": [*words.tolist(), None],
            "count": np.append(counts, other_count),
        }

    counts_df = map_batches(
        texts_df.select("text"), count_batch, "word bigint, count bigint"
    )
    return counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _find_candidate_docs(
    texts_df: DataFrame, seed_filter: HashFilter, seed_words: int
) -> DataFrame:
    """Return documents that may contain a seed, with their `hits` (n-gram hash and position)."""

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = split_alphanumeric(batch["text"])
        ngrams, is_valid = words.grams(seed_words)
        hit_idx = np.flatnonzero(seed_filter.admits(ngrams) & is_valid)
        doc_idx = words.text_of(hit_idx)
        fields = [ngrams[hit_idx].view(np.int64), hit_idx - words.bounds[doc_idx]]
        candidate_idx, starts = np.unique(doc_idx, return_index=True)
        hits = pa.ListArray.from_arrays(
            np.append(starts, len(hit_idx)),
            pa.StructArray.from_arrays(fields, fields=list(_SEED_HIT_TYPE)),
        )
        rows = batch.take(candidate_idx)
        return {"doc_id": rows["doc_id"], "text": rows["text"], "hits": hits}

    schema = (
        "doc_id bigint, text string, hits array<struct<seed: bigint, place: bigint>>"
    )
    return map_batches(texts_df, scan_batch, schema)


def _align_pairs(batch: pa.RecordBatch, settings: LeakSettings) -> list[tuple]:
    doc_words = split_alphanumeric(batch["text"])
    item_words = split_alphanumeric(batch["item"])
    rows = []
    for i, pair in enumerate(
        batch.select(["doc_id", "item_id", "diagonals"]).to_pylist()
    ):
        item = item_words.hashes[item_words.bounds[i] : item_words.bounds[i + 1]]
        doc_start, doc_end = doc_words.bounds[i : i + 2]
        for start, end in _find_candidate_spans(pair["diagonals"], len(item)):
            start = max(doc_start + start, doc_start)
            end = min(doc_start + end, doc_end)
            score, first, last = align(item, doc_words.hashes[start:end])
            if score >= settings.passing_score(len(item)):
                [span] = doc_words.character_spans(i, [start + first], [start + last])
                similarity = score / (MATCH * len(item))
                rows.append((pair["doc_id"], pair["item_id"], *span, score, similarity))
    return rows


def _find_candidate_spans(
    diagonals: list[int], item_length: int
) -> list[tuple[int, int]]:
    """Return the document spans that cover every alignment passing through a seed.

    Each diagonal is the word offset at which an exact copy of the item would start. The padding is
    sufficient because a positive score requires the match rewards to exceed the gap penalties.
    """
    padding = item_length * MATCH // -GAP
    starts = np.sort(diagonals)
    clusters = np.split(
        starts, np.flatnonzero(np.diff(starts) > item_length + 2 * padding) + 1
    )
    return [
        (cluster[0] - padding, cluster[-1] + item_length + padding)
        for cluster in clusters
    ]
