"""Score texts with a corpus-wide hierarchical Pitman-Yor bigram language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it and whose dishes are its distinct bigrams. Each table adds a customer to the
root (unigram) restaurant shared by all contexts. The root's base distribution is uniform over the
training vocabulary plus one unknown word. Gibbs sweeps resample the table counts, and a token's
probability is its mean predictive probability over the final sweeps.

Nothing is pruned, collected or broadcast. Three kinds of partition exchange counts as messages:

- a *chunk* holds a few megabytes of documents, whose counts are aggregated before the shuffle;
- a *bigram shard* holds a hash partition of the (context, word) pairs, which avoids skew by
  spreading even the most frequent context across all shards;
- a *word shard* holds the context totals and root counts for a subset of the words.

The number of shards grows with the corpus while shard size stays constant. Within a sweep, each
table count is conditioned on the previous sweep's state, as is usual in distributed Gibbs sampling.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbvitals.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, mix64
from dbvitals.llm.frames import run_with_cleanup, map_batches, select_texts
from dbvitals.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    MessageStore,
    concat_field,
    map_messages,
    encode_message,
    shuffle_and_map_messages,
    iter_partition_slices,
    decode_messages,
)
from dbvitals.llm.seating import Dishes, PitmanYorPrior, sample_table_counts
from dbvitals.llm.words import split_on_whitespace
from dbvitals.sources.scratch import materialize_and_cleanup

# End-of-sequence token appended to every text. Also the context of a text's first word.
_EOS_HASH = 0
_LOW_32_MASK = (1 << 32) - 1
_PAIR_SHARDS_PER_WORD_SHARD = 4
_SCORES_SCHEMA = (
    "doc_id bigint, learnt boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class ModelSettings:
    """Priors, burn-in and sampling sweep counts, and partition sizes."""

    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.8, strength=10.0)
    root: PitmanYorPrior = PitmanYorPrior(discount=0.6, strength=10.0)
    burn_in: int = 4
    samples: int = 3
    seed: int = 0
    chunk_bytes: int = 10 << 20
    shard_tokens: int = 2_000_000


class _RootTotals(NamedTuple):
    """The root restaurant's customer and table totals after a sweep, and the vocabulary size."""

    customers: int
    tables: int
    vocabulary: int

    def predict(
        self, prior: PitmanYorPrior, totals: Sequence[SimpleNamespace]
    ) -> np.ndarray:
        """Return the root's predictive probability for each word in the `totals` messages."""
        counts = concat_field(totals, "root_customers"), concat_field(
            totals, "root_tables"
        )
        return prior.predict(
            *counts, self.customers, self.tables, 1 / (self.vocabulary + 1)
        )


def score_documents(
    docs: DataFrame, is_train: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train a model on the documents where `is_train` is true, then score every document.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an EOS token. Returns
    `doc_id`, whether it was used for training (`learnt`), its token count (`n_tokens`), its
    in-vocabulary token count (`n_known`), the training corpus size (`train_tokens`), the text's
    log10 probability under an add-half unigram baseline (`base_score`) and under this model
    (`score`), and the `perplexity` under this model.

    Null or empty text is treated as a single EOS token. Duplicate rows are trained on and scored
    once per occurrence, rows with a null ID are dropped, and other columns are ignored. With no
    training rows, the vocabulary holds only the unknown word and every score is 0. Scores are
    deterministic for the same rows and seed.
    """
    if settings.samples < 1 or settings.burn_in < 0:
        raise ValueError("at least one sample is needed, after any number of sweeps")

    def train_and_score() -> DataFrame:
        texts = select_texts(docs, F.coalesce(is_train, F.lit(False)).alias("learnt"))
        chunks = map_batches(
            texts, _encode_chunk, MESSAGE_SCHEMA, batch_bytes=settings.chunk_bytes
        )
        corpus = MessageStore(
            chunks.withColumn("part", F.monotonically_increasing_id())
        )
        shards = corpus.amount("chunk") // settings.shard_tokens + 1
        model = _Model(corpus.on("chunk"), shards, settings)
        responses = materialize_and_cleanup(docs.sparkSession, model.answers)
        sizes = shards, model.tokens, model.root.vocabulary
        by_chunk = corpus.on("chunk").unionByName(responses).groupBy("part")
        scores = by_chunk.applyInArrow(
            lambda rows: _score_chunk(decode_messages(rows), *sizes), _SCORES_SCHEMA
        )
        return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))

    return run_with_cleanup(
        docs.sparkSession, train_and_score, transfer_bytes=6 * settings.chunk_bytes
    )


class _Model:
    """Distributed training and inference pipeline. Only a few totals reach the driver."""

    def __init__(self, chunks: DataFrame, shards: int, settings: ModelSettings):
        self.chunks = chunks
        self.shards = shards
        self.settings = settings
        self.spark = chunks.sparkSession
        self.tokens = 0
        self.root = _RootTotals(0, 0, 0)
        self.sweeps = 0

    def answers(self) -> DataFrame:
        """Train the model and return the bigram costs and training word counts for each chunk."""
        messages = map_messages(partial(_partition_bigrams, self.shards), self.chunks)
        word_shards = self.shards // _PAIR_SHARDS_PER_WORD_SHARD + 1
        self.pairs = MessageStore(
            shuffle_and_map_messages(partial(_merge_bigrams, word_shards), messages)
        )
        self.words = MessageStore(
            shuffle_and_map_messages(_merge_words, self.pairs.on("words"))
        )
        self.tokens = self.pairs.amount("dishes")
        self.root = _RootTotals(0, 0, self.words.amount("vocabulary"))
        predictions = materialize_and_cleanup(self.spark, self._predictions)
        return shuffle_and_map_messages(
            _send_costs_to_chunks, predictions, self.pairs.on("route")
        )

    def _predictions(self) -> DataFrame:
        state = materialize_and_cleanup(self.spark, self._burn_in)
        roots = {}
        samples = []
        for sample_idx in range(self.settings.samples):
            state = self._sweep(state)
            roots[sample_idx] = self.root
            sample_topic = F.concat("topic", F.lit(f" {sample_idx}"))
            samples.append(
                state.where("topic != 'root'").withColumn("topic", sample_topic)
            )
        static_inputs = self.pairs.on("dishes"), self.words.on("counts")
        return shuffle_and_map_messages(
            partial(_compute_bigram_costs, self.settings, roots),
            *static_inputs,
            *samples,
        )

    def _burn_in(self) -> DataFrame:
        """Run the initialization sweep and the burn-in sweeps, and return the sampler state."""
        state = self.chunks.limit(0)
        for _ in range(1 + self.settings.burn_in):
            state = self._sweep(state)
        return state

    def _sweep(self, state: DataFrame) -> DataFrame:
        """Resample the context table counts, then the root's. Both steps are materialized."""
        args = self.settings, self.sweeps, self.root
        inputs = self.pairs.on("dishes"), state.where("topic != 'root'")
        context_store = MessageStore(
            shuffle_and_map_messages(partial(_resample_context_tables, *args), *inputs)
        )
        inputs = (
            self.words.on("route"),
            context_store.on("tables"),
            state.where("topic = 'root'"),
        )
        root_store = MessageStore(
            shuffle_and_map_messages(partial(_resample_root_tables, *args), *inputs)
        )
        self.root = _RootTotals(
            context_store.amount("seating"),
            root_store.amount("root"),
            self.root.vocabulary,
        )
        self.sweeps += 1
        return context_store.on("seating").unionByName(root_store.on("totals", "root"))


def _encode_chunk(batch: pa.RecordBatch) -> list[tuple]:
    words = split_on_whitespace(pc.ascii_lower(batch["text"]))
    tokens, vocabulary = pd.factorize(
        np.insert(words.hashes, words.bounds[1:], _EOS_HASH)
    )
    metadata = {
        name: batch[name].to_numpy(zero_copy_only=False)
        for name in ("doc_id", "learnt")
    }
    payload = {"lengths": words.counts + 1, "tokens": tokens, "vocabulary": vocabulary}
    return [encode_message("chunk", 0, 0, len(tokens), **metadata, **payload)]


class _ChunkBigrams:
    """A chunk's distinct bigrams, sorted by shard, context hash and word hash.

    The `asks` mask flags one bigram per word, which is used to request that word's corpus count.
    """

    def __init__(self, chunk: SimpleNamespace, shards: int):
        self.words, word_ids = np.unique(chunk.vocabulary, return_inverse=True)
        tokens = word_ids[chunk.tokens]
        keys, token_to_bigram = np.unique(
            np.roll(tokens, 1) << 32 | tokens, return_inverse=True
        )
        hashes = mix64(
            self.words[keys >> 32] * GOLDEN_RATIO_64 + self.words[keys & _LOW_32_MASK]
        )
        shard = (hashes % shards).astype(np.min_scalar_type(shards))
        order = np.argsort(shard, kind="stable")
        self.shard = shard[order]
        self.context = keys[order] >> 32
        self.word = keys[order] & _LOW_32_MASK
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        self.pair_of_token = inverse_order[token_to_bigram]
        last_bigram = np.zeros(len(self.words), np.int64)
        np.maximum.at(last_bigram, self.word, np.arange(len(order)))
        self.asks = np.zeros(len(order), bool)
        self.asks[last_bigram] = True


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    return np.bincount(indices, values, min_length).astype(np.int64)


def _unique_with_inverse(
    arrays: Sequence[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct values across `arrays` and the inverse indices of each array."""
    values, inverse = np.unique(np.concatenate(arrays), return_inverse=True)
    return values, np.split(inverse, np.cumsum([len(array) for array in arrays])[:-1])


def _partition_bigrams(shards: int, part: int, inbox: Inbox) -> Iterator[tuple]:
    """Send a chunk's bigram counts to the bigram shards.

    Bigrams that occur only in held-out documents are sent with a zero count so they can be scored.
    """
    [chunk] = inbox["chunk"]
    bigrams = _ChunkBigrams(chunk, shards)
    customers = _sum_by_index(
        bigrams.pair_of_token, np.repeat(chunk.learnt, chunk.lengths)
    )
    for shard, span in iter_partition_slices(bigrams.shard):
        word_ids, (context, word) = _unique_with_inverse(
            [bigrams.context[span], bigrams.word[span]]
        )
        payload = {"words": bigrams.words[word_ids], "context": context, "word": word}
        yield encode_message(
            "pairs",
            shard,
            part,
            **payload,
            customers=customers[span],
            asks=bigrams.asks[span],
        )


def _merge_bigrams(word_shards: int, part: int, inbox: Inbox) -> Iterator[tuple]:
    """Emit a shard's merged bigram counts, a return route per chunk, and counts for word shards.

    Word shards are range-partitioned by hash, so their concatenated responses match this shard's
    word order.
    """
    messages = inbox["pairs"]
    words, word_ids = _unique_with_inverse([msg.words for msg in messages])
    messages_with_ids = zip(messages, word_ids, strict=True)
    keys, routes = _unique_with_inverse(
        [ids[msg.context] << 32 | ids[msg.word] for msg, ids in messages_with_ids]
    )
    context, word = keys >> 32, keys & _LOW_32_MASK
    customers = _sum_by_index(
        np.concatenate(routes), concat_field(messages, "customers")
    )
    word_shard = (words >> 32) * word_shards >> 32
    payload = {"context": context, "word": word, "word_shard": word_shard}
    yield encode_message(
        "dishes", part, part, customers.sum(), **payload, customers=customers
    )
    for msg, indices in zip(messages, routes, strict=True):
        yield encode_message(
            "route", part, msg.sender, places=indices, asked=word[indices[msg.asks]]
        )
    counts = _sum_by_index(word, customers, len(words))
    for shard, span in iter_partition_slices(word_shard):
        yield encode_message(
            "words", shard, part, words=words[span], counts=counts[span]
        )


def _merge_words(part: int, inbox: Inbox) -> Iterator[tuple]:
    messages = inbox["words"]
    _, routes = _unique_with_inverse([msg.words for msg in messages])
    counts = _sum_by_index(np.concatenate(routes), concat_field(messages, "counts"))
    yield encode_message("vocabulary", part, part, np.count_nonzero(counts))
    for msg, indices in zip(messages, routes, strict=True):
        yield encode_message("route", part, msg.sender, places=indices)
        yield encode_message("counts", msg.sender, part, counts=counts[indices])


def _resample_context_tables(
    settings: ModelSettings, sweep: int, root: _RootTotals, part: int, inbox: Inbox
) -> Iterator[tuple]:
    [bigrams], totals = inbox["dishes"], inbox["totals"]
    if sweep == 0:
        tables = settings.contexts.first_seating(bigrams.customers)
    else:
        state = Dishes(
            bigrams.customers,
            concat_field(inbox["seating"], "tables"),
            concat_field(totals, "restaurant_tables")[bigrams.context],
            root.predict(settings.root, totals)[bigrams.word],
            concat_field(totals, "root_customers")[bigrams.word],
        )
        rng = np.random.default_rng([settings.seed, sweep, part, 1])
        tables = sample_table_counts(state, settings.contexts, rng)
    yield encode_message("seating", part, part, tables.sum(), tables=tables)
    by_context = _sum_by_index(bigrams.context, tables, len(bigrams.word_shard))
    by_word = _sum_by_index(bigrams.word, tables, len(bigrams.word_shard))
    for shard, span in iter_partition_slices(bigrams.word_shard):
        yield encode_message(
            "tables", shard, part, by_context=by_context[span], by_word=by_word[span]
        )


def _resample_root_tables(
    settings: ModelSettings, sweep: int, root: _RootTotals, part: int, inbox: Inbox
) -> Iterator[tuple]:
    indices = concat_field(inbox["route"], "places")
    context_tables = _sum_by_index(indices, concat_field(inbox["tables"], "by_context"))
    customers = _sum_by_index(indices, concat_field(inbox["tables"], "by_word"))
    if sweep == 0:
        tables = settings.root.first_seating(customers)
    else:
        prev_tables = concat_field(inbox["root"], "tables")
        state = Dishes(
            customers, prev_tables, root.tables, 1 / (root.vocabulary + 1), np.inf
        )
        rng = np.random.default_rng([settings.seed, sweep, part, 2])
        tables = sample_table_counts(state, settings.root, rng)
    yield encode_message("root", part, part, tables.sum(), tables=tables)
    for route in inbox["route"]:
        yield encode_message(
            "totals",
            route.sender,
            part,
            restaurant_tables=context_tables[route.places],
            root_customers=customers[route.places],
            root_tables=tables[route.places],
        )


def _compute_bigram_costs(
    settings: ModelSettings, roots: dict[int, _RootTotals], part: int, inbox: Inbox
) -> Iterator[tuple]:
    """Compute each bigram's cost: -log10 of its mean probability, scaled by 1e6 and rounded.

    Every token is the context of exactly one token, so a word's count is also its context total.
    """
    [bigrams], counts = inbox["dishes"], concat_field(inbox["counts"], "counts")
    prob_sum = np.zeros(len(bigrams.word))
    for sweep, root in roots.items():
        totals = inbox[f"totals {sweep}"]
        prob_sum += settings.contexts.predict(
            bigrams.customers,
            concat_field(inbox[f"seating {sweep}"], "tables"),
            counts[bigrams.context],
            concat_field(totals, "restaurant_tables")[bigrams.context],
            root.predict(settings.root, totals)[bigrams.word],
        )
    costs = np.rint(-1e6 * np.log10(prob_sum / len(roots))).astype(np.int64)
    yield encode_message("predictions", part, part, costs=costs, counts=counts)


def _send_costs_to_chunks(part: int, inbox: Inbox) -> Iterator[tuple]:
    [predictions] = inbox["predictions"]
    for route in inbox["route"]:
        costs = predictions.costs[route.places]
        counts = predictions.counts[route.asked]
        yield encode_message("answer", route.sender, part, costs=costs, counts=counts)


def _score_chunk(
    inbox: Inbox, shards: int, train_tokens: int, vocab_size: int
) -> pa.Table:
    [chunk] = inbox["chunk"]
    bigrams = _ChunkBigrams(chunk, shards)
    counts = np.empty(len(bigrams.words), np.int64)
    counts[bigrams.word[bigrams.asks]] = concat_field(inbox["answer"], "counts")
    unigram_log_probs = np.log10(
        (counts + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
    )

    def sum_by_document(bigram_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            bigram_values[bigrams.pair_of_token], sizes_to_offsets(chunk.lengths)[:-1]
        )

    return pa.table(
        {
            "doc_id": chunk.doc_id,
            "learnt": chunk.learnt,
            "n_tokens": chunk.lengths,
            "n_known": sum_by_document(np.minimum(counts, 1)[bigrams.word]),
            "train_tokens": np.full(len(chunk.doc_id), train_tokens),
            "base_score": sum_by_document(unigram_log_probs[bigrams.word]),
            "score": -sum_by_document(concat_field(inbox["answer"], "costs")) / 1e6,
        }
    )
