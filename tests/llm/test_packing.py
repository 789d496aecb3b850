"""Tests that packed sequences preserve token IDs and that each bin is filled optimally."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dbvitals.llm import jobs, packing, tokenizing
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.rows import values

TEXT_FRAGMENTS = [
    *"aé1.'s😀Àĕ\0\x1c\x85\xa0\u2003\u3000\u1680\t\n    ",
    "'ll",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


def get_tokenizer_path(name=jobs.TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 200)
    tokenizer_json = get_tokenizer_path(name).read_text("utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = tokenizing.TextEncoder(tokenizer_json)

    @settings(deadline=None, max_examples=400)
    @given(st.lists(TEXT_STRATEGY, max_size=5))
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        assert counts.tolist() == list(map(len, expected)) and ids.tolist() == sum(
            expected, []
        )

    assert_matches_reference()


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    chosen = packing.solve_subset_sum(Counter(lengths), capacity)
    assert chosen <= Counter(lengths)
    assert sum(chosen.elements()) == max(x for x in sums if x <= capacity)


def test_bin_plan_stays_compact_at_scale_and_beats_first_fit():
    assert sum(num_bins for _, num_bins in packing.plan_bins({4: 2, 3: 4}, 10)) == 2
    random = Random(1)
    length_counts = {length: random.randrange(10**10) for length in range(1, 257)}
    plan = list(packing.plan_bins(length_counts, 256))
    packed_counts = Counter()
    for pattern, num_bins in plan:
        packed_counts.update(
            {length: count * num_bins for length, count in pattern.items()}
        )
    assert packed_counts == Counter(length_counts) and len(plan) < 3 * 256


def test_packing_round_trips_documents_including_edge_cases(cluster, ids_of):
    random = Random(2)
    rows = [
        (n, " ".join(prose(random, n % 60)) if n % 3 else "a hot length")
        for n in range(600)
    ]
    rows += [*EDGE_CASE_ROWS, (600, " a" * 63), (601, " a" * 64)]
    pieces_df = packing.tokenize_and_split(
        documents(cluster, rows), str(get_tokenizer_path()), 64, end_id=2
    )
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "'extra' AS rank", "0 AS offset"), 64
    )
    sequences = values(packing.assemble_sequences(packed_df), "ids", by="sequence_id")
    assert max(map(len, sequences)) == 4 * 64

    restored = defaultdict(list)
    expected = defaultdict(list)
    assignments = values(
        packed_df, "doc_id", "piece", "length", "sequence_id", "offset"
    )
    for doc_id, piece, length, sequence_id, offset in assignments:
        assert length == 64 or piece == 0
        restored[doc_id] += np.frombuffer(
            sequences[sequence_id], "<u4", length, 4 * offset
        ).tolist()
    for doc_id, text in rows:
        expected[doc_id] += ids_of(text)
    del expected[None]
    assert restored == expected and sum(map(len, sequences)) == 4 * sum(
        map(len, expected.values())
    )


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert jobs.packing_manifest(documents(spark)).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)


def test_sample_manifest_has_high_packing_efficiency(spark, data_dir, ids_of):
    source_rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    token_ids = {row["doc_id"]: ids_of(row["text"]) for row in source_rows}
    sequences = defaultdict(list)
    for row in jobs.packed_sequences(spark, data_dir).orderBy("offset").collect():
        piece_tokens = np.array(
            token_ids[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(piece_tokens.tobytes())
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, end = accumulate((row.length for row in rows), initial=0)
        assert offsets == [row.offset for row in rows] and end <= 1024
    assert 0.99 < sum(map(len, token_ids.values())) / (1024 * len(sequences)) <= 1
