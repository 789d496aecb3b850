"""Tests that vectorized word splitting and hashing match a per-text Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dbvitals.llm.arrays import HashFilter, mix64
from dbvitals.llm.parcels import MESSAGE_SCHEMA, encode_message, decode_messages
from dbvitals.llm.words import split_alphanumeric, split_on_whitespace


@settings(deadline=None)
@given(
    st.lists(st.text("aaaaaaaaaaB\0é😀\xa0 \n\v", max_size=80), max_size=6),
    st.integers(1, 4),
)
def test_ngram_hashes_match_iff_words_match(texts, n):
    tokenized = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    expected = [
        tuple(tokens[i : i + n])
        for tokens in tokenized
        for i in range(len(tokens) - n + 1)
    ]
    words = split_on_whitespace(pa.array(["skipped", *texts], pa.string()).slice(1))
    hashes, is_complete = words.grams(n)
    assert words.counts.tolist() == list(map(len, tokenized))
    pairs = set(zip(expected, hashes[is_complete].tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(hashes[is_complete].tolist()))


def test_split_alphanumeric_ignores_case_and_punctuation_and_tracks_offsets():
    text = "İ😀 «Größe»—ΑΒΓ\xa0x_1。"
    words = split_alphanumeric(pa.array(["", text, "größe αβγ"]))
    word_indices = list(range(words.counts[1]))
    spans = words.character_spans(1, word_indices, word_indices)
    assert [text[start:end] for start, end in spans] == [
        "İ😀",
        "Größe",
        "ΑΒΓ",
        "x",
        "1",
    ]
    assert words.hashes[1:3].tolist() == words.hashes[-2:].tolist()


def test_hash_filter_has_no_false_negatives_and_few_false_positives():
    hashes = mix64(np.arange(100_000))
    matches = HashFilter.of(hashes[:1000]).admits(hashes)
    assert matches[:1000].all() and matches[1000:].mean() < 0.001


def test_message_encoding_round_trips_arrays():
    hashes = mix64(np.arange(1000))
    arrays = {
        "rising": np.sort(hashes),
        "signed": hashes.view(np.int64),
        "flags": hashes % 2 == 0,
        "zeros": np.zeros(5, np.int64),
        "none": np.zeros(0, np.int64),
    }
    column_names = [field.split()[0] for field in MESSAGE_SCHEMA.split(",")]
    encoded = pa.table(
        [[value] for value in encode_message("t", 1, 2, **arrays)], names=column_names
    )
    [decoded] = decode_messages(encoded)["t"]
    for name, expected in arrays.items():
        np.testing.assert_array_equal(getattr(decoded, name), expected, strict=True)
