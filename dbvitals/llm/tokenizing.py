"""Encode batches of texts as token ids using the `tokenizers` library.

A byte-level BPE token never spans a word and the whitespace after it. Texts can therefore be split
at those boundaries, and each distinct word only needs to be encoded once.
"""

import json
import os
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from dbvitals.llm.arrays import sizes_to_offsets, concat_ranges, sum_segments
from dbvitals.llm.words import hash_spans, to_utf8_buffer

REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 256
# Lookup table for the second-to-last UTF-8 byte of each non-ASCII whitespace character.
_ENDS_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


class TextEncoder:
    """Batch encoder whose ids exactly match `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer_json: str):
        # Spark already uses every core, and the library's own threads each keep a growing cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return self._encode_whole(texts.to_pylist())
        data, offsets = to_utf8_buffer(texts)
        starts = _find_word_starts(data, offsets)
        cache_indices = self._entries(data, starts, np.diff(starts, append=offsets[-1]))
        token_starts = self._bounds[cache_indices]
        counts = self._bounds[cache_indices + 1] - token_starts
        return self._ids[concat_ranges(token_starts, counts)], sum_segments(
            counts, np.searchsorted(starts, offsets)
        )

    def _forget(self) -> None:
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._entry_of_hash = np.zeros(1, np.int64)
        self._bounds = np.zeros(1, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = chain.from_iterable(encoding.ids for encoding in encodings)
        return np.fromiter(ids, np.uint32), np.fromiter(map(len, encodings), np.int64)

    def _entries(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each word's cache index, encoding and caching any words not yet in the cache."""
        if len(self._hashes) > REMEMBERED_WORDS:
            self._forget()
        codes, hashes = pd.factorize(hash_spans(data, starts, lengths), sort=True)
        positions = np.searchsorted(self._hashes, hashes)
        cache_indices = self._entry_of_hash[positions]
        misses = np.flatnonzero(self._hashes[positions] != hashes)
        cache_indices[misses] = len(self._bounds) - 1 + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._entry_of_hash = np.insert(
            self._entry_of_hash, positions[misses], cache_indices[misses]
        )
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        self._learn(data, starts[word_indices[misses]], lengths[word_indices[misses]])
        return cache_indices[codes]

    def _learn(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Encode and cache words, concatenating them where the tokenizer would split them again."""
        joinable = (data[starts] == ord(" ")) & np.roll(
            _follows_word(data, starts + lengths), 1
        )
        joinable[::_WORDS_PER_CALL] = False
        word_offsets = sizes_to_offsets(lengths)
        chunk_offsets = np.append(word_offsets[:-1][~joinable], word_offsets[-1])
        content = pa.py_buffer(data[concat_ranges(starts, lengths)])
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), content
        )
        ids, _ = self._encode_whole(chunks.to_pylist())
        token_ends = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), word_offsets[1:]
        )
        self._bounds = np.concatenate([self._bounds, len(self._ids) + token_ends])
        self._ids = np.concatenate([self._ids, ids])


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for a plain byte-level BPE tokenizer, where a token's length equals its byte count."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or not all("!" <= c <= "~" for c in token["content"])
            for token in config["added_tokens"]
        )
    )


def _follows_word(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets whose preceding character is definitely not whitespace."""
    prev_bytes = data[places - 1]
    return (prev_bytes > ord(" ")) & ~(
        (prev_bytes > 0x7F) & _ENDS_WIDE_SPACE[data[places - 2]]
    )


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of each text's start and of each space that follows a word."""
    is_start = data == ord(" ")
    space_offsets = np.flatnonzero(is_start)
    is_start[space_offsets[~_follows_word(data, space_offsets)]] = False
    is_start[offsets] = True
    return np.flatnonzero(is_start[: offsets[-1]])
