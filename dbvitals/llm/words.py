"""Split a batch of texts into words and hash them, without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dbvitals.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    sum_segments,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_IN_WORD = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))


class Words(NamedTuple):
    """The words in a batch of texts. Text i covers the word indices `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each word, and whether it fits in its text."""
        hashes = self.hashes.copy()
        is_complete = np.ones(len(hashes), bool)
        for step in range(1, n):
            hashes[:-step] *= GOLDEN_RATIO_64
            hashes[:-step] += self.hashes[step:]
            is_complete[self.bounds[1:][self.counts >= step] - step] = False
        return mix64(hashes), is_complete

    def stems(self, num_bytes: int) -> np.ndarray:
        """Hash each word's first `num_bytes` bytes, remixing to differ from full-word hashes."""
        return mix64(
            hash_spans(self.data, self.starts, np.minimum(self.lengths, num_bytes))
        )

    def character_spans(
        self, text_idx: int, first: list[int], last: list[int]
    ) -> list[list[int]]:
        """Convert first and last word indices to start and end code point offsets in a text."""
        start, end = self.text_starts[text_idx : text_idx + 2]
        char_starts = np.flatnonzero(self.data[start:end] & 0xC0 != 0x80) + start
        byte_spans = np.column_stack(
            [self.starts[first], self.starts[last] + self.lengths[last]]
        )
        return np.searchsorted(char_starts, byte_spans).tolist()


def to_utf8_buffer(
    texts: pa.Array, separator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by `separator`, into a UTF-8 buffer padded with eight spaces.

    Also returns the start offset of each text, followed by the offset of the trailing padding.
    """
    joined = pc.binary_join_element_wise(texts.cast(pa.string()), "", separator)
    offsets = np.frombuffer(joined.buffers()[1], np.int32, len(joined) + 1).astype(
        np.int64
    )
    data = np.frombuffer(joined.buffers()[2], np.uint8, offsets[-1])
    return np.concatenate([data, np.full(8, ord(" "), np.uint8)]), offsets


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of a `to_utf8_buffer` buffer, eight bytes at a time."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(chunks) + remaining.astype(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, num_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, num_tail_chunks)
    tail_hashes = hash_chunks(
        starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
    )
    hashes[long_spans] += sum_segments(tail_hashes, sizes_to_offsets(num_tail_chunks))
    return hashes


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving punctuation and case."""
    data, offsets = to_utf8_buffer(texts, " ")
    return _build_words(data, offsets, _classify_bytes(data, _IS_NOT_SPACE))


def split_alphanumeric(texts: pa.Array) -> Words:
    """Lowercase texts and split them into runs of letters and digits."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts), " ")
    is_word_byte = _classify_bytes(data, _IS_IN_WORD)
    # Exclude non-ASCII spaces and punctuation: U+0080 to 00BF, U+2000 to 203F and U+3000 to 303F.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data | 1 == 0xE3)
    three_byte_starts = three_byte_starts[data[three_byte_starts + 1] == 0x80]
    is_word_byte[two_byte_starts[:, None] + np.arange(2)] = False
    is_word_byte[three_byte_starts[:, None] + np.arange(3)] = False
    return _build_words(data, offsets, is_word_byte)


def _classify_bytes(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(lookup_table), bool)


def _build_words(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = np.ascontiguousarray(boundaries[::2])
    lengths = boundaries[1::2] - starts
    hashes = hash_spans(data, starts, lengths)
    return Words(
        hashes, np.searchsorted(starts, offsets), starts, lengths, data, offsets
    )
