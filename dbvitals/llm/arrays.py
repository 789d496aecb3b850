"""NumPy helpers for hashing and for ragged arrays stored as contiguous segments."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so any subset of the output bits is a usable hash."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Unsigned sums wrap around on overflow."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])


class HashFilter:
    """A single-hash Bloom filter of at most 16 MB: no false negatives and few false positives."""

    MAX_BITS = 27

    def __init__(self, index_bits: int, bitmap: np.ndarray):
        self._mask = (1 << index_bits) - 1
        self._slots = bitmap

    @classmethod
    def bits_for(cls, num_items: int) -> int:
        """Return the number of low-order hash bits to use for a set of `num_items` hashes."""
        return min(num_items.bit_length() + 11, cls.MAX_BITS)

    @classmethod
    def of(cls, hashes: np.ndarray) -> "HashFilter":
        """Build a filter from an in-memory array of hashes."""
        index_bits = cls.bits_for(len(hashes))
        bitmap = np.zeros(1 << index_bits, bool)
        bitmap[hashes.view(np.int64) & ((1 << index_bits) - 1)] = True
        return cls(index_bits, np.packbits(bitmap, bitorder="little"))

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that might be in the set."""
        slots = hashes.view(np.int64) & self._mask
        return ((self._slots[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1).view(
            bool
        )
