"""Vectorised text hashing: 64-bit word and shingle hashes, and their MinHash signatures."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelfold.llm.batches import RaggedArray, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 permutation, in which every input bit affects every output bit."""
    values = values.astype(np.uint64, copy=False) + _HASH_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def hash_words(texts: pa.Array, split_at_punctuation: bool = False) -> RaggedArray:
    """Hash the lowercased words of each text, splitting on whitespace and optionally on punctuation."""
    lowercased = pc.utf8_lower(texts.fill_null("").cast(pa.string()))
    space_prefixed = RaggedArray.from_texts(
        pc.binary_join_element_wise("", lowercased, " ")
    )
    delimiters = (
        string.whitespace + string.punctuation * split_at_punctuation
    ).encode()
    data = np.frombuffer(
        bytearray(space_prefixed.values).translate(
            bytes.maketrans(delimiters, bytes(len(delimiters)))
        ),
        np.uint8,
    )
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    if split_at_punctuation:
        _mask_unicode_punctuation(data)
    boundaries = np.flatnonzero(np.diff(data != 0)) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read words in 8-byte chunks through an overlapping view with a 1-byte stride.
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = splitmix64(chunks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_chunks = (
        chunks[starts[word_indices] + offsets]
        & _BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    np.add.at(hashes, word_indices, splitmix64(tail_chunks + splitmix64(offsets)))
    return RaggedArray(hashes, np.searchsorted(starts, space_prefixed.offsets))


def _mask_unicode_punctuation(data: np.ndarray) -> None:
    """Zero the UTF-8 bytes of U+0080-U+00BF and U+2000-U+203F (curly quotes, dashes, special spaces) in place."""
    for prefix, length in ((b"\xc2", 2), (b"\xe2\x80", 3)):
        positions = np.flatnonzero(data == prefix[0])
        positions = positions[data[positions + len(prefix) - 1] == prefix[-1]]
        data[positions[:, None] + np.arange(length)] = 0


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words, in order. Shorter texts yield one shingle, or none if they have no words."""
    sizes = words.sizes
    starts = words.offsets[:-1] + np.arange(len(sizes)) * (width - 1)
    length = len(words.values) + len(sizes) * (width - 1)
    padded = np.zeros(length + width, np.uint64)
    padded[concat_ranges(starts, sizes)] = words.values
    rolling_hashes = padded[:length].copy()
    for step in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[step : length + step]
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return RaggedArray.from_sizes(
        splitmix64(rolling_hashes[concat_ranges(starts, counts)]), counts
    )


def to_sorted_sets(rows: RaggedArray) -> RaggedArray:
    """Sort and deduplicate the values in each row."""
    values = rows.values.copy()
    for row in np.split(values, rows.offsets[1:-1]):
        row.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[rows.offsets[:-1][rows.sizes > 0]] = True
    return RaggedArray.from_sizes(values[is_first], rows.sums(is_first))


def generate_permutation_multipliers(count: int) -> np.ndarray:
    """Generate odd 32-bit multipliers, each defining a pseudorandom permutation of well-mixed hashes."""
    return splitmix64(np.arange(count)).astype(np.uint32) | np.uint32(1)


def compute_minhashes(shingles: RaggedArray, count: int) -> np.ndarray:
    """Compute each row's MinHash signature over ``count`` permutations, one per column. Empty rows get zeros."""
    non_empty = shingles.sizes > 0
    values = shingles.values.astype(np.uint32)
    starts = shingles.offsets[:-1][non_empty]
    signatures = np.zeros((count, len(non_empty)), np.uint32)
    for minhashes, multiplier in zip(
        signatures, generate_permutation_multipliers(count), strict=True
    ):
        minhashes[non_empty] = np.minimum.reduceat(values * multiplier, starts)
    return signatures.T
