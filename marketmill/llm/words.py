"""Word splitting and shingling for batches of texts, using flat arrays with one offset per text."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + count - 1`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def filter_values(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Filter each list using a boolean ``mask`` over the flattened values."""
    return to_list_array(
        counts_to_offsets(mask)[counts_to_offsets(list_lengths(lists))],
        lists.flatten().filter(mask),
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's start offset."""
    joined = pc.binary_join(
        to_list_array(np.array([0, len(texts)]), texts.cast(pa.string())), ""
    )[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), counts_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Split UTF-8 ``data`` into the strings between consecutive ``offsets``, without copying it."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into non-empty words on ASCII whitespace (space, and tab through carriage return)."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    return filter_values(parts, pc.binary_length(parts.flatten()).to_numpy() > 0)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, computed once per distinct word."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    dictionary_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return dictionary_hashes[encoded.indices.to_numpy()]


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a signed 64-bit hash of every sliding window of ``ngram_size`` word hashes."""
    ngrams = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for shift in range(ngram_size):
        ngrams ^= hashes[shift : shift + len(ngrams)]
        ngrams *= _HASH_MULTIPLIER
        ngrams ^= ngrams >> np.uint64(32)
    return ngrams.view(np.int64)


def shingle_sets(texts: pa.Array, ngram_size: int) -> pa.ListArray:
    """Return the hashes of each text's distinct shingles of ``ngram_size`` words, in ascending order.

    A text with fewer words yields a single shingle of all its words, and a text without words yields none.
    """
    words = split_words(texts)
    n_words = list_lengths(words)
    starts = counts_to_offsets(np.maximum(n_words, ngram_size))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes(words.flatten())

    counts = np.maximum(n_words - ngram_size + 1, np.minimum(n_words, 1))
    shingles = ngram_hashes(padded, ngram_size)[concat_ranges(starts[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return filter_values(to_list_array(offsets, shingles), is_first_occurrence)
