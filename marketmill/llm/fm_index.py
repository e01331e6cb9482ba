"""A compressed word-level FM-index with batched passage search (Ferragina and Manzini, 2000)."""

from __future__ import annotations

import numpy as np

from marketmill.llm.wavelet_tree import WaveletTree
from marketmill.llm.words import counts_to_offsets, concat_ranges

_SEPARATOR = 0


def _build_suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of positive ranks by sorting on progressively longer prefixes."""
    size, prefix_length = len(ranks), 1
    while True:
        bits_per_rank = int(ranks.max()).bit_length()
        keys = np.zeros(size, np.int64)
        ranks_per_key = 63 // bits_per_rank
        for i in range(ranks_per_key):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= bits_per_rank
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        ranks = np.empty(size, np.int64)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if ranks[order[-1]] == size:
            return order
        prefix_length *= ranks_per_key


def _build_lcp_array(
    sequence: np.ndarray, suffix_array: np.ndarray, max_depth: int
) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, capped at ``max_depth``.

    The array ends with an extra zero as a sentinel.
    """
    lcp = np.zeros(len(suffix_array) + 1, np.min_scalar_type(max_depth))
    rows = np.arange(1, len(suffix_array))
    for depth in range(max_depth):
        rows = rows.compress(
            sequence[suffix_array[rows] + depth]
            == sequence[suffix_array[rows - 1] + depth]
        )
        lcp[rows] = depth + 1
    return lcp


class FMIndex:
    """An index of passages, built from their concatenated ``words`` (zero-based ids) and their ``lengths``.

    Matches are at most ``depth`` words long and never cross a passage boundary. The index stores the Burrows-Wheeler
    transform in a wavelet tree, the longest common prefix (LCP) array, and the first occurrence of each n-gram of
    ``depth`` words. The text and the suffix array are discarded.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, depth: int) -> None:
        self.depth = depth
        self._n_words = int(words.max(initial=0)) + 1
        self._n_rows = len(words) + len(lengths)
        starts = counts_to_offsets(lengths + 1)
        word_positions = concat_ranges(starts[:-1], lengths)
        symbols = np.full(self._n_rows, _SEPARATOR, np.int32)
        symbols[word_positions] = words + 1

        # Give each separator a unique rank so that suffix comparisons stop at passage boundaries.
        ranks = symbols + np.int32(len(lengths))
        ranks[starts[1:] - 1] = np.arange(1, len(lengths) + 1)
        suffix_array = _build_suffix_array(ranks)
        self._transform = WaveletTree(symbols[suffix_array - 1], self._n_words + 1)
        self._shared = _build_lcp_array(ranks, suffix_array, depth)

        ngram_counts = np.maximum(lengths - depth + 1, 0)
        ngram_starts = np.full(self._n_rows, -1, np.int32)
        ngram_starts[concat_ranges(starts[:-1], ngram_counts)] = concat_ranges(
            counts_to_offsets(lengths)[:-1], ngram_counts
        )
        first_rows = np.flatnonzero(self._shared[:-1] < depth).astype(np.int32)
        first_positions = np.minimum.reduceat(ngram_starts[suffix_array], first_rows)
        self._first_rows = first_rows[first_positions >= 0]
        self._origins = first_positions[first_positions >= 0]

    def matching_statistics(
        self, words: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute matching statistics by backward search, vectorised across passages.

        For each word, return the length of the longest match starting there, capped at ``depth``, and the position
        of that match's first occurrence in the indexed words. The position is -1 for matches shorter than ``depth``.
        """
        match_lengths = np.zeros(len(words), np.int32)
        first_positions = np.full(len(words), -1, np.int32)
        positions = counts_to_offsets(lengths)[1:]
        remaining = lengths
        intervals = np.repeat([[0], [self._n_rows]], len(lengths), axis=1)
        depths = np.zeros(len(lengths), np.int32)
        while (active := remaining > 0).any():
            positions = positions[active] - 1
            remaining = remaining[active] - 1
            intervals, depths = self._prepend(
                words[positions], intervals[:, active], depths[active]
            )
            match_lengths[positions] = depths
            is_full = depths == self.depth
            first_positions[positions[is_full]] = self._origins[
                np.searchsorted(
                    self._first_rows, intervals[0, is_full].astype(np.int32)
                )
            ]
        return match_lengths, first_positions

    def _prepend(
        self, words: np.ndarray, intervals: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prepend a word to each match, dropping trailing words until the result occurs in the index."""
        self._shorten(intervals, depths, np.flatnonzero(depths == self.depth))
        out_of_vocab = words >= self._n_words
        intervals[:, out_of_vocab], depths[out_of_vocab] = [[0], [self._n_rows]], 0
        pending = np.flatnonzero(~out_of_vocab)
        while len(pending):
            extended = self._transform.sorted_place(
                words[pending] + 1, intervals.take(pending, axis=1)
            )
            found = extended[0] < extended[1]
            intervals[:, pending[found]] = extended[:, found]
            depths[pending[found]] += 1
            pending = pending[~found & (depths[pending] > 0)]
            self._shorten(intervals, depths, pending)
        return intervals, depths

    def _shorten(
        self, intervals: np.ndarray, depths: np.ndarray, indices: np.ndarray
    ) -> None:
        """Drop the last word of the matches at ``indices``, widening their suffix array intervals in place."""
        depths[indices] -= 1
        for depth in np.unique(depths[indices]).tolist():
            at_depth = indices[depths[indices] == depth]
            boundaries = (
                np.flatnonzero(self._shared < depth)
                if depth
                else np.array([0, self._n_rows])
            )
            end_indices = np.searchsorted(
                boundaries, intervals[0, at_depth], side="right"
            )
            intervals[:, at_depth] = (
                boundaries[end_indices - 1],
                boundaries[end_indices],
            )
