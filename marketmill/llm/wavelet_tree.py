"""A Huffman-shaped wavelet tree with rank queries. Encodes a sequence within one bit per symbol of its entropy."""

from __future__ import annotations

import numpy as np

from marketmill.llm.words import counts_to_offsets

_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A sequence of symbols below ``alphabet_size``, stored as one packed bit vector per level (wavelet matrix layout).

    Level n holds bit n of each symbol's code, and symbols are stably sorted by that bit for the next level. A symbol is
    omitted from levels past the end of its code, so frequent symbols use less space and are counted in fewer steps.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        counts = np.bincount(symbols, minlength=alphabet_size)
        self._code_lengths = _huffman_lengths(np.maximum(counts, 1))
        self._codes = _assign_prefix_codes(self._code_lengths)
        self._levels, self.n_bits = [], 0

        codes = self._codes[symbols]
        for bit in range(self._code_lengths.max()):
            codes = codes[: counts[self._code_lengths > bit].sum()]
            is_set = codes & (1 << bit) != 0
            blocks = np.packbits(
                np.pad(is_set, (0, 64 - len(is_set) % 64)), bitorder="little"
            ).view("<u8")
            block_ranks = counts_to_offsets(np.bitwise_count(blocks))
            self._levels.append((blocks, block_ranks, len(codes) - block_ranks[-1]))
            self.n_bits += len(codes)
            codes = np.concatenate([codes.compress(~is_set), codes.compress(is_set)])

        leaf_starts = self._leaf_place(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )
        self._leaf_shifts = counts_to_offsets(counts)[:-1] - leaf_starts

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the entries smaller than each symbol, plus its occurrences before the given position (LF mapping).

        This is one step of a backward search. ``positions`` may have several rows, each with one entry per symbol.
        """
        return self._leaf_place(symbols, positions) + self._leaf_shifts[symbols]

    def _leaf_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position down to its symbol's leaf. Sorting by code length keeps active positions in a suffix."""
        code_lengths = self._code_lengths[symbols]
        order = np.argsort(code_lengths, kind="stable")
        codes = self._codes[symbols[order]]
        current_positions = positions.take(order, axis=-1)
        for bit, n_finished in enumerate(
            np.cumsum(np.bincount(code_lengths))[:-1].tolist()
        ):
            blocks, block_ranks, n_zeros = self._levels[bit]
            active_positions = current_positions[..., n_finished:]
            block_idx = active_positions >> 6
            rank1 = block_ranks.take(block_idx) + np.bitwise_count(
                blocks.take(block_idx) & _LOW_BITS.take(active_positions & 63)
            )
            active_positions[...] = np.where(
                codes[n_finished:] & (1 << bit),
                n_zeros + rank1,
                active_positions - rank1,
            )
        leaf_positions = np.empty_like(current_positions)
        leaf_positions[..., order] = current_positions
        return leaf_positions


def _huffman_lengths(weights: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths. Nodes that weigh no more than the next parent are all paired in one pass."""
    n_symbols = n_nodes = len(weights)
    nodes, merges = np.arange(n_symbols), []
    while len(nodes) > 1:
        order = np.argsort(weights, kind="stable")
        nodes, weights = nodes[order], weights[order]
        n_paired = (
            np.searchsorted(weights, weights[0] + weights[1], side="right") // 2 * 2
        )
        parents = n_nodes + np.arange(n_paired // 2)
        merges.append((nodes[:n_paired], parents))
        n_nodes += len(parents)
        nodes = np.append(nodes[n_paired:], parents)
        weights = np.append(
            weights[n_paired:], weights[0:n_paired:2] + weights[1:n_paired:2]
        )

    depths = np.zeros(n_nodes, np.uint8)
    for children, parents in reversed(merges):
        depths[children] = np.repeat(depths[parents] + 1, 2)
    return depths[:n_symbols]


def _assign_prefix_codes(code_lengths: np.ndarray) -> np.ndarray:
    """Assign prefix codes, least significant bit first, so that codes ending at a level sort after longer codes."""
    max_length = int(code_lengths.max())
    codes = np.zeros(len(code_lengths), np.min_scalar_type(2**max_length - 1))
    prefixes = np.zeros(1, codes.dtype)
    for bit in range(max_length):
        prefixes = np.append(prefixes, prefixes | (1 << bit))
        leaf_symbols = np.flatnonzero(code_lengths == bit + 1)
        prefixes, codes[leaf_symbols] = np.split(
            prefixes, [len(prefixes) - len(leaf_symbols)]
        )
    return codes
