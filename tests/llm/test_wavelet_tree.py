"""Test wavelet tree queries against naive counts, and tree size against the entropy bound."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marketmill.llm.wavelet_tree import WaveletTree


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2) | st.integers(0, 20), max_size=200), st.integers(1, 3)
)
def test_sorted_place_matches_naive_counts(values, margin):
    sequence = np.array(values, np.int32)
    alphabet_size = max(values, default=0) + margin
    symbols, positions = np.indices((alphabet_size, len(values) + 1)).reshape(2, -1)
    expected = [
        (sequence < symbol).sum() + (sequence[:end] == symbol).sum()
        for symbol, end in zip(symbols, positions)
    ]
    assert (
        WaveletTree(sequence, alphabet_size).sorted_place(symbols, positions).tolist()
        == expected
    )


def test_skewed_sequence_compresses_close_to_entropy():
    samples = np.random.default_rng(0).zipf(1.3, 200_000)
    _, sequence, counts = np.unique(samples, return_inverse=True, return_counts=True)
    tree = WaveletTree(sequence, len(counts))
    entropy = -counts @ np.log2(counts / len(sequence))
    assert (
        entropy
        <= tree.n_bits
        < 1.02 * entropy
        < 0.6 * len(sequence) * np.log2(len(counts))
    )
    sorted_positions = tree.sorted_place(sequence, np.arange(len(sequence)))
    assert np.array_equal(
        np.argsort(sorted_positions), np.argsort(sequence, kind="stable")
    )
