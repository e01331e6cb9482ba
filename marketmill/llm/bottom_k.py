"""Bottom-k sketches for pruning candidate pairs and clustering a bounded set of texts within a single task."""

from __future__ import annotations

from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmill.llm.words import (
    list_lengths,
    counts_to_offsets,
    concat_ranges,
    shingle_sets,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts are near-duplicates if the Jaccard similarity of their shingle sets is at least ``percent`` percent.
    A sketch holds the ``sketch_size`` smallest shingle hashes of a text. The sketch filter's false negative rate is
    at most ``miss_chance`` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(f"{self} needs a percent from 1 to 100 and positive sizes")

    @property
    def tolerated_differences(self) -> int:
        """The maximum number of values in a near-duplicate pair's union sketch that may occur in only one text."""
        size = self.sketch_size
        p_mismatch = 1 - self.percent / 100
        tail_prob = 0.0
        for count in range(size, 0, -1):
            tail_prob += (
                comb(size, count)
                * p_mismatch**count
                * (1 - p_mismatch) ** (size - count)
            )
            if tail_prob > self.miss_chance:
                return count
        return 0

    def sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted shingle hashes of each text after ASCII lowercasing."""
        return shingle_sets(pc.ascii_lower(texts), self.shingle_words)


def estimate_jaccard(
    sketch: np.ndarray, candidates: np.ndarray, padding: int
) -> np.ndarray:
    """Estimate Jaccard similarities as the fraction of the union's bottom-k values present in both sketches.

    Sketches are sorted in ascending order and padded to length k with ``padding``, which exceeds every real value.
    """
    k = len(sketch)
    n_smaller = np.searchsorted(sketch, candidates)
    is_shared = (sketch[np.minimum(n_smaller, k - 1)] == candidates) & (
        candidates != padding
    )
    union_ranks = np.arange(k) + n_smaller - (np.cumsum(is_shared, axis=1) - is_shared)
    union_sizes = (
        (sketch != padding).sum()
        + (candidates != padding).sum(axis=1)
        - is_shared.sum(axis=1)
    )
    return (is_shared & (union_ranks < k)).sum(axis=1) / np.minimum(union_sizes, k)


def cluster_texts(
    texts: pa.Array, initial_labels: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Merge the clusters of near-duplicates and return the index of the most central text in each text's cluster.

    All ``texts`` must be non-empty. Pairs that are already connected are skipped; the rest are filtered by their
    union-sketch estimate and then verified on the full shingle sets. Central texts are processed first, so a single
    pass connects most of a large cluster.
    """
    sets = config.sets(texts)
    sizes = list_lengths(sets)
    starts = counts_to_offsets(sizes)[:-1]
    _, shingles, doc_freqs = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    padding = len(doc_freqs)
    positions = np.arange(config.sketch_size)
    sketches = np.where(
        positions < sizes[:, None],
        shingles.take(starts[:, None] + positions, mode="clip"),
        padding,
    )
    min_estimate = (
        config.sketch_size - config.tolerated_differences
    ) / config.sketch_size

    def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        in_text = np.zeros(padding, bool)
        in_text[shingles[starts[row] : starts[row] + sizes[row]]] = True
        cumulative_hits = counts_to_offsets(
            in_text[shingles[concat_ranges(starts[candidates], sizes[candidates])]]
        )
        n_shared = np.diff(cumulative_hits[counts_to_offsets(sizes[candidates])])
        return candidates[
            100 * n_shared
            >= config.percent * (sizes[row] + sizes[candidates] - n_shared)
        ]

    centrality_order = np.argsort(
        -np.add.reduceat(doc_freqs[shingles], starts) / sizes, kind="stable"
    )
    labels = initial_labels.copy()
    for rank, row in enumerate(centrality_order):
        remaining = centrality_order[rank + 1 :]
        remaining = remaining[labels[remaining] != labels[row]]
        if len(remaining):
            candidates = remaining[
                estimate_jaccard(sketches[row], sketches[remaining], padding)
                >= min_estimate
            ]
            labels[np.isin(labels, labels[verify_candidates(row, candidates)])] = (
                labels[row]
            )

    unique_labels, first_indices = np.unique(
        labels[centrality_order], return_index=True
    )
    return centrality_order[first_indices][np.searchsorted(unique_labels, labels)]
