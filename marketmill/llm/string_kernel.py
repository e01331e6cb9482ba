"""The gap-weighted subsequence kernel on words (Lodhi et al., 2002), and its Nyström approximation.

Two words are similar if they share characters in the same order, whether adjacent or not. Each skipped character
reduces the weight of a match, so ``idiiot`` and ``idot`` remain similar to ``idiot``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmill.llm.words import counts_to_offsets

SUBSEQUENCE_LENGTH = 3

_CODE_POINT_BITS = 21
_CHARACTERS_PER_BATCH = 2**11
_NEGLIGIBLE_COSINE = 0.02


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over subsequences that skip up to ``max_gap`` characters, weighted by ``decay`` per skipped character.

    It averages the given ``powers`` of the cosine similarity between two words' weights, which is also a valid kernel.
    Low powers generalize to spelling variants, and high powers distinguish a word from similar but harmless words.
    """

    decay: float = 0.7
    max_gap: int = 3
    powers: tuple[int, ...] = (3, 12)

    def weights(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(subsequences, rows, columns, values)``, a sparse COO matrix with one L2-normalized row per word.

        ``subsequences`` labels the columns. Words are padded with a space on each side to mark their boundaries.
        """
        code_points = np.frombuffer(
            "".join(f" {word} " for word in words).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        word_indices = np.repeat(
            np.arange(len(words)), [len(word) + 2 for word in words]
        )
        rows, codes, weights = [], [], []
        for offsets in combinations(
            range(1, SUBSEQUENCE_LENGTH + self.max_gap), SUBSEQUENCE_LENGTH - 1
        ):
            starts = np.flatnonzero(
                word_indices[: -offsets[-1]] == word_indices[offsets[-1] :]
            )
            code = code_points[starts]
            for offset in offsets:
                code = code << _CODE_POINT_BITS | code_points[starts + offset]
            rows.append(word_indices[starts])
            codes.append(code)
            weights.append(
                np.full(
                    len(starts), self.decay ** (offsets[-1] + 1 - SUBSEQUENCE_LENGTH)
                )
            )

        subsequences, columns = np.unique(np.concatenate(codes), return_inverse=True)
        flat_indices, inverse_indices = np.unique(
            np.concatenate(rows) * len(subsequences) + columns, return_inverse=True
        )
        rows, columns = np.divmod(flat_indices, len(subsequences))
        values = np.bincount(inverse_indices, np.concatenate(weights))
        return (
            subsequences,
            rows,
            columns,
            values / np.sqrt(np.bincount(rows, values**2))[rows],
        )


class Landmarks:
    """Non-empty landmark words that span the kernel feature subspace in which a model is trained."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel) -> None:
        self.words, self._kernel = list(words), kernel
        self._subsequences, rows, columns, values = kernel.weights(self.words)
        self._weights = np.zeros((len(self._subsequences), len(self.words)), np.float32)
        self._weights[columns, rows] = values

    def project(self, words: pa.Array, projection: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix of non-empty ``words`` and the landmarks by a ``projection`` vector or matrix.

        Words are sorted and processed in small batches, so that each batch has few distinct subsequences.
        """
        sort_indices = pc.sort_indices(words).to_numpy()
        sorted_words = words.take(sort_indices).to_pylist()
        projected = np.empty((len(words), *projection.shape[1:]), projection.dtype)
        word_offsets = counts_to_offsets([len(word) + 2 for word in sorted_words])[:-1]
        batch_starts = np.flatnonzero(
            np.diff(word_offsets // _CHARACTERS_PER_BATCH, prepend=-1)
        ).tolist()
        for start, end in zip(batch_starts, [*batch_starts[1:], len(words)]):
            projected[sort_indices[start:end]] = (
                self._similarities(sorted_words[start:end]) @ projection
            )
        return projected

    def _similarities(self, words: Sequence[str]) -> np.ndarray:
        subsequences, rows, columns, values = self._kernel.weights(words)
        feature_indices = np.searchsorted(self._subsequences, subsequences)
        is_shared = (
            self._subsequences.take(feature_indices, mode="clip") == subsequences
        )
        entry_mask = is_shared[columns]
        dense_weights = np.zeros((len(words), is_shared.sum()), np.float32)
        dense_weights[
            rows[entry_mask], counts_to_offsets(is_shared)[columns[entry_mask]]
        ] = values[entry_mask]
        cosines = dense_weights @ self._weights[feature_indices[is_shared]]
        # Zero out tiny cosines: their powers underflow to subnormal floats, which make arithmetic very slow.
        cosines *= cosines > _NEGLIGIBLE_COSINE
        return sum(
            _integer_power(cosines, power) for power in self._kernel.powers
        ) / len(self._kernel.powers)

    def whitening(self) -> np.ndarray:
        """Return the matrix mapping similarities to Nyström features, whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self._similarities(self.words).astype(float)
        )
        is_significant = eigenvalues > 1e-4
        return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def _integer_power(values: np.ndarray, exponent: int) -> np.ndarray:
    """Raise to a positive integer power by repeated squaring, which is much faster than general exponentiation."""
    if exponent == 1:
        return values
    even_power = _integer_power(values * values, exponent // 2)
    return even_power * values if exponent % 2 else even_power
