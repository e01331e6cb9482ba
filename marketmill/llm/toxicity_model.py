"""A support vector machine (SVM) that classifies sentences as toxic or non-toxic, trained on a bounded sample.

The kernel between two sentences is the sum of the subsequence kernel over all pairs of their words. A sentence's
margin is therefore a bias plus one term per word, and each term is only computed once per distinct word in a corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmill.llm.documents import iter_slices
from marketmill.llm.string_kernel import Landmarks, SubsequenceKernel
from marketmill.llm.words import (
    to_list_array,
    split_at_offsets,
    list_lengths,
    counts_to_offsets,
    list_parent_indices,
    concat_ranges,
    utf8_bytes,
)

# Margin of a sentence with no similarity to the training data. Fixed so that unfamiliar text defaults to non-toxic.
BIAS = -1.0

_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_IS_SPACE_BYTE = np.array([byte < 128 and chr(byte).isspace() for byte in range(256)])
_IS_STOP_BYTE = np.array([chr(byte) in ".!?" for byte in range(256)])

# Words and sentences that exceed these limits are split, which bounds the memory needed for each.
_WORD_BYTES, _SENTENCE_WORDS = 64, 64

# Minimum number of consecutive single letters to merge into one spelled-out word.
_MIN_SPELLED_LETTERS = 4

# Prior log odds that a word is an insult; the rate of insults in non-toxic texts relative to ordinary words; and the
# prefix length used for stemming, since words with a common prefix tend to belong to the same class.
_INSULT_LOG_ODDS = -np.log(3000)
_STRAY_INSULTS = 0.05
_STEM_LETTERS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and hyperparameters for training.

    Each class is limited to ``max_texts`` texts totaling ``max_bytes``. The non-toxic sample is ``harmless_factor``
    times as large, but its extra texts are only used to rule out words wrongly identified as insults.

    The SVM uses ``n_landmarks`` landmarks and is fitted ``n_fits`` times on at most ``max_sentences`` sentences per
    class, each time including hard negatives from the previous fit. Up to ``varied_sentences`` toxic sentences are
    also used for data augmentation. ``cost`` is the SVM's C parameter, which trades errors against margin width.
    """

    max_texts: int = 5_000
    max_bytes: int = 4 * 2**20
    harmless_factor: int = 4
    max_sentences: int = 6_000
    n_landmarks: int = 384
    n_fits: int = 3
    varied_sentences: int = 300
    cost: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()


def split_sentences(texts: pa.Array) -> pa.ListArray:
    """Split each text into sentences, each a list of lowercase words with ASCII punctuation removed.

    A sentence ends at a line break, or at ``.``, ``!`` or ``?`` followed by a space. Both ``i.d.i.o.t`` and
    ``i d i o t`` are parsed as one word. Consecutive duplicate words are collapsed.
    """
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", "\n")
    )
    is_word_byte = _IS_WORD_BYTE.take(data)
    word_bytes = data[is_word_byte]
    separator_indices = np.flatnonzero(~is_word_byte)
    stripped_offsets = separator_indices - np.arange(len(separator_indices))
    separator_bytes = data[separator_indices]
    is_space = _IS_SPACE_BYTE[separator_bytes]
    sentence_ends = stripped_offsets[
        (separator_bytes == ord("\n"))
        | (is_space & _IS_STOP_BYTE[data[separator_indices - 1]])
    ]
    word_offsets = _find_word_boundaries(
        word_bytes, stripped_offsets[is_space], sentence_ends
    )
    words = split_at_offsets(word_bytes, word_offsets)
    text_offsets = np.searchsorted(
        word_offsets, offsets - np.searchsorted(separator_indices, offsets)
    )

    keep_mask = np.ones(len(words) + 1, bool)
    keep_mask[1:-1] = pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    keep_mask[text_offsets] = True
    deduped_offsets = counts_to_offsets(keep_mask)
    sentence_offsets = np.union1d(
        [0], deduped_offsets[np.searchsorted(word_offsets, sentence_ends)]
    )
    sentence_offsets = np.sort(
        np.append(
            sentence_offsets,
            _find_splits_in_long_runs(sentence_offsets, _SENTENCE_WORDS),
        )
    )
    sentences = to_list_array(sentence_offsets, words.filter(keep_mask[:-1]))
    return to_list_array(
        np.searchsorted(sentence_offsets, deduped_offsets[text_offsets]), sentences
    )


def _find_word_boundaries(
    word_bytes: np.ndarray, space_offsets: np.ndarray, sentence_ends: np.ndarray
) -> np.ndarray:
    """Return the word boundaries in ``word_bytes``, given the offsets of the stripped spaces and sentence endings."""
    is_boundary = np.zeros(len(word_bytes) + 1, bool)
    is_boundary[0] = is_boundary[space_offsets] = True
    is_boundary[_find_boundaries_in_spelled_words(np.flatnonzero(is_boundary))] = False
    is_boundary[sentence_ends] = True
    is_char_start = np.append(word_bytes & 0xC0 != 0x80, True)
    for offset in _find_splits_in_long_runs(
        np.flatnonzero(is_boundary), _WORD_BYTES
    ).tolist():
        is_boundary[offset + is_char_start[offset : offset + 4].argmax()] = True
    return np.flatnonzero(is_boundary)


def _find_boundaries_in_spelled_words(boundaries: np.ndarray) -> np.ndarray:
    starts, ends = (
        np.flatnonzero(np.diff(np.diff(boundaries) == 1, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    is_spelled_out = ends - starts >= _MIN_SPELLED_LETTERS
    return boundaries[
        concat_ranges(starts[is_spelled_out] + 1, (ends - starts)[is_spelled_out] - 1)
    ]


def _find_splits_in_long_runs(boundaries: np.ndarray, max_length: int) -> np.ndarray:
    n_splits = (np.diff(boundaries) - 1) // max_length
    return (
        np.repeat(boundaries[:-1], n_splits) + concat_ranges(1, n_splits) * max_length
    )


def _sum_segments(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with lengths ``counts``. Segments must be non-empty."""
    return np.add.reduceat(values, counts_to_offsets(counts)[:-1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """SVM ``coefficients`` over ``landmarks``, with ``calibration`` weights that map sentence margins to text scores."""

    landmarks: Landmarks
    coefficients: np.ndarray
    calibration: np.ndarray

    def word_margins(self, words: pa.Array) -> pa.Array:
        """Return each word's contribution to the sentence margin."""
        return pa.array(self.landmarks.project(words, self.coefficients), pa.float64())

    def scores(self, texts: pa.ListArray, word_margins: np.ndarray) -> np.ndarray:
        """Return the toxicity probability of each sentence-split text, given a flat array of all word margins."""
        margins = _sum_segments(word_margins, list_lengths(texts.flatten())) + BIAS
        return _sigmoid(
            _build_calibration_features(margins, list_lengths(texts)) @ self.calibration
        )


def _build_calibration_features(
    margins: np.ndarray, n_sentences: np.ndarray
) -> np.ndarray:
    """Build per-text features: intercept, maximum sentence toxicity, and the count and fraction of toxic sentences."""
    text_indices = np.repeat(np.arange(len(n_sentences)), n_sentences)
    toxicity = np.clip(margins + 0.5, 0, 1)
    max_toxicity = np.zeros(len(n_sentences))
    toxic_counts = np.bincount(text_indices, toxicity, len(n_sentences))
    np.maximum.at(max_toxicity, text_indices, toxicity)
    return np.column_stack(
        [
            np.ones(len(max_toxicity)),
            max_toxicity,
            np.log1p(toxic_counts),
            np.sqrt(toxic_counts / np.maximum(n_sentences, 1)),
        ]
    )


class TrainingSample:
    """Labeled texts stored as sentences of dictionary-encoded words."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray) -> None:
        split_texts = pa.concat_arrays(
            [
                split_sentences(texts[batch_slice])
                for batch_slice in (slice(0), *iter_slices(texts))
            ]
        )
        encoded = split_texts.flatten().flatten().dictionary_encode()
        self.n_sentences = list_lengths(split_texts)
        self.text_of = list_parent_indices(split_texts)
        self.n_words = list_lengths(split_texts.flatten())
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.in_toxic_text = is_toxic[self.text_of]

    def sentences(self, indices: np.ndarray) -> pa.ListArray:
        word_ids = self.words[
            concat_ranges(
                counts_to_offsets(self.n_words)[indices], self.n_words[indices]
            )
        ]
        return to_list_array(
            counts_to_offsets(self.n_words[indices]), self.vocabulary.take(word_ids)
        )

    def per_sentence(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value per vocabulary entry) over the words of each sentence."""
        return _sum_segments(word_values[self.words], self.n_words)

    def uses(self, is_toxic: bool) -> np.ndarray:
        """Count each word's distinct preceding words within one class, so duplicated passages only count once."""
        word_ids = self.words[np.repeat(self.in_toxic_text == is_toxic, self.n_words)]
        previous_ids = np.roll(word_ids, 1)
        vocab_size = len(self.vocabulary)
        bigrams = np.sort(
            (previous_ids.astype(np.int64) * vocab_size + word_ids)[
                previous_ids != word_ids
            ]
        )
        return np.bincount(
            bigrams[np.diff(bigrams, prepend=-1) != 0] % vocab_size,
            minlength=vocab_size,
        )

    def blame(self, extra_negatives: pa.Array) -> np.ndarray:
        """Estimate the log odds that each word is an insult, meaning a word used almost exclusively in toxic texts.

        In a large vocabulary, some ordinary words look like insults by chance. The additional non-toxic texts in
        ``extra_negatives`` rule out these false positives and never increase a word's log odds.
        """
        toxic_counts = self.uses(True)
        nontoxic_counts = self.uses(False)
        nontoxic_total = nontoxic_counts.sum()
        initial_log_odds = self._insult_odds(
            toxic_counts, nontoxic_counts, nontoxic_total
        )
        for batch_slice in iter_slices(extra_negatives):
            extra_sample = TrainingSample(
                extra_negatives[batch_slice],
                np.zeros(batch_slice.stop - batch_slice.start, bool),
            )
            counts = extra_sample.uses(False)
            vocab_indices = (
                pc.index_in(extra_sample.vocabulary, self.vocabulary)
                .fill_null(-1)
                .to_numpy()
            )
            nontoxic_counts[vocab_indices[vocab_indices >= 0]] += counts[
                vocab_indices >= 0
            ]
            nontoxic_total += counts.sum()
        return np.minimum(
            initial_log_odds,
            self._insult_odds(toxic_counts, nontoxic_counts, nontoxic_total),
        )

    def _insult_odds(
        self, toxic_counts: np.ndarray, nontoxic_counts: np.ndarray, nontoxic_total: int
    ) -> np.ndarray:
        """Compute insult log odds. The prior is low, so a word needs several occurrences unless its stem is toxic."""
        base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + nontoxic_total + 2)
        log_likelihood_ratios = toxic_counts * np.log(
            (1 - _STRAY_INSULTS * (1 - base_rate)) / base_rate
        ) + nontoxic_counts * np.log(_STRAY_INSULTS)
        stem_ids = (
            pc.utf8_slice_codeunits(self.vocabulary, 0, _STEM_LETTERS)
            .dictionary_encode()
            .indices.to_numpy()
        )
        stem_evidence = (
            np.bincount(stem_ids, log_likelihood_ratios)[stem_ids]
            - log_likelihood_ratios
        )
        return log_likelihood_ratios + np.clip(
            stem_evidence + _INSULT_LOG_ODDS, _INSULT_LOG_ODDS, 0
        )


def fit(texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig) -> ToxicityModel:
    """Fit a model to labeled texts, which may be single sentences or whole documents.

    All sentences in a non-toxic text are labeled non-toxic. In a toxic text, the sentence with the highest insult log
    odds is labeled toxic, along with any other that probably contains an insult. If either class has no sentences,
    the model always predicts the fraction of toxic texts, smoothed with one extra non-toxic text.
    """
    is_extra = _exceeds_sample_limits(texts, ~is_toxic, config)
    extra_negatives = texts.filter(is_extra)
    texts = texts.filter(~is_extra)
    is_toxic = is_toxic[~is_extra]
    sample = TrainingSample(texts, is_toxic)
    rng = np.random.default_rng(0)
    if sample.in_toxic_text.all() or not sample.in_toxic_text.any():
        log_odds = np.log((is_toxic.sum() + 1e-9) / ((~is_toxic).sum() + 1))
        return ToxicityModel(
            Landmarks(["none"], config.kernel),
            np.zeros(1),
            np.array([log_odds, 0, 0, 0]),
        )

    insult_log_odds = sample.blame(extra_negatives)
    nontoxic_counts = sample.uses(False)
    toxic_sentences = sample.sentences(
        rng.permutation(_select_toxic_sentences(sample, insult_log_odds))[
            : config.max_sentences
        ]
    )
    insults = set(sample.vocabulary.filter(insult_log_odds > 0).to_pylist())
    augmented_positives, augmented_negatives = _augment_sentences(
        toxic_sentences[: config.varied_sentences], insults, rng
    )
    negative_indices = rng.permutation(np.flatnonzero(~sample.in_toxic_text))

    # Up to half of the landmarks are the most likely insults. The rest are non-toxic words: initially the most
    # frequent ones, then those that pushed their sentences toward a toxic prediction in the previous fit.
    landmark_ids = np.argsort(-insult_log_odds, kind="stable")[
        : min(2 * (insult_log_odds > 0).sum() + 8, config.n_landmarks // 2)
    ]
    landmarks_per_fit = (config.n_landmarks - len(landmark_ids)) // config.n_fits
    landmark_priority = nontoxic_counts.astype(float)
    hard_negatives = negative_indices[:0]
    for _ in range(config.n_fits):
        landmark_priority[landmark_ids] = 0
        landmark_ids = np.append(
            landmark_ids, _top_positive_indices(landmark_priority, landmarks_per_fit)
        )
        landmarks = Landmarks(
            sample.vocabulary.take(landmark_ids).to_pylist(), config.kernel
        )
        easy_negatives = negative_indices[~np.isin(negative_indices, hard_negatives)][
            : config.max_sentences - len(hard_negatives)
        ]
        examples = [toxic_sentences, augmented_positives], [
            sample.sentences(np.append(hard_negatives, easy_negatives)),
            augmented_negatives,
        ]
        model = _fit_svm(*examples, landmarks, config.cost)

        word_margins = model.word_margins(sample.vocabulary).to_numpy()
        margins = sample.per_sentence(word_margins) + BIAS
        landmark_priority = np.maximum(word_margins, 0) ** 2 * np.sqrt(nontoxic_counts)
        hard_negatives = np.union1d(
            hard_negatives,
            negative_indices[
                _top_positive_indices(
                    margins[negative_indices] + 1, config.max_sentences // config.n_fits
                )
            ],
        )
    return replace(
        model,
        calibration=_calibrate(
            _build_calibration_features(margins, sample.n_sentences), is_toxic
        ),
    )


def _exceeds_sample_limits(
    texts: pa.Array, class_mask: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return a mask of the texts in a class that fall beyond the cumulative text count or byte limit."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() * class_mask)
    return class_mask & (
        (np.cumsum(class_mask) > config.max_texts)
        | (cumulative_bytes > config.max_bytes)
    )


def _select_toxic_sentences(
    sample: TrainingSample, insult_log_odds: np.ndarray
) -> np.ndarray:
    sentence_scores = np.maximum.reduceat(
        insult_log_odds[sample.words], counts_to_offsets(sample.n_words)[:-1]
    )
    max_scores = np.full(len(sample.n_sentences), -np.inf)
    np.maximum.at(max_scores, sample.text_of, sentence_scores)
    return np.flatnonzero(
        sample.in_toxic_text
        & (sentence_scores >= np.minimum(max_scores[sample.text_of], 0))
    )


def _augment_sentences(
    sentences: pa.ListArray, insults: set[str], rng: np.random.Generator
) -> list[pa.ListArray]:
    """Generate examples of both classes from toxic ``sentences``, so the model learns insults rather than context.

    Each insult yields two positives: the word alone and with a letter inserted. The remaining words form a negative.
    """
    positives, negatives = [], []
    for words in sentences.to_pylist():
        for insult in sorted(insults.intersection(words)):
            position = rng.integers(1, max(len(insult), 2))
            extra_letter = (
                insult[position - 1]
                if rng.random() < 0.5
                else rng.choice(list(ascii_lowercase))
            )
            positives += [
                [insult],
                [insult[:position] + extra_letter + insult[position:]],
            ]
        if (
            remaining_words := [word for word in words if word not in insults]
        ) and remaining_words != words:
            negatives.append(remaining_words)
    return [
        pa.array(examples[: 2 * len(sentences)], sentences.type)
        for examples in (positives, negatives)
    ]


def _top_positive_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` largest positive values."""
    indices = np.argsort(-values, kind="stable")[:count]
    return indices[values[indices] > 0]


def _fit_svm(
    positives: list[pa.Array],
    negatives: list[pa.Array],
    landmarks: Landmarks,
    cost: float,
) -> ToxicityModel:
    """Fit a linear SVM on the sentences' Nystroem features, which acts as a kernel SVM on the sentences themselves."""
    sentences = pa.concat_arrays(positives + negatives)
    whitening = landmarks.whitening().astype(np.float32)
    encoded = sentences.flatten().dictionary_encode()
    word_features = landmarks.project(encoded.dictionary, whitening)

    sentence_word_ids = np.split(
        encoded.indices.to_numpy(), counts_to_offsets(list_lengths(sentences))[1:-1]
    )
    features = np.array(
        [word_features[word_ids].sum(axis=0) for word_ids in sentence_word_ids]
    )
    labels = np.repeat(
        np.float32([1, -1]), [sum(map(len, positives)), sum(map(len, negatives))]
    )
    return ToxicityModel(
        landmarks,
        whitening @ _minimize_squared_hinge(features, labels, cost),
        np.zeros(4),
    )


def _minimize_squared_hinge(
    features: np.ndarray, labels: np.ndarray, cost: float, max_steps: int = 100
) -> np.ndarray:
    """Minimize ``|w|^2 / 2 + cost * sum(max(0, 1 - y * (w @ x + BIAS))^2)`` with Newton's method."""

    def hinge_losses(candidate: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ candidate + BIAS), 0)

    def objective(candidate: np.ndarray) -> float:
        return (
            candidate @ candidate / 2
            + cost * np.square(hinge_losses(candidate), dtype=float).sum()
        )

    weights, inside_margin = np.zeros(features.shape[1], np.float32), np.ones(
        len(labels), bool
    )
    for _ in range(max_steps):
        support_vectors = features[inside_margin]
        targets = labels[inside_margin] - BIAS
        optimum = np.linalg.solve(
            support_vectors.T @ support_vectors + np.eye(len(weights)) / (2 * cost),
            targets @ support_vectors,
        )
        candidates = (
            weights + (optimum.astype(np.float32) - weights) / 2**n_halvings
            for n_halvings in range(8)
        )
        best_weights = min(candidates, key=objective)
        if objective(best_weights) > objective(weights) * (1 - 1e-4):
            break
        weights, inside_margin = best_weights, hinge_losses(best_weights) > 0
    return weights


def _calibrate(
    features: np.ndarray,
    is_toxic: np.ndarray,
    l2_penalty: float = 0.1,
    n_steps: int = 200,
) -> np.ndarray:
    """Fit a logistic regression by coordinate descent.

    Slopes are constrained to be non-negative, so more toxic sentences never lower a score.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(n_steps):
        for index, column in enumerate(features.T):
            probabilities = _sigmoid(features @ weights)
            gradient = column @ (probabilities - is_toxic) + l2_penalty * weights[index]
            weights[index] -= np.clip(
                gradient
                / (column**2 @ (probabilities * (1 - probabilities)) + l2_penalty),
                -1,
                1,
            )
            weights[1:] = np.maximum(weights[1:], 0)
    return weights
