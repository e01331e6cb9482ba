"""Test the string kernel against its definition, and toxicity scoring on held-out texts. The insults are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from marketmill.llm.queries import held_out, read_table, toxicity_scores
from marketmill.llm.string_kernel import Landmarks, SubsequenceKernel
from marketmill.llm.toxicity import drop_toxic, score_toxicity, train
from marketmill.llm.toxicity_model import TrainingConfig, fit, split_sentences
from marketmill.sources.scratch import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_multiset, make_documents_df
from tests.rows import collect_as_dict

NON_TOXIC_WORDS = "you are a very kind and thoughtful person thanks for the idiom this path is worthwhile on foot".split()
TOXIC_WORDS = ["idiot", "worthless", "pathetic"]


def make_sentence(rng, *extra_words):
    words = [*rng.sample(NON_TOXIC_WORDS, 7), *extra_words]
    return " ".join(rng.sample(words, len(words))) + "."


def test_kernel_matches_brute_force_subsequence_sum():
    kernel = SubsequenceKernel(decay=0.6, max_gap=2, powers=(1, 3))
    words = ["idiot", "idiiot", "a", "été", "banana"]

    def to_unit_vector(word):
        weights = Counter()
        for indices in combinations(range(len(word) + 2), 3):
            if (gap := indices[2] - indices[0] - 2) <= kernel.max_gap:
                weights[tuple(f" {word} "[index] for index in indices)] += (
                    kernel.decay**gap
                )
        return Counter(
            {
                key: weight / math.hypot(*weights.values())
                for key, weight in weights.items()
            }
        )

    vectors = list(map(to_unit_vector, words))
    cosines = np.array(
        [
            [sum(left[key] * right[key] for key in left) for right in vectors]
            for left in vectors
        ]
    )
    landmarks = Landmarks(words, kernel)
    features = landmarks.project(pa.array(words), landmarks.whitening())
    assert features @ features.T == pytest.approx((cosines + cosines**3) / 2, abs=1e-5)


def test_split_sentences_normalizes_punctuation_and_spacing():
    texts = [
        "You I.D.I.O.T! An i d i o t, É\nno no. No a b",
        "",
        "?! ...",
        "b",
        "é" * 40 + "x" + "é" * 30,
    ]
    assert split_sentences(pa.array(texts)).to_pylist() == [
        [["you", "idiot"], ["an", "idiot", "é"], ["no"], ["a", "b"]],
        [],
        [],
        [["b"]],
        [["é" * 32, "é" * 8 + "x" + "é" * 24, "é" * 6]],
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (i, make_sentence(rng, *[rng.choice(TOXIC_WORDS)] * (i % 2)))
        for i in range(300)
    ]
    labels = [
        *((i, i % 2) for i in range(300)),
        (0, None),
        (1, 0),
        (None, 1),
        (300, 0),
        (999, 1),
    ]
    docs = make_documents_df(spark, [*rows, rows[1], (300, None), (None, "unlabelled")])
    return train(
        docs,
        create_literal_df(spark, labels, "doc_id bigint, toxic int"),
        TrainingConfig(max_texts=120),
    )


def test_drops_obfuscated_insults_and_keeps_non_toxic_texts(spark, model):
    rng = random.Random(1)
    insult_variants = [
        "idiot",
        "IDIOT!!!",
        "i.d.i.o.t",
        "idiiot",
        "idiott",
        "worthhless",
        "worthlesss",
        "patthetic",
    ]
    long_text = " ".join(make_sentence(rng) for _ in range(5000))
    toxic = [
        *(make_sentence(rng, word) for word in insult_variants),
        "you i d i o t",
        f"{long_text} {'You pathetic idiot. ' * 50}",
    ]
    non_toxic = [
        *EDGE_CASE_TEXTS,
        long_text,
        *(make_sentence(rng) for _ in range(50)),
        "the idiom is worthwhile on this path",
    ]
    docs = make_documents_df(spark, [(None, text) for text in [*toxic, *non_toxic] * 2])
    clean_docs = drop_toxic(docs, model)
    assert clean_docs.columns == docs.columns
    assert collect_multiset(clean_docs, "text") == Counter(zip(non_toxic * 2))


@pytest.mark.parametrize(("n_witnesses", "is_blamed"), [(0, True), (20, False)])
def test_non_toxic_counterexamples_correct_spurious_word_correlation(
    n_witnesses, is_blamed
):
    rng = random.Random(2)
    toxic = [
        f"{make_sentence(rng)} You w{i} {rng.choice(TOXIC_WORDS)}." for i in range(70)
    ]
    toxic += [
        f"{make_sentence(rng)} The w{i} referee. You w{i} idiot." for i in range(30)
    ]
    non_toxic = [
        f"{make_sentence(rng)} {make_sentence(rng, f'w{i}')}" for i in range(100)
    ]
    non_toxic += [f"The w{i} referee." for i in range(n_witnesses)]
    labels = np.repeat([True, False], [len(toxic), len(non_toxic)])
    fitted_model = fit(
        pa.array(toxic + non_toxic), labels, TrainingConfig(max_texts=100)
    )
    texts = split_sentences(pa.array(["Thanks for the referee.", "You idiot."]))
    scores = fitted_model.scores(
        texts, fitted_model.word_margins(texts.flatten().flatten()).to_numpy()
    )
    assert (scores >= 0.5).tolist() == [is_blamed, True]


def test_empty_input_returns_no_rows(spark, model):
    empty_docs = make_documents_df(spark, [])
    assert empty_docs.select(score_toxicity(empty_docs, model)).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([False] * 3, 0), ([True] * 3, 0.75)]
)
def test_empty_or_single_class_training_data_gives_constant_score(labels, score):
    constant_model = fit(
        pa.array(["some text"] * len(labels), pa.string()),
        np.array(labels, bool),
        TrainingConfig(),
    )
    texts = split_sentences(pa.array(["none at all", ""]))
    margins = constant_model.word_margins(texts.flatten().flatten()).to_numpy()
    assert constant_model.scores(texts, margins) == pytest.approx([score] * 2, abs=1e-6)


def test_recall_and_specificity_on_held_out_documents(spark, data_dir):
    scored = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = collect_multiset(scored, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 19 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 0
    )


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    corpus_dir = str(data_root / "sf0.001")
    texts_only = read_table(spark, corpus_dir, "documents").drop("lang", "source")
    texts_only.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    read_table(spark, corpus_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    original_scores, retrained_scores = (
        collect_as_dict(toxicity_scores(spark, path), "doc_id", "score")
        for path in (corpus_dir, tmp_path)
    )
    assert original_scores == pytest.approx(retrained_scores, abs=1e-4)
