"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketmill.llm.bottom_k import SimilarityConfig, cluster_texts, estimate_jaccard
from marketmill.llm.components import find_connected_components
from marketmill.llm.near_duplicates import find_near_duplicates
from marketmill.llm.queries import near_duplicate_groups, read_table
from marketmill.llm.workspace import Workspace
from marketmill.sources.scratch import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents_df,
    replace_random_words,
    random_text,
    make_shingles,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(rows):
    shingle_sets = [
        (
            doc_id,
            make_shingles(split_words((text or "").translate(ASCII_LOWERCASE_TABLE))),
        )
        for doc_id, text in rows
    ]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        n_shared = len(left_set & right_set)
        if 100 * n_shared >= 75 * (len(left_set) + len(right_set) - n_shared):
            min_id, max_id = sorted([group_ids[left_id], group_ids[right_id]])
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return Counter(
        (doc_id, len(shingles), group_ids[doc_id], doc_id == group_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )


def make_edge_case_rows():
    base_text = random_text(1, 160)
    boilerplate = random_text(2, 90)
    chain_words = random_text(3, 600).split()
    long_text = random_text(4, 40_000)
    threshold_words = random_text(5, 404).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É",
        "é",
        *(replace_random_words(base_text, seed, seed % 7) for seed in range(120)),
        *(f"{boilerplate} {random_text(100 + seed, 5 + seed)}" for seed in range(40)),
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 400, 12)),
        *(
            " ".join(threshold_words[span])
            for span in (slice(None), slice(304), slice(101, None))
        ),
        long_text,
        replace_random_words(long_text, 0, 900),
        replace_random_words(long_text, 1, 1500),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    return [
        *rows,
        *rows[:5],
        (None, base_text),
        (None, base_text),
        (2**62, random_text(6, 30)),
        (2**62, base_text),
        (-99, random_text(6, 30)),
    ]


@pytest.mark.parametrize("cell_documents", [4, 256])
def test_groups_match_brute_force(spark, cell_documents):
    rows = make_edge_case_rows()
    actual = find_near_duplicates(
        make_documents_df(spark, rows), cell_documents=cell_documents
    )
    assert collect_multiset(actual.drop("document")) == brute_force_near_duplicates(
        rows
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, data_dir):
    actual = near_duplicate_groups(spark, data_dir)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert collect_multiset(actual) == brute_force_near_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )


def test_jaccard_estimate_matches_bottom_k_definition():
    rng, k, padding = random.Random(1), 16, 99
    sets = [set(rng.sample(range(40), rng.randrange(1, 30))) for _ in range(200)]
    sketches = np.array([(sorted(values) + [padding] * k)[:k] for values in sets])
    for query_set, sketch in zip(sets[:20], sketches):
        union_sketches = [sorted(query_set | other)[:k] for other in sets]
        expected = [
            len(query_set & other & set(values)) / len(values)
            for other, values in zip(sets, union_sketches)
        ]
        assert estimate_jaccard(sketch, sketches, padding).tolist() == expected


def test_cluster_texts_merges_existing_groups():
    texts = pa.array(
        [
            random_text(1, 50),
            random_text(2, 50),
            random_text(2, 50) + " more",
            random_text(3, 50),
        ]
    )
    cluster_ids = cluster_texts(texts, np.array([7, 7, 8, 9]), SimilarityConfig())
    assert len(set(cluster_ids[:3])) == 1 and cluster_ids[3] == 3


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((1999, leaf) for leaf in range(1000, 1050)),
        (5000, 5000),
    ]
    with Workspace() as workspace:
        components = dict(
            find_connected_components(
                create_literal_df(spark, edges, "one bigint, other bigint"), workspace
            ).collect()
        )
    assert components == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 1050), 1999], 1000
    )
