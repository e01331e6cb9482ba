"""Test substring deduplication and the FM-index against brute-force reference implementations."""

import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketmill.llm.fm_index import FMIndex
from marketmill.llm.queries import read_table, repeated_passages
from marketmill.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents_df,
    replace_random_words,
    random_text,
    split_words,
)


def brute_force_duplicate_substrings(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(map(tuple, rows)), key=lambda row: (row[0] is None, row[0])
    ):
        words, duplicate_indices = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                duplicate_indices.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in duplicate_indices
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(duplicate_indices),
            deduped_text,
        )
    return [results[tuple(row)] for row in rows]


def make_edge_case_rows():
    passage = random_text(1, 70)
    long_text = random_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{random_text(seed, seed % 30)}\n{passage}  {random_text(-seed, seed % 7)}"
            for seed in range(10, 50)
        ),
        *(replace_random_words(passage, seed, 2) for seed in range(10)),
        *(" ".join(passage.split()[3 : 3 + length]) for length in (19, 20, 21)),
        *(random_text(seed, 300, vocabulary=2) for seed in range(20)),
        passage.upper(),
        "again " * 500,
        "tick tock " * 11,
        long_text,
        f"{replace_random_words(long_text, 0, 800)} {passage}",
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    return [*rows, *rows[:9], (None, f"{passage} {random_text(3, 25)}")]


@pytest.mark.parametrize(
    ("window", "shard_words"), [(20, 1_000_000), (20, 5000), (3, 20_000), (1, 20_000)]
)
def test_removed_words_match_brute_force(spark, window, shard_words):
    rows = make_edge_case_rows()
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), window, shard_words
    ).collect()
    assert Counter(
        (r.doc_id, r.n_words, r.n_removed, r.text) for r in actual
    ) == Counter(brute_force_duplicate_substrings(rows, window))
    assert all(
        sum(end - start for start, end in row.removed) == row.n_removed
        for row in actual
    )


def test_deduplicates_passage_across_texts_with_same_doc_id(spark):
    passage = random_text(1, 30)
    actual = remove_repeated_passages(
        make_documents_df(spark, [(1, f"a {passage}"), (1, f"{passage} b")])
    ).collect()
    assert sorted(row.n_removed for row in actual) == [0, 30]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, data_dir):
    expected = brute_force_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect(), 20
    )
    digests = Counter(
        (*fields, sha256(deduped_text.encode()).hexdigest())
        for *fields, deduped_text in expected
    )
    assert collect_multiset(repeated_passages(spark, data_dir)) == digests


def passages_strategy(max_word_id):
    return st.lists(
        st.lists(st.integers(0, max_word_id), max_size=25), min_size=1, max_size=6
    )


def flat(lists):
    return np.array(sum(lists, []), np.int32), np.array(list(map(len, lists)))


@settings(deadline=None, database=None)
@given(passages_strategy(2), passages_strategy(5), st.integers(1, 6))
def test_matching_statistics_match_brute_force(indexed_passages, query_passages, depth):
    first_offsets = {}
    for offset, words in zip(
        accumulate(map(len, indexed_passages), initial=0), indexed_passages
    ):
        for start in range(len(words)):
            for end in range(start + 1, min(start + depth, len(words)) + 1):
                first_offsets.setdefault(tuple(words[start:end]), offset + start)
    longest_matches = [
        max(
            (
                ngram
                for n in range(1, depth + 1)
                if (ngram := tuple(words[start : start + n])) in first_offsets
            ),
            default=(),
        )
        for words in query_passages
        for start in range(len(words))
    ]
    match_lengths, match_offsets = FMIndex(
        *flat(indexed_passages), depth
    ).matching_statistics(*flat(query_passages))
    assert match_lengths.tolist() == list(map(len, longest_matches))
    assert match_offsets.tolist() == [
        first_offsets[ngram] if len(ngram) == depth else -1 for ngram in longest_matches
    ]
