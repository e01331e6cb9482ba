"""Test benchmark matching against a brute-force containment check of every document-item pair."""

import re
from collections import Counter

import pytest

from marketmill.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_benchmark_matches,
)
from marketmill.llm.queries import benchmark_leaks, read_table
from marketmill.sources.scratch import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents_df,
    replace_random_words,
    random_text,
    make_shingles,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "item_id", "n_shared", "n_shingles")


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_literal_df(spark, items, "item_id bigint, text string").coalesce(2)
    )


def brute_force_overlaps(rows, items):
    def build_shingle_sets(records):
        words_by_record = {
            (key, text): re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
            for key, text in records
        }
        return [
            (key, make_shingles(words)) for (key, _), words in words_by_record.items()
        ]

    item_sets = build_shingle_sets(items)
    pairs = (
        (doc_id, item_id, len(item_set & doc_set), len(item_set))
        for doc_id, doc_set in build_shingle_sets(rows)
        for item_id, item_set in item_sets
        if item_set
    )
    return Counter(pair for pair in pairs if 100 * pair[2] >= 75 * pair[3])


@pytest.mark.parametrize("block_shingles", [1000, 10**6])
def test_benchmark_matches_equal_brute_force(spark, block_shingles):
    item_texts = [
        random_text(size, size) for size in (3, 5, 6, 8, 12, 24, 44, 100, 404, 2000)
    ]
    items = [
        *enumerate([*item_texts, *EDGE_CASE_TEXTS]),
        (4, item_texts[4]),
        (99, item_texts[4]),
        (None, item_texts[5]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *item_texts,
        *(
            f"{random_text(1, 500)} {replace_random_words(text, seed, len(text) * seed // 1000)}"
            for text in item_texts
            for seed in range(3, 15)
        ),
        *(" ".join(item_texts[8].split()[:length]) for length in (303, 304)),
        f"{random_text(2, 60_000)} ({item_texts[4].upper().replace(' ', ', ')})!",
        " ".join(item_texts),
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, item_texts[6])]
    matches = find_benchmark_matches(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        block_shingles=block_shingles,
    )
    assert collect_multiset(matches, *COLUMNS) == brute_force_overlaps(rows, items)


def test_drop_contaminated_filters_by_text_not_doc_id(spark):
    item = random_text(1, 20)
    docs = make_documents_df(
        spark,
        [
            (1, item),
            (1, "clean"),
            (None, f"see {item}"),
            (None, None),
            (2, ""),
            (2, ""),
        ],
    )
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, [(0, item)]))
    assert clean_docs.columns == docs.columns
    assert collect_multiset(clean_docs, "doc_id", "text") == {
        (1, "clean"): 1,
        (None, None): 1,
        (2, ""): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        find_benchmark_matches(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "some words")])
        ).count()
        == 0
    )
    assert (
        find_benchmark_matches(
            make_documents_df(spark, [(1, "some words")]), make_benchmark_df(spark, [])
        ).count()
        == 0
    )


def test_signature_size_grows_with_partition_up_to_limit():
    assert [ContainmentConfig().tuned_for(size) for size in (1, 4, 16, 10**6)] == [
        (1, 0),
        (3, 1),
        (9, 4),
        (32, 24),
    ]


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = brute_force_overlaps(
        rows, read_table(spark, data_dir, "benchmark").collect()
    )
    assert (
        expected
        and collect_multiset(benchmark_leaks(spark, data_dir), *COLUMNS) == expected
    )
