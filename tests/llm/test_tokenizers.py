"""Test SentencePiece IDs and token counts against the reference tokenizer libraries."""

from collections import Counter
from functools import cache
from hashlib import sha256
from operator import add

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketmill.llm import pieces, queries
from marketmill.llm.documents import map_texts, text
from marketmill.llm.token_counts import (
    DEFAULT_TOKENIZER_PATH,
    TokenCounter,
    count_tokens,
    prefix_scan,
)
from marketmill.llm.tokenizer_files import read_tokenizer
from marketmill.llm.transducer import START_STATE, Transducer
from marketmill.llm.word_table import build_word_lookup
from marketmill.llm.words import split_words
from marketmill.sources.scratch import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents_df,
    random_text,
)

FRAGMENTS = [
    *"  \n\r\t'''!.,09aAeErRsStTlLvVmd▁\xa0\x85\x1c\u0301\u0338ΣİßǅΩ漢😀½\ufffd",
    *(
        "'re",
        "'LL",
        "the",
        "ing",
        "international",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|",
    ),
    *("</s>", "<0x0A>", "\u1100\u1161\u11a8"),
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=2)), max_size=40
).map("".join)
EDGE_CASE_ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            " ",
            "a ",
            "  a",
            " " * 70 + "b",
            "a;\r\n\n b",
            "".join(FRAGMENTS),
            "ab" * 20_000,
        ]
    ),
    (50, random_text(1, 20_000)),
    (None, "It's 2,048 tokens<|endoftext|>isn't it"),
    *[(51, "the same row")] * 2,
]


@cache
def piece_model():
    return SentencePieceProcessor(model_proto=read_tokenizer(pieces.DEFAULT_MODEL_PATH))


@cache
def chunker():
    return pieces.Chunker(piece_model())


@cache
def tokenizer():
    return Tokenizer.from_buffer(read_tokenizer(DEFAULT_TOKENIZER_PATH))


@cache
def transducer():
    return Transducer(read_tokenizer(DEFAULT_TOKENIZER_PATH))


def n_tokens(sample):
    return len(tokenizer().encode(sample or "", add_special_tokens=False))


def sha256_hex(sample):
    return sha256(sample.encode()).hexdigest()


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(texts):
    actual = [
        chunker().segment(chunks.values).flatten().to_pylist()
        for chunks in chunker().chunks(pa.array(texts))
    ]
    assert actual == piece_model().encode(texts)


@pytest.mark.parametrize(("table_bytes", "begin"), [(0, False), (2**20, True)])
def test_encode_and_decode_match_sentencepiece(spark, table_bytes, begin):
    rows = EDGE_CASE_ROWS * 2
    actual = pieces.decode(
        pieces.encode(
            make_documents_df(spark, rows), begin=begin, table_bytes=table_bytes
        )
    ).collect()
    encoded = [
        (doc_id, piece_model().encode(sample or "", add_bos=begin, add_eos=True))
        for doc_id, sample in rows
    ]
    expected = Counter(
        (doc_id, tuple(ids), piece_model().decode(ids)) for doc_id, ids in encoded
    )
    assert (
        Counter((row.doc_id, tuple(row.ids), row.decoded) for row in actual) == expected
    )


def test_null_or_out_of_range_ids_decode_to_null(spark):
    rows = [(0, None), (1, []), (2, [264, None]), (3, [-1]), (4, [32_000]), (5, [264])]
    decoded = pieces.decode(create_literal_df(spark, rows, "id int, ids array<int>"))
    assert dict(decoded.select("id", "decoded").collect()) == {
        0: None,
        1: "",
        2: None,
        3: None,
        4: None,
        5: "a",
    }


def test_word_shared_across_tasks_is_computed_once(spark):
    docs = make_documents_df(spark, [(i, f"common rare{i}") for i in range(8)])

    def generate_random_values(words):
        return pa.array(np.random.default_rng().random(len(words)))

    lookup = build_word_lookup(
        docs,
        lambda texts: split_words(texts).flatten(),
        generate_random_values,
        "double",
        table_bytes=100,
    )

    def lookup_batch(batch):
        words = split_words(batch["text"]).flatten()
        return words, lookup(words)

    assert (
        map_texts(docs.select(text()), "word string, value double", lookup_batch)
        .distinct()
        .count()
        == 9
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4), st.sampled_from([1, 3, 16, 4096]))
def test_token_counts_match_reference_at_any_chunk_size(texts, chunk_bytes):
    assert TokenCounter(transducer(), chunk_bytes).count(
        pa.array(texts)
    ).tolist() == list(map(n_tokens, texts))


def test_token_counts_match_reference_for_scripts_without_spaces():
    texts = [
        f"a {('漢字のテキスト😀é' * 2000)[:length]} b"
        for length in (*range(60, 70), 18_000)
    ]
    assert TokenCounter(transducer(), 4096).count(pa.array(texts)).tolist() == list(
        map(n_tokens, texts)
    )


def test_transducer_cycles_and_emits_incrementally_on_repeating_word():
    state, _ = transducer().run(START_STATE, "anotherword" * 20)
    assert transducer().run(state, "anotherword") == (
        state,
        n_tokens("anotherword" * 9) - n_tokens("anotherword" * 8),
    )


def test_prefix_scan_resets_at_each_segment():
    positions = np.array([0, 1, 2, 3, 4, 0, 0, 1])
    assert (
        prefix_scan(list("abcdexyz"), positions, add)
        == "a ab abc abcd abcde x y yz".split()
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word-level"):
        Transducer(read_tokenizer("byte_bpe_50k.json"))


def test_token_counts_match_reference_for_edge_cases(spark):
    expected = Counter(
        (doc_id, len((sample or "").encode()), n_tokens(sample))
        for doc_id, sample in EDGE_CASE_ROWS
    )
    assert (
        collect_multiset(count_tokens(make_documents_df(spark, EDGE_CASE_ROWS)))
        == expected
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    malformed_docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert count_tokens(malformed_docs).first().n_tokens == n_tokens("a\ufffdb")


def test_empty_input_returns_no_rows(spark):
    empty_docs = make_documents_df(spark, [])
    assert (
        count_tokens(empty_docs).collect()
        == pieces.decode(pieces.encode(empty_docs)).collect()
        == []
    )


def test_sample_corpus_matches_reference_tokenizers(spark, data_root):
    corpus_dir = str(data_root / "sf0.001")
    rows = (
        queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    counts = [
        (doc_id, len(sample.encode()), n_tokens(sample)) for doc_id, sample in rows
    ]
    assert collect_multiset(queries.token_counts(spark, corpus_dir)) == Counter(
        (*row, row[2] > 2048) for row in counts
    )
    encoded = [
        (doc_id, piece_model().encode(sample, add_eos=True)) for doc_id, sample in rows
    ]
    assert collect_multiset(queries.piece_round_trip(spark, corpus_dir)) == Counter(
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(piece_model().decode(ids)),
        )
        for doc_id, ids in encoded
    )
