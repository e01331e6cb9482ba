"""End-to-end tests for the corpus pipeline. The insults and the credential are synthetic test data."""

from collections import Counter

import corpus_pipeline
from marketmill.llm import pieces
from marketmill.llm.workspace import checkpoint_result
from marketmill.sources.scratch import create_literal_df
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    replace_random_words,
    random_text,
)

ITEM = random_text(1, 30)
SECRET = "0f1e2d3c4b5a6978" * 2


def write_corpus(spark, corpus_dir, rows, labels, items):
    make_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_literal_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_literal_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def make_small_vocab_text(seed, n_words=40):
    return random_text(seed, n_words, vocabulary=60)


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    clean = [
        *((i, make_small_vocab_text(i)) for i in range(60)),
        (60, None),
        (61, ""),
        (None, make_small_vocab_text(62, 20_000)),
    ]
    toxic = [
        (i, f"{make_small_vocab_text(i, 9)} idiot. {make_small_vocab_text(-i * 7, 9)}")
        for i in range(100, 130)
    ]
    duplicates = [
        (200, make_small_vocab_text(3)),
        (201, replace_random_words(make_small_vocab_text(4), 0, 1)),
        clean[5],
    ]
    contaminated = [(300, f"{make_small_vocab_text(300)} {ITEM}")]
    secrets = [(400, f"{make_small_vocab_text(400)} token = {SECRET}")]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in clean[:60] + toxic[:25]]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        clean + toxic + duplicates + contaminated + secrets,
        labels,
        [(0, ITEM)],
    )

    redacted = [(400, f"{make_small_vocab_text(400)} token = <SECRET>")]
    remaining_by_stage = [
        duplicates + contaminated + secrets,
        contaminated + secrets,
        secrets,
        redacted,
    ]
    docs = input_docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for (name, stage), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs = checkpoint_result(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes and collect_multiset(
            docs, "doc_id", "text"
        ) == Counter(clean + remaining), name
    assert docs.filter("NOT n_chars <=> length(text)").count() == 0

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert collect_multiset(pieces.decode(encoded), "doc_id", "decoded") == Counter(
        (i, text or "") for i, text in clean + redacted
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and result.count() == 0
    )
