"""Test that shards are balanced by byte size, are clustered by metadata, and contain every row exactly once."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from marketmill.llm.queries import balanced_shards
from marketmill.llm.sharding import ShardLayout, build_shard_manifest, write_shards
from marketmill.session import session_options
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents_df,
    random_text,
)


def assert_shards_balanced_and_contiguous(manifest, n_shards):
    shards = defaultdict(list)
    for row in manifest:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(n_shards))
    mean_shard_size = sum(row["size"] for row in manifest) / n_shards
    max_row_size = max(row["size"] for row in manifest)
    for rows in shards.values():
        assert abs(sum(row["size"] for row in rows) - mean_shard_size) <= max_row_size
        assert sorted(row.slot for row in rows) == list(range(len(rows)))


def test_shards_are_balanced_with_skewed_source_and_duplicate_rows(spark):
    rng = random.Random(3)
    rows = [
        (i, "é" * rng.randrange(60), rng.choice(["hot", "hot", "b", "c", None]))
        for i in range(300)
    ]
    rows += [(7, "the same row again", "hot")] * 600 + [
        (None, text, None) for text in EDGE_CASE_TEXTS
    ]
    extreme_values = expr(
        "element_at(array(double('nan'), double('inf'), -1e308, 1e308, NULL), int(doc_id % 5) + 1)"
    )
    layout = ShardLayout(["source", "n_chars", "lang", extreme_values], n_shards=7)
    manifest = build_shard_manifest(make_documents_df(spark, rows), layout).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    assert Counter(row[:3] for row in manifest) == Counter(
        (i, len(b) + 1, zlib.crc32(b)) for i, b in encoded
    )
    assert_shards_balanced_and_contiguous(manifest, 7)


def test_splits_on_widest_dimension_until_target_size(spark):
    docs = make_documents_df(spark, [(i, "nine byte", "only") for i in range(40)])
    manifest = build_shard_manifest(
        docs, ShardLayout(["source", "doc_id"], target_bytes=100)
    )
    assert collect_multiset(manifest, "doc_id", "shard") == Counter(
        (i, i // 10) for i in range(40)
    )


def test_oversized_document_leaves_some_shards_empty(spark):
    manifest = build_shard_manifest(
        make_documents_df(spark, [(1, "x" * 10**6), (2, "y")]),
        ShardLayout(["n_chars"], n_shards=4),
    ).collect()
    assert sorted(row.doc_id for row in manifest) == [1, 2] and all(
        0 <= row.shard < 4 for row in manifest
    )


def test_write_shards_preserves_rows_and_columns(spark, tmp_path):
    docs = make_documents_df(
        spark, [*((i, "text " * i) for i in range(30)), (None, None)]
    )
    write_shards(docs, ShardLayout(["n_chars"], n_shards=2), f"{tmp_path}/shards")
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/shards").drop("shard")
    ) == collect_multiset(docs.drop("shard"))


def test_large_shard_is_written_by_multiple_tasks(spark, tmp_path):
    docs = make_documents_df(
        spark, [(i, random_text(i, 200)) for i in range(200)]
    ).select("doc_id", "text")
    with session_options(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        write_shards(
            docs.repartition(4),
            ShardLayout(["doc_id"], n_shards=1),
            f"{tmp_path}/shards",
        )
    assert len(list(tmp_path.glob("shards/shard=0/*.parquet"))) > 1
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "text"
    ) == collect_multiset(docs)


def test_empty_input_returns_no_rows(spark):
    assert (
        build_shard_manifest(
            make_documents_df(spark, []), ShardLayout(["source"], n_shards=2)
        ).count()
        == 0
    )


def test_rejects_invalid_shard_count(spark):
    with pytest.raises(ValueError, match="shards"):
        build_shard_manifest(
            make_documents_df(spark, []), ShardLayout(["source"], n_shards=0)
        )


def test_sample_corpus_shards_are_balanced(spark, data_dir):
    manifest = balanced_shards(spark, data_dir)
    assert [dtype for _, dtype in manifest.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    assert_shards_balanced_and_contiguous(manifest.collect(), 16)
