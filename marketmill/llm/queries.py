"""Predefined ``(spark, folder)`` queries that apply each operator to a full table in a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    log1p,
    octet_length,
    sha2,
    size,
    transform,
)

from marketmill.llm import pieces, secret_scan, toxicity
from marketmill.llm.decontamination import find_benchmark_matches
from marketmill.llm.documents import document_key
from marketmill.llm.near_duplicates import find_near_duplicates
from marketmill.llm.sharding import ShardLayout, build_shard_manifest
from marketmill.llm.substrings import remove_repeated_passages
from marketmill.llm.token_counts import count_tokens
from marketmill.llm.url_filter import Rule, classify_urls, is_junk_content
from marketmill.llm.vector_search import quantize, top_inner_products
from marketmill.session import apply_session_defaults
from marketmill.sources.raw import raw_path

CONTEXT_TOKENS = 2048
N_SHARDS = 16
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return apply_session_defaults(spark).read.parquet(raw_path(folder, table_name))


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return find_near_duplicates(read_table(spark, folder, "documents")).drop("document")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier 20-word passages, and hash the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    return pieces.round_trip(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(read_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark contamination by matching documents to the benchmark items they contain."""
    return find_benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).drop("document")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 size-balanced shards, partitioned by length, source and language."""
    layout = ShardLayout(
        [log1p(octet_length("text")), "source", "lang"], n_shards=N_SHARDS
    )
    return build_shard_manifest(
        read_table(spark, folder, "documents"), layout
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the amount of junk content under its path template."""
    return classify_urls(
        read_table(spark, folder, "pages"), is_junk_content("html"), URL_RULES
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's secrets: counts by kind and verdict, and full match spans as ``kind:start:end``."""
    docs = read_table(spark, folder, "documents")
    spans_by_document = secret_scan.group_spans_by_document(
        secret_scan.find_secrets(docs)
    )
    spans = coalesce("spans", array())
    base_kinds = [detector.kind for detector in secret_scan.BASE_DETECTORS]

    def count_spans(field: str, value: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    def format_spans(selected_spans: Column) -> Column:
        entries = transform(
            selected_spans,
            lambda span: concat_ws(":", span.kind, span.match_start, span.end),
        )
        return array_join(entries, ",")

    docs_with_spans = docs.select(document_key()).join(
        spans_by_document, "document", "left"
    )
    return docs_with_spans.select(
        "document.doc_id",
        *(count_spans("kind", kind) for kind in base_kinds),
        sha2(
            format_spans(F.filter(spans, lambda span: span.kind.isin(base_kinds))), 256
        ).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        *(count_spans("verdict", verdict) for verdict in ("live", "example")),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train(
        docs, read_table(spark, folder, "labels").filter(~held_out())
    )
    scored = docs.select(
        "doc_id",
        held_out().alias("held_out"),
        toxicity.score_toxicity(docs, model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th embedding, after quantizing to steps of 1/1024."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)
