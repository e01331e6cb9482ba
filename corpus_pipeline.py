"""Clean and tokenize a folder of raw documents for training by running the stages in :data:`STAGES`.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder that also holds ``labels`` and
``benchmark``. Every stage except the last returns rows of ``docs`` and preserves all input columns, regardless of name.
Null and empty texts pass all filters and encode to just the EOS token id. Rows are evaluated on their full text even
when their id is null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from marketmill.llm import (
    decontamination,
    near_duplicates,
    pieces,
    secret_scan,
    toxicity,
)
from marketmill.llm.queries import held_out, read_table
from marketmill.llm.workspace import Workspace, checkpoint_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the training labels and drop the documents it flags."""
    model = toxicity.train(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and deduplicate repeated rows."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No documents are dropped."""
    redacted_df = secret_scan.redact(docs, secret_scan.find_secrets(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece and return ``doc_id``, ``ids``, ``n_tokens`` and a SHA-256 of the decoded text."""
    decoded_df = pieces.round_trip(docs)
    return decoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents``. Each result is written as Parquet and read by the next stage."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return checkpoint_result(last_stage(spark, docs, sf_dir))
