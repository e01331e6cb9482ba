"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on a bounded sample of labeled texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    octet_length,
    xxhash64,
)

from marketmill.llm.documents import doc_id, iter_slices, text
from marketmill.llm.string_kernel import Landmarks
from marketmill.llm.toxicity_model import (
    ToxicityModel,
    TrainingConfig,
    fit,
    split_sentences,
)
from marketmill.llm.word_table import TABLE_BYTES, build_word_lookup
from marketmill.llm.workspace import Workspace
from marketmill.operators.joins import prepare_for_skew_join
from marketmill.sources.scratch import materialize_small

THRESHOLD = 0.5


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``docs`` that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1), using only their text.

    The sample is bounded by ``config`` and selected by text hash, so it does not depend on partitioning. Texts are
    deduplicated, and count as toxic if any of their labels is toxic. Null ids and null labels are excluded.
    """
    doc_labels_df = (
        labels.filter("toxic IS NOT NULL")
        .groupBy(doc_id())
        .agg(expr("any(boolean(toxic)) AS toxic"))
    )
    texts_df = docs.select(doc_id(), text()).withColumn("text_hash", xxhash64("text"))
    with Workspace() as workspace:
        sizes_df = texts_df.select(
            "doc_id", "text_hash", octet_length("text").alias("size")
        )
        labeled = sizes_df.join(
            prepare_for_skew_join(doc_labels_df, "doc_id"), "doc_id"
        ).groupBy("text_hash", "size")
        labeled = workspace.store(
            labeled.agg(F.max("toxic").alias("toxic")).filter(
                col("size") <= config.max_bytes
            )
        )
        nontoxic_df = _limit_training_sample(
            labeled.filter("NOT toxic"), config, config.harmless_factor
        )
        sample_labels_df = materialize_small(
            _limit_training_sample(labeled.filter("toxic"), config).union(nontoxic_df)
        )
    sample_df = (
        texts_df.join(broadcast(sample_labels_df), "text_hash")
        .select("text_hash", "text", "toxic")
        .distinct()
    )
    return _fit_on_executor(sample_df, config)


def _fit_on_executor(sample_df: DataFrame, config: TrainingConfig) -> ToxicityModel:
    """Fit the model on an executor and collect only its parameters, since training needs a few hundred megabytes."""

    def fit_parameters(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("text_hash")
        model = fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config)
        params = {
            "coefficients": [model.coefficients.tolist()],
            "calibration": [model.calibration.tolist()],
        }
        return pa.table({"landmarks": [model.landmarks.words], **params})

    schema = (
        "landmarks array<string>, coefficients array<double>, calibration array<double>"
    )
    for landmarks, coefficients, calibration in (
        sample_df.groupBy().applyInArrow(fit_parameters, schema).collect()
    ):
        return ToxicityModel(
            Landmarks(landmarks, config.kernel),
            np.float32(coefficients),
            np.array(calibration),
        )
    return fit(pa.array([], pa.string()), np.array([], bool), config)


def _limit_training_sample(
    labeled_df: DataFrame, config: TrainingConfig, factor: int = 1
) -> DataFrame:
    limited_df = labeled_df.orderBy("text_hash").limit(factor * config.max_texts)
    cumulative_df = limited_df.withColumn(
        "so_far", F.sum("size").over(Window.partitionBy("toxic").orderBy("text_hash"))
    )
    return cumulative_df.filter(col("so_far") <= factor * config.max_bytes).select(
        "text_hash", "toxic"
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, table_bytes: int = TABLE_BYTES
) -> Column:
    """Return a column for ``docs`` with the probability (0 to 1) that the full ``text`` is toxic.

    The score depends only on the text. Null texts and texts with no words get the model's minimum score.
    """

    def extract_words(texts: pa.Array) -> pa.Array:
        return split_sentences(texts).flatten().flatten()

    lookup_margins = build_word_lookup(
        docs, extract_words, model.word_margins, "double", table_bytes
    )

    def score(texts: pa.Array) -> pa.Array:
        batches = (
            split_sentences(texts[batch_slice]) for batch_slice in iter_slices(texts)
        )
        scores = (
            model.scores(batch, lookup_margins(batch.flatten().flatten()).to_numpy())
            for batch in batches
        )
        return pa.array(np.concatenate([[], *scores]))

    return arrow_udf(score, "double")(text())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all columns. Rows are scored independently."""
    return docs.filter(score_toxicity(docs, model) < threshold)
