"""The document schema shared by all operators, and helpers for running vectorised code over its texts.

A document table has an integer ``doc_id`` and a string ``text``. Both are nullable, and duplicate rows are allowed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Limit the text processed at once, since vectorised code needs tens of bytes of memory per input byte.
SLICE_BYTES = 2 * 2**20

DOCUMENT_KEY_SCHEMA = "document struct<doc_id: bigint, text_hash: bigint>"

BatchTransform = Callable[[pa.RecordBatch], Sequence]


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def document_key() -> Column:
    """Return the key for joining results back to their rows. It also distinguishes texts with null or duplicate ids."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("document")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on :func:`document_key`, leaving the columns unchanged."""
    key_col = unique_column_name(docs, "found")
    return docs.join(
        excluded.select(col("document").alias(key_col)),
        document_key() == col(key_col),
        "left_anti",
    )


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most :data:`SLICE_BYTES` plus one text in size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(df: DataFrame, schema: str, transform: BatchTransform) -> DataFrame:
    """Apply ``transform`` to Arrow batch slices of ``df``.

    ``df`` must have a :func:`text` column, and ``transform`` must return the columns of ``schema``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield pa.record_batch(
                    list(transform(batch[row_slice])), schema=arrow_schema
                )

    return df.mapInArrow(transform_batches, schema)
