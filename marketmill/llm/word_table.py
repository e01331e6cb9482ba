"""Compute an expensive function once per distinct word of a corpus, and join the results back by position.

A shuffle join on every word occurrence would move several times the size of the corpus. Instead, a lookup table of
bounded size is broadcast to every task, so the texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from marketmill.functions.sql import named_columns
from marketmill.llm.documents import map_texts, text
from marketmill.llm.workspace import Workspace

TABLE_BYTES = 8 * 2**20

# Longer words rarely recur and would take up table space needed for many that do.
_MAX_LOOKUP_WORD_LENGTH = 256

ArrayTransform = Callable[[pa.Array], pa.Array]


def build_word_lookup(
    docs: DataFrame,
    tokenize: ArrayTransform,
    compute: ArrayTransform,
    value_type: str,
    table_bytes: int,
) -> ArrayTransform:
    """Return a cached version of ``compute`` for tasks on ``docs``. ``tokenize`` splits texts into a flat word array.

    Words are counted over the whole corpus. Those that occur in multiple batches are precomputed and broadcast, in
    descending order of batch count, up to ``table_bytes``. Any other word is computed once per batch that contains it,
    so the size limit does not affect the results.
    """
    batch_words = map_texts(
        docs.select(text()),
        "text string",
        lambda batch: [pc.unique(tokenize(batch["text"]))],
    )
    with Workspace() as workspace:
        counts = (
            batch_words.filter(octet_length("text") <= _MAX_LOOKUP_WORD_LENGTH)
            .groupBy("text")
            .count()
        )
        recurring_words = workspace.store(
            counts.filter("count > 1").selectExpr(
                "text", "int(8 * log2(count)) AS level"
            )
        )
        frequent_words = recurring_words.filter(
            col("level") > _find_frequency_cutoff(recurring_words, table_bytes)
        )
        lookup_df = map_texts(
            frequent_words,
            f"word string, value {value_type}",
            lambda b: (b["text"], compute(b["text"])),
        )
        lookup_table = lookup_df.toArrow()
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in lookup_table.columns]
    )

    def look_up(words: pa.Array) -> pa.Array:
        cached_words, cached_values = broadcast_lookup.value
        encoded = words.dictionary_encode()
        dictionary_indices = pc.index_in(
            cached_words, encoded.dictionary.cast(cached_words.type)
        )
        hit_indices = dictionary_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(encoded.dictionary)), hit_indices)
        computed_values = compute(encoded.dictionary.take(miss_indices)).cast(
            cached_values.type
        )
        values = pa.concat_arrays(
            [cached_values.filter(dictionary_indices.is_valid()), computed_values]
        )
        return values.take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))[
                encoded.indices.to_numpy()
            ]
        )

    return look_up


def _find_frequency_cutoff(recurring_words: DataFrame, table_bytes: int) -> int:
    """Return the highest frequency level that overflows the table, or 0. A 64-bit count has at most 512 levels."""
    level_sizes = (
        recurring_words.groupBy("level")
        .agg(*named_columns(size="sum(octet_length(text) + 1)"))
        .collect()
    )
    for level, size in sorted(level_sizes, reverse=True):
        table_bytes -= size
        if table_bytes < 0:
            return level
    return 0
