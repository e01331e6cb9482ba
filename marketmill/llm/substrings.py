"""Substring deduplication: remove long word sequences that occur earlier in the corpus, using one FM-index per shard.

Matching every document against every shard would be quadratic in corpus size, so the corpus is sharded by content.
The *seed* of a window is its minimizer (the minimum hash of its word n-grams), and adjacent windows with the same seed
form a *passage*. Identical windows have identical seeds, so a passage with a unique seed contains no duplicates, and
any other passage only needs to be checked in its seed's shard. Hashes are only used for routing; matching uses words.

Identical passages are aggregated before the shuffle, and only the earliest is sent to a shard. To avoid skew, windows
with a very frequent seed are partitioned individually by a hash of their words. Shard size therefore does not grow
with the number of duplicates.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketmill.functions.sql import named_columns
from marketmill.llm.documents import DOCUMENT_KEY_SCHEMA, document_key, map_texts, text
from marketmill.llm.fm_index import FMIndex
from marketmill.llm.words import (
    to_list_array,
    filter_values,
    ngram_hashes,
    list_lengths,
    counts_to_offsets,
    list_parent_indices,
    concat_ranges,
    split_words,
    word_hashes,
)
from marketmill.llm.workspace import Workspace, checkpoint_result
from marketmill.operators.joins import prepare_for_skew_join

WINDOW_WORDS = 20

# Approximate number of words per shard, before identical passages are deduplicated.
SHARD_WORDS = 1_000_000

_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>, text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position, and all windows are compared against the original input.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` intervals of word
    positions (zero-based, end exclusive), and the remaining words joined by single spaces as ``text``. ``shard_words``
    only controls task size and does not affect the result.

    Null text is treated as empty. Rows with the same id and text count as one document and get the same result. Null
    ids sort last, and different texts with the same id are ordered by hash. Texts are never truncated, other columns
    are ignored, and empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts_df = docs.select(document_key(), text())
    with Workspace() as workspace:
        schema = f"{DOCUMENT_KEY_SCHEMA}, passages array<struct<seed: bigint, start: int, n_windows: int>>"
        seeded_df = workspace.store(
            map_texts(texts_df, schema, partial(_split_passages_by_seed, window=window))
        )
        candidates_df = checkpoint_result(
            _find_candidate_passages(seeded_df, frequent=shard_words // (16 * window))
        )

    schema = f"{DOCUMENT_KEY_SCHEMA}, start int, seed bigint, words string"
    passages_df = map_texts(
        texts_df.join(candidates_df, "document"),
        schema,
        partial(_extract_passages, window=window),
    )
    matches_df = checkpoint_result(
        _find_repeats_in_shards(
            passages_df,
            _required_shard_count(candidates_df, window, shard_words),
            window,
        )
    )

    annotated_df = texts_df.join(candidates_df, "document", "left").join(
        matches_df, "document", "left"
    )
    return map_texts(
        annotated_df, _RESULT_SCHEMA, partial(_remove_repeated_windows, window=window)
    )


def _split_passages_by_seed(batch: pa.RecordBatch, window: int) -> tuple:
    """Group each document's windows into passages, starting a new passage whenever the seed position changes."""
    words = split_words(batch["text"])
    ngram_size = (window + 2) // 3
    n_words = list_lengths(words)
    hashes = ngram_hashes(word_hashes(words.flatten()), ngram_size)
    seeds = hashes[: max(len(hashes) - (window - ngram_size), 0)].copy()
    seed_offsets = np.zeros(len(seeds), np.int32)
    for shift in range(1, window - ngram_size + 1):
        shifted_hashes = hashes[shift : shift + len(seeds)]
        np.maximum(
            seed_offsets, (shifted_hashes < seeds) * np.int32(shift), out=seed_offsets
        )
        np.minimum(seeds, shifted_hashes, out=seeds)

    text_starts = counts_to_offsets(n_words)[:-1]
    n_windows = np.maximum(n_words - window + 1, 0)
    window_starts = concat_ranges(text_starts, n_windows)
    first_windows = np.flatnonzero(
        np.diff(window_starts + seed_offsets[window_starts], prepend=-1)
    )
    passage_offsets = np.searchsorted(first_windows, counts_to_offsets(n_windows))
    passages = pa.StructArray.from_arrays(
        [
            seeds[window_starts[first_windows]],
            window_starts[first_windows]
            - np.repeat(text_starts, np.diff(passage_offsets)),
            np.diff(first_windows, append=len(window_starts)),
        ],
        ["seed", "start", "n_windows"],
    )
    return batch["document"], to_list_array(passage_offsets, passages)


def _find_candidate_passages(seeded_df: DataFrame, frequent: int) -> DataFrame:
    """Collect each document's passages with a non-unique seed. Seeds seen more than ``frequent`` times become null."""
    passages_df = seeded_df.selectExpr("document", "inline(passages)")
    repeated_seeds_df = passages_df.groupBy("seed").count().filter("count > 1")
    candidate_expr = (
        f"struct(if(count > {frequent}, NULL, seed) AS seed, start, n_windows)"
    )
    matched_df = passages_df.join(
        prepare_for_skew_join(repeated_seeds_df, "seed"), "seed"
    )
    return matched_df.groupBy("document").agg(
        *named_columns(suspects=f"collect_set({candidate_expr})")
    )


def _required_shard_count(
    candidates_df: DataFrame, window: int, shard_words: int
) -> int:
    word_count_expr = (
        f"sum(if(seed IS NULL, n_windows * {window}, n_windows + {window - 1}))"
    )
    total_words = (
        candidates_df.selectExpr("inline(suspects)")
        .selectExpr(word_count_expr)
        .first()[0]
        or 0
    )
    return max(
        total_words // shard_words + 1,
        int(candidates_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _extract_passages(batch: pa.RecordBatch, window: int) -> tuple:
    """Extract the words of each candidate passage, splitting passages with a null seed into individual windows."""
    words = split_words(batch["text"])
    candidates = batch["suspects"].flatten()
    n_windows = candidates.field("n_windows").to_numpy()
    has_null_seed = candidates.field("seed").is_null().to_numpy(zero_copy_only=False)
    n_parts = np.where(has_null_seed, n_windows, 1)
    candidate_indices = np.repeat(np.arange(len(candidates)), n_parts)
    row_indices = list_parent_indices(batch["suspects"])[candidate_indices]
    starts = concat_ranges(candidates.field("start").to_numpy(), n_parts)
    lengths = np.where(has_null_seed, 1, n_windows)[candidate_indices] + window - 1
    passage_words = words.flatten().take(
        concat_ranges(
            counts_to_offsets(list_lengths(words))[row_indices] + starts, lengths
        )
    )
    passage_texts = pc.binary_join(
        to_list_array(counts_to_offsets(lengths), passage_words), " "
    )
    return (
        batch["document"].take(row_indices),
        starts,
        candidates.field("seed").take(candidate_indices),
        passage_texts,
    )


def _find_repeats_in_shards(
    passages_df: DataFrame, n_shards: int, window: int
) -> DataFrame:
    """Flag repeated windows in the earliest copy of each passage, and collect them per document as ``verdicts``."""

    def search_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            (pc.field("document", "doc_id"), "ascending"),
            (pc.field("document", "text_hash"), "ascending"),
        ]
        shard = shard.sort_by([*sort_keys, ("start", "ascending")])
        words = split_words(shard["words"].combine_chunks())
        word_ids = words.flatten().dictionary_encode().indices.to_numpy()
        lengths = list_lengths(words)
        match_lengths, match_starts = FMIndex(
            word_ids, lengths, window
        ).matching_statistics(word_ids, lengths)
        starts = concat_ranges(counts_to_offsets(lengths)[:-1], lengths - window + 1)
        repeat_flags = to_list_array(
            counts_to_offsets(lengths - window + 1),
            (match_lengths[starts] >= window) & (match_starts[starts] < starts),
        )
        return shard.select(["document", "start"]).append_column(
            "repeats", repeat_flags
        )

    return (
        passages_df.groupBy("seed", "words")
        .agg(
            *named_columns(
                earliest="min(struct(document.doc_id IS NULL AS unnumbered, document, start))"
            )
        )
        .withColumn("shard", expr(f"pmod(coalesce(seed, xxhash64(words)), {n_shards})"))
        .select("shard", "earliest.document", "earliest.start", "words")
        .groupBy("shard")
        .applyInArrow(
            search_shard, f"{DOCUMENT_KEY_SCHEMA}, start int, repeats array<boolean>"
        )
        .groupBy("document")
        .agg(*named_columns(verdicts="collect_list(struct(start, repeats))"))
    )


def _remove_repeated_windows(batch: pa.RecordBatch, window: int) -> tuple:
    """Remove repeated windows. A candidate passage missing from ``verdicts`` is a duplicate and is removed entirely."""
    words = split_words(batch["text"])
    n_words = list_lengths(words)
    text_starts = counts_to_offsets(n_words)

    def get_window_starts(passages: pa.ListArray, counts: np.ndarray) -> np.ndarray:
        return concat_ranges(
            text_starts[list_parent_indices(passages)]
            + passages.flatten().field("start").to_numpy(),
            counts,
        )

    is_repeated = np.zeros(text_starts[-1], bool)
    repeat_flags = batch["verdicts"].flatten().field("repeats")
    is_repeated[
        get_window_starts(
            batch["suspects"], batch["suspects"].flatten().field("n_windows").to_numpy()
        )
    ] = True
    is_repeated[get_window_starts(batch["verdicts"], list_lengths(repeat_flags))] = (
        repeat_flags.flatten().to_numpy(zero_copy_only=False)
    )

    window_starts = np.flatnonzero(is_repeated)
    row_indices = np.searchsorted(text_starts, window_starts, side="right") - 1
    is_interval_start = (np.diff(window_starts, prepend=0) > window) | (
        np.diff(row_indices, prepend=-1) > 0
    )
    starts = window_starts[is_interval_start]
    ends = window_starts[np.roll(is_interval_start, -1)] + window
    row_indices = row_indices[is_interval_start]
    intervals = pa.StructArray.from_arrays(
        [starts - text_starts[row_indices], ends - text_starts[row_indices]],
        ["start", "end"],
    )

    keep_mask = np.ones(len(is_repeated), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    remaining_words = filter_values(words, keep_mask)
    removed_intervals = to_list_array(
        np.searchsorted(row_indices, np.arange(len(words) + 1)), intervals
    )
    return (
        batch["document"].field("doc_id"),
        n_words,
        n_words - list_lengths(remaining_words),
        removed_intervals,
        pc.binary_join(remaining_words, " "),
    )
