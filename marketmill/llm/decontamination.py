"""Benchmark decontamination: find test items contained in documents using size-partitioned MinHash search.

The Jaccard similarity of a short item and a long document is tiny even when the document contains the whole item.
Matching therefore uses *containment*, the fraction of the item's shingles present in the document. An item's MinHash
values are looked up among all document shingles, so each hits with probability equal to the containment, at any length.

Items are partitioned by size. Each partition has its own index, with the signature length, required hit count and
minimum document size tuned to its size range. Candidates are verified on the full shingle sets. The benchmark is sent
to the executors in blocks of bounded size, so no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from marketmill.llm.documents import (
    DOCUMENT_KEY_SCHEMA,
    document_key,
    map_texts,
    text,
    exclude_documents,
)
from marketmill.llm.words import (
    to_list_array,
    split_at_offsets,
    list_lengths,
    counts_to_offsets,
    list_parent_indices,
    concat_ranges,
    shingle_sets,
    utf8_bytes,
)
from marketmill.llm.workspace import Workspace, checkpoint_result

# Approximate number of 8-byte shingle hashes per benchmark block.
BLOCK_SHINGLES = 4_000_000

_FILTER_SLOTS = 2**22
_PUNCTUATION_AS_SPACE = np.array(
    [b if b >= 128 or chr(b).isalnum() else ord(" ") for b in range(256)], np.uint8
)
_MATCHES = f"{DOCUMENT_KEY_SCHEMA}, item_id bigint, n_shared bigint, n_shingles bigint"


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for containment search.

    A document contains an item if it has at least ``percent`` percent of the item's shingles, ignoring case and
    punctuation. A signature has at most ``signature_size`` MinHash values. The false negative rate is at most
    ``miss_chance`` for items exactly at the threshold, and zero for fully contained items.
    """

    shingle_words: int = 5
    percent: int = 75
    signature_size: int = 32
    miss_chance: float = 1e-9

    def sets(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(pc.utf8_lower(texts))
        return shingle_sets(
            split_at_offsets(_PUNCTUATION_AS_SPACE[data], offsets), self.shingle_words
        )

    def tuned_for(self, max_shingles: int) -> tuple[int, int]:
        """Return the signature length and the number of allowed misses for items of up to ``max_shingles`` shingles."""
        max_missing = max_shingles * (100 - self.percent) // 100
        p_missing = 1 - self.percent / 100
        size = min(self.signature_size, 2 * max_missing + 1)
        tail_prob = 0.0
        for n_missing in range(size, -1, -1):
            tail_prob += (
                comb(size, n_missing)
                * p_missing**n_missing
                * (1 - p_missing) ** (size - n_missing)
            )
            if tail_prob > self.miss_chance:
                break
        if min(n_missing, max_missing) == size:
            raise ValueError(f"{self} needs longer signatures for this percent")
        return size, min(n_missing, max_missing)


class SizePartition:
    """An inverted index over the signatures of similarly sized items."""

    def __init__(
        self, items: np.ndarray, sets: pa.ListArray, config: ContainmentConfig
    ) -> None:
        sizes = list_lengths(sets)
        signature_size, allowed_misses = config.tuned_for(int(sizes.max()))
        signatures = pc.list_slice(sets, 0, signature_size)
        order = np.argsort(signatures.flatten().to_numpy())
        self.values = signatures.flatten().to_numpy()[order]
        self._holders = list_parent_indices(signatures)[order]
        self._items = items
        self._hits_needed = list_lengths(signatures) - allowed_misses
        self._smallest_document = sizes.min() * config.percent / 100

    def candidates(self, probes: np.ndarray, document_size: int) -> np.ndarray:
        """Return the items with the required number of signature values in ``probes``."""
        if document_size < self._smallest_document:
            return self._items[:0]
        starts = np.searchsorted(self.values, probes)
        ends = np.searchsorted(self.values, probes, side="right")
        item_indices, hits = np.unique(
            self._holders[concat_ranges(starts, ends - starts)], return_counts=True
        )
        return self._items[item_indices[hits >= self._hits_needed[item_indices]]]


class BenchmarkIndex:
    """An index over one block of non-empty items. Item sizes within a partition differ by at most a factor of two."""

    def __init__(
        self, item_ids: pa.Array, sets: pa.ListArray, config: ContainmentConfig
    ) -> None:
        self._item_ids = item_ids
        self._containment = config
        self._sizes = list_lengths(sets)
        self._shingles = sets.flatten().to_numpy()
        self._starts = counts_to_offsets(self._sizes)
        size_classes = np.ceil(np.log2(self._sizes))
        groups = [
            np.flatnonzero(size_classes == size_class)
            for size_class in np.unique(size_classes)
        ]
        self._partitions = [
            SizePartition(items, sets.take(items), config) for items in groups
        ]
        # Most corpus shingles appear in no signature, so prefilter them with a single lookup on their low bits.
        self._filter = np.zeros(_FILTER_SLOTS, bool)
        for partition in self._partitions:
            self._filter[partition.values & (_FILTER_SLOTS - 1)] = True

    def search(self, batch: pa.RecordBatch) -> tuple:
        """Return the verified matches for a batch of documents."""
        sets = self._containment.sets(batch["text"])
        shingles = sets.flatten().to_numpy()
        offsets = counts_to_offsets(list_lengths(sets))
        probe_indices = np.flatnonzero(self._filter[shingles & (_FILTER_SLOTS - 1)])
        probes = to_list_array(
            np.searchsorted(probe_indices, offsets), shingles[probe_indices]
        )
        matches = [np.empty((3, 0), np.int64)]
        for row in np.flatnonzero(list_lengths(probes)):
            items, n_shared = self._contained(
                shingles[offsets[row] : offsets[row + 1]], probes[row].values.to_numpy()
            )
            matches.append(np.stack([np.full_like(items, row), items, n_shared]))
        rows, items, n_shared = np.concatenate(matches, axis=1)
        return (
            batch["document"].take(rows),
            self._item_ids.take(items),
            n_shared,
            self._sizes[items],
        )

    def _contained(
        self, doc_shingles: np.ndarray, probes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the items a document contains and their shared shingle counts. ``doc_shingles`` must be sorted."""
        candidates = np.concatenate(
            [
                partition.candidates(probes, len(doc_shingles))
                for partition in self._partitions
            ]
        )
        sizes = self._sizes[candidates]
        item_shingles = self._shingles[concat_ranges(self._starts[candidates], sizes)]
        is_shared = (
            doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
            == item_shingles
        )
        n_shared = np.diff(counts_to_offsets(is_shared)[counts_to_offsets(sizes)])
        meets_threshold = 100 * n_shared >= self._containment.percent * sizes
        return candidates[meets_threshold], n_shared[meets_threshold]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row for each pair of a document and a ``benchmark`` item (``item_id``, ``text``) that it contains.

    The output columns are ``doc_id``, ``item_id``, ``n_shared``, the item's ``n_shingles``, their ratio ``containment``
    and the ``document`` key. Shingles are compared by 64-bit hashes. ``block_shingles`` doesn't affect the result.

    Null texts and texts without words never match. An item shorter than a shingle matches only a document of the same
    words, since a one-word answer is not evidence of leakage. Null ids are preserved and duplicate rows are reported
    once. Texts are never truncated, other columns are ignored, and the result is empty if either input is empty.
    """

    def shingle_items(batch: pa.RecordBatch) -> tuple:
        return batch["item_id"], config.sets(batch["text"])

    def search_block(block: DataFrame) -> DataFrame:
        item_ids, sets = (column.combine_chunks() for column in block.toArrow().columns)
        index = BenchmarkIndex(item_ids, sets, config)
        return checkpoint_result(
            map_texts(docs.select(document_key(), text()), _MATCHES, index.search)
        )

    with Workspace() as workspace:
        item_texts = benchmark.select(col("item_id").cast("bigint"), text())
        items = map_texts(
            item_texts, "item_id bigint, shingles array<bigint>", shingle_items
        )
        items = workspace.store(items.filter("size(shingles) > 0").distinct())
        n_blocks = (
            items.selectExpr("sum(size(shingles))").first()[0] or 0
        ) // block_shingles + 1
        block_id = pmod(xxhash64("item_id", "shingles"), lit(n_blocks))
        matches = reduce(
            DataFrame.union,
            [search_block(items.filter(block_id == i)) for i in range(n_blocks)],
        )
    return matches.distinct().selectExpr(
        "document.doc_id",
        "item_id",
        "n_shared",
        "n_shingles",
        "n_shared / n_shingles AS containment",
        "document",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` matched by :func:`find_benchmark_matches`, preserving all columns."""
    return exclude_documents(docs, find_benchmark_matches(docs, benchmark, config))
