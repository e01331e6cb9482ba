"""Exact top-k maximum inner product search, pruned using vector norms and partial inner products in the SVD basis.

Vectors are sorted by descending norm, and each task keeps a running top k per query. By Cauchy-Schwarz, a query can
stop early once its norm times the next vector's norm is below its k-th score. For the remaining queries, the inner
product is computed over the leading SVD components, which hold most of the energy, and the remainder is bounded by the
product of the residual norms. Exact integer scores are computed only for pairs that can still reach the top k.

Queries are sent to the tasks in blocks of bounded size, so the vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from marketmill.llm.words import (
    list_lengths,
    counts_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from marketmill.llm.workspace import Workspace, checkpoint_result

# Approximate number of values in one query block, including its running results.
BLOCK_VALUES = 2**21

# Fraction of the vectors' energy captured by the leading components.
_HEAD_ENERGY = 0.85

# Bounds are computed in doubles, then widened by this fraction of the norms' product, far above any rounding error.
_ROUNDING_TOLERANCE = 1e-9

# Chunk sizes: vectors and queries per matrix multiplication, and values gathered per exact scoring step.
_STRIP = 512
_QUERY_STRIP = 1024
_GATHERED_VALUES = 2**21

_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector_col: str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)`` as a long, or null if ``x`` is null, not finite or too large."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector_col, quantize_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    values_per_block: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's ``k`` largest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties go to the
    smaller id. ``values_per_block`` only limits memory use and doesn't change the result.

    Rows are dropped if the id or vector is null, the vector contains a null, or its norm is so large (2**31 or more)
    that scores could overflow. Vectors with fewer dimensions are zero-padded. Duplicate candidates are kept, identical
    queries are deduplicated, and different queries that share an id are ranked separately. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with Workspace() as workspace:
        vectors = workspace.store(
            _filter_valid_vectors(vectors).sortWithinPartitions(
                desc("squared_length"), "vec_id"
            )
        )
        queries = workspace.store(
            _filter_valid_vectors(queries)
            .distinct()
            .withColumn("query", monotonically_increasing_id())
        )
        n_dims = (
            vectors.select("vector")
            .union(queries.select("vector"))
            .selectExpr("max(size(vector))")
            .first()[0]
            or 1
        )
        rotation = SvdRotation.of(vectors, n_dims)

        def search_block(query_block: DataFrame) -> DataFrame:
            scan = partial(_scan, queries=query_block.toArrow(), rotation=rotation, k=k)
            candidates = vectors.mapInArrow(
                scan, "query bigint, query_id bigint, vec_id bigint, score bigint"
            )
            rank = row_number().over(
                Window.partitionBy("query").orderBy(desc("score"), "vec_id")
            )
            return checkpoint_result(
                candidates.select(
                    "query_id", rank.alias("rank"), "vec_id", "score"
                ).filter(col("rank") <= k)
            )

        n_blocks = queries.count() * (n_dims + k) // values_per_block + 1
        block_id = pmod(xxhash64("query"), lit(n_blocks))
        return reduce(
            DataFrame.union,
            [search_block(queries.filter(block_id == i)) for i in range(n_blocks)],
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = (
        "aggregate(vector, 0D, (total, x) -> total + double(x) * x) AS squared_length"
    )
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    return typed_df.selectExpr("*", squared_norm).filter(
        f"vec_id IS NOT NULL AND squared_length < {2**62}"
    )


def _to_matrix(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[list_parent_indices(vectors), concat_ranges(0, list_lengths(vectors))] = (
        vectors.flatten().to_numpy()
    )
    return matrix


@dataclass(frozen=True)
class SvdRotation:
    """An SVD basis: ``axes`` has the right singular vectors as columns; partial sums use the first ``n_leading``."""

    axes: np.ndarray
    n_leading: int

    @classmethod
    def of(cls, vectors: DataFrame, n_dims: int) -> SvdRotation:
        """Fit the rotation by summing per-partition Gram matrices and decomposing the result."""

        def compute_partial_gram(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((n_dims, n_dims))
            for batch in batches:
                matrix = _to_matrix(batch["vector"], n_dims).astype(float)
                gram += matrix.T @ matrix
            yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

        cells = (
            vectors.select("vector")
            .mapInArrow(compute_partial_gram, "cell bigint, value double")
            .groupBy("cell")
        )
        cell_sums = cells.agg(F.sum("value").alias("value")).toArrow()
        gram = np.zeros((n_dims, n_dims))
        gram.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
        axes, energy, _ = np.linalg.svd(gram, hermitian=True)
        return cls(
            axes,
            int(np.searchsorted(np.cumsum(energy), _HEAD_ENERGY * energy.sum())) + 1,
        )

    def bounding(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's norm and a reduced vector whose inner products are upper bounds on the original's.

        The reduced vector holds the leading coordinates, then the residual norm, then a rounding tolerance term.
        """
        rotated = matrix @ self.axes
        norms = np.linalg.norm(rotated, axis=1)
        residual_norms = np.linalg.norm(rotated[:, self.n_leading :], axis=1)
        return norms * (1 + _ROUNDING_TOLERANCE), np.column_stack(
            [
                rotated[:, : self.n_leading],
                residual_norms,
                norms * _ROUNDING_TOLERANCE**0.5,
            ]
        )


class TopKResults:
    """The running top ``k`` scores and ids for each query, in descending score order."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.full((n_queries, k), _NO_SCORE)
        self.ids = np.zeros((n_queries, k), np.int64)

    def admit(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth_scores = self.scores[queries, -1]
        kth_ids = self.ids[queries, -1]
        is_better = (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))
        updated_queries, n_new = np.unique(queries[is_better], return_counts=True)
        k = self.scores.shape[1]
        queries = np.concatenate([queries[is_better], np.repeat(updated_queries, k)])
        ids = np.concatenate([ids[is_better], self.ids[updated_queries].ravel()])
        scores = np.concatenate(
            [scores[is_better], self.scores[updated_queries].ravel()]
        )
        top_indices = np.lexsort([ids, ~scores, queries])[
            counts_to_offsets(n_new + k)[:-1, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )


def _scan(
    batches: Iterable[pa.RecordBatch], queries: pa.Table, rotation: SvdRotation, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's top ``k`` matches for each query in a block."""
    n_dims = len(rotation.axes)
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"].combine_chunks(), n_dims)
    query_norms, query_bounds = rotation.bounding(query_vectors)
    top_k = TopKResults(len(query_vectors), k)

    for chunk in (
        batch[start : start + _STRIP]
        for batch in batches
        for start in range(0, len(batch), _STRIP)
    ):
        ids = chunk["vec_id"].to_numpy()
        vectors = _to_matrix(chunk["vector"], n_dims)
        vector_norms, vector_bounds = rotation.bounding(vectors)
        active_queries = np.flatnonzero(
            query_norms * vector_norms.max() >= top_k.scores[:, -1]
        )
        for query_chunk in _iter_chunks(active_queries, _QUERY_STRIP):
            is_candidate = (
                query_bounds[query_chunk] @ vector_bounds.T
                >= top_k.scores[query_chunk, -1:]
            )
            for pairs in _iter_chunks(
                np.argwhere(is_candidate & (query_ids[query_chunk, None] != ids)),
                _GATHERED_VALUES // n_dims,
            ):
                query_idx = query_chunk[pairs[:, 0]]
                vector_idx = pairs[:, 1]
                top_k.admit(
                    query_idx,
                    ids[vector_idx],
                    np.einsum(
                        "ij,ij->i", query_vectors[query_idx], vectors[vector_idx]
                    ),
                )

    query_idx, rank_idx = np.nonzero(top_k.scores != _NO_SCORE)
    matches = {
        "vec_id": top_k.ids[query_idx, rank_idx],
        "score": top_k.scores[query_idx, rank_idx],
    }
    yield pa.record_batch(
        {
            "query": queries["query"].to_numpy()[query_idx],
            "query_id": query_ids[query_idx],
            **matches,
        }
    )


def _iter_chunks(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))
