"""Exact ``ntile`` over a whole table, without a global sort or full shuffle.

Spark computes an unpartitioned ``ntile`` in a single task. This module instead assigns tiles by comparing each
row with the tile boundary keys, found using Floyd-Rivest selection: sample two splitters that bracket the target
key, verify them with a count, and repeat on the range between them until it is small enough to sort.
Each iteration shrinks the range about 50x, so 100 billion rows take four iterations. Sampling only guides the
search and doesn't affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from marketmill.functions.sql import evaluate_once, literal, named_columns

# Approximate maximum number of keys to sort in a single task.
SORTABLE_KEYS = 50_000

_MAX_ITERATIONS = 30
_MAX_VALUE_SENTINEL = 2**63 - 1


class _SortKey(NamedTuple):
    value: int
    id: str | None


class _Ordering(NamedTuple):
    """Sort order by a non-null integer value, then by ID with nulls last. Both fields are SQL expressions."""

    value: str
    id: str

    def reaches(self, key: _SortKey) -> str:
        """Return a SQL predicate for rows that sort at or after ``key``. IDs are only compared to break ties."""
        id_predicate = (
            f"{self.id} IS NULL"
            if key.id is None
            else f"coalesce({self.id} >= {literal(key.id)}, true)"
        )
        return f"if({self.value} = {key.value}, {id_predicate}, {self.value} > {key.value})"


@dataclass(frozen=True)
class _SearchRange:
    """A range ``[low, high)`` of ``size`` ordered keys, with the zero-based target ``positions`` within it."""

    ordering: _Ordering
    size: int
    positions: tuple[int, ...]
    low: _SortKey | None = None
    high: _SortKey | None = None

    @property
    def stride(self) -> int:
        """Inverse sampling rate: about one in ``stride`` keys is sampled."""
        return math.ceil(self.size / SORTABLE_KEYS)

    def up_to(self, high: _SortKey | None) -> str:
        """Return a SQL predicate for rows in the range ``[self.low, high)``."""
        low_predicate = self.ordering.reaches(self.low) if self.low else "true"
        return (
            f"{low_predicate} AND NOT {self.ordering.reaches(high)}"
            if high
            else low_predicate
        )

    def sample_positions(self) -> list[int]:
        """Return the target positions if all keys are sampled, else positions four standard deviations either side."""
        margin = 0 if self.stride == 1 else 2 * math.isqrt(SORTABLE_KEYS)
        return [
            position // self.stride + offset
            for position in self.positions
            for offset in {-margin, margin}
        ]

    def narrowed(
        self, splitters: Sequence[_SortKey], counts_below: Sequence[int]
    ) -> Iterator[_SearchRange]:
        """Split the range at ``splitters`` and yield the subranges that contain a target position."""
        boundaries = [
            (self.low, 0),
            *zip(splitters, counts_below, strict=True),
            (self.high, self.size),
        ]
        for (low, start), (high, end) in pairwise(boundaries):
            if relative_positions := tuple(
                position - start
                for position in self.positions
                if start <= position < end
            ):
                yield _SearchRange(
                    self.ordering, end - start, relative_positions, low, high
                )


def _sample_splitters(
    df: DataFrame, searches: Sequence[_SearchRange], seed: int
) -> list[list[_SortKey]]:
    """Sample each search range and return the keys at its sample positions, in sorted order."""
    id_column = searches[0].ordering.id
    hash_expr = f"xxhash64({seed}, {id_column})"
    sample_exprs = ", ".join(
        f"if({search.up_to(search.high)} AND {hash_expr} % {search.stride} = 0, {search.ordering.value}, NULL)"
        for search in searches
    )
    position_arrays = ", ".join(
        f"array({', '.join(map(str, search.sample_positions()))})"
        for search in searches
    )
    splitter_rows = (
        df.selectExpr(
            f"posexplode(array({sample_exprs})) AS (search, value)",
            f"{id_column} AS id",
        )
        .filter("value IS NOT NULL")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY search ORDER BY value, id NULLS LAST) - 1 AS position",
        )
        .filter(f"array_contains(array({position_arrays})[search], position)")
        .collect()
    )
    keys: list[list[_SortKey]] = [[] for _ in searches]
    for row in sorted(splitter_rows, key=lambda row: row.position):
        keys[row.search].append(_SortKey(row.value, row.id))
    return keys


def _narrow_search_ranges(
    df: DataFrame, splitters: Mapping[_SearchRange, Sequence[_SortKey]]
) -> list[_SearchRange]:
    """Count each range's keys below its splitters in a single scan, and return the subranges to search next."""
    count_exprs = (
        ", ".join(f"count_if({search.up_to(key)})" for key in keys)
        for search, keys in splitters.items()
    )
    counts = df.selectExpr(*(f"array({exprs})" for exprs in count_exprs)).first()
    return [
        subrange
        for search, counts_below in zip(splitters, counts, strict=True)
        for subrange in search.narrowed(splitters[search], counts_below)
    ]


def _find_keys_at_positions(
    df: DataFrame, searches: Sequence[_SearchRange]
) -> Iterator[tuple[_Ordering, _SortKey]]:
    """Yield an ``(ordering, key)`` pair for each target position."""
    for seed in range(_MAX_ITERATIONS):
        if not searches:
            return
        splitters = {}
        for search, sampled_keys in zip(
            searches, _sample_splitters(df, searches, seed), strict=True
        ):
            if search.stride == 1:
                yield from ((search.ordering, key) for key in sampled_keys)
            else:
                splitters[search] = sampled_keys
        searches = _narrow_search_ranges(df, splitters) if splitters else []
    raise ValueError("The rows can't be ordered: their ids repeat")


def tile_start_offsets(num_rows: int, num_tiles: int) -> list[int]:
    """Return the zero-based start offset of each non-empty tile after the first. Larger tiles come first."""
    tile_size, remainder = divmod(num_rows, num_tiles)
    return [
        start
        for tile in range(1, num_tiles)
        if (start := tile * tile_size + min(tile, remainder)) < num_rows
    ]


def with_tiles(
    df: DataFrame, scores: Mapping[str, str], id_column: str, num_tiles: int
) -> DataFrame:
    """Add a column per entry in ``scores``, equal to ``ntile(num_tiles)`` ordered by its integer expression.

    Values sort ascending with nulls last, and the unique string ``id_column`` breaks ties. The ID is part of the
    sort key, so skewed values add no cost. ``df`` is scanned several times, so materialise it first.
    """
    scored_df = df.select(
        "*",
        *named_columns(
            **{
                score: f"coalesce({expr}, {_MAX_VALUE_SENTINEL})"
                for score, expr in scores.items()
            }
        ),
    )
    num_rows = df.count()
    start_offsets = tuple(tile_start_offsets(num_rows, num_tiles))
    searches = [
        _SearchRange(_Ordering(score, id_column), num_rows, start_offsets)
        for score in scores
        if start_offsets
    ]
    tile_exprs = dict.fromkeys(scores, "1")
    for ordering, key in _find_keys_at_positions(scored_df, searches):
        tile_exprs[ordering.value] += f" + int({ordering.reaches(key)})"
    return scored_df.selectExpr(
        *df.columns,
        evaluate_once(f"{expr} AS {score}" for score, expr in tile_exprs.items()),
    )
