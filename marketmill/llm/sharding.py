"""K-d tree sharding: shards of nearly equal byte size that each cover a compact region of the metadata space.

Each metadata column is an axis, min-max scaled to a common range; non-numeric columns are hashed first. A node that
spans several shards is split along its widest axis at the byte-weighted median. All nodes of a level are split in the
same jobs. Exact medians come from iterative histogram refinement, so the data is never sorted and the driver collects
one row per node. Ties on the axis are broken by text, id and row, so even heavily skewed values are split evenly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from marketmill.functions.sql import named_columns
from marketmill.llm.documents import doc_id, unique_column_name
from marketmill.llm.workspace import Workspace, checkpoint_result
from marketmill.sources.scratch import create_literal_df

TARGET_BYTES = 2**30

# Cap the shard count because the tree has one node per shard and is broadcast to every task.
MAX_SHARDS = 2**20

# A row's sort key on an axis: its coordinate, followed by the hashes that break ties.
_AXIS_BITS = 16
_TEXT_BITS = 10
_ID_BITS = 20
_ROW_BITS = 16
_TIE_BITS = _TEXT_BITS + _ID_BITS + _ROW_BITS
_SPLIT_KEY = f"shiftleft(get(point, axis), {_TIE_BITS}) + tie"
_HISTOGRAM_BUCKETS = 4096

# A node is identified by its first shard and spans ``n_shards`` shards. Its lower child gets half, rounded down.
_UPPER_CHILD_SHARD = "shard + int(n_shards DIV 2)"


@dataclass(frozen=True)
class ShardLayout:
    """Sharding settings: the ``dimensions`` to split on and ``n_shards``, derived from ``target_bytes`` if unset."""

    dimensions: Sequence[str | Column]
    target_bytes: int = TARGET_BYTES
    n_shards: int | None = None


def build_shard_manifest(docs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (position in the shard) for each input row.

    The size is the text's UTF-8 byte length plus one. Each split is within half a document of its target. Slots are
    consecutive from 0, in shuffled order.

    Null text is treated as empty. Null, infinite and NaN numbers map to the low end of their axis, and a null label is
    a separate category. Duplicate rows and null ids get their own slots, other columns are ignored, and empty input
    returns an empty result. Even very long texts are never split, so shards may be empty if there are few documents.
    """
    sharded = _assign_shards(
        docs,
        layout,
        struct(doc_id(), crc32(coalesce("text", lit(""))).alias("text_crc32")),
    )
    return _with_slots(sharded).select(
        "row.doc_id", "size", "row.text_crc32", "shard", "slot"
    )


def write_shards(docs: DataFrame, layout: ShardLayout, path: str) -> None:
    """Write all rows and columns of ``docs`` as Parquet to new ``<path>/shard=<n>`` partitions, in shuffled order.

    A shard that is too large for one task is written by several, with one file per task. Any existing ``shard``
    column in ``docs`` is replaced.
    """
    sharded = _assign_shards(docs, layout, struct("*").dropFields("shard"))
    order_col = unique_column_name(docs, "order")
    rebalanced = sharded.select(
        "row.*", "shard", xxhash64("tie").alias(order_col)
    ).hint("rebalance", "shard")
    rebalanced.sortWithinPartitions("shard", order_col).drop(
        order_col
    ).write.partitionBy("shard").parquet(path)


def _assign_shards(docs: DataFrame, layout: ShardLayout, payload: Column) -> DataFrame:
    """Build the tree level by level and assign each checkpointed row a ``shard``, keeping ``payload`` as ``row``."""
    points = _build_points(docs, layout.dimensions, payload).withColumn("shard", lit(0))
    n_shards = layout.n_shards
    if n_shards is None:
        n_shards = -(
            -(points.selectExpr("sum(size)").first()[0] or 1) // layout.target_bytes
        )
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"There can be 1 to {MAX_SHARDS} shards, not {n_shards}")

    nodes = {0: n_shards}
    with Workspace() as workspace:
        level_points = points.drop("row")
        while nodes := {shard: count for shard, count in nodes.items() if count > 1}:
            level_points = workspace.store(level_points)
            splits = _find_median_splits(
                level_points, _find_widest_axes(level_points, nodes)
            )
            splits_df = create_literal_df(
                docs.sparkSession,
                splits,
                "shard int, n_shards int, axis int, cut bigint",
            )
            level_points, points = _apply_splits(
                level_points, splits_df
            ), _apply_splits(points, splits_df)
            lower_children = {shard: count // 2 for shard, count in nodes.items()}
            nodes = lower_children | {
                shard + lower_count: nodes[shard] - lower_count
                for shard, lower_count in lower_children.items()
            }
    return points


def _build_points(
    docs: DataFrame, dimensions: Sequence[str | Column], payload: Column
) -> DataFrame:
    """Return each row's payload with its ``size``, scaled metadata coordinates (``point``) and tiebreaker (``tie``)."""
    if not dimensions:
        raise ValueError("Sharding needs at least one dimension")
    columns = [
        col(dimension) if isinstance(dimension, str) else dimension
        for dimension in dimensions
    ]
    values = [
        (column if isinstance(field.dataType, NumericType) else xxhash64(column)).cast(
            "double"
        )
        for column, field in zip(columns, docs.select(*columns).schema)
    ]
    tiebreaker_expr = (
        f"shiftleft(pmod(xxhash64(text), {2**_TEXT_BITS}), {_ID_BITS + _ROW_BITS})"
        f" + shiftleft(pmod(xxhash64(doc_id), {2**_ID_BITS}), {_ROW_BITS})"
        f" + pmod(xxhash64(monotonically_increasing_id()), {2**_ROW_BITS})"
    )
    finite_coordinates = array(
        *(when(F.abs(value) < float("inf"), value / 2) for value in values)
    ).alias("point")
    derived_columns = named_columns(
        size="bigint(coalesce(octet_length(text), 0)) + 1", tie=tiebreaker_expr
    )
    points = checkpoint_result(
        docs.select(payload.alias("row"), finite_coordinates, *derived_columns)
    )

    axes = [col("point")[axis] for axis in range(len(values))]
    extents = points.select(
        *(array(F.min(axis), F.max(axis) - F.min(axis)) for axis in axes)
    ).first()
    scaled_coordinates = [
        coalesce(
            floor((axis - (low or 0)) / (width or 1) * (2**_AXIS_BITS - 1)), lit(0)
        )
        for axis, (low, width) in zip(axes, extents)
    ]
    return points.withColumn("point", array(*scaled_coordinates))


def _find_widest_axes(points: DataFrame, nodes: dict[int, int]) -> list[Row]:
    """Return each non-empty node's widest ``axis``, its key range and the target bytes below the split (``wanted``)."""
    extents = (
        points.join(
            broadcast(
                create_literal_df(
                    points.sparkSession, nodes.items(), "shard int, n_shards int"
                )
            ),
            "shard",
        )
        .selectExpr("*", "posexplode(point) AS (axis, coordinate)")
        .groupBy("shard", "n_shards", "axis")
        .agg(
            *named_columns(
                low=f"min({_SPLIT_KEY})", high=f"max({_SPLIT_KEY})", total="sum(size)"
            )
        )
    )
    width_expr = f"shiftright(high, {_TIE_BITS}) - shiftright(low, {_TIE_BITS})"
    widest_axes = extents.groupBy("shard", "n_shards", "total").agg(
        *named_columns(best=f"max(struct({width_expr}, axis, low, high))")
    )
    target_bytes_expr = "total / n_shards * (n_shards DIV 2) AS wanted"
    return widest_axes.selectExpr(
        "shard", "n_shards", "best.axis", "best.low", "best.high", target_bytes_expr
    ).collect()


def _find_median_splits(points: DataFrame, search_ranges: list[Row]) -> list[tuple]:
    """Narrow each node's range to its weighted median's bucket until one key remains, then split before or after it."""
    schema = "shard int, n_shards int, axis int, low bigint, high bigint, wanted double"
    splits = []
    while search_ranges:
        histogram = (
            points.join(
                broadcast(
                    create_literal_df(points.sparkSession, search_ranges, schema)
                ),
                "shard",
            )
            .withColumn("key", expr(_SPLIT_KEY))
            .filter("key BETWEEN low AND high")
            .withColumn(
                "bucket",
                expr(f"(key - low) DIV ((high - low) DIV {_HISTOGRAM_BUCKETS} + 1)"),
            )
            .groupBy("shard", "n_shards", "axis", "wanted", "bucket")
            .agg(*named_columns(low="min(key)", high="max(key)", size="sum(size)"))
            .withColumn(
                "wanted",
                expr(
                    "wanted - (sum(size) OVER (PARTITION BY shard ORDER BY bucket) - size)"
                ),
            )
        )
        median_buckets = histogram.filter("wanted > 0 AND wanted <= size").collect()
        search_ranges = [
            (b.shard, b.n_shards, b.axis, b.low, b.high, b.wanted)
            for b in median_buckets
            if b.low < b.high
        ]
        splits += [
            (b.shard, b.n_shards, b.axis, b.low - (2 * b.wanted < b.size))
            for b in median_buckets
            if b.low == b.high
        ]
    return splits


def _apply_splits(points: DataFrame, splits: DataFrame) -> DataFrame:
    """Reassign rows above their node's split threshold to its upper child."""
    joined = points.join(broadcast(splits), "shard", "left")
    return joined.withColumn(
        "shard", expr(f"if({_SPLIT_KEY} > cut, {_UPPER_CHILD_SHARD}, shard)")
    ).select(*points.columns)


def _with_slots(sharded: DataFrame) -> DataFrame:
    """Number each shard's rows as ``slot``, salting the window key so that no task processes a whole shard."""
    n_salt_buckets = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = sharded.withColumn("order", xxhash64("tie")).withColumn(
        "run", pmod("order", lit(n_salt_buckets))
    )
    offset_expr = "sum(count) OVER (PARTITION BY shard ORDER BY run) - count AS before"
    offsets = (
        salted.groupBy("shard", "run").count().selectExpr("shard", "run", offset_expr)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy("order", "row")
    )
    numbered = salted.withColumn("place", row_number).join(offsets, ["shard", "run"])
    return numbered.selectExpr("*", "before + place - 1 AS slot")
