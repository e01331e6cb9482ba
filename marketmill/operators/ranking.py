"""Global top-k rankings and running totals that avoid moving the whole table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    desc_nulls_last,
    isnotnull,
    row_number,
)

from marketmill.functions.money import safe_divide
from marketmill.functions.sql import named_columns
from marketmill.sources.scratch import materialize


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in ``rank_col``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def desc_by_measure(measure_col: str, label_col: str) -> list[Column]:
    """Build a sort order of ``measure_col`` descending, then ``label_col`` ascending, with nulls last in both."""
    return [desc_nulls_last(measure_col), asc_nulls_last(label_col)]


def top_k_with_share(
    df: DataFrame, label_col: str, amount_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` labels by summed ``amount_col``, with their ``share`` of the total. Ignores null labels.

    A rollup provides the grand total as an extra row alongside the top ``k``, so the input is read only once.
    """
    totals = (
        df.filter(f"{label_col} IS NOT NULL")
        .rollup(label_col)
        .agg(*named_columns(**{amount_col: f"coalesce(sum({amount_col}), 0)"}))
    )
    ranked = top_k(
        totals,
        [isnotnull(label_col), *desc_by_measure(amount_col, label_col)],
        k + 1,
        "_place",
    )
    share = safe_divide(amount_col, f"first({amount_col}) OVER (ORDER BY _place)")
    return ranked.selectExpr(
        label_col, f"_place - 1 AS {rank_col}", amount_col, f"{share} AS share"
    ).filter(f"{rank_col} > 0")


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount_col: str, rank_col: str
) -> DataFrame:
    """Add a row number as ``rank_col``, and the ``running_total`` and ``grand_total`` of a non-null ``amount_col``.

    An unpartitioned window would run in a single task. Instead, the table is range-partitioned, each partition
    is summed independently, and one offset row per partition turns the local results into global ones.
    ``order_by`` must have no ties.
    """
    # Every job resamples the range bounds, so materialize the partitions to keep them consistent across later jobs.
    partitioned = materialize(
        df.repartitionByRange(*order_by).selectExpr("*", "spark_partition_id() AS _run")
    )
    offsets = (
        partitioned.groupBy("_run")
        .agg(*named_columns(size="count(*)", subtotal=f"sum({amount_col})"))
        .selectExpr(
            "_run",
            "sum(size) OVER (ORDER BY _run) - size AS _rows_before",
            "sum(subtotal) OVER (ORDER BY _run) - subtotal AS _total_before",
            "sum(subtotal) OVER () AS grand_total",
        )
    )
    window = (
        Window.partitionBy("_run")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Safe to broadcast: there is one offset row per shuffle partition, regardless of input size.
    return (
        partitioned.withColumns(
            {
                "_row": row_number().over(window),
                "_total": F.sum(amount_col).over(window),
            }
        )
        .join(broadcast(offsets), "_run")
        .selectExpr(
            *df.columns,
            f"_rows_before + _row AS {rank_col}",
            "_total_before + _total AS running_total",
            "grand_total",
        )
    )
