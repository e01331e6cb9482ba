"""Partition and sort fact tables for partition pruning by date and data skipping by product or seller."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.orders import PURCHASE_MONTH
from marketmill.functions.sql import literal
from marketmill.sources.tables import StoredTable

MONTH_COLUMN = "purchase_month"


def with_purchase_month(fact_df: DataFrame) -> DataFrame:
    return fact_df.selectExpr("*", f"{PURCHASE_MONTH} AS {MONTH_COLUMN}")


def rebalance_by_month(fact_df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Rebalance and sort a fact table for a write partitioned by month. Skewed months are split across files."""
    return (
        with_purchase_month(fact_df)
        .hint("rebalance", MONTH_COLUMN)
        .sortWithinPartitions(MONTH_COLUMN, *sort_columns)
    )


class PartitionedLineFact:
    """The line item fact table, partitioned by purchase month, with each file sorted by product and then seller."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, partition_by=[MONTH_COLUMN])

    def replace(self, items_df: DataFrame) -> None:
        self._table.replace(rebalance_by_month(items_df, ["product_id", "seller_id"]))

    def read(self) -> DataFrame:
        """Return all line items, including those with no purchase date."""
        return self._table.read().drop(MONTH_COLUMN)

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return line items purchased in the inclusive date range, scanning only the matching month partitions."""
        partition_filter = f"{MONTH_COLUMN} BETWEEN {literal(start_date.replace(day=1))} AND {literal(end_date)}"
        date_filter = (
            f"purchase_date BETWEEN {literal(start_date)} AND {literal(end_date)}"
        )
        return (
            self._table.read()
            .filter(f"{partition_filter} AND {date_filter}")
            .drop(MONTH_COLUMN)
        )
