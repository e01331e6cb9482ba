"""Jobs that build, partition and query the warehouse in scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.money import cast_money_to_double
from marketmill.functions.sql import named_columns
from marketmill.plans.build import (
    build_warehouse,
    get_table_inventory,
    parquet_table_names,
)
from marketmill.plans.layout import PartitionedLineFact
from marketmill.plans.models import Models
from marketmill.sources.scratch import create_scratch_folder
from marketmill.sources.warehouse import scratch_warehouse

PAYMENT_MIX_BY_WEEK = """
    SELECT week_start, primary_payment_type, count(*) AS orders, sum(payment_value) AS paid,
           avg(max_installments) AS avg_installments
    FROM fact_orders JOIN dim_date ON purchase_date = date_day
    GROUP BY week_start, primary_payment_type
"""


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and return the size of each view and table."""
    with scratch_warehouse(spark) as warehouse:
        build_warehouse(warehouse, parquet_table_names(warehouse, data_dir))
        return get_table_inventory(warehouse)


def warehouse_sql(
    spark: SparkSession, data_dir: str, statement: str = PAYMENT_MIX_BY_WEEK
) -> DataFrame:
    """Build the warehouse and run an ad hoc SQL statement against it. Defaults to the weekly payment mix query."""
    with scratch_warehouse(spark) as warehouse:
        build_warehouse(warehouse, parquet_table_names(warehouse, data_dir))
        return cast_money_to_double(warehouse.sql(statement))


def partitioned_line_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order item fact partitioned by month, overwrite it to simulate a rebuild, and return daily totals."""
    order_items_df = Models.from_folder(spark, data_dir).fact_order_items
    fact_table = PartitionedLineFact(spark, create_scratch_folder(spark))
    fact_table.replace(order_items_df)
    fact_table.replace(order_items_df)
    measures = named_columns(
        line_count="count(*)",
        products="count(DISTINCT product_id)",
        sellers="count(DISTINCT seller_id)",
        revenue="double(sum(price))",
    )
    return fact_table.read().groupBy("purchase_date").agg(*measures)
