"""Profile raw tables as ingested, to detect drift and skew before they affect a build."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.sql import identifier, literal, named_columns
from marketmill.quality.tallies import TableResolver, CountSpec, compute_counts
from marketmill.sources.scratch import create_literal_df

# An HLL sketch with 2**14 registers estimates distinct counts with a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# Tracking 1,024 values keeps the top-k count error within 0.2 percent of the row count.
TRACKED_VALUES = 1024
DOMINANT_SHARE_THRESHOLD = 0.04


def audit_keys(
    spark: SparkSession,
    resolve_table: TableResolver,
    keys_by_table: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Audit each table's declared key. Null-key rows, distinct keys and surplus duplicates sum to the row count."""
    non_null_key_specs = {
        table: CountSpec(
            table,
            " AND ".join(f"{identifier(column)} IS NOT NULL" for column in key),
            tuple(key),
        )
        for table, key in keys_by_table.items()
    }
    counts = compute_counts(
        resolve_table, [*non_null_key_specs.values(), *map(CountSpec, keys_by_table)]
    )
    audit_rows = []
    for table in keys_by_table:
        row_count = counts[CountSpec(table)].rows
        non_null = counts[non_null_key_specs[table]]
        audit_rows.append(
            (
                table,
                row_count,
                row_count - non_null.rows,
                non_null.keys,
                non_null.repeated_keys,
                non_null.rows - non_null.keys,
            )
        )
    return create_literal_df(
        spark,
        audit_rows,
        "table_name string, row_count bigint, null_key_rows bigint, distinct_keys bigint, repeated_keys bigint, "
        "surplus_rows bigint",
    )


def describe_columns(tables: Mapping[str, DataFrame], **metrics: str) -> DataFrame:
    """Return one row per table and column, aggregating ``metrics`` over ``value``, the column cast to string.

    Each table is scanned once, and only a partial aggregate per column and task is shuffled. Metrics are null
    for an empty table.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(table, column) for table, df in tables.items() for column in df.columns]
    unpivoted_dfs = []
    for table, df in tables.items():
        values_sql = ", ".join(f"string({identifier(column)})" for column in df.columns)
        offset = columns.index((table, df.columns[0]))
        unpivoted_dfs.append(
            df.selectExpr(f"posexplode(array({values_sql}))").selectExpr(
                f"pos + {offset} AS id", "col AS value"
            )
        )
    metrics_df = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("id")
        .agg(*named_columns(**metrics))
    )
    indexed_columns = [
        (column_id, *qualified_name) for column_id, qualified_name in enumerate(columns)
    ]
    columns_df = create_literal_df(
        spark, indexed_columns, "id int, table_name string, column_name string"
    )
    return columns_df.join(metrics_df, "id", "left").drop("id")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact row count, null count and max length, and approximate distinct count and top value.

    ``top_value`` and ``top_count`` are null unless that value's share of rows reaches :data:`DOMINANT_SHARE_THRESHOLD`.
    """
    profile_df = describe_columns(
        tables,
        row_count="count(*)",
        null_count="count_if(value IS NULL)",
        max_length="max(length(value))",
        distinct_values=f"hll_sketch_estimate(hll_sketch_agg(value, {DISTINCT_SKETCH_BITS}))",
        top=f"get(approx_top_k(value, 1, {TRACKED_VALUES}) FILTER (WHERE value IS NOT NULL), 0)",
    )
    dominant_sql = (
        f"if(top.count >= {literal(DOMINANT_SHARE_THRESHOLD)} * row_count, top, NULL)"
    )
    return profile_df.fillna(
        0, ["row_count", "null_count", "distinct_values"]
    ).selectExpr(
        "* EXCEPT (top)",
        f"{dominant_sql}.item AS top_value",
        f"{dominant_sql}.count AS top_count",
    )


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table, computed in a single job."""
    tagged_dfs = [
        df.selectExpr(f"{table_id} AS id")
        for table_id, df in enumerate(tables.values())
    ]
    counts = dict(reduce(DataFrame.union, tagged_dfs).groupBy("id").count().collect())
    return {table: counts.get(table_id, 0) for table_id, table in enumerate(tables)}
