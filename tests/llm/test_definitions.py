"""Test queries that are expressible in SQL against their reference SQL in DuckDB."""

from collections import Counter

import duckdb
import pytest

from marketmill.llm import definitions, queries
from tests.llm.corpus import collect_multiset


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (
            queries.near_duplicate_groups,
            "documents",
            definitions.NEAR_DUPLICATE_GROUPS_SQL,
        ),
        (queries.repeated_passages, "documents", definitions.REPEATED_PASSAGES_SQL),
        (queries.nearest_vectors, "embeddings", definitions.NEAREST_VECTORS_SQL),
    ],
    ids=["near duplicates", "repeated passages", "nearest vectors"],
)
def test_query_matches_sql_definition(spark, data_dir, query, table, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        actual = query(spark, data_dir)
        assert actual.columns == expected.columns
        assert collect_multiset(actual) == Counter(expected.fetchall())
