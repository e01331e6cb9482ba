"""Check that sketch-based estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from marketmill.queries import customers, quality
from tests.compare import assert_same_rows, fetch_duckdb_rows


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_within_error_bounds(spark, folder):
    buyers_by_group = defaultdict(list)
    orders_sql = "SELECT month_start, customer_state, customer_unique_id AS person FROM live_orders WHERE person NOTNULL"
    for month, state, buyer_id in fetch_duckdb_rows(folder, orders_sql):
        grouping_sets = {
            "month_state": (month, state),
            "month": (month, None),
            "state": (None, state),
            "all": (None, None),
        }
        for level, key in grouping_sets.items():
            buyers_by_group[level, *key].append(buyer_id)
    rows = customers.approx_distinct_buyers(spark, folder).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(buyer_ids)) for key, buyer_ids in buyers_by_group.items()],
    )
    for row in rows:
        assert row.buyers == pytest.approx(
            len(set(buyers_by_group[row[:3]])), rel=0.03, abs=1
        )


def test_approx_quartiles_within_error_bounds(spark, folder):
    rows = customers.approx_customer_segments(spark, folder).collect()
    reference_sql = """
        SELECT customer_unique_id, order_count, lifetime_value, recency_days FROM customer_metrics
        WHERE customer_unique_id IS NOT NULL AND recency_days IS NOT NULL
    """
    assert_same_rows(
        [row[:4] for row in rows], fetch_duckdb_rows(folder, reference_sql)
    )
    quartile_size = len(rows) / 4
    tolerance = len(rows) / 1000 + 1
    by_spend = [(row.lifetime_value, row.m_score) for row in rows]
    by_recency = [(-row.recency_days, row.r_score) for row in rows]
    for scored_values in (by_spend, by_recency):
        values, scores = zip(*sorted(scored_values))
        assert list(scores) == sorted(scores) and len(set(scored_values)) == len(
            set(values)
        )
        for value, score in set(scored_values):
            assert bisect_left(values, value) + 1 <= score * quartile_size + tolerance
            assert (
                bisect_right(values, value) >= (score - 1) * quartile_size - tolerance
            )


def test_approx_column_profile_within_error_bounds(spark, folder):
    counts_by_column = defaultdict(Counter)
    for table, column, value in fetch_duckdb_rows(folder, "FROM exported_values"):
        counts_by_column[table, column][value] += 1
    rows = quality.approx_raw_profile(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(counts_by_column)
    for row in rows:
        counts = counts_by_column[row[:2]]
        assert (row.row_count, row.null_count) == (counts.total(), counts.pop(None, 0))
        assert row.max_length == max(map(len, counts))
        assert row.distinct_values == pytest.approx(len(counts), rel=0.03, abs=1)
        max_count = max(counts.values())
        tolerance = row.row_count / 200
        if max_count >= row.row_count / 20 or row.top_value is not None:
            assert counts[row.top_value] >= max_count - tolerance
            assert row.top_count == pytest.approx(counts[row.top_value], abs=tolerance)
