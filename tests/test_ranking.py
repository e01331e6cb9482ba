"""Tests that distributed ranking matches a global sort regardless of partitioning and sampling."""

import random
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketmill.operators import ranking
from marketmill.operators.tiles import tile_start_offsets, with_tiles
from marketmill.session import session_options
from marketmill.sources.scratch import create_literal_df
from tests.rows import collect_as_dict


@pytest.fixture
def many_runs(spark):
    options = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_options(spark, options):
        yield


@pytest.fixture
def small_samples(monkeypatch):
    monkeypatch.setattr("marketmill.operators.tiles.SORTABLE_KEYS", 400)


@given(st.integers(0, 500), st.integers(1, 12))
def test_tile_sizes_differ_by_at_most_one_with_largest_first(num_rows, num_tiles):
    boundaries = [0, *tile_start_offsets(num_rows, num_tiles), num_rows]
    sizes = [end - start for start, end in zip(boundaries, boundaries[1:])]
    assert len(sizes) == max(min(num_rows, num_tiles), 1)
    assert sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1


@pytest.mark.parametrize(
    ("count", "tiles"), [(0, 4), (3, 4), (10, 4), (500, 7), (20_001, 4)]
)
def test_tiles_match_ntile(spark, small_samples, count, tiles):
    rng = random.Random(count)
    ids = [None, "😀", "～", *(f"{rng.random()}" for _ in range(count))][:count]
    rows = [
        (row_id, rng.choice([1] * 20 + [2]), rng.choice([None, -5, rng.randrange(99)]))
        for row_id in ids
    ]
    df = create_literal_df(spark, rows, "id string, mostly_equal int, often_null int")
    actual_df = with_tiles(df, {"a": "mostly_equal", "b": "often_null"}, "id", tiles)
    expected_df = df.selectExpr(
        "*",
        *(
            f"ntile({tiles}) OVER (ORDER BY {column} NULLS LAST, id NULLS LAST)"
            for column in df.columns[1:]
        ),
    )
    assert collect_as_dict(actual_df, "id") == collect_as_dict(expected_df, "id")


def test_tile_boundaries_support_arbitrary_strings(spark):
    ids = [None, "", "it's", "back\\", "${x}", "a\nb\0", "{0}", "😀"]
    df = create_literal_df(
        spark, [(row_id, None) for row_id in ids], "id string, value int"
    )
    id_by_tile = collect_as_dict(
        with_tiles(df, {"tile": "value"}, "id", len(ids)), "tile", "id"
    )
    assert id_by_tile == dict(enumerate([*sorted(ids[1:]), None], start=1))


def test_running_total_matches_sorted_cumulative_sum(spark, many_runs):
    rng = random.Random(3)
    rows = sorted(
        ((f"s{n}", rng.choice([5, 5, 5, -2, 40])) for n in range(600)),
        key=lambda row: (-row[1], row[0]),
    )
    df = create_literal_df(spark, rng.sample(rows, len(rows)), "id string, amount int")
    ranked_df = ranking.with_running_total(
        df, ranking.desc_by_measure("amount", "id"), "amount", "place"
    )
    totals = list(accumulate(amount for _, amount in rows))
    expected = [
        (*row, rank, total, totals[-1])
        for rank, (row, total) in enumerate(zip(rows, totals), start=1)
    ]
    assert ranked_df.orderBy("place").collect() == expected


def test_top_k_share_uses_total_of_all_non_null_labels(spark):
    df = create_literal_df(
        spark,
        [("b", 3), ("a", 3), ("c", 2), ("d", None), (None, 99)],
        "label string, amount int",
    )
    assert ranking.top_k_with_share(df, "label", "amount", 2, "place").collect() == [
        ("a", 1, 3, 3 / 8),
        ("b", 2, 3, 3 / 8),
    ]


def test_share_is_null_when_total_is_zero(spark):
    df = create_literal_df(spark, [("a", 3), ("b", -3)], "label string, amount int")
    assert collect_as_dict(
        ranking.top_k_with_share(df, "label", "amount", 5, "place"), "label", "share"
    ) == {"a": None, "b": None}
