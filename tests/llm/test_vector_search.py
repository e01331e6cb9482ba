"""Test top-k vector search against a brute-force reference that uses exact Python integers."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from marketmill.llm.queries import nearest_vectors, read_table
from marketmill.llm.vector_search import SvdRotation, top_inner_products
from marketmill.sources.scratch import create_literal_df
from tests.llm.corpus import collect_multiset, with_conflicting_columns


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id bigint, vector array<bigint>").coalesce(
            2
        )
    )


def brute_force_top_k(queries, candidates, k):
    results = Counter()
    for query_id, query in {(query_id, tuple(query)) for query_id, query in queries}:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1)
        )
    return results


def make_skewed_vector(rng):
    scale = 10 ** rng.uniform(0, 6)
    return [round(rng.gauss(0, scale / (1 + axis) ** 2)) for axis in range(12)]


@pytest.mark.parametrize("block_values", [500, 2**21])
def test_top_k_matches_brute_force(spark, block_values):
    rng = random.Random(5)
    edge_cases = [
        [],
        [0] * 12,
        [3],
        [2**30, 1],
        [2**30, 2],
        [2**30 - 1, 3],
        [-(2**30), 0],
        *[[10**6] * 12] * 400,
    ]
    valid_rows = list(
        enumerate(
            [*edge_cases, *(make_skewed_vector(rng) for _ in range(2500))], start=-3
        )
    )
    valid_rows += [valid_rows[3], (0, [1, 2, 3])]
    invalid_rows = [
        (9000, None),
        (9001, [10**8, None]),
        (9002, [2**40]),
        (None, [10**8] * 12),
    ]
    queries = valid_rows[:9] + valid_rows[::60] + valid_rows[-2:]
    result_df = top_inner_products(
        create_vectors_df(spark, queries + invalid_rows),
        create_vectors_df(spark, valid_rows + invalid_rows),
        5,
        block_values,
    )
    assert collect_multiset(result_df) == brute_force_top_k(queries, valid_rows, 5)


def test_upper_bounds_are_valid_and_prune_candidates(spark):
    rng = random.Random(6)
    matrix = np.array([make_skewed_vector(rng) for _ in range(300)])
    rotation = SvdRotation.of(create_vectors_df(spark, enumerate(matrix.tolist())), 12)
    _, bounding_vectors = rotation.bounding(matrix)
    upper_bounds = bounding_vectors @ bounding_vectors.T
    inner_products = matrix @ matrix.T
    assert rotation.n_leading < 4 and (upper_bounds >= inner_products).all()
    assert (upper_bounds >= np.sort(inner_products)[:, -5, None]).mean() < 0.2


def test_skips_invalid_embeddings_and_allows_fewer_than_k_results(spark, tmp_path):
    rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0, 1.0]),
        (2, [math.nan, 1.0]),
        (100, [math.inf, 1.0]),
        (3, [3e38, None]),
    ]
    create_literal_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert nearest_vectors(spark, str(tmp_path)).collect() == [(0, 1, 1, 511 * 1024)]


def test_empty_inputs_return_no_rows(spark):
    vectors_df = create_vectors_df(spark, [(1, [1]), (2, [2])])
    empty_df = create_vectors_df(spark, [])
    assert (
        top_inner_products(empty_df, vectors_df).count()
        == top_inner_products(vectors_df, empty_df).count()
        == 0
    )


def test_nearest_vectors_matches_brute_force_on_sample_data(spark, data_dir):
    embeddings = read_table(spark, data_dir, "embeddings").collect()
    rows = [
        (row.vec_id, [math.floor(1024 * x) for x in row.embedding])
        for row in embeddings
    ]
    result_df = nearest_vectors(spark, data_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_multiset(result_df) == brute_force_top_k(
        [row for row in rows if row[0] % 100 == 0], rows, 10
    )
