"""K-means clustering to place regional hubs near demand, and as an alternative to rule-based customer segments."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from marketmill.functions.orders import IS_ACTIVE_ORDER
from marketmill.functions.sql import literal, named_columns
from marketmill.sources.scratch import materialize

Centroid = tuple[float, ...]

MAX_ITERATIONS = 200
N_INITIALIZATIONS = 6
MAX_SAMPLE_POINTS = 10_000

# Squared distances below this are floating-point error in a mean and don't indicate a distinct point.
_SQUARED_DISTANCE_EPSILON = 1e-24


def _weighted_mean(axis: str) -> str:
    return f"sum({axis} * weight) / sum(weight)"


def with_nearest_centroid(
    points: DataFrame, axes: Sequence[str], centroids: Sequence[Centroid]
) -> DataFrame:
    """Add the 1-based index of each point's ``nearest`` centroid and the ``squared_distance`` to it."""
    sq_distances = (
        " + ".join(
            f"pow({axis} - {literal(coord)}, 2)" for axis, coord in zip(axes, centroid)
        )
        for centroid in centroids
    )
    return points.selectExpr(
        "*", f"cast(array({', '.join(sq_distances)}) AS array<double>) AS squares"
    ).selectExpr(
        "* EXCEPT (squares)",
        "int(array_position(squares, array_min(squares))) AS nearest",
        "array_min(squares) AS squared_distance",
    )


def refine_centroids(
    points: DataFrame,
    axes: Sequence[str],
    centroids: Sequence[Centroid],
    k: int,
    tolerance: float,
) -> list[Centroid]:
    """Refine ``centroids`` with Lloyd's algorithm, growing them to ``k`` if there are enough distinct points.

    Converges when no cluster is empty and no centroid would move by more than ``tolerance``. Raises
    ``RuntimeError`` if it hasn't converged after :data:`MAX_ITERATIONS` iterations.
    """
    centroids = list(centroids)
    point_expr = f"array({', '.join(axes)})"
    aggregates = named_columns(
        mean=f"array({', '.join(map(_weighted_mean, axes))})",
        outlier=f"max(struct(squared_distance, {point_expr} AS place))",
    )
    for _ in range(MAX_ITERATIONS):
        clusters = (
            with_nearest_centroid(points, axes, centroids)
            .groupBy("nearest")
            .agg(*aggregates)
            .collect()
        )
        shifts = [
            math.dist(cluster.mean, centroids[cluster.nearest - 1])
            for cluster in clusters
        ]
        outlier = max(cluster.outlier for cluster in clusters)
        extra_centroids = (
            [tuple(outlier.place)]
            if len(clusters) < k
            and outlier.squared_distance > _SQUARED_DISTANCE_EPSILON
            else []
        )
        if (
            not extra_centroids
            and len(clusters) == len(centroids)
            and max(shifts) <= tolerance
        ):
            return sorted(centroids)
        centroids = [tuple(cluster.mean) for cluster in clusters] + extra_centroids
    raise RuntimeError(
        f"The centres haven't settled to within {tolerance} after {MAX_ITERATIONS} passes"
    )


def fit_centroids(
    points: DataFrame, axes: Sequence[str], k: int, tolerance: float
) -> list[Centroid]:
    """Fit centroids for ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.

    ``points`` must have a ``weight`` column. K-means needs dozens of iterations from several initializations, so those
    run on a sample. The result with the lowest inertia is then refined on the full dataset, which takes a few passes.
    """
    distinct_points = materialize(
        points.groupBy(*axes).agg(*named_columns(weight="double(sum(weight))"))
    )
    sample, weights = _priority_sample(distinct_points, axes)
    if not len(sample):
        return []
    _, centroids = min(
        _fit_local_kmeans(sample, weights, k, np.random.default_rng(seed))
        for seed in range(N_INITIALIZATIONS)
    )
    return refine_centroids(distinct_points, axes, centroids, k, tolerance)


def _priority_sample(
    points: DataFrame, axes: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to :data:`MAX_SAMPLE_POINTS` points, reweighted to represent the full dataset.

    Uses priority sampling (Duffield, Lund and Thorup).
    """
    priority_expr = f"weight * {2**32} / (pmod(xxhash64({', '.join(axes)}), {2**32}) + 1) AS priority"
    top_rows = (
        points.selectExpr(priority_expr, "weight", *axes)
        .orderBy(desc("priority"), *axes)
        .head(MAX_SAMPLE_POINTS + 1)
    )
    candidates = np.array(top_rows, float).reshape(-1, len(axes) + 2)
    sampled = candidates[:MAX_SAMPLE_POINTS]
    excluded = candidates[MAX_SAMPLE_POINTS:]
    return sampled[:, 2:], np.maximum(sampled[:, 1], excluded[:, 0].max(initial=0))


def _fit_local_kmeans(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Run weighted k-means on a sample from one k-means++ initialization and return the inertia and centroids."""
    centroids, init_weights = sample[:0], weights
    while len(centroids) < k and init_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(sample, p=init_weights / init_weights.sum())]
        )
        init_weights = weights * ((sample[:, None] - centroids) ** 2).sum(2).min(1)
    for _ in range(MAX_ITERATIONS):
        sq_distances = ((sample[:, None] - centroids) ** 2).sum(2)
        member_weights = (
            sq_distances.argmin(1) == np.unique(sq_distances.argmin(1))[:, None]
        ) * weights
        prev_centroids = centroids
        centroids = member_weights @ sample / member_weights.sum(1, keepdims=True)
        if np.array_equal(prev_centroids, centroids):
            break
    return weights @ sq_distances.min(1), list(map(tuple, centroids.tolist()))


def regional_hubs(
    orders: DataFrame, customers: DataFrame, zip_centroids: DataFrame, n_hubs: int = 8
) -> DataFrame:
    """Place ``n_hubs`` hubs close to active orders, and assign each zip prefix with orders to its nearest hub."""
    demand_df = materialize(
        orders.filter(IS_ACTIVE_ORDER)
        .groupBy("customer_id")
        .agg(*named_columns(orders="count(*)"))
        .join(customers, "customer_id")
        .groupBy("zip_code_prefix")
        .agg(*named_columns(weight="sum(orders)"))
        .join(zip_centroids.select("zip_code_prefix", "lat", "lng"), "zip_code_prefix")
    )
    axes = ["lat", "lng"]
    hub_centroids = fit_centroids(demand_df, axes, n_hubs, tolerance=0.005)
    hub_coord_exprs = [
        f"double(element_at(array({', '.join(literal(centroid[i]) for centroid in hub_centroids)}), nearest)) AS hub_{axis}"
        for i, axis in enumerate(axes)
    ]
    return with_nearest_centroid(demand_df, axes, hub_centroids).selectExpr(
        "zip_code_prefix", "weight AS orders", *axes, "nearest AS hub", *hub_coord_exprs
    )


def customer_clusters(customer_mart: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Cluster customers by recency, frequency and spend (RFM), excluding those with a null id or recency.

    Frequency and spend are log-transformed, and all three features are standardized so that none dominates.
    """
    features = {
        "recency": "double(recency_days)",
        "frequency": "ln(order_count)",
        "spend": "log1p(greatest(lifetime_value, 0))",
    }
    features_df = customer_mart.filter(
        "customer_unique_id IS NOT NULL AND recency_days IS NOT NULL"
    ).select("customer_unique_id", "customer_segment", *named_columns(**features))
    feature_stats = features_df.selectExpr(
        *(
            f"struct(avg({feature}), if(min({feature}) < max({feature}), stddev_pop({feature}), NULL))"
            for feature in features
        )
    ).first()
    scaled_features = {
        feature: (
            f"({feature} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        )
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    }
    points = features_df.select(
        "customer_unique_id",
        "customer_segment",
        *named_columns(**scaled_features, weight="1D"),
    )
    centroids = fit_centroids(points, list(features), n_clusters, tolerance=0.01)
    return with_nearest_centroid(points, list(features), centroids).selectExpr(
        "customer_unique_id", "customer_segment", "nearest AS cluster"
    )
