"""Compute the geometric median of each zip prefix, a centre that is robust to outlier coordinates.

The standard approach scans all points dozens of times, or collects a prefix's points in one task. This one
usually needs three passes:

1. Compute an initial estimate from the median latitude and longitude.
2. Aggregate the points into a polar grid around the estimate, with cells that grow with distance. The first
   grid has about 20,000 cells regardless of how many points a prefix has, and their median is solved in
   memory. Merging points can only reduce distances, so this also gives a lower bound on the true minimum.
3. Measure the mean distance on the original points. A prefix within the tolerance of its bound has converged;
   the rest are retried with a finer grid. The finest grid has 400 times as many cells, but only non-empty
   cells use memory: 200 MB at most.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from marketmill.functions.sql import named_columns
from marketmill.sources.scratch import materialize

# Cell size as a fraction of the cell's distance from the estimate, for each successive attempt.
GRID_STEPS = (0.1, 0.05, 0.02, 0.01, 0.005)
# Distances below this are treated as floating-point error in a coordinate.
RESOLUTION_DEGREES = 1e-12

_SOLVER_TOLERANCE = 0.002
_SOLVER_SMOOTHING = 0.0005
_SOLVER_STEPS = 20_000

# Pickle this module by value so executors can run the solver without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def weighted_medians(
    group_ids: np.ndarray, weight: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's geometric median and a lower bound on its mean distance. Points are complex numbers.

    Runs Weiszfeld's algorithm on slightly smoothed distances, vectorized across groups. The bound comes from
    the dual problem, and a group stops iterating as soon as its mean distance is close to that bound.
    """
    n_groups = group_ids.max() + 1

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(n_groups, values.dtype)
        np.add.at(sums, group_ids, values)
        return sums

    weight = weight / sum_by_group(weight)[group_ids]
    mean = sum_by_group(weight * points)
    smoothing = _SOLVER_SMOOTHING * sum_by_group(weight * np.abs(points)) + 1e-150
    median = np.zeros(n_groups, complex)
    lower_bound = np.zeros(n_groups)
    for _ in range(_SOLVER_STEPS):
        offset = points - median[group_ids]
        distance = np.abs(offset)
        inv_dist_weight = weight / np.hypot(distance, smoothing[group_ids])
        neg_gradient = sum_by_group(inv_dist_weight * offset)
        dual = (
            sum_by_group(inv_dist_weight * distance**2)
            - (neg_gradient.conj() * (mean - median)).real
        ) / (1 + np.abs(neg_gradient))
        lower_bound = np.maximum(lower_bound, dual)
        unconverged = (
            sum_by_group(weight * distance) > (1 + _SOLVER_TOLERANCE) * lower_bound
        )
        if not unconverged.any():
            break
        median[unconverged] += (
            neg_gradient[unconverged] / sum_by_group(inv_dist_weight)[unconverged]
        )
        active_mask = unconverged[group_ids]
        group_ids, weight, points = (
            group_ids[active_mask],
            weight[active_mask],
            points[active_mask],
        )
    return median, lower_bound


def _solve_median_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, north, east = (
            column.to_numpy() for column in batch["cells"].flatten().flatten()
        )
        median, lower_bound = weighted_medians(
            batch["cells"].value_parent_indices().to_numpy(), counts, north + 1j * east
        )
        yield pa.record_batch(
            {
                "zip_code_prefix": batch["zip_code_prefix"],
                "centre_lat": batch["centre_lat"].to_numpy() + median.real,
                "centre_lng": batch["centre_lng"].to_numpy() + median.imag,
                "bound": lower_bound,
            }
        )


def _compute_offsets(points: DataFrame, centres_df: DataFrame) -> DataFrame:
    return points.join(centres_df, "zip_code_prefix").selectExpr(
        *centres_df.columns, "lat - centre_lat AS north", "lng - centre_lng AS east"
    )


def _refine_medians(
    points: DataFrame, estimates_df: DataFrame, grid_step: float
) -> DataFrame:
    cell_keys = named_columns(
        ring=f"floor(ln(greatest(sqrt(north * north + east * east), {RESOLUTION_DEGREES})) / {grid_step})",
        sector=f"floor(atan2(north, east) / {grid_step})",
    )
    return (
        _compute_offsets(points, estimates_df)
        .groupBy(*estimates_df.columns, *cell_keys)
        .agg(*named_columns(samples="count(*)", north="avg(north)", east="avg(east)"))
        .groupBy(*estimates_df.columns)
        .agg(*named_columns(cells="collect_list(struct(samples, north, east))"))
        .mapInArrow(
            _solve_median_batches,
            "zip_code_prefix string, centre_lat double, centre_lng double, bound double",
        )
    )


def geometric_medians(points: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return a centre for each non-null zip prefix, with a ``mean_distance`` within ``tolerance`` of the minimum."""
    points = points.filter("zip_code_prefix IS NOT NULL").select(
        "zip_code_prefix", "lat", "lng"
    )
    initial_estimate = named_columns(
        centre_lat="percentile_approx(lat, 0.5, 100)",
        centre_lng="percentile_approx(lng, 0.5, 100)",
    )
    estimates_df = materialize(points.groupBy("zip_code_prefix").agg(*initial_estimate))
    is_converged = f"mean_distance <= {1 + tolerance} * bound + {RESOLUTION_DEGREES}"
    converged_dfs = []
    for grid_step in GRID_STEPS:
        centres_df = materialize(_refine_medians(points, estimates_df, grid_step))
        distances_df = materialize(
            _compute_offsets(points, centres_df)
            .groupBy(*centres_df.columns)
            .agg(
                *named_columns(
                    sample_count="count(*)",
                    mean_distance="avg(sqrt(north * north + east * east))",
                )
            )
        )
        converged_dfs.append(distances_df.filter(is_converged))
        estimates_df = distances_df.filter(f"NOT {is_converged}").select(
            *estimates_df.columns
        )
        if estimates_df.isEmpty():
            return reduce(DataFrame.union, converged_dfs).selectExpr(
                "zip_code_prefix",
                "sample_count",
                "centre_lat AS lat",
                "centre_lng AS lng",
                "mean_distance",
            )
    raise RuntimeError(
        f"No centre within a tolerance of {tolerance} for zip prefix {estimates_df.first()[0]}"
    )
