"""Attribute delivery time to sellers and destination states.

A plain average is biased against sellers who mostly ship long distances. This module uses ridge regression to model
each shipment's delivery days as the global mean plus a seller effect plus a customer state effect.

Given the state effects, each seller effect has a closed form. Substituting it leaves one equation per state,
regardless of the number of sellers. Conjugate gradient solves this system in a few passes over seller-state totals.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from marketmill.functions.sql import literal, named_columns
from marketmill.sources.scratch import create_literal_df, materialize

TOLERANCE_DAYS = 1e-3
# The solver holds one value per state in driver memory.
MAX_STATES = 1_000_000
MAX_STEPS = 1_000


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    scale: np.ndarray,
    limit: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` to a residual norm within ``limit``, with ``scale`` as the diagonal preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / scale
    for _ in range(MAX_STEPS):
        if np.linalg.norm(residual) <= limit:
            return solution
        matvec_direction = matvec(direction)
        residual_dot = residual @ (residual / scale)
        step_size = residual_dot / (direction @ matvec_direction)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_direction
        direction = (
            residual / scale + residual @ (residual / scale) / residual_dot * direction
        )
    raise RuntimeError(f"The state effects haven't settled after {MAX_STEPS} steps")


def delivery_days_attribution(shipments: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate ``adjusted_days`` for each seller and each state: its delivery days, controlling for the other factor.

    ``penalty`` shrinks effects towards zero, as if each had that many additional shipments of average speed.
    """
    spark = shipments.sparkSession
    seller_state_df = materialize(
        shipments.filter(
            "customer_state IS NOT NULL AND actual_delivery_days IS NOT NULL"
        )
        .groupBy("seller_id", "customer_state")
        .agg(*named_columns(n="count(*)", days="sum(actual_delivery_days)"))
    )
    states = (
        seller_state_df.groupBy("customer_state")
        .agg(*named_columns(n="sum(n)", days="sum(days)"))
        .head(MAX_STATES + 1)
    )
    if len(states) > MAX_STATES:
        raise ValueError(
            f"customer_state has more than {MAX_STATES} values; it can't be a column of states"
        )
    state_names = [state.customer_state for state in states]
    counts = np.array([state.n for state in states])
    total_days = np.array([state.days for state in states])
    mean = float(total_days.sum() / max(counts.sum(), 1))

    def join_state_values(state_values: np.ndarray) -> DataFrame:
        values_df = create_literal_df(
            spark,
            zip(state_names, state_values.tolist()),
            "customer_state string, value double",
        )
        return seller_state_df.join(values_df, "customer_state")

    def sum_seller_effects(df: DataFrame, residual_expr: str) -> np.ndarray:
        """Return, for each state, the portion of ``residual_expr`` explained by seller effects."""
        seller_window = "OVER (PARTITION BY seller_id)"
        effect_expr = f"sum({residual_expr}) {seller_window} / (sum(n) {seller_window} + {literal(penalty)})"
        contributions_df = df.selectExpr(
            "customer_state", f"n * {effect_expr} AS share"
        )
        sums_by_state = dict(
            contributions_df.groupBy("customer_state").sum("share").collect()
        )
        return np.array([sums_by_state[name] for name in state_names])

    state_effects = _solve_conjugate_gradient(
        lambda x: (counts + penalty) * x
        - sum_seller_effects(join_state_values(x), "n * value"),
        total_days
        - counts * mean
        - sum_seller_effects(seller_state_df, f"days - n * {literal(mean)}"),
        scale=counts + penalty,
        limit=penalty * TOLERANCE_DAYS,
    )
    sellers_df = (
        join_state_values(mean + state_effects)
        .groupBy(*named_columns(kind="'seller'", name="seller_id"))
        .agg(
            *named_columns(
                shipments="sum(n)",
                adjusted_days=f"{literal(mean)} + sum(days - n * value) / (sum(n) + {literal(penalty)})",
            )
        )
    )
    state_rows = [
        ("state", state.customer_state, state.n, mean + effect)
        for state, effect in zip(states, state_effects)
    ]
    return sellers_df.union(create_literal_df(spark, state_rows, sellers_df.schema))
