"""Forecast weekly demand per category over a short horizon.

The forecast is a linear trend fitted to past weeks with exponentially decaying weights (Brown's double
exponential smoothing). The decay factor and trend weight are selected per category by rolling-origin
backtesting, so a stable category with occasional spikes gets slow decay, and one whose demand has shifted
gets fast decay. All units are included, and the model operates on one row per category and week.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from marketmill.functions.orders import IS_ACTIVE_ORDER
from marketmill.functions.sql import literal, named_columns
from marketmill.operators.star import with_category
from marketmill.sources.scratch import materialize

DECAYS = (0.3, 0.5, 0.7, 0.8, 0.87, 0.92)
TREND_WEIGHTS = (0.0, 0.5, 1.0)
BACKTEST_ORIGINS = 12


def _explode_literals(values: Iterable[float]) -> str:
    return f"explode(array({', '.join(map(literal, values))}))"


def _fit_trend_lines(history_df: DataFrame, horizon: int) -> DataFrame:
    """Fit a trend to prior weeks per category, ``origin`` week and ``decay``, with later actuals as ``outcomes``.

    The line passes through ``level`` at the weighted ``mean_age`` of the prior weeks. Origin 0 is the real forecast,
    and the others are backtests early enough for all of their outcomes to be known.
    """
    origins = [0, *range(-horizon, -horizon - BACKTEST_ORIGINS, -1)]
    outcome_exprs = ", ".join(
        f"sum(if(week = origin + {offset}, units, 0))" for offset in range(horizon)
    )
    return (
        history_df.selectExpr("*", f"{_explode_literals(origins)} AS origin")
        .selectExpr(
            "*", "origin - week - 1 AS age", f"{_explode_literals(DECAYS)} AS decay"
        )
        .selectExpr(
            "*",
            "if(age >= 0, (1 - decay) * pow(decay, age), 0) AS weight",
            "decay / (1 - decay) AS mean_age",
        )
        .groupBy("category", "origin", "decay", "mean_age")
        .agg(
            *named_columns(
                level="sum(weight * units)",
                slope="sum(weight * units * (mean_age - age)) * pow(1 - decay, 2) / decay",
                outcomes=f"array({outcome_exprs})",
            )
        )
    )


def _build_candidate_forecasts(trends_df: DataFrame) -> DataFrame:
    """Expand each trend into a ``forecast`` and ``outcome`` per ``week`` ahead and per trend weight (``trust``)."""
    return (
        trends_df.selectExpr("*", f"{_explode_literals(TREND_WEIGHTS)} AS trust")
        .selectExpr("*", "posexplode(outcomes) AS (week, outcome)")
        .selectExpr(
            "*",
            "greatest(level + trust * slope * (mean_age + week + 1), 0) AS forecast",
        )
    )


def category_demand_forecast(
    order_lines: DataFrame, products: DataFrame, first_week: date, horizon: int = 4
) -> DataFrame:
    """Forecast active-order units for ``horizon`` weeks from ``first_week``, for each category with prior sales.

    ``forecast_units`` uses only order lines before ``first_week``. Any later ones are reported as ``actual_units``.
    """
    product_sales_df = (
        order_lines.filter(f"{IS_ACTIVE_ORDER} AND purchase_date IS NOT NULL")
        .groupBy(
            "product_id",
            *named_columns(
                week=f"int(floor(datediff(purchase_date, {literal(first_week)}) / 7))"
            ),
        )
        .agg(*named_columns(units="count(*)"))
    )
    weekly_df = materialize(
        with_category(product_sales_df, products, "inner")
        .groupBy("category", "week")
        .agg(*named_columns(units="sum(units)"))
    )
    candidates_df = _build_candidate_forecasts(
        _fit_trend_lines(weekly_df.filter("week < 0"), horizon)
    )
    best_params_df = (
        candidates_df.groupBy("category", "decay", "trust")
        .agg(
            *named_columns(
                error="round(sum(if(origin < 0, abs(forecast - outcome), 0)), 3)"
            )
        )
        .groupBy("category")
        .agg(*named_columns(best="min(struct(error, trust, decay))"))
    )
    return (
        candidates_df.filter("origin = 0")
        .join(
            best_params_df.select("category", "best.decay", "best.trust"),
            ["category", "decay", "trust"],
        )
        .join(weekly_df, ["category", "week"], "left")
        .selectExpr(
            "category",
            f"date_add({literal(first_week)}, 7 * week) AS week_start",
            "coalesce(units, 0) AS actual_units",
            "forecast AS forecast_units",
        )
    )
