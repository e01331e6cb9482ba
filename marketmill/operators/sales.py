"""Sales analysis on the marts: peak demand and revenue by product, category, state and seller."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from marketmill.functions.money import safe_divide
from marketmill.functions.sql import identifier, literal, named_columns
from marketmill.operators.marts import filter_active_with_month
from marketmill.operators.ranking import (
    desc_by_measure,
    top_k_with_share,
    top_k,
    with_running_total,
)
from marketmill.settings import DEFAULTS, MonthWindow


def filter_to_window(
    mart: DataFrame, window: MonthWindow = DEFAULTS.window
) -> DataFrame:
    """Filter a monthly mart to the reporting window."""
    return mart.filter(
        f"month_start BETWEEN {literal(window.first)} AND {literal(window.last)}"
    )


def latest_months(
    monthly_sales: DataFrame, n: int = 12, window: MonthWindow = DEFAULTS.window
) -> DataFrame:
    """Return the last ``n`` months of the reporting window, oldest first."""
    return (
        filter_to_window(monthly_sales, window)
        .orderBy(desc("month_start"))
        .limit(n)
        .orderBy("month_start")
    )


def monthly_trend(
    monthly_sales: DataFrame, window: MonthWindow = DEFAULTS.window
) -> DataFrame:
    """Return monthly revenue with the annual total, calendar-month mean, year-over-year growth and a peak flag."""
    calendar_month_window = "OVER (PARTITION BY month(month_start))"
    prior_year_revenue = (
        "sum(total_revenue) OVER (PARTITION BY month(month_start) ORDER BY year(month_start) "
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return filter_to_window(monthly_sales, window).selectExpr(
        "month_start",
        "orders",
        "total_revenue",
        "sum(total_revenue) OVER (ORDER BY year(month_start) RANGE CURRENT ROW) AS year_revenue",
        f"{safe_divide(f'sum(total_revenue) {calendar_month_window}', f'count(*) {calendar_month_window}')} AS month_of_year_mean",
        f"{safe_divide('total_revenue', prior_year_revenue)} - 1 AS yearly_growth",
        "row_number() OVER (ORDER BY total_revenue DESC, month_start) = 1 AS is_peak",
    )


def peak_month(
    monthly_sales: DataFrame, window: MonthWindow = DEFAULTS.window
) -> DataFrame:
    """Return the highest-revenue month in the reporting window, breaking ties by earliest month."""
    months = filter_to_window(monthly_sales, window).select(
        "month_start", "total_revenue"
    )
    return months.orderBy(*desc_by_measure("total_revenue", "month_start")).limit(1)


def _peak_month_start(monthly_sales: DataFrame, window: MonthWindow) -> Column:
    return (
        peak_month(monthly_sales, window)
        .selectExpr("max(month_start) AS peak")
        .scalar()
    )


def revenue_by_year(
    monthly_sales: DataFrame, window: MonthWindow = DEFAULTS.window
) -> DataFrame:
    """Return revenue and the number of months per calendar year within the reporting window."""
    by_year = filter_to_window(monthly_sales, window).groupBy(
        *named_columns(year="year(month_start)")
    )
    return by_year.agg(*named_columns(months="count(*)", revenue="sum(total_revenue)"))


def seasonality(
    monthly_sales: DataFrame, window: MonthWindow = DEFAULTS.window
) -> DataFrame:
    """Rank calendar months by mean revenue, highest first."""
    by_month = filter_to_window(monthly_sales, window).groupBy(
        *named_columns(month_of_year="month(month_start)")
    )
    means = by_month.agg(
        *named_columns(mean_revenue=safe_divide("sum(total_revenue)", "count(*)"))
    )
    return top_k(
        means, desc_by_measure("mean_revenue", "month_of_year"), 12, "strength_rank"
    )


def top_products_in_window(
    top_products: DataFrame,
    window: MonthWindow = DEFAULTS.window,
    month: date | None = None,
    k: int | None = None,
) -> DataFrame:
    """Filter monthly top products to the reporting window, and optionally to one ``month`` and the top ``k`` ranks."""
    filtered = filter_to_window(top_products, window)
    if month is not None:
        filtered = filter_to_window(filtered, MonthWindow(month, month))
    return filtered if k is None else filtered.filter(f"revenue_rank <= {k}")


def top_product_persistence(
    top_products: DataFrame,
    monthly_sales: DataFrame,
    window: MonthWindow = DEFAULTS.window,
    core_months: int = DEFAULTS.core_months,
) -> DataFrame:
    """Count each product's months in the top rankings, flagging those with at least ``core_months`` as core."""
    return (
        filter_to_window(top_products, window)
        .filter("product_id IS NOT NULL")
        .withColumn("peak", _peak_month_start(monthly_sales, window))
        .groupBy("product_id", "category")
        .agg(
            *named_columns(
                months_in_top50="count(*)",
                is_core=f"count(*) >= {core_months}",
                peak_month_rank="min(revenue_rank) FILTER (WHERE month_start = peak)",
            )
        )
    )


def top_product_core(product_persistence: DataFrame) -> DataFrame:
    """Count the products that appear in any monthly top ranking, and the core products among them."""
    return product_persistence.selectExpr(
        "count(*) AS listed_products", "count_if(is_core) AS core_products"
    )


def top_list_category_revenue(top_products: DataFrame, k: int = 12) -> DataFrame:
    """Return the top ``k`` categories by revenue from the given monthly top products."""
    return top_k_with_share(top_products, "category", "revenue", k, "revenue_rank")


def category_revenue_ranking(category_sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` categories by revenue across all months, with their share of the total."""
    return top_k_with_share(category_sales, "category", "revenue", k, "revenue_rank")


def state_revenue_share(category_sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customer states by revenue across all months, with their share of the total."""
    return top_k_with_share(
        category_sales, "customer_state", "revenue", k, "revenue_rank"
    )


def revenue_leaders(
    category_sales: DataFrame,
    top_products: DataFrame,
    window: MonthWindow = DEFAULTS.window,
) -> DataFrame:
    """Union the three revenue rankings, identifying each by the ``list`` column."""

    def label_ranking(
        list_name: str, name_column: str, ranking: DataFrame
    ) -> DataFrame:
        return ranking.selectExpr(
            f"'{list_name}' AS list",
            f"{name_column} AS name",
            "revenue_rank",
            "revenue",
            "share",
        )

    return (
        label_ranking("category", "category", category_revenue_ranking(category_sales))
        .union(
            label_ranking(
                "state", "customer_state", state_revenue_share(category_sales)
            )
        )
        .union(
            label_ranking(
                "top_list_category",
                "category",
                top_list_category_revenue(filter_to_window(top_products, window)),
            )
        )
    )


def leading_states(category_sales: DataFrame, k: int) -> list[str]:
    """Return the names of the top ``k`` states by revenue, highest first."""
    ranked = (
        state_revenue_share(category_sales, k)
        .select("revenue_rank", "customer_state")
        .collect()
    )
    return [state for _, state in sorted(ranked)]


def category_state_cells(
    category_sales: DataFrame, states: Sequence[str], num_categories: int = 8
) -> DataFrame:
    """Return revenue per top category and state, including pairs with no sales. ``states`` are ranked in input order."""
    cell_exprs = ", ".join(
        f"struct({literal(state)}, {rank}, sum(revenue) FILTER (WHERE customer_state = {literal(state)}))"
        for rank, state in enumerate(states, start=1)
    )
    cell_type = (
        "struct<customer_state: string, state_rank: int, revenue: decimal(38,2)>"
    )
    category_totals = (
        category_sales.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            *named_columns(
                total="coalesce(sum(revenue), 0)",
                cells=f"cast(array({cell_exprs}) AS array<{cell_type}>)",
            )
        )
    )
    return (
        top_k(
            category_totals,
            desc_by_measure("total", "category"),
            num_categories,
            "category_rank",
        )
        .selectExpr("category", "category_rank", "inline(cells)")
        .selectExpr(
            "category",
            "customer_state",
            "category_rank",
            "state_rank",
            "revenue",
            "coalesce(round(revenue), 0) AS filled_revenue",
        )
        .selectExpr(
            "*", "sum(filled_revenue) OVER (PARTITION BY customer_state) AS state_total"
        )
    )


def _pivot_by_state(
    cells: DataFrame, states: Sequence[str], value_column: str, sort_column: str
) -> DataFrame:
    by_state = cells.groupBy("category_rank", "category").agg(
        *named_columns(
            cells=f"map_from_entries(collect_list(struct(customer_state, {value_column})))"
        )
    )
    state_columns = [
        f"cells[{literal(state)}] AS {identifier(state)}" for state in states
    ]
    return by_state.orderBy(sort_column).selectExpr("category", *state_columns)


def category_state_matrix(cells: DataFrame, states: Sequence[str]) -> DataFrame:
    """Pivot revenue by state for export: rows and columns sorted alphabetically, amounts rounded, nulls filled with 0."""
    return _pivot_by_state(cells, sorted(states), "filled_revenue", "category")


def category_state_crosstab(cells: DataFrame, states: Sequence[str]) -> DataFrame:
    """Pivot revenue by state for display: rows and columns in rank order, exact amounts, nulls preserved."""
    return _pivot_by_state(cells, states, "revenue", "category_rank")


def seller_pareto(
    scorecards: DataFrame, head_share: Decimal = DEFAULTS.head_share
) -> DataFrame:
    """Rank all sellers with non-null revenue, highest first, and add their cumulative revenue share.

    ``in_head`` flags the sellers whose cumulative share is at most ``head_share``, plus the first to exceed it.
    """
    revenues = scorecards.filter("revenue IS NOT NULL").select("seller_id", "revenue")
    ranked = with_running_total(
        revenues, desc_by_measure("revenue", "seller_id"), "revenue", "seller_rank"
    )
    within_threshold = f"grand_total <> 0 AND sign(running_total - {head_share} * grand_total) <> sign(grand_total)"
    return ranked.withColumn(
        "head", ranked.selectExpr(f"count_if({within_threshold}) + 1").scalar()
    ).selectExpr(
        "seller_id",
        "seller_rank",
        "revenue",
        f"{safe_divide('running_total', 'grand_total')} AS cum_share",
        "seller_rank <= head AS in_head",
    )


def top_sellers(scorecards: DataFrame, k: int = 50) -> DataFrame:
    """Return the scorecards of the top ``k`` sellers by revenue, with their cumulative share of total revenue."""
    ranked = top_k(
        scorecards.filter("revenue IS NOT NULL"),
        desc_by_measure("revenue", "seller_id"),
        k,
        "place",
    )
    totals = {
        "running_total": F.sum("revenue").over(Window.orderBy("place")),
        "grand_total": scorecards.selectExpr("sum(revenue)").scalar(),
    }
    return ranked.withColumns(totals).selectExpr(
        *scorecards.columns,
        f"{safe_divide('running_total', 'grand_total')} AS cum_share",
        "bigint(place) AS seller_rank",
    )


def sellers_to_prepare(
    pareto: DataFrame,
    scorecards: DataFrame,
    order_items: DataFrame,
    product_persistence: DataFrame,
    monthly_sales: DataFrame,
    window: MonthWindow = DEFAULTS.window,
) -> DataFrame:
    """Return sellers in the Pareto head with their service metrics, peak-month units and core product count."""
    core_products = product_persistence.filter("is_core").select(
        "product_id", "is_core"
    )
    seller_volumes = (
        filter_active_with_month(order_items)
        .withColumn("peak", _peak_month_start(monthly_sales, window))
        .groupBy("seller_id", "product_id")
        .agg(*named_columns(peak_units="count_if(month_start = peak)"))
        .join(core_products, "product_id", "left")
        .groupBy("seller_id")
        .agg(
            *named_columns(
                peak_month_units="sum(peak_units)", core_products="count(is_core)"
            )
        )
    )
    service_metrics = scorecards.select(
        "seller_id", "avg_seller_handling_days", "late_rate", "avg_review_score"
    )
    head_sellers = pareto.filter("in_head").select(
        "seller_id", "seller_rank", "revenue"
    )
    return head_sellers.join(service_metrics, "seller_id").join(
        seller_volumes, "seller_id"
    )
