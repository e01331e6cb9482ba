"""Datasets for the management dashboard, built only from the published reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from marketmill.functions.formatting import format_amount, format_days, format_percent
from marketmill.functions.sql import identifier, literal
from marketmill.operators.ranking import desc_by_measure, top_k
from marketmill.operators.sales import top_list_category_revenue
from marketmill.settings import DEFAULTS

CARDS = (
    "peak_month",
    "peak_month_revenue",
    "repeat_customer_rate",
    "gold_revenue_share",
    "national_avg_delivery_days",
    "national_late_rate",
)


@dataclass(frozen=True)
class Finding:
    """A predefined finding. Only its evidence depends on the data: each ``%s`` is filled by a KPI in ``figures``."""

    theme: str
    finding: str
    evidence: str
    implication: str
    figures: tuple[str, ...]


FINDINGS = (
    Finding(
        "Sales",
        "One month stands above the rest",
        "The best month was %s, with revenue of %s.",
        "Time campaigns for that month, and have stock and carriers ready before it.",
        ("peak_month", "peak_month_revenue"),
    ),
    Finding(
        "Customer",
        "Second orders are the room to grow",
        "Of all buyers, %s have ordered more than once.",
        "Budget for winning buyers back, not only for finding new ones.",
        ("repeat_customer_rate",),
    ),
    Finding(
        "Customer",
        "Recent big spenders carry the business",
        "The gold segment brought in %s of lifetime revenue.",
        "Offer the campaign to gold buyers first.",
        ("gold_revenue_share",),
    ),
    Finding(
        "Delivery",
        "Speed and punctuality are separate problems",
        "An order takes %s days on average, and %s arrive after their promise.",
        "Track both by state, and act where promises are missed.",
        ("national_avg_delivery_days", "national_late_rate"),
    ),
    Finding(
        "Delivery",
        "Sellers and carriers share the wait unevenly",
        "Sellers need %s days to hand an order over, and carriers %s days to bring it.",
        "Spend the effort on the longer leg.",
        ("seller_days", "carrier_days"),
    ),
)


def _format_kpis(kpis: DataFrame, currency: str) -> DataFrame:
    leg_days_field = "delivery_readiness.national_leg_days"
    return kpis.selectExpr(
        "sales_readiness.peak_month",
        f"{format_amount('sales_readiness.peak_month_revenue', currency)} AS peak_month_revenue",
        f"{format_percent('sales_readiness.repeat_customer_rate')} AS repeat_customer_rate",
        f"{format_percent('sales_readiness.gold_revenue_share')} AS gold_revenue_share",
        f"{format_days('delivery_readiness.national_avg_delivery_days')} AS national_avg_delivery_days",
        f"{format_percent('delivery_readiness.national_late_rate')} AS national_late_rate",
        f"{format_days(leg_days_field + '.seller')} AS seller_days",
        f"{format_days(leg_days_field + '.carrier')} AS carrier_days",
    )


def kpi_cards(kpis: DataFrame, currency: str = DEFAULTS.currency) -> DataFrame:
    """Return the six headline metrics of the KPI document, formatted for display."""
    cards = (
        f"struct({position}, '{name}', {name})"
        for position, name in enumerate(CARDS, start=1)
    )
    typed_cards = (
        f"cast({card} AS struct<position: int, label: string, shown: string>)"
        for card in cards
    )
    return _format_kpis(kpis, currency).selectExpr(
        f"inline(array({', '.join(typed_cards)}))"
    )


def management_findings(
    kpis: DataFrame, currency: str = DEFAULTS.currency
) -> DataFrame:
    """Return :data:`FINDINGS` with evidence from the KPI document. ``figures`` is null if any of its KPIs is null."""

    def build_row_expr(position: int, finding: Finding) -> str:
        format_args = ", ".join(
            f"coalesce({figure}, 'n/a')" for figure in finding.figures
        )
        return (
            f"struct({position} AS position, {literal(finding.theme)} AS theme, {literal(finding.finding)} AS finding, "
            f"format_string({literal(finding.evidence)}, {format_args}) AS evidence, "
            f"""{literal(finding.implication)} AS implication, {" || '; ' || ".join(finding.figures)} AS figures)"""
        )

    row_exprs = ", ".join(
        build_row_expr(position, finding)
        for position, finding in enumerate(FINDINGS, start=1)
    )
    return _format_kpis(kpis, currency).selectExpr(f"inline(array({row_exprs}))")


def _build_panel(df: DataFrame, label_expr: str, value_expr: str, k: int) -> DataFrame:
    panel_df = df.selectExpr(f"{label_expr} AS label", f"double({value_expr}) AS value")
    return top_k(panel_df, desc_by_measure("value", "label"), k, "position").select(
        "position", "label", "value"
    )


def kpi_map_to_rows(
    kpis: DataFrame,
    kpi_field: str = "sales_readiness.top_categories_overall",
    k: int = 10,
) -> DataFrame:
    """Explode a map field of the KPI document into a ranked table."""
    return _build_panel(kpis.selectExpr(f"explode({kpi_field})"), "key", "value", k)


def pivot_state_totals(pivot_df: DataFrame, k: int = 10) -> DataFrame:
    """Rank the column totals of the category-by-state pivot table. Totals cover only the categories in that table."""
    totals = ", ".join(
        f"{literal(state)}, sum({identifier(state)})" for state in pivot_df.columns[1:]
    )
    state_totals = pivot_df.selectExpr(
        f"cast(map({totals}) AS map<string, double>) AS totals"
    )
    return _build_panel(state_totals.selectExpr("explode(totals)"), "key", "value", k)


def seller_leaderboard(sellers: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` sellers by revenue, labelled by city and state. Labels may not be unique."""
    return _build_panel(
        sellers, "seller_city || ' (' || seller_state || ')'", "revenue", k
    )


def dashboard_panels(
    tables: Mapping[str, DataFrame], kpis: DataFrame, currency: str = DEFAULTS.currency
) -> DataFrame:
    """Union the KPI cards and the five ranked panels into one DataFrame."""
    panels = {
        "cards": kpi_cards(kpis, currency),
        "top_list_categories": top_list_category_revenue(
            tables["top50_products_by_month"]
        ).selectExpr(
            "revenue_rank AS position", "category AS label", "double(revenue) AS value"
        ),
        "top_categories": kpi_map_to_rows(kpis),
        "pivot_states": pivot_state_totals(tables["category_by_state_revenue"]),
        "slowest_states": _build_panel(
            tables["delivery_by_state"], "customer_state", "avg_delivery_days", 10
        ),
        "top_sellers": seller_leaderboard(tables["top50_sellers"]),
    }
    panel_dfs = [
        df.selectExpr(f"'{panel_name}' AS panel", "*")
        for panel_name, df in panels.items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), panel_dfs
    )
    return combined_df.select("panel", "position", "label", "value", "shown")
