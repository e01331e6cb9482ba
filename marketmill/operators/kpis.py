"""KPIs for the sales and delivery reports.

KPIs are first computed as rows of ``kpi``, ``entry``, ``position`` and unrounded ``value``, which are easy to
store and compare. :func:`build_kpi_document` then rounds and nests them for publication.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame

from marketmill.functions.sql import literal
from marketmill.operators import customers, delivery, sales
from marketmill.settings import DEFAULTS, MonthWindow, Settings

TOP_N = 5
# The fastest states are the last rows of the slowest-first ranking, and are listed in that order.
FASTEST_STATES_TOP_N = 3
SEGMENT_METRICS = ("customers", "revenue_share", "avg_ltv")

# A JSON key can't be null. State codes are upper case, so this placeholder never collides with a real state.
UNKNOWN_STATE_KEY = "null"

_MONTH_LABEL = "date_format(max(month_start), 'yyyy-MM')"


@dataclass(frozen=True)
class KpiField:
    """A KPI document field: its data type and a SQL template in which ``{rows}`` is the KPI's ordered rows."""

    data_type: str
    expression: str


def _number_field(decimals: int) -> KpiField:
    return KpiField("double", f"round(get({{rows}}, 0).value, {decimals})")


def _map_field(decimals: int) -> KpiField:
    entry = f"struct(coalesce(row.entry, '{UNKNOWN_STATE_KEY}'), round(row.value, {decimals}))"
    return KpiField(
        "map<string, double>", f"map_from_entries(transform({{rows}}, row -> {entry}))"
    )


def _segment_map_field(decimals: int) -> KpiField:
    metric_exprs = ", ".join(
        f"round(map_from_arrays({{rows}}.entry, {{rows}}.value)[segment || '.{metric}'], {decimals})"
        for metric in SEGMENT_METRICS
    )
    segments = (
        "array_distinct(transform({rows}, row -> substring_index(row.entry, '.', 1)))"
    )
    return KpiField(
        "map<string, struct<customers: bigint, revenue_share: double, avg_ltv: double>>",
        f"map_from_entries(transform({segments}, segment -> struct(segment, struct({metric_exprs}))))",
    )


_COUNT_FIELD = KpiField("bigint", "get({rows}, 0).value")
_LABEL_FIELD = KpiField("string", "nullif(get({rows}, 0).entry, '')")


def _yearly_revenue_kpis(window: MonthWindow) -> dict[str, int]:
    """Map revenue KPI names to years. The final year gets a ``_ytd`` suffix if the window ends before December."""
    partial_year = window.last.year if window.last.month < 12 else None
    years = range(window.first.year, window.last.year + 1)
    return {
        f"total_revenue_{year}{'_ytd' if year == partial_year else ''}": year
        for year in years
    }


def document_layout(
    window: MonthWindow = DEFAULTS.window,
) -> dict[str, dict[str, KpiField]]:
    """Return the ordered KPI fields for each section of the KPI document."""
    return {
        "sales_readiness": {
            "peak_month": _LABEL_FIELD,
            "peak_month_revenue": _number_field(2),
            **dict.fromkeys(_yearly_revenue_kpis(window), _number_field(2)),
            "strongest_month_of_year": _COUNT_FIELD,
            "products_ever_in_top50": _COUNT_FIELD,
            "products_in_top50_6plus_months": _COUNT_FIELD,
            "top50_categories": _map_field(0),
            "top_categories_overall": _map_field(0),
            "top_states_revenue_share": _map_field(3),
            "segments": _segment_map_field(3),
            "repeat_customer_rate": _number_field(4),
            "gold_customers": _COUNT_FIELD,
            "gold_revenue_share": _number_field(4),
            "gold_top_states": _map_field(3),
            "gold_top_categories": _map_field(0),
            "sellers_for_80pct_revenue": _COUNT_FIELD,
            "seller_count": _COUNT_FIELD,
        },
        "delivery_readiness": {
            "national_avg_delivery_days": _number_field(2),
            "national_late_rate": _number_field(4),
            "slowest_states": _map_field(1),
            "highest_late_rate_states": _map_field(3),
            "fastest_states": _map_field(1),
            "national_leg_days": _map_field(2),
            "avg_review_on_time_vs_late": _map_field(2),
            "worst_late_month": _LABEL_FIELD,
            "worst_late_month_rate": _number_field(4),
            "avg_estimated_vs_actual_days": _map_field(1),
        },
    }


def document_schema(window: MonthWindow = DEFAULTS.window) -> str:
    """Return the DDL schema for reading the KPI document."""
    return ", ".join(
        f"{section} struct<{', '.join(f'{kpi}: {field.data_type}' for kpi, field in kpis.items())}>"
        for section, kpis in document_layout(window).items()
    )


def build_kpi_document(
    kpi_rows: DataFrame, sections: Sequence[str], window: MonthWindow = DEFAULTS.window
) -> DataFrame:
    """Nest KPI rows into a single row with one struct per section, preserving entry order and rounding half up."""
    layout: Mapping[str, Mapping[str, KpiField]] = {
        section: document_layout(window)[section] for section in sections
    }
    kpi_arrays = kpi_rows.selectExpr(
        *(
            f"sort_array(collect_list(struct(position, entry, value)) FILTER (WHERE kpi = '{kpi}')) AS {kpi}"
            for kpis in layout.values()
            for kpi in kpis
        )
    )

    def render_fields(kpis: Mapping[str, KpiField]) -> str:
        return ", ".join(
            f"cast({field.expression.format(rows=kpi)} AS {field.data_type}) AS {kpi}"
            for kpi, field in kpis.items()
        )

    return kpi_arrays.selectExpr(
        *(
            f"struct({render_fields(kpis)}) AS {section}"
            for section, kpis in layout.items()
        )
    )


def _kpi_struct(
    kpi: str, value: str = "NULL", entry: str = "''", position: str | int = 1
) -> str:
    return f"struct('{kpi}' AS kpi, {entry} AS entry, int({position}) AS position, double({value}) AS value)"


def _month_kpi_struct(kpi: str) -> str:
    return _kpi_struct(kpi, entry=f"coalesce({_MONTH_LABEL}, '')")


def _kpi_entry_structs(kpi: str, **values: str) -> list[str]:
    return [
        _kpi_struct(kpi, value, literal(entry), position)
        for position, (entry, value) in enumerate(values.items(), start=1)
    ]


def _to_kpi_rows(df: DataFrame, *kpi_structs: str) -> DataFrame:
    """Convert a small DataFrame to KPI rows. Aggregate ``kpi_structs`` produce a row even if ``df`` is empty."""
    return df.selectExpr(f"array({', '.join(kpi_structs)}) AS figures").selectExpr(
        "inline(figures)"
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def sales_trend_kpis(
    monthly_sales: DataFrame, window: MonthWindow = DEFAULTS.window
) -> DataFrame:
    """Compute KPI rows for the peak month, yearly revenue and seasonality."""
    yearly_structs = (
        _kpi_struct(kpi, f"coalesce(sum(revenue) FILTER (WHERE year = {year}), 0)")
        for kpi, year in _yearly_revenue_kpis(window).items()
    )
    seasonality_struct = _kpi_struct(
        "strongest_month_of_year", "min_by(month_of_year, strength_rank)"
    )
    peak_structs = _month_kpi_struct("peak_month"), _kpi_struct(
        "peak_month_revenue", "max(total_revenue)"
    )
    return _union_all(
        _to_kpi_rows(sales.peak_month(monthly_sales, window), *peak_structs),
        _to_kpi_rows(sales.revenue_by_year(monthly_sales, window), *yearly_structs),
        _to_kpi_rows(sales.seasonality(monthly_sales, window), seasonality_struct),
    )


def product_kpis(
    top_products: DataFrame, monthly_sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute KPI rows for the stability and leading categories of the monthly top product rankings."""
    persistence = sales.top_product_persistence(
        top_products, monthly_sales, settings.window, settings.core_months
    )
    return _union_all(
        _to_kpi_rows(
            sales.top_product_core(persistence),
            _kpi_struct("products_ever_in_top50", "listed_products"),
            _kpi_struct("products_in_top50_6plus_months", "core_products"),
        ),
        _to_kpi_rows(
            sales.top_list_category_revenue(
                sales.filter_to_window(top_products, settings.window), TOP_N
            ),
            _kpi_struct("top50_categories", "revenue", "category", "revenue_rank"),
        ),
    )


def region_kpis(category_sales: DataFrame) -> DataFrame:
    """Compute KPI rows for the top categories and states by revenue."""
    return _union_all(
        _to_kpi_rows(
            sales.category_revenue_ranking(category_sales, TOP_N),
            _kpi_struct(
                "top_categories_overall", "revenue", "category", "revenue_rank"
            ),
        ),
        _to_kpi_rows(
            sales.state_revenue_share(category_sales, TOP_N),
            _kpi_struct(
                "top_states_revenue_share", "share", "customer_state", "revenue_rank"
            ),
        ),
    )


def segment_kpis(customer_metrics: DataFrame) -> DataFrame:
    """Compute KPI rows for segment value, repeat customer rate, and the gold segment's size and top states."""
    segments = customers.segment_summary(customer_metrics).selectExpr(
        "*", "row_number() OVER (ORDER BY revenue DESC, customer_segment) AS place"
    )
    segment_structs = (
        _kpi_struct("segments", metric, f"customer_segment || '.{metric}'", "place")
        for metric in SEGMENT_METRICS
    )
    gold_structs = _kpi_struct("gold_customers", "customers"), _kpi_struct(
        "gold_revenue_share", "revenue_share"
    )
    gold_states_struct = _kpi_struct("gold_top_states", "share", "state", "state_rank")
    return _union_all(
        _to_kpi_rows(segments, *segment_structs),
        _to_kpi_rows(
            customers.repeat_customer_rate(customer_metrics),
            _kpi_struct("repeat_customer_rate", "repeat_rate"),
        ),
        _to_kpi_rows(customers.segment_contribution(customer_metrics), *gold_structs),
        _to_kpi_rows(
            customers.segment_state_mix(customer_metrics, k=TOP_N), gold_states_struct
        ),
    )


def gold_category_kpis(gold_categories: DataFrame) -> DataFrame:
    """Compute KPI rows for the gold segment's top categories."""
    top_categories = gold_categories.filter(f"category_rank <= {TOP_N}")
    return _to_kpi_rows(
        top_categories,
        _kpi_struct("gold_top_categories", "revenue", "category", "category_rank"),
    )


def seller_kpis(
    scorecards: DataFrame, head_share: Decimal = DEFAULTS.head_share
) -> DataFrame:
    """Compute KPI rows for the seller count and the number of top sellers that make up ``head_share`` of revenue."""
    count_structs = _kpi_struct(
        "sellers_for_80pct_revenue", "count_if(in_head)"
    ), _kpi_struct("seller_count", "count(*)")
    return _to_kpi_rows(sales.seller_pareto(scorecards, head_share), *count_structs)


def delivery_kpis(
    orders: DataFrame,
    states: DataFrame,
    monthly_sales: DataFrame,
    window: MonthWindow = DEFAULTS.window,
) -> DataFrame:
    """Compute KPI rows for delivery time, late rates, stage durations and review scores."""
    return _union_all(
        _to_kpi_rows(
            delivery.national_delivery(orders),
            _kpi_struct("national_avg_delivery_days", "avg_delivery_days"),
            _kpi_struct("national_late_rate", "late_rate"),
            *_kpi_entry_structs(
                "national_leg_days",
                approval="avg_approval_days",
                seller="avg_seller_handling_days",
                carrier="avg_carrier_transit_days",
            ),
            *_kpi_entry_structs(
                "avg_estimated_vs_actual_days",
                est="avg_estimated_days",
                act="avg_delivery_days",
            ),
        ),
        _to_kpi_rows(
            delivery.slowest_states(states, TOP_N),
            _kpi_struct(
                "slowest_states", "avg_delivery_days", "customer_state", "slow_rank"
            ),
        ),
        _to_kpi_rows(
            delivery.late_state_hotspots(states, TOP_N),
            _kpi_struct(
                "highest_late_rate_states", "late_rate", "customer_state", "late_rank"
            ),
        ),
        _to_kpi_rows(
            delivery.fastest_states(states, FASTEST_STATES_TOP_N),
            _kpi_struct(
                "fastest_states",
                "avg_delivery_days",
                "customer_state",
                f"{FASTEST_STATES_TOP_N} + 1 - fast_rank",
            ),
        ),
        _to_kpi_rows(
            delivery.review_by_lateness(orders),
            _kpi_struct(
                "avg_review_on_time_vs_late",
                "avg_review",
                "string(is_late)",
                "1 + int(is_late)",
            ),
        ),
        _to_kpi_rows(
            delivery.worst_late_month(monthly_sales, window),
            _month_kpi_struct("worst_late_month"),
            _kpi_struct("worst_late_month_rate", "max(late_delivery_rate)"),
        ),
    )
