"""Test edge cases and options of the sales, customer and delivery analyses."""

from datetime import date
from decimal import Decimal

import pytest

from marketmill.functions.geo import great_circle_km
from marketmill.operators import customers, delivery, sales
from marketmill.queries.sales import category_state_crosstab
from marketmill.settings import MonthWindow
from marketmill.sources.scratch import create_literal_df
from tests.compare import fetch_duckdb_rows
from tests.rows import (
    collect_as_dict,
    make_customer,
    make_order_item,
    build_models,
    make_order,
    make_product,
)


@pytest.mark.parametrize(
    ("revenues", "head"),
    [
        ([50, 30, 20], 3),
        ([60, 30, 10], 2),
        ([10, None], 1),
        ([5, -5], 1),
        ([-1, -1, -8], 3),
    ],
)
def test_pareto_head_ends_at_seller_crossing_share_threshold(spark, revenues, head):
    rows = [
        (f"s{n}", revenue and Decimal(revenue)) for n, revenue in enumerate(revenues)
    ]
    pareto_df = sales.seller_pareto(
        create_literal_df(spark, rows, "seller_id string, revenue decimal(28,2)")
    )
    assert sorted(
        row.seller_rank for row in pareto_df.collect() if row.in_head
    ) == list(range(1, head + 1))


@pytest.fixture
def monthly(spark):
    revenues = {
        (2016, 2): 999,
        (2017, 1): 0,
        (2017, 2): 40,
        (2018, 1): 10,
        (2018, 2): 50,
        (2018, 3): 50,
    }
    rows = [
        (date(*month, 1), 1, Decimal(revenue)) for month, revenue in revenues.items()
    ]
    return create_literal_df(
        spark, rows, "month_start date, orders bigint, total_revenue decimal(28,2)"
    )


def test_yearly_growth_requires_prior_year_revenue_in_window(monthly):
    trend = sales.monthly_trend(monthly).orderBy("month_start").collect()
    assert [row.yearly_growth for row in trend] == [None, None, None, 0.25, None]
    assert [row.month_start for row in trend if row.is_peak] == [date(2018, 2, 1)]


def test_month_window_is_configurable(monthly):
    window = MonthWindow(date(2016, 1, 1), date(2018, 1, 1))
    assert sales.peak_month(monthly, window).first().month_start == date(2016, 2, 1)
    assert [
        row.total_revenue for row in sales.latest_months(monthly, 2, window).collect()
    ] == [40, 10]


def test_top_products_filters_by_month_and_rank(spark):
    rows = [(date(2017, month, 1), rank) for month in (10, 11) for rank in (1, 2, 3)]
    ranked_df = create_literal_df(spark, rows, "month_start date, revenue_rank int")
    assert (
        sales.top_products_in_window(ranked_df, month=date(2017, 11, 1), k=2).collect()
        == rows[3:5]
    )


def test_matrix_and_crosstab_differ_in_ordering_rounding_and_null_handling(spark):
    cells = [
        ("toys", "SP", "9.50"),
        ("toys", "R.J", "2.49"),
        ("art", "SP", "1"),
        ("maps", None, "3"),
    ]
    rows = [(category, state, Decimal(revenue)) for category, state, revenue in cells]
    mart_df = create_literal_df(
        spark, rows, "category string, customer_state string, revenue decimal(28,2)"
    )
    states = sales.leading_states(mart_df, 5)
    matrix_df = sales.category_state_matrix(
        sales.category_state_cells(mart_df, states), states
    )
    crosstab_df = sales.category_state_crosstab(
        sales.category_state_cells(mart_df, states), states
    )
    assert (matrix_df.columns, crosstab_df.columns) == (
        ["category", "R.J", "SP"],
        ["category", "SP", "R.J"],
    )
    assert matrix_df.collect() == [("art", 0, 1), ("maps", 0, 0), ("toys", 2, 10)]
    assert crosstab_df.collect() == [
        ("toys", Decimal("9.5"), Decimal("2.49")),
        ("maps", None, None),
        ("art", 1, None),
    ]


def test_crosstab_matches_reference_pivot(spark, data_dir):
    cells = fetch_duckdb_rows(data_dir, "FROM category_state_pivot")
    rows = category_state_crosstab(spark, data_dir).collect()
    assert len(cells) == len(rows) * (len(rows[0]) - 1) == 40
    for category, state, category_rank, state_rank, revenue, *_ in cells:
        row = rows[category_rank - 1]
        assert (row.category, row[state], row[state_rank]) == (
            category,
            *[revenue and float(revenue)] * 2,
        )


def test_canceled_items_count_for_top_categories_but_not_favourite_category(spark):
    models = build_models(
        spark,
        customers=[make_customer("c1", "ana")],
        products=[make_product("p1", "art"), make_product("p2", "toys")],
        orders=[make_order("kept"), make_order("gone", status="canceled")],
        order_items=[
            make_order_item("kept", product_id="p1"),
            make_order_item("gone", product_id="p2", price="99"),
        ],
    )
    metrics_df = models.customer_metrics.selectExpr(
        "* EXCEPT (customer_segment)", "'silver' AS customer_segment"
    )
    star_tables = models.fact_order_items, models.stg_customers, models.dim_products
    top_categories_df = customers.segment_top_categories(
        metrics_df, *star_tables, segment="silver"
    )
    assert collect_as_dict(top_categories_df, "category", "silver_customers") == {
        "toys": 1,
        "art": 1,
    }
    assert (
        customers.campaign_audience(metrics_df, *star_tables, ["SP"], "silver")
        .first()
        .favourite_category
        == "art"
    )


def test_previous_late_rate_is_null_after_month_without_deliveries(spark):
    orders = [
        make_order(f"o{month}", purchased=f"2016-{month}-01 00:00:00")
        for month in ("09", "10", "12")
    ]
    monthly_delivery_df = delivery.delivery_by_state_monthly(
        build_models(spark, orders=orders).fact_orders
    )
    assert [
        row.previous_late_rate
        for row in monthly_delivery_df.orderBy("month_start").collect()
    ] == [None, 0.0, None]


def test_great_circle_distances(spark):
    pairs = [
        (-23.5, -46.6, -23.5, -46.6),
        (0.0, 0.0, 0.0, 90.0),
        (10.0, 20.0, -10.0, -160.0),
        (None, 1.0, 1.0, 1.0),
    ]
    pairs_df = create_literal_df(spark, pairs, "a double, b double, c double, d double")
    distances = [
        km for (km,) in pairs_df.selectExpr(great_circle_km(*"abcd")).collect()
    ]
    assert distances == [0, pytest.approx(10007.543), pytest.approx(20015.087), None]
