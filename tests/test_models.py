"""Tests for staging, star schema and mart models using small, hand-verifiable datasets."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from marketmill.operators import marts, star
from marketmill.session import session_options
from marketmill.settings import Settings
from marketmill.sources.scratch import create_literal_df
from tests.rows import (
    collect_as_dict,
    make_customer,
    make_order_item,
    build_models,
    make_order,
    make_payment,
    make_product,
    make_review,
    make_seller,
)

LATE_DELIVERY_TIMESTAMP = "2017-03-20 12:00:00"


def test_address_normalization_pads_truncates_and_trims_only_spaces(spark):
    rows = [
        make_customer("a", "p", "123", " SÃO  João ", " sp "),
        make_customer("b", None, "1234567", "\tVila ", None),
    ]
    staged = collect_as_dict(
        build_models(spark, customers=rows).stg_customers, "customer_id"
    )
    assert staged["a"][2:] == ("00123", "são  joão", "SP")
    assert staged["b"][1:] == (None, "12345", "\tvila", None)


def test_centroid_includes_duplicates_and_bounding_box_edge(spark):
    samples = [
        ("7", lat, "-50", state)
        for lat, state in [("-10", "sp"), ("-10", None), ("-34", "RJ"), ("45", "AA")]
    ]
    assert build_models(spark, geolocation=samples).stg_geolocation.collect() == [
        ("00007", -18.0, -50.0, "RJ", 3)
    ]


def test_timestamp_preserves_local_time_in_dst_gap(spark):
    models = build_models(
        spark, orders=[make_order("o", purchased="2017-10-15 00:30:00")]
    )
    assert models.stg_orders.first().purchased_at == datetime(2017, 10, 15, 0, 30)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("table", "row", "column"),
    [
        # Synthetic, deliberately malformed values.
        (
            "orders",
            make_order("o", approved="2018-02-30 10:00:00"),
            "order_approved_at",
        ),
        (
            "orders",
            make_order("o", purchased="2018-02-03 1"),
            "order_purchase_timestamp",
        ),
        ("order_items", make_order_item("o", number="1.5"), "order_item_id"),
        ("order_items", make_order_item("o", price="1,50"), "price"),
        ("products", make_product("p", width="NaN"), "product_width_cm"),
        ("order_items", make_order_item("o", price="1.005"), "price"),
        ("products", make_product("p", width="12f"), "product_width_cm"),
        ("products", make_product("p", width="inf"), "product_width_cm"),
        ("geolocation", ("1", "Infinity", "-50", "SP"), "geolocation_lat"),
        ("geolocation", ("1", "south", "-50", "SP"), "geolocation_lat"),
    ],
)
def test_malformed_value_raises_error_with_column_name(spark, ansi, table, row, column):
    with session_options(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        SparkRuntimeException, match=column
    ):
        build_models(spark, **{table: [row]}).table(f"stg_{table}").collect()


def test_review_deduplication_keeps_latest_answer_then_smallest_id(spark):
    reviews = [
        make_review("a", "o", "1", None),
        make_review("c", "o", "2"),
        make_review("b", "o", "3"),
        make_review(None, "o", "4"),
    ]
    models = build_models(spark, order_reviews=reviews * 2)
    assert [row.review_id for row in models.stg_order_reviews.collect()] == ["b"]
    assert models.review_scores.collect() == [("o", 3)]


def test_category_falls_back_from_english_to_local_to_unknown(spark):
    products = [
        make_product("a", "livros"),
        make_product("b", "LIVROS"),
        make_product("c", None, width=None),
    ]
    staged_df = build_models(
        spark, products=products, category_translation=[("livros", "books")]
    ).stg_products
    assert collect_as_dict(staged_df, "product_id", "category") == {
        "a": "books",
        "b": "LIVROS",
        "c": "unknown",
    }
    assert collect_as_dict(staged_df, "product_id", "product_volume_cm3") == {
        "a": 60.0,
        "b": 60.0,
        "c": None,
    }


def test_dim_date_excludes_end_date_and_starts_weeks_on_monday(spark):
    days = star.dim_date(spark, date(2016, 1, 1), date(2016, 1, 5)).collect()
    assert [day.week_start for day in days] == [date(2015, 12, 28)] * 3 + [
        date(2016, 1, 4)
    ]


def test_delivery_days_use_dates_and_is_late_uses_timestamps(spark):
    orders = [
        make_order(
            "overnight", purchased="2017-03-07 23:59:00", arrived="2017-03-08 00:01:00"
        ),
        make_order("hours late", arrived="2017-03-15 10:00:00"),
        make_order("no promise", promised=None),
        make_order("under way", arrived=None),
    ]
    measures = collect_as_dict(
        star.order_delivery_measures(build_models(spark, orders=orders).stg_orders),
        "order_id",
    )
    assert measures["overnight"].actual_delivery_days == 1
    assert (
        measures["hours late"].is_late,
        measures["hours late"].delivery_delay_days,
    ) == (True, 0)
    assert measures["no promise"].is_late is False
    assert measures["under way"].is_late is None


def test_item_payment_and_review_joins_do_not_fan_out(spark):
    models = build_models(
        spark,
        orders=[make_order("full"), make_order("bare")],
        order_items=[
            make_order_item("full"),
            make_order_item("full"),
            make_order_item("full", "2", freight=None),
            make_order_item("orphan"),
        ],
        order_payments=[
            make_payment("full", "99.00", "voucher"),
            make_payment("full", "1.00", "Boleto"),
        ],
        order_reviews=[make_review("a", "full", "4"), make_review("b", "full", "1")],
    )
    columns = "item_count gross_merchandise_value order_total_value payment_value primary_payment_type review_score"
    facts = collect_as_dict(
        models.fact_orders.select("order_id", *columns.split()), "order_id"
    )
    assert facts == {
        "full": ("full", 3, 30, 24, 100, "boleto", 4),
        "bare": ("bare", 0, 0, 0, None, None, None),
    }
    assert models.fact_order_items.count() == 3


def test_each_late_rate_has_its_own_denominator(spark):
    orders = [
        make_order("late", arrived=LATE_DELIVERY_TIMESTAMP),
        make_order("on time"),
        make_order("open", status="shipped", arrived=None),
    ]
    orders += [
        make_order("canceled", status="canceled", arrived=LATE_DELIVERY_TIMESTAMP),
        make_order("no status", status=None),
    ]
    items = [
        make_order_item("late"),
        make_order_item("late"),
        make_order_item("late"),
        make_order_item("on time"),
        make_order_item("open"),
        make_order_item("canceled"),
    ]
    models = build_models(
        spark,
        orders=orders,
        order_items=items,
        sellers=[make_seller("s1"), make_seller("idle")],
    )
    assert models.monthly_sales.first().late_delivery_rate == pytest.approx(1 / 3)
    assert models.delivery_performance_by_state.first().late_rate == 0.5
    scorecards = collect_as_dict(models.seller_performance, "seller_id")
    assert (
        scorecards["s1"].late_rate,
        scorecards["s1"].units_sold,
        scorecards["s1"].orders,
    ) == (0.75, 5, 3)
    assert set(scorecards["idle"][3:]) == {None}


def test_top_products_break_ties_by_most_units_then_smallest_id(spark):
    sales = [
        ("b", "10.00"),
        ("a", "10.00"),
        (None, "10.00"),
        ("z", "5.00"),
        ("z", "5.00"),
        ("unpriced", None),
    ]
    items = [
        make_order_item("o", product_id=product_id, price=price)
        for product_id, price in sales
    ]
    models = build_models(
        spark, Settings(top_products=3), orders=[make_order("o")], order_items=items
    )
    assert collect_as_dict(
        models.top_products_monthly, "revenue_rank", "product_id"
    ) == {1: "z", 2: "a", 3: "b"}


def test_revenue_sums_without_precision_loss(spark):
    items = [make_order_item("o", price="0.10", freight="0.20")] * 1000
    assert build_models(
        spark, orders=[make_order("o")], order_items=items
    ).monthly_sales.first().total_revenue == Decimal(300)


def test_segment_uses_first_matching_rule(spark):
    cases = [
        (4, 3, 2, "gold"),
        (4, 2, 1, "silver"),
        (4, 1, 2, "repeat"),
        (4, 1, 1, "lapsed"),
        (2, 4, 1, "standard"),
    ]
    scored_df = create_literal_df(
        spark, cases, "m_score int, r_score int, order_count int, expected string"
    )
    assert all(
        row.customer_segment == row.expected
        for row in marts.with_segment(scored_df).collect()
    )
