"""Tests that physical plans scale to large, skewed tables."""

import re

import pytest

from marketmill.functions.sql import named_columns
from marketmill.learning import order_models, recommendations
from marketmill.operators import marts
from marketmill.operators.joins import prefilter_lookup
from marketmill.plans.models import Models
from marketmill.quality.constraints import check_constraints, foreign_key, primary_key
from marketmill.queries import customers, delivery, models, sales
from marketmill.session import session_options
from marketmill.sources.scratch import materialize
from marketmill.sources.tables import StoredTable
from tests.compare import assert_same_rows
from tests.metrics import stage_totals
from tests.rows import (
    make_customer,
    make_order_item,
    make_order,
    make_product,
    make_review,
    make_seller,
    write_tables,
)

# Lower the thresholds so Spark plans a few thousand rows as it would billions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan")[0]
    )


def get_skew_join_keys(df):
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_final_plan(df)))


def get_read_schemas(df):
    with session_options(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return " ".join(re.findall(r"ReadSchema: (\S+)", get_final_plan(df)))


@pytest.fixture(scope="module")
def hot(spark, tmp_path_factory):
    """Build skewed models where one order, customer, product and zip prefix each account for a third of the rows."""
    row_ids = range(6000)

    def make_skewed_key(prefix, n, hot_remainder):
        return f"{prefix}{0 if n % 3 == hot_remainder else n}"

    input_dir = write_tables(
        tmp_path_factory.mktemp("hot"),
        customers=[
            make_customer(f"c{n}", f"u{n}", make_skewed_key("", n, 0)) for n in row_ids
        ],
        geolocation=[(f"{n}", "-20", "-50", "SP") for n in row_ids],
        sellers=[make_seller(f"s{n}") for n in row_ids],
        products=[make_product(f"p{n}") for n in row_ids],
        orders=[make_order(f"o{n}", make_skewed_key("c", n, 2)) for n in row_ids],
        order_items=[
            make_order_item(
                make_skewed_key("o", n, 0),
                f"{n}",
                make_skewed_key("p", n, 1),
                f"s{n}",
                f"{n}",
            )
            for n in row_ids
        ],
        order_reviews=[
            make_review(f"r{n}", make_skewed_key("o", n, 0)) for n in row_ids
        ],
    )
    source_models = Models.from_folder(spark, input_dir)
    return Models(
        spark, lambda table: materialize(source_models.raw(table).repartition(4))
    )


@pytest.mark.parametrize(
    ("model", "keys"),
    [
        ("dim_customers", {"zip_code_prefix"}),
        ("fact_orders", {"customer_id"}),
        ("top_products_monthly", {"order_id"}),
        ("category_region_sales", {"order_id", "product_id", "customer_id"}),
        ("seller_performance", {"order_id"}),
    ],
)
def test_hot_keys_use_skew_join(spark, hot, model, keys):
    with session_options(spark, LARGE_DATA_CONF):
        assert get_skew_join_keys(hot.table(model)) >= keys


def test_order_models_use_skew_join_for_hot_seller_key(spark, hot):
    baskets_df = order_models.with_basket(
        hot.fact_orders, hot.order_lines, hot.dim_products
    )
    skewed_seller_expr = "if(pmod(hash(order_id), 3) = 0, 's0', seller_id) AS seller_id"
    orders_df = materialize(
        baskets_df.selectExpr("* EXCEPT (seller_id)", skewed_seller_expr).repartition(4)
    )
    features_df = order_models.with_route(orders_df, hot.dim_sellers, hot.dim_customers)
    materialized_df = materialize(features_df.repartition(4))
    model = order_models.fit_low_review_risk(
        materialized_df.filter("review_score IS NOT NULL")
    )
    with session_options(spark, LARGE_DATA_CONF):
        assert "seller_id" in get_skew_join_keys(features_df) & get_skew_join_keys(
            model.score(materialized_df, "risk")
        )


def test_best_seller_recommendations_use_skew_join(spark):
    purchases_df = spark.range(6000).select(
        *named_columns(
            customer_unique_id="string(id)", product_id="string(id)", category="'a'"
        )
    )
    # AQE splits skewed partitions by map task, and would otherwise coalesce this small input into one task.
    with session_options(
        spark,
        LARGE_DATA_CONF
        | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
    ):
        assert get_skew_join_keys(
            recommendations.recommend(purchases_df, purchases_df, crowd_weight=4.0)
        ) >= {"place", "category"}


def test_constraint_checks_shuffle_each_key_column_once(spark):
    foreign_key_checks = [
        check
        for child in ("first", "second")
        for check in foreign_key(child, "id", "parent")
    ]
    checks = [
        *primary_key("parent", "id"),
        *primary_key("first", "id"),
        *foreign_key_checks,
    ]
    with stage_totals(spark) as totals:
        assert not any(
            result.failures
            for result in check_constraints(lambda _: spark.range(5000), checks)
        )
    assert totals["shuffleWriteRecords"] == pytest.approx(3 * 5000, rel=0.02)


def test_prefiltered_lookup_preserves_skew_join(spark, hot):
    with session_options(spark, LARGE_DATA_CONF):
        customers_df = prefilter_lookup(
            hot.stg_orders, hot.stg_customers, "customer_id"
        )
        assert "skew=true" in get_final_plan(
            hot.stg_orders.join(customers_df, "customer_id")
        )


@pytest.mark.parametrize(
    "query", [models.stg_order_reviews, models.top_products_monthly]
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(query(spark, data_dir))
    )


def test_quartile_scores_avoid_windows_and_joins(spark, data_dir):
    scored_df = marts.customer_metrics(
        Models.from_folder(spark, data_dir).customer_lifetime_value
    )
    assert not re.search(
        "Window|Join|Sort|Exchange", get_final_plan(scored_df.drop("recency_days"))
    )


@pytest.mark.parametrize(
    "query",
    [
        sales.category_state_crosstab,
        sales.seller_pareto,
        sales.sellers_to_prepare,
        customers.campaign_audience,
    ],
)
def test_totals_and_crosstabs_avoid_cross_joins_and_python_udfs(spark, data_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_final_plan(query(spark, data_dir))
    )


def test_monthly_sales_prunes_unused_columns(spark, data_dir):
    read_schemas = get_read_schemas(models.monthly_sales(spark, data_dir))
    assert "review_score" in read_schemas and not re.search(
        "payment|comment|product_id|city", read_schemas
    )


def test_national_delivery_has_no_joins(spark, data_dir):
    assert "Join" not in get_final_plan(delivery.national_delivery(spark, data_dir))


def test_each_coordinate_is_parsed_once(spark, data_dir):
    assert (
        get_final_plan(models.stg_geolocation(spark, data_dir)).count(
            "try_cast(geolocation_lat"
        )
        == 1
    )


def test_batch_key_lookup_does_not_shuffle_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(200_000))
    table.merge(spark.range(100_000, 300_000))
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        matched_df = table.read(keys_of=spark.range(0, 400_000, 50_000))
        assert sorted(row.id for row in matched_df.collect()) == list(
            range(0, 300_000, 50_000)
        )
        plan = get_final_plan(matched_df)
    assert (
        len(re.findall(r"BroadcastHashJoin .* LeftSemi", plan))
        == plan.count("FileScan")
        > 0
    )


@pytest.mark.parametrize("query", [models.customer_metrics, sales.seller_pareto])
def test_results_are_unchanged_after_executor_data_loss(spark, data_dir, query):
    result_df = query(spark, data_dir)
    expected = result_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(result_df.collect(), expected)
