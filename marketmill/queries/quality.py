"""Data quality queries that report check results and the values and orders that cause failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.money import cast_money_to_double
from marketmill.plans import checks
from marketmill.plans.build import build_warehouse, parquet_table_names
from marketmill.plans.models import Models
from marketmill.quality import constraints, profiles, suites
from marketmill.quality.constraints import (
    has_parent,
    find_violating_values,
    unique,
    unique_combination,
)
from marketmill.sources.raw import EXPORT_COLUMNS, EXPORT_KEYS
from marketmill.sources.scratch import create_literal_df, create_scratch_folder
from marketmill.sources.warehouse import scratch_warehouse


def staging_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and status of each unique, not-null, foreign key and value constraint in staging."""
    return checks.run_constraint_gate(
        spark, Models.from_folder(spark, data_dir).table, suites.staging_constraints()
    ).report


def star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and status of each unique, not-null and foreign key constraint on the star schema."""
    models = Models.from_folder(spark, data_dir)
    # These constraints don't read coordinates, so keeping the centroids lazy lets Spark skip computing them.
    models.using(zip_centroids=models.stg_geolocation)
    return checks.run_constraint_gate(
        spark, models.table, suites.star_constraints()
    ).report


def mart_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and status of each unique, not-null and value constraint on the marts."""
    return checks.run_constraint_gate(
        spark, Models.from_folder(spark, data_dir).table, suites.mart_constraints()
    ).report


def business_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business rule's failure count and its status in both normal and strict mode."""
    results = constraints.check_constraints(
        Models.from_folder(spark, data_dir).table, suites.business_rules()
    )
    return create_literal_df(
        spark,
        [
            (
                result.constraint.name,
                result.constraint.table,
                result.failures,
                result.status(),
                result.status(True),
            )
            for result in results
        ],
        "check_name string, table_name string, failures bigint, status string, strict_status string",
    )


def constraint_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and check every declared constraint on its published views and tables."""
    with scratch_warehouse(spark) as warehouse:
        build_warehouse(warehouse, parquet_table_names(warehouse, data_dir))
        return checks.run_constraint_gate(
            spark, warehouse.table, suites.all_constraints()
        ).report


def fact_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tested and unexpected row counts for each expectation on the two fact tables."""
    return checks.expectation_details(
        spark, Models.from_folder(spark, data_dir).table, suites.fact_expectations()
    )


def dimension_mart_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tested and unexpected row counts for each expectation on the dimensions and marts."""
    get_table = Models.from_folder(spark, data_dir).table
    return checks.expectation_details(
        spark, get_table, suites.dimension_mart_expectations()
    )


def expectation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all expectations and return the per-table and overall results, read back from the JSON report."""
    get_table = Models.from_folder(spark, data_dir).table
    report_df = checks.run_expectation_gate(
        spark, get_table, suites.all_expectations(), create_scratch_folder(spark)
    ).report
    return report_df.selectExpr(
        "table_name",
        "row_count",
        "success",
        "n_expectations",
        "array_join(failed, ',') AS failed",
        "overall_success",
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate review, order item and payment keys with their row counts."""
    unique_constraints = [
        unique("raw_order_reviews", "review_id"),
        unique("raw_order_reviews", "order_id"),
        unique_combination("raw_order_reviews", "review_id", "order_id"),
        unique_combination("stg_order_items", "order_id", "order_item_id"),
        unique_combination("stg_order_payments", "order_id", "payment_sequential"),
    ]
    duplicates_df = find_violating_values(
        Models.from_folder(spark, data_dir).table, unique_constraints
    )
    return duplicates_df.toDF("table_name", "key_name", "value_1", "value_2", "n")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or orphaned foreign keys (IDs and zip prefixes) with their row counts."""
    foreign_keys = [
        has_parent("stg_orders", "customer_id", "stg_customers"),
        has_parent("stg_order_items", "order_id", "stg_orders"),
        has_parent("stg_order_items", "product_id", "stg_products"),
        has_parent("stg_order_items", "seller_id", "stg_sellers"),
        has_parent("stg_order_payments", "order_id", "stg_orders"),
        has_parent("stg_order_reviews", "order_id", "stg_orders"),
        has_parent("stg_customers", "zip_code_prefix", "stg_geolocation"),
    ]
    return find_violating_values(
        Models.from_folder(spark, data_dir).table, foreign_keys
    ).selectExpr(
        "table_name",
        "column_name",
        "key_1 AS value",
        "if(key_1 IS NULL, 'missing', 'orphan') AS problem",
        "_rows AS row_count",
    )


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses, payment types and review scores outside the accepted values, with their row counts."""
    value_checks = [
        constraint
        for constraint in suites.staging_constraints()
        if constraint.name == "accepted_values"
    ]
    violations_df = find_violating_values(
        Models.from_folder(spark, data_dir).table, value_checks
    )
    return violations_df.toDF("table_name", "column_name", "value", "row_count")


def order_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with negative amounts, delivery before purchase, or a delivered status but no delivery date."""
    violations_df = constraints.with_violated_rule(
        Models.from_folder(spark, data_dir).order_measures, suites.order_rules()
    )
    return cast_money_to_double(
        violations_df.select(
            "order_id",
            "rule",
            "order_status",
            "purchased_at",
            "delivered_to_customer_at",
            "order_total_value",
        )
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders whose payments differ from the item and freight total by more than the tolerance."""
    orders_df = Models.from_folder(spark, data_dir).order_measures
    mismatches_df = suites.payment_reconciliation_rule().violations(
        {"fact_orders": orders_df}.get
    )
    return cast_money_to_double(
        mismatches_df.selectExpr(
            "order_id",
            "order_total_value",
            "payment_value",
            "payment_value - order_total_value AS gap",
        )
    )


def raw_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each raw export against the key declared by its source."""
    return profiles.audit_keys(
        spark, Models.from_folder(spark, data_dir).raw, EXPORT_KEYS
    )


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw export column: nulls, length, approximate distinct count and dominant value, if any."""
    models = Models.from_folder(spark, data_dir)
    return profiles.profile_columns(
        {table: models.raw(table) for table in EXPORT_COLUMNS}
    )
