"""Tests for warehouse loads, builds, resumed builds and queries."""

from datetime import date
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from marketmill.functions.money import cast_money_to_double
from marketmill.plans.build import build_warehouse, parquet_table_names
from marketmill.plans.layout import PartitionedLineFact
from marketmill.plans.load import LINEAGE_COLUMNS, load_exports, load_control_totals
from marketmill.plans.models import (
    ANALYTICS_TABLES,
    STAGING_VIEWS,
    STORED_INPUTS,
    Models,
)
from marketmill.queries import definitions
from marketmill.sources.raw import EXPORT_COLUMNS, raw_path
from marketmill.sources.warehouse import Warehouse, scratch_warehouse
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    make_edge_case_tables,
    make_valid_tables,
    make_order_item,
    make_payment,
    make_review,
    write_exports,
    write_parquet,
    write_tables,
)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Yield a warehouse built from the edge-case dataset after loading its CSV exports twice."""
    exports_dir = write_exports(
        tmp_path_factory.mktemp("exports"), **make_edge_case_tables()
    )
    with scratch_warehouse(spark) as warehouse:
        assert load_exports(exports_dir, warehouse) == load_exports(
            exports_dir, warehouse
        )
        build_warehouse(warehouse)
        yield warehouse


@pytest.mark.parametrize("table", EXPORT_COLUMNS)
def test_raw_table_matches_export_and_has_lineage_columns(built, table):
    raw_df = built.table(table)
    assert_same_rows(
        raw_df.drop(*LINEAGE_COLUMNS).collect(),
        make_edge_case_tables()[table.removeprefix("raw_")],
    )
    ((loaded_at, source_file),) = raw_df.select(*LINEAGE_COLUMNS).distinct().collect()
    assert loaded_at is not None and source_file == f"{table}.csv"


def test_control_totals_cover_every_loaded_column(built):
    expected = []
    for table, columns in EXPORT_COLUMNS.items():
        for column, values in zip(
            columns, zip(*make_edge_case_tables()[table.removeprefix("raw_")])
        ):
            char_count = sum(len(value or "") for value in values)
            expected.append(
                (
                    table,
                    column,
                    len(values),
                    values.count(None),
                    char_count,
                    f"{table}.csv",
                )
            )
    assert_same_rows(load_control_totals(built).collect(), expected)


@pytest.mark.parametrize("name", STAGING_VIEWS + ANALYTICS_TABLES)
def test_published_model_matches_reference_sql(built, awkward_dir, name):
    assert_matches_sql(
        cast_money_to_double(built.table(name)),
        awkward_dir,
        definitions.get_reference_sql(name),
    )


def test_staging_uses_views_and_analytics_uses_external_tables(spark, built):
    table_types = [
        {table.tableType for table in spark.catalog.listTables(layer.namespace)}
        for layer in (built.staging, built.analytics)
    ]
    assert table_types == [{"VIEW"}, {"EXTERNAL"}]
    assert (
        len(built.raw.superseded()) == len(EXPORT_COLUMNS)
        and built.analytics.superseded() == []
    )


def test_sql_preserves_row_order_types_and_current_database(spark, built):
    statement = """
        WITH months AS (SELECT month_start FROM monthly_sales WHERE month_start >= :since)
        SELECT * FROM months ORDER BY month_start DESC;
    """
    months = [
        month for (month,) in built.sql(statement, since=date(2018, 1, 1)).collect()
    ]
    assert months == [date(2018, 8, 1), date(2018, 7, 1), date(2018, 1, 1)]
    assert built.sql("-- list\nSHOW TABLES").count() == len(ANALYTICS_TABLES)
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize(
    ("statement", "first_value"),
    [
        ("SELECT 1; -- note", 1),
        ("SELECT 'a;b' -- it's; so\n;; /* done */", "a;b"),
        ("-- list\nSHOW COLUMNS IN dim_date", "date_day"),
        ("/* c */ DESCRIBE dim_date;", "date_day"),
    ],
)
def test_sql_accepts_comments(built, statement, first_value):
    assert built.sql(statement).first()[0] == first_value


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE dim_date",
        "/* SHOW */ DROP TABLE dim_date",
        "SHOW TABLES; DROP TABLE dim_date",
        "WITH d AS (SELECT * FROM dim_date) INSERT INTO dim_date SELECT * FROM d",
        "FROM dim_date INSERT INTO dim_date SELECT *",
        "SELECT 1); DROP TABLE dim_date; SELECT (1",
    ],
)
def test_sql_rejects_write_statements(built, statement):
    with pytest.raises(ValueError, match="read-only"):
        built.sql(statement)
    assert built.table("dim_date").count() == 1096


def test_missing_export_is_reported_and_nothing_is_loaded(warehouse, tmp_path):
    exports_dir = write_exports(tmp_path, **make_valid_tables())
    with pytest.raises(FileNotFoundError, match="returns.csv"):
        load_exports(
            exports_dir,
            warehouse,
            {"raw_orders.csv": "raw_orders", "returns.csv": "raw_returns"},
        )
    assert warehouse.raw.table_names() == []


def test_new_export_column_is_loaded(warehouse, tmp_path):
    for text in ("a\n1\n", "a,b\n2,3\n"):
        (tmp_path / "extra.csv").write_text(text)
        load_exports(str(tmp_path), warehouse, {"extra.csv": "raw_extra"})
    assert warehouse.table("raw_extra").select("a", "b").collect() == [("2", "3")]


def test_load_does_not_overwrite_table_it_does_not_own(spark, warehouse, tmp_path):
    spark.sql(f"CREATE DATABASE {warehouse.raw.namespace}")
    spark.range(3).write.saveAsTable(warehouse.raw.qualified("raw_orders"))
    with pytest.raises(ValueError, match="another prefix"):
        load_exports(
            write_exports(tmp_path), warehouse, {"raw_orders.csv": "raw_orders"}
        )
    assert warehouse.table("raw_orders").count() == 3


def test_failed_build_is_not_published_and_resumes_only_on_same_input(
    spark, warehouse, tmp_path
):
    subset_dir = write_exports(
        tmp_path / "fewer",
        **make_valid_tables() | {"orders": make_valid_tables()["orders"][:2]},
    )
    load_exports(write_exports(tmp_path / "all", **make_valid_tables()), warehouse)
    build_warehouse(warehouse)
    load_exports(subset_dir, warehouse)
    order_fact = warehouse.analytics.stored("fact_orders")

    def write_one_row_and_fail(df, version):
        with order_fact.versions.publish(version) as folder:
            df.limit(1).write.parquet(folder)
            raise ConnectionError

    with patch.object(order_fact, "replace", write_one_row_and_fail), pytest.raises(
        ConnectionError
    ):
        build_warehouse(warehouse)
    restarted = Warehouse(spark, warehouse.root, warehouse.prefix).attach()
    assert (
        restarted.table("fact_order_items").count()
        == restarted.table("fact_orders").count()
        == 4
    )

    rebuilt = {
        table
        for table, action in build_warehouse(restarted, resume=True).items()
        if action == "built"
    }
    assert rebuilt == {
        "fact_orders",
        *(mart for mart, inputs in STORED_INPUTS.items() if "fact_orders" in inputs),
    }
    assert (
        restarted.table("fact_order_items").count()
        == restarted.table("monthly_sales").first().orders
        == 2
    )
    load_exports(subset_dir, restarted)
    assert set(build_warehouse(restarted, resume=True).values()) == {"built"}


def test_resumed_build_detects_replaced_parquet_file(warehouse, tmp_path):
    raw_tables = parquet_table_names(
        warehouse, write_tables(tmp_path, **make_valid_tables())
    )
    failing_write = patch.object(
        warehouse.analytics.stored("fact_orders"),
        "replace",
        side_effect=ConnectionError,
    )
    with failing_write, pytest.raises(ConnectionError):
        build_warehouse(warehouse, raw_tables)
    write_parquet(
        raw_path(tmp_path, "raw_orders"),
        "raw_orders",
        make_valid_tables()["orders"][:2],
    )
    assert (
        list(build_warehouse(warehouse, raw_tables, resume=True).values())
        == ["built"] * 12
    )
    assert (
        warehouse.table("fact_order_items").count()
        == warehouse.table("fact_orders").count()
        == 2
    )


@pytest.mark.parametrize(
    ("table", "row", "column"),
    [
        # Synthetic values, deliberately malformed.
        (
            "order_reviews",
            make_review("r", None, answered="n/a"),
            "review_answer_timestamp",
        ),
        ("order_payments", make_payment(None, number="first"), "payment_sequential"),
        ("order_items", make_order_item(None, number="1.5"), "order_item_id"),
    ],
)
def test_malformed_value_fails_build_even_if_unused(
    warehouse, tmp_path, table, row, column
):
    tables = make_valid_tables() | {table: [row]}
    with pytest.raises(PySparkException, match=column):
        build_warehouse(
            warehouse, parquet_table_names(warehouse, write_tables(tmp_path, **tables))
        )


def test_partitioned_fact_is_complete_sorted_and_prunes_partitions(
    spark, awkward_dir, tmp_path
):
    items_df = Models.from_folder(spark, awkward_dir).fact_order_items
    PartitionedLineFact(spark, str(tmp_path)).replace(items_df)
    fact_table = PartitionedLineFact(spark, str(tmp_path))
    assert_same_rows(fact_table.read().collect(), items_df.collect())
    for file in fact_table.read().inputFiles():
        rows = pq.ParquetFile(urlparse(file).path).read().to_pylist()
        sort_keys = [(row["product_id"] or "", row["seller_id"] or "") for row in rows]
        assert sort_keys == sorted(sort_keys)

    filtered_df = fact_table.between(date(2017, 1, 16), date(2017, 2, 15))
    assert_same_rows(
        filtered_df.collect(),
        items_df.filter(
            "purchase_date BETWEEN '2017-01-16' AND '2017-02-15'"
        ).collect(),
    )
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 2
