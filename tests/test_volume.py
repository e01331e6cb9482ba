"""Test that the daily job reduces shuffle and storage size without changing its results. All IDs are synthetic."""

from hashlib import md5

import pyarrow.parquet as pq

from marketmill.functions.ids import compute_with_packed_ids, packed, unpacked
from marketmill.plans.build import build_warehouse, parquet_table_names
from marketmill.plans.models import ANALYTICS_TABLES, STORED_INPUTS, Models
from marketmill.quality import constraints as c
from marketmill.quality import expectations as e
from marketmill.session import run_concurrently, session_options
from marketmill.sources.scratch import create_literal_df, materialize
from marketmill.sources.tables import StoredTable
from tests.compare import assert_same_rows
from tests.metrics import stage_totals
from tests.rows import (
    make_customer,
    make_order_item,
    make_order,
    make_payment,
    make_product,
    make_review,
    make_seller,
    write_tables,
)


def make_hashed_id(prefix, number):
    return md5(f"{prefix}{number}".encode()).hexdigest()


def test_id_packing_round_trips_without_collisions(spark):
    ids = [
        make_hashed_id("o", 1),
        make_hashed_id("o", 1).upper(),
        "",
        "0",
        "00",
        "0000",
        "a",
        "0a",
        "61",
        "6101",
        "ab\n",
        "a\n",
    ]
    ids += ["\0", "\1", "a\0", " 61 ", "é", "😀", None]
    packed_df = materialize(create_literal_df(spark, zip(ids), "id string")).selectExpr(
        "id", f"{packed('id')} AS short"
    )
    rows = packed_df.selectExpr("*", f"{unpacked('short')} AS back").collect()
    assert all(
        row.back == row.id and (row.short is None) == (row.id is None) for row in rows
    )
    assert len({repr(row.short) for row in rows}) == len(ids)


def test_id_column_with_mixed_types_is_not_packed(spark):
    tables = {
        "numbers": spark.range(10, 12),
        "texts": create_literal_df(spark, [("10",)], "id string"),
    }
    joined_df = compute_with_packed_ids(
        tables, ["id"], lambda inputs: inputs["numbers"].join(inputs["texts"], "id")
    )
    assert joined_df.collect() == [(10,)]


def test_build_matches_baseline_models_with_fewer_shuffle_bytes(
    spark, warehouse, tmp_path
):
    ids = [
        [make_hashed_id(prefix, n) if n % 50 else f"{prefix}{n}" for prefix in "ocups"]
        for n in range(2000)
    ]
    folder = write_tables(
        tmp_path,
        customers=[
            make_customer(customer_id, unique_id)
            for _, customer_id, unique_id, _, _ in ids
        ],
        sellers=[make_seller(seller_id) for *_, seller_id in ids],
        products=[make_product(product_id) for *_, product_id, _ in ids],
        orders=[make_order(order_id, customer_id) for order_id, customer_id, *_ in ids],
        order_items=[
            make_order_item(order_id, "1", product_id, seller_id)
            for order_id, _, _, product_id, seller_id in ids
        ],
        order_payments=[make_payment(order_id) for order_id, *_ in ids],
        order_reviews=[make_review("r", order_id) for order_id, *_ in ids],
    )

    def collect_baseline_rows(name):
        stored_inputs = {
            table: warehouse.table(table) for table in STORED_INPUTS.get(name, ())
        }
        return (
            Models(spark, Models.from_folder(spark, folder).raw, stored=stored_inputs)
            .table(name)
            .collect()
        )

    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with stage_totals(spark) as build_metrics:
            build_warehouse(warehouse, parquet_table_names(warehouse, folder))
        with stage_totals(spark) as baseline_metrics:
            expected = run_concurrently(spark, collect_baseline_rows, ANALYTICS_TABLES)
    for name, rows in expected.items():
        assert_same_rows(warehouse.table(name).collect(), rows)
    assert (
        build_metrics["shuffleWriteBytes"]
        < 0.85 * baseline_metrics["shuffleWriteBytes"]
    )


def test_expectations_reuse_key_counts_from_constraints(spark):
    df = spark.range(5000).selectExpr(
        "if(id < 3, NULL, greatest(id, 4)) AS a", "if(id < 2, NULL, 1) AS b"
    )
    get_table, key_counts = {"t": df}.get, {}
    c.check_constraints(
        get_table, [c.unique("t", "a"), c.unique_combination("t", "a", "b")], key_counts
    )
    expectations = [e.expect_unique("t", "a"), e.expect_compound_unique("t", "a", "b")]
    with stage_totals(spark) as metrics:
        results = e.check_expectations(get_table, expectations, key_counts)
    assert [(result.tested, result.unexpected) for result in results] == [
        (4997, 2),
        (4998, 2),
    ]
    assert metrics["shuffleWriteRecords"] < 500


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    def write_and_get_codecs(name):
        StoredTable(spark, str(tmp_path / name)).replace(
            spark.range(10, numPartitions=1)
        )
        return {
            pq.read_metadata(part).row_group(0).column(0).compression
            for part in tmp_path.glob(f"{name}/*/part-*")
        }

    assert write_and_get_codecs("default") == {"ZSTD"}
    with session_options(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_get_codecs("chosen") == {"SNAPPY"}


def test_uniqueness_check_shuffles_fewer_bytes_than_string_key_size(spark):
    df = spark.range(20_000).selectExpr("md5(string(greatest(id, 1))) AS id")
    with stage_totals(spark) as metrics:
        duplicates = c.find_violating_values(
            lambda _: df, [c.unique("t", "id")]
        ).collect()
    assert duplicates == [("t", "id", make_hashed_id("", 1), 2)]
    assert metrics["shuffleWriteBytes"] < 20_000 * 30
