"""Test that streaming jobs match their batch definitions despite out-of-order input, restarts and batch replay."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import mean

import pytest
from pyspark.errors import StreamingQueryException

from marketmill.functions.money import cast_money_to_double
from marketmill.plans.models import Models
from marketmill.queries import definitions
from marketmill.sources.raw import stream_raw
from marketmill.sources.versions import find_superseded_folders
from marketmill.streaming.orders import (
    DeliveryMonitor,
    OrderState,
    StatusCounts,
    deduplicate_updates,
    drop_recent_duplicates,
)
from marketmill.streaming.reviews import ReviewUpsert
from marketmill.streaming.sales import CategorySales, PaymentReconciliation
from tests.compare import assert_matches_sql, assert_same_rows, fetch_duckdb_rows
from tests.metrics import stage_totals
from tests.rows import (
    make_edge_case_tables,
    collect_as_dict,
    make_customer,
    make_order_item,
    build_models,
    make_order,
    make_payment,
    make_product,
    make_review,
    make_review_file,
    update,
    write_parquet,
    write_tables,
)


def split_into_three_batches(rows):
    shuffled = random.Random(2).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job one batch at a time, restarting it for each. The second batch fails after writing and is replayed."""

    def run_batches(job_class, batches_by_table, *static_tables):
        class FailingJob(job_class):
            def apply(self, batch, version, **tables):
                super().apply(batch, version, **tables)
                raise ConnectionError

        def run_to_completion(cls):
            job = cls(spark, f"{tmp_path}/job", state_partitions=2)
            streams = [
                stream_raw(spark, f"{tmp_path}/{table}", table)
                for table in batches_by_table
            ]
            job.start(*streams, *static_tables).awaitTermination()
            return job

        for batch_index, table_batches in enumerate(zip(*batches_by_table.values())):
            for table, rows in zip(batches_by_table, table_batches):
                (tmp_path / table).mkdir(exist_ok=True)
                write_parquet(tmp_path / table / f"{batch_index}.parquet", table, rows)
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="ConnectionError"):
                    run_to_completion(FailingJob)
            else:
                job = run_to_completion(job_class)
        return job

    return run_batches


@pytest.fixture
def feed():
    """Return the edge-case updates in three batches, with one update duplicated to make up a third of the feed."""
    updates = make_edge_case_tables()["order_updates"]
    return {
        "raw_order_updates": split_into_three_batches(
            updates + updates[:1] * (len(updates) // 2)
        )
    }


def test_order_state(run, feed, awkward_dir):
    job = run(OrderState, feed)
    assert_matches_sql(
        job.orders.read(),
        awkward_dir,
        definitions.get_reference_sql("current_order_versions"),
    )
    rejected = fetch_duckdb_rows(
        awkward_dir,
        "SELECT * EXCLUDE (copies) FROM judged_updates WHERE verdict <> 'accepted'",
    )
    assert_same_rows(job.quarantine.read().collect(), rejected)


def test_status_counts(spark, run, feed, awkward_dir):
    accepted_sql = "SELECT update_id, changed_at, received_at, order_status FROM judged_updates WHERE verdict = 'accepted'"
    counts, too_late = defaultdict(Counter), []
    for update_id, changed_at, received_at, status in fetch_duckdb_rows(
        awkward_dir, accepted_sql
    ):
        is_too_late = received_at - changed_at > timedelta(days=7)
        counts[changed_at.date(), status.strip().lower()][is_too_late] += 1
        too_late += [(update_id,)] * is_too_late
    job = run(StatusCounts, feed)
    assert_same_rows(
        job.counts.read().collect(),
        [(*key, n[False], n[True]) for key, n in counts.items()],
    )
    assert [
        "v0000000001" in folder for folder in find_superseded_folders(spark, job.target)
    ] == [True]
    assert_same_rows(job.too_late.read().select("update_id").collect(), too_late)


def test_delivery_monitor(spark, run, feed, awkward_dir):
    current_orders_sql = """
        SELECT purchased_at, state, order_status, delivered_to_customer_at, estimated_delivery_at
        FROM current_order_versions LEFT JOIN stg_customers USING (customer_id)
        WHERE order_status NOT IN ('canceled', 'unavailable')
    """
    order_counts = Counter()
    deliveries = defaultdict(list)
    for purchased_at, state, status, delivered_at, estimated_at in fetch_duckdb_rows(
        awkward_dir, current_orders_sql
    ):
        group = purchased_at.date().replace(day=1), state
        order_counts[group] += 1
        if status == "delivered" and delivered_at:
            deliveries[group].append(
                (
                    delivered_at > (estimated_at or datetime.max),
                    (delivered_at.date() - purchased_at.date()).days,
                )
            )
    expected = []
    for group, count in order_counts.items():
        late_flags = [is_late for is_late, _ in deliveries[group]]
        days = [float(n) for _, n in deliveries[group]]
        expected.append(
            (
                *group,
                count - len(days),
                len(days),
                sum(late_flags),
                mean(days) if days else None,
            )
        )
    job = run(
        DeliveryMonitor, feed, Models.from_folder(spark, awkward_dir).stg_customers
    )
    assert_same_rows(job.figures().collect(), expected)


def test_category_sales(spark, run, awkward_dir):
    static_tables = Models.from_folder(spark, awkward_dir).together(
        "stg_orders", "dim_products", "stg_customers"
    )
    job = run(
        CategorySales,
        {
            "raw_order_items": split_into_three_batches(
                make_edge_case_tables()["order_items"]
            )
        },
        *static_tables,
    )
    assert_matches_sql(
        cast_money_to_double(job.mart.read()),
        awkward_dir,
        definitions.get_reference_sql("category_region_sales"),
    )


def test_payment_reconciliation(run):
    items = [
        [
            make_order_item("lines first"),
            make_order_item("unpaid"),
            make_order_item(None),
        ],
        [make_order_item("twice"), make_order_item("unpriced", price=None)],
        [],
    ]
    items[2] += [
        make_order_item("paid first", price="1.14", freight="0"),
        make_order_item("twice"),
    ]
    payments = [
        [make_payment("paid first", "2.14"), make_payment("twice")],
        [make_payment("no lines"), make_payment("unpaid", None)],
        [],
    ]
    payments[2] += [
        make_payment("lines first", "6.00"),
        make_payment("lines first", "6.00"),
        make_payment("unpriced", "1.01"),
    ]
    job = run(
        PaymentReconciliation,
        {"raw_order_items": items, "raw_order_payments": payments},
    )
    assert {
        order_id: row[1:]
        for order_id, row in collect_as_dict(job.matches.read(), "order_id").items()
    } == {
        "lines first": (12, 12, "matched"),
        "paid first": (Decimal("1.14"), Decimal("2.14"), "matched"),
        "twice": (24, 12, "gap"),
        "unpriced": (0, Decimal("1.01"), "gap"),
        "unpaid": (12, None, "unpaid"),
        "no lines": (0, 12, "no_lines"),
    }


def test_review_upsert(spark, run):
    initial_reviews = [
        make_review("r1", "o1", "3", "2018-01-02 00:00:00"),
        make_review("r2", "o2", "9"),
        make_review("r3", None),
    ]
    newer_file = make_review_file(
        "newer.csv",
        make_review("r4", "o1", "5", "2018-01-04 00:00:00"),
        make_review("r6", "o3", None, None),
    )
    late_file = make_review_file(
        "late.csv",
        make_review("r0", "o1", "1", "2018-01-03 00:00:00"),
        make_review("r5", "o3", "2", None),
    )
    # Synthetic records, deliberately malformed.
    malformed_file = make_review_file(
        "bad.csv",
        ["x"],
        make_review("x", None),
        make_review("x", "o2", "5.0"),
        make_review("x", "o2", answered="n/a"),
    )
    resent_file = ("resent.csv", *late_file[1:])
    staged_df = build_models(spark, order_reviews=initial_reviews).stg_order_reviews
    job = run(
        ReviewUpsert,
        {
            "raw_review_files": [
                [newer_file],
                [late_file, malformed_file],
                [resent_file],
            ]
        },
        staged_df,
    )
    assert collect_as_dict(job.reviews.read(), "order_id", "review_id") == {
        "o1": "r4",
        "o2": "r2",
        "o3": "r5",
        None: "r3",
    }
    assert job.reviews.read().dtypes == staged_df.dtypes
    rejected = (
        job.quarantine.read()
        .orderBy("record_number")
        .select("file_name", "reason")
        .collect()
    )
    assert rejected == [
        ("bad.csv", reason)
        for reason in ("ragged", "missing_order_id", "bad_score", "bad_time")
    ]


def test_deduplicates_hot_key_per_partition_and_uses_one_stateful_operator(
    spark, tmp_path
):
    skewed_df = spark.range(0, 90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS update_id"
    )
    assert drop_recent_duplicates(skewed_df).selectExpr(
        "count_if(update_id = 0)", "count(*)"
    ).first() == (3, 60_003)
    stream_df = deduplicate_updates(
        stream_raw(spark, str(tmp_path), "raw_order_updates")
    )
    assert (
        stream_df._jdf.queryExecution().analyzed().toString().count("Deduplicate") == 1
    )


@pytest.mark.parametrize(
    ("kind", "table", "static", "batch"),
    [
        (
            CategorySales,
            "raw_order_items",
            ("stg_orders", "dim_products", "stg_customers"),
            lambda n: make_order_item("o1"),
        ),
        (
            DeliveryMonitor,
            "raw_order_updates",
            ("stg_customers",),
            lambda n: update(n, "2018-01-01", make_order("o1")),
        ),
        (
            ReviewUpsert,
            "raw_review_files",
            ("stg_order_reviews",),
            lambda n: make_review_file(str(n), make_review("r", "o1")),
        ),
    ],
)
def test_rows_read_per_batch_do_not_scale_with_table_size(
    spark, tmp_path, kind, table, static, batch
):
    def count_rows_read_after_restart(table_size):
        folder = tmp_path / str(table_size)
        ids = range(table_size)
        (folder / "inbox").mkdir(parents=True)
        write_tables(
            folder,
            customers=[make_customer(f"c{n}") for n in ids],
            products=[make_product(f"p{n}") for n in ids],
            orders=[make_order(f"o{n}", f"c{n}") for n in ids],
            order_reviews=[make_review(f"r{n}", f"o{n}") for n in ids],
        )
        static_tables = Models.from_folder(spark, folder).together(*static)
        for batch_index in range(2):
            write_parquet(
                folder / "inbox" / f"{batch_index}.parquet", table, [batch(batch_index)]
            )
            job = kind(spark, f"{folder}/job", state_partitions=1, bucket_rows=200)
            with stage_totals(spark) as metrics:
                job.start(
                    stream_raw(spark, f"{folder}/inbox", table), *static_tables
                ).awaitTermination()
        return metrics["inputRecords"]

    assert (
        0
        < count_rows_read_after_restart(3900)
        < 1.2 * count_rows_read_after_restart(390)
    )
