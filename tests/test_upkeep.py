"""Tests for batch ingestion and merging of order updates, review files and seller exports."""

import csv
import io
from collections import defaultdict
from datetime import date, datetime

import pytest

from marketmill.operators import feed, history, review_files
from marketmill.plans import intake
from marketmill.plans.incremental import MonthlySales, SellerHistory, StoredOrders
from marketmill.queries import upkeep
from marketmill.sources.raw import read_raw
from tests.compare import assert_same_rows
from tests.rows import (
    collect_as_dict,
    make_order_item,
    build_models,
    make_order,
    raw,
    update,
    write_tables,
)

FIELDS = review_files.REVIEW_FIELDS

# Synthetic CSV files, deliberately malformed.
EDGE_CASE_FILES = [
    "",
    "\r\n\n",
    "\N{BYTE ORDER MARK}" + ",".join(FIELDS),
    '\n"order_id","review_id",order_id,"a ""b"", c"\r\n"o,1",r1,ignored,x\r\n\r\n"",,,\r\nshort\r\n1,2,3,4,5',
    'review_comment_message,Review_ID\n" ""a""\r\n\nb\\",x\nlone\rreturn, \n""""," "\n',
    'review_id\n""\n' + '"' + 'long "" text,\n' * 5000 + '"\n',
]


def test_update_validation_applies_first_matching_rule(spark):
    # Synthetic timestamps, deliberately malformed.
    invalid_timestamps = [
        "n/a",
        "",
        "09/05/2018 22:41",
        "2018-02-30 10:00:00",
        "0000-00-00 00:00:00",
        "2018-07-19 1",
    ]
    invalid_timestamps += [
        "2018-07-19 24:00:00",
        "2018-07-19T10:00:00",
        " 2018-07-19 10:00:00",
        "2018-07-19 10:00:00\n",
    ]
    cases = [
        (make_order(None, None, None), "missing_order_id"),
        (make_order("o", None, None), "missing_customer_id"),
        (make_order("o", status=None, purchased=None), "bad_status"),
        (make_order("o", status="\tshipped"), "bad_status"),
        (make_order("o", purchased=None, promised="n/a"), "missing_purchase_time"),
        (
            make_order(
                "o", status=" Shipped ", arrived=None, approved="2016-02-29 00:00:00"
            ),
            "accepted",
        ),
        *((make_order("o", promised=text), "bad_time") for text in invalid_timestamps),
    ]
    updates = [update(n, "2018-01-01", version) for n, (version, _) in enumerate(cases)]
    verdicts = collect_as_dict(
        feed.with_verdict(raw(spark, "raw_order_updates", updates)),
        "update_id",
        "verdict",
    )
    assert verdicts == {n: verdict for n, (_, verdict) in enumerate(cases)}


def test_duplicate_counts_accumulate_across_batches_but_not_replays(spark, tmp_path):
    valid = update(1, "2018-01-01", make_order("o"))
    invalid = update(2, "2018-01-01", make_order("o", status=" Lost "))
    batches = {"first": [valid, invalid, invalid], "second": [invalid]}
    for batch_name, expected_copies in [("first", 2), ("second", 3), ("first", 3)]:
        tables = intake.ingest_order_updates(
            raw(spark, "raw_order_updates", batches[batch_name]),
            str(tmp_path),
            batch_name,
        )
        assert tables.quarantine.read().collect() == [
            (*invalid, "bad_status", expected_copies)
        ]
    assert tables.accepted.read().select("purchased_at", "copies").collect() == [
        (datetime(2017, 3, 1, 10), 1)
    ]


def test_stale_update_does_not_overwrite_newer_version(spark, tmp_path):
    stored_orders = StoredOrders(spark, str(tmp_path))
    stored_orders.replace(
        build_models(
            spark,
            orders=[
                make_order(order_id)
                for order_id in ("same", "stale", "updated", "kept")
            ],
        ).stg_orders
    )
    updates = [
        update(1, "2018-01-01", make_order("same")),
        update(
            2,
            "2017-03-08 15:00:00",
            make_order("stale", status="shipped", arrived=None),
        ),
        update(4, "2018-01-02", make_order("updated", status="canceled", arrived=None)),
        update(3, "2018-01-02", make_order("updated", status="shipped")),
        update(5, "2010-01-01", make_order("inserted")),
    ]
    actions = collect_as_dict(
        stored_orders.merge_feed(raw(spark, "raw_order_updates", updates)),
        "order_id",
        "action",
    )
    assert actions == {
        "same": "unchanged",
        "stale": "stale",
        "updated": "updated",
        "inserted": "inserted",
    }
    merged = collect_as_dict(stored_orders.read(), "order_id")
    assert (
        merged["updated"].order_status,
        merged["updated"].delivered_to_customer_at,
    ) == ("canceled", None)

    stored_orders.merge_feed(raw(spark, "raw_order_updates", updates))
    late_updates = [
        updates[3],
        update(0, "2017-12-31", make_order("same", status="canceled")),
    ]
    assert {
        row.action
        for row in stored_orders.merge_feed(
            raw(spark, "raw_order_updates", late_updates)
        ).collect()
    } == {"stale"}
    assert collect_as_dict(stored_orders.read(), "order_id") == merged


def test_merge_rewrites_only_affected_months_and_drops_empty_partitions(
    spark, tmp_path
):
    january, february, may = (f"2017-0{month}-01 00:00:00" for month in (1, 2, 5))
    orders = [
        make_order("quiet", purchased=january),
        make_order("lost", purchased=february),
        make_order("undated", purchased=None),
    ]
    models = build_models(
        spark,
        orders=orders,
        order_items=[
            make_order_item("waiting"),
            make_order_item("undated"),
            make_order_item("quiet"),
        ],
    )
    sales = MonthlySales(spark, str(tmp_path))
    sales.replace(models.fact_orders)
    versions = [
        make_order("lost", status="canceled", purchased=february),
        make_order("undated"),
        make_order("waiting", purchased=may),
    ]
    updates_df = raw(
        spark,
        "raw_order_updates",
        [update(n, "2018-01-01", version) for n, version in enumerate(versions)],
    )

    assert set(sales.merge_feed(updates_df, models)) == {
        date(2017, 2, 1),
        None,
        date(2017, 3, 1),
        date(2017, 5, 1),
    }
    expected_revenue = {date(2017, month, 1): 12 for month in (1, 3, 5)}
    assert (
        collect_as_dict(sales.mart.read(), "month_start", "total_revenue")
        == expected_revenue
    )
    rewritten_df = spark.read.parquet(sales.mart.versions.latest().path)
    assert date(2017, 1, 1) not in collect_as_dict(rewritten_df, "month_start")

    reopened = MonthlySales(spark, str(tmp_path))
    late_update_df = raw(
        spark,
        "raw_order_updates",
        [update(9, "2017-12-31", make_order("lost", purchased=february))],
    )
    assert (
        reopened.merge_feed(updates_df, models)
        == reopened.merge_feed(late_update_df, models)
        == []
    )
    assert (
        collect_as_dict(reopened.mart.read(), "month_start", "total_revenue")
        == expected_revenue
    )


def test_seller_history_ignores_formatting_and_gaps_but_tracks_reverted_values(spark):
    city_by_month = {1: "Lagoa", 2: " LAGOA ", 4: None, 5: None, 6: "lagoa"}
    exports_df = raw(
        spark,
        "raw_seller_exports",
        [("s", date(2018, m, 1), "1", city, "sp") for m, city in city_by_month.items()],
    )
    versions_df = history.build_seller_history(exports_df).selectExpr(
        "version", "city", "month(valid_from)", "month(valid_to)"
    )
    assert versions_df.orderBy("version").collect() == [
        (1, "lagoa", 1, 4),
        (2, None, 4, 6),
        (3, "lagoa", 6, None),
    ]


def test_merging_out_of_order_and_replayed_exports_matches_full_rebuild(
    spark, awkward_dir, tmp_path
):
    exports_df = read_raw(spark, awkward_dir, "raw_seller_exports")
    seller_history = SellerHistory(spark, str(tmp_path))
    for months in ("3, 6", "1, 5", "2, 4", "2, 3"):
        seller_history.merge_exports(
            exports_df.filter(f"month(exported_on) IN ({months})")
        )
    assert_same_rows(
        seller_history.read().collect(),
        history.build_seller_history(exports_df).collect(),
    )


def test_late_export_splits_version_and_correction_merges_it_back(spark, tmp_path):
    seller_history = SellerHistory(spark, str(tmp_path))
    for city_by_month, expected_cities in [
        ({1: "a", 3: "a"}, "a"),
        ({2: "b"}, "aba"),
        ({2: "a"}, "a"),
    ]:
        rows = [
            (None, date(2018, month, 1), "1", city, "sp")
            for month, city in city_by_month.items()
        ]
        seller_history.merge_exports(raw(spark, "raw_seller_exports", rows))
        assert collect_as_dict(seller_history.read(), "version", "city") == dict(
            enumerate(expected_cities, start=1)
        )


@pytest.fixture(params=["sample", "odd"])
def files_dir(request, data_dir, tmp_path):
    files = [
        (f"{n}.csv", datetime(2018, 1, n + 1), text)
        for n, text in enumerate(EDGE_CASE_FILES * 2)
    ]
    return (
        data_dir
        if request.param == "sample"
        else write_tables(tmp_path, review_files=files)
    )


def parse_csv_files(spark, files_dir):
    """Parse review files with csv.reader, yielding (name, received_at, header, records) for each with a header."""
    for name, received_at, text in read_raw(
        spark, files_dir, "raw_review_files"
    ).collect():
        # csv.reader treats a lone carriage return as a record terminator unless it is quoted.
        quoted = text.replace("lone\rreturn", '"lone\rreturn"')
        lines = io.StringIO(quoted.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        if records := [record for record in csv.reader(lines) if record]:
            yield name, received_at, records[0], records[1:]


def test_review_records_match_python_csv_reader(spark, files_dir):
    expected = []
    for name, _, header, records in parse_csv_files(spark, files_dir):
        for record_number, record in enumerate(records, start=1):
            is_well_formed = len(record) == len(header)
            values = [
                (
                    record[header.index(field)] or None
                    if is_well_formed and field in header
                    else None
                )
                for field in FIELDS
            ]
            expected.append(
                (name, record_number, "loaded" if is_well_formed else "ragged", *values)
            )
    assert_same_rows(upkeep.review_files_load(spark, files_dir).collect(), expected)


def test_header_drift_matches_python_csv_reader(spark, files_dir):
    arrival_times_by_header = defaultdict(list)
    for _, received_at, header, _ in parse_csv_files(spark, files_dir):
        arrival_times_by_header[tuple(header)].append(received_at)
    expected = []
    for header, times in arrival_times_by_header.items():
        positions = [header.index(field) for field in FIELDS if field in header]
        missing = ",".join(field for field in FIELDS if field not in header)
        extra = ",".join(name for name in header if name not in FIELDS)
        is_reordered = positions != sorted(positions)
        expected.append(
            (
                ",".join(header),
                len(times),
                min(times),
                max(times),
                missing,
                extra,
                is_reordered,
            )
        )
    assert_same_rows(
        upkeep.review_files_header_drift(spark, files_dir).collect(), expected
    )


def test_ragged_records_are_quarantined_verbatim(spark, tmp_path):
    files_df = raw(
        spark, "raw_review_files", [("f.csv", datetime(2018, 1, 1), EDGE_CASE_FILES[3])]
    )
    quarantined_df = (
        intake.load_review_files(files_df, str(tmp_path))
        .quarantine.read()
        .drop("_loaded_at")
    )
    assert_same_rows(
        quarantined_df.collect(), [("f.csv", 3, "short"), ("f.csv", 4, "1,2,3,4,5")]
    )
