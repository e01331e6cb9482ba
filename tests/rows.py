"""Factories for raw test tables. All rows here and in the tests are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from marketmill.plans.models import Models
from marketmill.settings import DEFAULTS
from marketmill.sources.raw import EXPORT_COLUMNS, RAW_SCHEMAS, raw_path
from marketmill.sources.scratch import create_literal_df

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_customer(
    customer_id, person="ana", zip_prefix="01000", city="lagoa", state="SP"
):
    return customer_id, person, zip_prefix, city, state


def make_seller(seller_id, zip_prefix="01000", city="lagoa", state="SP"):
    return seller_id, zip_prefix, city, state


def make_order(
    order_id,
    customer_id="c1",
    status="delivered",
    purchased="2017-03-01 10:00:00",
    approved="2017-03-01 11:00:00",
    shipped="2017-03-03 09:00:00",
    arrived="2017-03-08 15:00:00",
    promised="2017-03-15 00:00:00",
):
    return (
        order_id,
        customer_id,
        status,
        purchased,
        approved,
        shipped,
        arrived,
        promised,
    )


def make_order_item(
    order_id, number="1", product_id="p1", seller_id="s1", price="10.00", freight="2.00"
):
    return (
        order_id,
        number,
        product_id,
        seller_id,
        "2017-03-05 00:00:00",
        price,
        freight,
    )


def make_payment(
    order_id, value="12.00", payment_type="credit_card", number="1", instalments="1"
):
    return order_id, number, payment_type, instalments, value


def make_review(
    review_id,
    order_id,
    score="5",
    answered="2017-03-10 08:00:00",
    title=None,
    message=None,
):
    return review_id, order_id, score, title, message, "2017-03-09 00:00:00", answered


def make_product(product_id, category="livros", width="3"):
    return product_id, category, "20", "300.0", "1", "500", "10", "2", width


def update(update_id, changed_at_iso, order_row, delay=timedelta(minutes=1)):
    changed_at = datetime.fromisoformat(changed_at_iso)
    return update_id, changed_at, changed_at + delay, *order_row


def to_csv_text(*records, line_end="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue()


def make_review_file(name, *reviews):
    return (
        name,
        datetime(2018, 1, 1),
        to_csv_text(EXPORT_COLUMNS["raw_order_reviews"], *reviews),
    )


def raw(spark, table, rows):
    return create_literal_df(spark, rows, RAW_SCHEMAS[table])


def build_models(spark, settings=DEFAULTS, **tables):
    """Build ``Models`` from rows passed by table name, e.g. ``orders=[...]``. Omitted tables are empty."""
    return Models(
        spark,
        lambda table: raw(spark, table, tables.get(table.removeprefix("raw_"), [])),
        settings,
    )


def write_parquet(path, table, rows):
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, RAW_SCHEMAS[table].split(","))
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(output_dir, **tables):
    """Write every raw table as Parquet and return the output directory."""
    for table in RAW_SCHEMAS:
        write_parquet(
            raw_path(output_dir, table),
            table,
            tables.get(table.removeprefix("raw_"), []),
        )
    return str(output_dir)


def write_exports(output_dir, **tables):
    """Write the nine CSV exports and return the output directory."""
    output_dir.mkdir(exist_ok=True)
    for table, columns in EXPORT_COLUMNS.items():
        text = to_csv_text(columns, *tables.get(table.removeprefix("raw_"), []))
        (output_dir / f"{table}.csv").write_text(text, encoding="utf-8", newline="")
    return str(output_dir)


def make_valid_tables():
    """Return raw tables for four orders that pass every data quality rule."""
    order_numbers = range(1, 5)
    return {
        "customers": [
            make_customer(f"c{n}", person=f"person{n}") for n in order_numbers
        ],
        "sellers": [make_seller("s1")],
        "geolocation": [("1000", "-23.5", "-46.5", "SP")],
        "orders": [make_order(f"o{n}", f"c{n}") for n in order_numbers],
        "order_items": [make_order_item(f"o{n}") for n in order_numbers],
        "order_payments": [make_payment(f"o{n}") for n in order_numbers],
        "order_reviews": [make_review(f"r{n}", f"o{n}") for n in order_numbers],
        "products": [make_product("p1")],
        "category_translation": [("livros", "books")],
    }


def make_edge_case_tables(seed=1, n_orders=400):
    """Generate small, low-cardinality raw tables with many ties, duplicates, nulls and orphaned foreign keys."""
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.07 else rng.choice(values)

    def random_id(prefix, count):
        return choice_or_null(
            f"{prefix}0", *(f"{prefix}{rng.randrange(count + 3)}" for _ in range(3))
        )

    def random_timestamp(start, day_offsets):
        timestamp = start + timedelta(
            days=rng.choice(day_offsets), hours=rng.choice((0, 0, 10, 23))
        )
        return choice_or_null(f"{timestamp:%Y-%m-%d %H:%M:%S}")

    def random_address():
        zip_prefix = choice_or_null(
            "123", "00123", "4567890", "45678", "999", " 12", "777"
        )
        city = choice_or_null(" São João ", 'a "b", c', "\tvila", " ")
        return (
            zip_prefix,
            city,
            choice_or_null("SP", " sp", "RJ", "M.G", "XYZ", "ba", "AC"),
        )

    def random_order(order_id):
        months = [
            (2015, 12),
            (2017, 1),
            (2017, 2),
            (2017, 10),
            (2018, 1),
            (2018, 7),
            (2018, 8),
        ]
        start = datetime(*rng.choice(months), 15)
        status = choice_or_null(
            *["delivered"] * 8,
            " Delivered ",
            "canceled",
            "UNAVAILABLE",
            "shipped",
            "returned",
        )
        timestamps = (
            random_timestamp(start, day_offsets)
            for day_offsets in (
                [0, 1],
                [0, 1],
                [-1, 2, 3],
                [-2, 5, 9, 10, 260],
                [9, 20],
            )
        )
        return make_order(order_id, random_id("c", n_orders), status, *timestamps)

    def random_review():
        message = choice_or_null(None, "ok", ' two\r\nlines, "quoted" \\', "ótimo 😀\n")
        answered_at = random_timestamp(datetime(2018, 1, 1), [0, 1])
        return make_review(
            random_id("r", 50),
            random_id("o", n_orders),
            choice_or_null(*"012345"),
            answered_at,
            choice_or_null("a", "B"),
            message,
        )

    def random_amount():
        return choice_or_null(
            "10.00", "10", "19.90", "0.01", "0", "-5.50", "1.00", "250.5"
        )

    updates = [
        update(
            n,
            f"{rng.choice((2017, 2018))}-0{rng.choice((1, 9))}-15",
            random_order(random_id("o", n_orders + 40)),
            delay,
        )
        for n in range(n_orders)
        for delay in [timedelta(hours=rng.choice((1, 168, 169)))]
    ]
    categories = [f"cat{n}" for n in range(14)]
    return {
        "customers": [
            make_customer(f"c{n}", random_id("u", n_orders // 2), *random_address())
            for n in range(n_orders)
        ],
        "sellers": [make_seller(f"s{n}", *random_address()) for n in range(70)],
        "geolocation": [
            (
                random_address()[0],
                choice_or_null("-34", "6", "-10.5", "45", "-20.25"),
                choice_or_null("-74", "-50.5", "46"),
                random_address()[2],
            )
            for _ in range(200)
        ],
        "orders": [random_order(f"o{n}") for n in range(n_orders)],
        "order_items": [
            make_order_item(
                random_id("o", n_orders),
                choice_or_null("1", "2.0", "3"),
                random_id("p", 300),
                random_id("s", 65),
                random_amount(),
                random_amount(),
            )
            for _ in range(3 * n_orders)
        ],
        "order_payments": [
            make_payment(
                random_id("o", n_orders),
                random_amount(),
                choice_or_null(" Voucher", "boleto", "pix"),
                choice_or_null("1", "2"),
                choice_or_null("1", "3.0"),
            )
            for _ in range(2 * n_orders)
        ],
        "order_reviews": [random_review() for _ in range(2 * n_orders)],
        "products": [
            make_product(
                f"p{n}",
                choice_or_null(*categories, "CAT1", " cat2"),
                choice_or_null("3", "0.5"),
            )
            for n in range(300)
        ],
        "category_translation": [
            ("cat0", None),
            ("cat1", "shared"),
            ("cat2", "shared"),
            ("cat3", "it's, odd"),
        ],
        "order_updates": updates + updates[::7],
        "seller_exports": [
            (
                f"s{rng.randrange(9)}",
                date(2018, rng.randint(1, 6), 1),
                *random_address(),
            )
            for _ in range(70)
        ],
        "review_files": [
            make_review_file(f"f{n}.csv", *(random_review() for _ in range(n)))
            for n in range(8)
        ],
    }


def collect_as_dict(df, key_col, value_col=None):
    """Collect a DataFrame into a dict mapping ``key_col`` to ``value_col``, or to the full row if omitted."""
    return {
        row[key_col]: row if value_col is None else row[value_col]
        for row in df.collect()
    }
