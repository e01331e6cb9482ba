"""Parsing and validation of small review CSV files, using each file's own header.

The input has one row per file, with ``file_name``, ``received_at`` and the full contents in ``csv_text``. Spark's
CSV source would apply one header to all files, so they are parsed with SQL expressions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketmill.functions import csv_text
from marketmill.functions.orders import REVIEW_SCORES
from marketmill.functions.parsing import is_bad_time
from marketmill.functions.sql import literal, named_columns, is_in
from marketmill.sources.raw import EXPORT_COLUMNS

REVIEW_FIELDS = EXPORT_COLUMNS["raw_order_reviews"]

# Rules are evaluated in order; the first match determines the rejection reason.
REJECTION_RULES = {
    "ragged": "status = 'ragged'",
    "missing_order_id": "order_id IS NULL",
    "bad_score": f"NOT {is_in('review_score', map(str, REVIEW_SCORES))}",
    "bad_time": f"{is_bad_time('review_creation_date')} OR {is_bad_time('review_answer_timestamp')}",
}

_EXPECTED_HEADER_SQL = f"array({', '.join(map(literal, REVIEW_FIELDS))})"


def _header_names_sql(header: str) -> str:
    return f"transform({csv_text.split_fields(header)}, name -> {csv_text.unescape('name')})"


def parse_review_records(files: DataFrame) -> DataFrame:
    """Parse files into one row per data record, with its ``status`` and the review fields as strings.

    A record whose field count differs from the header's is ``ragged``: its review fields are null and its raw
    text is kept in ``ragged_text``.
    """
    field_exprs = (
        f"if(size(fields) = width, nullif({csv_text.unescape(f'get(fields, places[{index}])')}, ''), NULL) AS {name}"
        for index, name in enumerate(REVIEW_FIELDS)
    )
    return (
        files.selectExpr("file_name", f"{csv_text.records('csv_text')} AS records")
        .selectExpr("*", f"{_header_names_sql('get(records, 0)')} AS header")
        .selectExpr(
            "file_name",
            "slice(records, 2, size(records)) AS body",
            "size(header) AS width",
            f"transform({_EXPECTED_HEADER_SQL}, name -> int(array_position(header, name)) - 1) AS places",
        )
        .selectExpr(
            "file_name",
            "width",
            "places",
            "posexplode(body) AS (position, record_text)",
        )
        .selectExpr("*", f"{csv_text.split_fields('record_text')} AS fields")
        .selectExpr(
            "file_name",
            "position + 1 AS record_number",
            "if(size(fields) = width, 'loaded', 'ragged') AS status",
            *field_exprs,
            "if(size(fields) = width, NULL, record_text) AS ragged_text",
        )
    )


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` for records that fail warehouse validation; null for valid records."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_RULES.items()
    )
    return records.selectExpr("*", f"CASE {cases} END AS reason")


def header_drift(files: DataFrame) -> DataFrame:
    """Report schema drift per distinct header: file count, arrival times, and missing, extra or reordered columns."""
    return (
        files.selectExpr(
            "received_at",
            f"{_header_names_sql(csv_text.extract_first_record('csv_text'))} AS names",
        )
        .groupBy(*named_columns(header="array_join(names, ',')"))
        .agg(
            *named_columns(
                files="count(*)",
                first_received_at="min(received_at)",
                last_received_at="max(received_at)",
                names="min(names)",
            )
        )
        .filter("names IS NOT NULL")
        .selectExpr(
            "* EXCEPT (names)",
            f"array_join(array_except({_EXPECTED_HEADER_SQL}, names), ',') AS missing_columns",
            f"array_join(filter(names, name -> NOT array_contains({_EXPECTED_HEADER_SQL}, name)), ',') AS extra_columns",
            f"array_intersect(names, {_EXPECTED_HEADER_SQL}) <> array_intersect({_EXPECTED_HEADER_SQL}, names) AS reordered",
        )
    )
