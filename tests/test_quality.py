"""Tests for passing and failing data quality checks, and for consistency between failure counts and violation rows."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from marketmill.plans import checks
from marketmill.plans.models import Models
from marketmill.quality import constraints as c
from marketmill.quality import expectations as e
from marketmill.quality import suites
from marketmill.settings import FailureTolerance
from marketmill.sources.scratch import create_literal_df
from marketmill.sources.versions import Versions
from tests.rows import make_order_item, build_models, make_order, make_payment


@pytest.fixture
def tables(spark):
    child_rows = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        (None, None),
        (None, None),
        ("bb", None),
        (None, 0),
    ]
    return {
        "child": create_literal_df(spark, child_rows, "`the key` string, n int"),
        "parent": create_literal_df(
            spark, [("bb",), ("bb",), (None,), ("unused",)], "id string"
        ),
        "empty": create_literal_df(spark, [], "id string"),
        "hundred": spark.range(100).selectExpr(
            "id", "if(id < 95, id, NULL) AS a", "if(id < 94, 0, NULL) AS b"
        ),
    }.get


@pytest.mark.parametrize(
    ("constraint", "failures"),
    [
        (c.not_null("child", "the key"), 3),
        (c.unique("child", "the key"), 1),
        (c.unique_combination("child", "the key", "n"), 2),
        (c.accepted_values("child", "n", [0, 2]), 1),
        (c.accepted_values("child", "the key", ["a", "bb", "it's"]), 0),
        (c.relationship("child", "the key", "parent", "id"), 3),
        (c.relationship("parent", "id", "empty"), 3),
        (c.relationship("parent", "id", "parent"), 0),
        (c.has_parent("parent", "id", "parent"), 1),
        (c.row_rule("child", "small", "n > 1"), 1),
        (c.unique("empty", "id"), 0),
    ],
)
def test_constraint_failure_count_matches_violations(tables, constraint, failures):
    (result,) = c.check_constraints(tables, [constraint])
    assert result.failures == constraint.violations(tables).count() == failures


def test_batched_failure_counts_match_individual_violations(spark, awkward_dir):
    get_table = Models.from_folder(spark, awkward_dir).table
    for result in c.check_constraints(get_table, suites.staging_constraints()):
        assert (
            result.failures == result.constraint.violations(get_table).count()
        ), result.constraint


@pytest.mark.parametrize(
    ("severity", "failures", "normal", "strict"),
    [
        (c.Severity(), 0, "pass", "pass"),
        (c.Severity(), 1, "error", "error"),
        (c.Severity(error_above=20, warn_only=True), 20, "warn", "warn"),
        (c.Severity(error_above=20, warn_only=True), 21, "warn", "error"),
        (c.Severity(warn_above=5, error_above=20), 5, "pass", "pass"),
        (c.Severity(warn_above=5, error_above=20), 21, "error", "error"),
    ],
)
def test_severity(severity, failures, normal, strict):
    assert (severity.status(failures), severity.status(failures, strict=True)) == (
        normal,
        strict,
    )


@pytest.mark.parametrize(
    ("failures", "rows", "exceeded"),
    [(20, 30, False), (50, 1000, False), (51, 1000, True)],
)
def test_failure_tolerance_is_exceeded_only_above_both_thresholds(
    failures, rows, exceeded
):
    assert FailureTolerance().exceeded_by(failures, rows) is exceeded


def test_expectations(tables):
    cases = {
        e.expect_unique("child", "the key"): (4, 3, False),
        e.expect_unique("hundred", "a"): (95, 0, True),
        e.expect_compound_unique("child", "the key", "n"): (5, 2, False),
        e.expect_not_null("hundred", "a", mostly=0.95): (100, 5, True),
        e.expect_not_null("hundred", "b", mostly=0.95): (100, 6, False),
        e.expect_in_set("child", "the key", ["bb"]): (4, 3, False),
        e.expect_between("child", "n", 0, 2): (4, 0, True),
        e.expect_between("child", "n", 0, strict_low=True): (4, 1, False),
        e.expect_between("child", "n", high=1, mostly=0.75): (4, 1, True),
        e.expect_pair_greater("hundred", "a", "b"): (95, 2, False),
        e.expect_pair_greater("hundred", "a", "b", or_equal=True): (95, 1, False),
        e.expect_length("child", "the key", 2): (4, 3, False),
        e.expect_length("empty", "id", 2): (0, 0, True),
        e.expect_row_count("hundred", 100, 100): (100, None, True),
        e.expect_row_count("empty", 1, 5): (0, None, False),
    }
    results = e.check_expectations(tables, list(cases))
    assert [
        (result.tested, result.unexpected, result.success) for result in results
    ] == list(cases.values())


def test_payment_difference_equal_to_tolerance_passes(spark):
    models = build_models(
        spark,
        orders=[make_order("exact"), make_order("over"), make_order("unpaid")],
        order_items=[
            make_order_item(order_id, price="1.14", freight="0")
            for order_id in ("exact", "over", "unpaid")
        ],
        order_payments=[make_payment("exact", "2.14"), make_payment("over", "2.15")],
    )
    assert [
        row.order_id
        for row in suites.payment_reconciliation_rule()
        .violations(models.table)
        .collect()
    ] == ["over"]


def test_detects_out_of_range_rank(spark):
    ranks_df = create_literal_df(spark, [(0,), (1,), (50,), (51,)], "revenue_rank int")
    assert suites.business_rules()[-1].violations(lambda _: ranks_df).collect() == [
        (0,),
        (51,),
    ]


def test_warnings_alone_do_not_fail_constraint_gate(spark, tables):
    warn_constraint = c.not_null("child", "n").graded(
        c.Severity(error_above=2, warn_only=True)
    )
    assert checks.run_constraint_gate(spark, tables, [warn_constraint]).exit_status == 0
    assert (
        checks.run_constraint_gate(
            spark, tables, [warn_constraint], strict=True
        ).exit_status
        == 1
    )
    assert checks.run_constraint_gate(
        spark, tables, [warn_constraint, c.not_null("child", "n")]
    ).statuses == ["warn", "error"]


def test_expectation_report_is_written_on_failure_and_success(spark, tables, tmp_path):
    passing_expectation = e.expect_unique("hundred", "id")
    for expectations, exit_status in [
        ([e.expect_not_null("child", "n"), passing_expectation], 1),
        ([passing_expectation], 0),
    ]:
        assert (
            checks.run_expectation_gate(
                spark, tables, expectations, str(tmp_path)
            ).exit_status
            == exit_status
        )
        report_dir = Path(
            urlparse(Versions(spark, f"{tmp_path}/expectations").latest().path).path
        )
        (report_path,) = report_dir.glob("*.json")
        entries = [json.loads(line) for line in report_path.read_text().splitlines()]
        assert [entry["overall_success"] for entry in entries] == [
            not exit_status
        ] * len(expectations)
        assert entries[-1]["success"] and entries[-1]["results"][0]["tested"] == 100
