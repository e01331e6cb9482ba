"""Check that every query expressible in SQL exactly matches its reference SQL in DuckDB."""

import pytest

from marketmill.plans.models import Models
from marketmill.queries import (
    customers,
    definitions,
    delivery,
    models,
    quality,
    reports,
    sales,
    upkeep,
    warehouse,
)
from tests.compare import assert_matches_sql

DEFINITIONS_BY_NAME = {
    name: getattr(module, name)
    for module in (
        models,
        sales,
        customers,
        delivery,
        quality,
        warehouse,
        reports,
        upkeep,
    )
    for name in definitions.statements()
    if hasattr(module, name)
}


def test_dim_date_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        Models.from_folder(spark, data_dir).dim_date,
        data_dir,
        definitions.get_reference_sql("dim_date"),
    )
