"""The corpus tests use at most a few hundred rows, so two shuffle partitions are enough."""

import pytest

from marketmill.session import session_options


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with session_options(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield
