"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmill.sources.filesystem import OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketmill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    folder = OwnedFolder(spark, get_shared_folder(spark))
    folder.remove_at_exit()
    return folder.uri


def _write_and_read_back(
    rows: DataFrame, spark: SparkSession, folder: str
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and read them back from shared storage.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing broadcast joins.
    """
    return _write_and_read_back(
        rows, rows.sparkSession, create_scratch_folder(rows.sparkSession)
    )


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up after the ``with`` block. Pass ``spark`` to read in another session."""
    spark = spark or rows.sparkSession
    folder = OwnedFolder(spark, get_shared_folder(spark))
    try:
        yield _write_and_read_back(rows, spark, folder.uri)
    finally:
        folder.remove()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as check results, without a Spark job or Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    schema = schema.toNullable()
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_small(rows: DataFrame) -> DataFrame:
    """Collect a result of bounded size, such as a top-ten list, into a single-partition DataFrame."""
    return create_literal_df(rows.sparkSession, rows.collect(), rows.schema).coalesce(1)
