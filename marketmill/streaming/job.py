"""Base class and helpers for streaming jobs: query startup and exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketmill.functions.sql import named_columns
from marketmill.operators.joins import prepare_for_skew_join
from marketmill.session import apply_session_defaults, session_options
from marketmill.sources.filesystem import Folder, input_digest
from marketmill.sources.scratch import materialized
from marketmill.sources.tables import BUCKET_ROWS, StoredTable

# These jobs accept arbitrarily late data, so their state is not bounded by a watermark and must be kept on disk.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under ``target``.

    Batch *n* writes version *n* + 1 of each table and reads only earlier versions. Replaying a batch after a
    failure is therefore idempotent, and nothing is double-counted.

    With a trigger ``interval`` such as ``"1 minute"`` the job keeps running; without one it processes the available
    data and stops. ``state_partitions`` is fixed by the first run and defaults to the number of shuffle partitions.

    Lookup tables are stored in buckets of about ``bucket_rows`` rows, so the data a batch scans scales with its
    number of keys rather than with table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        interval: str | None = None,
        state_partitions: int | None = None,
        bucket_rows: int = BUCKET_ROWS,
    ) -> None:
        self.spark = apply_session_defaults(spark)
        self.target = target
        self._bucket_rows = bucket_rows
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._options = {
            name: spark.conf.get(name, value)
            for name, value in ROCKSDB_STATE_CONFIG.items()
        }
        if state_partitions:
            self._options["spark.sql.shuffle.partitions"] = str(state_partitions)

    @abstractmethod
    def apply(
        self, batch_df: DataFrame, version: int, **static_tables: StoredTable
    ) -> None:
        """Write one micro-batch to the output tables."""

    def table(self, name: str, *key: str, lookup_by: str | None = None) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.target}/{name}",
            key,
            lookup_by=lookup_by,
            bucket_rows=self._bucket_rows,
        )

    def _lookup_copy(self, name: str, static_df: DataFrame, key: str) -> StoredTable:
        """Copy ``static_df`` to a table bucketed by ``key``. Restarts reuse it unless the source files have changed."""
        table = self.table(f"static_{name}", lookup_by=key)
        source_marker = f"_from_{input_digest(static_df)}"
        if not table.exists() or not Folder(
            self.spark, table.versions.latest().path
        ).has(source_marker):
            table.replace(static_df)
            Folder(self.spark, table.versions.latest().path).touch(source_marker)
        return table

    def _start(
        self,
        stream_df: DataFrame,
        output_mode: str = "append",
        **static_tables: StoredTable,
    ) -> StreamingQuery:
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            partial(self._on_batch, **static_tables)
        )
        with session_options(self.spark, self._options):
            return writer.trigger(**self._trigger).start(
                checkpointLocation=f"{self.target}/_checkpoint"
            )

    def _on_batch(
        self, batch_df: DataFrame, batch_id: int, **static_tables: StoredTable
    ) -> None:
        # Materialize the batch so its stateful operators run once, and downstream joins are planned with accurate
        # size statistics and adaptive query execution, which is disabled in the stream's own session.
        with materialized(batch_df, self.spark) as materialized_df:
            self.apply(materialized_df, batch_id + 1, **static_tables)


def lookup_referenced_rows(
    table: StoredTable, df: DataFrame, before: int | None = None
) -> DataFrame:
    """Read the rows of a bucketed ``table`` referenced by a materialized ``df``, prepared for a skew join."""
    keys_df = prepare_for_skew_join(
        df.select(table.lookup_by).distinct(), table.lookup_by
    )
    return prepare_for_skew_join(table.read(before, keys_of=keys_df), table.lookup_by)


def add_to_totals(
    totals_table: StoredTable,
    delta_df: DataFrame,
    group_by: Sequence[str],
    version: int,
) -> None:
    """Add the non-grouping columns of ``delta_df`` to a small table of running totals keyed by ``group_by``."""
    if totals_table.exists(before=version):
        delta_df = delta_df.unionByName(totals_table.read(before=version))
    sum_exprs = {
        column: f"sum({column})"
        for column in delta_df.columns
        if column not in group_by
    }
    totals_table.replace(
        delta_df.groupBy(*group_by).agg(*named_columns(**sum_exprs)), version
    )
