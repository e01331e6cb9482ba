"""Ingest data that arrives between full exports and quarantine invalid records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketmill.functions.sql import literal, named_columns
from marketmill.operators import feed, review_files
from marketmill.sources.filesystem import input_digest
from marketmill.sources.scratch import materialized
from marketmill.sources.tables import StoredTable, merge_concurrently


class IngestTables(NamedTuple):
    """The output tables for accepted and quarantined rows."""

    accepted: StoredTable
    quarantine: StoredTable


def ingest_order_updates(
    updates_df: DataFrame, output_dir: str, batch_id: str | None = None
) -> IngestTables:
    """Deduplicate order updates, store valid ones typed, and quarantine the rest as is with their rejection reason.

    ``copies`` is summed across batches, and reprocessing the same ``batch_id`` is idempotent. ``batch_id`` defaults
    to a digest of the input files.
    """
    spark = updates_df.sparkSession
    batch_id = literal(batch_id or input_digest(updates_df))
    tables = IngestTables(
        *(
            StoredTable(spark, f"{output_dir}/{name}", key=["update_id"])
            for name in IngestTables._fields
        )
    )
    ingest_log = StoredTable(
        spark,
        f"{output_dir}/receipts",
        key=["update_id", "delivery"],
        lookup_by="update_id",
    )
    with materialized(feed.deduplicate_and_validate_updates(updates_df)) as batch_df:
        ingest_log.merge(
            batch_df.selectExpr("update_id", f"{batch_id} AS delivery", "copies")
        )
        copy_counts_df = (
            ingest_log.read(keys_of=batch_df)
            .groupBy(*named_columns(counted="update_id"))
            .agg(*named_columns(copies="sum(copies)"))
        )
        validated_df = (
            batch_df.drop("copies")
            .join(copy_counts_df, expr("update_id <=> counted"))
            .drop("counted")
        )
        merge_concurrently(
            {
                tables.accepted: feed.parse_accepted_updates(
                    validated_df, "received_at", "copies"
                ),
                tables.quarantine: validated_df.filter(f"NOT {feed.IS_ACCEPTED}"),
            }
        )
    return tables


def load_review_files(files_df: DataFrame, output_dir: str) -> IngestTables:
    """Load review records as strings with lineage columns, and quarantine the raw text of malformed (ragged) rows."""
    spark = files_df.sparkSession
    merge_key = ["_source_file", "record_number"]
    tables = IngestTables(
        *(
            StoredTable(spark, f"{output_dir}/{name}", merge_key)
            for name in IngestTables._fields
        )
    )
    with materialized(review_files.parse_review_records(files_df)) as records_df:
        with_lineage_df = records_df.selectExpr(
            "*", "file_name AS _source_file", "current_timestamp() AS _loaded_at"
        )
        valid_df = with_lineage_df.filter("status = 'loaded'").select(
            *merge_key, *review_files.REVIEW_FIELDS, "_loaded_at"
        )
        malformed_df = with_lineage_df.filter("status = 'ragged'").select(
            *merge_key, "ragged_text", "_loaded_at"
        )
        merge_concurrently({tables.accepted: valid_df, tables.quarantine: malformed_df})
    return tables
