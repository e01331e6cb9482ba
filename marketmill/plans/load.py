"""Load the CSV exports unmodified into raw tables, adding load timestamp and source file columns."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from marketmill.functions.sql import literal
from marketmill.quality.profiles import describe_columns, row_counts
from marketmill.session import run_concurrently
from marketmill.sources.csv_files import CsvTable
from marketmill.sources.raw import EXPORT_COLUMNS
from marketmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_MANIFEST = {f"{table}.csv": table for table in EXPORT_COLUMNS}
LINEAGE_COLUMNS = ("_loaded_at", "_source_file")


def load_exports(
    export_dir: str,
    warehouse: Warehouse,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
) -> dict[str, int]:
    """Replace each raw table with its export, and return the row counts.

    ``manifest`` maps export file names to table names. A missing export fails the load before anything is written.
    The new tables are published only after all writes finish. The catalog is then updated one table at a time, so a
    query that starts during the update may see a mix of old and new tables.
    """
    spark, raw = warehouse.spark, warehouse.raw
    exports = {
        file_name: CsvTable(spark, export_dir, file_name) for file_name in manifest
    }
    version = raw.begin("\n".join(export.path for export in exports.values()))
    loaded_at = f"TIMESTAMP'{datetime.now(UTC).isoformat()}'"

    def load_export(file_name: str) -> DataFrame:
        export_df = exports[file_name].read_as_text()
        with_lineage_df = export_df.selectExpr(
            "*", f"{loaded_at} AS _loaded_at", f"{literal(file_name)} AS _source_file"
        )
        return raw.stored(manifest[file_name]).replace(with_lineage_df, version)

    loaded_dfs = run_concurrently(spark, load_export, manifest)
    raw.release(version)
    counts = row_counts(
        {manifest[file_name]: df for file_name, df in loaded_dfs.items()}
    )
    for table, row_count in counts.items():
        log.info("landed %s: %d rows", table, row_count)
    return counts


def load_control_totals(
    warehouse: Warehouse, manifest: Mapping[str, str] = DEFAULT_MANIFEST
) -> DataFrame:
    """Return control totals per loaded column, for reconciliation with the source system.

    Only rows whose ``_source_file`` matches the export's file name are included.
    """
    loaded_dfs = {
        table: warehouse.spark.table(warehouse.raw.qualified(table)).filter(
            f"_source_file = {literal(file_name)}"
        )
        for file_name, table in manifest.items()
    }
    totals_df = describe_columns(
        {table: df.drop(*LINEAGE_COLUMNS) for table, df in loaded_dfs.items()},
        row_count="count(*)",
        null_count="count_if(value IS NULL)",
        char_count="sum(length(value))",
    )
    map_entries = ", ".join(
        f"{literal(table)}, {literal(file_name)}"
        for file_name, table in manifest.items()
    )
    return totals_df.fillna(0).selectExpr(
        "*", f"map({map_entries})[table_name] AS source_file"
    )
