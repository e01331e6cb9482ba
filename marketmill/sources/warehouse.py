"""A warehouse of Parquet tables under one root, registered in the Spark catalog as ``<prefix>_<layer>.<table>``."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.sql import identifier, literal
from marketmill.session import run_concurrently, apply_session_defaults
from marketmill.sources.filesystem import Folder
from marketmill.sources.scratch import create_scratch_folder
from marketmill.sources.tables import StoredTable
from marketmill.sources.versions import Versions, find_superseded_folders

DEFAULT_PREFIX = "market"

_INPUTS_FILE = "inputs.txt"
_VIEWS_FILE = "views.json"
_METADATA_COMMANDS = ("Show", "Describe", "Explain")

# Matches quoted text or a comment (captured, so semicolons inside are preserved), or a statement terminator.
_QUOTED_OR_SEMICOLON = re.compile(
    r"""(\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/)|;""",
    re.DOTALL,
)


class Layer:
    """A group of tables that are versioned and released together.

    A load or build calls :meth:`begin` to get a version number, writes each table at that version, and then calls
    :meth:`release`. Until then, readers see the previous release. The catalog is updated table by table, and a
    table whose schema has changed is briefly unavailable while it is recreated.
    """

    def __init__(self, spark: SparkSession, path: str, namespace: str) -> None:
        self.spark = spark
        self.namespace = namespace
        self._folder = Folder(spark, path)
        self._beginnings = Versions(spark, self._folder / "_begun")
        self._releases = Versions(spark, self._folder / "_releases")
        self._tables: dict[str, StoredTable] = {}

    def qualified(self, name: str) -> str:
        """Return the qualified SQL name of a table or view in this layer."""
        return f"{identifier(self.namespace)}.{identifier(name)}"

    def stored(self, name: str) -> StoredTable:
        if name not in self._tables:
            self._tables[name] = StoredTable(self.spark, self._folder / name)
        return self._tables[name]

    def table_names(self) -> list[str]:
        return sorted(
            name for name in self._folder.names() if not name.startswith(("_", "."))
        )

    def begin(self, input_fingerprint: str, resume: bool = False) -> int:
        """Allocate a version number. With ``resume``, reuse the latest one if its ``input_fingerprint`` matches."""
        for latest in self._beginnings.in_force():
            if (
                resume
                and Folder(self.spark, latest.path).read_text(_INPUTS_FILE)
                == input_fingerprint
            ):
                return latest.number
        version = self._beginnings.last_begun() + 1
        with self._beginnings.publish(version) as folder:
            Folder(self.spark, folder).write_text(_INPUTS_FILE, input_fingerprint)
        return version

    def released(self) -> int | None:
        """Return the latest released version number, or None if nothing has been released."""
        return next((release.number for release in self._releases.in_force()), None)

    def release(self, version: int, views: Mapping[str, str] | None = None) -> None:
        """Commit ``version`` with its SQL view definitions, and register it in the catalog."""
        with self._releases.publish(version) as folder:
            Folder(self.spark, folder).write_text(
                _VIEWS_FILE, json.dumps(views or {}, indent=2)
            )
        self.attach()

    def attach(self) -> None:
        """Register the tables and views of the latest release in this session's catalog."""
        for release in self._releases.in_force():
            self._create_namespace()
            run_concurrently(
                self.spark,
                lambda name: self._point_catalog(name, release.number),
                self.table_names(),
            )
            views = json.loads(Folder(self.spark, release.path).read_text(_VIEWS_FILE))
            statements = [
                f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {sql}"
                for name, sql in views.items()
            ]
            run_concurrently(self.spark, self.spark.sql, statements)

    def superseded(self) -> list[str]:
        """List the version folders superseded as of the latest release."""
        version = self.released()
        if version is None:
            return []
        return [
            path
            for name in self.table_names()
            for path in self.stored(name).versions.superseded(version + 1)
        ]

    def _create_namespace(self) -> None:
        location = literal(self._folder / "_catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.namespace)} LOCATION {location}"
        )

    def _point_catalog(self, name: str, version: int) -> None:
        stored_table = self.stored(name)
        table = self.qualified(name)
        active_versions = stored_table.versions.in_force(before=version + 1)
        if not active_versions:
            return
        location = literal(active_versions[0].path)
        schema = stored_table.schema(active_versions[0])
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} exists and doesn't belong to this warehouse; choose another prefix"
                )
            if self.spark.table(table).schema == schema:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
                return
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet LOCATION {location}"
        )


class Warehouse:
    """The raw, staging and analytics layers under ``root``, and the output paths of downstream jobs."""

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX
    ) -> None:
        folder = Folder(spark, root)
        self.spark = apply_session_defaults(spark)
        self.root = folder.uri
        self.prefix = prefix
        self.raw = Layer(spark, folder / "raw", f"{prefix}_raw")
        self.staging = Layer(spark, folder / "staging", f"{prefix}_staging")
        self.analytics = Layer(spark, folder / "analytics", f"{prefix}_analytics")
        self.merged = Layer(spark, folder / "merged", self.analytics.namespace)
        self.quality_path = folder / "quality"
        self.reports_path = folder / "reports"
        self.findings_path = folder / "findings"
        self.feeds_path = folder / "feeds"

    def attach(self) -> Warehouse:
        """Register an existing warehouse in the catalog of a session that has no persistent metastore."""
        if self.analytics.released() is None:
            raise FileNotFoundError(f"No warehouse has been built under {self.root}")
        for layer in (self.raw, self.staging, self.analytics, self.merged):
            layer.attach()
        return self

    def superseded(self) -> list[str]:
        """List the superseded folders. Cleanup is left to their owner; the library never deletes them."""
        stores = [
            self.raw,
            self.analytics,
            self.merged,
            Versions(self.spark, self.reports_path),
        ]
        superseded_folders = [
            folder for store in stores for folder in store.superseded()
        ]
        return [
            *superseded_folders,
            *find_superseded_folders(self.spark, self.feeds_path),
        ]

    def table(self, name: str) -> DataFrame:
        """Read a published table or view. The ``raw_`` and ``stg_`` prefixes select the raw and staging layers."""
        layer = {"raw": self.raw, "stg": self.staging}.get(
            name.partition("_")[0], self.analytics
        )
        return self.spark.table(layer.qualified(name))

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run a read-only statement with analytics as the current database, binding ``:name`` parameters.

        Spark's parser identifies metadata commands, which run as is. Anything else is wrapped in a subquery, where
        DDL and DML fail to parse. This only guards against mistakes; enforce access control at the storage layer.
        """
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.analytics.namespace)
        try:
            plan_type = (
                self.spark._jsparkSession.sessionState()
                .sqlParser()
                .parsePlan(statement)
                .nodeName()
            )
            stripped_sql = _QUOTED_OR_SEMICOLON.sub(r"\1", statement)
            read_only_sql = (
                statement
                if plan_type.startswith(_METADATA_COMMANDS)
                else f"SELECT * FROM (\n{stripped_sql}\n)"
            )
            return self.spark.sql(read_only_sql, args=parameters or None)
        except ParseException as error:
            raise ValueError(f"Not a valid read-only statement: {statement}") from error
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty temporary warehouse. Its databases are dropped on exit, but DataFrames stay readable."""
    warehouse = Warehouse(
        spark, create_scratch_folder(spark), f"scratch_{uuid4().hex[:12]}"
    )
    try:
        yield warehouse
    finally:
        for layer in (warehouse.staging, warehouse.analytics, warehouse.raw):
            spark.sql(f"DROP DATABASE IF EXISTS {layer.namespace} CASCADE")
