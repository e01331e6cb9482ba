"""Versioned Parquet tables with atomic replace and upsert."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from marketmill.session import run_concurrently
from marketmill.sources.filesystem import Folder
from marketmill.sources.scratch import create_literal_df, materialized
from marketmill.sources.versions import Version, Versions

# Target bucket size. A single-key lookup scans at most about this many rows per version.
BUCKET_ROWS = 250_000

# Used unless the session configures a codec. Spark's default, Snappy, barely compresses IDs and numeric strings.
CODEC = "zstd"

_SCHEMA_FILE = "_schema.json"
_BUCKETS_FILE = "_buckets.json"


class StoredTable:
    """A merge-on-read table stored as a full snapshot plus subsequent deltas.

    A merge writes only the incoming rows, so its cost scales with the delta rather than the table. With a
    ``key`` the rows are upserted; without one they are appended.

    Every ``compact_after`` deltas of the same tier are compacted into one, so a row is rewritten a logarithmic number
    of times. A keyed table is fully rewritten only when its deltas exceed its snapshot in size; an append-only
    table never is.

    With ``lookup_by``, each version is hash-bucketed on that column into buckets of about ``bucket_rows`` rows,
    and a lookup scans only the buckets for its keys.

    Writes take an optional ``version`` number and are idempotent for that number, so a streaming micro-batch
    can be replayed safely.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        compact_after: int = 8,
        lookup_by: str | None = None,
        bucket_rows: int = BUCKET_ROWS,
    ) -> None:
        if partition_by and lookup_by:
            raise ValueError("A table is stored either by partition or by bucket")
        self.spark = spark
        self.versions = Versions(spark, path)
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.compact_after = compact_after
        self.lookup_by = lookup_by
        self.bucket_rows = bucket_rows

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table's contents with ``rows``, and return them read back from storage."""
        with self.versions.publish(version) as folder:
            self._write(rows, folder, rows.schema, self.partition_by)
        return self._scan([folder], rows.schema)

    def merge(
        self, rows: DataFrame, version: int | None = None, delete_when: str = "false"
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return them read back from storage.

        A row that matches the SQL condition ``delete_when`` is written as a tombstone that deletes its key.
        """
        if version is None:
            version = self.versions.last_begun() + 1
        delta_df = rows.selectExpr(
            "*", f"{version}L AS _version", f"({delete_when}) IS TRUE AS _deleted"
        )
        with self.versions.publish(version, since=version) as folder:
            self._write(delta_df, folder, rows.schema)
        self._compact(version)
        return self._scan([folder], rows.schema)

    def exists(self, before: int | None = None) -> bool:
        return bool(self.versions.in_force(before))

    def schema(self, version: Version) -> StructType:
        """Return the schema saved with ``version``. Inferring it would run a job and guess partition column types."""
        return StructType.fromJson(
            json.loads(Folder(self.spark, version.path).read_text(_SCHEMA_FILE))
        ).toNullable()

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        With ``keys_of``, return only the rows that match it on ``lookup_by``, or on the key if that is unset. The
        filter is applied before versions are merged, so looking up a batch never shuffles the table.
        """
        versions = self.versions.in_force(before)
        if not versions:
            raise FileNotFoundError(f"No finished table under {self.versions.path}")
        schema = self.schema(versions[0])
        base_df = (
            self._scan([versions.pop().path], schema, keys_of)
            if versions[-1].is_full
            else None
        )
        if not versions:
            return base_df
        delta_df = self._changes(versions, keys_of)
        if self.key and base_df is not None:
            base_df = base_df.join(
                delta_df,
                [base_df[column].eqNullSafe(delta_df[column]) for column in self.key],
                "left_anti",
            )
        upserts_df = delta_df.filter("NOT _deleted").select(*schema.names)
        return upserts_df if base_df is None else base_df.union(upserts_df)

    def _changes(
        self, versions: Sequence[Version], keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read deltas with their ``_version`` and ``_deleted`` metadata columns, keeping the latest row per key."""
        delta_schema = (
            self.schema(versions[0]).add("_version", "long").add("_deleted", "boolean")
        )
        delta_df = self._scan(
            [version.path for version in versions], delta_schema, keys_of
        )
        if not self.key or len(versions) == 1:
            return delta_df
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _version DESC)"
        return (
            delta_df.selectExpr("*", f"{row_number_expr} AS _age")
            .filter("_age = 1")
            .drop("_age")
        )

    def _compact(self, version_number: int) -> None:
        def get_tier(delta: Version) -> int:
            return int(math.log(delta.number - delta.since + 1.5, self.compact_after))

        def get_size_bytes(version: Version) -> int:
            return Folder(self.spark, version.path).size()

        *deltas, base = self.versions.in_force(before=version_number + 1)
        candidates = list(
            takewhile(lambda delta: get_tier(delta) <= get_tier(deltas[0]), deltas)
        )
        if len(candidates) < self.compact_after:
            return
        if self.key and sum(map(get_size_bytes, deltas)) > get_size_bytes(base):
            self.replace(
                self.read(before=version_number + 1).hint(
                    "rebalance", *self.partition_by
                ),
                version_number,
            )
            return
        with self.versions.publish(
            version_number, since=candidates[-1].since
        ) as folder:
            self._write(
                self._changes(candidates).hint("rebalance"),
                folder,
                self.schema(candidates[0]),
            )
        self._compact(version_number)

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(col(self.lookup_by).cast("string")), lit(n_buckets))

    def _write(
        self,
        rows: DataFrame,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        folder = Folder(self.spark, path)
        if self.lookup_by:
            with materialized(rows) as materialized_df:
                n_buckets = (
                    2 ** (materialized_df.count() // self.bucket_rows).bit_length()
                )
                bucketed_df = materialized_df.withColumn(
                    "_bucket", self._bucket(n_buckets)
                )
                bucketed_df.hint("rebalance", "_bucket").write.parquet(
                    path, partitionBy="_bucket"
                )
            non_empty = {
                int(name.partition("=")[2])
                for name in folder.names()
                if name.startswith("_bucket=")
            }
            folder.write_text(
                _BUCKETS_FILE,
                json.dumps(
                    {
                        "count": n_buckets,
                        "empty": list(set(range(n_buckets)) - non_empty),
                    }
                ),
            )
        else:
            codec = self.spark.conf.get("spark.sql.parquet.compression.codec", CODEC)
            rows.write.parquet(
                path, partitionBy=list(partition_by) or None, compression=codec
            )
        folder.write_text(_SCHEMA_FILE, schema.json())

    def _scan(
        self,
        folders: Sequence[str],
        schema: StructType,
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        paths = self._bucket_paths(folders, keys_of) if self.lookup_by else folders
        df = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )
        if self.partition_by:
            df = df.select(*schema.names)
        if keys_of is None:
            return df
        join_keys = [self.lookup_by] if self.lookup_by else self.key
        keys_df = keys_of.select(
            *(col(column).alias(f"_sought_{column}") for column in join_keys)
        )
        return df.join(
            keys_df,
            [
                df[column].eqNullSafe(keys_df[f"_sought_{column}"])
                for column in join_keys
            ],
            "semi",
        )

    def _bucket_paths(
        self, folders: Sequence[str], keys_of: DataFrame | None
    ) -> list[str]:
        """Return the paths of the buckets that may contain the keys.

        Bucket counts are powers of two, so bucket IDs for the largest count determine those of every version.
        """
        layouts = {
            folder: json.loads(Folder(self.spark, folder).read_text(_BUCKETS_FILE))
            for folder in folders
        }
        max_buckets = max(layout["count"] for layout in layouts.values())
        bucket_ids = range(max_buckets)
        if keys_of is not None and max_buckets > 1:
            bucket_ids = [
                bucket
                for (bucket,) in keys_of.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
        return [
            f"{folder}/_bucket={bucket}"
            for folder, layout in layouts.items()
            for bucket in {
                bucket_id % layout["count"] for bucket_id in bucket_ids
            }.difference(layout["empty"])
        ]


def merge_concurrently(
    deltas: Mapping[StoredTable, DataFrame], version: int | None = None
) -> None:
    """Merge into several independent tables concurrently."""
    run_concurrently(
        next(iter(deltas)).spark,
        lambda table: table.merge(deltas[table], version),
        deltas,
    )
