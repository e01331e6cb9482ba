"""Tests for atomic table writes and scratch storage in the configured checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from marketmill.session import run_concurrently
from marketmill.sources import scratch
from marketmill.sources.tables import StoredTable
from tests.rows import collect_as_dict


@pytest.fixture
def rows(spark):
    return lambda *pairs: scratch.create_literal_df(spark, pairs, "id string, n int")


def read_table_as_dict(spark, path, **options):
    return collect_as_dict(
        StoredTable(spark, str(path), ["id"]).read(**options), "id", "n"
    )


def test_merge_upserts_and_deletes_by_key_including_null_keys(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.replace(rows(("a", 1), ("b", 2), (None, 3)))
    table.merge(rows(("b", 20), ("c", 30), (None, 40)))
    table.merge(rows(("a", -1), ("c", -1), ("b", 200)), delete_when="n < 0")
    assert read_table_as_dict(spark, tmp_path) == {"b": 200, None: 40}
    assert read_table_as_dict(spark, tmp_path, before=2) == {
        "a": 1,
        "b": 20,
        "c": 30,
        None: 40,
    }
    table.replace(rows(("z", 0)))
    assert read_table_as_dict(spark, tmp_path) == {"z": 0}
    assert len(table.versions.superseded()) == 3


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.merge])
def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path, write):
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.replace(rows(("a", 1)))
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "string(id)", "int(if(id < 99, id, raise_error('x'))) n"
    )
    with pytest.raises(PySparkException):
        write(table, failing_df)
    assert read_table_as_dict(spark, tmp_path) == {"a": 1}
    write(table, rows(("a", 2)))
    assert read_table_as_dict(spark, tmp_path) == {"a": 2}


def test_appends_are_idempotent_per_version_across_compaction(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), compact_after=2)
    for version in (1, 1, 2, 3, 3, 4, 4):
        table.merge(rows(("same", version)), version)
    assert sorted(row.n for row in table.read().collect()) == [1, 2, 3, 4]
    assert [
        (version.since, version.number) for version in table.versions.in_force()
    ] == [(4, 4), (2, 3), (1, 1)]
    table.merge(rows(("same", 5)), 5)
    assert [
        (version.since, version.number) for version in table.versions.in_force()
    ] == [(2, 5), (1, 1)]
    assert sorted(row.n for row in table.read().collect()) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(("n_rows", "rewritten"), [(3, True), (3000, False)])
def test_keyed_table_is_rewritten_only_when_deltas_exceed_base_size(
    spark, rows, tmp_path, n_rows, rewritten
):
    table = StoredTable(
        spark, str(tmp_path), ["id"], compact_after=2, lookup_by="id", bucket_rows=1000
    )
    table.replace(rows(*((str(n), n) for n in range(n_rows))).coalesce(1))
    table.merge(rows(("0", -1), ("1", 10), (None, 7)), delete_when="n < 0")
    table.merge(rows(("1", 11), ("new", 12)))
    assert table.versions.latest().is_full == rewritten
    table.merge(rows())
    matched_df = table.read(
        keys_of=rows(*((key, 0) for key in ("0", "1", "2", "new", "absent", None)))
    )
    assert collect_as_dict(matched_df, "id", "n") == {
        "1": 11,
        "2": 2,
        "new": 12,
        None: 7,
    }
    assert table.read().count() == n_rows + 1


def test_partitioned_table_preserves_schema_and_values_when_reopened(
    spark, rows, tmp_path
):
    def open_table():
        return StoredTable(spark, str(tmp_path), ["n"], partition_by=["id"])

    for df in (rows(), rows((None, 1)), rows(("007", 1))):
        open_table().replace(df)
        assert open_table().read().dtypes == df.dtypes
        assert open_table().read().collect() == df.collect()


def test_read_raises_without_committed_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, f"{tmp_path}/absent").read()


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark, rows):
    shared_dir = Path(urlparse(scratch.get_shared_folder(spark)).path)
    with scratch.materialized(rows(("a", 1)), spark) as materialized_df:
        part_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert part_file.exists() and part_file.is_relative_to(shared_dir)
    assert not part_file.exists() and shared_dir.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///shared"


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(6 // n), [0, 1, 2])
    assert sorted(results) == [3, 6]
