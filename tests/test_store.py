from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tablewright.errors import ConfigurationError, InputError, PublishError
from tablewright.sources.store import open_store
from tablewright.workspace import (
    materialize,
    materialize_all,
    new_scratch_path,
    temporary_scratch,
)
from tests.support import to_multiset, to_table_multisets


def test_commit_replaces_appends_and_retains_tables_with_snapshot_isolation(
    spark, tmp_path
):
    first = open_store(spark, tmp_path).commit(
        replace=dict.fromkeys("abc", spark.range(1))
    )
    first.commit(
        replace={"a": spark.range(5, 6)},
        append={"b": spark.range(5, 6)},
        marks={"batch": 3},
    )

    latest = open_store(spark, tmp_path)
    assert to_table_multisets(latest) == to_table_multisets(
        {"a": [(5,)], "b": [(0,), (5,)], "c": [(0,)]}
    )
    assert latest.marks == {"batch": 3}
    assert latest.unused_folders() == first.folders("a")
    assert to_table_multisets(first) == to_table_multisets(dict.fromkeys("abc", [(0,)]))


def test_append_matches_columns_by_name(spark, tmp_path):
    store = open_store(spark, tmp_path).commit(
        replace={"t": spark.sql("SELECT 1L AS a, 'x' AS b")}
    )
    store = store.commit(append={"t": spark.sql("SELECT 'y' AS b, 2 AS a")})

    assert to_multiset(store["t"]) == to_multiset([(1, "x"), (2, "y")])


def test_staged_changes_and_failed_commits_are_not_visible_to_readers(spark, tmp_path):
    store = open_store(spark, tmp_path).commit(replace={"a": spark.range(1)})
    store.stage(replace={"a": spark.range(9)})
    with pytest.raises(PySparkException):
        store.commit(
            replace={
                "a": spark.range(9),
                "b": spark.range(1).selectExpr("int(raise_error('lost')) AS id"),
            }
        )

    assert to_table_multisets(open_store(spark, tmp_path)) == to_table_multisets(
        {"a": [(0,)]}
    )


def test_second_concurrent_writer_fails_with_conflict(spark, tmp_path):
    first_writer = open_store(spark, tmp_path)
    second_writer = open_store(spark, tmp_path)
    first_writer.commit(replace={"a": spark.range(1)})

    with pytest.raises(PublishError, match="has changed"):
        second_writer.commit(replace={"a": spark.range(2)})
    assert open_store(spark, tmp_path)["a"].count() == 1


def test_latest_version_is_found_after_old_version_is_deleted(spark, tmp_path):
    store = open_store(spark, tmp_path)
    for version in range(1, 13):
        store = store.commit(marks={"number": version})
    (tmp_path / "_versions" / "00000001.json").unlink()

    assert open_store(spark, tmp_path).marks == {"number": 12}


def test_require_lists_missing_tables_in_error(spark, tmp_path):
    with pytest.raises(InputError, match="lacks a, b"):
        open_store(spark, tmp_path).require("a", "b")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()

    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_scratch_deletes_only_files_created_in_its_context(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        scratch_files = materialize_all(spark, {"t": spark.range(3)})["t"].inputFiles()

    assert scratch_files
    assert not any(Path(urlparse(file).path).exists() for file in scratch_files)
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )

    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "step")
