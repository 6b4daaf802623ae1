"""Test that table commits are atomic and existing files are never overwritten."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tableferry.errors import PlanError, StateError
from tableferry.runtime import collect_metadata
from tableferry.storage.folders import Folder, create_scratch_dir
from tableferry.storage.manifests import read_latest_manifest, publish_manifest
from tableferry.storage.tables import Table
from tests.builders import ITEMS, make_df
from tests.support import assert_rows


def test_previous_version_remains_readable(spark, folder):
    table = Table(folder)
    previous_df = table.replace(spark.range(2))
    table.replace(spark.range(5, 6))
    assert_rows(previous_df, [(0,), (1,)])
    assert_rows(table.read(), [(5,)])
    assert_rows(spark.read.parquet(*table.unused_folders()), previous_df)


def test_failed_write_publishes_nothing(spark, folder):
    table = Table(folder)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("IF(id = 99, raise_error('stop'), id) AS id")
        )
    with pytest.raises(StateError):
        table.read()


def test_named_append_can_be_retried(spark, folder):
    table = Table(folder)
    for part, value in (("monday", 1), ("tuesday", 2), ("tuesday", 3)):
        table.append(spark.range(value, value + 1), part)
    assert_rows(table.read(), [(1,), (3,)])


def test_parts_are_replaced_independently(spark, folder):
    table, special_name = Table(folder), "a/b=c #%41 [x]{y}*é"
    table.put_parts(
        make_df(spark, ITEMS, (1, "kept"), (2, special_name), (3, "emptied")),
        col("label"),
    )
    table.put_parts(
        make_df(spark, ITEMS, (4, special_name)), col("label"), drop=["emptied"]
    )
    assert_rows(table.read(), [(1, "kept"), (4, special_name)])
    assert_rows(table.read([special_name, "absent"]), [(4, special_name)])


def test_reads_latest_manifest_and_rejects_stale_writers(folder):
    for version in range(1, 12):
        previous = read_latest_manifest(folder)
        publish_manifest(folder, previous, {"number": version})
        assert read_latest_manifest(folder) == (version, {"number": version})
    with pytest.raises(StateError, match="another run"):
        publish_manifest(folder, previous, {})


@pytest.mark.parametrize(
    "name", ["..", "../up", "/root", "_hidden", "a b%2F*", "büro:x"]
)
def test_object_names_cannot_cause_path_traversal(spark, folder, name):
    table = Table(folder.for_object(name))
    table.replace(spark.range(1))
    assert os.listdir(folder.path) == [table.folder.name]
    assert table.read().count() == 1


def test_only_folders_created_by_current_run_can_be_removed(folder):
    assert not hasattr(folder / "given", "remove")
    with folder.create_child("mine") as owned_dir:
        assert owned_dir.exists() and not hasattr(owned_dir / "..", "remove")
        with pytest.raises(StateError):
            folder.create_child("mine")
    assert folder.exists() and not owned_dir.exists()


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = Folder(spark, spark.conf.get("spark.checkpoint.dir"))
    assert (
        os.path.dirname(create_scratch_dir(spark, "test").path) == checkpoint_dir.path
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StateError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_oversized_metadata_raises_instead_of_truncating(spark):
    assert len(collect_metadata(spark.range(3), "things", limit=3)) == 3
    with pytest.raises(PlanError, match="more than 3 things"):
        collect_metadata(spark.range(4), "things", limit=3)
