"""Test scratch storage and Spark session helpers."""

from types import SimpleNamespace

import pytest

from chartmill.filesystem import exists
from chartmill.scratch import materialized, create_scratch_folder
from chartmill.session import run_concurrently, scoped_settings


def test_scratch_files_use_checkpoint_dir_and_are_cleaned_up(spark):
    with materialized(spark.range(3)) as df:
        files = df.inputFiles()
        assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)
    assert files and not any(exists(spark, path) for path in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_scoped_settings_restores_config_on_error(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with pytest.raises(KeyError), scoped_settings(
        session, {"spark.sql.shuffle.partitions": "3", "own.setting": "1"}
    ):
        raise KeyError
    assert session.conf.getAll == original_conf


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    context = spark.sparkContext

    def append_to_property():
        context.setLocalProperty("trail", context.getLocalProperty("trail") + "+")
        return context.getLocalProperty("trail")

    context.setLocalProperty("trail", "caller")
    assert run_concurrently(spark, [append_to_property] * 4) == ["caller+"] * 4
