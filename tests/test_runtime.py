"""Test the Spark session helpers."""

import time
from types import SimpleNamespace

import pytest

from hemline.runtime import (
    run_concurrently,
    scratch_folder,
    session_settings,
    shared_folder,
)


def create_mock_cluster_session(settings):
    """Return a mock cluster session with no active checkpoint directory."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_session_requires_shared_checkpoint_dir():
    session = create_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    folders = {scratch_folder(session, "job") for _ in range(2)}
    assert len(folders) == 2 and all(
        folder.startswith("hdfs:///shared/job-") for folder in folders
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_mock_cluster_session({}))


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.hemline.unset": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.hemline.unset", None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished
