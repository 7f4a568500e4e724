"""Tests for storing intermediate results in the cluster's configured shared folder."""

from types import SimpleNamespace

import pytest

from tickpane.storage import CHECKPOINT_SETTING, Folder, scratch_folder, shared_root


def fake_cluster_session(conf):
    """Return a minimal stub of a cluster SparkSession for resolving the shared folder."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_root_uses_configured_checkpoint_folder():
    assert (
        shared_root(fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"}))
        == "hdfs:///shared"
    )


def test_shared_root_has_no_local_fallback_on_cluster():
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        shared_root(fake_cluster_session({}))


def test_scratch_folder_is_unique_per_run(spark):
    assert scratch_folder(spark) != scratch_folder(spark)


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note.txt", "première")
    with pytest.raises(FileExistsError):
        folder.publish_text("note.txt", "second")
    assert folder.read_text("note.txt") == "première"
    assert folder.names("*.txt") == ["note.txt"]
