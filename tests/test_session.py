"""Where jobs put checkpoints: the configured shared folder, or a local one only in local mode."""

from __future__ import annotations

import pytest

from lotline.session import MissingCheckpointDir, ensure_checkpoint_dir


class _Context:
    def __init__(self, master: str, current: str | None = None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = path


class _Conf:
    def __init__(self, values: dict):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    """A stand-in with just the parts of a session the checkpoint rule reads."""

    def __init__(self, master: str, conf: dict, current: str | None = None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(conf)


def test_configured_folder_is_used():
    session = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/checkpoints"})
    assert ensure_checkpoint_dir(session) == "hdfs://nn/checkpoints"


def test_cluster_without_folder_stops():
    with pytest.raises(MissingCheckpointDir):
        ensure_checkpoint_dir(_Session("yarn", {}))


def test_local_mode_gets_a_local_folder():
    path = ensure_checkpoint_dir(_Session("local[2]", {}))
    assert "lotline-checkpoints-" in path


def test_existing_folder_is_kept():
    assert ensure_checkpoint_dir(_Session("yarn", {}, current="s3a://bucket/ck")) == "s3a://bucket/ck"
