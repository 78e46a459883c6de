"""The shared output folder comes from the session; only local sessions get a private one."""

import os

import pytest

from sessionrank.session import run_dir, shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, master, values=None):
        self.conf = _Conf(values or {})
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"})
    assert shared_dir(session) == "hdfs://shared/checkpoints"
    first, second = run_dir(session, "job"), run_dir(session, "job")
    assert first.startswith("hdfs://shared/checkpoints/sessionrank/job/") and first != second


def test_local_session_without_setting_gets_private_folder():
    session = _Session("local[2]")
    folder = shared_dir(session)
    assert os.path.isdir(folder) and shared_dir(session) == folder


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session("spark://cluster:7077"))
