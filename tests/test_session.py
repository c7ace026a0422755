"""The shared output folder: taken from the session, never invented on a cluster."""

import pytest

from reelhouse.session import shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, values):
        self.master, self.applicationId, self._conf = master, f"app-{master}", _Conf(values)
        self.checkpoint = None

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    # A stand-in session object, made up for this test: only what shared_dir reads.
    def __init__(self, master, values):
        self.sparkContext = _Context(master, values)


def test_configured_folder_is_used():
    assert shared_dir(_Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/"})) == "hdfs://nn/shared"


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session("yarn", {}))


def test_local_session_gets_a_private_folder_once():
    session = _Session("local[2]", {})
    first = shared_dir(session)
    assert first == shared_dir(session) and session.sparkContext.checkpoint.startswith(first)
