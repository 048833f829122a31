"""Where intermediate tables may be written."""

from types import SimpleNamespace

import pytest

from textscore.session import checkpoint_root


def _session(master, configured=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda folder: None)
    settings = {"spark.checkpoint.dir": configured}
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda k, default: settings.get(k) or default, set=settings.__setitem__))


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_session(master))
    assert checkpoint_root(_session(master, "hdfs:///shared/")) == "hdfs:///shared"


def test_a_local_session_gets_a_folder():
    session = _session("local[2]")
    assert checkpoint_root(session) == checkpoint_root(session) != ""
