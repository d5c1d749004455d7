"""Where written tables go when no shared folder is set."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from runlens.sources.storage import shared_dir


def session(master: str) -> SimpleNamespace:
    """A stand-in for a session without spark.checkpoint.dir."""
    folder: list[str] = []
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: folder[0] if folder else None, setCheckpointDir=folder.append)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]", "k8s://host"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session(master))


@pytest.mark.parametrize("master", ["local", "local[4]", "local[*]"])
def test_a_local_session_gets_its_own_folder(master):
    own = session(master)
    assert shared_dir(own) == shared_dir(own)
