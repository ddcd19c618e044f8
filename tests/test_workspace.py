from types import SimpleNamespace

import pytest

from siftline.workspace import (
    checkpoint,
    run_concurrently,
    scratch_path,
    get_shared_dir,
)


class FakeContext:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def make_fake_session(master, conf):
    return SimpleNamespace(sparkContext=FakeContext(master), conf=conf)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoint_file = (
        checkpoint(spark.range(3))._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    assert checkpoint_dir in checkpoint_file
    assert checkpoint_dir in scratch_path(spark, "test")
    assert scratch_path(spark, "test") != scratch_path(spark, "test")


def test_uses_checkpoint_dir_configured_after_startup():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    session.sparkContext.setCheckpointDir("file:///elsewhere")
    assert get_shared_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session(master, {}))


def test_local_session_falls_back_to_temp_dir():
    assert "siftline-" in get_shared_dir(make_fake_session("local[2]", {}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
