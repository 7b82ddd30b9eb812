from types import SimpleNamespace

import pytest

from landfall.errors import SettingError
from landfall.sources.scratch import create_scratch_dir, ensure_checkpoint_dir


def session(master, conf):
    """Return a stub SparkSession, because a process can have only one active SparkContext."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        ensure_checkpoint_dir(spark)
        == spark.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(SettingError, match=r"spark\.checkpoint\.dir"):
        ensure_checkpoint_dir(session(master, {}))


def test_local_session_reuses_temp_checkpoint_dir():
    spark = session("local[2]", {})
    assert ensure_checkpoint_dir(spark) == ensure_checkpoint_dir(spark)


def test_scratch_dirs_are_unique(spark):
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    assert first != second and first.startswith(ensure_checkpoint_dir(spark))
