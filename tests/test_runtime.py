import time
from unittest import mock

import pytest

from bellwether import runtime


def make_session(master, checkpoint_dir=None):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_dirs_are_unique_and_under_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared/")
    scratch_dirs = {runtime.new_scratch_dir(spark) for _ in range(2)}
    assert len(scratch_dirs) == 2 and all(
        path.startswith("hdfs:///shared/bellwether-") for path in scratch_dirs
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_session(master))


def test_local_mode_sets_default_checkpoint_dir():
    spark = make_session("local[2]")
    shared_dir = runtime.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
