"""Intermediate data that must survive executor loss is written to the cluster's shared folder."""

from unittest import mock

import pytest

from milepost.runtime import get_shared_folder, stage, within_broadcast_limit


def session(master, checkpoint_dir):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_folder_is_read_from_session_config():
    assert (
        get_shared_folder(session("yarn", "hdfs://cluster/shared/"))
        == "hdfs://cluster/shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_a_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session(master, None))


def test_local_mode_falls_back_to_a_local_checkpoint_dir():
    spark = session("local[2]", None)
    folder = get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_stage_writes_to_the_shared_folder(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_stage_resets_plan_size_estimates(spark):
    df = spark.range(1000)
    for _ in range(3):
        joined_df = df.join(df, "id")
        df = stage(joined_df)
        assert within_broadcast_limit(df) and not within_broadcast_limit(joined_df)
