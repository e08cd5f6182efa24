"""Tests for scoped session settings and the storage location of intermediate results."""

from unittest.mock import Mock

import pytest

from stafflake.errors import LakeError
from stafflake.frames import materialize
from stafflake.session import scoped_settings, shared_folder


def session_without_shared_folder(master):
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert {checkpoint_dir in file for file in materialized_df.inputFiles()} == {True}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        shared_folder(session_without_shared_folder(master))


def test_local_session_sets_checkpoint_dir_when_unset():
    spark = session_without_shared_folder("local[2]")
    shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_scoped_settings_are_restored_after_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "trial.unset": "x"}
    with pytest.raises(KeyError), scoped_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]
