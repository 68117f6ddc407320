"""Test scratch directories, caching and concurrent actions."""

import time
from types import SimpleNamespace

import pytest

from tillhouse.runtime import (
    cached,
    materialize,
    run_concurrently,
    scratch_folder,
    scratch_scope,
    repartition_if_few_splits,
)
from tillhouse.sources.files import SharedPath


def test_repartitions_only_inputs_with_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=cores)
    assert repartition_if_few_splits(partitioned_df, "id") is partitioned_df
    assert repartition_if_few_splits(
        spark.range(100, numPartitions=1), "id"
    ).rdd.getNumPartitions() == (cores if cores >= 3 else 1)


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_folder_uses_shared_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "ranges").startswith(
        "hdfs:///shared/tillhouse-app-1/ranges-"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_cluster_session({}), "ranges")


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outside_df = materialize(spark.range(1), "outside")
    with scratch_scope(spark):
        (inside_df,) = run_concurrently(
            spark, [lambda: materialize(spark.range(1), "inside")]
        )
    assert [
        SharedPath(spark, df.inputFiles()[0]).exists() for df in (outside_df, inside_df)
    ] == [True, False]
    assert spark.sparkContext.getCheckpointDir() is None or spark.conf.get(
        "spark.checkpoint.dir", None
    )


def test_only_outermost_cached_block_unpersists_even_on_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def run_slow_action():
        time.sleep(0.3)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_action])
    assert completed == ["slow"]
