"""Tests for checkpoints, scratch storage, repartitioning and concurrent actions."""

from __future__ import annotations

import random
from unittest.mock import Mock

import pytest
from pyspark.sql.types import StructType

from cupel import execution
from tests.support import SimulatedFailure, get_file_mtimes, write_parquet


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_file_mtimes(checkpoint_dir)
    assert execution.checkpoint(spark.range(3)).count() == 3
    assert get_file_mtimes(checkpoint_dir).keys() - mtimes_before.keys()
    assert execution.make_unique_path(spark, "x").startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_checkpoint_dir(session)


@pytest.mark.parametrize(("kibibytes", "tasks"), [(10, 1), (1_100, 4)])
def test_single_file_is_repartitioned_only_above_size_threshold(
    spark, tmp_path, kibibytes, tasks
):
    rng = random.Random(7)
    path = tmp_path / "a file.parquet"
    rows = [(rng.randbytes(1_024),) for _ in range(kibibytes)]
    write_parquet(path, StructType.fromDDL("b binary"), rows)
    repartitioned_df = execution.repartition_small_input(spark.read.parquet(str(path)))
    assert (
        repartitioned_df.selectExpr("spark_partition_id()").distinct().count() == tasks
    )
    assert repartitioned_df.count() == kibibytes


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    other_action = Mock()
    with pytest.raises(SimulatedFailure):
        execution.run_concurrently(
            spark, Mock(side_effect=SimulatedFailure), other_action
        )
    other_action.assert_called_once()
    assert execution.run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]


def test_scratch_tables_are_deleted_on_exit_and_checkpoints_are_retained(spark):
    checkpoint_dir = execution.get_checkpoint_dir(spark)
    conf_before = spark.conf.getAll
    mtimes_before = get_file_mtimes(checkpoint_dir)
    with pytest.raises(SimulatedFailure), execution.scratch(
        spark, "steps"
    ) as materialize:
        result_df = execution.checkpoint_to_parquet(
            materialize(spark.range(3)).where("id > 0"), "result"
        )
        raise SimulatedFailure
    assert result_df.count() == 2
    assert all(
        file.startswith("cupel/result-")
        for file in get_file_mtimes(checkpoint_dir).keys() - mtimes_before
    )
    assert "true" not in {
        value for _, value in spark.conf.getAll.items() - conf_before.items()
    }
