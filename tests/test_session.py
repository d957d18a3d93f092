"""Tests for intermediate result storage and concurrent step execution."""

from unittest.mock import Mock

import pytest

from tagloom.session import get_shared_dir, run_concurrently, store
from tagloom.sources.outputs import Outputs


def test_intermediate_tables_and_default_outputs_use_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(shared_dir in path for path in store(spark.range(3)).inputFiles())
    assert Outputs.of(spark, None).folder.startswith(shared_dir)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
