from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from rollcall.parallel import run_concurrently
from rollcall.storage.scratch import (
    materialize,
    materialize_compactly,
    materialize_result,
    new_scratch_path,
    scratch_scope,
)


def _input_files_exist(step: DataFrame) -> bool:
    return all(Path(urlparse(file).path).exists() for file in step.inputFiles())


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "step").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def _session_with_warehouse(master: str, warehouse_dir: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=context
    )


@pytest.mark.parametrize(
    ("master", "folder"), [("local[2]", "file:/data/tables"), ("yarn", "hdfs:/tables")]
)
def test_scratch_path_falls_back_to_warehouse_dir(master, folder):
    assert new_scratch_path(_session_with_warehouse(master, folder), "step").startswith(
        folder
    )


def test_scratch_path_raises_on_cluster_without_shared_storage():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(_session_with_warehouse("yarn", "file:/data/tables"), "step")


def test_scratch_scope_cleans_up_only_its_own_files_across_threads(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        outer_df = materialize(spark.range(3))
        with scratch_scope(spark):
            inner_dfs = run_concurrently(
                spark, *[partial(materialize, spark.range(3))] * 2
            )
            assert all(map(_input_files_exist, inner_dfs))
        assert not any(map(_input_files_exist, inner_dfs))
        assert _input_files_exist(outer_df)
    assert not _input_files_exist(outer_df)
    assert _input_files_exist(unscoped_df)


def test_materialize_result_keeps_result_and_removes_intermediates(spark):
    intermediate_dfs = []

    def compute() -> DataFrame:
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].selectExpr("sum(id)")

    assert materialize_result(spark, compute).first()[0] == 3
    assert not _input_files_exist(intermediate_dfs[0])


def test_small_dataframe_is_compacted_into_one_file(spark):
    materialized_df = materialize(spark.range(100, numPartitions=8))
    compacted_df = materialize_compactly(materialized_df, like=materialized_df)
    assert (compacted_df.count(), len(compacted_df.inputFiles())) == (100, 1)
