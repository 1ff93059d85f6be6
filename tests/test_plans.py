"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from types import SimpleNamespace

import pytest

from slotcast import runtime
from slotcast.operators.panel import to_blocks
from slotcast.operators.splits import Extent, get_test_rows, split_by_date
from slotcast.queries import evaluation, training
from slotcast.queries.dataset import Dataset
from slotcast.sources.csv_files import read_downloads
from tests.comparing import assert_rows_equal

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode: str = "simple") -> str:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        df.select("*").explain(mode)
        spark.conf.unset("spark.sql.adaptive.enabled")
        return capsys.readouterr().out

    return explain


def test_readings_are_pruned_parsed_once_and_partially_aggregated(
    spark, awkward_tables, plan_of
):
    plan = plan_of(to_blocks(Dataset(spark, awkward_tables).readings()), "formatted")
    assert "ReadSchema: struct<ride:string,date_time:string,wait_time:double>" in plan
    assert plan.count("RLIKE") == 3
    assert "partial_max" in plan


def test_downloads_are_scanned_once_and_not_shuffled(spark, awkward_tables, plan_of):
    plan = plan_of(
        read_downloads(spark, Dataset(spark, awkward_tables).landing_folder())
    )
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Sort|Join", plan)


def test_features_shuffle_once_by_ride_without_python_udfs(
    spark, awkward_tables, plan_of
):
    plan = plan_of(Dataset(spark, awkward_tables).features())
    assert plan.count("Exchange hashpartitioning(ride") == 1
    assert not re.search(
        "Python|Arrow|SinglePartition|Cartesian|NestedLoop|SortMergeJoin", plan
    )


def test_panel_uses_single_sort_and_no_object_hash_aggregate(
    spark, awkward_tables, plan_of
):
    plan = plan_of(Dataset(spark, awkward_tables).panel())
    assert plan.count("Sort [") == 1 and "ObjectHashAggregate" not in plan


def test_scaled_design_matrix_codegen_stays_under_jit_limit(
    spark, awkward_tables, plan_of
):
    code = plan_of(training.scaled_design_matrix(spark, awkward_tables), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < JIT_METHOD_SIZE_LIMIT
    )


def test_split_filter_is_pushed_down_to_parquet_scan(stored_features, plan_of):
    test_df = get_test_rows(split_by_date(stored_features, Extent.of(stored_features)))
    assert "GreaterThan(date,2024-09-11)" in plan_of(test_df, "formatted")


def test_top_rides_limit_is_applied_before_shuffle(spark, awkward_tables, plan_of):
    plan = plan_of(evaluation.rides_to_target(spark, awkward_tables))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_scalers_are_broadcast_only_within_row_limit(
    spark, awkward_tables, plan_of, monkeypatch
):
    broadcast_df = training.scaled_design_matrix(spark, awkward_tables)
    assert re.search(r"BroadcastHashJoin \[ride.*BuildRight", plan_of(broadcast_df))
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 1)
    sort_merge_df = training.scaled_design_matrix(spark, awkward_tables)
    assert "SortMergeJoin [ride" in plan_of(sort_merge_df)
    assert_rows_equal(sort_merge_df, broadcast_df.toArrow())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.get_shared_folder(session) == "hdfs:///shared"
