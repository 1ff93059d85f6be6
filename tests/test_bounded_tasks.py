"""Task count scales with readings and rides, task size stays bounded, and nothing is recomputed."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import month, spark_partition_id

from slotcast import runtime
from slotcast.operators import coverage, ordering, readings
from slotcast.plans import processing, seasonal
from slotcast.queries import forecasting, ingest
from slotcast.queries.dataset import Dataset
from slotcast.sources.inputs import SCHEMAS
from slotcast.sources.table import Table

LINES, PER_TASK = 3200, 100


@pytest.fixture
def lines(spark, monkeypatch):
    """Stub all input tables with synthetic daily readings for one ride, and lower ROWS_PER_TASK."""
    readings_df = spark.range(LINES).selectExpr(
        "'Loop' AS ride",
        "concat(date_add('2015-01-01', int(id)), ' 09:00') AS date_time",
        "double(id) AS wait_time",
        "if(id % 1000 = 500, string(id), null) AS park",
        "'download.csv' AS source_file",
    )
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", PER_TASK)
    monkeypatch.setattr(Dataset, "table", lambda *_: readings_df)
    return readings_df


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on a function and return a list that collects the positional arguments of each call."""
    original, calls = getattr(target, name), []

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def max_rows_per_partition(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_feature_writes_are_partitioned_by_month_and_ride_bucket(
    spark, awkward_tables, monkeypatch
):
    dataset = Dataset(spark, awkward_tables)
    writes = {}
    dataset.store.size_for(10_000)
    monkeypatch.setattr(
        Table, "overwrite", lambda table, df, **_: writes.update({table: df})
    )
    dataset.store_features()
    [features_df] = [
        df for table, df in writes.items() if table.path == dataset.store.features.path
    ]
    expected_partition = (
        month("date") % 12 * dataset.store.ride_buckets + dataset.store.by_rides.value()
    )
    partition_ids = (
        features_df.select(spark_partition_id(), expected_partition)
        .distinct()
        .collect()
    )
    assert partition_ids and all(
        actual == expected for actual, expected in partition_ids
    )


def test_park_labels_are_filled_across_bounded_partitions(spark, lines):
    filled_df = ingest.fill_park_labels(spark, "")
    expected = [str(max(i - 500, 0) // 1000 * 1000 + 500) for i in range(LINES)]
    assert [row.filled_park for row in filled_df.orderBy("wait").collect()] == expected
    assert filled_df.rdd.glom().map(len).max() <= 8 * PER_TASK


def test_audit_skips_materialization_and_ignores_rejected_row_timestamps(
    spark, monkeypatch
):
    rows = [
        (None, "2025-04-22 08:30", 5.0, None, "a"),
        ("x", "2025-04-22 09:00", 5.0, None, "a"),
    ]
    materialize_calls = record_calls(monkeypatch, coverage, "materialize")
    [audit] = coverage.audit_sources(
        spark.createDataFrame(rows, SCHEMAS["wait_readings"])
    ).take(2)
    assert (
        audit.first_ts == audit.last_ts == datetime(2025, 4, 22, 9)
        and not materialize_calls
    )


def test_features_are_grouped_by_day_once_for_all_seasons(
    spark, awkward_tables, monkeypatch
):
    to_days_calls = record_calls(monkeypatch, seasonal, "to_days")
    assert (
        forecasting.sarima_forecast_from_store(spark, awkward_tables).count()
        == 4 * 2 * 288
    )
    assert len(to_days_calls) == 1


def test_readings_are_indexed_across_bounded_partitions(spark, lines, monkeypatch):
    materialize_calls = record_calls(monkeypatch, ordering, "materialize")
    indexed_df = ingest.order_ride_readings(spark, "").select(
        "row_index", "index_in_ride", "wait"
    )
    assert sorted(indexed_df.collect()) == [(i,) * 3 for i in range(LINES)]
    assert max_rows_per_partition(*materialize_calls[0]) <= 2 * PER_TASK


def test_feature_write_uses_concurrent_writers_and_restores_session_config(
    spark, awkward_tables, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    max_writers_by_path = {}

    def record_max_writers(table, *_, **__):
        max_writers_by_path[table.path] = int(spark.conf.get(config_key))

    monkeypatch.setattr(Table, "overwrite", record_max_writers)
    with runtime.session_setting(spark, config_key, "0"):
        store = Dataset(spark, awkward_tables).store_features()
        assert (
            max_writers_by_path[store.features.path] >= 3
            and spark.conf.get(config_key) == "0"
        )


def test_deduplication_uses_bounded_partitions(lines, monkeypatch):
    materialize_calls = record_calls(monkeypatch, readings, "materialize")
    valid_df, rejected_df = readings.split_valid_and_rejected(lines.union(lines))
    assert (valid_df.count(), rejected_df.count()) == (LINES, 0)
    assert max_rows_per_partition(*materialize_calls[0]) <= PER_TASK


def test_line_parsing_uses_multiple_tasks_per_core(spark, lines, tmp_path, monkeypatch):
    lines.coalesce(1).write.parquet(path := str(tmp_path / "lines"))
    lines_df = spark.read.parquet(path)
    partition_counts = []

    def record_partition_count(df):
        partition_counts.append(lines_df.select("*").rdd.getNumPartitions())
        return df

    monkeypatch.setattr(processing, "materialize", record_partition_count)
    with runtime.session_setting(spark, "spark.sql.files.openCostInBytes", "1"):
        processing.parse_lines_to_blocks(lines_df)
    assert partition_counts[0] >= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.files.minPartitionNum") is None
