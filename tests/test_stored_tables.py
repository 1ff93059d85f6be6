"""Tests for lossless table storage, job idempotency, incremental loads and crash recovery."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_date, lit

from slotcast.operators.readings import get_rejected_lines
from slotcast.plans import processing, publishing, refreshing
from slotcast.queries import evaluation_sql, forecasting_sql, ingest, panel_sql
from slotcast.queries.dataset import Dataset
from slotcast.sources import files
from slotcast.sources.csv_files import read_downloads, unpack_downloads
from slotcast.sources.table import BY_DATE, Table
from slotcast.sources.warehouse import Warehouse
from tests.awkward_park import LOOP
from tests.comparing import assert_rows_equal, run_sql
from tests.interrupting import SimulatedCrash, stop_at


@pytest.fixture
def data(spark, awkward_tables) -> Dataset:
    return Dataset(spark, awkward_tables)


def count_by_reason(spark, path: str) -> dict[str, int]:
    return dict(spark.read.parquet(path).groupBy("reason").count().collect())


@pytest.mark.parametrize("kind", ["csv", "json"])
def test_text_formats_round_trip_losslessly(spark, store, kind):
    schema = "name string, ts timestamp_ntz, value double"
    names = [
        ' a, "b" ',
        "",
        None,
        "line\r\nbreak\r",
        "back\\slash\\",
        '\\"',
        "#é観",
        "﻿x",
        "null",
    ]
    values = [0.1 + 0.2, None, -1e-300, 1e300, 5.0, 0.0, 1.0, 2.0, 3.0]
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 1)
    rows = [
        (name, dst_gap_ts, value) for name, value in zip(names, values, strict=True)
    ]
    table = store.table("round_trip", schema, format=kind)
    table.overwrite(spark.createDataFrame(rows, schema))
    assert set(table.read().collect()) == set(rows)


def test_csv_read_raises_on_missing_column(spark, tmp_path):
    (tmp_path / "part.csv").write_text("a,b\n1,2\n")
    table = Table(spark, str(tmp_path), "a int, b int, c int", format="csv")
    with pytest.raises(Exception, match="CSV header"):
        table.read().select("a").collect()


def test_read_features_raises_on_missing_table_or_schema_mismatch(
    store, stored_features
):
    with pytest.raises(FileNotFoundError):
        store.read_features()
    incomplete_df = (
        stored_features.limit(1).drop("lag_7d").withColumn("month", col("date"))
    )
    incomplete_df.write.partitionBy("month").parquet(store.features.path)
    with pytest.raises(ValueError, match="lag_7d"):
        store.read_features()


def test_upsert_recovers_from_crash_during_partition_replacement(
    spark, store, monkeypatch
):
    table = store.table("kept", "date date, key int", BY_DATE)

    def upsert(*keys: int) -> None:
        rows = [(date(2025, 1, key // 10), key) for key in keys]
        df = spark.createDataFrame(rows, table.schema)
        table.upsert(df, lambda existing, updates: existing.union(updates).distinct())

    upsert(10, 20)
    with stop_at(monkeypatch, Table, "replace_partitions"), pytest.raises(
        SimulatedCrash
    ):
        upsert(11)
    for part_file in Path(table.path, "date=2025-01-01").glob("*.parquet"):
        part_file.unlink()
    upsert(30)
    assert sorted(row.key for row in table.read().collect()) == [10, 11, 20, 30]


def test_store_models_is_independent_of_batching(spark, store, data):
    models = data.table("ride_models")
    for batch in (
        models.filter("model_id >= 2"),
        models.filter("model_id < 2"),
        models,
    ):
        publishing.store_models(store, batch)
    assert_rows_equal(
        store.models.read(),
        run_sql(data.data_dir, forecasting_sql.STORE_CURRENT_MODELS),
    )
    expected = {"bad_scaler": 2, "bad_shape": 3, "bad_weights": 2}
    assert count_by_reason(spark, f"{store.root}/quarantine/models") == expected


def test_reissued_forecasts_rewrite_only_affected_partitions(store, data):
    forecasts = data.table("issued_forecasts")
    is_reissued = col("issued_at") > forecasts.agg(F.min("issued_at")).scalar()
    publishing.publish_forecasts(store, forecasts.filter(~is_reissued))
    unaffected_partition = Path(store.forecasts.path, "date=2025-04-23")
    files_before = set(unaffected_partition.iterdir())
    publishing.publish_forecasts(store, forecasts.filter(is_reissued))
    assert set(unaffected_partition.iterdir()) == files_before
    publishing.publish_forecasts(store, forecasts.filter(~is_reissued))
    expected = run_sql(data.data_dir, evaluation_sql.PUBLISH_CURRENT_FORECASTS)
    assert_rows_equal(store.forecasts.read(), expected)


def test_rejected_download_lines_include_source_file_and_reason(spark, data):
    rejected_df = get_rejected_lines(read_downloads(spark, data.landing_folder()))
    assert sorted(rejected_df.groupBy("source_file", "reason").count().collect()) == [
        ("download (1).csv", "bad_ride", 1),
        ("download (1).csv", "bad_time", 1),
        ("download (1).csv", "broken_quoting", 2),
        ("download (1).csv", "field_count", 2),
        ("download [2]: é+%41.csv", "bad_time", 1),
        ("download no ride.csv", "bad_ride", 1),
    ]


def test_duplicate_header_is_rejected_with_exact_source_file_name(spark, tmp_path):
    header = "Ride,Date/Time,Wait Time"
    names = ["download, é.csv", f"download {'very long ' * 40}.csv", "download/up.csv"]
    archive = [(name, f"{header}\nA,2025-04-27 10:00,5\n{header}\n") for name in names]
    unpack_downloads(
        spark.createDataFrame(archive, ["file_name", "csv_text"]), str(tmp_path)
    )
    (tmp_path / "download 100%41.csv").write_text(archive[0][1])
    rejected_df = get_rejected_lines(read_downloads(spark, str(tmp_path)))
    expected = [(name, header, "bad_time") for name in [*names, "download 100%41.csv"]]
    assert sorted(
        rejected_df.select("source_file", "line", "reason").collect()
    ) == sorted(expected)


def test_hadoop_paths_are_converted_to_arrow_uris():
    assert (
        files.to_arrow_uri("s3a://bucket/new files/a%b")
        == "s3://bucket/new%20files/a%25b"
    )
    assert files.to_arrow_uri("hdfs://head:8020/landing") == "hdfs://head:8020/landing"


def test_rejected_lines_are_deduplicated_with_counts(data):
    lines = data.table("wait_readings")
    _, deduplicated_df = processing.parse_lines_to_blocks(lines)
    rejected_df = get_rejected_lines(lines)
    assert_rows_equal(
        deduplicated_df,
        rejected_df.groupBy(rejected_df.columns)
        .agg(count("*").alias("n_lines"))
        .toArrow(),
    )
    assert deduplicated_df.count() < rejected_df.count()


def test_ingest_quarantines_rejected_readings_and_weather(
    spark, store, data, monkeypatch
):
    monkeypatch.setattr(Dataset, "store", store)
    ingest.clean_readings(spark, data.data_dir)
    ingest.load_weather(spark, data.data_dir)
    rejected_counts = store.load("quarantine/readings").groupBy("reason").sum("n_lines")
    assert dict(rejected_counts.collect()) == {"bad_ride": 7, "bad_time": 30}
    assert count_by_reason(spark, f"{store.root}/quarantine/weather") == {
        "bad_date": 5,
        "conflict": 2,
    }


def test_large_download_applies_header_to_every_input_split(spark, tmp_path):
    lines = [f"{i},2025-04-27 10:00,Ride {i}" for i in range(2000)]
    (tmp_path / "download.csv").write_text(
        "\r\n".join(["Wait Time,Date/Time,Ride", *lines])
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = (
            read_downloads(spark, str(tmp_path)).select("wait_time", "ride").collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(rows) == [(i, f"Ride {i}") for i in range(2000)]


@pytest.fixture
def refresh(spark, store, data, tmp_path):
    """Return a function that refreshes the store from a batch: "first", "other" or "none"."""
    is_first = col("file_name") == "download (1).csv"
    for batch_name, condition in (
        ("first", is_first),
        ("other", ~is_first),
        ("none", lit(False)),
    ):
        unpack_downloads(
            data.table("download_files").filter(condition), str(tmp_path / batch_name)
        )

    def run_refresh(batch_name: str) -> None:
        lines = read_downloads(spark, str(tmp_path / batch_name))
        refreshing.refresh_features(store, lines, data.table("daily_weather"))

    return run_refresh


def test_incremental_refresh_is_idempotent_and_matches_full_rebuild(
    spark, store, data, refresh
):
    inputs = data.table("wait_readings"), data.table("daily_weather")
    processing.build_features(store, *inputs, keep_panel=True)
    assert set(count_by_reason(spark, f"{store.root}/quarantine/readings")) == {
        "bad_ride",
        "bad_time",
    }
    assert count_by_reason(spark, f"{store.root}/quarantine/weather") == {
        "bad_date": 5,
        "conflict": 2,
    }
    unaffected_partition = Path(store.features.path, "month=2024-09-01")
    files_before = set(unaffected_partition.rglob("*"))
    refresh("first")
    assert set(unaffected_partition.rglob("*")) == files_before
    refresh("other")
    refresh("first")
    assert_rows_equal(
        store.read_features(), run_sql(data.data_dir, panel_sql.REFRESH_FEATURE_TABLE)
    )


def test_late_reading_or_new_ride_rewrites_only_affected_partitions(
    spark, store, data, tmp_path
):
    lines = data.table("wait_readings")
    weather = data.table("daily_weather")
    store.size_for(rides=4000)
    processing.build_features(store, lines, weather, keep_panel=True)

    def list_data_files() -> set[Path]:
        return set(Path(store.root).glob("*/month=*/bucket=*/*.parquet"))

    for ride, n_months in ((LOOP, 2), ("New Ride", len(store.panel.partitions()))):
        late_df = spark.createDataFrame(
            [(ride, "2024-08-09 12:00", 500.0, "", "")], lines.schema
        )
        files_before = list_data_files()
        lines = lines.union(late_df)
        refreshing.refresh_features(store, late_df, weather)
        [(_, bucket)] = store.panel.cells_of(late_df.withColumn("date", current_date()))
        changed_files = files_before ^ list_data_files()
        assert {path.parent.name for path in changed_files} == {f"bucket={bucket}"}
        assert len({path.parent.parent.name for path in changed_files}) == n_months

    rebuilt_store = Warehouse(spark, str(tmp_path / "rebuilt"))
    processing.build_features(rebuilt_store, lines, weather)
    assert_rows_equal(store.read_features(), rebuilt_store.read_features().toArrow())


def test_refresh_recovers_from_interrupted_runs(store, data, refresh, monkeypatch):
    inputs = data.table("wait_readings"), data.table("daily_weather")
    processing.build_features(store, *inputs, keep_panel=True)
    with stop_at(monkeypatch, Table, "upsert"), pytest.raises(SimulatedCrash):
        refresh("first")
    with stop_at(monkeypatch, refreshing, "feature_days"), pytest.raises(
        SimulatedCrash
    ):
        refresh("other")
    refresh("none")
    assert_rows_equal(
        store.read_features(), run_sql(data.data_dir, panel_sql.REFRESH_FEATURE_TABLE)
    )


@pytest.mark.parametrize(
    "withdrawn", ["3/9/2024", "5/5/2023"], ids=["a day", "a whole month"]
)
def test_refresh_handles_late_and_deleted_weather_records(
    spark, store, data, refresh, withdrawn
):
    weather = data.table("daily_weather")
    deleted_weather = spark.createDataFrame(
        [(withdrawn, 1.0, 1.0, 1.0, 1.0)], weather.schema
    )
    initial_weather = weather.filter("weather_date != '20/2/2023'").union(
        deleted_weather
    )
    processing.build_features(
        store, data.table("wait_readings"), initial_weather, keep_panel=True
    )
    refresh("none")
    assert_rows_equal(
        store.read_features(), run_sql(data.data_dir, panel_sql.BUILD_FEATURE_TABLE)
    )


def test_save_scorecard_writes_per_ride_csv_with_key_column(spark, store):
    rides = ["A: b", "A b", "é" * 300]
    scores = spark.createDataFrame(
        [(ride, 1.5) for ride in rides], "ride string, mae double"
    )
    store.save_scorecard("trial", scores, per_ride=True)
    csv_paths = Path(store.root, "scorecards/trial/by_ride").glob("*/*.csv")
    contents = {path.read_text(encoding="utf-8") for path in csv_paths}
    assert contents == {f"ride,mae\n{ride},1.5\n" for ride in rides}
