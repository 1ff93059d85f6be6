"""Test that buckets split as rides are added, keeping late updates cheap and surviving crashes."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from slotcast.plans import processing, refreshing
from slotcast.queries.dataset import Dataset
from slotcast.sources import files, warehouse
from slotcast.sources.table import Buckets, Table
from slotcast.sources.warehouse import Warehouse
from slotcast.streaming.downloads import DownloadSlotsJob
from tests.comparing import assert_rows_equal
from tests.interrupting import SimulatedCrash, stop_at


@pytest.mark.parametrize(
    ("first", "before", "after"), [(4, 4, 5), (4, 7, 9), (5, 6, 43)]
)
def test_rebucketing_moves_keys_only_from_split_buckets_to_new_buckets(
    spark, first, before, after
):
    old_bucket, new_bucket = (
        Buckets(first, count).layout("id").value() for count in (before, after)
    )
    key_counts = Counter(
        map(tuple, spark.range(20_000).select(old_bucket, new_bucket).collect())
    )
    moves = [(source, target) for source, target in key_counts if source != target]
    assert {source for source, _ in moves} == Buckets(first, before).split_to_reach(
        after
    )
    assert sorted(target for _, target in moves) == list(range(before, after))
    assert max(key_counts.values()) < 2.5 * min(key_counts.values())


def test_late_reading_rewrites_one_small_file_after_store_grows(spark, store, tmp_path):
    job = DownloadSlotsJob(spark, store.root)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_download(name: str, rides: range, wait: int) -> set[Path]:
        """Ingest a synthetic download and return the newly written Parquet files."""
        lines = [f"Ride {ride},2025-04-01 10:00,{wait}" for ride in rides]
        csv_text = "\n".join(["Ride,Date/Time,Wait Time", *lines])
        (landing_dir / f"download {name}.csv").write_text(csv_text)
        existing_files = set(Path(store.root).glob("slots/month=*/*/*.parquet"))
        job.run(str(landing_dir))
        return set(Path(store.root).glob("slots/month=*/*/*.parquet")) - existing_files

    ingest_download("first", range(2), 5)
    assert store.ride_buckets == 4
    ingest_download("many", range(1, 3000), 10)
    assert (
        len(ingest_download("more", range(3000, 5000), 10)) == store.ride_buckets > 16
    )
    [rewritten_file] = ingest_download("late", range(1), 20)
    assert pq.read_metadata(rewritten_file).num_rows < 400

    expected = {f"Ride {ride}": (10, 1) for ride in range(5000)}
    expected |= {"Ride 0": (20, 2), "Ride 1": (10, 2)}
    rows = spark.read.parquet(job.slots.path).collect()
    assert (
        len(rows) == 5000
        and {row.ride: (row.wait, row.n_files) for row in rows} == expected
    )


@pytest.mark.parametrize(
    "stop",
    [
        (Table, "overwrite", 1),
        (Table, "done", 1),
        (Table, "overwrite", 3),
        (files, "touch", 3),
    ],
    ids=[
        "before staging",
        "while moving",
        "while emptying cells",
        "before the last marker",
    ],
)
def test_interrupted_bucket_split_rejects_reads_until_resumed(
    spark, store, monkeypatch, stop
):
    panel_rows = [
        (f"Ride {n}", date(2025, 1 + n % 2, 1), [float(n)], None) for n in range(6)
    ]
    store.panel.overwrite(spark.createDataFrame(panel_rows, store.panel.schema))
    with stop_at(monkeypatch, *stop), pytest.raises(SimulatedCrash):
        store.size_for(10_000)
    with pytest.raises(RuntimeError, match="splitting"):
        store.panel.read()
    store.size_for(0)
    assert store.ride_buckets == 40
    assert sorted(map(tuple, store.panel.read().collect())) == panel_rows
    assert store.panel.read(store.panel.cells_of(store.panel.read())).count() == 6


def test_refresh_with_bucket_split_matches_full_rebuild(
    spark, store, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse, "RIDES_PER_BUCKET", 2)
    readings_df, weather_df = map(
        Dataset(spark, awkward_tables).table, ["wait_readings", "daily_weather"]
    )
    readings_df = readings_df.filter(col("source_file").startswith("download 2025"))
    processing.build_features(store, readings_df, weather_df, keep_panel=True)
    new_readings = [
        (f"New Ride {n}", "2025-04-10 12:00", 5.0 * n, "", "") for n in range(10)
    ]
    new_readings = spark.createDataFrame(new_readings, readings_df.schema)
    refreshing.refresh_features(store, new_readings, weather_df)
    assert store.ride_buckets > 4

    rebuilt_store = Warehouse(spark, str(tmp_path / "rebuilt"))
    processing.build_features(
        rebuilt_store, readings_df.union(new_readings), weather_df
    )
    assert_rows_equal(store.read_features(), rebuilt_store.read_features().toArrow())
