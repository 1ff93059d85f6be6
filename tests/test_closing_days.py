"""Closing a day yields one file, notice and archive folder despite late data or crashes."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, lit

from slotcast.queries import live_sql
from slotcast.settings import LIVE_HOURS
from slotcast.sources.table import Table
from slotcast.streaming import sinks
from slotcast.streaming.day_files import DailyCsvFiles
from slotcast.streaming.monitor import Monitor
from slotcast.streaming.polls import read_snapshots
from slotcast.streaming.sinks import AppendOnlyTable
from tests.awkward_park import LOOP_PAGE, page, page_snapshots, write_rows
from tests.comparing import assert_rows_equal, run_sql
from tests.interrupting import SimulatedCrash, stop_at

DAY = date(2025, 4, 22)
HEADER = "ride,date,time,Wait_time,daily_average"


@pytest.fixture
def monitor(spark, store, tmp_path) -> Monitor:
    (tmp_path / "landing").mkdir()
    return Monitor(spark, store.root, day_folder=str(tmp_path / "day files"))


def land_snapshot(tmp_path: Path, snapshot_id: int, day: int, hour: int) -> None:
    """Atomically add one page snapshot to the landing directory."""
    polled_at = datetime(2025, 4, day, hour, 2, tzinfo=UTC)
    row = (snapshot_id, LOOP_PAGE, polled_at, 200, "text/html", page(snapshot_id))
    write_rows(tmp_path / f"{snapshot_id}.parquet", "page_snapshots", [row])
    (tmp_path / "landing" / f"{snapshot_id}.parquet").hardlink_to(
        tmp_path / f"{snapshot_id}.parquet"
    )


@pytest.mark.parametrize(
    ("now", "closed"),
    [
        ("03-29T21:59:59", 28),
        ("03-29T22:00", 29),
        ("03-30T20:59:59", 29),
        ("03-30T21:00", 30),
    ],
)
def test_last_closed_day_handles_dst_transition(now, closed):
    instant = datetime.fromisoformat(f"2025-{now}+00:00")
    assert LIVE_HOURS.last_closed_day(instant) == date(2025, 3, closed)


def test_day_closes_on_wall_clock_time_without_new_data(spark, monitor, tmp_path):
    clock_times = [datetime(2025, 4, 22, 20, 59, tzinfo=UTC)]
    ticks = []

    def fake_clock() -> datetime:
        ticks.append(clock_times[-1])
        return clock_times[-1]

    def await_ticks() -> None:
        target_ticks = len(ticks) + 3
        while len(ticks) < target_ticks and not future.done():
            time.sleep(0.1)

    land_snapshot(tmp_path, 1, 22, 10)
    snapshots_df = read_snapshots(spark, str(tmp_path / "landing"))
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            monitor.run, snapshots_df, every="1 second", clock=fake_clock
        )
        await_ticks()
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            await_ticks()
            assert monitor.archive.dates() == [DAY] and monitor.outbox().isEmpty()
            clock_times.append(datetime(2025, 4, 22, 21, 0, 1, tzinfo=UTC))
            await_ticks()
            assert [row.message_key for row in monitor.outbox().collect()] == [
                f"notice:{DAY}"
            ]
            assert monitor.day_files.read().count() == 1
        finally:
            query.stop()
        future.result()


def test_late_reading_updates_only_its_day_without_duplicate_notice(
    spark, monitor, tmp_path
):
    snapshots_df = read_snapshots(spark, str(tmp_path / "landing"))
    land_snapshot(tmp_path, 1, 22, 15)
    land_snapshot(tmp_path, 2, 23, 15)
    monitor.run(snapshots_df)
    day_file, next_day_file = sorted((tmp_path / "day files").iterdir())
    state_before = next_day_file.stat().st_ino, set(
        Path(monitor.notices.path).rglob("*")
    )

    land_snapshot(tmp_path, 3, 22, 8)
    monitor.run(snapshots_df, input_ends=False)
    header, *records = day_file.read_text().splitlines()
    assert (day_file.name, header) == (f"wait_time_{DAY}.csv", HEADER)
    prefixes = [record.rpartition(",")[0] for record in records]
    assert prefixes == [
        f"alphaloop,{DAY},10:00:00,3.0",
        f"alphaloop,{DAY},17:00:00,1.0",
    ]
    assert (
        next_day_file.stat().st_ino,
        set(Path(monitor.notices.path).rglob("*")),
    ) == state_before


def test_day_close_recovers_from_crashes_without_data_loss_or_duplicates(
    spark, monitor, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "FEW_FOLDERS", 1)
    for file_index in range(3):
        rows = page_snapshots()[file_index::3]
        write_rows(
            tmp_path / "landing" / f"{file_index}.parquet", "page_snapshots", rows
        )
    snapshots_df = read_snapshots(spark, str(tmp_path / "landing"), files_per_batch=1)
    csv_crash_points = [
        (DailyCsvFiles, "write", 1, after_write) for after_write in (False, True)
    ]
    for crash_point in [
        *csv_crash_points,
        (AppendOnlyTable, "compact"),
        (Table, "done"),
    ]:
        with stop_at(monkeypatch, *crash_point), pytest.raises(
            (StreamingQueryException, SimulatedCrash)
        ):
            monitor.run(snapshots_df)
        exported_dates = {str(row.date) for row in monitor.day_files.read().collect()}
        assert set(monitor.notices.partitions()) <= exported_dates
    monitor.run(snapshots_df)

    expected = run_sql(awkward_tables, live_sql.CLOSE_MONITORED_DAYS)
    actual_df = monitor.day_files.read().withColumnRenamed("Wait_time", "wait")
    assert_rows_equal(actual_df, expected.drop_columns("notice"))
    assert_rows_equal(
        monitor.archive.read(), run_sql(awkward_tables, live_sql.STREAM_DAILY_ARCHIVE)
    )
    file_names = sorted(path.name for path in (tmp_path / "day files").iterdir())
    assert file_names == sorted(set(expected["file_name"].to_pylist()))
    batch_dirs = list(Path(monitor.archive.table.path).glob("date=*/batch=*"))
    assert len(batch_dirs) == len(file_names) == monitor.outbox().count()


def test_daily_csv_is_sorted_across_partitions_and_preserves_special_values(
    spark, tmp_path, fixed_partitions
):
    ride_names = [' a, "b" ', "", None, "line\r\nbreak", "é観", "null"]
    readings_df = spark.range(600, numPartitions=4).select(
        lit(ride_names)[(col("id") % 6).cast("int")].alias("ride"),
        lit(DAY).alias("date"),
        expr(
            f"timestamp_ntz '{DAY} 09:00' + make_dt_interval(0, 0, id * 7 % 100 * 5) AS ts"
        ),
        lit(0.1 + 0.2).alias("wait"),
        lit(-9.0).alias("daily_average"),
    )
    day_files = DailyCsvFiles(spark, str(tmp_path))
    day_files.write(readings_df, [DAY])
    records = day_files.read().collect()
    assert [row.time for row in records] == sorted(row.time for row in records)
    assert len(records) == 600 and {row.ride for row in records} == set(ride_names) - {
        ""
    }
    assert {row[-2:] for row in records} == {(0.1 + 0.2, -9)}


def test_micro_batch_compaction_recovers_from_crash(spark, tmp_path, monkeypatch):
    journal = AppendOnlyTable(
        spark, f"{tmp_path}/journal", "id bigint, date date", "id", "csv"
    )
    df = spark.range(170).withColumn("date", lit(DAY))
    for table in (journal.table, journal.keys):
        table.replace_partitions(df.filter("id < 168").withColumn("batch", col("id")))

    def read_stored_ids() -> list[int]:
        return sorted(row.id for row in journal.read().collect())

    with stop_at(monkeypatch, Table, "overwrite", call=2), pytest.raises(
        SimulatedCrash
    ):
        journal.compact([DAY])
    for batch_file in Path(journal.table.path).glob("date=*/batch=1*/*.csv"):
        batch_file.unlink()
    assert read_stored_ids() == list(range(168))
    assert journal.record(df.filter("id = 167"), 167, [DAY], (0, 200)).isEmpty()
    assert journal.record(df, 168, [DAY], (0, 200)).count() == 2
    journal.compact([DAY])
    assert read_stored_ids() == list(range(170)) and journal.last_batch(DAY) == 168
    remaining_batches = sorted(
        path.parent.name for path in tmp_path.glob("journal/date=*/*/part-*")
    )
    assert remaining_batches == ["batch=-168", "batch=168"]
    # The replayed batch wrote its key again, which adds a third key file.
    assert len(list(tmp_path.glob("journal_keys/date=*/*/part-*"))) == 3
