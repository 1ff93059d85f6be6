"""Streaming output is unaffected by late data, duplicates, batch boundaries and restarts."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from slotcast.operators.readings import get_rejected_lines
from slotcast.plans.publishing import publish_forecasts
from slotcast.queries import live_sql
from slotcast.queries.dataset import Dataset
from slotcast.sources.csv_files import read_downloads
from slotcast.sources.table import Table
from slotcast.streaming import views
from slotcast.streaming.downloads import DownloadSlotsJob
from slotcast.streaming.monitor import Monitor
from slotcast.streaming.polls import read_snapshots
from slotcast.streaming.sinks import IncrementalAggregateTable
from tests.awkward_park import LOOP_PAGE, page, page_snapshots, write_rows
from tests.comparing import assert_rows_equal, run_sql
from tests.interrupting import stop_at


@pytest.fixture
def data(spark, awkward_tables) -> Dataset:
    return Dataset(spark, awkward_tables)


@pytest.fixture
def snapshots(spark, tmp_path):
    """Stream the edge-case snapshots in three micro-batches, each with rows from every day."""
    for batch_index in range(3):
        rows = page_snapshots()[batch_index::3]
        write_rows(
            tmp_path / "landing" / f"{batch_index}.parquet", "page_snapshots", rows
        )
    return read_snapshots(spark, str(tmp_path / "landing"), files_per_batch=1)


def test_monitor_is_exactly_once_after_restart(
    spark, store, data, snapshots, monkeypatch
):
    monitor = Monitor(spark, store.root)
    watch_list = data.table("watch_list")
    crash = stop_at(monkeypatch, Monitor, "_announce", call=2, after_it=True)
    with crash, pytest.raises(StreamingQueryException):
        monitor.run(snapshots, watch_list)
    monitor.run(snapshots, watch_list)
    assert_rows_equal(
        monitor.outbox(), run_sql(data.data_dir, live_sql.MONITOR_LIVE_WAITS)
    )
    assert_rows_equal(
        monitor.archive.read(), run_sql(data.data_dir, live_sql.STREAM_DAILY_ARCHIVE)
    )
    failures = dict(monitor.set_aside.read().groupBy("outcome").count().collect())
    assert failures == {
        "no_response": 1,
        "bad_status": 1,
        "not_html": 2,
        "unreadable": 3,
    }


def test_deduplicates_without_rereading_earlier_text_files(
    spark, store, data, snapshots, monkeypatch
):
    monitor = Monitor(spark, store.root)
    original_read = Table.read
    files_read = []

    def spy_read(table: Table, partitions=None):
        df = original_read(table, partitions)
        files_read.extend(
            path for path in df.inputFiles() if not path.endswith(".parquet")
        )
        return df

    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", spy_read)
        monitor.run(snapshots, data.table("watch_list"))
    assert files_read and len(files_read) == len(set(files_read))
    assert_rows_equal(
        monitor.archive.read(), run_sql(data.data_dir, live_sql.STREAM_DAILY_ARCHIVE)
    )


def test_read_snapshots_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_snapshots(spark, str(tmp_path / "mistyped"))


def test_daily_notice_is_sent_once_and_only_after_closing_time(
    spark, store, data, tmp_path
):
    monitor = Monitor(spark, store.root, channel="family")
    landing = tmp_path / "landing"

    def poll(snapshot_id: int, hour: int, status: int = 200) -> list[str]:
        polled_at = datetime(2025, 4, 22, hour, 30, tzinfo=UTC)
        row = (snapshot_id, LOOP_PAGE, polled_at, status, "text/html", page(15))
        write_rows(landing / f"{snapshot_id}.parquet", "page_snapshots", [row])
        monitor.run(
            read_snapshots(spark, str(landing)),
            data.table("watch_list"),
            input_ends=False,
        )
        return sorted(message.message_key for message in monitor.outbox().collect())

    assert poll(1, 20) == ["alert:1"]
    assert poll(2, 21, status=500) == ["alert:1", "notice:2025-04-22"]
    assert poll(3, 10) == ["alert:1", "alert:3", "notice:2025-04-22"]
    assert monitor.archive.dates() == [date(2025, 4, 22)]
    records = [
        json.loads(path.read_text())
        for path in Path(store.root, "outbox").rglob("*.json")
    ]
    assert {(record["channel"], record["text"]) for record in records} == {
        ("family", "SLACK: alphaloop wait time (15.0 min) is below threshold"),
        ("family", "saved wait time file for 2025-04-22"),
    }


def test_running_monitor_alerts_on_new_snapshots(spark, store, data, tmp_path):
    monitor = Monitor(spark, store.root)
    landing = tmp_path / "landing"
    landing.mkdir()
    snapshots = read_snapshots(spark, str(landing))
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            monitor.run, snapshots, data.table("watch_list"), "1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            row = (
                1,
                LOOP_PAGE,
                datetime(2025, 4, 22, 10, tzinfo=UTC),
                200,
                "text/html",
                page(15),
            )
            write_rows(tmp_path / "poll.parquet", "page_snapshots", [row])
            (landing / "poll.parquet").hardlink_to(tmp_path / "poll.parquet")
            # The first call may return based on a listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        future.result()
    assert [message.message_key for message in monitor.outbox().collect()] == [
        "alert:1"
    ]


def test_views_are_exactly_once_after_restart(
    spark, store, data, snapshots, monkeypatch
):
    publish_forecasts(store, data.table("issued_forecasts"))
    errors_view = views.ForecastErrors(spark, store.root, store.forecasts)
    expected = {
        views.SlotReadings(spark, store.root): live_sql.STREAM_SLOT_READINGS,
        views.LatestWaits(
            spark, store.root, data.watched_pages()
        ): live_sql.STREAM_LATEST_WAITS,
        views.DailySummary(spark, store.root): live_sql.STREAM_DAILY_RIDE_SUMMARY,
        errors_view: live_sql.STREAM_LIVE_FORECAST_ERRORS,
    }
    crash = stop_at(
        monkeypatch, IncrementalAggregateTable, "fold", call=len(expected) + 2
    )
    with crash, pytest.raises(StreamingQueryException):
        views.maintain_views(snapshots, store.root, list(expected))
    views.maintain_views(snapshots, store.root, list(expected))
    for view, sql in expected.items():
        assert_rows_equal(view.read(), run_sql(data.data_dir, sql))


def test_downloads_are_exactly_once_after_restart(spark, store, data, monkeypatch):
    job = DownloadSlotsJob(spark, store.root)
    landing = data.landing_folder()
    crash = stop_at(
        monkeypatch, IncrementalAggregateTable, "fold", call=2, after_it=True
    )
    with crash, pytest.raises(StreamingQueryException):
        job.run(landing, files_per_batch=2)
    job.run(landing, files_per_batch=2)
    assert_rows_equal(
        job.read(), run_sql(data.data_dir, live_sql.STREAM_DOWNLOAD_SLOTS)
    )
    batch_rejected_df = get_rejected_lines(read_downloads(spark, landing))
    expected = batch_rejected_df.select("source_file", "line", "reason").toArrow()
    assert_rows_equal(job.quarantine.read().drop("batch"), expected)
