"""Queries over the fetched ride pages and the landing folder, most of them run as streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotcast.operators import pages
from slotcast.operators.weather import join_daily
from slotcast.plans.backfilling import backfill_from_archive
from slotcast.plans.processing import build_panel
from slotcast.plans.publishing import publish_forecasts
from slotcast.queries.dataset import Dataset
from slotcast.runtime import run_concurrently
from slotcast.sources.inputs import table_path
from slotcast.streaming import views
from slotcast.streaming.downloads import DownloadSlotsJob
from slotcast.streaming.monitor import Monitor, wall_clock
from slotcast.streaming.polls import read_snapshots


def _load_snapshots(data: Dataset) -> DataFrame:
    return read_snapshots(data.spark, table_path(data.data_dir, "page_snapshots"))


def _run_monitor(data: Dataset, alerting: bool) -> Monitor:
    monitor = Monitor(data.spark, data.store.root)
    monitor.run(_load_snapshots(data), data.table("watch_list") if alerting else None)
    return monitor


def _materialize_view(data: Dataset, view: views.LiveView) -> DataFrame:
    views.maintain_views(_load_snapshots(data), data.store.root, [view])
    return view.read()


def extract_page_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the current wait and daily average from every successfully fetched page."""
    return pages.parse_page_readings(Dataset(spark, data_dir).table("page_snapshots"))


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, unparseable and non-numeric polls per page and day."""
    return pages.summarize_fetch_health(
        pages.parse_polls(Dataset(spark, data_dir).table("page_snapshots"))
    )


def monitor_live_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live monitor over all snapshots and return its outbox of alerts and notices."""
    return _run_monitor(Dataset(spark, data_dir), alerting=True).outbox()


def stream_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive readings within local opening hours as CSV by day, and read them back."""
    return _run_monitor(Dataset(spark, data_dir), alerting=False).archive.read()


def fill_panel_from_live_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill panel slots missing from the downloads with archived live waits."""
    data = Dataset(spark, data_dir)
    store = data.store
    raw_readings = data.table("wait_readings")
    monitor, _ = run_concurrently(
        spark,
        lambda: _run_monitor(data, alerting=False),
        lambda: build_panel(store, raw_readings),
    )
    return backfill_from_archive(store, monitor.archive.read())


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every live reading where an open ride's wait is below its threshold."""
    alerts = _run_monitor(Dataset(spark, data_dir), alerting=True).alerts.read()
    return alerts.select(
        "snapshot_id", "url", "ride", "date", "local_ts", "wait", "threshold", "text"
    )


def stream_day_close_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one notice per day, after the day has closed and its readings are saved."""
    notices = _run_monitor(Dataset(spark, data_dir), alerting=False).notices.read()
    return notices.select("date", "closed_at", "text")


def close_monitored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one CSV file per day, then read the records back and join each day's notice."""
    data = Dataset(spark, data_dir)
    monitor = Monitor(spark, data.store.root, day_folder=f"{data.store.root}/days")
    monitor.run(_load_snapshots(data), clock=wall_clock)
    notices = monitor.notices.read().select("date", col("text").alias("notice"))
    records = monitor.day_files.read().withColumnRenamed("Wait_time", "wait")
    return join_daily(records, notices, "left").select(*records.columns, "notice")


def stream_slot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one reading per page and five-minute slot, handling retries and late data."""
    data = Dataset(spark, data_dir)
    return _materialize_view(data, views.SlotReadings(spark, data.store.root))


def stream_latest_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each ride's latest live wait and flag open rides below their alert threshold."""
    data = Dataset(spark, data_dir)
    return _materialize_view(
        data, views.LatestWaits(spark, data.store.root, data.watched_pages())
    )


def stream_daily_ride_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running daily aggregates per ride, with the average posted on its page."""
    data = Dataset(spark, data_dir)
    return _materialize_view(data, views.DailySummary(spark, data.store.root))


def stream_live_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily errors of the published forecasts against live readings."""
    data = Dataset(spark, data_dir)
    publish_forecasts(data.store, data.table("issued_forecasts"))
    return _materialize_view(
        data, views.ForecastErrors(spark, data.store.root, data.store.forecasts)
    )


def stream_download_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the maximum wait per ride and slot as download files arrive."""
    data = Dataset(spark, data_dir)
    job = DownloadSlotsJob(spark, data.store.root)
    job.run(data.landing_folder())
    return job.read()
