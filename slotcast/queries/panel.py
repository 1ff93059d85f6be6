"""Queries over the dense panel and the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotcast.functions.numbers import finite_or_null
from slotcast.functions.times import is_weekday
from slotcast.functions.waits import is_closed
from slotcast.operators import summaries, weather
from slotcast.operators.features import drop_missing_days, with_weather
from slotcast.operators.history import TrailingMeans, slope, with_lags
from slotcast.operators.panel import resample, explode_slots
from slotcast.plans import processing, refreshing
from slotcast.queries.dataset import Dataset
from slotcast.runtime import run_concurrently
from slotcast.settings import HISTORY_DAYS, SlotGrid
from slotcast.sources.csv_files import read_downloads

HOURLY_USERS = SlotGrid(
    entity="user_id", value="value", step=60, first_minute=0, last_minute=23 * 60
)


def _load_panel_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return with_weather(dataset.panel(), dataset.weather())


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wait per ride, date and five-minute slot of park hours, filling gaps with 0."""
    return explode_slots(Dataset(spark, data_dir).panel()).select("ride", "ts", "wait")


def panel_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel for dates with weather, adding temperatures and weekday and closed flags."""
    return explode_slots(
        drop_missing_days(_load_panel_with_weather(spark, data_dir))
    ).select(
        "ride",
        "ts",
        "date",
        "wait",
        is_weekday(col("date")).alias("is_weekday"),
        is_closed(col("wait")).alias("is_closed"),
        *weather.TEMPERATURE_COLUMNS,
    )


def days_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dates and row counts the feature table drops for missing or conflicting weather."""
    dataset = Dataset(spark, data_dir)
    flagged_weather = weather.flag_date_conflicts(dataset.table("daily_weather"))
    return summaries.find_days_without_weather(dataset.panel(), flagged_weather)


def closure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's closure periods, distinguishing reported closures from data gaps."""
    return summaries.find_closure_periods(Dataset(spark, data_dir).readings())


def daily_waits_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's daily mean, peak and shortest wait, with temperatures where available."""
    dataset = Dataset(spark, data_dir)
    daily_waits = summaries.summarize_daily_waits(dataset.panel())
    joined = weather.join_daily(daily_waits, dataset.weather(), "left")
    return joined.select(*daily_waits.columns, *weather.TEMPERATURE_COLUMNS)


def same_slot_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's wait with its 1-day, 7-day and 28-day lags."""
    days = drop_missing_days(
        with_lags(_load_panel_with_weather(spark, data_dir), 1, 7, 28)
    )
    return explode_slots(days).select(
        "ride", "ts", "wait", "lag_1d", "lag_7d", "lag_28d"
    )


def trailing_week_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's trailing 7-day mean wait, in gap-tolerant and strict variants."""
    gap_tolerant = TrailingMeans(spans=(7,))
    strict = TrailingMeans(spans=(7,), strict=True)
    days = drop_missing_days(
        strict.attach(gap_tolerant.attach(_load_panel_with_weather(spark, data_dir)))
    )
    slots = explode_slots(
        days, avg_7d=gap_tolerant.mean(7), avg_7d_strict=strict.mean(7)
    )
    return slots.select("ride", "ts", "avg_7d", "avg_7d_strict")


def intraday_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait's rate of change over the last one and three hours, in minutes per minute."""
    slots = explode_slots(
        Dataset(spark, data_dir).panel(), slope_1h=slope(60), slope_3h=slope(180)
    )
    return slots.select("ride", "ts", "wait", "slope_1h", "slope_3h")


def slope_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 28-day means of each slot's one-hour and three-hour slopes."""
    trailing_means = TrailingMeans()
    slots = explode_slots(
        drop_missing_days(
            trailing_means.attach(_load_panel_with_weather(spark, data_dir))
        ),
        trend_1h_28d=trailing_means.trend(60, HISTORY_DAYS),
        trend_3h_28d=trailing_means.trend(180, HISTORY_DAYS),
    )
    return slots.select("ride", "ts", "trend_1h_28d", "trend_3h_28d")


def event_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample user events to an hourly panel and add lag and trailing mean features."""
    grid = HOURLY_USERS
    events = Dataset(spark, data_dir).table("events").dropna(subset=["user_id", "ts"])
    days = resample(
        events.withColumn("value", finite_or_null(col("value"))), grid, "ts"
    )
    trailing_means = TrailingMeans(spans=(7,), grid=grid)
    slots = explode_slots(
        trailing_means.attach(with_lags(days, 1, 7, grid=grid)),
        grid,
        avg_7d=trailing_means.mean(7),
    )
    return slots.select("user_id", "ts", "value", "lag_1d", "lag_7d", "avg_7d")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of waits and their 14 features, then read it back."""
    return Dataset(spark, data_dir).store_features().features.read()


def export_and_reload_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table to CSV, reload it, and summarize each ride's date coverage."""
    dataset = Dataset(spark, data_dir)
    return processing.summarize_feature_coverage(
        processing.export_features(dataset.store, dataset.features())
    )


def merge_downloads_into_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel, upsert the newer downloads into it, and return the changed slots."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store
    raw_readings = dataset.table("wait_readings")
    landing_folder, _ = run_concurrently(
        spark,
        dataset.landing_folder,
        lambda: processing.build_panel(store, raw_readings),
    )
    changed_days = refreshing.merge_downloads(
        store, read_downloads(spark, landing_folder)
    )
    return refreshing.get_changed_slots(changed_days)


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, refresh it with the newer downloads, and return it."""
    dataset = Dataset(spark, data_dir)
    landing_folder, store = run_concurrently(
        spark, dataset.landing_folder, lambda: dataset.store_features(keep_panel=True)
    )
    refreshing.refresh_features(
        store, read_downloads(spark, landing_folder), dataset.table("daily_weather")
    )
    return store.features.read()
