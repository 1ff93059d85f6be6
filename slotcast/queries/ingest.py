"""Queries that validate the inputs and profile the readings."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators import coverage, ordering, readings, summaries, weather
from slotcast.queries.dataset import Dataset
from slotcast.runtime import materialize
from slotcast.settings import FORECAST_DIGITS
from slotcast.sources import csv_files

# Within a ride, this order leaves no ties among distinct readings.
READING_ORDER = ("read_at", "wait", "park")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct valid readings with their five-minute slots; quarantine invalid rows."""
    data = Dataset(spark, data_dir)
    valid, rejected = readings.split_valid_and_rejected(data.table("wait_readings"))
    data.store.quarantine("readings", rejected)
    return valid


def ingest_download_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct valid readings from a folder of CSV downloads, regardless of column order."""
    data = Dataset(spark, data_dir)
    valid, rejected = readings.split_valid_and_rejected(
        csv_files.read_downloads(spark, data.landing_folder())
    )
    data.store.quarantine("downloads", rejected)
    return valid


def audit_download_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, cross-file duplicate and out-of-hours rows per source file."""
    return coverage.audit_sources(Dataset(spark, data_dir).table("wait_readings"))


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per date from the weather file; quarantine invalid dates and conflicts."""
    data = Dataset(spark, data_dir)
    path = f"{data.store.root}/weather_file"
    csv_files.write_weather_file(data.table("daily_weather"), path)
    raw_weather = materialize(csv_files.read_weather_file(spark, path))
    data.store.quarantine("weather", weather.get_rejected_weather(raw_weather))
    return weather.daily_weather(raw_weather)


def load_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored page with its park, ride and alert threshold."""
    return Dataset(spark, data_dir).watched_pages()


def collapse_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum and minimum wait per ride and slot to show where sources disagree."""
    return readings.aggregate_slots(Dataset(spark, data_dir).distinct_readings())


def ride_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's date range and the fraction of its panel slots that have readings."""
    return coverage.ride_coverage(Dataset(spark, data_dir).distinct_readings())


def order_ride_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add global and per-ride row indexes to the readings, ordered by ride and time."""
    data = Dataset(spark, data_dir)
    distinct = data.distinct_readings().drop("ts")
    n_rows = data.table("wait_readings").count()
    indexed = ordering.with_row_index(
        distinct, ["ride", *READING_ORDER], "row_index", n_rows
    )
    ride_indexed = ordering.with_group_index(
        indexed, "ride", "row_index", "index_in_ride"
    )
    return readings.with_slot(ride_indexed).select(
        "row_index", "index_in_ride", *readings.READING
    )


def fill_park_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, missing park labels within each ride."""
    data = Dataset(spark, data_dir)
    distinct = data.distinct_readings().select("ride", *READING_ORDER)
    n_rows = data.table("wait_readings").count()
    return ordering.fill_labels(
        distinct, "ride", READING_ORDER, "park", "filled_park", n_rows
    )


def reading_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar fields, epoch values and slot bounds for each reading timestamp."""
    return coverage.time_parts(Dataset(spark, data_dir).distinct_readings())


def cyclic_time_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rounded sin/cos encodings of each slot's weekday and time, and the decoded minute."""
    return coverage.slot_encodings(Dataset(spark, data_dir).readings(), FORECAST_DIGITS)


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of rides, ride-days and ride-slots per month."""
    return coverage.monthly_coverage(Dataset(spark, data_dir).readings())


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wait quantiles by ride, day type and hour, as a guide for alert thresholds."""
    return summaries.wait_quantiles(Dataset(spark, data_dir).distinct_readings())
