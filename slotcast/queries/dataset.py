"""Input loaders shared by the predefined queries."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from slotcast.operators import features, panel, readings, weather
from slotcast.operators.scorecards import get_latest_forecasts, normalize_forecasts
from slotcast.operators.splits import Extent
from slotcast.operators.target_day import History
from slotcast.operators.watch_list import watched_pages
from slotcast.plans.processing import build_features
from slotcast.runtime import checkpoint, materialize, create_scratch_folder
from slotcast.settings import WARM_UP_UNTIL
from slotcast.sources.csv_files import unpack_downloads
from slotcast.sources.inputs import read_input
from slotcast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables, scoped to a single query run."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def store(self) -> Warehouse:
        """An initially empty scratch warehouse for the query's output."""
        return Warehouse(self.spark, create_scratch_folder(self.spark, "warehouse"))

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_input(self.spark, self.data_dir, name)

    def readings(self) -> DataFrame:
        """Return the valid historical readings, including duplicates."""
        return readings.get_valid_readings(self.table("wait_readings"))

    def distinct_readings(self) -> DataFrame:
        """Return the deduplicated historical readings."""
        return readings.distinct_readings(self.table("wait_readings"))

    def weather(self) -> DataFrame:
        """Return the observed temperatures by date."""
        return weather.daily_weather(self.table("daily_weather"))

    def outlook(self) -> DataFrame:
        """Return the latest temperature forecast issued before each date."""
        return weather.get_day_ahead_forecast(self.table("weather_forecasts"))

    def panel(self) -> DataFrame:
        """Return the dense panel, with one row per ride and day."""
        return panel.resample(self.readings())

    def features(self) -> DataFrame:
        """Compute the feature rows on the fly."""
        return features.build_feature_rows(
            features.feature_days(self.panel(), self.weather())
        )

    def measured_features(self) -> tuple[DataFrame, Extent]:
        """Return the feature rows and their extent, precomputed from the readings and weather."""
        blocks = materialize(panel.to_blocks(self.readings()))
        daily_weather = self.weather()
        *date_range, n_rides = blocks.agg(
            F.min("date"), F.max("date"), count_distinct("ride")
        ).first()
        is_feature_date = col("date").between(*date_range) & (
            col("date") > WARM_UP_UNTIL
        )
        extent = Extent(
            panel.get_distinct_dates(daily_weather.filter(is_feature_date)), n_rides
        )
        days = panel.fill_missing_slots(
            panel.fill_calendar(panel.assemble_days(blocks), date_range)
        )
        return (
            features.build_feature_rows(features.feature_days(days, daily_weather)),
            extent,
        )

    def reusable_features(self) -> DataFrame:
        """Return feature rows for reuse: daily rows are checkpointed and exploded on each pass."""
        days = features.feature_days(self.panel(), self.weather())
        return features.build_feature_rows(checkpoint(days))

    def history(self) -> History:
        """Return the daily feature history used for forecasting."""
        return History.of_panel(self.panel(), self.weather())

    def recent_history(self, before: date = date.max) -> History:
        """Return only the history needed to forecast ``before`` or, by default, the next days."""
        return History.recent(self.readings(), self.weather(), before)

    def forecasts(self) -> DataFrame:
        """Return the latest issued prediction per ride, model and slot."""
        return get_latest_forecasts(normalize_forecasts(self.table("issued_forecasts")))

    def watched_pages(self) -> DataFrame:
        """Return the watch list deduplicated by page URL."""
        return watched_pages(self.table("watch_list"))

    def store_features(self, keep_panel: bool = False) -> Warehouse:
        """Run the processing job and return the warehouse that holds its feature table."""
        lines = self.table("wait_readings")
        raw_weather = self.table("daily_weather")
        build_features(self.store, lines, raw_weather, keep_panel=keep_panel)
        return self.store

    def landing_folder(self) -> str:
        """Unpack the ``download_files`` table into a new folder and return its path."""
        folder = create_scratch_folder(self.spark, "landing")
        unpack_downloads(self.table("download_files"), folder)
        return folder
