"""Build model inputs for a future date from historical waits and the weather forecast."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from slotcast.functions.times import is_weekday
from slotcast.functions.waits import is_closed
from slotcast.operators import features
from slotcast.operators.history import (
    get_lookback_dates,
    previous_day_vector,
    build_recent_panel,
)
from slotcast.operators.panel import (
    get_distinct_dates,
    fill_calendar,
    to_days,
    explode_slots,
)
from slotcast.operators.weather import TEMPERATURE_COLUMNS, join_daily
from slotcast.settings import FEATURES, FORECAST_DIGITS, WARM_UP_UNTIL, TargetDay


@dataclass(frozen=True)
class History:
    """Historical waits from the feature table as day rows, with the dates they cover."""

    days: DataFrame
    dates: list[date]

    @classmethod
    def of_features(cls, features_df: DataFrame) -> "History":
        """Build the history by aggregating the feature table into day rows."""
        return cls(to_days(features_df), get_distinct_dates(features_df))

    @classmethod
    def of_panel(
        cls,
        panel_df: DataFrame,
        weather_df: DataFrame,
        warm_up_until: date = WARM_UP_UNTIL,
    ) -> "History":
        """Build the same history directly from the panel, without computing the feature table."""
        matched_df = join_daily(panel_df, weather_df.select("date"), "left_semi")
        days_df = features.drop_warm_up(matched_df, warm_up_until).select(
            "ride", "date", "wait"
        )
        return cls(days_df, get_distinct_dates(days_df))

    @classmethod
    def recent(
        cls,
        readings_df: DataFrame,
        weather_df: DataFrame,
        before: date = date.max,
        warm_up_until: date = WARM_UP_UNTIL,
    ) -> "History":
        """Build only the last weeks ``before`` a date from readings; defaults to the latest weeks."""
        candidate_dates = [
            day
            for day in get_distinct_dates(weather_df)
            if warm_up_until < day < before
        ]
        days_df, dates = build_recent_panel(readings_df, candidate_dates)
        return cls(days_df.filter(col("date").isin(dates)), dates)

    def next_day(self) -> date | None:
        """Return the day after the latest date, or None if the history is empty."""
        return self.dates[-1] + timedelta(days=1) if self.dates else None

    def before(self, target_date: date) -> "History":
        """Restrict the history to the lookback window needed for ``target_date``'s features."""
        dates = get_lookback_dates(self.dates, target_date)
        in_lookback = col("date").between(dates[0], dates[-1]) if dates else lit(False)
        return History(self.days.filter(in_lookback), dates)

    def extended(self, new_date: date, slots_df: DataFrame) -> "History":
        """Return a new history with the slot rows of one later date appended."""
        return History(
            self.days.unionByName(to_days(slots_df)), [*self.dates, new_date]
        )

    def calendar_until(self, end_date: date) -> DataFrame:
        """Return day rows for every date through ``end_date``, as the history windows require."""
        return fill_calendar(self.days, (min(self.dates, default=end_date), end_date))


def build_day_template(history: History, target_date: date) -> DataFrame:
    """Copy the slots and waits of the most recent earlier day to ``target_date``."""
    source_date = lit(
        max(get_lookback_dates(history.dates, target_date), default=None)
    ).cast("date")
    template_df = history.days.filter(col("date") == source_date).withColumns(
        {"source_date": source_date, "date": lit(target_date)}
    )
    return explode_slots(template_df).select(
        "ride",
        "ts",
        "source_date",
        "wait",
        is_weekday(col("date")).alias("is_weekday"),
        is_closed(col("wait")).alias("is_closed"),
    )


def _build_inputs(days_df: DataFrame, outlook: DataFrame | TargetDay) -> DataFrame:
    if isinstance(outlook, TargetDay):
        temperatures = {
            name: lit(float(getattr(outlook, name))) for name in TEMPERATURE_COLUMNS
        }
        days_df = days_df.withColumns(temperatures)
    else:
        days_df = join_daily(
            days_df, outlook.select("date", *TEMPERATURE_COLUMNS), "left"
        )
    return features.build_model_inputs(
        days_df, "last_seen", digits=FORECAST_DIGITS
    ).select(
        "ride", "ts", "date", "minute_of_day", *FEATURES, col("wait").alias("actual")
    )


def build_day_inputs(
    history: History,
    target_date: date,
    outlook: DataFrame | TargetDay,
    observed_until: date | None = None,
) -> DataFrame:
    """Build features per ride and slot of ``target_date`` from earlier waits; ``actual`` is null.

    ``outlook`` supplies the temperatures, directly or as a table keyed by date. Closure status is
    carried forward from the latest day of the history, capped at ``observed_until`` if given.
    """
    is_target = col("date") == target_date
    calendar_df = history.before(target_date).calendar_until(target_date)
    last_seen_df = calendar_df.withColumn(
        "last_seen", previous_day_vector(until=observed_until)
    )
    days_df = features.with_history(last_seen_df, present=is_target).filter(is_target)
    return _build_inputs(days_df, outlook)


def build_backtest_inputs(history: History, outlook_df: DataFrame) -> DataFrame:
    """Build inputs for every history date except the first, in a single pass.

    The features match ``build_day_inputs``, but ``actual`` is populated.
    """
    calendar_df = history.calendar_until(max(history.dates, default=WARM_UP_UNTIL))
    days_df = features.with_history(
        calendar_df.withColumn("last_seen", previous_day_vector())
    )
    return _build_inputs(
        features.drop_missing_days(days_df).filter(col("last_seen").isNotNull()),
        outlook_df,
    )
