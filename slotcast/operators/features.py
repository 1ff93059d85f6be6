"""The feature table: the wait of every ride and slot, with the 14 model inputs beside it."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, when

from slotcast.functions.times import encode_time_of_day, is_weekday, encode_day_of_week
from slotcast.functions.waits import is_closed
from slotcast.operators.history import TrailingMeans, build_recent_panel, with_lags
from slotcast.operators.panel import get_distinct_dates, explode_slots
from slotcast.operators.weather import TEMPERATURE_COLUMNS, join_daily
from slotcast.settings import FEATURES, HISTORY_DAYS, PARK_GRID, WARM_UP_UNTIL, SlotGrid

LAG_FEATURES = ("lag_1d", "lag_7d", "lag_28d")
ROLLING_FEATURES = ("avg_7d", "trend_1h_28d", "trend_3h_28d")


def with_weather(
    panel: DataFrame, weather: DataFrame, grid: SlotGrid = PARK_GRID
) -> DataFrame:
    """Add the temperatures to the panel's days. A date without weather becomes a missing day."""
    joined = join_daily(panel, weather.withColumn("has_weather", lit(True)), "left")
    kept = when(col("has_weather"), col(grid.value))
    return joined.withColumn(grid.value, kept).drop("has_weather")


def drop_missing_days(days: DataFrame, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """Keep the days that have a vector. Take any history first: it needs the whole calendar."""
    return days.filter(col(grid.value).isNotNull())


def drop_warm_up(rows: DataFrame, warm_up_until: date = WARM_UP_UNTIL) -> DataFrame:
    """Drop the first dates, whose history is too short to learn from."""
    return rows.filter(col("date") > warm_up_until)


def with_history(
    days: DataFrame, grid: SlotGrid = PARK_GRID, present: Column | None = None
) -> DataFrame:
    """Add the vectors from which ``model_inputs`` takes the lags, the mean and the trends.

    The lags come last, since each window copies every vector that a day has by then.
    """
    return with_lags(
        TrailingMeans(grid=grid).attach(days, present), 1, 7, HISTORY_DAYS, grid=grid
    )


def build_model_inputs(
    days: DataFrame,
    closed_from: str,
    grid: SlotGrid = PARK_GRID,
    digits: int | None = None,
) -> DataFrame:
    """Unfold days that have temperatures and history into slots with all 14 features.

    Training and forecasting share this step. They differ in the vector that tells whether the
    ride is closed, and in the ``digits`` to which sines and cosines are rounded.
    """
    day = col("date")
    past = TrailingMeans(grid=grid)
    slots = explode_slots(
        days.withColumns(
            {"is_weekday": is_weekday(day), **encode_day_of_week(day, digits)}
        ),
        grid,
        avg_7d=past.mean(7),
        trend_1h_28d=past.trend(60, HISTORY_DAYS),
        trend_3h_28d=past.trend(180, HISTORY_DAYS),
    )
    return slots.withColumns(
        {
            "is_closed": is_closed(col(closed_from)),
            **encode_time_of_day(col("minute_of_day"), digits),
        }
    )


def feature_days(
    panel: DataFrame,
    weather: DataFrame,
    warm_up_until: date = WARM_UP_UNTIL,
    grid: SlotGrid = PARK_GRID,
) -> DataFrame:
    """The days of the feature table. Warm-up days feed the history before they are dropped."""
    days = with_history(with_weather(panel, weather, grid), grid)
    return drop_warm_up(drop_missing_days(days, grid), warm_up_until)


def build_feature_rows(days: DataFrame, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """The rows of the feature table, from ``feature_days``.

    ``is_closed`` is derived from the wait itself here, so errors measured on these rows are
    lower than those of a real forecast, which has to carry the flag over from the day before.
    """
    slots = build_model_inputs(days, grid.value, grid)
    return slots.select(grid.entity, "ts", "date", grid.value, *FEATURES)


def build_latest_feature_rows(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """The feature rows of the latest date, computed from just the days that they draw on."""
    recent, dates = build_recent_panel(readings, get_distinct_dates(weather))
    latest = max(dates, default=WARM_UP_UNTIL)
    return build_feature_rows(
        feature_days(recent, weather).filter(col("date") == latest)
    )


def validate_feature_names(names: Sequence[str]) -> tuple[str, ...]:
    """Refuse a choice of features that is empty, repeats one, or names any other column."""
    if unknown := [name for name in names if name not in FEATURES]:
        raise ValueError(
            f"not features: {', '.join(unknown)}; choose from {', '.join(FEATURES)}"
        )
    if not names or len(set(names)) < len(names):
        raise ValueError("name at least one feature, and each only once")
    return tuple(names)


def get_saved_feature_names(models: DataFrame) -> tuple[str, ...]:
    """The inputs that saved models take, in order. Models saved without a list take all."""
    if "feature_names" not in models.columns:
        return FEATURES
    lists = models.select("feature_names").dropna().distinct().limit(2).collect()
    if len(lists) > 1:
        raise ValueError("the models were trained on different features")
    return validate_feature_names(lists[0].feature_names) if lists else FEATURES


def is_complete(names: Sequence[str] = FEATURES) -> Column:
    """Whether a row has all the named features.

    The mean and the trends exist wherever yesterday does. They are tested only if yesterday is not,
    because testing them has a filter compute them a second time.
    """
    nullable = (
        *TEMPERATURE_COLUMNS,
        *LAG_FEATURES,
        *(() if "lag_1d" in names else ROLLING_FEATURES),
    )
    tests = [col(name).isNotNull() for name in nullable if name in names]
    return reduce(and_, tests) if tests else lit(True)


def with_feature_vector(rows: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """Add ``features``: the named features as one array in that order, empty if any is null."""
    vector = when(is_complete(names), _feature_array(names)).otherwise(array())
    return rows.withColumn("features", vector)


def build_design_matrix(rows: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """The complete rows, with the array ``features`` of those named in place of all features."""
    return (
        rows.filter(is_complete(names))
        .withColumn("features", _feature_array(names))
        .drop(*FEATURES)
    )


def _feature_array(names: Sequence[str]) -> Column:
    return expr(f"array({', '.join(f'double({name})' for name in names)})")
