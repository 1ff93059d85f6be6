"""Test that single-day jobs shuffle only waits in the lookback window yet match the full panel."""

from datetime import date, datetime, time

import pytest
from pyspark.sql.functions import col

from slotcast.operators import panel
from slotcast.operators.features import (
    feature_days,
    build_feature_rows,
    build_latest_feature_rows,
)
from slotcast.operators.target_day import History, build_day_inputs
from slotcast.settings import TargetDay
from tests.awkward_park import days
from tests.comparing import assert_rows_equal

FIRST, LAST = date(2024, 1, 1), date(2024, 9, 30)
WEATHER_CALENDARS = {
    "a little ahead": days(FIRST, date(2024, 10, 3)),
    "far ahead": days(FIRST, date(2025, 6, 1)),
    "after a long gap": days(FIRST, date(2024, 3, 1))
    + days(date(2024, 9, 25), date(2024, 9, 28)),
}


@pytest.fixture(scope="module")
def readings(spark):
    rows = [("Running", day, float(day.toordinal() % 50)) for day in days(FIRST, LAST)]
    rows.append(("Retired", FIRST, 5.0))
    timestamped_rows = [
        (ride, datetime.combine(day, time(12)), wait) for ride, day, wait in rows
    ]
    return spark.createDataFrame(
        timestamped_rows, "ride string, read_at timestamp_ntz, wait double"
    )


def create_weather_df(spark, dates: list[date]):
    rows = [(day, 50.0, 40.0) for day in dates]
    return spark.createDataFrame(rows, "date date, max_temp double, avg_temp double")


@pytest.mark.parametrize("calendar", WEATHER_CALENDARS)
def test_recent_history_features_match_full_history(spark, readings, calendar):
    weather_df = create_weather_df(spark, WEATHER_CALENDARS[calendar])
    full_panel_df = panel.resample(readings)
    full_history = History.of_panel(full_panel_df, weather_df)
    recent_history = History.recent(readings, weather_df)
    day = full_history.next_day()
    assert recent_history.next_day() == day
    expected = build_day_inputs(full_history, day, TargetDay(day)).toArrow()
    assert len(expected) == 2 * 143
    assert_rows_equal(build_day_inputs(recent_history, day, TargetDay(day)), expected)

    latest_df = build_feature_rows(feature_days(full_panel_df, weather_df)).filter(
        col("date") == full_history.dates[-1]
    )
    assert_rows_equal(
        build_latest_feature_rows(readings, weather_df), latest_df.toArrow()
    )


def test_waits_before_lookback_window_are_not_shuffled(spark, readings, monkeypatch):
    captured_dfs = []
    original_materialize = panel.materialize
    monkeypatch.setattr(
        panel,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    History.recent(
        readings, create_weather_df(spark, WEATHER_CALENDARS["a little ahead"])
    )
    [blocks_df] = captured_dfs
    old_blocks = blocks_df.filter(col("seen_from") < date(2024, 8, 15)).collect()
    assert sorted((row.ride, set(row.wait)) for row in old_blocks) == [
        ("Retired", {None}),
        ("Running", {None}),
    ]
