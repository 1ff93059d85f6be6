"""Test column expressions on edge cases."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from slotcast.functions import names, numbers, times
from slotcast.functions.metrics import SCORECARD_METRICS, error_metrics
from slotcast.settings import SearchBudget, SlotGrid


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, input_type: str, cases: dict) -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"given {input_type}")
        assert dict(df.select("given", expression(col("given"))).collect()) == cases

    return assert_cases


def wrap_with_ntz_casts(function):
    return lambda column: function(column.cast("timestamp_ntz")).cast("string")


def test_parse_timestamp_accepts_only_supported_formats(check):
    cases = {
        "2024-03-05 09:02:31": datetime(2024, 3, 5, 9, 2, 31),
        "2024-03-05T09:02:30.999999999": datetime(2024, 3, 5, 9, 2, 30),
        " 2024-03-10 02:30 ": datetime(2024, 3, 10, 2, 30),
        "3/5/2024 9:02": datetime(2024, 3, 5, 9, 2),
        "13/05/2024 09:02:31": datetime(2024, 5, 13, 9, 2, 31),
        "2/29/2024 0:00": datetime(2024, 2, 29),
    }
    invalid = [
        *(
            "2/29/2023 0:00",
            "2024-03-05",
            "2024-3-5 09:02",
            "2024-03-05 9:02",
            "2024-03-05 24:00",
        ),
        *("2024-03-05 09:02:60", "2024-03-05 09:02Z", "\t2024-03-05 09:02"),
        *("3/5/24 9:02", "", None),
    ]
    check(times.parse_timestamp, "string", cases | dict.fromkeys(invalid))


def test_parse_date_uses_day_first_format(check):
    cases = {"1/2/2024": date(2024, 2, 1), " 01/02/2024 ": date(2024, 2, 1)}
    check(
        times.parse_date,
        "string",
        cases | dict.fromkeys(["2/13/2024", "1/2/24", "Date"]),
    )


def test_round_to_slot_truncates_fractional_seconds_then_rounds_half_to_even(check):
    cases = {
        "2024-03-10 09:02:30": "2024-03-10 09:00:00",
        "2024-03-10 09:02:30.9": "2024-03-10 09:00:00",
        "2024-03-10 09:02:31": "2024-03-10 09:05:00",
        "2024-03-10 09:07:30": "2024-03-10 09:10:00",
        "2024-03-10 02:31:00": "2024-03-10 02:30:00",
        "2024-12-31 23:58:00": "2025-01-01 00:00:00",
        "1960-01-01 09:02:30.5": "1960-01-01 09:00:00",
    }
    check(wrap_with_ntz_casts(lambda ts: times.round_to_slot(ts, 5)), "string", cases)


def test_epoch_values_do_not_overflow_after_2038(check):
    round_trip = wrap_with_ntz_casts(
        lambda ts: times.from_epoch(times.midnight_epoch(ts))
    )
    check(round_trip, "string", {"2040-06-01 13:14:15": "2040-06-01 00:00:00"})


def test_to_local_time_handles_dst_transition(check):
    cases = {
        "2025-03-30 00:59:59.5Z": "2025-03-30 01:59:59.5",
        "2025-03-30 01:00:00Z": "2025-03-30 03:00:00",
        "2024-11-03 06:30:00Z": "2024-11-03 07:30:00",
    }

    def to_paris_time(column):
        return times.to_local_time(column.cast("timestamp"), "Europe/Paris").cast(
            "string"
        )

    check(to_paris_time, "string", cases)


def test_parse_number_accepts_only_ascii_decimals(check):
    cases = {"15": 15.0, "-2.5": -2.5, "+.5": 0.5, "5.": 5.0, "1E2": 100.0}
    invalid = [
        "5d",
        "12,5",
        "NaN",
        "Infinity",
        "1e999",
        " 5",
        "5\n",
        "٥",
        "0x10",
        "",
        None,
    ]
    check(numbers.parse_number, "string", cases | dict.fromkeys(invalid))


def test_plain_decimal_avoids_scientific_notation(check):
    texts = [
        "15.0",
        "29.9",
        "0.0005",
        "0.000125",
        "10000000.0",
        "12345678.5",
        "1200000000000.0",
    ]
    check(numbers.plain_decimal, "double", {float(text): text for text in texts})


def test_ride_name_normalization_and_extraction(check):
    check(names.ride_label, "string", {"A: b c ": "A_b c_"})
    check(names.ride_slug, "string", {"Manège No. 5 K": "mangeno5"})
    check(
        names.url_ride,
        "string",
        {"x/park/ride/": "ride", "x/park/ride": "park", "x": None},
    )


def test_scorecard_metrics(spark):
    rows = [
        (0.0, 5.0),
        (10.0, 16.0),
        (20.0, 9.0),
        (40.0, 61.0),
        (1.0, None),
        (None, 1.0),
    ]
    predictions_df = spark.createDataFrame(rows, "actual double, prediction double")
    scores = predictions_df.agg(
        *error_metrics("n", *SCORECARD_METRICS, "mape_standard")
    ).first()
    expected = [
        4,
        10.75,
        155.75,
        12.479984,
        47.03125,
        52.96875,
        0.25,
        0.5,
        0.75,
        0.75,
        55.833333,
    ]
    assert list(scores) == pytest.approx(expected)


@pytest.mark.parametrize(
    "build",
    [
        lambda: SlotGrid(step=7),
        lambda: SlotGrid(first_minute=487),
        lambda: SearchBudget(trials=1),
    ],
)
def test_invalid_settings_raise_value_error(build):
    with pytest.raises(ValueError):
        build()
