"""Test resampling, history features and ordering on data small enough to verify by hand."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from slotcast.operators import ordering, splits
from slotcast.operators.features import drop_missing_days
from slotcast.operators.history import TrailingMeans, slope, with_lags
from slotcast.operators.panel import fill_calendar, resample, to_days, explode_slots
from slotcast.settings import SlotGrid
from tests.comparing import assert_rows_equal

ONE_SLOT_GRID = SlotGrid(first_minute=600, last_minute=600)
PANEL_SCHEMA = "ride string, date date, wait array<double>"


def test_resample_keeps_max_reading_and_is_idempotent(spark):
    rows = [
        ("A", datetime(2024, 1, 1, 9, 1), 10.0),
        ("A", datetime(2024, 1, 1, 9, 2), 25.0),
        ("A", datetime(2024, 1, 1, 7, 0), 99.0),
        ("B", datetime(2024, 1, 2, 19, 55), -9.0),
        ("B", datetime(2024, 1, 2, 11, 0), None),
        ("B", datetime(2024, 1, 2, 11, 1), -9.0),
    ]
    daily_df = resample(
        spark.createDataFrame(rows, "ride string, read_at timestamp_ntz, wait double")
    )
    slots_df = explode_slots(daily_df).select("ride", "ts", "wait")
    assert slots_df.count() == 2 * 2 * 143
    assert sorted(slots_df.filter("wait != 0").collect()) == [
        ("A", datetime(2024, 1, 1, 9, 0), 25.0),
        ("B", datetime(2024, 1, 2, 19, 55), -9.0),
    ]
    assert_rows_equal(resample(slots_df, time="ts"), daily_df.toArrow())
    assert_rows_equal(to_days(explode_slots(daily_df)), daily_df.toArrow())


def test_lags_and_trailing_means_across_date_gap(spark):
    waits = {1: 10.0, 2: 20.0, 3: 30.0, 12: 40.0, 13: 50.0}
    observed_df = spark.createDataFrame(
        [("A", date(2024, 1, day), [waits[day]]) for day in waits], PANEL_SCHEMA
    )
    daily_df = fill_calendar(observed_df, (date(2024, 1, 1), date(2024, 1, 13)))
    non_strict = TrailingMeans(grid=ONE_SLOT_GRID)
    strict = TrailingMeans(strict=True, grid=ONE_SLOT_GRID)
    strict_2d = TrailingMeans(spans=(2,), strict=True, grid=ONE_SLOT_GRID)
    slots_df = explode_slots(
        drop_missing_days(
            strict_2d.attach(strict.attach(non_strict.attach(with_lags(daily_df, 1))))
        ),
        ONE_SLOT_GRID,
        bridged=non_strict.mean(7),
        strict=strict.mean(7),
        two_days=strict_2d.mean(2),
    )
    actual = slots_df.orderBy("ts").toArrow().to_pydict()
    assert actual["lag_1d"] == [None, 10, 20, None, 40]
    assert actual["bridged"] == [None, 10, 15, 30, 35]
    assert actual["strict"] == [None, 10, 15, None, 40]
    assert actual["two_days"] == [None, 10, 15, None, 40]


def test_slopes_are_zero_until_intraday_window_is_full(spark):
    daily_df = spark.createDataFrame(
        [("A", date(2024, 1, 1), [5.0 + 2 * i for i in range(143)])], PANEL_SCHEMA
    )
    actual = (
        explode_slots(daily_df, hour=slope(60), three=slope(180))
        .orderBy("ts")
        .toArrow()
        .to_pydict()
    )
    assert actual["hour"] == [0] * 12 + [0.4] * 131
    assert actual["three"] == [0] * 36 + [0.4] * 107


def create_dense_slots_df(spark, num_rides: int, num_days: int, grid: SlotGrid):
    rows = [
        (str(ride), date(2024, 1, 1) + timedelta(days=2 * day), [0.0] * grid.slots)
        for ride in range(num_rides)
        for day in range(num_days)
    ]
    return explode_slots(spark.createDataFrame(rows, PANEL_SCHEMA), grid)


@pytest.mark.parametrize(
    ("days", "share", "trained"), [(13, 0.8, 10), (1, 0.8, 0), (5, 1.0, 5)]
)
def test_chronological_split_rounds_train_size_down(spark, days, share, trained):
    slots_df = create_dense_slots_df(spark, 1, days, ONE_SLOT_GRID)
    split_df = splits.split_by_fraction(
        slots_df, splits.Extent.of(slots_df, ONE_SLOT_GRID), share
    )
    train_flags = [row.trains for row in split_df.orderBy("ts").collect()]
    assert train_flags == [True] * trained + [False] * (days - trained)


def test_pooled_split_boundary_can_fall_between_rides_in_same_slot(spark):
    grid = SlotGrid(first_minute=600, last_minute=605)
    slots_df = create_dense_slots_df(spark, 3, 3, grid).withColumn(
        "ride_index", col("ride").cast("long")
    )
    split_df = splits.split_pooled_fraction(slots_df, splits.Extent.of(slots_df, grid))
    train_flags = [row.trains for row in split_df.orderBy("ts", "ride").collect()]
    assert train_flags == [True] * 14 + [False] * 4


def test_split_extent_rejects_sparse_table(spark):
    sparse_df = create_dense_slots_df(spark, 2, 2, ONE_SLOT_GRID).filter(
        "ride = '0' OR date = '2024-01-01'"
    )
    with pytest.raises(ValueError, match="not dense"):
        splits.Extent.of(sparse_df, ONE_SLOT_GRID)


@pytest.fixture
def many_partitions(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def test_row_indexing_and_label_fill_span_hot_key_partitions(spark, many_partitions):
    labels = {
        ("hot", 700): "first",
        ("hot", 701): "",
        ("hot", 2500): "last",
        ("z", 3): "own",
    }
    group_sizes = {"a": 10, "hot": 3000, "z": 10}
    rows = [
        (key, offset, labels.get((key, offset)))
        for key, size in group_sizes.items()
        for offset in range(size)
    ]
    shuffled_rows = random.Random(1).sample(rows, len(rows))
    shuffled_df = spark.createDataFrame(
        shuffled_rows, "key string, at int, label string"
    )

    indexed_df = ordering.with_row_index(shuffled_df, ["key", "at"], "overall")
    group_indexed_df = ordering.with_group_index(indexed_df, "key", "overall", "within")
    actual = sorted(group_indexed_df.select("overall", "key", "within").collect())
    assert actual == [
        (row_index, key, offset) for row_index, (key, offset, _) in enumerate(rows)
    ]

    filled_df = ordering.fill_labels(
        shuffled_df, "key", ["at"], "label", "filled"
    ).orderBy("key", "at")
    expected = (
        [None] * 10 + ["first"] * 701 + [""] * 1799 + ["last"] * 500 + ["own"] * 10
    )
    assert [row.filled for row in filled_df.collect()] == expected
