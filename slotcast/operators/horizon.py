"""Forecast horizon timestamps and the seasonal naive baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    date_add,
    explode,
    lit,
    max_by,
    sequence,
    zip_with,
)

from slotcast.functions import times, vectors
from slotcast.operators.history import with_lags
from slotcast.settings import FORECAST_STEPS, PARK_GRID, SlotGrid


def with_step_times(df: DataFrame, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """Add two timestamps for each forecast ``step`` after the last slot of ``last_date``.

    ``ts`` advances continuously, including overnight, while ``open_ts`` counts only the grid's slots.
    """
    last_date = col("last_date")
    step = col("step")
    open_date = date_add(last_date, ((step - 1) / grid.slots).cast("int") + 1)
    open_minute = vectors.slot_minute((step - 1) % grid.slots, grid)
    return df.withColumns(
        {
            "ts": times.at_minute(last_date, grid.last_minute + step * grid.step),
            "open_ts": times.at_minute(open_date, open_minute),
        }
    )


def seasonal_naive(
    panel: DataFrame, steps: int = FORECAST_STEPS, grid: SlotGrid = PARK_GRID
) -> DataFrame:
    """Forecast by repeating each entity's last day, and report this baseline's historical MAE."""
    abs_errors = zip_with(
        grid.value, "lag_1d", lambda actual, predicted: F.abs(actual - predicted)
    )
    daily_mae = (
        aggregate(abs_errors, lit(0.0), lambda acc, error: acc + error) / grid.slots
    )
    series = (
        with_lags(panel, 1, grid=grid)
        .groupBy(grid.entity)
        .agg(
            F.max("date").alias("last_date"),
            max_by(grid.value, "date").alias("last_day"),
            avg(daily_mae).alias("history_mae"),
        )
        .withColumn("step", explode(sequence(lit(1), lit(steps))))
    )
    forecast = col("last_day")[(col("step") - 1) % grid.slots]
    return with_step_times(series, grid).select(
        grid.entity,
        "step",
        col("open_ts").alias("ts"),
        forecast.alias("forecast"),
        "history_mae",
    )
