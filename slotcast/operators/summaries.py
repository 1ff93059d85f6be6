"""Wait time summaries: closures, daily statistics, days without weather and quantiles."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    col,
    count,
    count_if,
    get,
    hour,
    inline,
    lit,
    percentile_approx,
    size,
    try_divide,
    when,
)

from slotcast.functions import times, vectors
from slotcast.operators.panel import build_calendar_days, fill_missing_slots, to_blocks
from slotcast.operators.weather import join_daily
from slotcast.runtime import materialize
from slotcast.settings import PARK_GRID, SlotGrid

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _count_where(vector: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(vector, predicate)).cast("long")


def _slot_time(index: Column, grid: SlotGrid) -> Column:
    return times.at_minute(col("date"), vectors.slot_minute(index, grid))


def find_closure_periods(
    readings_df: DataFrame, grid: SlotGrid = PARK_GRID
) -> DataFrame:
    """Find runs of consecutive closed slots within each day vector.

    ``n_reported`` counts slots explicitly reported closed; the rest had no reading or a null wait.
    """
    flagged_df = readings_df.withColumn(
        "reported", (col(grid.value) == 0).cast("double")
    )
    blocks_df = materialize(to_blocks(flagged_df, grid, also=["reported"]))
    days_df = fill_missing_slots(build_calendar_days(blocks_df, grid), grid)
    days_df = days_df.withColumn(
        "reported", vectors.fill_missing(col("reported"), grid)
    )

    def is_closed_at(index: Column) -> Column:
        return get(grid.value, index).eqNullSafe(0.0)

    def find_boundaries(direction: int) -> Column:
        return F.filter(
            vectors.all_slot_indices(grid),
            lambda i: is_closed_at(i) & ~is_closed_at(i + direction),
        )

    runs = arrays_zip(
        find_boundaries(-1).alias("first"), find_boundaries(1).alias("last")
    )
    first_slot = col("first")
    last_slot = col("last")
    run_length = last_slot - first_slot + 1
    return days_df.select(grid.entity, "date", "reported", inline(runs)).select(
        grid.entity,
        _slot_time(first_slot, grid).alias("start_ts"),
        _slot_time(last_slot, grid).alias("end_ts"),
        "date",
        run_length.cast("long").alias("n_slots"),
        _count_where(
            F.slice("reported", first_slot + 1, run_length), lambda flag: flag > 0
        ).alias("n_reported"),
        ((first_slot > 0) & (last_slot < grid.slots - 1)).alias("interrupts_day"),
    )


def summarize_daily_waits(panel_df: DataFrame, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """Compute daily open and closed slot counts, and the mean, max and min wait while open."""
    waits = col(grid.value)
    open_waits = col("open_waits")

    def build_wait_and_ts_cols(prefix: str, wait: Column) -> list[Column]:
        earliest_ts = _slot_time(array_position(waits, wait) - 1, grid)
        return [wait.alias(f"{prefix}_wait"), earliest_ts.alias(f"{prefix}_ts")]

    total_wait = aggregate(open_waits, lit(0.0), lambda acc, wait: acc + wait)
    return panel_df.withColumn(
        "open_waits", F.filter(waits, lambda wait: wait > 0)
    ).select(
        grid.entity,
        "date",
        size(open_waits).cast("long").alias("n_open"),
        _count_where(waits, lambda wait: wait == 0).alias("n_closed"),
        try_divide(total_wait, size(open_waits)).alias("mean_wait"),
        *build_wait_and_ts_cols("peak", array_max(open_waits)),
        *build_wait_and_ts_cols("shortest", array_min(open_waits)),
    )


def find_days_without_weather(
    panel_df: DataFrame, weather_status_df: DataFrame, grid: SlotGrid = PARK_GRID
) -> DataFrame:
    """Report panel dates with missing or conflicting weather, with affected row and ride counts."""
    reason = when(col("conflict").isNull(), "missing").when(col("conflict"), "conflict")
    nonzero_count = _count_where(col(grid.value), lambda wait: wait != 0)
    return (
        join_daily(panel_df, weather_status_df, "left")
        .select("date", reason.alias("reason"), nonzero_count.alias("n_nonzero"))
        .filter(col("reason").isNotNull())
        .groupBy("date", "reason")
        .agg(
            (count("*") * grid.slots).alias("n_rows"),
            F.sum("n_nonzero").alias("n_nonzero"),
            count_if(col("n_nonzero") > 0).alias("n_rides"),
        )
    )


def compute_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact ``n`` and ``largest``, plus approximate ``p<percentile>`` columns, per group."""
    probabilities = [percentile / 100 for percentile in percentiles]
    stats_df = df.groupBy(*group_cols).agg(
        count(value_col).alias("n"),
        F.max(value_col).alias("largest"),
        percentile_approx(value_col, probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    percentile_cols = {
        f"p{percentile}": col("estimates")[i]
        for i, percentile in enumerate(percentiles)
    }
    return stats_df.withColumns(percentile_cols).drop("estimates")


def wait_quantiles(readings_df: DataFrame) -> DataFrame:
    """Compute the p10, p50 and p90 wait while open, per ride, weekday flag and hour."""
    open_df = readings_df.filter(col("wait") > 0).withColumns(
        {"is_weekday": times.is_weekday(col("ts")), "hour": hour("ts")}
    )
    return compute_quantiles(
        open_df, ["ride", "is_weekday", "hour"], "wait", [10, 50, 90]
    ).drop("largest")
