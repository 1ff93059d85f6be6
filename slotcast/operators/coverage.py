"""Data quality and coverage reports for the readings and their source files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    weekday,
    when,
    xxhash64,
)

from slotcast.functions import times
from slotcast.functions.vectors import slot_index
from slotcast.operators.readings import (
    IDENTITY,
    validate_lines,
    repartition_by_ride_date,
)
from slotcast.runtime import materialize
from slotcast.settings import MINUTES_PER_DAY, PARK_GRID, SlotGrid

# HyperLogLog sketches with 2 ** 14 registers estimate distinct counts with a 0.8% standard error.
SKETCH_BITS = 14


def audit_sources(lines: DataFrame, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """Count each source file's invalid, duplicate, shared and out-of-hours lines.

    A reading counts as shared unless it is exclusive to one named file. This needs only one
    shuffle, whereas a self-join on the reading would grow quadratically with file overlap.
    """
    is_valid = col("reason").isNull()
    validated = validate_lines(lines).select("source_file", "reason", *IDENTITY)
    repartitioned = repartition_by_ride_date(validated, lines.count())
    reading_window = Window.partitionBy(
        "read_at", "date", "ride", "park", "wait", "reason"
    )
    is_exclusive = (count("*").over(reading_window) == 1) & col(
        "source_file"
    ).isNotNull()
    line_counts = (
        repartitioned.groupBy(*repartitioned.columns)
        .count()
        .withColumn("exclusive", is_exclusive)
    )

    def count_rejected_lines(reason: str) -> Column:
        return F.sum(when(col("reason") == reason, col("count")).otherwise(0))

    is_outside_hours = slot_index(times.minute_of_day(col("ts")), grid).isNull()
    return (
        line_counts.withColumn(
            "ts", when(is_valid, times.round_to_slot(col("read_at"), grid.step))
        )
        .groupBy("source_file")
        .agg(
            F.sum("count").alias("n_lines"),
            count_rejected_lines("bad_ride").alias("n_bad_ride"),
            count_rejected_lines("bad_time").alias("n_bad_time"),
            count_if(is_valid).alias("n_readings"),
            F.sum(when(is_valid, col("count") - 1).otherwise(0)).alias("n_repeats"),
            count_if(is_valid & ~col("exclusive")).alias("n_shared"),
            count_if(is_valid & col("wait").isNull()).alias("n_null_wait"),
            count_if(is_valid & is_outside_hours).alias("n_outside_hours"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def ride_coverage(readings: DataFrame, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """Return each ride's date range and the fraction of its panel slots that have a reading."""
    ts = col("ts")
    slot_counts = (
        readings.groupBy("ride", "ts")
        .count()
        .withColumns(
            {
                "date": times.to_calendar_date(ts),
                "slot": slot_index(times.minute_of_day(ts), grid),
            }
        )
    )
    ride_stats = materialize(
        slot_counts.groupBy("ride").agg(
            F.sum("count").alias("n_readings"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            datediff(F.max("date"), F.min("date")).alias("span_days"),
            count_distinct("date").alias("n_dates"),
            count("slot").alias("n_slots"),
            count_distinct("slot").alias("n_times_of_day"),
        )
    )
    n_panel_days = ride_stats.select(
        datediff(F.max("last_date"), F.min("first_date")) + 1.0
    ).scalar()
    return ride_stats.withColumn(
        "observed_share", col("n_slots") / (n_panel_days * grid.slots)
    )


def monthly_coverage(readings: DataFrame) -> DataFrame:
    """Estimate each month's distinct rides, ride-days and ride-slots in one pass.

    Only fixed-size HyperLogLog sketches are shuffled. Unioning a sketch with itself replaces its
    running estimate, which depends on row order, with an order-independent one.
    """

    def estimate_distinct(*key_cols: Column) -> Column:
        sketch = hll_sketch_agg(xxhash64("ride", *key_cols), SKETCH_BITS)
        return hll_sketch_estimate(hll_union(sketch, sketch))

    ts = col("ts")
    return readings.groupBy(times.truncate_to_month(ts).alias("month")).agg(
        count("*").alias("n_lines"),
        estimate_distinct().alias("approx_rides"),
        estimate_distinct(times.to_calendar_date(ts)).alias("approx_ride_days"),
        estimate_distinct(ts).alias("approx_ride_slots"),
    )


def time_parts(readings: DataFrame, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """Return calendar fields, epoch values and slot bounds for each distinct reading timestamp."""
    read_at = col("read_at")
    return (
        readings.groupBy("read_at")
        .agg(count("*").alias("n_readings"))
        .withColumns(
            {
                "date": times.to_calendar_date(read_at),
                "time_text": times.format_time_of_day(read_at),
                "minute_of_day": times.minute_of_day(read_at),
                "second_of_day": times.second_of_day(read_at),
                "weekday": weekday(read_at),
                "is_weekday": times.is_weekday(read_at),
                "midnight_epoch": times.midnight_epoch(read_at),
                "midnight": times.from_epoch(times.midnight_epoch(read_at)),
                "slot_floor": times.floor_to_slot(read_at, grid.step),
                "slot_ceil": times.ceil_to_slot(read_at, grid.step),
            }
        )
    )


def slot_encodings(readings: DataFrame, digits: int) -> DataFrame:
    """Return the rounded sine/cosine encodings and the decoded minute for each observed slot."""
    minute = times.minute_of_day(col("ts"))
    encoded = {
        **times.encode_day_of_week(col("ts"), digits),
        **times.encode_time_of_day(minute, digits),
    }
    decoded = times.cyclic_decode(col("time_sin"), col("time_cos"), MINUTES_PER_DAY)
    slots = readings.select("ts").distinct()
    return slots.withColumns({"minute_of_day": minute, **encoded}).withColumn(
        "decoded_minute", decoded
    )
