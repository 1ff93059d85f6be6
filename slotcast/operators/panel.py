"""Build the panel, which has one value per entity, date and slot.

The intermediate format is *day rows*: one row per entity and date, with array columns (day vectors)
indexed by slot. This shuffles a ride name once per day rather than once per slot, turns intraday
operations into array indexing, and removes skew: a ride has at most 366 rows a year regardless of
its reading count. ``explode_slots`` converts day rows to one row per slot without a shuffle.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_sub,
    explode,
    expr,
    get,
    lead,
    lit,
    posexplode,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from slotcast.functions import times, vectors
from slotcast.runtime import materialize, repartition_for_compute
from slotcast.settings import PARK_GRID, SlotGrid

DateRange = tuple[date | None, date | None]

# Readings are pre-aggregated into blocks of this many slots, one aggregate per slot. A full day
# is too wide for whole-stage codegen; single slots gain little from partial aggregation.
BLOCK_SLOTS = 24
# Sentinel block IDs for readings outside the grid's hours or the requested date range.
_OUT_OF_HOURS, _OUT_OF_SPAN = -1, -2


def to_blocks(
    readings: DataFrame,
    grid: SlotGrid = PARK_GRID,
    time: str = "read_at",
    also: Sequence[str] = (),
    apart_by: Sequence[str] = (),
    within: DateRange | None = None,
) -> DataFrame:
    """Round readings to slots and take each slot's maximum, one row per entity, date and block.

    Null readings count as 0. ``also`` lists extra columns to aggregate like the grid's value.
    ``apart_by`` adds grouping keys and an ``n_lines`` row count. Readings outside the grid's hours
    populate no slot; they only record that the entity was present on that date.

    If ``within`` is set, each entity's out-of-range dates collapse into one row with a null date,
    and every row reports the date range it covers as ``seen_from`` and ``seen_until``.
    """
    slot_number = col("number")
    value_cols = [grid.value, *also]
    slotted_df = readings.select(
        grid.entity,
        *apart_by,
        times.nearest_slot_number(col(time), grid.step).alias("number"),
        *[coalesce(column, lit(0.0)).alias(column) for column in value_cols],
    )
    slot_date = times.slot_number_date(slot_number, grid.step)
    slot = vectors.slot_index(times.slot_number_minute(slot_number, grid.step), grid)
    block = coalesce((slot / BLOCK_SLOTS).cast("int"), lit(_OUT_OF_HOURS))
    extra_aggs = []
    if apart_by:
        extra_aggs.append(count("*").alias("n_lines"))
    if within:
        extra_aggs += [
            F.min(slot_date).alias("seen_from"),
            F.max(slot_date).alias("seen_until"),
        ]
        in_range = slot_date.between(*within)
        slot_date = when(in_range, slot_date)
        slot = when(in_range, slot)
        block = when(in_range, block).otherwise(_OUT_OF_SPAN)
    keyed_df = slotted_df.withColumns(
        {"date": slot_date, "block": block, "place": slot % BLOCK_SLOTS}
    )

    def max_per_slot(column: str) -> Column:
        # FILTER lets each reading update only its own slot's aggregate and skip the rest.
        slot_aggs = (
            f"max(`{column}`) FILTER (WHERE place = {offset})"
            for offset in range(BLOCK_SLOTS)
        )
        return expr(f"array({', '.join(slot_aggs)})").alias(column)

    grouped = keyed_df.groupBy(grid.entity, "date", "block", *apart_by)
    return grouped.agg(*map(max_per_slot, value_cols), *extra_aggs)


def _vector_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]


def assemble_days(blocks_df: DataFrame, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """Concatenate blocks into day vectors for dates with readings. Empty slots are null.

    Blocks are unique within a day, so they are selected with ``first`` rather than collected. This
    needs a single sort, which downstream windows over the day rows reuse.
    """
    null_block = array_repeat(lit(None).cast("double"), BLOCK_SLOTS)
    block_ids = range(math.ceil(grid.slots / BLOCK_SLOTS))

    def concat_blocks(column: str) -> Column:
        block_aggs = (
            expr(f"first(`{column}`) FILTER (WHERE block = {block_id})")
            for block_id in block_ids
        )
        parts = [coalesce(block, null_block) for block in block_aggs]
        return F.slice(concat(*parts), 1, grid.slots).alias(column)

    grouped = repartition_for_compute(blocks_df, grid.entity).groupBy(
        grid.entity, "date"
    )
    return grouped.agg(*map(concat_blocks, _vector_columns(blocks_df)))


def get_date_range(df: DataFrame) -> DateRange:
    """Return the minimum and maximum ``date``, or ``(None, None)`` for an empty DataFrame."""
    return tuple(df.agg(F.min("date"), F.max("date")).first())


def get_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the sorted distinct dates: at most 366 per year, regardless of row count."""
    return sorted(row.date for row in df.select("date").distinct().collect())


def fill_calendar(
    days: DataFrame, date_range: DateRange = (None, None), grid: SlotGrid = PARK_GRID
) -> DataFrame:
    """Add a row with null vectors for each entity's missing dates in ``date_range``.

    The range must cover ``days`` and defaults to each entity's own date range. Each row is exploded
    over the gap that follows it, which avoids joining to a date spine and keeps the result
    partitioned by entity for the history windows.
    """
    start, end = (lit(bound) if bound else col("date") for bound in date_range)
    date_window = Window.partitionBy(grid.entity).orderBy("date")
    ranges_df = days.withColumns(
        {
            "since": when(F.lag("date").over(date_window).isNull(), start).otherwise(
                col("date")
            ),
            "until": coalesce(date_sub(lead("date").over(date_window), 1), end),
        }
    )
    is_original = col("filled_date") == col("date")
    return ranges_df.withColumn(
        "filled_date", explode(sequence("since", "until"))
    ).select(
        grid.entity,
        col("filled_date").alias("date"),
        *[
            when(is_original, col(column)).alias(column)
            for column in _vector_columns(days)
        ],
    )


def build_calendar_days(blocks_df: DataFrame, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """Build a row per entity and date over the global date range, leaving gaps null.

    ``blocks_df`` is read twice, so materialize it first.
    """
    return fill_calendar(
        assemble_days(blocks_df, grid), get_date_range(blocks_df), grid
    )


def fill_missing_slots(days: DataFrame, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """Fill slots that have no reading with 0 (closed)."""
    return days.withColumn(grid.value, vectors.fill_missing(col(grid.value), grid))


def resample(
    readings: DataFrame,
    grid: SlotGrid = PARK_GRID,
    time: str = "read_at",
    within: DateRange | None = None,
) -> DataFrame:
    """Resample readings to dense day rows holding each slot's maximum, or 0 for empty slots.

    The readings are scanned once, eagerly. ``within`` restricts the result to a date range;
    waits outside that range are never shuffled.
    """
    if within:
        return resample_date_range(readings, within, grid, time)[0]
    return fill_missing_slots(
        build_calendar_days(materialize(to_blocks(readings, grid, time)), grid), grid
    )


def resample_date_range(
    readings: DataFrame,
    within: DateRange,
    grid: SlotGrid = PARK_GRID,
    time: str = "read_at",
) -> tuple[DataFrame, DateRange]:
    """Return dense day rows for the range ``within``, along with the full panel's date range."""
    blocks_df = materialize(to_blocks(readings, grid, time, within=within))
    start, end = full_range = tuple(
        blocks_df.agg(F.min("seen_from"), F.max("seen_until")).first()
    )
    if None in (*full_range, *within) or within[0] > end or within[1] < start:
        return assemble_days(blocks_df.limit(0), grid), full_range
    overlap = max(start, within[0]), min(end, within[1])
    # Entities seen only outside the range still need rows inside it to keep the panel dense.
    dated_df = blocks_df.withColumn("date", coalesce("date", lit(overlap[0])))
    return (
        fill_missing_slots(
            fill_calendar(assemble_days(dated_df, grid), overlap, grid), grid
        ),
        full_range,
    )


def with_live_waits(panel_df: DataFrame) -> DataFrame:
    """Fall back to live waits for slots of the stored panel that have no downloaded value."""
    merged_waits = vectors.elementwise_coalesce(col("wait"), col("live_wait"))
    return panel_df.withColumn("wait", merged_waits).drop("live_wait")


def at_slot(vector_col: str, lag: int = 0) -> Column:
    """Return a vector's value ``lag`` slots earlier, for use with ``explode_slots``.

    The result is null if the lag reaches before the day's first slot.
    """
    return get(vector_col, col("slot") - lag if lag else "slot")


def explode_slots(
    days: DataFrame, grid: SlotGrid = PARK_GRID, **derived_cols: Column
) -> DataFrame:
    """Explode day vectors into one row per slot, adding ``ts`` and ``minute_of_day``.

    ``derived_cols`` are also added, and can index into the full vectors using ``at_slot``.
    """
    minute_bounds = (grid.first_minute, grid.last_minute)
    ts_bounds = [times.at_minute(col("date"), lit(minute)) for minute in minute_bounds]
    slot_times = sequence(*ts_bounds, expr(f"INTERVAL {grid.step} MINUTES"))
    slot_values = {name: at_slot(name) for name in _vector_columns(days)}
    minute = vectors.slot_minute(col("slot"), grid)
    slots_df = days.select("*", posexplode(slot_times).alias("slot", "ts"))
    return slots_df.withColumns(
        {**slot_values, "minute_of_day": minute, **derived_cols}
    ).drop("slot")


def to_days(slots: DataFrame, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """Aggregate dense slot rows into day rows, failing if a day has the wrong slot count."""
    sorted_values = sort_array(collect_list(struct("ts", grid.value)))[grid.value]
    slot_count_error = raise_error(
        lit(f"every day of a dense panel must have {grid.slots} slots")
    )
    vector = when(count("*") == grid.slots, sorted_values).otherwise(slot_count_error)
    return slots.groupBy(grid.entity, "date").agg(vector.alias(grid.value))
