"""Chronological train/test splits of the feature table. Each sets the boolean column ``trains``.

The table is dense: every ride has the same dates, and every date has all slots. The cutoff is
therefore the same for all rides and can be derived from the calendar. No sort is needed, and
Parquet can skip files on the other side of the cutoff.
"""

from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, lit, when

from slotcast.functions import times, vectors
from slotcast.operators.weather import join_daily
from slotcast.settings import PARK_GRID, TRAIN_DAYS, TRAIN_SHARE, SlotGrid


@dataclass(frozen=True)
class Extent:
    """Dimensions of a dense table: its dates (at most 366 per year) and entity count."""

    dates: list[date]
    entities: int
    grid: SlotGrid = PARK_GRID

    @classmethod
    def of(cls, df: DataFrame, grid: SlotGrid = PARK_GRID) -> "Extent":
        """Compute the extent, raising ValueError if per-date row counts show ``df`` is not dense."""
        counts = dict(df.groupBy("date").count().collect())
        num_entities, remainder = divmod(max(counts.values(), default=0), grid.slots)
        if remainder or len(set(counts.values())) > 1:
            raise ValueError(
                "the table is not dense: every entity needs every slot of every date"
            )
        return cls(sorted(counts), num_entities, grid)

    @property
    def slots(self) -> int:
        """Number of rows per entity."""
        return len(self.dates) * self.grid.slots

    def date_at(self, index: int) -> Column:
        """Return the date at a zero-based ``index``, or null if it is past the end."""
        return lit(self.dates[index] if index < len(self.dates) else None).cast("date")

    def among_first(self, num_slots: int) -> Column:
        """Return a predicate matching the first ``num_slots`` rows of each entity."""
        if num_slots >= self.slots:
            return lit(True)
        full_days, remainder = divmod(num_slots, self.grid.slots)
        cutoff_date = self.date_at(full_days)
        cutoff_ts = times.at_minute(
            cutoff_date, vectors.slot_minute(lit(remainder), self.grid)
        )
        return (col("date") < cutoff_date) | (
            (col("date") == cutoff_date) & (col("ts") < cutoff_ts)
        )


def split_by_date(
    df: DataFrame, extent: Extent, train_days: int = TRAIN_DAYS
) -> DataFrame:
    """Train on dates through ``train_until``, the first date plus ``train_days`` calendar days."""
    train_until = date_add(extent.date_at(0), train_days)
    return df.withColumns(
        {"train_until": train_until, "trains": col("date") <= train_until}
    )


def split_by_fraction(
    df: DataFrame, extent: Extent, fraction: float = TRAIN_SHARE, per_slot: bool = False
) -> DataFrame:
    """Train on the first ``fraction`` of each ride's rows, rounded down.

    With ``per_slot``, the fraction applies to each time of day, so the cutoff falls between days.
    """
    if per_slot:
        train_slots = int(len(extent.dates) * fraction) * extent.grid.slots
    else:
        train_slots = int(extent.slots * fraction)
    return df.withColumn("trains", extent.among_first(train_slots))


def split_pooled_fraction(
    df: DataFrame, extent: Extent, fraction: float = TRAIN_SHARE
) -> DataFrame:
    """Train on the first ``fraction`` of all rows, ordered by ``ts`` and then ``ride_index``."""
    train_slots, extra_rides = divmod(
        int(extent.slots * extent.entities * fraction), max(extent.entities, 1)
    )
    in_boundary_slot = extent.among_first(train_slots + 1) & (
        col("ride_index") < extra_rides
    )
    return df.withColumn("trains", extent.among_first(train_slots) | in_boundary_slot)


def with_positions(df: DataFrame, extent: Extent) -> DataFrame:
    """Add ``position``, a one-based chronological row number within each entity."""
    grid = extent.grid
    offsets_table = pa.table(
        {"date": extent.dates, "position": range(0, extent.slots, grid.slots)}
    )
    offsets_df = df.sparkSession.createDataFrame(
        offsets_table, "date date, position bigint"
    )
    position_in_day = vectors.slot_index(times.minute_of_day(col("ts")), grid) + 1
    return join_daily(df, offsets_df).withColumn(
        "position", col("position") + position_in_day
    )


def split_label() -> Column:
    """Return the ``split`` column, either 'train' or 'test'."""
    return when(col("trains"), "train").otherwise("test").alias("split")


def get_train_rows(df: DataFrame) -> DataFrame:
    """Return the training set."""
    return df.filter(col("trains"))


def get_test_rows(df: DataFrame) -> DataFrame:
    """Return the held-out test set."""
    return df.filter(~col("trains"))
