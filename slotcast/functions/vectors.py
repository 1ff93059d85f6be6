"""Day vectors: arrays that hold one value for each slot of a day."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    get,
    greatest,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from slotcast.settings import SlotGrid


def slot_index(minute: Column, grid: SlotGrid) -> Column:
    """Convert a minute of day to a day vector index, or null outside the grid's hours."""
    index = ((minute - grid.first_minute) / grid.step).cast("int")
    return when(minute.between(grid.first_minute, grid.last_minute), index)


def slot_minute(index: Column, grid: SlotGrid) -> Column:
    """Convert a day vector index to a minute of day."""
    return index * grid.step + grid.first_minute


def all_slot_indices(grid: SlotGrid) -> Column:
    """Return an array of all zero-based day vector indices."""
    return sequence(lit(0), lit(grid.slots - 1))


def fill_missing(vector: Column, grid: SlotGrid, fill_value: float = 0.0) -> Column:
    """Replace null elements with ``fill_value``, filling every slot if the vector is null."""
    filled = transform(vector, lambda value: coalesce(value, lit(fill_value)))
    return coalesce(filled, array_repeat(lit(fill_value), grid.slots))


def elementwise_max(left: Column, right: Column) -> Column:
    """Return the element-wise maximum, ignoring null elements and null vectors."""
    return coalesce(zip_with(left, right, lambda a, b: greatest(a, b)), left, right)


def elementwise_coalesce(preferred: Column, fallback: Column) -> Column:
    """Coalesce two vectors element-wise. If either vector is null, return the other."""
    merged = zip_with(preferred, fallback, lambda a, b: coalesce(a, b))
    return coalesce(merged, preferred, fallback)


def elementwise_sum(vectors: Column) -> Column:
    """Return the element-wise sum of an array of day vectors, or null if the array is empty."""
    return aggregate(
        F.slice(vectors, 2, size(vectors)),
        get(vectors, 0).cast("array<double>"),
        lambda acc, vector: zip_with(acc, vector, lambda a, b: a + b),
    )
