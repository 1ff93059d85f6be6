"""Parse and validate downloaded lines into readings rounded to slots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from slotcast.functions.numbers import finite_or_null
from slotcast.functions.times import to_calendar_date, parse_timestamp, round_to_slot
from slotcast.runtime import materialize, estimate_num_partitions
from slotcast.settings import PARK_GRID, SlotGrid

# Deduplication key for readings, independent of the source file.
IDENTITY = ("ride", "park", "read_at", "wait")
READING = ("ride", "park", "read_at", "ts", "wait")


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``read_at``, ``wait`` and a rejection ``reason``, which is null for valid lines.

    A reason set by the file reader takes precedence. The timestamp is wrapped in a generator to
    block predicate pushdown, which would repeat the parsing for every downstream filter on it.
    """
    read_at = explode(array(parse_timestamp(col("date_time"))))
    is_ride_missing = col("ride").isNull() | (col("ride") == "")
    reason = when(is_ride_missing, "bad_ride").when(col("read_at").isNull(), "bad_time")
    if "reason" in lines_df.columns:
        reason = coalesce("reason", reason)
    return lines_df.withColumn("read_at", read_at).withColumns(
        {"wait": finite_or_null(col("wait_time")), "reason": reason}
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return invalid lines with their raw columns and rejection ``reason``."""
    return (
        validate_lines(lines_df)
        .filter(col("reason").isNotNull())
        .drop("read_at", "wait")
    )


def flag_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Run ``validate_lines`` and copy each invalid line and its reason to a ``rejected`` struct."""
    validated_df = validate_lines(lines_df)
    raw_record = struct(*validated_df.drop("read_at", "wait").columns)
    return validated_df.withColumn(
        "rejected", when(col("reason").isNotNull(), raw_record)
    )


def with_slot(readings: DataFrame, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """Add ``ts`` by rounding ``read_at`` to the nearest slot, which may fall on the next day."""
    return readings.withColumn("ts", round_to_slot(col("read_at"), grid.step))


def get_valid_readings(lines_df: DataFrame, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """Return one reading per valid line, including duplicates.

    Steps that compute a maximum or a distinct count use this to avoid the shuffle that
    deduplication requires.
    """
    return with_slot(
        validate_lines(lines_df).filter(col("reason").isNull()), grid
    ).select(*READING)


def repartition_by_ride_date(validated_df: DataFrame, n_lines: int) -> DataFrame:
    """Add ``date`` and repartition by ride and date, sizing partitions for up to ``n_lines`` in total.

    Grouping by a superset of these keys then needs no further shuffle. Duplicates are rare, so
    map-side aggregation would make each task hash a whole input split for little gain.
    """
    dated_df = validated_df.withColumn("date", to_calendar_date(col("read_at")))
    return dated_df.repartition(
        estimate_num_partitions(validated_df.sparkSession, n_lines), "ride", "date"
    )


def distinct_readings(lines_df: DataFrame, grid: SlotGrid = PARK_GRID) -> DataFrame:
    """Return deduplicated readings with their original time (``read_at``) and slot (``ts``)."""
    partitioned_df = repartition_by_ride_date(
        get_valid_readings(lines_df).select(*IDENTITY), lines_df.count()
    )
    return with_slot(partitioned_df.distinct(), grid).select(*READING)


def split_valid_and_rejected(
    lines_df: DataFrame, grid: SlotGrid = PARK_GRID
) -> tuple[DataFrame, DataFrame]:
    """Parse once and return deduplicated readings and rejected lines with ``n_lines`` counts."""
    partitioned_df = repartition_by_ride_date(
        flag_rejected_lines(lines_df).select(*IDENTITY, "rejected"), lines_df.count()
    )
    deduped_df = partitioned_df.groupBy("date", *IDENTITY, "rejected").agg(
        count("*").alias("n_lines")
    )
    counts_df = materialize(deduped_df.drop("date"))
    is_valid = isnull("rejected")
    valid_df = with_slot(counts_df.filter(is_valid), grid).select(*READING)
    return valid_df, counts_df.filter(~is_valid).select("rejected.*", "n_lines")


def aggregate_slots(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute max wait, min wait and reading count per ride and slot; nulls count as 0 (closed)."""
    wait = coalesce("wait", lit(0.0))
    return readings.groupBy("ride", "ts", *extra_keys).agg(
        F.max(wait).alias("wait"),
        F.min(wait).alias("lowest_wait"),
        count("*").alias("n_readings"),
    )
