"""Incrementally refresh the stored panel and feature table with new and late-arriving readings.

Both tables are partitioned by month and ride bucket, and only affected partitions are read or
rewritten. A late reading touches one or two partitions, and a new ride only those of its bucket.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable
from datetime import date
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_xor,
    col,
    explode,
    lit,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from slotcast.functions import vectors
from slotcast.operators import panel
from slotcast.operators.features import feature_days
from slotcast.operators.history import get_lookback_dates
from slotcast.operators.panel import DateRange, get_distinct_dates
from slotcast.operators.weather import daily_weather, join_daily
from slotcast.plans.processing import (
    WEATHER_COLUMNS,
    parse_lines_to_blocks,
    write_features,
)
from slotcast.runtime import (
    materialize,
    run_concurrently,
    with_join_hint,
    repartition_for_compute,
)
from slotcast.settings import HISTORY_DAYS, PARK_GRID, WARM_UP_UNTIL
from slotcast.sources.inputs import require_columns
from slotcast.sources.table import Table
from slotcast.sources.warehouse import Warehouse

PartitionKey = tuple[date, int]

_DAY = ["ride", "date"]
_VECTORS = ("wait", "live_wait")


def _distinct_months(dates: Iterable[date]) -> set[date]:
    return {day.replace(day=1) for day in dates}


def get_panel_extent(store: Warehouse) -> tuple[DataFrame, DateRange]:
    """Return the stored panel's rides and date range.

    The panel is dense, so only its first and last months are read. Any interrupted bucket split
    or merge is completed first.
    """
    store.finish_split()
    if not store.panel.is_complete():
        raise FileNotFoundError(f"no finished panel at {store.panel.path}")
    _apply_pending_merges(store)
    months = store.panel.partitions()
    boundary_df = store.panel.read(months[:1] + months[-1:])
    start_date, end_date = panel.get_date_range(boundary_df)
    return boundary_df.filter(col("date") == end_date).select("ride"), (
        start_date,
        end_date,
    )


def _find_changed_days(
    store: Warehouse, incoming: DataFrame, known: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return the panel days that ``incoming`` inserts or updates, with ``old_wait`` for updates."""
    bounds = [day for day in (*date_range, *panel.get_date_range(incoming)) if day]
    start_date, end_date = (
        lit(agg_fn(bounds, default=None)).cast("date") for agg_fn in (min, max)
    )
    rides = (
        known.select("ride", lit(True).alias("known"))
        .union(incoming.select("ride", lit(False)))
        .groupBy("ride")
        .agg(F.max("known").alias("known"))
    )
    all_dates = sequence(start_date, end_date)
    new_dates = array_except(
        all_dates, sequence(*(lit(bound).cast("date") for bound in date_range))
    )
    inserts = rides.withColumn(
        "date", explode(when(rides.known, new_dates).otherwise(all_dates))
    )
    stored = store.panel.read(store.panel.cells_of(incoming)).withColumnRenamed(
        "wait", "stored"
    )
    old_wait = vectors.fill_missing(
        vectors.elementwise_coalesce(col("stored"), col("live_wait")), PARK_GRID
    )
    return (
        inserts.select(*_DAY, lit(True).alias("added"))
        .join(incoming, _DAY, "full")
        .join(stored.hint("merge"), _DAY, "left")
        .withColumn("wait", vectors.elementwise_max(col("stored"), col("wait")))
        .filter(col("added").isNotNull() | ~col("wait").eqNullSafe(col("stored")))
        .withColumn("old_wait", when(col("added").isNull(), old_wait))
    )


def _merge_max_waits(stored: DataFrame, updates: DataFrame) -> DataFrame:
    joined = stored.select(*_DAY, struct(*_VECTORS).alias("stored")).join(
        updates, _DAY, "full"
    )
    max_waits = {
        name: vectors.elementwise_max(joined.stored[name], col(name))
        for name in _VECTORS
    }
    return joined.withColumns(max_waits)


def _apply_pending_merges(store: Warehouse) -> None:
    for record in store.merge_records():
        if record.awaits("upsert"):
            store.panel.upsert(record.read(), _merge_max_waits)
            record.done("upsert")


def fingerprint(days: DataFrame) -> str:
    """Return an order-independent content hash that identifies a batch of days."""
    return (
        days.agg(F.hex(bit_xor(xxhash64(to_json(struct("*")))))).first()[0] or "empty"
    )


def merge_idempotently(
    store: Warehouse, name: str, get_changed_days: Callable[[], DataFrame]
) -> DataFrame:
    """Upsert days into the panel unless merge ``name`` was already applied; return its record.

    The record acts as a write-ahead log: it is saved before the panel is modified, so an
    interrupted merge can be resumed and the next feature refresh knows what to recompute.
    """
    record = store.merge_record(name)
    if not record.is_complete():
        record.overwrite(get_changed_days())
    _apply_pending_merges(store)
    return record.read()


def merge_downloads(store: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert newly downloaded ``lines`` into the stored panel; return the days that changed.

    Reprocessing the same files is a no-op that returns the same record. New rides can trigger a
    bucket split.
    """
    (known_rides, date_range), (blocks, rejected) = run_concurrently(
        store.spark,
        lambda: get_panel_extent(store),
        lambda: parse_lines_to_blocks(lines),
    )
    known_rides, incoming = materialize(known_rides), materialize(
        panel.assemble_days(blocks)
    )
    store.size_for(known_rides.union(incoming.select("ride")))
    name = fingerprint(incoming)
    changed_days, _ = run_concurrently(
        store.spark,
        lambda: merge_idempotently(
            store,
            name,
            lambda: _find_changed_days(store, incoming, known_rides, date_range),
        ),
        lambda: store.quarantine(f"downloads/merge={name}", rejected),
    )
    return changed_days


def get_changed_slots(changed_days: DataFrame) -> DataFrame:
    """Return the slots that a merge inserted or whose wait it updated."""
    slots = panel.explode_slots(
        panel.fill_missing_slots(
            panel.with_live_waits(repartition_for_compute(changed_days, *_DAY))
        )
    )
    change_type = when(col("old_wait").isNull(), "insert").otherwise("update")
    return slots.filter(~col("wait").eqNullSafe(col("old_wait"))).select(
        "ride", "ts", change_type.alias("change"), "old_wait", "wait"
    )


def get_affected_months(
    changed_dates: Iterable[date], weather_dates: list[date]
) -> set[date]:
    """Return the months of the changed dates and of later dates whose lookback can include them."""
    affected_dates = set(changed_dates)
    for start in {bisect_right(weather_dates, day) for day in affected_dates}:
        affected_dates.update(weather_dates[start : start + HISTORY_DAYS])
    return _distinct_months(affected_dates)


def _get_affected_partitions(
    store: Warehouse, record: Table, weather: DataFrame, weather_dates: list[date]
) -> set[PartitionKey]:
    """Return the feature partitions that a merge can affect.

    Only the latest changed date in each partition is needed, since its effect extends furthest.
    """
    changed_days = join_daily(record.read(), weather, "left_semi")
    latest_changes = changed_days.groupBy(
        *store.by_month_and_rides.values().values()
    ).agg(F.max("date"))
    return {
        (month, bucket)
        for _, bucket, day in latest_changes.collect()
        for month in get_affected_months([day], weather_dates)
    }


def _rewrite_partitions(
    store: Warehouse,
    partitions: set[PartitionKey],
    weather: DataFrame,
    weather_dates: list[date],
    warm_up_until: date,
) -> None:
    """Recompute feature partitions, reading only the panel partitions they depend on."""
    table = store.features
    months = {month for month, _ in partitions}

    def recompute_days(panel_partitions: set[PartitionKey] | None) -> DataFrame:
        stored = panel.with_live_waits(store.panel.read(panel_partitions))
        days = panel.fill_missing_slots(
            panel.fill_calendar(repartition_for_compute(stored, "ride"))
        )
        return feature_days(days, weather, warm_up_until)

    empty_months = months - _distinct_months(
        day for day in weather_dates if day > warm_up_until
    )
    if set(map(str, empty_months)) & set(table.partitions()) or not table.is_complete():
        # A partition overwrite cannot drop an empty month or repair a partially written table.
        write_features(store, recompute_days(None))
    elif partitions:
        lookback_months = {
            month: _distinct_months(get_lookback_dates(weather_dates, month))
            for month in months
        }
        lookback_partitions = {
            (prior_month, bucket)
            for month, bucket in partitions
            for prior_month in lookback_months[month]
        }
        partition_cols = table.layout.values()
        partitions_df = store.spark.createDataFrame(
            pa.table(list(zip(*partitions)), names=list(partition_cols))
        )
        days = recompute_days(partitions | lookback_partitions).withColumns(
            partition_cols
        )
        days = days.join(
            with_join_hint(partitions_df), list(partition_cols), "left_semi"
        ).drop(*partition_cols)
        write_features(store, days, whole=False)


def refresh_features(
    store: Warehouse,
    lines: DataFrame,
    raw_weather: DataFrame,
    warm_up_until: date = WARM_UP_UNTIL,
) -> None:
    """Merge new downloads into the panel and incrementally refresh the feature table.

    Only partitions affected by new waits or by new or corrected weather are rewritten. Changes
    stay pending until those partitions are recomputed from the panel, so each run also recovers
    from earlier interrupted runs.
    """
    require_columns(raw_weather, WEATHER_COLUMNS, "the weather")
    merge_downloads(store, lines)
    pending_records = [
        record for record in store.merge_records() if record.awaits("refresh")
    ]
    weather = materialize(daily_weather(raw_weather))
    previous_weather = store.feature_weather.read()
    weather_dates = get_distinct_dates(weather)
    revised_dates = get_distinct_dates(
        weather.subtract(previous_weather).union(previous_weather.subtract(weather))
    )
    partitions = set(
        product(
            get_affected_months(revised_dates, weather_dates), range(store.ride_buckets)
        )
    )
    for record in pending_records:
        partitions |= _get_affected_partitions(store, record, weather, weather_dates)
    _rewrite_partitions(store, partitions, weather, weather_dates, warm_up_until)
    store.feature_weather.overwrite(weather)
    for record in pending_records:
        record.done("refresh")
