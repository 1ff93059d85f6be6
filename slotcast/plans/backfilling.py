"""Backfill gaps in the panel from the monitor's archive of live readings.

The panel treats a slot with no downloaded reading as closed. If the monitor recorded the ride at
that time, its reading is a better estimate. Live waits are stored in a separate column and never
overwrite downloaded waits, so a late-arriving download still takes precedence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, when

from slotcast.functions.names import ride_slug
from slotcast.functions.numbers import is_finite
from slotcast.functions.times import minute_of_day
from slotcast.functions.vectors import slot_index
from slotcast.operators import panel
from slotcast.plans.refreshing import fingerprint, merge_idempotently, get_panel_extent
from slotcast.runtime import materialize
from slotcast.settings import PARK_GRID
from slotcast.sources.inputs import require_columns
from slotcast.sources.warehouse import Warehouse

ARCHIVE_SCHEMA = "ride string, date date, ts timestamp_ntz, wait double"


def backfill_from_archive(store: Warehouse, archive: DataFrame) -> DataFrame:
    """Upsert live readings into the stored panel and return the matched slots after the merge.

    A reading applies to every ride with a matching slug. No rides, dates or slots are added, and
    unmatched slugs are written to ``reports/unmatched_live_rides``. The backfill is idempotent,
    and the next refresh propagates the waits to the feature table.
    """
    require_columns(archive, ARCHIVE_SCHEMA, "the archive")
    rides, date_range = get_panel_extent(store)
    rides = rides.withColumn("slug", ride_slug(col("ride")))
    wait = col("wait")
    slot = slot_index(minute_of_day(col("ts")), PARK_GRID)
    valid_wait = when(is_finite(wait) & (wait >= 0), wait)
    by_slot = archive.groupBy(col("ride").alias("slug"), "date", "ts")
    live_slots = materialize(
        by_slot.agg(count(valid_wait).alias("n_live"), F.max(valid_wait).alias("wait"))
    )

    unmatched_slugs = (
        live_slots.select("slug").distinct().join(rides, "slug", "left_anti")
    )
    store.save("reports/unmatched_live_rides", unmatched_slugs.toDF("ride"))
    is_valid_slot = (
        (col("n_live") > 0) & slot.isNotNull() & col("date").between(*date_range)
    )
    matched = materialize(live_slots.filter(is_valid_slot).join(rides, "slug"))

    days = panel.assemble_days(panel.to_blocks(matched, time="ts"))
    days = materialize(days.withColumnRenamed("wait", "live_wait"))
    null_wait_cols = dict.fromkeys(
        ["wait", "old_wait"], lit(None).cast("array<double>")
    )
    merge_idempotently(
        store, f"live-{fingerprint(days)}", lambda: days.withColumns(null_wait_cols)
    )

    stored = store.panel.read(store.panel.cells_of(days)).hint("merge")
    downloaded_wait = get("wait", slot)
    joined = matched.withColumnRenamed("wait", "largest").join(stored, ["ride", "date"])
    return joined.select(
        "ride",
        "ts",
        "n_live",
        col("largest").alias("live_wait"),
        when(downloaded_wait.isNull(), "live").otherwise("download").alias("source"),
        coalesce(downloaded_wait, get(joined.live_wait, slot)).alias("wait"),
    )
