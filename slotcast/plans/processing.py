"""Build the stored panel and feature table from scratch, and export the features."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, lit, month, year

from slotcast.operators import panel
from slotcast.operators.features import feature_days, build_feature_rows, is_complete
from slotcast.operators.readings import flag_rejected_lines
from slotcast.operators.weather import daily_weather, get_rejected_weather
from slotcast.runtime import (
    materialize,
    small_input_splits,
    session_setting,
    run_concurrently,
)
from slotcast.settings import WARM_UP_UNTIL
from slotcast.sources.inputs import require_columns
from slotcast.sources.table import Layout
from slotcast.sources.warehouse import Warehouse

LINE_COLUMNS = "ride string, date_time string, wait_time double, park string"
WEATHER_COLUMNS = "weather_date string, max_temp double, avg_temp double"
# A task that writes more partitions than this falls back to sorting the remaining rows.
OPEN_FILES = 8
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def partition_features(days: DataFrame, layout: Layout, n_buckets: int) -> DataFrame:
    """Repartition ``feature_days`` by month and ride bucket, then explode them into slot rows.

    Repartitioning before the explode shuffles 143 times fewer rows. Months are assigned to tasks
    round-robin, with one task per bucket. Each table partition therefore gets one file, and each
    task writes one table partition per year, regardless of the number of rides.
    """
    month_index = year("date") * 12 + month("date")
    partition_id = month_index * n_buckets + layout.inner.value().cast("int")
    return build_feature_rows(days.repartitionById(12 * n_buckets, partition_id))


def write_features(store: Warehouse, days: DataFrame, whole: bool = True) -> None:
    """Write ``feature_days``, overwriting the full table if ``whole``, else only their partitions.

    Each task uses concurrent file writers for its few partitions. Spark would otherwise sort all
    the exploded rows by partition first.
    """
    table = store.features
    write = table.overwrite if whole else table.replace_partitions
    with session_setting(store.spark, _OPEN_FILES_SETTING, str(OPEN_FILES)):
        write(partition_features(days, table.layout, store.ride_buckets), arranged=True)


def parse_lines_to_blocks(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse lines in one pass; return the valid panel blocks and the rejected lines with counts."""
    require_columns(lines, LINE_COLUMNS, "the readings")
    with small_input_splits(lines.sparkSession):
        blocks = materialize(
            panel.to_blocks(flag_rejected_lines(lines), apart_by=["rejected"])
        )
    is_valid = col("rejected").isNull()
    rejected = blocks.filter(~is_valid).select("rejected.*", "n_lines")
    return blocks.filter(is_valid).drop("rejected", "n_lines"), rejected


def _write_panel(store: Warehouse, days: DataFrame) -> None:
    store.panel.overwrite(days.withColumn("live_wait", lit(None).cast("array<double>")))


def build_panel(store: Warehouse, lines: DataFrame) -> None:
    """Build the panel from the downloaded ``lines``, overwriting the stored one."""
    blocks, rejected = parse_lines_to_blocks(lines)
    store.size_for(blocks)
    run_concurrently(
        store.spark,
        lambda: _write_panel(store, panel.build_calendar_days(blocks)),
        lambda: store.quarantine("readings", rejected),
    )


def build_features(
    store: Warehouse,
    lines: DataFrame,
    raw_weather: DataFrame,
    warm_up_until: date = WARM_UP_UNTIL,
    keep_panel: bool = False,
) -> None:
    """Overwrite the feature table and quarantine invalid input rows.

    With ``keep_panel``, the panel is also stored to allow incremental refreshes. An existing
    panel is always overwritten.
    """
    require_columns(raw_weather, WEATHER_COLUMNS, "the weather")
    blocks, rejected = parse_lines_to_blocks(lines)
    store.size_for(blocks)

    def write_tables() -> None:
        days = panel.build_calendar_days(blocks)
        weather = daily_weather(raw_weather)
        write_features(
            store, feature_days(panel.fill_missing_slots(days), weather, warm_up_until)
        )
        if keep_panel or store.panel.is_complete():
            _write_panel(store, days)
            store.feature_weather.overwrite(weather)

    run_concurrently(
        store.spark,
        write_tables,
        lambda: store.quarantine("readings", rejected),
        lambda: store.quarantine("weather", get_rejected_weather(raw_weather)),
    )


def export_features(store: Warehouse, features: DataFrame) -> DataFrame:
    """Overwrite the CSV export of the feature table and read it back."""
    store.feature_export.overwrite(features)
    return store.feature_export.read()


def summarize_feature_coverage(features: DataFrame) -> DataFrame:
    """Summarize each ride's time range, total and complete row counts, and mean waits."""
    return features.groupBy("ride").agg(
        count("*").alias("n_rows"),
        count_if(is_complete()).alias("n_complete"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        datediff(F.max("date"), F.min("date")).alias("period_days"),
        avg("wait").alias("mean_wait"),
        avg("avg_7d").alias("mean_avg_7d"),
    )
