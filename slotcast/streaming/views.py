"""Materialized views of the live readings, updated incrementally on each micro-batch."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, hour, lit, struct, try_divide, when

from slotcast.functions.names import ride_slug, url_ride
from slotcast.operators.pages import with_thresholds
from slotcast.runtime import run_concurrently
from slotcast.settings import LIVE_HOURS, LiveHours
from slotcast.sources.table import BY_DATE, Layout, Table, by_hash
from slotcast.streaming.polls import READING_SCHEMA, PollBatch, run_poll_stream
from slotcast.streaming.sinks import (
    AppendOnlyTable,
    IncrementalAggregateTable,
    build_sum_aggregations,
)

LATEST_WAITS_BUCKETS = 8
# Maximum absolute error, in minutes, for a live forecast to count as accurate.
LIVE_TOLERANCE = 10

# Structs compare field by field, so min returns the earliest poll and max returns the latest.
_POLL_TYPE = (
    "struct<polled_at: timestamp, snapshot_id: bigint, local_ts: timestamp_ntz, wait: double, "
    "daily_average: double>"
)


def _build_poll_struct() -> Column:
    return struct("polled_at", "snapshot_id", "local_ts", "wait", "daily_average")


def _to_indicator(condition: Column) -> Column:
    return condition.cast("long")


class LiveView(ABC):
    """An incremental aggregate of live readings, stored under ``name`` in the job's directory."""

    name: str
    keys: tuple[str, ...]
    schema: str
    layout: Layout = BY_DATE

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{self.schema}, batch bigint"
        self.table = Table(spark, f"{folder}/{self.name}", schema, self.layout)

    @abstractmethod
    def contributions(self, readings_df: DataFrame, batch: PollBatch) -> DataFrame:
        """Map readings to partial aggregates with the stored table's columns."""

    @abstractmethod
    def combine(self) -> list[Column]:
        """Return expressions that merge stored rows and partial aggregates into one row per key."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the view."""

    def update(self, readings_df: DataFrame, batch: PollBatch) -> None:
        """Merge readings into the view. They must be deduplicated against earlier micro-batches."""
        aggregate_table = IncrementalAggregateTable(
            self.table, self.keys, self.combine()
        )
        aggregate_table.fold(self.contributions(readings_df, batch), batch.number)


class SlotReadings(LiveView):
    """The earliest reading and the reading count for each page and slot."""

    name = "slot_readings"
    keys = ("url", "ts", "date")
    schema = f"url string, ts timestamp_ntz, date date, earliest {_POLL_TYPE}, n_readings bigint"
    # This view grows with every poll, so partition by hour to avoid rewriting a full day per batch.
    layout = Layout("hour", lambda: concat_ws("_", "date", hour("ts")))

    def contributions(self, readings_df: DataFrame, batch: PollBatch) -> DataFrame:
        return readings_df.withColumns(
            {"earliest": _build_poll_struct(), "n_readings": lit(1)}
        )

    def combine(self) -> list[Column]:
        return [
            F.min("earliest").alias("earliest"),
            *build_sum_aggregations("n_readings"),
        ]

    def read(self) -> DataFrame:
        return self.table.read().select(
            "url",
            "ts",
            url_ride(col("url")).alias("ride"),
            *(
                "earliest.snapshot_id",
                "earliest.wait",
                "earliest.daily_average",
                "n_readings",
            ),
        )


class LatestWaits(LiveView):
    """The latest reading for each page, compared with the current watch list thresholds."""

    name = "latest_waits"
    keys = ("url",)
    schema = f"url string, latest {_POLL_TYPE}"
    layout = by_hash("url", LATEST_WAITS_BUCKETS)

    def __init__(self, spark: SparkSession, folder: str, watched_df: DataFrame) -> None:
        super().__init__(spark, folder)
        self.watched = watched_df

    def contributions(self, readings_df: DataFrame, batch: PollBatch) -> DataFrame:
        return readings_df.withColumn("latest", _build_poll_struct())

    def combine(self) -> list[Column]:
        return [F.max("latest").alias("latest")]

    def read(self) -> DataFrame:
        latest_df = self.table.read().select(
            "url", url_ride(col("url")).alias("ride"), "latest.*"
        )
        return with_thresholds(latest_df.drop("polled_at"), self.watched)


class DailySummary(LiveView):
    """Running daily statistics for each page, with the latest average posted on that page."""

    name = "daily_summary"
    keys = ("url", "date")
    schema = (
        "url string, date date, n_readings bigint, n_open bigint, n_closed bigint, "
        f"shortest_wait double, peak_wait double, total_wait double, latest {_POLL_TYPE}"
    )

    def contributions(self, readings_df: DataFrame, batch: PollBatch) -> DataFrame:
        wait = col("wait")
        wait_if_open = when(wait > 0, wait)
        counts = dict(
            n_readings=lit(1),
            n_open=_to_indicator(wait > 0),
            n_closed=_to_indicator(wait == 0),
        )
        waits = dict.fromkeys(
            ["shortest_wait", "peak_wait", "total_wait"], wait_if_open
        )
        return readings_df.withColumns(
            {**counts, **waits, "latest": _build_poll_struct()}
        )

    def combine(self) -> list[Column]:
        return [
            *build_sum_aggregations("n_readings", "n_open", "n_closed", "total_wait"),
            F.min("shortest_wait").alias("shortest_wait"),
            F.max("peak_wait").alias("peak_wait"),
            F.max("latest").alias("latest"),
        ]

    def read(self) -> DataFrame:
        return self.table.read().select(
            "url",
            "date",
            url_ride(col("url")).alias("ride"),
            "n_readings",
            "n_open",
            "n_closed",
            "shortest_wait",
            "peak_wait",
            try_divide("total_wait", "n_open").alias("mean_wait"),
            col("latest.daily_average").alias("posted_average"),
        )


class ForecastErrors(LiveView):
    """Daily error metrics for each model's published forecasts against each page's readings."""

    name = "forecast_errors"
    keys = ("url", "ride", "model", "date")
    schema = (
        "url string, ride string, model string, date date, n bigint, total_miss double, "
        "total_error double, n_accurate bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, forecasts: Table) -> None:
        super().__init__(spark, folder)
        self.forecasts = forecasts

    def contributions(self, readings_df: DataFrame, batch: PollBatch) -> DataFrame:
        predictions_df = (
            self.forecasts.read(batch.dates)
            .filter(col("prediction").isNotNull())
            .select(
                ride_slug(col("ride")).alias("slug"),
                "ts",
                "ride",
                "model",
                "prediction",
            )
        )
        actuals_df = readings_df.filter(col("wait") >= 0).withColumnRenamed(
            "ride", "slug"
        )
        error = col("prediction") - col("wait")
        return actuals_df.join(predictions_df, ["slug", "ts"]).withColumns(
            {
                "n": lit(1),
                "total_miss": F.abs(error),
                "total_error": error,
                "n_accurate": _to_indicator(F.abs(error) <= LIVE_TOLERANCE),
            }
        )

    def combine(self) -> list[Column]:
        return build_sum_aggregations("n", "total_miss", "total_error", "n_accurate")

    def read(self) -> DataFrame:
        n = col("n")
        return self.table.read().select(
            *self.keys,
            "n",
            (col("total_miss") / n).alias("mae"),
            (col("total_error") / n).alias("bias"),
            (col("n_accurate") / n).alias(f"accuracy{LIVE_TOLERANCE}"),
        )


def maintain_views(
    snapshots_df: DataFrame,
    folder: str,
    views: Sequence[LiveView],
    hours: LiveHours = LIVE_HOURS,
    every: str | None = None,
) -> None:
    """Incrementally update the ``views`` in ``folder`` in one pass over the snapshot stream."""
    spark = snapshots_df.sparkSession
    schema = f"{READING_SCHEMA}, polled_at timestamp"
    readings_table = AppendOnlyTable(spark, f"{folder}/readings", schema, "snapshot_id")
    pending_days = set(readings_table.dates())

    def process_batch(batch: PollBatch) -> None:
        new_readings_df = batch.record(readings_table, batch.readings)
        run_concurrently(
            spark, *[partial(view.update, new_readings_df, batch) for view in views]
        )
        pending_days.update(batch.dates)
        closed_days = {day for day in pending_days if day <= batch.closed_until}
        readings_table.compact(closed_days)
        pending_days.difference_update(closed_days)

    run_poll_stream(snapshots_df, folder, process_batch, hours, every)
