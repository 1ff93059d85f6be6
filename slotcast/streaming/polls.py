"""Read the stream of fetched ride pages and pass parsed micro-batches to consumers."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from slotcast.functions import times
from slotcast.operators import pages
from slotcast.settings import LIVE_HOURS, LiveHours
from slotcast.sources import files
from slotcast.sources.inputs import SCHEMAS
from slotcast.streaming.sinks import (
    AppendOnlyTable,
    create_file_stream_reader,
    run_micro_batches,
    materialize_batch,
)

READING_SCHEMA = (
    "snapshot_id bigint, url string, ride string, date date, local_ts timestamp_ntz, "
    "ts timestamp_ntz, wait double, daily_average double"
)


def read_snapshots(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream fetched page snapshots from a Parquet directory or a single Parquet file."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no snapshots at {path}")
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        SCHEMAS["page_snapshots"]
    )
    # The file stream source rejects a single file path but accepts a glob that matches it.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))


@dataclass(frozen=True)
class PollBatch:
    """A micro-batch's polls, live readings, dates, snapshot ID range and last closed day."""

    number: int
    polls: DataFrame
    readings: DataFrame
    dates: list[date]
    snapshot_ids: tuple[int, int]
    closed_until: date

    def record(self, table: AppendOnlyTable, df: DataFrame) -> DataFrame:
        """Append rows derived from this batch to ``table`` and return the newly inserted rows."""
        return table.record(df, self.number, self.dates, self.snapshot_ids)


def run_poll_stream(
    snapshots_df: DataFrame,
    folder: str,
    consumer: Callable[[PollBatch], object],
    hours: LiveHours = LIVE_HOURS,
    every: str | None = None,
    on_tick: Callable[[], object] = lambda: None,
) -> None:
    """Parse each page in the stream once and pass each non-empty micro-batch to ``consumer``."""
    spark = snapshots_df.sparkSession
    last_closed_day = times.to_calendar_date(
        times.add_seconds(col("local_ts"), lit(-60 * hours.closes))
    )

    def process_batch(parsed_df: DataFrame, batch_id: int) -> None:
        polls_df = materialize_batch(spark, folder, "polls", parsed_df)
        dates, min_id, max_id, closed_until = polls_df.agg(
            collect_set("date"),
            F.min("snapshot_id"),
            F.max("snapshot_id"),
            F.max(last_closed_day),
        ).first()
        if dates:
            readings_df = pages.get_live_readings(polls_df, hours)
            consumer(
                PollBatch(
                    batch_id,
                    polls_df,
                    readings_df,
                    dates,
                    (min_id, max_id),
                    closed_until,
                )
            )

    run_micro_batches(
        pages.parse_polls(snapshots_df, hours), folder, process_batch, every, on_tick
    )
