"""Live monitor that archives readings by day and emits short-queue alerts and day-close notices."""

from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from slotcast.operators import pages
from slotcast.operators.watch_list import watched_pages
from slotcast.runtime import fits_broadcast, run_concurrently
from slotcast.settings import LIVE_HOURS, LiveHours
from slotcast.sources import files
from slotcast.sources.inputs import SCHEMAS, require_columns
from slotcast.sources.table import BY_DATE, Table
from slotcast.sources.warehouse import Warehouse
from slotcast.streaming.day_files import DailyCsvFiles
from slotcast.streaming.polls import READING_SCHEMA, PollBatch, run_poll_stream
from slotcast.streaming.sinks import AppendOnlyTable

DEFAULT_CHANNEL = "ride-alerts"

MESSAGE_COLUMNS = ("message_key", "kind", "date", "channel", "text")
_MESSAGE_SCHEMA = (
    "message_key string, kind string, date date, channel string, text string"
)
_ALERT_SCHEMA = (
    f"{_MESSAGE_SCHEMA}, snapshot_id bigint, url string, ride string, local_ts timestamp_ntz, "
    "wait double, threshold double"
)
_QUARANTINE_SCHEMA = (
    "snapshot_id bigint, url string, polled_at timestamp, date date, outcome string"
)


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


class Monitor:
    """Restartable streaming job that stores its archive, outbox and checkpoint in one directory.

    The outbox holds one JSON record per message, with its channel, text and underlying values.
    Downstream consumers are responsible for delivering the messages.

    When a day closes, its readings are exported to a single file in ``day_folder``, if set. The
    day-close notice is then written and the day's archive partition is compacted. A late reading
    repeats these steps for its own day, except for the notice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        channel: str = DEFAULT_CHANNEL,
        hours: LiveHours = LIVE_HOURS,
        day_folder: str | None = None,
    ) -> None:
        if not channel:
            raise ValueError("messages need a channel")
        self.spark = spark
        self.folder = folder
        self.channel = channel
        self.hours = hours
        self.archive = AppendOnlyTable(
            spark, f"{folder}/archive", READING_SCHEMA, "snapshot_id", "csv"
        )
        self.set_aside = AppendOnlyTable(
            spark, f"{folder}/set_aside", _QUARANTINE_SCHEMA, "snapshot_id"
        )
        self.alerts = AppendOnlyTable(
            spark, f"{folder}/outbox/alerts", _ALERT_SCHEMA, "snapshot_id", "json"
        )
        self.notices = Table(
            spark,
            f"{folder}/outbox/notices",
            f"{_MESSAGE_SCHEMA}, closed_at timestamp",
            BY_DATE,
            "json",
        )
        self.day_files = None
        if day_folder:
            self.day_files = DailyCsvFiles(spark, files.make_folder(spark, day_folder))

    def run(
        self,
        snapshots: DataFrame,
        watch_list: DataFrame | None = None,
        every: str | None = None,
        input_ends: bool = True,
        clock: Callable[[], datetime] | None = None,
    ) -> None:
        """Process the snapshot stream. Alerts are only emitted if a watch list is provided.

        A day closes on the first poll after its closing time, or when the optional ``clock``
        passes that time. By default the run stops at the end of the input and also closes the
        last day. Pass ``input_ends=False`` if a later run will receive more polls for that day.
        """
        watched_df = None if watch_list is None else self._load_watch_list(watch_list)
        can_broadcast = watched_df is not None and fits_broadcast(
            watched_df.select("url", "threshold")
        )
        pending_days = {*self.archive.dates(), *self.set_aside.dates()}
        closed_until = max(
            map(date.fromisoformat, self.notices.partitions()), default=date.min
        )

        def close_days(until: date) -> None:
            nonlocal closed_until
            closed_until = max(closed_until, until)
            if days_to_close := sorted(
                day for day in pending_days if day <= closed_until
            ):
                self._close(days_to_close)
                pending_days.difference_update(days_to_close)

        def close_days_by_clock() -> None:
            close_days(self.hours.last_closed_day(clock()) if clock else date.min)

        def process_batch(batch: PollBatch) -> None:
            failed_df = batch.polls.filter(~col("outcome").isin(*pages.READABLE))
            outputs = [(self.archive, batch.readings), (self.set_aside, failed_df)]
            if watched_df is not None:
                alerts_df = pages.build_threshold_alerts(
                    batch.readings, watched_df, can_broadcast
                )
                outputs.append(
                    (self.alerts, self._addressed(alerts_df, "alert", "snapshot_id"))
                )
            run_concurrently(
                self.spark, *[partial(batch.record, *output) for output in outputs]
            )
            pending_days.update(batch.dates)
            close_days(batch.closed_until)

        run_poll_stream(
            snapshots,
            self.folder,
            process_batch,
            self.hours,
            every,
            close_days_by_clock,
        )
        if input_ends and not every:
            close_days(date.max)
        close_days_by_clock()

    def outbox(self) -> DataFrame:
        """Return all alerts and notices written so far."""
        alerts_df = self.alerts.read()
        notices_df = self.notices.read()
        return alerts_df.select(*MESSAGE_COLUMNS).unionByName(
            notices_df.select(*MESSAGE_COLUMNS)
        )

    def _load_watch_list(self, watch_list_df: DataFrame) -> DataFrame:
        """Validate and save the watch list for this run, flagging entries that look invalid."""
        require_columns(watch_list_df, SCHEMAS["watch_list"], "the watch list")
        problem = when(~col("well_formed"), "no_final_slash").when(
            coalesce("threshold", lit(0.0)) <= 0, "no_positive_threshold"
        )
        validated_df = watched_pages(watch_list_df).withColumn("problem", problem)
        return Warehouse(self.spark, self.folder).save("watch_list", validated_df)

    def _addressed(self, df: DataFrame, kind: str, key_column: str) -> DataFrame:
        message_key = concat(lit(f"{kind}:"), col(key_column).cast("string"))
        return df.withColumns(
            {
                "message_key": message_key,
                "kind": lit(kind),
                "channel": lit(self.channel),
            }
        )

    def _close(self, days: list[date]) -> None:
        """Export, notify and compact the given days. Each step is idempotent and safe to retry."""
        archived_days = sorted(set(days) & set(self.archive.dates()))
        if self.day_files:
            self._hand_over(archived_days)
        self._announce(archived_days)
        for table in (self.archive, self.set_aside):
            table.compact(days)

    def _hand_over(self, days: list[date]) -> None:
        """Export the CSV file for each day that has new readings since its last export."""
        state_paths = {day: f"{self.folder}/_handed_over/{day}" for day in days}
        states = {
            day: [self.day_files.folder, self.archive.last_batch(day)] for day in days
        }
        if stale_days := [
            day
            for day in days
            if files.read_metadata(self.spark, state_paths[day]) != states[day]
        ]:
            self.day_files.write(self.archive.read(stale_days), stale_days)
        for day in stale_days:
            files.write_metadata(self.spark, state_paths[day], states[day])

    def _announce(self, days: list[date]) -> None:
        """Write a day-close notice for each day that does not have one yet."""
        notified_days = set(self.notices.partitions())
        if days_to_notify := [
            day for day in days if day.isoformat() not in notified_days
        ]:
            dates_df = self.spark.tvf.explode(lit(days_to_notify)).toDF("date")
            notices_df = self._addressed(
                pages.build_close_notices(dates_df, self.hours), "notice", "date"
            )
            self.notices.replace_partitions(notices_df, arranged=True)
