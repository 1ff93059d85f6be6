"""Exactly-once sinks for streams with duplicate or arbitrarily late rows.

A watermark would drop late rows, and without one state would grow unbounded, so the streams keep no
state in Spark. Instead, each micro-batch is applied to stored tables, reading only the affected
partitions. Writes are idempotent, so replaying a batch after a restart changes nothing.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays
from pyspark.sql.streaming import DataStreamReader

from slotcast.runtime import scratch_scope, run_concurrently
from slotcast.sources.table import BY_DATE, Layout, Table

# Approximate input size per micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30
# Interval between tick callbacks while a streaming query is running.
TICK_SECONDS = 1
# Compaction skips dates with at most this many batch partitions, so a late row avoids a rewrite.
FEW_FOLDERS = 4


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of its modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def run_micro_batches(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    on_tick: Callable[[], object] = lambda: None,
) -> None:
    """Run ``process_batch`` on all available input, or continuously at trigger interval ``every``.

    Spark runs no batch without input, so ``on_tick`` is called between batches, even when idle.
    The checkpoint is stored in ``folder``, alongside the tables that depend on its batch IDs.
    """
    lock = Lock()

    def process_batch_with_lock(batch_df: DataFrame, batch_id: int) -> None:
        with lock, scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", f"{folder}/_checkpoint")
    query = writer.trigger(**trigger).foreachBatch(process_batch_with_lock).start()
    try:
        while not query.awaitTermination(TICK_SECONDS):
            with lock:
                on_tick()
    finally:
        query.stop()


def materialize_batch(
    spark: SparkSession, folder: str, name: str, rows: DataFrame
) -> DataFrame:
    """Materialize a micro-batch for reuse in a staging table that the next batch overwrites."""
    staging_table = Table(
        spark, f"{folder}/_batch/{name}", rows.schema.toNullable().toDDL()
    )
    staging_table.overwrite(rows)
    return staging_table.read()


class AppendOnlyTable:
    """An append-only table, partitioned by ``date`` and deduplicated on ``key``.

    Each micro-batch writes its own partition under a date, so a replay overwrites its first attempt.
    Duplicates share a date, so deduplication only scans the batch's own dates and key range.
    Text formats do not support data skipping, so CSV and JSON tables also store keys in Parquet.

    Compaction merges a date's partitions up to batch n into one with batch ID -n - 1. That ID sorts
    before every real batch, so a replayed batch sees its rows as already written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        format: str = "parquet",
    ) -> None:
        self.key = key
        layout = BY_DATE.then(Layout("batch"))
        self.table = self.keys = Table(
            spark, path, f"{schema}, batch bigint", layout, format
        )
        if format != "parquet":
            key_schema = f"{key} bigint, date date, batch bigint"
            self.keys = Table(spark, f"{path}_keys", key_schema, layout)
        self._merged = Table(
            spark, f"{path}/_compaction/rows", self.table.schema, BY_DATE
        )

    def record(
        self,
        rows: DataFrame,
        batch_id: int,
        dates: Sequence[date],
        key_range: tuple[int, int],
    ) -> DataFrame:
        """Append and return new rows. ``rows`` must fall within ``dates`` and ``key_range``."""
        self._finish_compaction()
        is_duplicate_candidate = (col("batch") < batch_id) & col(self.key).between(
            *key_range
        )
        existing_keys_df = (
            self.keys.read(dates).filter(is_duplicate_candidate).select(self.key)
        )
        batch_df = rows.withColumn("batch", lit(batch_id)).select(self.table.columns)
        new_df = batch_df.distinct().join(existing_keys_df, self.key, "left_anti")
        writes = [lambda: self.table.replace_partitions(new_df)]
        if self.keys is not self.table:
            # Duplicates in the key table are harmless, so skip deduplication.
            writes.append(lambda: self.keys.replace_partitions(batch_df))
        run_concurrently(rows.sparkSession, *writes)
        return self.table.read([(day, batch_id) for day in dates]).drop("batch")

    def compact(self, dates: Iterable[date]) -> None:
        """Compact each of the given dates that has more than ``FEW_FOLDERS`` batch partitions.

        Rows are written to a staging table first, which serves reads for those dates until they
        are moved into place. If the move is interrupted, the next write completes it.
        """
        self._finish_compaction()
        partition_counts = {
            day: len(self.keys.partition(day).partitions()) for day in dates
        }
        if days_to_compact := [
            day for day, count in partition_counts.items() if count > FEW_FOLDERS
        ]:
            batch_ids = lit([~self.last_batch(day) for day in days_to_compact]).cast(
                "array<bigint>"
            )
            batch_id = map_from_arrays(lit(days_to_compact), batch_ids)[col("date")]
            self._merged.overwrite(
                self.table.read(days_to_compact).withColumn("batch", batch_id)
            )
            self._finish_compaction()

    def last_batch(self, day: date) -> int:
        """Return the ID of the latest micro-batch that added rows for ``day``."""
        self._finish_compaction()
        return max(max(n, ~n) for n in map(int, self.table.partition(day).partitions()))

    def dates(self) -> list[date]:
        """Return the dates that have rows, in ascending order."""
        return sorted(
            map(date.fromisoformat, {*self.table.partitions(), *self._moving()})
        )

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given dates."""
        if not (staged_dates := self._moving()):
            return self.table.read(dates).drop("batch")
        requested_dates = set(map(str, self.dates() if dates is None else dates))
        committed_df = self.table.read(requested_dates - staged_dates)
        return committed_df.union(
            self._merged.read(requested_dates & staged_dates)
        ).drop("batch")

    def _moving(self) -> set[str]:
        return set(self._merged.partitions()) if self._merged.awaits("move") else set()

    def _finish_compaction(self) -> None:
        if staged_dates := self._moving():
            for day in sorted(staged_dates):
                for table in dict.fromkeys([self.table, self.keys]):
                    table.partition(day).overwrite(self._merged.read([day]))
            self._merged.done("move")


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A stored aggregate grouped by ``keys`` and updated exactly once per micro-batch.

    Incoming rows use the table's schema, and ``combine`` aggregates them to one row per key.
    The ``batch`` column holds the last batch ID merged into each row, so replays are skipped.
    """

    table: Table
    keys: Sequence[str]
    combine: Sequence[Column]

    def fold(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the aggregate."""
        batch_df = rows.withColumn("batch", lit(batch_id).cast("long")).select(
            self.table.columns
        )

        def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            applied_df = existing_df.filter(col("batch") >= batch_id)
            combined_df = existing_df.unionByName(
                updates_df.join(applied_df, list(self.keys), "left_anti")
            )
            return combined_df.groupBy(*self.keys).agg(
                *self.combine, F.max("batch").alias("batch")
            )

        self.table.upsert(batch_df, merge)


def build_sum_aggregations(*names: str) -> list[Column]:
    """Return ``combine`` expressions that sum each of the named columns."""
    return [F.sum(name).alias(name) for name in names]
