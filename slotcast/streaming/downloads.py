"""Ingest download files as they land and maintain the maximum wait per ride and slot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    unbase64,
)

from slotcast.functions.times import to_calendar_date
from slotcast.operators.readings import validate_lines, aggregate_slots, with_slot
from slotcast.runtime import run_concurrently
from slotcast.sources import files
from slotcast.sources.csv_files import (
    DOWNLOAD_COLUMNS,
    DOWNLOAD_GLOB,
    read_csv_by_header,
)
from slotcast.sources.table import Layout, Table
from slotcast.sources.warehouse import Warehouse
from slotcast.streaming.sinks import (
    IncrementalAggregateTable,
    create_file_stream_reader,
    run_micro_batches,
    materialize_batch,
    build_sum_aggregations,
)

_QUARANTINE_SCHEMA = "source_file string, line string, reason string, batch bigint"


class DownloadSlotsJob:
    """A resumable streaming job that stores its slots, quarantine and checkpoint in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.store = Warehouse(spark, folder)
        self.quarantine = self.store.table(
            "quarantine", _QUARANTINE_SCHEMA, Layout("batch")
        )

    @property
    def slots(self) -> Table:
        """The slots table, partitioned by month and ride bucket to limit rewrites per file."""
        return self.store.download_slots

    def run(
        self, landing: str, files_per_batch: int | None = None, every: str | None = None
    ) -> None:
        """Ingest all unprocessed download files in ``landing``."""
        self.store.finish_split()
        reader = create_file_stream_reader(self.spark, files_per_batch)
        lines_df = read_csv_by_header(reader, landing, DOWNLOAD_GLOB, DOWNLOAD_COLUMNS)
        run_micro_batches(lines_df, self.folder, self._apply, every)

    def read(self) -> DataFrame:
        """Return the maximum wait and source file count for each ride and slot."""
        return self.slots.read().select("ride", "ts", "wait", "n_files")

    def _apply(self, lines_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Files never span batches, so file counts are additive."""
        validated_df = materialize_batch(
            self.spark, self.folder, "lines", validate_lines(lines_df)
        )
        self.store.size_for(self._rides_so_far(validated_df))
        is_valid = col("reason").isNull()
        rejected_df = validated_df.filter(~is_valid).withColumn("batch", lit(batch_id))
        file_slots_df = aggregate_slots(
            with_slot(validated_df.filter(is_valid)), "source_file"
        ).withColumns({"date": to_calendar_date(col("ts")), "n_files": lit(1)})
        aggregations = [F.max("wait").alias("wait"), *build_sum_aggregations("n_files")]
        aggregate_table = IncrementalAggregateTable(
            self.slots, ["ride", "ts", "date"], aggregations
        )
        run_concurrently(
            self.spark,
            lambda: aggregate_table.fold(file_slots_df, batch_id),
            lambda: self.quarantine.replace_partitions(rejected_df),
        )

    def _rides_so_far(self, lines_df: DataFrame) -> int:
        """Estimate distinct rides across batches with HyperLogLog. Replays are idempotent."""
        sketch_path = f"{self.folder}/_ride_sketch"
        rides_df = lines_df.select("ride")
        sketch = hll_sketch_agg("ride")
        if encoded_sketch := files.read_metadata(self.spark, sketch_path):
            sketch = hll_union(sketch, unbase64(lit(encoded_sketch)))
        else:
            rides_df = rides_df.union(self.slots.read().select("ride"))
        ride_count, encoded_sketch = rides_df.agg(
            hll_sketch_estimate(sketch), base64(sketch)
        ).first()
        files.write_metadata(self.spark, sketch_path, encoded_sketch)
        return ride_count
