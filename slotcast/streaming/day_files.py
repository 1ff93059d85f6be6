"""Export live readings as one dated CSV file per monitored day.

Spark sorts and formats the readings in parallel across range partitions. Only the final step needs
a single writer per file, which concatenates the part files byte for byte.
"""

import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, hour, lit, minute, nullif, second
from pyspark.sql.types import StructType

from slotcast.runtime import create_scratch_folder, scratch_scope
from slotcast.sources import files
from slotcast.sources.table import READ_OPTIONS, WRITE_OPTIONS

# Filename template and schema for the daily CSV files.
FILENAME_TEMPLATE = "wait_time_{}.csv"
SCHEMA = "ride string, date date, time string, Wait_time double, daily_average double"

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*[.-]c(\d+)\.csv")


@dataclass(frozen=True)
class DailyCsvFiles:
    """Reader and writer for the daily CSV files in a folder."""

    spark: SparkSession
    folder: str

    def write(self, readings_df: DataFrame, days: Sequence[date]) -> None:
        """Write one file per date in ``days`` with all its readings, sorted by ascending time.

        Each file is written to a temporary path and then renamed, replacing any existing file.
        """
        columns = StructType.fromDDL(SCHEMA).names
        time = format_string("%02d:%02d:%02d", hour("ts"), minute("ts"), second("ts"))
        ride = nullif("ride", lit(""))
        records_df = readings_df.select(
            "date", ride, "date", time, "wait", "daily_average"
        )
        sorted_df = records_df.toDF("day", *columns).orderBy(
            "day", "time", "ride", *columns[-2:]
        )
        with scratch_scope(self.spark):
            parts_dir = files.make_folder(
                self.spark, create_scratch_folder(self.spark, "day-pieces")
            )
            writer = sorted_df.write.options(**WRITE_OPTIONS["csv"]).partitionBy("day")
            writer.csv(parts_dir, mode="append", header=False, compression="none")
            output_dir = files.make_folder(self.spark, self.folder)
            merge_parts = partial(
                _merge_part_files, days, parts_dir, output_dir, ",".join(columns)
            )
            tasks_df = self.spark.range(len(days), numPartitions=len(days))
            tasks_df.mapInArrow(merge_parts, tasks_df.schema).collect()

    def read(self) -> DataFrame:
        """Read all daily files, adding a ``file_name`` column."""
        reader = self.spark.read.schema(SCHEMA).options(**READ_OPTIONS["csv"])
        records_df = reader.csv(
            self.folder, pathGlobFilter=FILENAME_TEMPLATE.format("*")
        )
        return records_df.select("_metadata.file_name", *records_df.columns)


def _merge_part_files(
    days: Sequence[date],
    pieces: str,
    target: str,
    header: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (source_fs, parts_dir), (target_fs, output_dir) = map(
        files.locate_in_task, (pieces, target)
    )
    for batch in batches:
        for day in (days[index] for index in batch["id"].to_pylist()):
            file_infos = source_fs.get_file_info(FileSelector(f"{parts_dir}/day={day}"))
            matches = (
                (_PART_FILE_PATTERN.fullmatch(info.base_name), info.path)
                for info in file_infos
            )
            part_files = [
                (*map(int, match.groups()), path) for match, path in matches if match
            ]
            temp_path = f"{output_dir}/.{uuid.uuid4().hex}.open"
            with target_fs.open_output_stream(temp_path) as output:
                output.write(f"{header}\n".encode())
                for *_, path in sorted(part_files):
                    with source_fs.open_input_stream(path) as part_stream:
                        shutil.copyfileobj(part_stream, output)
            target_fs.move(temp_path, f"{output_dir}/{FILENAME_TEMPLATE.format(day)}")
        yield batch
