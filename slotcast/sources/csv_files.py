"""Read raw CSV files with per-file headers, varying column order and malformed lines.

Spark's CSV reader binds columns by position, so it cannot read differing layouts in one pass.
This module scans the files once as splittable text and tags each line with the column layout
from its file's header. No join or shuffle is needed, regardless of file size.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from io import BufferedReader
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from slotcast.functions.numbers import parse_number
from slotcast.sources import files
from slotcast.sources.table import Table

DOWNLOAD_GLOB = "download*.csv"

# Declared schemas for the two file types: header name -> (column name, data type).
DOWNLOAD_COLUMNS = {
    "Ride": ("ride", "string"),
    "Date/Time": ("date_time", "string"),
    "Wait Time": ("wait_time", "double"),
    "Park": ("park", "string"),
}
WEATHER_COLUMNS = {
    "Date": ("weather_date", "string"),
    "Max Temp": ("max_temp", "double"),
    "Avg Temp": ("avg_temp", "double"),
}

# Possessive quantifiers keep the regex engine from recursing, regardless of line length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_MAX_FILENAME_LENGTH = 200
# Matches the hash in a sanitized filename. The original name is stored in a sidecar file.
_NAME_HASH_PATTERN = re.compile(r"~[0-9a-f]{32}~")

_LAYOUT_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("width", pa.int32()),
        ("places", pa.list_(pa.int32())),
    ]
)
_TAGGED_LINE_SCHEMA = _LAYOUT_SCHEMA.append(pa.field("line", pa.string()))


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'^"|"\z|"(")', "$1")
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_header(line: bytes) -> list[str] | None:
    """Return the column names in a header line, or None if the quoting is malformed."""
    text = (
        line.decode("utf-8-sig", errors="replace").removesuffix("\n").removesuffix("\r")
    )
    if not re.fullmatch(f"(?:(?:{_FIELD_PATTERN}),)++", f"{text},"):
        return None
    fields = re.findall(f"({_FIELD_PATTERN}),", f"{text},")
    return [
        field[1:-1].replace('""', '"') if field[:1] == '"' else field
        for field in fields
    ]


def _read_first_line(path: str) -> bytes:
    fs, fs_path = files.locate_in_task(path)
    with BufferedReader(fs.open_input_stream(fs_path)) as stream:
        return stream.readline()


def _get_original_filename(path: str) -> str:
    """Return a file's original name, which ``unpack_downloads`` may have sanitized."""
    folder, _, name = path.rpartition("/")
    if not _NAME_HASH_PATTERN.search(name):
        return name
    fs, sidecar_path = files.locate_in_task(f"{folder}/.{name}.name")
    try:
        with fs.open_input_stream(sidecar_path) as stream:
            return stream.read().decode()
    except FileNotFoundError:
        return name


def _build_file_layout(path: str, header: bytes, wanted: Sequence[str]) -> dict:
    """Return a file's name, field count and ``wanted`` column positions (-1 if missing)."""
    names = _parse_header(header)
    positions = [names.index(name) if name in (names or ()) else -1 for name in wanted]
    return {
        "source_file": _get_original_filename(path),
        "width": names and len(names),
        "places": positions,
    }


def _tag_lines(
    batches: Iterator[pa.RecordBatch], wanted: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Parse each file's first line as its header and tag the remaining lines with its layout.

    The lines of an input split are contiguous and ordered. Later splits of a large file do not
    contain the header, so it is read directly from the file.
    """
    current_split, layout = None, None
    for batch in batches:
        paths, offsets, lines = batch.columns
        change_masks = [
            pc.not_equal(column[1:], column[:-1]) for column in (paths, offsets)
        ]
        boundaries = [
            0,
            *(np.flatnonzero(pc.or_(*change_masks)) + 1).tolist(),
            len(batch),
        ]
        layouts, is_record = [], np.ones(len(batch), bool)
        for start in boundaries[:-1]:
            path, offset = split = unquote(paths[start].as_py()), offsets[start].as_py()
            if split != current_split:
                header = (
                    _read_first_line(path)
                    if offset
                    else lines[start].as_buffer().to_pybytes()
                )
                current_split, layout, is_record[start] = (
                    split,
                    _build_file_layout(path, header, wanted),
                    offset > 0,
                )
            layouts.append(layout)
        layout_indices = np.repeat(np.arange(len(layouts)), np.diff(boundaries))[
            is_record
        ]
        tags = pa.RecordBatch.from_pylist(layouts, _LAYOUT_SCHEMA).take(layout_indices)
        yield tags.append_column("line", lines.filter(is_record))


def read_csv_by_header(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    glob_pattern: str,
    columns: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Read the CSV files that match ``glob_pattern``, in batch or streaming mode.

    Return the declared columns plus ``source_file``, ``line`` and ``reason``. Headers and blank
    lines are skipped. Malformed lines have a rejection reason and nulls in the declared columns.
    Spark generator expressions ensure each line is split once, regardless of downstream filters.
    """
    text_df = (
        reader.option("pathGlobFilter", glob_pattern).option("lineSep", "\n").text(path)
    )
    tagged_df = text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).mapInArrow(
        partial(_tag_lines, wanted=list(columns)),
        from_arrow_schema(_TAGGED_LINE_SCHEMA),
    )
    fields = col("fields")
    reason = when(fields.isNull(), "broken_quoting").when(
        ~size(fields).eqNullSafe(col("width")), "field_count"
    )
    records_df = (
        tagged_df.where(~col("line").isin("", "\r"))
        .withColumn("line", regexp_replace("line", r"\r\z", ""))
        .withColumn("fields", explode(array(_split_fields(col("line")))))
        .withColumn("reason", reason)
    )
    column_names = [name for name, _ in columns.values()]
    field_exprs = [
        when(col("reason").isNull(), get(fields, col("places")[index])).alias(name)
        for index, name in enumerate(column_names)
    ]
    numeric_columns = [name for name, dtype in columns.values() if dtype == "double"]
    return (
        records_df.select(
            inline(array(struct(*field_exprs))), "source_file", "line", "reason"
        )
        .withColumns({name: _unquote(col(name)) for name in column_names})
        .withColumns({name: parse_number(col(name)) for name in numeric_columns})
    )


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read all download files in a folder, using the ``wait_readings`` column names."""
    return read_csv_by_header(spark.read, folder, DOWNLOAD_GLOB, DOWNLOAD_COLUMNS)


def read_weather_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a weather CSV file or folder, using the ``daily_weather`` column names."""
    return read_csv_by_header(spark.read, path, "*", WEATHER_COLUMNS)


def write_weather_file(weather_df: DataFrame, folder: str) -> None:
    """Write the ``daily_weather`` table as CSV with its original header names."""
    schema = ", ".join(
        f"`{header}` {dtype}" for header, (_, dtype) in WEATHER_COLUMNS.items()
    )
    column_to_header = {name: header for header, (name, _) in WEATHER_COLUMNS.items()}
    table = Table(weather_df.sparkSession, folder, schema, format="csv")
    table.overwrite(weather_df.withColumnsRenamed(column_to_header))


def _sanitize_filename(name: str) -> str:
    """Return a portable filename that prevents path traversal, keeping its prefix and suffix."""
    encoded = quote(name, safe=" ()")
    if encoded == name and len(name) <= _MAX_FILENAME_LENGTH and name.strip("."):
        return name
    return f"{encoded[:100]}~{hashlib.sha256(name.encode()).hexdigest()[:32]}~{encoded[-20:]}"


def unpack_downloads(downloads_df: DataFrame, folder: str) -> None:
    """Write each row of the ``download_files`` table to its own file, on the executors.

    Each file is written to a temporary path and renamed once complete, so tasks can be retried
    and a stream can safely watch the folder.
    """
    output_dir = files.make_folder(downloads_df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = files.locate_in_task(output_dir)

        def write_file(name: str, content: bytes | pa.Buffer) -> None:
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as output:
                output.write(content)
            fs.move(temp_path, f"{root}/{name}")

        for batch in batches:
            for name, text in zip(
                batch["file_name"].to_pylist(), batch["csv_text"], strict=True
            ):
                if (safe_name := _sanitize_filename(name)) != name:
                    write_file(f".{safe_name}.name", name.encode())
                write_file(safe_name, text.as_buffer())
            yield batch.select(["file_name"])

    written_df = downloads_df.select("file_name", "csv_text").mapInArrow(
        write_batches, "file_name string"
    )
    written_df.write.format("noop").mode("overwrite").save()
