"""Read WARC archives in parallel by byte range, validating record boundaries as a chain.

A task that starts mid-archive cannot trust the first record it finds, because a payload may embed a
whole archive. Each task therefore only emits links from candidate records to their successors. A
record is valid if and only if it is reachable from the start of its file. Pointer jumping computes
reachability in a number of joins logarithmic in the number of ranges per file.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, size
from pyspark.sql.pandas.types import from_arrow_schema

from slotcast.llm.scratch import store
from slotcast.llm.warc_records import ArchiveRange
from slotcast.runtime import task_count
from slotcast.sources.files import locate_in_task

RANGE_BYTES = 8 << 20

_RANGES_PER_TASK = 16
_BATCH_BYTES = 4 << 20
_LINKS = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("exit", pa.int64()),
        ("end", pa.int64()),
    ]
)
_RECORDS = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file`` and ``length`` of each non-empty ``.warc`` and ``.warc.gz`` at ``path``."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        reader.load(path)
        .select(col("path").alias("file"), "length")
        .where("length > 0")
    )


def read_warc(
    spark: SparkSession,
    path: str,
    range_bytes: int = RANGE_BYTES,
    salvage: bool = False,
) -> DataFrame:
    """Read the archives at ``path`` into a DataFrame with one row per record.

    The columns are ``file``, ``offset``, the header ``fields`` keyed by lower-case name, and
    ``payload``. Empty files and directories yield no rows. Raises ValueError if a record chain ends
    before its file does; with ``salvage``, the records before the corruption are returned instead.
    """
    files = list_archives(spark, path)
    starts = sequence(
        lit(0).cast("long"), col("length") - 1, lit(range_bytes).cast("long")
    )
    total_ranges, max_ranges = (
        n or 1 for n in files.agg(F.sum(size(starts)), F.max(size(starts))).first()
    )
    num_tasks = max(
        min(total_ranges, task_count(spark)), total_ranges // _RANGES_PER_TASK
    )
    ranges = files.select("file", "length", explode(starts).alias("start"))
    ranges = ranges.select("file", "start", least(ranges.start + range_bytes, "length"))

    links = store(
        ranges.repartition(num_tasks).mapInArrow(
            _find_candidate_links, from_arrow_schema(_LINKS)
        )
    )
    entries = _find_reachable_links(links, max_ranges)
    if not salvage:
        _validate_chains(files, entries)
    return entries.repartition(num_tasks).mapInArrow(
        _read_records, from_arrow_schema(_RECORDS)
    )


def _find_candidate_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each candidate to its ``exit``, the offset where its chain leaves the range or ends."""
    for batch in batches:
        for file, start, end in zip(*batch.to_pydict().values()):
            fs, path = locate_in_task(file)
            with fs.open_input_file(path) as source:
                exits = ArchiveRange(source, start, end).candidates()
            for offset in reversed(exits):
                exits[offset] = exits.get(exits[offset], exits[offset])
            columns = [
                [file] * len(exits),
                list(exits),
                list(exits.values()),
                [end] * len(exits),
            ]
            yield pa.record_batch(columns, schema=_LINKS)


def _find_reachable_links(links: DataFrame, max_ranges: int) -> DataFrame:
    """Return the links through which each file's valid record chain enters its ranges.

    After iteration k, the first 2^k entry points are known and every pointer spans 2^k ranges.
    """
    join_keys = ["file", "offset"]
    reachable = links.where(col("offset") == 0)
    # A candidate can only be an entry point if some exit points to it.
    targets = links.select("file", col("exit").alias("offset")).distinct()
    entries = store(reachable.union(links.join(targets, join_keys, "semi")))
    reachable = reachable.select(*join_keys)
    pointers = entries.select(*join_keys, col("exit").alias("to"))
    for iteration in range((max_ranges - 1).bit_length()):
        if iteration:
            doubled = pointers.join(
                pointers.toDF("file", "to", "beyond"), ["file", "to"]
            )
            pointers = store(doubled.select(*join_keys, col("beyond").alias("to")))
        reachable = store(
            reachable.union(
                pointers.join(reachable, join_keys, "semi").select("file", "to")
            )
        )
    return entries.join(reachable, join_keys, "semi")


def _validate_chains(files: DataFrame, entries: DataFrame) -> None:
    chain_ends = entries.groupBy("file").agg(F.max("exit").alias("exit"))
    joined = files.join(chain_ends, "file", "left").fillna({"exit": 0})
    if corrupt := joined.where(col("exit") != col("length")).first():
        raise ValueError(
            f"{corrupt.file} holds no well-formed record at byte {corrupt.exit}"
        )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        fs, path = locate_in_task(entry["file"])
        with fs.open_input_file(path) as source:
            offset, rows, buffered_bytes = entry["offset"], [], 0
            archive = ArchiveRange(source, offset, entry["end"])
            while offset < entry["exit"]:
                record, next_offset = archive.record(offset)
                rows.append(
                    (entry["file"], offset, list(record.fields.items()), record.payload)
                )
                offset, buffered_bytes = (
                    next_offset,
                    buffered_bytes + len(record.block) + 1024,
                )
                if buffered_bytes >= _BATCH_BYTES or offset == entry["exit"]:
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORDS)
                    rows, buffered_bytes = [], 0
