"""Store pages in WARC archives, deduplicating identical payloads with revisit records."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, struct

from slotcast.llm.batches import limit_arrow_batch_size, slice_batches
from slotcast.llm.scratch import store
from slotcast.llm.sieves import look_up_sparse
from slotcast.llm.warc_reader import list_archives
from slotcast.llm.warc_records import MAX_RECORD_BYTES, serialize_record
from slotcast.runtime import join_lookup
from slotcast.sources import files

# Below this size, a payload takes no more space than a reference to it would.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, one archive per partition.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is written as a response and the rest as revisits. Only digests are shuffled to find them. If
    there are too many duplicate digests to broadcast, candidate pages are shuffled too, and above
    about 20 million, all pages are. Null HTML is written as empty and a null URL as
    ``about:blank``. URLs may be any length; spaces and control characters are escaped. A page
    without an id is always a response, and duplicate rows are all written.

    Files are renamed into place once complete, so task retries leave no partial or duplicate
    archives. ``folder`` must not already contain archives.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    output_dir = files.make_folder(spark, folder)
    if list_archives(spark, folder).inputFiles():
        raise FileExistsError(f"{folder} already holds archives")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumn("digest", sha2("payload", 256))
    groups = rows.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    groups = groups.agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("latest")
    )
    duplicate_digests = store(
        groups.filter(col("original") < col("latest")).drop("latest")
    )

    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_partition, folder=output_dir, date=date, compress=compress)
    written_files = look_up_sparse(rows, duplicate_digests, "digest").mapInArrow(
        write, "file string"
    )
    written_files.write.format("noop").mode("overwrite").save()


def resolve_archived_pages(records: DataFrame, **payload_exprs: Column) -> DataFrame:
    """Return one row per response or revisit in ``records``, with revisits resolved.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page)
    and the named expressions over the full ``payload`` (by default, the payload itself). These are
    evaluated before the join so that only their results are shuffled. A revisit whose response is
    missing gets nulls. Revisits of heavily duplicated pages are salted, and responses are never
    broadcast.
    """
    payload_exprs = payload_exprs or {"payload": col("payload")}
    fields = col("fields")
    parsed = records.filter(fields["warc-type"].isin("response", "revisit")).select(
        fields["warc-page-id"].try_cast("long").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-type"].alias("record_type"),
        coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias("holder"),
        struct(*(expr.alias(name) for name, expr in payload_exprs.items())).alias(
            "content"
        ),
    )
    parsed = store(parsed)
    is_response = col("record_type") == "response"
    responses = parsed.filter(is_response)
    revisits = parsed.filter(~is_response)
    referenced = responses.join(revisits.select("holder").distinct(), "holder").groupBy(
        "holder"
    )
    originals = referenced.agg(
        F.min("page_id").alias("refers_to"), F.min("content").alias("content")
    )
    revisit_metadata = revisits.drop("content")
    resolved = join_lookup(
        revisit_metadata, store(originals), "holder", "left", MAX_RECORD_BYTES
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select("page_id", "url", "record_type", "refers_to", "content.*")


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    filename = f"part-{partition_id:05d}.warc{'.gz' * compress}"
    fs, output_dir = files.locate_in_task(folder)
    temp_path = f"{output_dir}/.{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for index, page in enumerate(chain([first_page], pages)):
            archive.write(
                serialize_record(
                    *_build_record(page, date, f"{partition_id}/{index}"), compress
                )
            )
    fs.move(temp_path, f"{output_dir}/{filename}")
    yield pa.record_batch({"file": [filename]})


def _build_record(page: dict, date: str, fallback_id: str) -> tuple[dict, bytes]:
    page_id = page["page_id"]
    original_id = page["original"]
    digest = page["digest"]
    is_revisit = None not in (page_id, original_id) and page_id != original_id
    url = _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            fallback_id if page_id is None else page_id, digest, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest, date) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    header = _HTTP_HEADER % len(page["payload"]) + b"\r\n\r\n"
    return fields, header if is_revisit else header + page["payload"]


def _record_id(page_id: int | str, digest: str, date: str) -> str:
    """Build a deterministic record ID, so any task can reference a record written by another."""
    seed = hashlib.sha1(f"{page_id} {digest} {date}".encode()).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=seed[:16], version=5)}>"
