"""WARC files round-trip, and records embedded in payloads are ignored. All data is synthetic."""

import gzip
import hashlib

import pytest
from pyspark.sql.functions import col, lit

from slotcast.llm import queries, queries_sql
from slotcast.llm.warc_pages import resolve_archived_pages, write_warc
from slotcast.llm.warc_reader import read_warc
from slotcast.llm.warc_records import serialize_record
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_text, run_sql

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, compressed: bool = False) -> bytes:
    """Serialize a resource record. Gzip uses level 0 so that embedded records appear verbatim."""
    raw = serialize_record({"WARC-Type": "resource"}, block, compress=False)
    return gzip.compress(raw, compresslevel=0) if compressed else raw


@pytest.mark.parametrize(("compressed", "range_bytes"), [(False, 90), (True, 700)])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, compressed, range_bytes):
    embedded_record = record(b"decoy", compressed)
    # Without its last four bytes, an embedded record ends with its parent and links to a real record.
    blocks = [
        embedded_record * 30,
        b"",
        record(b"decoy")[:-4],
        b"WARC/1.1\r\n\x1f\x8b\x08",
        record(embedded_record),
    ]
    blocks += [
        b"WARC/1.0\r\nContent-Length: 99999999\r\n\r\n",
        *(b"%d" % n for n in range(12)),
    ]
    archive = b"".join(record(block, compressed) for block in blocks)
    (tmp_path / f"a 100%.warc{'.gz' * compressed}").write_bytes(archive)
    (tmp_path / "empty.warc").touch()
    rows = read_warc(spark, str(tmp_path), range_bytes).orderBy("offset").collect()
    assert [row.payload for row in rows] == blocks


def test_truncated_archive_raises_unless_salvage_is_enabled(spark, tmp_path):
    valid_bytes = record(b"first") + record(b"second")
    (tmp_path / "cut.warc").write_bytes(
        valid_bytes + record(record(b"decoy") + b"third")[:-6]
    )
    with pytest.raises(
        ValueError, match=f"cut.warc holds no .* at byte {len(valid_bytes)}"
    ):
        read_warc(spark, str(tmp_path))
    salvaged = read_warc(spark, str(tmp_path), salvage=True).collect()
    assert sorted(row.payload for row in salvaged) == [b"first", b"second"]


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip_with_revisits_resolved(spark, tmp_path, compress):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    long_html = generate_text(0, 400_000)
    html_with_record = "\r\n\r\n" + record(b"decoy").decode()
    rows = [
        (7, "u", duplicate_html),
        (3, "u", duplicate_html),
        (3, "u", duplicate_html),
        (9, None, duplicate_html),
    ]
    rows += [
        (None, "u", duplicate_html),
        (1, "a b\r\nWARC-Type: x", short_html),
        (2, "u", short_html),
    ]
    rows += [
        (4, "u", None),
        (5, "u", ""),
        (6, "u", long_html),
        (8, "u", html_with_record),
    ]
    conflicting_cols = dict.fromkeys(["digest", "payload", "original"], lit(0))
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(conflicting_cols)
    write_warc(pages_df, str(tmp_path), compress=compress)

    records_df = read_warc(spark, str(tmp_path), range_bytes=1 << 20)
    actual = resolve_archived_pages(records_df).collect()
    expected = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert sorted(((r.page_id, r.payload) for r in actual), key=repr) == sorted(
        expected, key=repr
    )
    revisits = {
        (r.page_id, r.record_type, r.refers_to)
        for r in actual
        if r.refers_to is not None
    }
    assert revisits == {(7, "revisit", 3), (9, "revisit", 3)}
    assert {row.url for row in actual} == {
        "u",
        "about:blank",
        "a%20b%0D%0AWARC-Type:%20x",
    }

    [revisit] = records_df.filter(col("fields")["warc-page-id"] == "7").collect()
    digest = hashlib.sha256(duplicate_html.encode()).hexdigest()
    assert (revisit.payload, revisit.fields["warc-payload-digest"]) == (
        b"",
        f"sha256:{digest}",
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


@pytest.mark.parametrize("compress", [False, True])
def test_very_long_url_round_trips_with_adjacent_pages(spark, tmp_path, compress):
    rows = [
        (1, "u", "a"),
        (2, "https://a.example/" + "x" * 2_200_000, "b"),
        (3, "u", "c"),
    ]
    write_warc(
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1),
        str(tmp_path),
        compress=compress,
    )
    actual = resolve_archived_pages(
        read_warc(spark, str(tmp_path), range_bytes=1 << 20)
    ).collect()
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in actual) == rows
    )


def test_heavily_duplicated_page_is_written_by_multiple_tasks(
    spark, tmp_path, salted_joins, fixed_partitions
):
    html = lit(generate_text(0, 100)).alias("html")
    pages_df = spark.range(200, numPartitions=8).select("id", lit("u"), html)
    write_warc(pages_df.toDF("page_id", "url", "html"), str(tmp_path))
    assert len(list(tmp_path.glob("*.warc.gz"))) > 2
    actual = (
        resolve_archived_pages(read_warc(spark, str(tmp_path)))
        .orderBy("page_id")
        .collect()
    )
    assert [row.refers_to for row in actual] == [None] + [0] * 199
    assert {row.payload for row in actual} == {generate_text(0, 100).encode()}


def test_unique_pages_are_written_alongside_shuffled_duplicates(
    spark, tmp_path, salted_joins
):
    texts = [generate_text(i % 50, 60) for i in range(60)] + [None]
    rows = [(page_id, "u", html) for page_id, html in enumerate(texts)]
    write_warc(spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2), str(tmp_path))
    actual = (
        resolve_archived_pages(read_warc(spark, str(tmp_path)))
        .orderBy("page_id")
        .collect()
    )
    assert [row.refers_to for row in actual] == [None] * 50 + [*range(10), None]
    assert [row.payload.decode() for row in actual] == [html or "" for html in texts]


def test_empty_input_round_trips(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert resolve_archived_pages(read_warc(spark, str(tmp_path))).collect() == []


def test_query_matches_reference_sql(spark, supplied_tables):
    expected = run_sql(supplied_tables, queries_sql.ARCHIVE_ROUND_TRIPS)
    assert_rows_equal(
        queries.audit_archive_round_trips(spark, supplied_tables), expected
    )
