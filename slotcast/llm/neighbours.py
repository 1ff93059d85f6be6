"""Fingerprint similarity of each document to an edited copy and to an unrelated document.

The two scores help choose a similarity threshold for a given corpus and type of edit. The unrelated
document is the next by descending id. Documents are range-partitioned by id, and each partition
gets one overlap row: the document that follows its last. This shuffles the texts only once and
avoids an unpartitioned window.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    percentile_approx,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from slotcast.llm.batches import slice_batches
from slotcast.llm.fingerprints import Digester, likeness
from slotcast.runtime import task_count

RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def compute_similarity_after_edit(
    docs: DataFrame, edit: Callable[[str, str], str]
) -> DataFrame:
    """Return one ``RESULT_SCHEMA`` row per ``doc_id`` and full ``text``, ignoring other columns.

    ``edit`` receives a document's text and the next document's text. Null texts are treated as
    empty. The order wraps around, so a single document is compared with itself. Null ids sort last,
    and the order of duplicate ids is unspecified.
    """
    docs = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    compare = partial(_compare_neighbours, digester=Digester.fit(docs), edit=edit)
    return _range_partition_with_overlap(docs).mapInArrow(
        compare, from_arrow_schema(RESULT_SCHEMA)
    )


def _range_partition_with_overlap(docs: DataFrame) -> DataFrame:
    """Range-partition by id, sorted descending, with the overlap row (``borrowed``) last."""
    n_partitions = task_count(docs.sparkSession)
    sort_key = coalesce("doc_id", lit(-(2**63)))
    quantiles = [i / n_partitions for i in range(1, n_partitions)]
    boundaries = sorted(
        set(docs.agg(percentile_approx("doc_id", quantiles)).first()[0] or ())
    )
    bucketed = docs.select(
        sort_key.alias("top"), _bisect_boundaries(sort_key, boundaries).alias("range")
    )
    max_ids = sorted(
        max_id for _, max_id in bucketed.groupBy("range").max("top").collect()
    ) or [0]

    overlap_flags = when(sort_key.isin(max_ids), lit([False, True])).otherwise(
        lit([False])
    )
    with_overlap = docs.withColumn("borrowed", explode(overlap_flags))
    partition_id = (
        _bisect_boundaries(sort_key, max_ids[:-1]) + col("borrowed").cast("int")
    ) % len(max_ids)
    partitioned = with_overlap.repartitionById(len(max_ids), partition_id)
    return partitioned.sortWithinPartitions("borrowed", desc("doc_id"))


def _bisect_boundaries(value: Column, boundaries: list[int], offset: int = 0) -> Column:
    """Count the sorted ``boundaries`` below ``value`` using binary search."""
    if not boundaries:
        return lit(offset)
    middle = len(boundaries) // 2
    upper_half = _bisect_boundaries(
        value, boundaries[middle + 1 :], offset + middle + 1
    )
    return when(value > boundaries[middle], upper_half).otherwise(
        _bisect_boundaries(value, boundaries[:middle], offset)
    )


def _compare_neighbours(
    batches: Iterator[pa.RecordBatch],
    digester: Digester,
    edit: Callable[[str, str], str],
) -> Iterator[pa.RecordBatch]:
    carryover: list[dict] = []
    for batch in slice_batches(batches, "text"):
        digests = digester.digest(batch.column("text"))
        docs = carryover + [
            doc | {"digest": d} for doc, d in zip(batch.to_pylist(), digests)
        ]
        carryover = docs[-1:]
        pairs = [
            (doc, next_doc) for doc, next_doc in pairwise(docs) if not doc["borrowed"]
        ]
        edited_texts = [edit(doc["text"], next_doc["text"]) for doc, next_doc in pairs]
        edited_digests = digester.digest(pa.array(edited_texts, pa.string()))
        rows = [
            (
                doc["doc_id"],
                len(doc["text"]),
                hashlib.sha256(edited_text.encode()).hexdigest(),
                doc["digest"],
                edited_digest,
                likeness(doc["digest"], edited_digest),
                likeness(doc["digest"], next_doc["digest"]),
            )
            for (doc, next_doc), edited_text, edited_digest in zip(
                pairs, edited_texts, edited_digests
            )
        ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=RESULT_SCHEMA)
