"""Build word shingle sets per document, using vertical partitioning to find shared shingles.

Shingles are 56-bit hashes, and the hash space is range-partitioned into equal-width fragments. Each
fragment receives its hash range from every document and computes exact document frequencies. For
each document, it returns the shingles shared with other documents and only a count of the rest.
Most documents have too many unshared shingles to be similar to any other.

The most frequent shingles would skew their fragments. An initial scan detects them; they are ranked
using a size-limited broadcast table and partitioned by document instead.

Postings are shuffled as compressed payloads, one per target partition. With very many fragments the
payloads would be tiny, so adjacent fragments share a payload, which a relay stage repartitions.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count_if, desc, inline, when
from pyspark.sql.pandas.types import from_arrow_schema

from slotcast.llm.batches import (
    limit_arrow_batch_size,
    find_run_boundaries,
    slice_batches,
)
from slotcast.llm.scratch import store, store_in_stages
from slotcast.llm.words import NON_SPACE, HashSet, Words, mix
from slotcast.runtime import task_count

# Number of shingle hash ranges in which overlaps are counted.
OVERLAP_FRAGMENTS = 8
# Number of 64-bit words in a set's parity bitmap, which has one bit per hash bucket.
PARITY_WORDS = 8
# Approximate number of (document, shingle) postings a task holds in memory at a time.
POSTINGS_PER_TASK = 1_000_000
# Maximum number of entries (16 bytes each) in the broadcast table of frequent shingles.
MAX_FREQUENT = 500_000
# Maximum number of fragments routed directly, with one task per fragment.
MAX_DIRECT_FRAGMENTS = 8192
# Above that limit, each task processes up to this many fragments sequentially.
FRAGMENTS_PER_TASK = 128

_HASH_BITS = 56
_HASH_MASK = np.uint64((1 << _HASH_BITS) - 1)
_FREQUENT_IN_BLOCK = 16
# Sampling interval in postings, and the sample hits needed to mark a shingle as globally frequent.
_POSTINGS_PER_PROBE, _FREQUENT_IN_PROBES = 4096, 8
# Frequencies are log-quantized into the byte above the hash, with this many levels per doubling.
_LEVELS_PER_DOUBLING = 3
_UNSHARED = np.uint64(0)

_PARCELS = pa.schema([("target", pa.int32()), ("postings", pa.binary())])
_SETS = pa.schema(
    [
        ("id", pa.int64()),
        ("size", pa.int64()),
        ("digest", pa.binary()),
        ("unshared", pa.int64()),
        ("rarest", pa.list_(pa.int64())),
        ("parity", pa.list_(pa.int64())),
        ("segments", pa.list_(pa.list_(pa.int64()))),
    ]
)

Postings = tuple[np.ndarray, np.ndarray]
Partitioner = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _Routes:
    """Routes postings to ``parts`` partitions; groups of ``span`` share a first-stage payload."""

    frequent: Broadcast
    parts: int
    span: int
    tasks: int

    @classmethod
    def of(cls, frequent: Broadcast, postings: int, min_tasks: int) -> "_Routes":
        n_partitions = max(min_tasks, math.ceil(postings / POSTINGS_PER_TASK))
        if n_partitions <= MAX_DIRECT_FRAGMENTS:
            return cls(frequent, n_partitions, 1, n_partitions)
        n_tasks = max(
            min_tasks,
            MAX_DIRECT_FRAGMENTS,
            math.ceil(n_partitions / FRAGMENTS_PER_TASK),
        )
        return cls(frequent, n_partitions, math.isqrt(n_partitions), n_tasks)

    def to_fragment(self, ids: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Return each posting's fragment by shingle hash, or by document for frequent shingles."""
        targets = _hash_range_index(shingles, self.parts)
        hot_indices, _ = HashSet(self.frequent.value[0]).find(shingles)
        targets[hot_indices] = self.to_document(ids[hot_indices], shingles[hot_indices])
        return targets

    def to_document(self, ids: np.ndarray, _: np.ndarray) -> np.ndarray:
        """Return the partition that assembles each posting's document."""
        return _hash_range_index(mix(ids.view(np.uint64)) & _HASH_MASK, self.parts)

    def send(
        self, address: Partitioner, ids: np.ndarray, shingles: np.ndarray
    ) -> pa.RecordBatch:
        """Pack postings by target. The partition ID picks the relay, so retries use the same one."""
        targets = address(ids, shingles)
        if self.span > 1:
            relay = TaskContext.get().partitionId() % self.span
            targets = targets.astype(np.int32) // self.span * self.span + relay
        return _pack_postings(targets, ids, shingles)

    def deliver(self, address: Partitioner, packed_df: DataFrame) -> GroupedData:
        """Shuffle postings packed with the ``address`` partitioner and group them by target."""
        if self.span > 1:
            relay_df = packed_df.repartitionById(
                self.tasks, "target"
            ).sortWithinPartitions("target")
            packed_df = relay_df.mapInArrow(
                partial(_repack_by_target, address=address), packed_df.schema
            )
        return packed_df.repartitionById(self.tasks, "target").groupBy("target")


def build_shingle_sets(
    texts_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Materialize one row per ``id`` whose ``text`` has words, with its shingle set's ``size``.

    The other columns are null unless the set could reach the similarity ``threshold`` with another:

    - ``digest``: a fingerprint that is equal for identical sets.
    - ``unshared``: the number of shingles that occur in no other document.
    - ``rarest``: the prefix of shared shingles, rarest first, that any similar set must overlap.
    - ``parity``: a bitmap of the hash buckets with an odd number of shared shingles.
    - ``segments``: the shared shingles in each of the ``OVERLAP_FRAGMENTS`` hash ranges.
    """
    spark = texts_df.sparkSession
    limit_arrow_batch_size(spark)
    routes = _Routes.of(
        *_broadcast_frequent_shingles(texts_df, width), task_count(spark)
    )
    packed_schema = from_arrow_schema(_PARCELS)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_posting_blocks(_postings(batches, width)):
            yield routes.send(routes.to_fragment, *block)

    def count_frequencies(fragment: pa.Table) -> pa.Table:
        tagged_postings = _count_fragment(fragment, routes.frequent)
        return pa.Table.from_batches(
            [routes.send(routes.to_document, *tagged_postings)]
        )

    def assemble_partition(partition: pa.Table) -> pa.Table:
        return _assemble_sets(partition, threshold)

    def build_count_stage(df: DataFrame) -> DataFrame:
        fragments = routes.deliver(
            routes.to_fragment, df.mapInArrow(emit_postings, packed_schema)
        )
        return fragments.applyInArrow(count_frequencies, packed_schema)

    def build_assembly_stage(tagged_df: DataFrame) -> DataFrame:
        doc_partitions = routes.deliver(routes.to_document, tagged_df)
        return doc_partitions.applyInArrow(assemble_partition, from_arrow_schema(_SETS))

    if routes.span == 1:
        return store(build_assembly_stage(build_count_stage(texts_df)))
    # Relays double the shuffles, so release the count stage's shuffle data before assembly.
    return store_in_stages(texts_df, [build_count_stage, build_assembly_stage])


def _hash_shingles(texts: pa.Array, width: int) -> Postings:
    """Return each shingle's row index and hash. A text under ``width`` words is one shingle."""
    words = Words.of(texts, NON_SPACE)
    ngram_starts, hashes = words.ngrams(width)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < width))
    word_offsets = np.cumsum(words.counts) - words.counts
    phrases = (words.phrase(word_offsets[row], words.counts[row]) for row in short_rows)
    digests = b"".join(
        hashlib.blake2b(phrase, digest_size=8).digest() for phrase in phrases
    )
    hashes = np.concatenate([hashes, np.frombuffer(digests, "<u8")])
    return np.concatenate([words.owners[ngram_starts], short_rows]), hashes & _HASH_MASK


def _postings(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[Postings]:
    for batch in slice_batches(batches, "text"):
        row_indices, hashes = _hash_shingles(batch.column("text"), width)
        yield batch.column("id").to_numpy()[row_indices], hashes


def _iter_posting_blocks(chunks: Iterable[Postings]) -> Iterator[Postings]:
    """Yield a partition's postings in blocks of about ``POSTINGS_PER_TASK``."""
    ids, shingles, n_buffered = [], [], 0
    for doc_ids, hashes in chunks:
        ids.append(doc_ids)
        shingles.append(hashes)
        n_buffered += len(hashes)
        if n_buffered >= POSTINGS_PER_TASK:
            yield np.concatenate(ids), np.concatenate(shingles)
            ids, shingles, n_buffered = [], [], 0
    if n_buffered:
        yield np.concatenate(ids), np.concatenate(shingles)


def _broadcast_frequent_shingles(
    texts_df: DataFrame, width: int
) -> tuple[Broadcast, int]:
    """Return a broadcast of the frequent shingles and their counts, and the total posting count.

    Sampling detects shingles that are rare within each block but occur in very many blocks. Missing
    a frequent shingle only makes a fragment larger and does not affect the result.
    """

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shingles in _iter_posting_blocks(_postings(batches, width)):
            shingles.sort()
            bounds = find_run_boundaries(shingles)
            counts = np.diff(bounds)
            is_candidate = counts >= _FREQUENT_IN_BLOCK
            sample_offset = int(shingles.sum()) % _POSTINGS_PER_PROBE
            sample_indices = np.arange(
                sample_offset, len(shingles), _POSTINGS_PER_PROBE
            )
            is_candidate[np.searchsorted(bounds, sample_indices, side="right") - 1] = (
                True
            )
            hashes = shingles[bounds[:-1][is_candidate]].view(np.int64)
            freqs = counts[is_candidate]
            yield pa.record_batch(
                {"n": [len(shingles)], "found": [hashes], "times": [freqs]}
            )

    blocks_df = store(
        texts_df.mapInArrow(
            find_candidates, "n long, found array<long>, times array<long>"
        )
    )
    by_shingle = blocks_df.select(inline(arrays_zip("found", "times"))).groupBy("found")
    is_hot = col("times") >= _FREQUENT_IN_BLOCK
    hot_count = F.sum(when(is_hot, col("times")).otherwise(0))
    hits = count_if(~is_hot)
    total = hot_count + when(
        hits >= _FREQUENT_IN_PROBES, hits * _POSTINGS_PER_PROBE
    ).otherwise(0)
    ranked_df = (
        by_shingle.agg(total.alias("times"))
        .where("times > 0")
        .orderBy(desc("times"), "found")
    )
    table = ranked_df.limit(MAX_FREQUENT).toArrow().sort_by("found")
    frequent = table["found"].to_numpy().view(np.uint64), table["times"].to_numpy()
    n_postings = blocks_df.agg(F.sum("n")).first()[0] or 0
    return texts_df.sparkSession.sparkContext.broadcast(frequent), n_postings


def _repack_by_target(
    batches: Iterator[pa.RecordBatch], address: Partitioner
) -> Iterator[pa.RecordBatch]:
    """Repack shared payloads into one payload per target partition."""
    payloads = (
        payload for batch in batches for payload in batch["postings"].to_pylist()
    )
    for block in _iter_posting_blocks(
        _unpack_postings([payload]) for payload in payloads
    ):
        yield _pack_postings(address(*block), *block)


def _count_fragment(fragment: pa.Table, frequent: Broadcast) -> Postings:
    """Deduplicate a fragment's postings and tag each with its shingle's frequency."""
    ids, shingles = _unpack_postings(fragment["postings"].to_pylist())
    order = np.lexsort((ids, shingles))
    ids, shingles = ids[order], shingles[order]
    is_distinct = np.append(
        True, (ids[1:] != ids[:-1]) | (shingles[1:] != shingles[:-1])
    )
    ids = ids[is_distinct]
    shingles = shingles[is_distinct]

    bounds = find_run_boundaries(shingles)
    unique_shingles = shingles[bounds[:-1]]
    frequency = np.diff(bounds)
    hot_indices, lookup_indices = HashSet(frequent.value[0]).find(unique_shingles)
    frequency[hot_indices] = frequent.value[1][lookup_indices]
    levels = (np.log2(frequency) * _LEVELS_PER_DOUBLING).astype(np.uint64)
    tagged = np.where(
        frequency > 1, unique_shingles | levels << np.uint64(_HASH_BITS), _UNSHARED
    )
    shingles = np.repeat(tagged, np.diff(bounds))

    # Group the unshared postings and sort them by ID so they compress to almost nothing.
    is_unshared = shingles == _UNSHARED
    ids = np.concatenate([np.sort(ids[is_unshared]), ids[~is_unshared]])
    return ids, np.concatenate([shingles[is_unshared], shingles[~is_unshared]])


def _assemble_sets(partition: pa.Table, threshold: Fraction) -> pa.Table:
    ids, shingles = _unpack_postings(partition["postings"].to_pylist())
    order = np.argsort(ids, kind="stable")
    ids, shingles = ids[order], shingles[order]
    rows = []
    for start, end in pairwise(find_run_boundaries(ids).tolist()):
        row = {"id": int(ids[start]), "size": end - start}
        doc_shingles = shingles[start:end]
        slack = np.count_nonzero(doc_shingles) - math.ceil(threshold * row["size"])
        rows.append(
            row | _build_set_columns(row["id"], doc_shingles, slack)
            if slack >= 0
            else row
        )
    return pa.Table.from_pylist(rows, _SETS)


def _build_set_columns(doc_id: int, shingles: np.ndarray, slack: int) -> dict:
    """Build the columns for a set with ``slack`` more shared shingles than the minimum overlap."""
    shared = np.sort(shingles[shingles != _UNSHARED])
    n_unshared = len(shingles) - len(shared)
    digest_input = b"id %d" % doc_id if n_unshared else b"set " + shared.tobytes()
    hashes = np.sort(shared & _HASH_MASK)
    bucket_counts = np.bincount(
        _hash_range_index(hashes, 64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
    )
    ends = np.cumsum(bucket_counts.reshape(OVERLAP_FRAGMENTS, -1).sum(axis=1)).tolist()
    return {
        "digest": hashlib.blake2b(digest_input, digest_size=16).digest(),
        "unshared": n_unshared,
        "rarest": shared[: slack + 1].view(np.int64),
        "parity": np.packbits(bucket_counts & 1).view(np.int64),
        "segments": [
            hashes[start:end].view(np.int64) for start, end in pairwise([0, *ends])
        ],
    }


def _hash_range_index(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each hash to one of ``n_ranges`` equal-width ranges of the shingle hash space."""
    scaled = (hashes >> np.uint64(_HASH_BITS - 32)) * np.uint64(n_ranges) >> np.uint64(
        32
    )
    return scaled.astype(np.min_scalar_type(n_ranges))


def _pack_postings(
    targets: np.ndarray, ids: np.ndarray, shingles: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per target, transposed into byte planes for better compression."""
    order = np.argsort(targets, kind="stable")
    bounds = find_run_boundaries(targets[order])
    byte_matrix = np.stack([ids.view(np.uint64)[order], shingles[order]], axis=1).view(
        np.uint8
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(byte_matrix[start:end].T.tobytes()) for start, end in pairwise(bounds)
    ]
    return pa.record_batch(
        [targets[order[bounds[:-1]]].astype(np.int32), payloads], schema=_PARCELS
    )


def _unpack_postings(payloads: list[bytes]) -> Postings:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = (np.frombuffer(decompress(payload), np.uint8) for payload in payloads)
    postings = np.concatenate(
        [np.ascontiguousarray(p.reshape(16, -1).T) for p in planes]
    )
    return postings.view(np.int64)[:, 0].copy(), postings.view(np.uint64)[:, 1].copy()
