"""A document-sharded inverted index, stored as a table with one row per shard and term.

A shard is a contiguous range of documents within one partition, so indexing needs no shuffle.
Its row with a null ``term`` lists its documents. Every other row is a posting list: varint-encoded
pairs of document gap and term frequency, in blocks that decompress independently.

Each block stores its maximum term frequency and minimum ratio of document length to term frequency.
These bound its scores under any corpus statistics, so the index can be built in a single scan.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from slotcast.llm.batches import (
    positions_within_runs,
    find_run_boundaries,
    slice_batches,
    to_utf8_bytes,
)
from slotcast.llm.words import ALPHANUMERIC

BLOCK_POSTINGS = 64
# Approximate shard size, measured as indexed words plus documents.
SHARD_WORDS = 2_000_000

POSTING_LISTS_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("term", pa.binary()),
        ("df", pa.int32()),
        ("last_docs", pa.list_(pa.int32())),
        ("block_bytes", pa.list_(pa.int32())),
        ("most_tf", pa.list_(pa.int32())),
        ("least_spacing", pa.list_(pa.int32())),
        ("postings", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())),
    ]
)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms as bytes, with the row index of each. Null texts produce no terms."""
    normalized = pa.array(
        [text.translate(ALPHANUMERIC) for text in to_utf8_bytes(texts)], pa.binary()
    )
    term_lists = pc.split_pattern(normalized, b" ")
    terms = term_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(terms), 0)
    return (
        terms.filter(is_nonempty),
        term_lists.value_parent_indices().filter(is_nonempty).to_numpy(),
    )


def index_partition(
    batches: Iterable[pa.RecordBatch], vocabulary: pa.Array | None, shard_words: int
) -> Iterator[pa.RecordBatch]:
    """Build shards from ``id`` and ``text`` rows, indexing only ``vocabulary`` terms if given."""
    shard_id = TaskContext.get().partitionId() << 32
    buffered = []
    shard_size = 0
    for batch in slice_batches(batches, "text"):
        terms, row_indices = split_terms(batch.column("text"))
        doc_lengths = np.bincount(row_indices, minlength=batch.num_rows)
        if vocabulary is not None:
            match_indices = pc.indices_nonzero(pc.is_in(terms, vocabulary)).to_numpy()
            terms = terms.take(match_indices)
            row_indices = row_indices[match_indices]
        indexed_counts = np.bincount(row_indices, minlength=batch.num_rows)
        doc_stats = np.stack(
            [batch.column("id").to_numpy(), doc_lengths, indexed_counts]
        )[:, doc_lengths > 0]
        buffered.append((terms, doc_stats))
        shard_size += len(terms) + batch.num_rows
        if shard_size >= shard_words:
            yield from _build_shard_rows(shard_id, buffered)
            shard_id = shard_id + 1
            buffered = []
            shard_size = 0
    if buffered:
        yield from _build_shard_rows(shard_id, buffered)


def _build_shard_rows(
    shard_id: int, buffered: list[tuple[pa.Array, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    doc_ids, doc_lengths, indexed_counts = np.hstack(
        [doc_stats for _, doc_stats in buffered]
    )
    yield _rows(shard_id, doc_ids=[doc_ids], doc_lengths=[doc_lengths])
    encoded_terms = pa.concat_arrays(
        [terms for terms, _ in buffered]
    ).dictionary_encode()
    if not len(encoded_terms):
        return
    term_doc_keys = encoded_terms.indices.to_numpy().astype(np.int64) * len(doc_ids)
    term_doc_keys += np.repeat(np.arange(len(doc_ids)), indexed_counts)
    term_doc_keys.sort()
    run_bounds = find_run_boundaries(term_doc_keys)
    (term_ids, doc_indices), tf = np.divmod(
        term_doc_keys[run_bounds[:-1]], len(doc_ids)
    ), np.diff(run_bounds)

    list_bounds = find_run_boundaries(term_ids)
    block_starts = np.flatnonzero(
        positions_within_runs(np.diff(list_bounds)) % BLOCK_POSTINGS == 0
    )
    block_bounds = np.append(block_starts, len(doc_indices))
    gaps = np.diff(doc_indices, prepend=0)
    gaps[block_starts] = doc_indices[block_starts]
    data, offsets = encode_varints(np.column_stack([gaps, tf]).astype(np.int32).ravel())

    def group_by_term(block_values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(block_bounds, list_bounds), block_values.astype(np.int32)
        )

    buffers = [None, pa.py_buffer(offsets[2 * list_bounds]), pa.py_buffer(data)]
    yield _rows(
        shard_id,
        term=encoded_terms.dictionary,
        df=np.diff(list_bounds).astype(np.int32),
        last_docs=group_by_term(doc_indices[block_bounds[1:] - 1]),
        block_bytes=group_by_term(np.diff(offsets[2 * block_bounds])),
        most_tf=group_by_term(np.maximum.reduceat(tf, block_starts)),
        least_spacing=group_by_term(
            np.minimum.reduceat(doc_lengths[doc_indices] // tf, block_starts)
        ),
        postings=pa.Array.from_buffers(pa.binary(), len(list_bounds) - 1, buffers),
    )


def _rows(shard_id: int, **columns: object) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    columns["shard"] = np.full(num_rows, shard_id)
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in POSTING_LISTS_SCHEMA
    ]
    return pa.record_batch(arrays, schema=POSTING_LISTS_SCHEMA)


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode varints: seven bits per byte, low bits first, high bit set on all but the last byte.

    Returns the encoded bytes and each value's start offset. The final offset is the total size.
    """
    sizes = np.ones(len(values), np.uint8)
    for byte_index in range(1, 5):
        sizes += values >= 1 << 7 * byte_index
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    data = np.empty(offsets[-1], np.uint8)
    for byte_index in range(sizes.max(initial=0)):
        mask = sizes > byte_index
        continuation_bits = (sizes[mask] > byte_index + 1).view(np.uint8) << 7
        data[offsets[:-1][mask] + byte_index] = (
            values[mask] >> 7 * byte_index & 127 | continuation_bits
        )
    return data, offsets


def decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``encode_varints`` output, returning the values and their last-byte offsets."""
    last_offsets = np.flatnonzero(data < 128)
    values = data[last_offsets].astype(np.int64)
    # Index -1 wraps around to the final byte, whose continuation bit is never set.
    pending = np.flatnonzero(data[last_offsets - 1] >= 128)
    lookback = 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data[last_offsets[pending] - lookback] & 127
        )
        lookback += 1
        pending = pending[data[last_offsets[pending] - lookback] >= 128]
    return values, last_offsets


class Shard:
    """A subset of one shard's rows, with blocks numbered consecutively across posting lists."""

    def __init__(self, rows: pa.Table) -> None:
        def flatten_column(table: pa.Table, column: str) -> np.ndarray:
            return pc.list_flatten(table[column]).to_numpy().astype(np.int64)

        doc_rows = rows.filter(rows["term"].is_null())
        term_rows = rows.filter(rows["term"].is_valid())
        self.ids = flatten_column(doc_rows, "doc_ids")
        self.lengths = flatten_column(doc_rows, "doc_lengths")
        self.terms = term_rows["term"].combine_chunks()
        block_counts = (
            pc.list_value_length(term_rows["last_docs"]).to_numpy().astype(np.int64)
        )
        self.first_blocks = np.append(0, np.cumsum(block_counts))
        self.most_tf = flatten_column(term_rows, "most_tf")
        self.least_spacing = flatten_column(term_rows, "least_spacing")
        self._keys = np.repeat(
            np.arange(len(block_counts)) << 32, block_counts
        ) + flatten_column(term_rows, "last_docs")
        self._sizes = flatten_column(term_rows, "block_bytes")
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._data = np.frombuffer(
            b"".join(term_rows["postings"].to_pylist()), np.uint8
        )

    def block_at(
        self, list_indices: np.ndarray, doc_indices: np.ndarray | int
    ) -> np.ndarray:
        """Find each list's first block ending at or after a document, or the next list's first."""
        return np.searchsorted(self._keys, (list_indices << 32) + doc_indices)

    def decompress(
        self, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode postings into arrays of index in ``blocks``, document index and term frequency."""
        sizes = self._sizes[blocks]
        block_indices = np.repeat(np.arange(len(blocks)), sizes)
        shifts = self._starts[blocks] - (np.cumsum(sizes) - sizes)
        values, last_offsets = decode_varints(
            self._data[np.arange(len(block_indices)) + shifts[block_indices]]
        )
        block_indices = block_indices[last_offsets[::2]]
        gaps = values[::2]
        cumulative_gaps = np.cumsum(gaps)
        block_bases = (cumulative_gaps - gaps)[
            np.searchsorted(block_indices, np.arange(len(blocks)))
        ]
        return block_indices, cumulative_gaps - block_bases[block_indices], values[1::2]
