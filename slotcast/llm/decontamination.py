"""Detect and remove benchmark contamination in training text using a broadcast n-gram index.

Words are runs of digits, letters and any non-ASCII characters, with A-Z lowercased, so matching
ignores ASCII case and punctuation. A window is ``width`` consecutive words of a benchmark item, or
the whole item if it is shorter. Documents are scanned by hash without a shuffle, and every hit is
then verified word for word.

A benchmark too large for one broadcast costs one extra corpus scan, regardless of its size. That
scan extracts the excerpts whose windows pass a Bloom filter, and shards are matched against those.

A null or wordless text has no windows and no hits. Items may be duplicated or share an id. An item
with a null id produces hits but is not listed. Each document row is evaluated independently.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    to_json,
    transform,
    xxhash64,
)

from slotcast.llm.batches import (
    Kernel,
    append_columns,
    find_run_boundaries,
    unique_column_name,
    to_utf8_bytes,
)
from slotcast.llm.scratch import store, store_sequentially
from slotcast.llm.sieves import (
    add_to_bloom_filter,
    create_bloom_filter,
    look_up_sparse,
    might_contain,
)
from slotcast.llm.words import ALPHANUMERIC, HashSet, Words
from slotcast.runtime import NARROW_ROW_BYTES

WINDOW_WORDS = 10
# Larger benchmarks are split into shards with about this much text and broadcast one at a time.
# A shard's broadcast index is roughly five times this size.
SHARD_BYTES = 16 << 20

_HITS_SCHEMA = "spans array<array<long>>, items array<string>"
# Upper bound on the in-memory size of hits relative to their JSON length.
_BYTES_PER_JSON_BYTE = 8
# Approximate number of bytes between window starts in prose.
_BYTES_PER_WINDOW = 6


@dataclass(frozen=True)
class Benchmark:
    """The benchmark items to search for, as a DataFrame with id and text columns."""

    items: DataFrame
    item_id: str = "item_id"
    text: str = "text"
    width: int = WINDOW_WORDS
    shard_bytes: int = SHARD_BYTES

    def shards(self) -> list[DataFrame]:
        """Split the items into shards small enough to broadcast."""
        items = self.items.select(col(self.item_id).cast("string"), col(self.text))
        items = items.toDF("item", "text").dropna(subset="text")
        total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
        num_shards = math.ceil(total_bytes / self.shard_bytes)
        if num_shards == 1:
            return [items]
        shard_id = pmod(xxhash64("item", "text"), lit(num_shards))
        return [items.filter(shard_id == i).distinct() for i in range(num_shards)]


@dataclass
class _ContaminationMatch:
    """A document's matched word spans (end-exclusive) and the matching benchmark item ids."""

    spans: list[Sequence[int]]
    items: set[str]

    def merged_spans(self) -> list[list[int]]:
        merged: list[list[int]] = []
        for start, end in sorted(map(tuple, self.spans)):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        return merged


def with_contamination(
    docs: DataFrame,
    benchmark: Benchmark,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add four columns to the ``keep`` columns (default: all), replacing any with the same names.

    ``n_words`` is the document's word count and ``n_hit`` the number of words in matched windows.
    ``spans`` holds the matched word ranges as [start, end), and ``items`` the sorted matching ids.
    """

    def build_columns(
        _: pa.Array, words: Words, matches: list[_ContaminationMatch]
    ) -> list:
        spans = [match.merged_spans() for match in matches]
        hit_counts = [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ]
        return [
            words.counts,
            hit_counts,
            spans,
            [sorted(match.items) for match in matches],
        ]

    return _scan(
        docs,
        benchmark,
        text,
        f"n_words long, n_hit long, {_HITS_SCHEMA}",
        build_columns,
        keep,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, text: str = "text"
) -> DataFrame:
    """Return the documents with no benchmark hits, with their columns unchanged."""

    def build_columns(
        _: pa.Array, __: Words, matches: list[_ContaminationMatch]
    ) -> list:
        return [[not match.spans for match in matches]]

    clean_col = unique_column_name(docs, "clean")
    return (
        _scan(docs, benchmark, text, f"{clean_col} boolean", build_columns)
        .filter(col(clean_col))
        .drop(clean_col)
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: Benchmark, text: str = "text"
) -> DataFrame:
    """Return all documents with matched spans removed from their text. Null text stays null."""

    def build_columns(
        texts: pa.Array, words: Words, matches: list[_ContaminationMatch]
    ) -> list:
        results = texts.to_pylist()
        doc_offsets = np.cumsum(words.counts) - words.counts
        for row, (source, match) in enumerate(zip(to_utf8_bytes(texts), matches)):
            if match.spans:
                spans = np.array(match.merged_spans()) + doc_offsets[row]
                starts = words.starts[spans[:, 0]] - words.text_starts[row]
                ends = words.ends[spans[:, 1] - 1] - words.text_starts[row]
                clean_parts = (
                    source[start:end] for start, end in zip([0, *ends], [*starts, None])
                )
                results[row] = b"".join(clean_parts).decode()
        return [results]

    cleaned_text_col = unique_column_name(docs, "cut")
    scanned = _scan(docs, benchmark, text, f"{cleaned_text_col} string", build_columns)
    return scanned.withColumn(text, col(cleaned_text_col)).drop(cleaned_text_col)


def _scan(
    docs: DataFrame,
    benchmark: Benchmark,
    text: str,
    schema: str,
    build_columns: Callable[[pa.Array, Words, list[_ContaminationMatch]], list],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Match against the last shard and build columns from its hits and those of prior shards."""
    *prior_shards, last_shard = benchmark.shards()
    index = _broadcast_index(last_shard, benchmark.width)
    if not prior_shards:
        return append_columns(
            docs,
            [text],
            schema,
            _make_search_kernel_factory(index, build_columns),
            keep,
        )
    hits_col = unique_column_name(docs, "known")
    docs = _with_hits(
        docs,
        text,
        _find_hits_by_text(docs.select(text), prior_shards, benchmark.width),
        hits_col,
    )
    return append_columns(
        docs,
        [text, hits_col],
        schema,
        _make_search_kernel_factory(index, build_columns),
        keep,
    ).drop(hits_col)


def _with_hits(docs: DataFrame, text: str, hits: DataFrame, hits_col: str) -> DataFrame:
    """Join each text's stored hits as the struct ``hits_col``, for any number of duplicates."""
    digest_col = unique_column_name(docs, "digest")
    hits = hits.select("digest", struct("spans", "items")).toDF(digest_col, hits_col)
    avg_json_bytes = (
        hits.agg(ceil(avg(octet_length(to_json(hits_col))))).first()[0] or 0
    )
    row_bytes = NARROW_ROW_BYTES + _BYTES_PER_JSON_BYTE * avg_json_bytes
    keyed_docs = docs.withColumn(digest_col, sha2(col(text), 256))
    return look_up_sparse(keyed_docs, hits, digest_col, row_bytes).drop(digest_col)


def _find_hits_by_text(
    texts: DataFrame, shards: list[DataFrame], width: int
) -> DataFrame:
    """Return the ``spans`` and ``items`` of every text with a hit, keyed by its ``digest``."""

    def build_columns(
        _: pa.Array, __: Words, matches: list[_ContaminationMatch]
    ) -> list:
        return [[m.merged_spans() for m in matches], [sorted(m.items) for m in matches]]

    def search_excerpts() -> Iterator[DataFrame]:
        doc_spans = transform(
            "spans", lambda span: transform(span, lambda n: n + col("first"))
        )
        for shard in shards:
            index = _broadcast_index(shard, width)
            kernel_factory = _make_search_kernel_factory(index, build_columns)
            scanned = append_columns(
                excerpts, ["text"], _HITS_SCHEMA, kernel_factory, ["digest", "first"]
            )
            yield scanned.filter(size("spans") > 0).select(
                "digest", doc_spans.alias("spans"), "items"
            )
            index.unpersist()

    excerpts = _extract_candidate_excerpts(texts.toDF("text"), shards, width)
    shard_hits = store_sequentially(search_excerpts())
    agg_exprs = [flatten(collect_list(name)).alias(name) for name in ("spans", "items")]
    return store(shard_hits.groupBy("digest").agg(*agg_exprs))


def _extract_candidate_excerpts(
    texts: DataFrame, shards: list[DataFrame], width: int
) -> DataFrame:
    """Materialize excerpts that cover every possible match with the shards' windows.

    Each excerpt has its document's ``digest``, the index of its ``first`` word in that document,
    and its ``text``. A document's excerpts do not overlap, and duplicate documents share them.
    """
    total_bytes = sum(
        shard.agg(F.sum(octet_length("text"))).first()[0] or 0 for shard in shards
    )
    bloom_filter = create_bloom_filter(total_bytes // _BYTES_PER_WINDOW)
    lengths = set()
    for shard in shards:
        words = Words.of(shard.select("text").toArrow()["text"], ALPHANUMERIC)
        for length, _, hashes in _item_windows(words, width):
            add_to_bloom_filter(bloom_filter, hashes)
            lengths.add(length)
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_excerpts(batch: pa.Array) -> list:
        excerpts = _find_candidate_spans(
            Words.of(batch, ALPHANUMERIC), broadcast_filter.value, lengths
        )
        candidates = zip(to_utf8_bytes(batch), excerpts)
        return [
            [sha256(text).hexdigest() if spans else None for text, spans in candidates],
            excerpts,
        ]

    schema = "digest string, excerpts array<struct<first: long, text: string>>"
    scanned = append_columns(texts, ["text"], schema, lambda: extract_excerpts, keep=[])
    excerpts = store(scanned.select("digest", inline("excerpts")).distinct())
    broadcast_filter.unpersist()
    return excerpts


def _find_candidate_spans(
    words: Words, bloom_filter: np.ndarray, lengths: set[int]
) -> list[list[tuple]]:
    """Merge each text's overlapping Bloom filter hits into (start word index, phrase) pairs."""
    window_ends = np.zeros(len(words.hashes), np.int64)
    for length in sorted(lengths):
        starts, hashes = words.ngrams(length)
        candidate_starts = starts[might_contain(bloom_filter, hashes)]
        window_ends[candidate_starts] = candidate_starts + length
    starts = np.flatnonzero(window_ends)
    ends = np.maximum.accumulate(window_ends[starts])
    bounds = find_run_boundaries(np.cumsum(starts >= np.append(0, ends)[:-1]))
    doc_offsets = np.cumsum(words.counts) - words.counts
    spans = [[] for _ in words.counts]
    for start, end in zip(starts[bounds[:-1]].tolist(), ends[bounds[1:] - 1].tolist()):
        row = words.owners[start]
        spans[row].append(
            (start - int(doc_offsets[row]), words.phrase(start, end - start).decode())
        )
    return spans


def _item_windows(
    words: Words, width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, start word indices, hashes) for each window length among the items."""
    lengths = np.minimum(words.counts, width)
    for length in np.unique(lengths[lengths > 0]).tolist():
        starts, hashes = words.ngrams(length)
        length_mask = lengths[words.owners[starts]] == length
        yield length, starts[length_mask], hashes[length_mask]


def _broadcast_index(shard: DataFrame, width: int) -> Broadcast:
    """Broadcast the sorted hashes per window length, with each window's text offsets and item."""
    items = shard.toArrow()
    words = Words.of(items["text"], ALPHANUMERIC)
    offsets = np.cumsum(np.append(0, words.ends - words.starts + 1))
    windows = {}
    for length, starts, hashes in _item_windows(words, width):
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        locations = offsets[starts], offsets[starts + length] - 1, words.owners[starts]
        windows[length] = hashes, np.stack(locations, axis=1).astype(np.uint32)
    normalized_text = b" ".join(words.data.split())
    return shard.sparkSession.sparkContext.broadcast(
        (windows, normalized_text, items["item"].to_pylist())
    )


def _make_search_kernel_factory(
    index: Broadcast, build_columns: Callable
) -> Callable[[], Kernel]:
    def create_kernel() -> Kernel:
        searcher = _WindowSearcher(*index.value)

        def search(texts: pa.Array, prior_hits: pa.Array | None = None) -> list:
            hits_by_row = (
                [None] * len(texts) if prior_hits is None else prior_hits.to_pylist()
            )
            matches = [
                (
                    _ContaminationMatch(hits["spans"], set(hits["items"]))
                    if hits
                    else _ContaminationMatch([], set())
                )
                for hits in hits_by_row
            ]
            words = Words.of(texts, ALPHANUMERIC)
            for row, start, end, items in searcher.occurrences(words):
                matches[row].spans.append((start, end))
                matches[row].items.update(items - {None})
            return build_columns(texts, words, matches)

        return search

    return create_kernel


class _WindowSearcher:
    def __init__(
        self, windows: dict, normalized_text: bytes, item_ids: list[str | None]
    ) -> None:
        self._windows = windows
        self._spelled = normalized_text
        self._item_ids = item_ids
        self._sets = {
            length: HashSet(hashes) for length, (hashes, _) in windows.items()
        }

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[int, int, int, set[str | None]]]:
        """Yield (row, start word, exclusive end, item ids) for each verified window match."""
        doc_offsets = np.cumsum(words.counts) - words.counts
        items_by_phrase: dict[bytes, set[str | None]] = {}
        for length, (hashes, locations) in self._windows.items():
            positions, ngram_hashes = words.ngrams(length)
            hits, lows = self._sets[length].find(ngram_hashes)
            highs = np.searchsorted(hashes, ngram_hashes[hits], side="right")
            for position, low, high in zip(
                positions[hits].tolist(), lows.tolist(), highs.tolist()
            ):
                phrase = words.phrase(position, length)
                if phrase not in items_by_phrase:
                    items_by_phrase[phrase] = {
                        self._item_ids[item]
                        for start, end, item in locations[low:high].tolist()
                        if self._spelled[start:end] == phrase
                    }
                if items_by_phrase[phrase]:
                    row = int(words.owners[position])
                    start = position - int(doc_offsets[row])
                    yield row, start, start + length, items_by_phrase[phrase]
