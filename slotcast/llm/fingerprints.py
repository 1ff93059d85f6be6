"""Similarity digests from statistically improbable features (Roussev, 2010).

Each window of a text's UTF-8 bytes gets an entropy score and is ranked by how rare that score is in
the corpus. A window is selected as a feature if it is the rarest in enough of its neighbourhoods,
so a passage yields the same features regardless of its position. Features are inserted into a chain
of small Bloom filters, and two chains are compared by their bit overlap in excess of chance.

A null text is treated as empty, and an empty text has a digest with no filters. A text shorter than
a window is a single feature. Duplicate features count once, and ties go to the leftmost window.
"""

import base64
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.batches import (
    append_columns,
    limit_arrow_batch_size,
    positions_within_runs,
    find_run_boundaries,
    slice_batches,
    to_utf8_bytes,
)
from slotcast.llm.words import GOLDEN, hash_spans, mix

# Half the paper's window size and popularity, since web documents are much shorter than disk files.
WINDOW = 32
MIN_POPULARITY = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
TOP_SCORE = 1000

_PREFIX = "ifd1:"
# Overlap counts only if it exceeds the expected random overlap by this many standard deviations.
_SIGNIFICANCE = 4
_CHUNK_BYTES = 1 << 16
_PLACE_BITS = 20
_UNRANKED = TOP_SCORE + 1
_FRACTION_BITS = 16
# Fixed-point entropy contribution of a byte value that occurs n times in a window.
_TERMS = np.array(
    [
        round(
            n
            / WINDOW
            * math.log(WINDOW / max(n, 1), WINDOW)
            * TOP_SCORE
            * 2**_FRACTION_BITS
        )
        for n in range(WINDOW + 1)
    ],
    np.int32,
)


@dataclass(frozen=True)
class Digester:
    """Computes digests, which are comparable only if they use the same entropy score ranking."""

    ranks: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text") -> "Digester":
        """Rank entropy scores by their frequency across all windows in the corpus, rarest first."""

        def count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_UNRANKED + 1, np.int64)
            for batch in slice_batches(batches, 0):
                for _, scores in _iter_scored_chunks(*_pack_texts(batch.column(0))):
                    counts += np.bincount(scores[WINDOW:-WINDOW], minlength=len(counts))
            observed_scores = np.flatnonzero(counts[:_UNRANKED])
            yield pa.record_batch(
                {"score": observed_scores, "n": counts[observed_scores]}
            )

        limit_arrow_batch_size(docs.sparkSession)
        partial_counts = docs.select(text).mapInArrow(
            count_scores, "score long, n long"
        )
        frequency = np.zeros(TOP_SCORE + 1, np.int64)
        for score, num_windows in (
            partial_counts.groupBy("score").agg(F.sum("n")).collect()
        ):
            frequency[score] = num_windows
        return cls(np.argsort(np.argsort(frequency, kind="stable")))

    def digest(self, texts: pa.Array) -> list[str]:
        """Return each text's digest: a version prefix, then its Base64-encoded filter chain."""
        data, starts, lengths = _pack_texts(texts)
        short_starts = starts[(lengths > 0) & (lengths < WINDOW)]
        offsets = np.sort(
            np.concatenate(
                [short_starts, *self._popular_windows(data, starts, lengths)]
            )
        )
        doc_indices = np.searchsorted(starts, offsets, side="right") - 1
        features = mix(
            hash_spans(data, offsets, np.minimum(lengths[doc_indices], WINDOW))
        )
        _, unique_indices = np.unique(
            features + doc_indices.view(np.uint64) * GOLDEN, return_index=True
        )
        unique_indices.sort()
        chains = _build_filter_chains(
            features[unique_indices],
            np.bincount(doc_indices[unique_indices], minlength=len(starts)),
        )
        return [_PREFIX + base64.b64encode(chain).decode() for chain in chains]

    def _popular_windows(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        ranks = np.append(self.ranks, _UNRANKED).astype(np.uint32) << _PLACE_BITS
        for chunk_start, scores in _iter_scored_chunks(data, starts, lengths):
            minima = ranks.take(scores) | np.arange(len(scores), dtype=np.uint32)
            span = 1
            while span < WINDOW:
                minima = np.minimum(minima[:-span], minima[span:])
                span = 2 * span
            bounds = find_run_boundaries(minima)
            popular = minima[bounds[:-1][np.diff(bounds) >= MIN_POPULARITY]].astype(
                np.int64
            )
            rank, offset = np.divmod(popular, 1 << _PLACE_BITS)
            in_chunk = (offset >= WINDOW) & (offset < len(scores) - WINDOW)
            yield chunk_start + offset[in_chunk & (rank != _UNRANKED)]


def with_fingerprints(
    docs: DataFrame,
    digester: Digester,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``fingerprint`` of each full text to the ``keep`` columns (default: all).

    Duplicate rows are preserved, and an existing ``fingerprint`` column is replaced.
    """
    return append_columns(
        docs,
        [text],
        "fingerprint string",
        lambda: lambda texts: [digester.digest(texts)],
        keep,
    )


def with_similarity(
    pairs: DataFrame, left: str, right: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add the similarity of two digest columns as ``likeness``, null if either digest is null."""

    def compare(
        left_digests: pa.Array, right_digests: pa.Array
    ) -> list[list[float | None]]:
        digest_pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return [[None if None in pair else likeness(*pair) for pair in digest_pairs]]

    return append_columns(
        pairs, [left, right], "likeness double", lambda: compare, keep
    )


def likeness(left: str, right: str) -> float:
    """Return the fraction of set bits that two digests share in excess of chance, from 0 to 1.

    The score is symmetric and is 1 for equal digests. Each filter is matched against the best two
    adjacent filters in the other chain, because an insertion shifts all later features.
    """
    if left == right:
        return 1.0
    shorter, longer = sorted(
        (_parse_bloom_filters(left), _parse_bloom_filters(right)), key=len
    )
    if not len(shorter):
        return 0.0
    shorter_bits = _count_set_bits(shorter)
    longer_bits = _count_set_bits(longer)
    density = longer_bits / FILTER_BITS
    overlap = 0.0
    longer_overlap = 0.0
    prev_shared = 0.0
    for bloom_filter, set_bits in zip(shorter, shorter_bits.tolist()):
        expected = set_bits * density
        excess = _count_set_bits(bloom_filter & longer) - expected
        stddev = np.sqrt(expected * (1 - density) * (1 - set_bits / FILTER_BITS))
        max_shared = np.minimum(set_bits, longer_bits)
        shared = (
            (excess > _SIGNIFICANCE * stddev + 1)
            * excess
            * max_shared
            / (max_shared - expected)
        )
        overlap += min(set_bits, (shared[1:] + shared[:-1]).max(initial=shared[0]))
        longer_overlap = np.maximum(longer_overlap, shared + prev_shared)
        prev_shared = shared
    overlap += np.minimum(longer_overlap, longer_bits).sum()
    return min(float(overlap / (shorter_bits.sum() + longer_bits.sum())), 1.0)


def _parse_bloom_filters(digest: str) -> np.ndarray:
    if not digest.startswith(_PREFIX):
        raise ValueError(f"not a digest: {digest[:20]!r}")
    chain = base64.b64decode(digest[len(_PREFIX) :])
    return np.frombuffer(chain, np.uint64).reshape(-1, FILTER_BITS // 64)


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.float64)


def _pack_texts(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Pack texts into (buffer, starts, lengths), padded so that no two share a neighbourhood."""
    encoded = to_utf8_bytes(texts)
    padding = bytes(WINDOW)
    lengths = np.array([len(text) for text in encoded], np.int64)
    return (
        padding.join([b"", *encoded, padding]),
        np.cumsum(lengths + WINDOW) - lengths,
        lengths,
    )


def _iter_scored_chunks(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's offset and window scores, with a one-window margin on either side."""
    values = np.frombuffer(data, np.uint8)
    outside_text = np.ones(len(values), bool)
    for start, num_windows in zip(starts.tolist(), (lengths - WINDOW + 1).tolist()):
        outside_text[start : start + max(num_windows, 0)] = False
    for chunk_start in range(0, len(values) - 3 * WINDOW + 1, _CHUNK_BYTES):
        scores = _entropy_scores(
            values[chunk_start : chunk_start + _CHUNK_BYTES + 3 * WINDOW - 1]
        )
        scores[outside_text[chunk_start : chunk_start + len(scores)]] = _UNRANKED
        yield chunk_start, scores


def _entropy_scores(values: np.ndarray) -> np.ndarray:
    """Compute rolling entropy; each step changes only the incoming and outgoing bytes' counts."""
    matches_ahead, matches_behind = np.zeros((2, len(values)), np.uint8)
    for distance in range(1, WINDOW):
        equal = (values[distance:] == values[:-distance]).view(np.uint8)
        matches_ahead[:-distance] += equal
        matches_behind[distance:] += equal
    increments = np.diff(_TERMS)
    deltas = increments.take(matches_behind)
    deltas[WINDOW:] -= increments.take(matches_ahead[:-WINDOW])
    return np.cumsum(deltas, dtype=np.int32)[WINDOW - 1 :] >> _FRACTION_BITS


def _build_filter_chains(features: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Build one Bloom filter chain per text. ``counts`` holds the number of features per text."""
    bounds = np.cumsum([0, *-(-counts // FEATURES_PER_FILTER)])
    filter_indices = (
        np.repeat(bounds[:-1], counts)
        + positions_within_runs(counts) // FEATURES_PER_FILTER
    )
    bits = np.zeros((bounds[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        features, bit = np.divmod(features, np.uint64(FILTER_BITS))
        bits[filter_indices, bit] = True
    filters = np.packbits(bits, axis=1)
    return [filters[start:end].tobytes() for start, end in pairwise(bounds)]
