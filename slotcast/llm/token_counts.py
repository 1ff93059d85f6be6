"""Per-field or per-section token counts that sum to the document's total.

Encoding sections separately gives incorrect counts because tokens can span section boundaries.
Instead, each document is encoded once, its tokens' character spans are interval-joined to its
sections, and tokens that cross a boundary are allocated by an explicit rule. Both sides of the join
are sorted and belong to one row, so it runs as a merge within the task and no tokens are shuffled.
"""

import base64
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from slotcast.llm.batches import Kernel, append_columns, unique_column_name

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Allocation = Literal["first", "majority", "proportional"]
Section = tuple[str | None, int, int]

_COUNTS_SCHEMA = "section string, start long, end long, n_tokens double, n_crossing long, doc_tokens long"
_SENTENCE_END = re.compile(r"[.!?]\s+|\n\s*")
_LINE_END = re.compile(r"\n\s*")
# The pattern's lookahead overflows the encoder's stack on very long whitespace runs. For such
# texts, long pattern matches are extracted first and each is encoded without further splitting.
_LONG_PIECE = 10_000
_LONG_WHITESPACE = re.compile(rf"(?<!\s)\s{{{_LONG_PIECE}}}")


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary: a mapping from token bytes to rank, and the split pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteVocabulary":
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def lead_and_paragraphs(text: str) -> list[Section]:
    """Split plain text into a ``lead`` (first sentence) and one ``paragraph`` per remaining line."""
    lead_end = match.end() if (match := _SENTENCE_END.search(text)) else len(text)
    bounds = [
        lead_end,
        *(line.end() for line in _LINE_END.finditer(text, lead_end)),
        len(text),
    ]
    return [("lead", 0, lead_end), *(("paragraph", *span) for span in pairwise(bounds))]


def count_section_tokens(
    docs_df: DataFrame,
    vocabulary: ByteVocabulary,
    sections: str | Callable[[str], list[Section]] = lead_and_paragraphs,
    allocation: Allocation = "majority",
    text: str = "text",
    keep: Sequence[str] | None = ("doc_id",),
) -> DataFrame:
    """Return one row per document section, with the ``keep`` columns followed by token counts.

    ``sections`` is either a function of the text or the name of a column of (name, start, end)
    structs, with offsets in code points and exclusive ends. The result has ``section``, ``start``,
    ``end``, ``n_tokens``, ``n_crossing`` (tokens shared with other sections), and ``doc_tokens``
    (the document total).

    A token that crosses a boundary is allocated to the section with its ``first`` character, to the
    one with the ``majority`` of its characters (the earlier on a tie), or to all overlapping
    sections in ``proportional`` shares.

    Sections are sorted by start offset and clipped so they stay within the text and do not overlap
    earlier ones. Sections that end up empty or have a null bound are dropped. Uncovered text and
    null or empty documents produce sections with a null name, so counts always sum to the total.
    Duplicate rows are preserved, and ``keep`` columns with the new names are replaced.
    """
    if allocation not in get_args(Allocation):
        raise ValueError(f"allocation must be one of {get_args(Allocation)}")

    def create_kernel() -> Kernel:
        locator = _TokenLocator(vocabulary)

        def count_tokens(
            texts: pa.Array, section_array: pa.Array | None = None
        ) -> list[list[list[tuple]]]:
            docs = texts.fill_null("").to_pylist()
            if section_array is None:
                doc_spans = map(sections, docs)
            else:
                doc_spans = (
                    [tuple(s.values()) for s in row or () if s]
                    for row in section_array.to_pylist()
                )
            normalized = (
                _normalize_sections(spans, len(doc))
                for spans, doc in zip(doc_spans, docs)
            )
            return [
                [
                    _allocate_tokens(*locator(doc), spans, allocation)
                    for doc, spans in zip(docs, normalized)
                ]
            ]

        return count_tokens

    counts_col = unique_column_name(docs_df, "counts")
    input_cols = [text, sections] if isinstance(sections, str) else [text]
    counts_df = append_columns(
        docs_df,
        input_cols,
        f"{counts_col} array<struct<{_COUNTS_SCHEMA}>>",
        create_kernel,
        keep,
    )
    output_cols = counts_df.schema[counts_col].dataType.elementType.names
    return counts_df.drop(*output_cols).select("*", inline(counts_col)).drop(counts_col)


class _TokenLocator:
    def __init__(self, vocabulary: ByteVocabulary) -> None:
        self._vocabulary = vocabulary
        self._encoding = self._splitting_by(vocabulary.pattern)
        self._sizes = np.zeros(self._encoding.n_vocab, np.int64)
        self._sizes[list(vocabulary.ranks.values())] = list(map(len, vocabulary.ranks))

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end character offsets. Tokens that split a character all span it."""
        byte_lengths = self._sizes[self._encode(text)]
        byte_ends = np.cumsum(byte_lengths)
        if text.isascii():
            return byte_ends - byte_lengths, byte_ends
        char_counts = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
        return char_counts[byte_ends - byte_lengths] - 1, char_counts[byte_ends - 1]

    def _splitting_by(self, pattern: str) -> tiktoken.Encoding:
        ranks = self._vocabulary.ranks
        return tiktoken.Encoding(
            "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._splitting_by("(?s).+")

    def _encode(self, text: str) -> np.ndarray:
        parts, offset = [], 0
        if len(text) >= _LONG_PIECE and _LONG_WHITESPACE.search(text):
            for match in regex.finditer(self._vocabulary.pattern, text):
                if len(match[0]) >= _LONG_PIECE:
                    prefix = text[offset : match.start()]
                    offset = match.end()
                    parts += [(self._encoding, prefix), (self._unsplit, match[0])]
        parts.append((self._encoding, text[offset:]))
        tokens = [
            encoding.encode_to_numpy(part, disallowed_special=())
            for encoding, part in parts
        ]
        return np.concatenate(tokens)


def _normalize_sections(sections: Sequence[Section], text_length: int) -> list[Section]:
    """Return sorted sections that cover the text with no gaps or overlaps."""
    normalized, prev_end = [], 0
    for name, start, end in sorted(
        (s for s in sections if None not in s[1:]), key=lambda s: s[1]
    ):
        start = max(start, prev_end)
        end = min(end, text_length)
        if start >= end:
            continue
        if prev_end < start:
            normalized.append((None, prev_end, start))
        normalized.append((name, start, end))
        prev_end = end
    if prev_end < text_length or not normalized:
        normalized.append((None, prev_end, text_length))
    return normalized


def _allocate_tokens(
    starts: np.ndarray,
    ends: np.ndarray,
    sections: list[Section],
    allocation: Allocation,
) -> list[tuple]:
    bounds = [*(start for _, start, _ in sections), sections[-1][2]]
    n_started = np.searchsorted(starts, bounds).tolist()
    n_ended = np.searchsorted(ends, bounds, side="right").tolist()
    # Count each token in the section where it starts, then reallocate those that cross a boundary.
    token_counts = [float(after - before) for before, after in pairwise(n_started)]
    crossing_counts = [0] * len(sections)
    for start_section in range(len(sections) - 1):
        for token in range(
            max(n_started[start_section], n_ended[start_section + 1]),
            n_started[start_section + 1],
        ):
            start, end, overlaps = int(starts[token]), int(ends[token]), []
            while bounds[section := start_section + len(overlaps)] < end:
                overlaps.append(
                    min(end, bounds[section + 1]) - max(start, bounds[section])
                )
            token_counts[start_section] -= 1
            for section, weight in enumerate(
                _compute_allocation_weights(overlaps, allocation), start_section
            ):
                token_counts[section] += weight
                crossing_counts[section] += 1
    return [
        (*span, n, n_crossing, len(starts))
        for span, n, n_crossing in zip(sections, token_counts, crossing_counts)
    ]


def _compute_allocation_weights(
    overlaps: list[int], allocation: Allocation
) -> list[float]:
    if allocation == "proportional":
        return [overlap / sum(overlaps) for overlap in overlaps]
    selected_index = overlaps.index(max(overlaps)) if allocation == "majority" else 0
    return [float(index == selected_index) for index in range(len(overlaps))]
