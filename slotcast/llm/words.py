"""Vectorized tokenization into words and word n-grams, represented as offsets and 64-bit hashes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotcast.llm.batches import positions_within_runs, to_utf8_bytes

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Translation tables that lower-case A-Z and map separators to spaces. Non-ASCII never splits words.
NON_SPACE = _build_translation_table(string.whitespace.encode())
ALPHANUMERIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
ALPHABETIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash non-empty spans of ``data`` in 8-byte chunks. Requires 7 bytes of trailing padding."""
    if not len(starts):
        return np.empty(0, np.uint64)
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = positions_within_runs(chunk_counts) << 3
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks = (
        windows[np.repeat(starts, chunk_counts) + chunk_offsets]
        & _LOW_BYTES[np.minimum(remaining, 8)]
    )
    chunk_hashes = mix(chunks + remaining.view(np.uint64) * GOLDEN)
    return np.diff(
        np.cumsum(chunk_hashes)[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)
    )


def normalize_unicode(texts: pa.Array) -> pa.Array:
    """Lower-case Unicode text and replace non-ASCII punctuation and symbols with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]", " ")


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, normalized and concatenated in ``data``."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize texts using a translation table. A null text has no words."""
        encoded = to_utf8_bytes(texts)
        data = b" ".join([b"", *encoded, b" " * 7]).translate(translation_table)
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        counts = np.diff(np.searchsorted(starts, text_offsets))
        text_indices = np.repeat(np.arange(len(encoded)), counts)
        hashes = hash_spans(data, starts, ends - starts)
        return cls(data, text_offsets[:-1], starts, ends, hashes, counts, text_indices)

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` words within one text."""
        count = max(len(self.hashes) - width + 1, 0)
        combined = self.hashes[:count]
        for offset in range(1, width):
            combined = combined * GOLDEN + self.hashes[offset : offset + count]
        start_indices = np.flatnonzero(self.owners[:count] == self.owners[width - 1 :])
        return start_indices, mix(combined[start_indices])

    def phrase(self, start: int, width: int) -> bytes:
        """Return ``width`` words from word index ``start``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[start + width - 1]].split()
        )


class HashSet:
    """A set backed by a sorted hash array, with a prefilter that rejects most non-members."""

    def __init__(self, members: np.ndarray) -> None:
        self._members = members
        self._mask = np.uint64((1 << min(len(members).bit_length() + 4, 25)) - 1)
        self._occupied = np.zeros(int(self._mask) + 1, bool)
        self._occupied[members & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching ``hashes`` and their positions in the member array."""
        candidates = np.flatnonzero(
            self._occupied[(hashes & self._mask).view(np.int64)]
        )
        positions = np.searchsorted(self._members, hashes[candidates]).clip(
            max=len(self._members) - 1
        )
        is_member = self._members[positions] == hashes[candidates]
        return candidates[is_member], positions[is_member]
