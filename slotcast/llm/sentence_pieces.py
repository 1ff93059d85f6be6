"""Backtracking encoder and matching decoder for SentencePiece BPE models.

A piece sequence is a text's encoding if and only if rerunning BPE on each adjacent pair yields the
same pair. The encoder therefore scans from left to right, takes the longest piece compatible with
the previous one, and backtracks from dead ends, recording them in a bitfield so that no position
is tried twice. It needs no priority queue, runs in linear time, and produces the same ids as the
sentencepiece library, which is used here only to load and validate the model file.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from struct import pack
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from slotcast.llm.batches import append_columns, to_utf8_bytes

# The character that represents a space within pieces.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Each of a task's two large caches is cleared at this many entries (about 80 MB).
MEMO_ENTRIES = 500_000

_MEMO_WORD_CHARS = 64
_PROBE = "  Tokenising\tinternationalisation:  ﬁve ＷＩＤＥ 1234 \N{TEST TUBE}\n "
_BYTE_BY_BYTE = "sentencepiece-replace"
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"


@dataclass(frozen=True)
class Vocabulary:
    """A model's normal pieces, stored with plain spaces, and the decoded bytes for every id."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, model_path: str) -> "Vocabulary":
        """Load a BPE model with byte fallback and no text normalization; reject any other model."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids, scores, byte_ids, surfaces = {}, {}, [], []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if model.is_byte(piece_id):
                byte_ids.append(piece_id)
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                ids[piece], scores[piece] = piece_id, model.get_score(piece_id)
                surfaces.append(piece.encode())
        vocabulary = cls(
            ids, scores, byte_ids, surfaces, model.bos_id(), model.eos_id()
        )
        if len(byte_ids) != 256 or not vocabulary._agrees_with(model):
            raise ValueError(
                f"{model_path} is not an unnormalised BPE model with byte fallback"
            )
        return vocabulary

    def _agrees_with(self, model: sentencepiece.SentencePieceProcessor) -> bool:
        """Check parity with ``model``, including user-defined symbols (score 0, bypass merging)."""
        probes = [
            _PROBE,
            *(piece for piece, score in self.scores.items() if score == 0),
        ]
        return Encoder(self, marks=False).encode(
            pa.array(probes)
        ).tolist() == model.encode(probes)


def _find_splittable_byte_pairs(vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask of byte pairs that are safe to split because no piece or character has them."""
    is_splittable = np.ones((256, 256), bool)
    is_splittable[:, 0x80:0xC0] = False
    for pair in {pair for piece in vocabulary.ids for pair in pairwise(piece.encode())}:
        is_splittable[pair] = False
    return is_splittable.ravel()


class _BoundedCache(dict):
    """A bounded cache where a hit costs only a dict lookup."""

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        self._compute = compute

    def __missing__(self, key: str | tuple[str, str]) -> Any:
        value = self._compute(key)
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(key) <= _MEMO_WORD_CHARS:
            self[key] = value
        return value


class Encoder:
    """Per-task encoder. If ``marks`` is true, each text's ids are wrapped in BOS and EOS ids."""

    def __init__(self, vocabulary: Vocabulary, marks: bool = True) -> None:
        self._scores = vocabulary.scores
        self._packed = {
            piece: pack("<i", piece_id) for piece, piece_id in vocabulary.ids.items()
        }
        self._packed_bytes = [pack("<i", piece_id) for piece_id in vocabulary.byte_ids]
        self._marks = [
            pack("<i", piece_id) if marks and piece_id >= 0 else b""
            for piece_id in (vocabulary.begin_id, vocabulary.end_id)
        ]
        self._automaton = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            self._automaton.add_word(piece, (len(piece) - 1, piece))
        self._automaton.make_automaton()
        self._shorter = _BoundedCache(self._longest_proper_prefix)
        self._compatible = _BoundedCache(
            lambda pair: self._merge("".join(pair)) == [*filter(None, pair)]
        )
        self._words = _BoundedCache(self._encode_word)
        self._parted = _find_splittable_byte_pairs(vocabulary)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids, treating null as an empty string."""
        words, word_offsets = self._split(texts)
        words = words.dictionary_encode()
        encoded_words = map(self._words.__getitem__, words.dictionary.to_pylist())
        _, byte_offsets, packed = (
            pa.array(list(encoded_words), pa.large_binary())
            .take(words.indices)
            .buffers()
        )
        bounds = pairwise(
            np.frombuffer(byte_offsets, np.int64, len(words) + 1)[word_offsets].tolist()
        )
        (bos, eos), packed = self._marks, memoryview(packed)
        rows = [b"".join([bos, packed[start:stop], eos]) for start, stop in bounds]
        offsets = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), "<i4"))

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split at boundaries no piece can span; return the *words* and each text's word offset."""
        prefixed_texts = [
            text and b" " + text.replace(SPACE_MARK.encode(), b" ")
            for text in to_utf8_bytes(texts)
        ]
        data = b"".join(prefixed_texts)
        text_bounds = np.cumsum([0, *map(len, prefixed_texts)])
        values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parted[
            values[:-1].astype(np.uint16) << 8 | values[1:]
        ]
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = map(pa.py_buffer, (bounds, data))
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers)
        return words, np.searchsorted(bounds, text_bounds)

    def _encode_word(self, word: str) -> bytes:
        packed = self._packed
        encode_byte = self._packed_bytes.__getitem__
        return b"".join(
            [
                packed.get(p) or b"".join(map(encode_byte, p.encode()))
                for p in self._backtrack(word)
            ]
        )

    def _backtrack(self, word: str) -> list[str]:
        """Segment a word into pieces. Each out-of-vocabulary character becomes its own piece."""
        longest_matches = list(word)
        for end_index, (end_offset, piece) in self._automaton.iter(word):
            longest_matches[end_index - end_offset] = piece
        compatible = self._compatible
        prefix_cache = self._shorter
        failed_positions = bytearray(len(word) // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_matches[0]
        while True:
            end = position + len(piece)
            if not piece:
                failed_positions[position >> 3] |= 1 << (position & 7)
                position -= len(pieces[-1])
                piece = prefix_cache[pieces.pop()]
            elif (
                failed_positions[end >> 3] >> (end & 7) & 1
                or not compatible[pieces[-1], piece]
            ):
                piece = prefix_cache[piece]
            elif end == len(word):
                return [*pieces[1:], piece]
            else:
                pieces.append(piece)
                position, piece = end, longest_matches[end]

    def _longest_proper_prefix(self, piece: str) -> str:
        prefix = piece[:-1]
        while len(prefix) > 1 and prefix not in self._scores:
            prefix = prefix[:-1]
        return prefix

    def _merge(self, text: str) -> list[str]:
        """Run standard BPE on a short string: highest-scoring pair first, leftmost on ties."""
        get_score, neg_inf = self._scores.get, -np.inf
        pieces = list(text)
        pair_scores = [
            get_score(left + right, neg_inf) for left, right in pairwise(pieces)
        ]
        while pair_scores and (best_score := max(pair_scores)) > neg_inf:
            index = pair_scores.index(best_score)
            pieces[index] += pieces.pop(index + 1)
            del pair_scores[index]
            if index:
                pair_scores[index - 1] = get_score(
                    pieces[index - 1] + pieces[index], neg_inf
                )
            if index < len(pair_scores):
                pair_scores[index] = get_score(
                    pieces[index] + pieces[index + 1], neg_inf
                )
        return pieces


class Decoder:
    """Per-task decoder."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
        self._silent = np.array([not surface for surface in vocabulary.surfaces])
        self._opens_word = np.zeros(len(vocabulary.surfaces), bool)
        self._opens_word[
            [piece_id for piece, piece_id in vocabulary.ids.items() if piece[0] == " "]
        ] = True
        codecs.register_error(
            _BYTE_BY_BYTE, lambda error: (_REPLACEMENT, error.start + 1)
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        has_surface = (flat_ids >= 0) & (flat_ids < len(self._silent))
        has_surface &= ~self._silent.take(flat_ids, mode="clip")
        input_offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        offsets = (
            input_offsets - np.searchsorted(np.flatnonzero(~has_surface), input_offsets)
        ).astype(np.int32)
        flat_ids = flat_ids[has_surface]
        surfaces = pa.ListArray.from_arrays(offsets, self._surfaces.take(flat_ids))
        raw_texts = pc.binary_join(
            surfaces, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        # Strip the space that the encoder prepends to the first word.
        return [
            (
                text[int(self._opens_word[flat_ids[start]]) :].decode(
                    errors=_BYTE_BY_BYTE
                )
                if text
                else ""
            )
            for text, start in zip(raw_texts, offsets.tolist())
        ]


def with_piece_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    marks: bool = True,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Encode each full text, adding ``ids`` and ``n_tokens`` to the ``keep`` columns (default all).

    If ``marks`` is true, the ids include BOS and EOS; a null or empty text yields only those ids.
    Duplicate rows are preserved, and input columns named like the output columns are replaced.
    """

    def init_task() -> Callable[[pa.Array], list[pa.Array]]:
        encoder = Encoder(vocabulary, marks)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids = encoder.encode(texts)
            return [ids, ids.value_lengths()]

        return encode

    return append_columns(
        docs, [text], "ids array<int>, n_tokens long", init_task, keep
    )


def with_decoded_text(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode each list of ids, adding ``decoded`` to the ``keep`` columns (default all).

    A null list decodes to an empty string. Control, null and out-of-range ids are skipped.
    """

    def init_task() -> Callable[[pa.Array], list[list[str]]]:
        decoder = Decoder(vocabulary)
        return lambda id_lists: [decoder.decode(id_lists)]

    return append_columns(df, [ids], "decoded string", init_task, keep)


def with_round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Encode with BOS/EOS ids and decode in one pass, to audit how tokenization affects a corpus.

    Adds ``packed_ids`` (the ids as little-endian 32-bit integers) and the ``decoded`` text.
    """

    def init_task() -> Callable[[pa.Array], list[list]]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)

        def round_trip(texts: pa.Array) -> list[list]:
            ids = encoder.encode(texts)
            flat_ids = ids.values.to_numpy()
            bounds = pairwise(ids.offsets.to_pylist())
            return [
                [flat_ids[start:end].tobytes() for start, end in bounds],
                decoder.decode(ids),
            ]

        return round_trip

    return append_columns(
        docs, [text], "packed_ids binary, decoded string", init_task, keep
    )
