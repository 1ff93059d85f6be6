"""The backtracking encoder and the decoder match the sentencepiece library exactly."""

import hashlib

import numpy as np
import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from slotcast.llm import sentence_pieces
from slotcast.llm.queries import (
    SENTENCEPIECE_MODEL,
    audit_sentencepiece_round_trips,
    resolve_tokenizer_path,
)
from slotcast.llm.sentence_pieces import (
    Decoder,
    Encoder,
    Vocabulary,
    with_decoded_text,
    with_piece_ids,
)
from tests.llm.corpora import collect_sorted_values, generate_text, create_documents_df

REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
)
VOCABULARY = Vocabulary.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
ENCODER = Encoder(VOCABULARY)
DECODER = Decoder(VOCABULARY)

EDGE_CASE_FRAGMENTS = [*" \n\r\t▁\0=-a", "  ", " " * 17, "<s>", "<unk>", "<0x41>"]
FRAGMENTS = (
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.sampled_from(list(VOCABULARY.ids))
    | st.text(max_size=3)
)


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.tuples(FRAGMENTS, st.integers(1, 5)), max_size=12))
def test_encode_and_decode_match_sentencepiece(fragments):
    text = "".join(fragment * repeats for fragment, repeats in fragments)
    ids = ENCODER.encode(pa.array([text]))
    assert ids.to_pylist() == [library_ids(text)]
    assert DECODER.decode(ids) == [REFERENCE_TOKENIZER.decode(library_ids(text))]


def test_encodes_all_vocabulary_pieces_and_space_runs():
    texts = [
        *VOCABULARY.ids,
        *(f"a{' ' * count}{suffix}" for count in range(70) for suffix in ("", "b")),
    ]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_backtracks_when_longest_match_fails():
    scores = {"a": -9, "b": -9, "c": -9, "d": -9, "cd": -1, "ab": -2, "abc": -3}
    ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
    encoder = Encoder(Vocabulary(ids, scores, list(range(256)), [], -1, -1))
    assert encoder._backtrack("abc") == ["abc"]
    assert encoder._backtrack("abcd") == ["ab", "cd"]


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "MEMO_ENTRIES", 5)
    text = generate_text(0, 300)
    assert Encoder(VOCABULARY).encode(pa.array([text])).to_pylist() == [
        library_ids(text)
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.just(0) | st.integers(3, 300) | st.integers(3, 31_999), max_size=8))
def test_decoding_arbitrary_ids_matches_sentencepiece(ids):
    assert DECODER.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        REFERENCE_TOKENIZER.decode([1, *ids])
    ]


def test_round_trip_digests_match_sentencepiece_on_corpus(
    spark, corpus_tables, documents
):
    expected = []
    for doc_id, text in sorted(documents.select("doc_id", "text").collect()):
        ids = library_ids(text)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert (
        sorted(audit_sentencepiece_round_trips(spark, corpus_tables).collect())
        == expected
    )


def test_handles_edge_case_rows_and_very_long_word(spark):
    texts = [None, "", "twice", "twice", generate_text(0, 50_000).replace(" ", "")]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"ids": lit("?"), "decoded": lit(0)}
    )
    encoded_df = with_piece_ids(docs_df, VOCABULARY)
    assert collect_sorted_values(encoded_df, "ids") == list(map(library_ids, texts))
    assert collect_sorted_values(
        with_decoded_text(encoded_df, VOCABULARY), "decoded"
    ) == ["", *texts[1:]]
    assert (
        with_decoded_text(
            with_piece_ids(docs_df.limit(0), VOCABULARY), VOCABULARY
        ).collect()
        == []
    )


def test_decoder_skips_null_and_out_of_range_ids():
    ids = pa.array(
        [None, [], [None, -5, 99_999, *library_ids("a b")]], pa.list_(pa.int32())
    )
    assert DECODER.decode(ids) == ["", "", "a b"]
