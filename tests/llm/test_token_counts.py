"""Section token counts match a per-token reference and sum to the document's token count."""

from collections import Counter
from itertools import accumulate, pairwise

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from slotcast.llm import token_counts
from slotcast.llm.queries import (
    BYTE_RANKS,
    compute_section_token_counts,
    resolve_tokenizer_path,
)
from slotcast.llm.token_counts import ByteVocabulary, count_section_tokens
from tests.llm.corpora import generate_text, create_documents_df

VOCABULARY = ByteVocabulary.load(resolve_tokenizer_path(BYTE_RANKS))
REFERENCE_TOKENIZER = tiktoken.Encoding(
    "plain",
    pat_str=VOCABULARY.pattern,
    mergeable_ranks=VOCABULARY.ranks,
    special_tokens={},
)
TOKEN_LOCATOR = token_counts._TokenLocator(VOCABULARY)
SCHEMA_WITH_FIELDS = (
    "doc_id long, text string, fields array<struct<name string, start int, end int>>"
)


def reference_token_counts(
    text: str, spans: list, allocation: str
) -> tuple[list, list]:
    byte_to_char = [i for i, char in enumerate(text) for _ in char.encode()]
    char_to_section = [
        i for i, (_, start, end) in enumerate(spans) for _ in range(start, end)
    ]
    token_lengths = map(
        len,
        REFERENCE_TOKENIZER.decode_tokens_bytes(
            REFERENCE_TOKENIZER.encode_ordinary(text)
        ),
    )
    n_tokens = [0.0] * len(spans)
    n_crossing = [0] * len(spans)
    for start, end in pairwise(accumulate(token_lengths, initial=0)):
        overlaps = Counter(
            char_to_section[i] for i in sorted(set(byte_to_char[start:end]))
        )
        assigned_section = (
            min(overlaps) if allocation == "first" else max(overlaps, key=overlaps.get)
        )
        for section, n_chars in overlaps.items():
            is_proportional = allocation == "proportional"
            n_tokens[section] += (
                n_chars / overlaps.total()
                if is_proportional
                else section == assigned_section
            )
            n_crossing[section] += len(overlaps) > 1
    return n_tokens, n_crossing


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([" information", "the", " ", "\n\n", "é", "観", "🧪", "."]),
        max_size=9,
    ),
    st.lists(
        st.tuples(st.just("field"), st.integers(-2, 40), st.integers(0, 40)), max_size=6
    ),
    st.sampled_from(["first", "majority", "proportional"]),
)
def test_counts_match_per_token_reference(fragments, sections, allocation):
    text = "".join(fragments)
    spans = token_counts._normalize_sections(sections, len(text))
    assert "".join(text[start:end] for _, start, end in spans) == text
    *_, n_tokens, n_crossing, _ = zip(
        *token_counts._allocate_tokens(*TOKEN_LOCATOR(text), spans, allocation)
    )
    expected_tokens, expected_crossing = reference_token_counts(text, spans, allocation)
    assert (
        list(n_tokens) == pytest.approx(expected_tokens)
        and list(n_crossing) == expected_crossing
    )


@pytest.mark.parametrize(
    ("allocation", "counts"),
    [
        ("first", [2, 0, 1]),
        ("majority", [1, 1, 1]),
        ("proportional", [4 / 3, 2 / 3, 1]),
    ],
)
def test_token_spanning_two_fields_follows_allocation_strategy(
    spark, allocation, counts
):
    fields = [("body", 5, 11), ("title", 0, 7), None, ("unbounded", None, 3)]
    docs_df = spark.createDataFrame(
        [(0, "Hello world!", fields), (1, "Hi", None)], SCHEMA_WITH_FIELDS
    )
    rows = count_section_tokens(docs_df, VOCABULARY, "fields", allocation).collect()
    expected_spans = [
        (0, "title", 0, 7),
        (0, "body", 7, 11),
        (0, None, 11, 12),
        (1, None, 0, 2),
    ]
    assert [row[:4] for row in rows] == expected_spans
    assert [row.n_tokens for row in rows] == pytest.approx([*counts, 1])


def test_section_counts_sum_to_document_totals(spark, corpus_tables, documents):
    counts_pdf = compute_section_token_counts(spark, corpus_tables).toPandas()
    expected_totals = {
        row.doc_id: len(REFERENCE_TOKENIZER.encode_ordinary(row.text))
        for row in documents.collect()
    }
    assert counts_pdf.groupby("doc_id").n_tokens.sum().to_dict() == expected_totals
    assert counts_pdf.n_crossing.any() and set(counts_pdf.section) == {
        "lead",
        "paragraph",
    }


@pytest.mark.parametrize("blank", ["\n", "\xa0", " \n\n\t\xa0\xa0\r\n", "\x1c"])
@pytest.mark.parametrize("after", ["b", " b", ""])
def test_long_whitespace_encoding_matches_tiktoken(blank, after):
    text = (
        "a "
        + blank * (30_001 // len(blank))
        + "x"
        + blank * (150_001 // len(blank))
        + after
    )
    assert TOKEN_LOCATOR._encode(text).tolist() == REFERENCE_TOKENIZER.encode_ordinary(
        text
    )


def test_handles_edge_case_rows_and_very_long_texts(spark):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "<|endoftext|>",
        generate_text(0, 200_000),
        " " * 2_000_000,
    ]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"counts": lit(1), "n_tokens": lit("?")}
    )
    counts_df = count_section_tokens(
        docs_df, VOCABULARY, keep=["doc_id", "counts", "n_tokens"]
    )
    expected = [
        len(REFERENCE_TOKENIZER.encode_ordinary(text or "")) for text in texts[:5]
    ] + [2_000_000]
    assert [(row.counts, row.n_tokens) for row in sorted(counts_df.collect())] == [
        (1, count) for count in expected
    ]
    assert count_section_tokens(docs_df.limit(0), VOCABULARY).collect() == []
    with pytest.raises(ValueError, match="allocation"):
        count_section_tokens(docs_df, VOCABULARY, allocation="last")
