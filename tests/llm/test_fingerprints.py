"""Test that digests match a sliding-window reference and separate related from unrelated texts."""

import base64
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from slotcast.llm import fingerprints
from slotcast.llm.fingerprints import (
    WINDOW,
    Digester,
    likeness,
    with_fingerprints,
    with_similarity,
)
from slotcast.llm.words import hash_spans, mix
from tests.llm.corpora import collect_sorted_values, generate_text, create_documents_df

DIGESTER = Digester(np.random.default_rng(0).permutation(1001))


def digest(*texts: str | None) -> list[str]:
    return DIGESTER.digest(pa.array(texts, pa.string()))


def reference_entropy_scores(data: bytes) -> list[int]:
    window_counts = (
        Counter(data[i : i + WINDOW]).values() for i in range(len(data) - WINDOW + 1)
    )
    return [
        sum(fingerprints._TERMS[n] for n in counts) >> 16 for counts in window_counts
    ]


def plain_digest(text: str) -> str:
    data = text.encode()
    ranks = [DIGESTER.ranks[score] for score in reference_entropy_scores(data)]
    starts = range(1 - WINDOW, len(ranks)) if ranks else ()
    rank_windows = (range(max(i, 0), min(i + WINDOW, len(ranks))) for i in starts)
    popularity = Counter(
        min(positions, key=ranks.__getitem__) for positions in rank_windows
    )
    selected = [data[i : i + WINDOW] for i in sorted(popularity) if popularity[i] >= 8]
    features = list(dict.fromkeys(selected if ranks else [data] * bool(data)))
    bloom_filters = np.zeros((math.ceil(len(features) / 160), 2048), bool)
    for index, feature in enumerate(features):
        [feature_hash] = mix(
            hash_spans(feature + bytes(8), np.array([0]), np.array([len(feature)]))
        )
        bloom_filters[
            index // 160,
            [int(feature_hash) >> shift & 2047 for shift in range(0, 55, 11)],
        ] = True
    return "ifd1:" + base64.b64encode(np.packbits(bloom_filters)).decode()


def test_scores_are_normalised_shannon_entropies():
    data = generate_text(0, 40).encode() + bytes(40) + bytes(range(40))
    probabilities = (
        np.unique_counts(list(data[i : i + 32])).counts / 32
        for i in range(len(data) - 31)
    )
    expected = [-(p * np.log2(p)).sum() / 5 * 1000 for p in probabilities]
    actual = fingerprints._entropy_scores(np.frombuffer(data, np.uint8))
    np.testing.assert_allclose(actual, expected, atol=1.001)


@pytest.mark.parametrize("chunk_bytes", [50, 1 << 16])
def test_digests_match_reference_implementation(monkeypatch, chunk_bytes):
    monkeypatch.setattr(fingerprints, "_CHUNK_BYTES", chunk_bytes)
    texts = [
        "",
        "a",
        "é" * 16,
        "x" * 31,
        "x" * 500,
        "ab\0" * 90,
        generate_text(1, 8) * 20,
    ]
    texts += [generate_text(n_words, n_words) for n_words in (5, 7, 12, 30, 2000)]
    assert digest(*texts) == list(map(plain_digest, texts))


def test_rarer_scores_rank_first(spark):
    texts = [generate_text(seed, 200) for seed in range(5)]
    counts = Counter(
        score for text in texts for score in reference_entropy_scores(text.encode())
    )
    ranks = Digester.fit(create_documents_df(spark, [*texts, None, "short"])).ranks
    assert list(np.argsort(ranks)) == sorted(
        range(1001), key=lambda score: counts[score]
    )


def test_similarity_reflects_overlap_regardless_of_offset():
    text, other_text, prefix_text = (generate_text(seed, 6000) for seed in range(3))
    midpoint = len(text) // 2
    variants = (
        text[:midpoint] + other_text[:midpoint],
        prefix_text[:2000] + text,
        other_text,
        "tiny",
        "",
    )
    original, *digests = digest(text, *variants)
    half_overlap, shifted, *unrelated = (
        likeness(original, variant) for variant in digests
    )
    assert 0.4 < half_overlap < 0.6 and 0.8 < shifted < 1 and max(unrelated) < 0.02
    assert [likeness(variant, original) for variant in digests[:2]] == pytest.approx(
        [half_overlap, shifted]
    )
    assert likeness(original, original) == likeness(*digest("", None)) == 1


def test_handles_null_empty_and_very_long_texts(spark):
    long_text = generate_text(0, 300_000)
    docs = create_documents_df(
        spark,
        [
            None,
            "",
            long_text,
            long_text,
            long_text + " a different ending to the text" * 4,
        ],
    )
    fingerprints_df = with_fingerprints(
        docs.withColumn("Fingerprint", lit(0)), DIGESTER
    )
    assert fingerprints_df.columns == ["doc_id", "text", "fingerprint"]
    null, empty, original, duplicate, edited = collect_sorted_values(
        fingerprints_df, "fingerprint"
    )
    assert null == empty != original == duplicate != edited

    pairs = [(0, original, edited), (1, original, None)]
    similarity_df = with_similarity(
        spark.createDataFrame(pairs, ["doc_id", "a", "b"]), "a", "b"
    )
    assert collect_sorted_values(similarity_df, "likeness") == [
        pytest.approx(1, abs=0.01),
        None,
    ]


def test_empty_table_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert with_fingerprints(docs, Digester.fit(docs)).collect() == []
