"""Test that rankings match brute-force BM25 scoring, even when index blocks are skipped."""

import math
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, lit, struct

from slotcast.llm import lexical_search, queries, queries_sql
from slotcast.llm.lexical_search import Bm25, LexicalIndex, extract_query_terms, search
from slotcast.llm.posting_lists import Shard, decode_varints, encode_varints
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_text, create_documents_df, run_sql

DOCS = [
    *((-n, "tied Copy") for n in range(1, 30)),
    *((n, generate_text(n, n % 40)) for n in range(600)),
    *[
        (700, None),
        (701, "?!"),
        (None, "tied Étoile"),
        (702, "Étoile_42 étoile"),
        (703, "ba"),
    ]
    * 2,
    (2**62, generate_text("long", 200_000) + " needle"),
]
BENCHMARK_ITEMS = [
    *((f"made up {n}", generate_text(f"item {n}", 12)) for n in range(5)),
    *[
        ("ties", "COPY, copy"),
        ("accents", "Étoile 42"),
        (None, "needle ba"),
        ("null", None),
    ]
    * 2,
    ("accents", "étoile"),
    ("unknown", "nowhere"),
]


def count_terms(text: str | None) -> Counter:
    lowercased = (text or "").encode().lower().decode()
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased))


def brute_force_bm25(
    docs: list, items: list, k: int, k1: int = 12, b: int = 25
) -> Counter:
    doc_terms = [
        (doc_id, tf)
        for doc_id, text in docs
        if doc_id is not None and (tf := count_terms(text))
    ]
    n_docs = len(doc_terms)
    n_terms = sum(tf.total() for _, tf in doc_terms)
    doc_freq = Counter(term for _, tf in doc_terms for term in tf)
    query_terms = {}
    rows = Counter()
    norms = [100 - b + b * tf.total() * n_docs // n_terms for _, tf in doc_terms]
    for item_id, text in set(items):
        query_terms.setdefault(item_id, Counter()).update(count_terms(text))
    for item_id, terms in query_terms.items():
        idf = {
            t: int(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[t] + 1)))
            for t in terms
        }
        ranking = []
        for (doc_id, tf), norm in zip(doc_terms, norms):
            impacts = {
                t: 10**9 * tf[t] // (1000 * tf[t] + k1 * norm) for t in terms if t in tf
            }
            ranking.append(
                (-sum(terms[t] * idf[t] * impacts[t] for t in impacts), doc_id)
            )
        top_k = enumerate(sorted(ranking)[:k], 1)
        rows.update(
            (item_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k if score
        )
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(DOCS, "doc_id long, text string")
    return df.withColumns(dict.fromkeys(["id", "term", "score", "rank"], lit(0)))


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(
        BENCHMARK_ITEMS, "item_id string, text string"
    ).withColumn("query", lit(0))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**31 - 1) | st.sampled_from([127, 128, 16383, 16384])))
def test_varint_encoding_round_trips(numbers):
    data, offsets = encode_varints(np.array(numbers, np.int32))
    decoded, last_byte_offsets = decode_varints(data)
    assert decoded.tolist() == numbers and (last_byte_offsets + 1 == offsets[1:]).all()


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 2000], ids=["one block", "several blocks"]
)
def test_ranking_matches_brute_force_on_edge_case_rows(docs, items, block_bytes):
    result = search(docs, items, 7, block_bytes=block_bytes)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, result.collect())) == brute_force_bm25(
        DOCS, BENCHMARK_ITEMS, 7
    )


def test_saved_index_supports_different_bm25_parameters(spark, docs, items, tmp_path):
    LexicalIndex.build(docs.coalesce(1), shard_words=1).lists.write.parquet(
        f"{tmp_path}/index"
    )
    index = LexicalIndex.of(spark.read.parquet(f"{tmp_path}/index"))
    result = index.top(
        extract_query_terms(items), 2000, Bm25(k1_tenths=20, b_percent=100)
    )
    assert Counter(map(tuple, result.collect())) == brute_force_bm25(
        DOCS, BENCHMARK_ITEMS, 2000, 20, 100
    )


def test_most_blocks_are_never_decompressed(spark, monkeypatch):
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 30) % 2000) for _ in range(30_000)]
    index = LexicalIndex.build(create_documents_df(spark, texts).coalesce(2))
    query = "w1 w2 w3 w9 w90 w700"
    weighted_terms = index._weighted(
        extract_query_terms(create_documents_df(spark, [query]), "doc_id")
    )
    query_block = (
        weighted_terms.groupBy("query")
        .agg(collect_list(struct("term", "factor")))
        .toArrow()
    )
    term = col("term").cast("string")
    posting_lists = (
        index.lists.filter(term.isNull() | term.isin(query.split()))
        .sort("shard")
        .toArrow()
    )

    decompressed_blocks = []
    decompress = Shard.decompress
    monkeypatch.setattr(
        Shard,
        "decompress",
        lambda shard, blocks: decompressed_blocks.extend(blocks)
        or decompress(shard, blocks),
    )
    corpus_stats = index.n_docs, index.n_terms
    [top_k] = lexical_search._search_shards(
        posting_lists.to_batches(),
        SimpleNamespace(value=query_block),
        5,
        Bm25(),
        corpus_stats,
    )
    expected = sorted(brute_force_bm25(list(enumerate(texts)), [(0, query)], 5))
    assert [tuple(row.values())[1:] for row in top_k.to_pylist()] == [
        row[2:] for row in expected
    ]
    assert len(decompressed_blocks) < 0.2 * sum(
        len(last_docs or ()) for last_docs in posting_lists["last_docs"].to_pylist()
    )


def test_empty_tables_return_no_rows(docs, items):
    assert search(docs.limit(0), items).collect() == []
    assert search(docs.limit(5), items.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, corpus_tables):
    expected = run_sql(corpus_tables, queries_sql.BENCHMARK_SEARCH_RESULTS)
    assert expected.num_rows > 0
    assert_rows_equal(queries.search_benchmark_items(spark, corpus_tables), expected)
