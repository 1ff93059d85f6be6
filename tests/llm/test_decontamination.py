"""Test that matches on a synthetic benchmark equal a brute-force search, regardless of sharding."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from slotcast.llm import decontamination, queries, queries_sql, sieves, words
from slotcast.llm.decontamination import (
    Benchmark,
    cut_contaminated_spans,
    drop_contaminated,
    with_contamination,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    collect_sorted_values,
    generate_text,
    generate_words,
    create_documents_df,
    run_sql,
)

QUESTION = generate_words("question", 25)
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[10:22])),
    (10, "Étoile: 42!"),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
]
TEXTS = [
    None,
    "",
    " ".join(QUESTION[:9]),
    " ".join(QUESTION[9:18]),
    "Before. " + ", ".join(QUESTION[8:]).upper() + "; after",
    "é Étoile_42 and étoile 42 and Étoile 42",
    "a Nameless-Item",
    "a Nameless-Item",
    generate_text("long", 200_000) + " " + " ".join(QUESTION[:10]),
]


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def plain_search(text: str | None) -> tuple:
    tokens = reference_tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_tokens = reference_tokenize(item_text)
        width = min(len(item_tokens), 10)
        ngrams = {
            tuple(item_tokens[i : i + width])
            for i in range(len(item_tokens) - width + 1)
            if width
        }
        for start in range(len(tokens)):
            if tuple(tokens[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(tokens), len(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("shard_bytes", [1 << 20, 150])
def test_hits_match_brute_force_search(spark, items, shard_bytes):
    docs = create_documents_df(spark, TEXTS).withColumns(
        {"known": lit(1), "items": lit(2)}
    )
    result = with_contamination(docs, Benchmark(items, shard_bytes=shard_bytes))
    assert result.columns == [
        "doc_id",
        "text",
        "known",
        "n_words",
        "n_hit",
        "spans",
        "items",
    ]
    rows = sorted(result.select("doc_id", "n_words", "n_hit", "items").collect())
    assert [row[1:] for row in rows] == list(map(plain_search, TEXTS))


def test_salted_join_gives_duplicates_hits_from_all_shards(spark, items, salted_joins):
    texts = TEXTS[:8] * 5
    docs = create_documents_df(spark, texts).withColumn("digest", lit("own"))
    result = with_contamination(docs, Benchmark(items, shard_bytes=150))
    assert result.columns[:3] == docs.columns
    rows = sorted(result.select("doc_id", "n_words", "n_hit", "items").collect())
    assert [row[1:] for row in rows] == list(map(plain_search, texts))


def test_candidate_excerpts_cover_only_text_near_matching_ngrams(spark):
    passages = [generate_text(f"item {i}", 40) for i in range(30)]
    items = spark.createDataFrame(
        list(enumerate(passages)), "item_id long, text string"
    )
    texts = [
        f"{generate_text(n, 2000)} {passages[n]} {generate_text(-n, 2000)}"
        for n in (1, 2, 2)
    ]
    docs = create_documents_df(spark, texts).select("text")
    shards = Benchmark(items).shards()
    excerpts = decontamination._extract_candidate_excerpts(docs, shards, 10).collect()
    spans = [(row.first, row.first + len(row.text.split())) for row in excerpts]
    assert sum(start <= 2000 and end >= 2040 for start, end in spans) == 2
    assert sum(end - start for start, end in spans) < 200


def test_saturated_prefilter_does_not_change_hits(spark, items, monkeypatch):
    monkeypatch.setattr(sieves, "MAX_ARRAY_WORDS", 1)
    filler = [(100 + i, generate_text(f"filler {i}", 30)) for i in range(8)]
    padded_items = items.union(spark.createDataFrame(filler, items.schema)).coalesce(1)
    benchmark = Benchmark(padded_items, shard_bytes=1500)
    assert len(benchmark.shards()) > 1
    result = with_contamination(create_documents_df(spark, TEXTS[:8]), benchmark)
    rows = sorted(result.select("doc_id", "n_words", "n_hit", "items").collect())
    assert [row[1:] for row in rows] == list(map(plain_search, TEXTS[:8]))


def test_removes_contaminated_documents_or_spans(spark, items):
    docs = create_documents_df(spark, TEXTS[:8]).withColumns(
        {"clean": lit(1), "cut": lit(2)}
    )
    assert (
        sorted(drop_contaminated(docs, Benchmark(items)).collect())
        == docs.collect()[:4]
    )
    cleaned_df = cut_contaminated_spans(docs, Benchmark(items))
    assert cleaned_df.columns == docs.columns
    expected_cleaned = ["Before. ; after", "é  and étoile 42 and ", "a ", "a "]
    assert collect_sorted_values(cleaned_df, "text") == TEXTS[:4] + expected_cleaned


def test_verification_rejects_hash_collisions(items, monkeypatch):
    monkeypatch.setattr(words, "mix", np.zeros_like)
    [shard] = Benchmark(items).shards()
    searcher = decontamination._WindowSearcher(
        *decontamination._broadcast_index(shard, 10).value
    )
    tokenized = words.Words.of(
        pa.array(["some other words", "an Étoile 42"]), words.ALPHANUMERIC
    )
    assert list(searcher.occurrences(tokenized)) == [(1, 1, 3, {"10"})]


def test_handles_empty_tables(spark, items):
    docs = create_documents_df(spark, ["any text"])
    assert collect_sorted_values(
        with_contamination(docs, Benchmark(items.limit(0))), "n_hit"
    ) == [0]
    assert drop_contaminated(docs.limit(0), Benchmark(items)).collect() == []


def test_query_matches_reference_sql(spark, supplied_tables):
    expected = run_sql(supplied_tables, queries_sql.BENCHMARK_OVERLAPS)
    assert any(expected["contaminated"].to_pylist())
    assert_rows_equal(queries.find_benchmark_overlaps(spark, supplied_tables), expected)
