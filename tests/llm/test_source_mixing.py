"""Source mixes meet their token targets exactly and match a sequential reference implementation."""

import re
from collections import Counter
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from slotcast.llm import queries, source_mixing
from slotcast.llm.source_mixing import (
    MixConfig,
    weights_by_source,
    build_text_mix,
    compute_source_targets,
    with_quotas,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_text

SCHEMA = "doc_id long, source string, text string"
EDGE_CASE_ROWS = [
    *((n, "hot", generate_text(n, n % 23)) for n in range(300)),
    *(
        (300 + n, name, generate_text(n, 9 + n))
        for n, name in enumerate(["Z", "é", "🧪", "ﬁ"] * 5)
    ),
    *[
        (400, None, "one\ttwo\x0bthree\xa0too  four\n"),
        (401, "", "a b"),
        (None, "Z", "no id"),
    ]
    * 3,
    (402, "wordless", None),
    (403, "wordless", " \r\n"),
    (404, "long", generate_text("long", 100_000)),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: [3, 1, 2][i % 3] for i, source in enumerate(sources)}
    targets, excess = dict.fromkeys(sources, Fraction(0)), Fraction(3, 2) * sum(
        sizes.values()
    )
    while excess:
        below_cap = [
            source for source in sources if targets[source] < 2 * sizes[source]
        ]
        for source in below_cap:
            targets[source] += (
                excess * weights[source] / sum(map(weights.get, below_cap))
            )
        excess = sum(max(targets[source] - 2 * sizes[source], 0) for source in sources)
        targets = {
            source: min(targets[source], 2 * sizes[source]) for source in sources
        }
    return targets


def assert_matches_reference(rows: list, input_rows: list[tuple]) -> None:
    expected = Counter(
        (doc_id, source, len(words(text))) for doc_id, source, text in input_rows
    )
    assert Counter((row.doc_id, row.source, row.size) for row in rows) == expected
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    for source, target in reference_targets(sizes).items():
        source_rows = sorted(
            (r for r in rows if r.source == source), key=lambda r: (r.offset, r.size)
        )
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert [row.offset for row in source_rows] == [
            0,
            *(row.offset + row.size for row in source_rows[:-1]),
        ]
        remaining = sum(row.taken for row in source_rows)
        expected_taken = [0] * len(source_rows)
        assert abs(remaining - target) <= Fraction(1, 2)
        while remaining:
            for i, row in enumerate(source_rows):
                expected_taken[i] += min(row.size, remaining)
                remaining -= min(row.size, remaining)
        assert [row.taken for row in source_rows] == expected_taken
        assert all(row.taken <= 2 * row.size for row in source_rows)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA)


def test_quota_query_matches_reference(spark, corpus_tables, documents):
    rows = queries.compute_source_mix_quotas(spark, corpus_tables).collect()
    assert_matches_reference(
        rows, documents.select("doc_id", "source", "text").collect()
    )


def test_handles_edge_case_rows_and_column_conflicts(docs):
    conflicting_cols = dict.fromkeys(
        ["row", "origin", "draw", "range", "a.b", "Size", "taken"], lit(-1)
    )
    quotas_df = with_quotas(docs.withColumns(conflicting_cols), queries.TRAINING_MIX)
    assert quotas_df.columns[3:] == [*list(conflicting_cols)[:5], *source_mixing._ADDED]
    assert_matches_reference(quotas_df.collect(), EDGE_CASE_ROWS)


def test_sampling_order_depends_on_seed_not_partitioning(docs, monkeypatch):
    weights = weights_by_source({"hot": 1})
    baseline = with_quotas(docs, MixConfig(weights, 0.01), keep=["doc_id"]).toArrow()
    monkeypatch.setattr(source_mixing, "RANGE_DOCUMENTS", 3)
    assert_rows_equal(
        with_quotas(docs.repartition(5), MixConfig(weights, 0.01), keep=["doc_id"]),
        baseline,
    )
    reseeded_pdf = with_quotas(
        docs, MixConfig(weights, 0.01, seed=1), keep=["doc_id"]
    ).toPandas()
    sampled_ids = [
        set(pdf.doc_id[pdf.taken > 0]) for pdf in (baseline.to_pandas(), reseeded_pdf)
    ]
    assert 0.15 < len(sampled_ids[0] & sampled_ids[1]) / len(sampled_ids[0]) < 0.5


def test_targets_are_capped_at_max_epochs_when_budget_is_unreachable(spark):
    sizes = [("a", 10), ("b", 1000), ("unlisted", 500), (None, 5)]
    sources_df = spark.createDataFrame(sizes, "source string, source_size long")
    config = MixConfig(weights_by_source({"a": 9, "b": 1}), share=10, max_epochs=2.5)
    targets = {
        row.source: row.target
        for row in compute_source_targets(sources_df, config).collect()
    }
    assert targets == {"a": 25, "b": 2500, "unlisted": 0, None: 0}


def test_text_mix_matches_word_budget_exactly(docs):
    config = MixConfig(weights_by_source({"hot": 20, "é": 1}), share=0.05, max_epochs=5)
    mix_pdf: pd.DataFrame = build_text_mix(docs, config).toPandas()
    original_texts = {doc_id: text for doc_id, _, text in EDGE_CASE_ROWS}
    assert (mix_pdf.text.map(words).map(len) == mix_pdf.n_words).all()
    assert all(
        original_texts[row.doc_id].startswith(row.text) for row in mix_pdf.itertuples()
    )
    assert not mix_pdf.duplicated(["doc_id", "epoch"]).any()
    for _, source_pdf in mix_pdf.groupby("source"):
        assert source_pdf.n_words.sum() == round(source_pdf.target.iloc[0])
        assert (source_pdf.n_words < source_pdf["size"]).sum() <= 1
    assert mix_pdf.groupby("source").epoch.max().to_dict() == {"hot": 1, "é": 2}


def test_empty_input_returns_no_rows(docs):
    assert build_text_mix(docs.limit(0), queries.TRAINING_MIX).collect() == []
