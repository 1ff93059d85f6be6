"""Test Jaccard join links and components against an all-pairs comparison of synthetic texts."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from slotcast.llm import (
    crowded_shingles,
    jaccard_join,
    queries,
    queries_sql,
    shingle_sets,
)
from slotcast.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    collect_sorted_values,
    generate_text,
    generate_words,
    create_documents_df,
    run_sql,
)


def families() -> list[str | None]:
    """Generate groups of texts through small edits so that many pairs fall near the threshold."""
    rng = random.Random(0)
    texts = [None, "", " \n", "one", "ONE", "one two", "one\ttwo ", "a a a a"]
    for group_id, length in enumerate((8, 20, 45, 90, 200)):
        variants = [
            generate_words(group_id, length)
            + generate_words("shared passage", length // 4)
        ]
        for _ in range(45):
            words = list(rng.choice(variants[-6:]))
            position = rng.randrange(len(words))
            replacement = generate_words(rng.random(), rng.randrange(2))
            words[position : position + rng.randrange(2)] = replacement
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_jaccard_join(
    sets: list[frozenset], threshold: str
) -> tuple[list[tuple], list[tuple]]:
    """Return the pairs that meet the threshold, and each document's ID, set size and component."""
    links = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    ]
    component_ids = list(range(len(sets)))
    for a, b, *_ in links:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [low if label == high else label for label in component_ids]
    return links, list(zip(range(len(sets)), map(len, sets), component_ids))


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_join_matches_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard_join, "SETS_PER_SALT", 4)
    texts = families()
    sets = [shingles(text, width) for text in texts]
    links, expected = brute_force_jaccard_join(sets, threshold)

    join = JaccardJoin.of(create_documents_df(spark, texts), width, float(threshold))
    assert sorted(join.components().collect()) == expected
    canonical_ids = {sets.index(shingle_set) for shingle_set in sets}
    assert sorted(join.links().collect()) == [
        link for link in links if {*link[:2]} <= canonical_ids
    ]
    degrees = [sum(doc_id in link[:2] for link in links) for doc_id in range(len(sets))]
    assert collect_sorted_values(join.link_counts(), "n_links") == degrees


def test_salted_joins_produce_same_components(spark, salted_joins):
    texts = families()[:60] * 3
    _, expected = brute_force_jaccard_join([shingles(text, 3) for text in texts], "0.9")
    assert (
        sorted(
            JaccardJoin.of(create_documents_df(spark, texts), 3, 0.9)
            .components()
            .collect()
        )
        == expected
    )


def test_two_stage_shuffle_produces_same_shingle_sets(spark, monkeypatch):
    texts = create_documents_df(spark, families()).toDF("id", "text").dropna()
    expected = (
        shingle_sets.build_shingle_sets(texts, 3, Fraction("0.9"))
        .orderBy("id")
        .collect()
    )
    monkeypatch.setattr(shingle_sets, "POSTINGS_PER_TASK", 200)
    monkeypatch.setattr(shingle_sets, "MAX_DIRECT_FRAGMENTS", 5)
    assert (
        shingle_sets.build_shingle_sets(texts, 3, Fraction("0.9"))
        .orderBy("id")
        .collect()
        == expected
    )


def test_detects_frequent_shingle_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(shingle_sets, "_POSTINGS_PER_PROBE", 8)
    texts = spark.range(200, numPartitions=20).selectExpr(
        "id", "concat('same ', id) AS text"
    )
    frequent, n_postings = shingle_sets._broadcast_frequent_shingles(texts, 1)
    assert n_postings == 400 and frequent.value[1].tolist() == [160]


@pytest.mark.parametrize("postings", [10**power for power in range(6, 14)])
def test_routing_avoids_small_shuffle_blocks_at_any_scale(postings):
    routes = shingle_sets._Routes.of(None, postings, 16)
    fan_out = max(routes.parts / routes.span, routes.span)
    assert shingle_sets.POSTINGS_PER_TASK / fan_out > 100 and routes.tasks < 100_000


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(map(str, range(*bounds)))
        for bounds in ((0, 12), (0, 11), (50, 61), (50, 60))
    ]
    components = JaccardJoin.of(create_documents_df(spark, texts), 3, 0.9).components()
    assert sorted(components.collect()) == [(0, 10, 0), (1, 9, 0), (2, 9, 2), (3, 8, 3)]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    text = generate_text(0, 100)
    docs = create_documents_df(
        spark, [f"{text} {i}" for i in range(3000)] + [text] * 3000
    )
    assert set(
        collect_sorted_values(JaccardJoin.of(docs).components(), "component_id")
    ) == {0}
    assert sum(pair_counts) <= 3000


def generate_templated_texts(n_texts: int, cardinality: int) -> list[str]:
    """Generate 100-word texts from a template with eight randomly filled positions."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(100)]
    texts = []
    for _ in range(n_texts):
        words[6::12] = (f"v{rng.randrange(cardinality)}" for _ in range(8))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_composite_join_keys_preserve_all_links(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(crowded_shingles, "CROWD", 5)
    monkeypatch.setattr(crowded_shingles, "PAIRS_PER_POSTING", 2)
    padded_texts = [
        text + " x" * (n % 3) for n, text in enumerate(generate_templated_texts(700, 4))
    ]
    texts = families() + padded_texts
    sets = [shingles(text, width) for text in texts]
    canonical_ids = {sets.index(shingle_set) for shingle_set in sets}
    expected = [
        link
        for link in brute_force_jaccard_join(sets, threshold)[0]
        if {*link[:2]} <= canonical_ids
    ]
    join = JaccardJoin.of(create_documents_df(spark, texts), width, float(threshold))
    assert sorted(join.links().collect()) == expected


def test_candidate_pairs_scale_linearly_for_templated_texts(spark):
    def count_candidate_pairs(n_texts: int) -> int:
        join = JaccardJoin.of(
            create_documents_df(spark, generate_templated_texts(n_texts, 10)), 3, 0.9
        )
        postings = join._postings().withColumn("component", col("id"))
        _, keys = crowded_shingles.prune_postings(postings, join.sets, join.threshold)
        return keys.selectExpr("sum(members * outsiders)").first()[0]

    assert count_candidate_pairs(20_000) < 5 * count_candidate_pairs(5_000)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(0, 100_000)
    other_text = generate_text(1, 100_000)
    rows = [
        (5, long_text),
        (2, long_text + " and more"),
        (9, long_text[:200_000] + other_text),
        (None, long_text),
    ]
    rows += [(-3, "same words"), (-3, "same words"), (4, "Same  words")]
    rows += [(6, None), (7, ""), (8, "")]
    conflicting_columns = dict.fromkeys(
        ["id", "listed", "component_id", "size"], lit("own")
    )
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        conflicting_columns
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(*rows[i], *["own"] * 4) for i in (1, 2, 3, 4, 7, 8, 9)]
    assert sorted(map(tuple, deduplicated_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert JaccardJoin.of(create_documents_df(spark, [])).components().collect() == []
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin.of(create_documents_df(spark, []), threshold=0)


def test_query_matches_reference_sql(spark, supplied_tables):
    expected = run_sql(supplied_tables, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_rows_equal(
        queries.find_near_duplicate_groups(spark, supplied_tables), expected
    )
