"""Bloom filters give few false positives and no false negatives; filtered lookups match a join."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from slotcast.llm import sieves
from slotcast.llm.words import mix


@pytest.fixture(scope="module")
def table(spark):
    lookup_df = spark.range(0, 20_000, 20, 2).selectExpr(
        "string(id) AS key", "-id AS value"
    )
    return lookup_df.union(spark.sql("VALUES (null, 1), ('40', 2)"))


@pytest.fixture(scope="module")
def rows(spark):
    join_key = when(col("id") % 3 == 0, "40").when(
        col("id") > 9, col("id").cast("string")
    )
    conflicting_cols = {"word": lit("own"), "bits": lit(7)}
    return spark.range(20_000, numPartitions=2).withColumns(
        {"key": join_key, **conflicting_cols}
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    members, non_members = np.split(
        mix(np.arange(1, 1_100_001, dtype=np.uint64)), [100_000]
    )
    bloom_filter = sieves.create_bloom_filter(len(members))
    assert not sieves.might_contain(bloom_filter, members).any()
    sieves.add_to_bloom_filter(bloom_filter, members)
    assert sieves.might_contain(bloom_filter, members).all()
    # Keys per 64-bit word are Poisson-distributed with mean 2, and each key sets five bits.
    poisson_pmf = {n: math.exp(-2) * 2**n / math.factorial(n) for n in range(20)}
    expected_fpr = sum(
        prob * (1 - (63 / 64) ** (5 * n)) ** 5 for n, prob in poisson_pmf.items()
    )
    assert sieves.might_contain(bloom_filter, non_members).mean() == pytest.approx(
        expected_fpr, rel=0.2
    )
    assert [len(sieves.create_bloom_filter(n)) for n in (0, 10**12)] == [
        1,
        sieves.MAX_ARRAY_WORDS,
    ]


def test_unmatched_rows_bypass_shuffle(rows, table):
    _, unmatched_df = sieves.split_by_bloom_filter(rows, table, "key")
    assert unmatched_df.join(table, "key").isEmpty()
    assert unmatched_df.count() > 0.99 * rows.join(table, "key", "anti").count()
    plan = (
        unmatched_df.join(table.limit(0), "key", "left")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "hashpartitioning" not in plan.toString()


@pytest.mark.parametrize("words", [1, 64, sieves.MAX_TABLE_WORDS])
def test_sparse_lookup_matches_left_join(rows, table, words, salted_joins, monkeypatch):
    monkeypatch.setattr(sieves, "MAX_TABLE_WORDS", words)
    actual_df = sieves.look_up_sparse(rows, table, "key")
    expected_df = rows.join(table, "key", "left")
    assert actual_df.columns == expected_df.columns
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )
