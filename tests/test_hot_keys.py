"""Test that lookup joins match plain joins and spread skewed keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit, repeat, spark_partition_id

from slotcast import runtime
from slotcast.operators.pages import with_thresholds
from slotcast.runtime import join_lookup

NUM_ROWS = 3000


@pytest.fixture
def sides(spark):
    """Return a skewed DataFrame (a third of keys 0, a third null) and a lookup of even keys."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 400 END")
    skewed_df = spark.range(NUM_ROWS, numPartitions=16).withColumns(
        {"key": key, "salt": lit("own")}
    )
    return skewed_df, spark.range(0, 500, 2).selectExpr("id AS key", "-id AS value")


def assert_equals_plain_join(df, lookup_df, how):
    actual_df = join_lookup(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def max_rows_per_partition(df, key: str) -> int:
    key_partitions = df.select(key, spark_partition_id()).collect()
    return max(Counter(key_partitions).values())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_join_matches_plain_join(sides, how):
    assert_equals_plain_join(*sides, how)


@pytest.mark.parametrize(
    ("how", "salted_keys"), [("inner", 1000), ("left", 1000), ("left", 3)]
)
def test_salted_join_matches_plain_join(
    sides, salted_joins, monkeypatch, how, salted_keys
):
    monkeypatch.setattr(runtime, "MAX_SALTED_KEYS", salted_keys)
    skewed_df, lookup_df = sides
    assert_equals_plain_join(skewed_df, lookup_df, how)
    assert_equals_plain_join(skewed_df.limit(0), lookup_df, how)


def test_lookup_with_few_large_rows_is_not_broadcast(sides, capsys):
    skewed_df, lookup_df = sides
    large_lookup_df = lookup_df.withColumn(
        "note", repeat(lookup_df.value.cast("string"), 100_000)
    )
    join_lookup(skewed_df, large_lookup_df, "key").explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_hot_and_null_keys_are_spread_across_partitions(
    sides, salted_joins, fixed_partitions
):
    assert (
        max_rows_per_partition(join_lookup(*sides, "key", "left"), "key")
        < NUM_ROWS / 3 / 2
    )


def test_identical_readings_for_one_url_are_spread_across_partitions(
    spark, salted_joins, fixed_partitions
):
    readings_df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "'/park/ride/' AS url", "5d AS wait"
    )
    pages_df = spark.createDataFrame(
        [("/park/ride/", 30.0)], "url string, threshold double"
    )
    flagged_df = with_thresholds(readings_df, pages_df)
    assert flagged_df.filter("is_short").count() == NUM_ROWS
    assert max_rows_per_partition(flagged_df, "url") < NUM_ROWS / 2
