"""Test the helpers shared by several corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from slotcast.llm.batches import append_columns, slice_batches
from slotcast.llm.components import connected_components
from slotcast.llm.fitting import ConvergenceError, balanced_sample, minimize
from slotcast.llm.words import NON_SPACE, Words


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.none() | st.text("abAB\0é \n", max_size=40)), st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    words = Words.of(pa.array(texts, pa.string()), NON_SPACE)
    starts, hashes = words.ngrams(width)
    tokenized = [(text or "").lower().split() for text in texts]
    expected = [
        " ".join(tokens[i : i + width])
        for tokens in tokenized
        for i in range(len(tokens) - width + 1)
    ]
    assert [words.phrase(start, width).decode() for start in starts] == expected
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_slice_batches_preserves_rows_and_limits_batch_size():
    texts = ["x" * 100] * 50 + [None, "y" * 5000, ""]
    batches = list(
        slice_batches([pa.record_batch({"text": texts})], "text", limit=1000)
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) <= 7


def test_append_columns_passes_through_arbitrary_names_and_types(spark):
    df = spark.sql(
        "SELECT 1 AS x, 'b' AS x, map('k', 2) AS `a.b`, 'abc' AS text, 0 AS SIZE"
    )
    result = append_columns(
        df, ["text"], "size long", lambda: lambda texts: [[len(texts)]]
    )
    assert result.columns == ["x", "x", "a.b", "text", "size"]
    assert tuple(result.first()) == (1, "b", {"k": 2}, "abc", 1)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label = when(col("id") < 7, "rare").when(col("id") % 50 > 0, "common")
    labelled_df = spark.range(5000).withColumn("label", label)
    sample, repartitioned_sample = (
        sorted(balanced_sample(df, "label", 100).collect())
        for df in (labelled_df, labelled_df.repartition(3))
    )
    assert sample == repartitioned_sample
    assert [row.label for row in sample] == ["rare"] * 7 + ["common"] * 50


def test_null_ids_and_duplicate_rows_do_not_reduce_sample_size(spark):
    text = when(col("id") % 3 > 0, col("id")).otherwise(0).cast("string")
    df = spark.range(50_000).select(lit(None).cast("long"), text, lit(1).alias("label"))
    sample = balanced_sample(df.toDF("id", "text", "label"), "label", 4000).collect()
    assert 3900 < len(set(sample)) == len(sample) <= 4000


def test_minimize_solves_rosenbrock_and_warns_on_non_convergence():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    assert minimize(rosenbrock, np.zeros(2), tolerance=1e-14) == pytest.approx(
        [1, 1], abs=1e-4
    )
    with pytest.warns(ConvergenceError):
        minimize(rosenbrock, np.zeros(2), steps=3)
    with pytest.warns(ConvergenceError):
        minimize(lambda point: (point.sum(), -np.ones(2)), np.zeros(2))


def test_connected_components_handles_large_path_and_star_graphs(spark):
    path_edges = spark.range(200).select(
        col("id").alias("a"), (col("id") + 1).alias("b")
    )
    star_edges = spark.range(1001, 3000).select(lit(2000).cast("long"), "id")
    labels = connected_components(path_edges.union(star_edges)).toPandas()
    groups = sorted(sorted(group.id) for _, group in labels.groupby("component"))
    assert groups == [list(range(201)), list(range(1001, 3000))]
