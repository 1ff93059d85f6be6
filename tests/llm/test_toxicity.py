"""The ordinal model recovers known parameters and grades unseen texts. Insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from slotcast.llm.queries import read_corpus_table, score_toxicity
from slotcast.llm.toxicity import (
    SEVERITY_STEPS,
    Features,
    SeverityModel,
    drop_toxic,
    fit_cumulative_link,
    with_severity,
)
from slotcast.llm.words import ALPHABETIC, Words
from tests.llm.corpora import (
    collect_sorted_values,
    generate_text,
    generate_words,
    create_documents_df,
)

INSULTS = [[], ["zork", "plugh"], ["xyzzy", "qwërp"]]
LABEL_SCHEMA = "doc_id long, grade int"


def graded_text(number: int) -> str:
    rng = random.Random(number)
    words = generate_words(number, 20 + number % 200)
    words += rng.choices(INSULTS[number % 3], k=2) if number % 3 else []
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> SeverityModel:
    docs_df = create_documents_df(spark, [*map(graded_text, range(450)), None])
    edge_case_labels = [(2, 0), (3, None), (6, -1), (450, 2), (999, 1), (None, 1)]
    labels_df = spark.createDataFrame(
        [(n, n % 3) for n in range(450)] + edge_case_labels, LABEL_SCHEMA
    )
    return SeverityModel.fit(
        docs_df.union(docs_df.limit(5)).withColumn("grade", lit("x")), labels_df
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.7, (20_000, 3))
    features = Features(*np.nonzero(counts), counts[counts > 0], np.zeros(len(counts)))
    weights = np.array([2.0, -1.0, 0.5, 0.0])
    thresholds = np.array([-0.5, 1.0, 3.0])
    rows, columns, values = features.design(3)
    latent = np.bincount(rows, weights[columns] * values) + rng.logistic(
        size=len(counts)
    )
    fitted_params = fit_cumulative_link(
        features, 3, np.searchsorted(thresholds, latent), penalty=0.1
    )
    np.testing.assert_allclose(
        np.append(*fitted_params), np.append(weights, thresholds), atol=0.08
    )


def test_predicts_grades_for_unseen_texts(spark, model):
    seeds = range(600, 750)
    scored_pdf = with_severity(
        create_documents_df(spark, list(map(graded_text, seeds))), model
    ).toPandas()
    assert len(model.terms) == 4 and model.thresholds[0] < model.thresholds[1]
    assert (scored_pdf.grade == scored_pdf.doc_id % 3).all() and (
        scored_pdf.toxic == (scored_pdf.grade > 0)
    ).all()
    np.testing.assert_allclose(scored_pdf.severity, scored_pdf.grade, atol=0.15)


def test_query_trains_on_labels_and_predicts_held_out_severity(spark, tmp_path):
    docs_df = create_documents_df(spark, list(map(graded_text, range(600))))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = docs_df.where("doc_id < 450").selectExpr(
        "doc_id", "doc_id % 3 AS severity", "0 AS toxic"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    held_out_pdf = (
        score_toxicity(spark, str(tmp_path)).where("doc_id >= 450").toPandas()
    )
    assert len(held_out_pdf) == 150
    np.testing.assert_allclose(
        held_out_pdf.severity, held_out_pdf.doc_id % 3, atol=0.15
    )


def test_expected_severity_equals_probability_weighted_sum_of_grades(model):
    vocabulary = [word for words in INSULTS for word in words]
    term_indices = np.searchsorted(
        model.terms, Words.of(pa.array(vocabulary), ALPHABETIC).hashes
    )
    texts = [graded_text(seed) for seed in range(60) if seed % 3]
    for words, exceedance_probs in zip(
        map(str.split, texts), model.exceedance(pa.array(texts))
    ):
        scaled_counts = [8 * np.log1p(words.count(word) / 8) for word in vocabulary]
        score = (
            model.weights[term_indices] @ scaled_counts
            + model.weights[-1] * len(words) ** 0.5 / 30
        )
        cdf = [
            0,
            *(1 / (1 + np.exp(score - threshold)) for threshold in model.thresholds),
            1,
        ]
        assert exceedance_probs.sum() == pytest.approx(np.diff(cdf) @ [0, 1, 2])


def test_recall_and_false_positive_rate_on_held_out_corpus(
    spark, corpus_tables, documents
):
    labels_df = read_corpus_table(spark, corpus_tables, "labels").withColumnRenamed(
        "toxic", "flag"
    )
    is_held_out = col("doc_id") % 3 == 0
    model = SeverityModel.fit(
        documents, labels_df.where(~is_held_out), "flag", SEVERITY_STEPS
    )
    scored_pdf = with_severity(
        documents.join(labels_df.where(is_held_out), "doc_id"), model
    ).toPandas()
    assert len(model.thresholds) == 3
    assert scored_pdf[scored_pdf.flag == 1].toxic.mean() > 0.6
    assert scored_pdf[scored_pdf.flag == 0].toxic.mean() < 0.03


def test_handles_edge_case_rows_and_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_text(0, 100_000)
    texts = [
        None,
        "",
        "123 !!!",
        long_text,
        long_text + " «QWËRP» XYZZY!" * 20,
        "zork plugh",
        "zork plugh",
    ]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"toxic": lit("?"), "passed": lit(0)}
    )
    scored_df = with_severity(docs_df, model)
    assert collect_sorted_values(scored_df, "toxic") == [False] * 4 + [True] * 3
    assert collect_sorted_values(scored_df, "severity")[:4] == [0] * 4
    assert sorted(drop_toxic(docs_df, model).collect()) == sorted(docs_df.collect())[:4]


def test_severity_is_zero_without_both_training_classes(spark):
    docs_df = create_documents_df(spark, ["zork"])
    toxic_labels_df = spark.createDataFrame([(0, 1)], LABEL_SCHEMA)
    assert collect_sorted_values(
        with_severity(docs_df, SeverityModel.fit(docs_df, toxic_labels_df)), "severity"
    ) == [0]
    empty_df = docs_df.limit(0)
    assert (
        with_severity(
            empty_df, SeverityModel.fit(empty_df, toxic_labels_df.limit(0))
        ).collect()
        == []
    )
