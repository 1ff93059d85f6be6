"""Test SVM optimality and hierarchical classification of similar synthetic languages."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from slotcast.llm import language_id
from slotcast.llm.language_id import (
    LanguageModel,
    OneVsOneClassifier,
    drop_unidentified,
    train_svm,
    with_language,
)
from slotcast.llm.queries import detect_document_languages
from tests.llm.corpora import collect_sorted_values, generate_text, create_documents_df

NORTH = "sk en tor gar vik hal".split()
SOUTH = "la mi so ra tu ne".split()
LANGUAGE_SYLLABLES = {
    "da": [*NORTH, "øje"],
    "sv": [*NORTH, "ögä"],
    "nb-NO": [*NORTH, "øye"],
    "es": [*SOUTH, "ción"],
    "pt": [*SOUTH, "ção"],
    "dialect": [*SOUTH, "zzio"],
    "unlisted": "да не мы вы".split(),
}
UNKNOWN_LANGUAGE_TEXTS = [
    "Aamulla järven rannalla oli hiljaista, ja kalastaja työnsi veneensä hitaasti veteen.",
    "Wczoraj wieczorem poszliśmy z przyjaciółmi do małej księgarni przy rynku.",
    "Setiap pagi para pedagang membuka warung mereka di pinggir jalan yang ramai.",
    "asdf qwer zxcv jkl poiuy mnbv hjkl wqxz fghj",
]
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_rows(doc_ids: range) -> list[tuple]:
    langs = [
        list(LANGUAGE_SYLLABLES)[doc_id % len(LANGUAGE_SYLLABLES)] for doc_id in doc_ids
    ]
    return [
        (n, generate_text(n, 40, LANGUAGE_SYLLABLES[lang]), lang)
        for n, lang in zip(doc_ids, langs)
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    edge_case_rows = [
        (900, None, "fi"),
        (901, "123", "et"),
        (902, "abc", None),
        (None, "abc", "und"),
    ]
    return LanguageModel.fit(
        spark.createDataFrame(
            make_labelled_rows(range(360)) + edge_case_rows, LABELLED_SCHEMA
        )
    )


def test_svm_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 5)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.sign(points @ [1, -2, 0, 1, 3] + rng.normal(size=200)).astype(int)
    vectors = [(np.arange(5), point) for point in points]
    weights = train_svm(vectors, labels.tolist(), cost=2.0, tolerance=1e-4)[:5]
    slack = np.maximum(1 - labels * (points @ weights), 0)
    np.testing.assert_allclose(weights, 2 * 2.0 * (slack * labels) @ points, atol=0.01)


def test_one_vs_one_breaks_ties_by_smallest_losing_margin():
    margins = np.array([[0.5, -0.9, 0.7]])
    vector = (np.array([0]), np.array([1.0]))
    assert OneVsOneClassifier("abc", margins).winner(vector)[0] == "b"
    assert OneVsOneClassifier("ab", np.zeros((1, 1))).winner(vector) == ("a", 0.5)


def test_languages_are_compared_only_within_their_family(model):
    assert {
        family: list(classifier.classes)
        for family, classifier in model.languages.items()
    } == {
        "like unlisted": ["unlisted"],
        "north germanic": ["da", "nb-NO", "sv"],
        "romance": ["dialect", "es", "pt"],
    }
    assert [classifier.weights.shape[1] for classifier in model.languages.values()] == [
        0,
        3,
        3,
    ]


def test_distinguishes_similar_languages(spark, model):
    test_df = spark.createDataFrame(
        make_labelled_rows(range(1000, 1300)), LABELLED_SCHEMA
    )
    predictions = with_language(test_df, model).toPandas()
    assert (
        predictions.lang == predictions.lang_pred
    ).mean() > 0.98 and predictions.score.between(0, 1).all()


def test_classifies_held_out_supplied_documents(spark, corpus_tables, documents):
    predictions = (
        detect_document_languages(spark, corpus_tables)
        .join(documents, "doc_id")
        .toPandas()
    )
    assert (
        len(predictions) == documents.count()
        and 0.1 < predictions.held_out.mean() < 0.3
    )
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    correct_rows = make_labelled_rows(range(100))
    results = []
    mislabelled_rows = [
        (n, text, lang if zlib.crc32(b"%d" % n) % 5 else "xx")
        for n, text, lang in correct_rows
    ]
    for name, rows in (("honest", correct_rows), ("lying", mislabelled_rows)):
        spark.createDataFrame(rows, LABELLED_SCHEMA).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        results.append(
            sorted(detect_document_languages(spark, f"{tmp_path}/{name}").collect())
        )
    assert correct_rows != mislabelled_rows and results[0] == results[1]


@pytest.mark.parametrize("learned", [["en", "de"], ["en", "de", "es", "fr"]])
def test_drops_unknown_languages_and_noise_but_keeps_clean_documents(
    spark, documents, learned
):
    known_df = documents.where(col("lang").isin(learned))
    model = LanguageModel.fit(known_df.where("doc_id % 3 > 0"))
    test_df = known_df.where("doc_id % 3 = 0")
    assert (
        drop_unidentified(
            create_documents_df(spark, UNKNOWN_LANGUAGE_TEXTS), model
        ).collect()
        == []
    )
    assert drop_unidentified(test_df, model).count() >= 0.99 * test_df.count()


def test_features_are_independent_of_chunk_size(monkeypatch):
    words = generate_text(0, 500).encode().split()
    expected = language_id._vectorize(words)
    monkeypatch.setattr(language_id, "_CHUNK_CHARS", 7)
    np.testing.assert_array_equal(language_id._vectorize(words), expected)


def test_handles_edge_case_rows_and_long_text_with_other_language_prefix(spark, model):
    long_text = generate_text(0, 2000, LANGUAGE_SYLLABLES["es"]) + generate_text(
        0, 200_000, LANGUAGE_SYLLABLES["sv"]
    )
    texts = [
        None,
        "",
        "12 … €",
        "見たことのない文字で書かれた文章です",
        long_text,
        long_text,
    ]
    docs = create_documents_df(spark, texts).withColumns(
        {"score": lit("?"), "passed": lit(0)}
    )
    predictions = with_language(docs, model)
    langs = collect_sorted_values(predictions, "lang_pred")
    scores = collect_sorted_values(predictions, "score")
    assert (
        langs[:3] + langs[4:] == ["und"] * 3 + ["sv"] * 2
        and langs[3] in LANGUAGE_SYLLABLES
    )
    assert scores[:3] == [0] * 3
    assert sorted(drop_unidentified(docs, model).collect()) == docs.collect()[4:]


def test_handles_unlabelled_and_empty_training_data(spark):
    unlabelled_df = spark.createDataFrame(
        [(0, "words", None), (1, "42", None)], LABELLED_SCHEMA
    )
    model = LanguageModel.fit(unlabelled_df)
    assert collect_sorted_values(with_language(unlabelled_df, model), "lang_pred") == [
        "und",
        "und",
    ]
    assert collect_sorted_values(drop_unidentified(unlabelled_df, model), "text") == [
        "words"
    ]
    empty_df = unlabelled_df.limit(0)
    assert with_language(empty_df, LanguageModel.fit(empty_df)).collect() == []
