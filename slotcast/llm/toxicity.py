"""Score toxicity severity with cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector over sparse word features scores each text, and ordered thresholds map the
score to grades: P(grade > g) = sigmoid(score - threshold g). Grade 0 means the text is clean.

The features are the words and word stems that are significantly more common in toxic texts than in
clean ones, in any language the labels cover; a lasso penalty then removes spurious terms. Counts
are not normalized by text length, so abuse is not diluted in long documents. Instead, a length
feature compensates for incidental matches in long texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit, log

from slotcast.llm.batches import append_columns, filter_by_text, slice_batches
from slotcast.llm.fitting import balanced_sample, minimize
from slotcast.llm.scratch import store
from slotcast.llm.words import (
    ALPHABETIC,
    GOLDEN,
    HashSet,
    Words,
    normalize_unicode,
    hash_spans,
)

MAX_EXAMPLES = 20_000
# Abusive word counts at which a flagged text goes from mild to moderate, and then to severe.
SEVERITY_STEPS = (4, 10)

_STEM_BYTES = 6
# Minimum lift (rate in toxic texts over rate in clean ones) and G statistic to select a term.
_MIN_LIFT = 6.0
_MIN_EVIDENCE = 10.0
_COUNTING_BYTES = 1 << 22
_THRESHOLD_PENALTY = 1e-3
# Smoothing width of the lasso penalty around zero, and the weight a term must exceed to be kept.
_SMOOTHING = 0.05
_MIN_WEIGHT = 0.25
# A term's effect grows with its count, with diminishing returns above roughly this count.
_SATURATION = 8


class Features(NamedTuple):
    """Sparse term counts as ``(row, term, count)`` triplets, plus each text's word count."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    def design(self, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the design matrix as (rows, columns, values); the last column encodes length."""
        all_rows = np.arange(len(self.lengths))
        saturated = _SATURATION * np.log1p(self.counts / _SATURATION)
        return (
            np.append(self.rows, all_rows),
            np.append(self.terms, np.full_like(all_rows, n_terms)),
            np.append(saturated, np.sqrt(self.lengths) / 30),
        )


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: sorted term hashes, term and length weights, and increasing thresholds."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        grade: str = "grade",
        steps: Sequence[int] = (),
        key: str = "doc_id",
        text: str = "text",
        max_examples: int = MAX_EXAMPLES,
        penalty: float = 0.3,
    ) -> "SeverityModel":
        """Fit the model on at most ``max_examples`` documents, balanced across grades 0, 1, ...

        For binary labels (0 or 1), ``steps`` derives the grades: a flagged text moves up one grade
        at each of those abusive word counts. Null or negative grades, null texts and labels with no
        matching document are ignored. If a document has several labels, the highest is used. Unless
        both clean and toxic examples remain, the model classifies every text as clean.
        """
        texts_df = docs_df.select(col(key).alias("key"), col(text).alias("text"))
        grades_df = labels_df.select(
            col(key).alias("key"), col(grade).cast("int").alias("grade")
        )
        max_grades_df = (
            grades_df.filter(col("grade") >= 0)
            .groupBy("key")
            .agg(F.max("grade").alias("grade"))
        )
        matched_df = store(max_grades_df.join(texts_df.select("key"), "key", "semi"))
        sampled_labels_df = broadcast(
            balanced_sample(matched_df, "grade", max_examples)
        )
        sample = (
            texts_df.dropna().join(sampled_labels_df, "key").groupBy("key", "grade")
        )
        sample = store(sample.agg(F.max("text").alias("text")))

        terms = _select_toxic_terms(sample)
        if len(terms):
            features, _, grades = _collect_features(sample, terms)
            weights, _ = fit_cumulative_link(features, len(terms), grades, penalty)
            terms = terms[weights[:-1] > _MIN_WEIGHT]
        if not len(terms):
            return cls(terms, np.zeros(1), np.array([np.inf]))
        features, abusive_counts, grades = _collect_features(sample, terms)
        grades = grades + (grades > 0) * np.searchsorted(
            steps, abusive_counts, side="right"
        )
        return cls(terms, *fit_cumulative_link(features, len(terms), grades, penalty))

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > g) for each text and threshold g, or 0 for texts with no known terms."""
        features, abusive_counts = _count_terms(texts, self.terms)
        rows, columns, values = features.design(len(self.terms))
        scores = np.bincount(rows, self.weights[columns] * values, len(texts))
        return (
            _sigmoid(scores[:, None] - self.thresholds) * (abusive_counts > 0)[:, None]
        )


def with_severity(
    docs_df: DataFrame,
    model: SeverityModel,
    text: str = "text",
    threshold: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add four columns to the ``keep`` columns (all by default), replacing any with the same names.

    ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is whether it exceeds
    ``threshold``. ``severity`` is the expected grade and ``grade`` is the median. Each row is scored
    independently on its full text; a null or empty text is clean, with severity 0.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        probs = model.exceedance(texts)
        median = (probs > 0.5).sum(axis=1, dtype=np.int32)
        return [probs[:, 0] > threshold, probs[:, 0], probs.sum(axis=1), median]

    schema = "toxic boolean, p_toxic double, severity double, grade int"
    return append_columns(docs_df, [text], schema, lambda: score_batch, keep)


def drop_toxic(
    docs_df: DataFrame, model: SeverityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that ``with_severity`` would flag as toxic, leaving the columns unchanged."""
    return filter_by_text(
        docs_df, text, lambda texts: model.exceedance(texts)[:, 0] <= threshold
    )


def fit_cumulative_link(
    features: Features, n_terms: int, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds by maximum likelihood with a smoothed lasso penalty.

    Thresholds are parameterized as the first threshold and the log gaps, which keeps them ordered.
    """
    rows, columns, values = features.design(n_terms)
    n_features = n_terms + 1
    n_thresholds = int(grades.max())

    def to_thresholds(raw: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(raw[0], np.exp(raw[1:].clip(max=50))))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:n_features]
        raw = parameters[n_features:]
        scores = np.bincount(rows, weights[columns] * values, len(grades))
        cutpoints = np.concatenate([[-np.inf], to_thresholds(raw), [np.inf]])
        upper = cutpoints[grades + 1] - scores
        lower = cutpoints[grades] - scores
        # sigmoid(upper) - sigmoid(lower), factored for numerical stability in both tails.
        odds_ratio = np.exp(lower - upper).clip(max=1 - 1e-12)
        loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log1p(-odds_ratio)
        grad_upper = -_sigmoid(-upper) - odds_ratio / (1 - odds_ratio)
        grad_lower = _sigmoid(lower) + odds_ratio / (1 - odds_ratio)

        grad_weights = np.bincount(
            columns, -(grad_upper + grad_lower)[rows] * values, n_features
        )
        grad_thresholds = (
            np.bincount(grades, grad_upper)[:-1] + np.bincount(grades, grad_lower)[1:]
        )
        grad_raw = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(raw[1:].clip(max=50))
        )
        smooth_abs = np.hypot(weights, _SMOOTHING)
        reg_loss = (
            penalty * (smooth_abs - _SMOOTHING).sum()
            + _THRESHOLD_PENALTY * (raw @ raw) / 2
        )
        grad_reg = np.append(penalty * weights / smooth_abs, _THRESHOLD_PENALTY * raw)
        return loss.sum() + reg_loss, np.append(grad_weights, grad_raw) + grad_reg

    solution = minimize(objective, np.zeros(n_features + n_thresholds), steps=1000)
    return solution[:n_features], to_thresholds(solution[n_features:])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _extract_terms(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, and the word index and hash of each term (a word or a long word's stem)."""
    words = Words.of(normalize_unicode(texts), ALPHABETIC)
    long_words = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
    stems = hash_spans(
        words.data, words.starts[long_words], np.full(len(long_words), _STEM_BYTES)
    )
    return (
        words,
        np.append(np.arange(len(words.hashes)), long_words),
        np.append(words.hashes, stems),
    )


def _count_terms(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[Features, np.ndarray]:
    """Return the texts' features and the number of words per text that match a vocabulary term."""
    words, word_indices, hashes = _extract_terms(texts)
    matches, term_ids = HashSet(vocabulary).find(hashes)
    flat_indices, counts = np.unique(
        words.owners[word_indices[matches]] * len(vocabulary) + term_ids,
        return_counts=True,
    )
    abusive_counts = np.bincount(
        words.owners[np.unique(word_indices[matches])], minlength=len(texts)
    )
    return (
        Features(
            *np.divmod(flat_indices, max(len(vocabulary), 1)), counts, words.counts
        ),
        abusive_counts,
    )


def _select_toxic_terms(sample_df: DataFrame) -> np.ndarray:
    """Return the sorted hashes of all terms that distinguish toxic examples from clean ones."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _COUNTING_BYTES):
            words, word_indices, hashes = _extract_terms(batch.column("text"))
            rows = words.owners[word_indices]
            _, first_indices = np.unique(
                hashes + rows.view(np.uint64) * GOLDEN, return_index=True
            )
            terms, term_ids, doc_freq = np.unique(
                hashes[first_indices], return_inverse=True, return_counts=True
            )
            is_toxic = batch.column("grade").to_numpy()[rows[first_indices]] > 0
            toxic_freq = np.bincount(term_ids[is_toxic], minlength=len(terms))
            yield pa.record_batch(
                {"term": terms.view(np.int64), "toxic": toxic_freq, "uses": doc_freq}
            )

    n_toxic, n_total = sample_df.agg(count_if(col("grade") > 0), count("*")).first()
    if not 0 < n_toxic < n_total:
        return np.empty(0, np.uint64)
    term_counts = sample_df.mapInArrow(
        count_doc_frequencies, "term long, toxic long, uses long"
    ).groupBy("term")
    term_counts = term_counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses")
    )
    toxic_freq = term_counts.toxic
    clean_freq = term_counts.uses - term_counts.toxic
    toxic_rate = n_toxic / n_total
    g_statistic = 2 * sum(
        coalesce(
            observed * log(observed / (term_counts.uses * expected_rate)), lit(0.0)
        )
        for observed, expected_rate in (
            (toxic_freq, toxic_rate),
            (clean_freq, 1 - toxic_rate),
        )
    )
    has_min_lift = toxic_freq / toxic_rate >= _MIN_LIFT * clean_freq / (1 - toxic_rate)
    selected_df = term_counts.filter(
        has_min_lift & (g_statistic >= _MIN_EVIDENCE)
    ).select("term")
    return np.sort(selected_df.toArrow()["term"].to_numpy().view(np.uint64))


def _collect_features(
    sample_df: DataFrame, terms: np.ndarray
) -> tuple[Features, np.ndarray, np.ndarray]:
    """Collect the sample's features, abusive word counts and grades. Texts stay on the executors."""

    def featurize(texts: pa.Array) -> list:
        features, abusive_counts = _count_terms(texts, terms)
        row_splits = np.searchsorted(features.rows, np.arange(1, len(texts)))
        sparse = np.split(features.terms, row_splits), np.split(
            features.counts, row_splits
        )
        return [*sparse, features.lengths, abusive_counts]

    schema = "terms array<long>, counts array<long>, length long, abusive_words long"
    features_df = append_columns(
        sample_df, ["text"], schema, lambda: featurize, ["key", "grade"]
    )
    table = features_df.toArrow().sort_by("key")
    term_ids = table["terms"].combine_chunks()
    counts = table["counts"].combine_chunks()
    columns = (
        term_ids.value_parent_indices(),
        term_ids.flatten(),
        counts.flatten(),
        table["length"],
    )
    features = Features(*(column.to_numpy() for column in columns))
    return features, table["abusive_words"].to_numpy(), table["grade"].to_numpy()
